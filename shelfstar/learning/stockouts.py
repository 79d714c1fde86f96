"""Predict the probability that an in-stock offer is sold out at its next observation.

The model is a logistic regression on remaining stock and historical sales rate. It is trained on
earlier weeks and tested on later ones, to match how it would be used in production.
"""

import logging
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.learning.training import TEST, TRAIN, fit_and_save, in_split
from shelfstar.plans.catalogue import observations
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

TEST_PERIOD_START = datetime(2024, 6, 15, tzinfo=UTC)
DEFAULT_RISK = 0.5


def _log_count(count: Column) -> Column:
    return F.log1p(F.greatest(count, F.lit(0)))


def build_stockout_examples(staged: DataFrame, test_start: datetime) -> DataFrame:
    """Return ``id``, ``split``, the ``went_out`` label and ``inputs`` per in-stock observation.

    The features in ``inputs`` use only the offer's current and past observations, to avoid leakage.
    """
    offer_window = Window.partitionBy("book_url").orderBy("created_at")
    sold_out = ~F.coalesce("availability", F.lit(False))
    quantity = F.col("available_quantity").cast("double")
    stock_decrease = F.lag(quantity).over(offer_window) - quantity
    history = observations(staged, "availability", "available_quantity").withColumn(
        "sold", F.when(stock_decrease >= 0, stock_decrease)
    )

    sales_rate = F.avg("sold").over(offer_window)
    features = [
        _log_count(quantity),
        quantity.isNull(),
        _log_count(sales_rate),
        sales_rate.isNull(),
        _log_count(F.col("sold")),
        F.avg(sold_out.cast("int")).over(offer_window),
    ]
    next_seen_at = F.lead("created_at").over(offer_window)
    split = (
        F.when(next_seen_at.isNull(), "open")
        .when(next_seen_at < test_start, TRAIN)
        .otherwise(TEST)
    )
    examples = history.select(
        "id",
        "availability",
        split.alias("split"),
        F.lead(sold_out).over(offer_window).alias("went_out"),
        F.array(*(feature.cast("double") for feature in features)).alias("inputs"),
    )
    return examples.where("availability").drop("availability")


def estimate_risks(examples: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the training split of :func:`build_stockout_examples` and predict each row's ``risk``."""
    df = examples.withColumns(
        {
            "features": array_to_vector(F.col("inputs")),
            "label": F.col("went_out").cast("double"),
        }
    )
    train_df = df.where(in_split(TRAIN))
    risk = F.lit(DEFAULT_RISK)
    if not train_df.isEmpty():
        regression = LogisticRegression(
            family="binomial", regParam=0.001, maxIter=25, tol=1e-4
        )
        df = fit_and_save(regression, train_df, model_dir).transform(df)
        risk = vector_to_array(F.col("probability"))[1]
    return df.select("id", "split", "went_out", risk.alias("risk"))


def evaluate_auc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC on the test split, or None unless it contains both classes."""
    test_df = predictions.where(in_split(TEST)).withColumn(
        "label", F.col("went_out").cast("double")
    )
    if not test_df.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        test_df
    )


def learn_stockout_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the stockout risk of each in-stock observation, and log the test AUC.

    Rows in the ``open`` split have no later observation yet; their risks are the forecast.
    """
    staged = read_table(spark, data_dir, "raw_books")
    model_dir = f"{output_dir or new_scratch_path(spark, 'learning')}/stockout_model"
    predictions = estimate_risks(
        materialize(build_stockout_examples(staged, TEST_PERIOD_START)), model_dir
    )
    log.info(
        "area under the ROC curve on held-out weeks: %s", evaluate_auc(predictions)
    )
    return predictions
