"""Predict prices from product attributes and the shop.

Category, product type and rating each scale the price by a factor, learned by ridge regression on
the log price. A per-shop factor is then estimated from the residuals. Shop factors are stored in
a table, so they stay exact for any number of shops; an unseen shop has factor 1.
"""

import logging

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfstar.learning.training import (
    TEST,
    TRAIN,
    fit_and_save,
    in_split,
    assign_split_by_upc,
)
from shelfstar.operators.joins import join_lookup
from shelfstar.plans.catalogue import extract_shop
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path
from shelfstar.sources.tables import save_table

log = logging.getLogger(__name__)

PRODUCT_FEATURES = ["category", "product_type", "rating"]
NUM_HASH_FEATURES = 2**14
# Shrink each shop's factor towards 1 by adding this many pseudo-observations with zero residual.
SHOP_PRIOR_ROWS = 3
# The range of storable prices, and the fallback prediction when there is no training data.
LOWEST_PRICE = 0.01
HIGHEST_PRICE = 99_999_999.99
UNINFORMED_PRICE = 1.0


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=PRODUCT_FEATURES, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hasher.transform(df)


def _compute_shop_factors(predictions: DataFrame) -> DataFrame:
    residual_sum = F.sum((F.col("label") - F.col("prediction")) * F.col("weight"))
    factor = F.exp(residual_sum / (F.sum("weight") + SHOP_PRIOR_ROWS))
    return predictions.groupBy("shop").agg(factor.alias("shop_factor"))


def estimate_prices(staged: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the training split and return every row with its ``split`` and ``predicted_price``."""
    split = F.when(F.col("price") > 0, assign_split_by_upc(F.col("upc"))).otherwise(
        "unpriced"
    )
    df = staged.select(
        "id",
        F.col("price").cast("double"),
        *(F.col(name).cast("string") for name in PRODUCT_FEATURES),
        extract_shop(F.col("book_url")).alias("shop"),
        split.alias("split"),
    )
    # Aggregate rows with identical features into one weighted example; the fit is unchanged.
    examples = materialize(
        df.where(in_split(TRAIN))
        .groupBy(*PRODUCT_FEATURES, "shop")
        .agg(F.avg(F.log("price")).alias("label"), F.count("*").alias("weight"))
    )
    if examples.isEmpty():
        return df.withColumn("predicted_price", F.lit(UNINFORMED_PRICE))
    regression = LinearRegression(
        weightCol="weight", regParam=0.005, maxIter=25, tol=1e-4
    )
    model = fit_and_save(
        regression, _hash_features(examples), f"{model_dir}/regression"
    )
    factors = _compute_shop_factors(model.transform(_hash_features(examples)))
    factors = save_table(factors, f"{model_dir}/shop_factors")

    base_predictions = model.transform(_hash_features(df)).drop("features")
    predictions = join_lookup(base_predictions, factors, ["shop"], spread_by=["id"])
    estimate = F.exp("prediction") * F.coalesce("shop_factor", F.lit(1.0))
    estimate = F.least(F.greatest(estimate, F.lit(LOWEST_PRICE)), F.lit(HIGHEST_PRICE))
    return predictions.select(*df.columns, estimate.alias("predicted_price"))


def evaluate_errors(predictions: DataFrame) -> Row:
    """Return the mean absolute log error of the ``model`` and a ``baseline`` on the test split.

    The baseline is the category's mean training price, falling back to the overall training mean.
    """
    train_df = predictions.where(in_split(TRAIN))
    means = train_df.groupBy("category").agg(F.avg("price").alias("category_mean"))
    test_df = join_lookup(
        predictions.where(in_split(TEST)), means, ["category"], spread_by=["id"]
    )
    baseline = F.coalesce("category_mean", train_df.agg(F.avg("price")).scalar())

    def mean_log_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.log(F.col(prediction_col) / F.col("price"))))

    errors = [
        mean_log_error("predicted_price").alias("model"),
        mean_log_error("baseline").alias("baseline"),
    ]
    return test_df.withColumn("baseline", baseline).agg(*errors).first()


def learn_missing_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the price of every staging row from its other columns, and log the test error."""
    model_dir = f"{output_dir or new_scratch_path(spark, 'learning')}/price_model"
    predictions = estimate_prices(read_table(spark, data_dir, "raw_books"), model_dir)
    log.info(
        "mean absolute log error on held-out rows: %s",
        evaluate_errors(predictions).asDict(),
    )
    return predictions.select("id", "split", "predicted_price")
