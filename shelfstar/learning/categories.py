"""Predict an offer's category from the words in its title and description.

The model is a noisy-OR classifier. Each word maps to one category and is weighted by how much it
raises that category's probability above the prior, so common words do not favour the majority
class. The model is stored as a table with one row per word, because a class-by-word matrix would
have to fit on one machine while both of its dimensions grow with the data.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfstar.learning.training import TEST, TRAIN, in_split, assign_split_by_upc
from shelfstar.operators.joins import join_lookup
from shelfstar.operators.picking import get_latest_rows
from shelfstar.plans.cleaning.records import DEFAULTS
from shelfstar.schemas import DOUBLE, TEXT, build_schema
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path
from shelfstar.sources.tables import Table

log = logging.getLogger(__name__)


def _explode_words(offers: DataFrame, *columns: str) -> DataFrame:
    text = F.lower(F.concat_ws(" ", "title", "product_description"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?U)\w+"), 0))
    return offers.select(*columns, F.explode_outer(words).alias("word"))


@dataclass(frozen=True)
class CategoryModel:
    """Category classifier persisted in ``folder`` as tables of word weights and class priors."""

    spark: SparkSession
    folder: str

    def fit(self, examples: DataFrame) -> None:
        """Train on offers with a known ``category``, overwriting any previously saved model."""
        category_counts = examples.groupBy("category").count()
        prior = F.col("count") / examples.agg(F.count("*")).scalar()
        priors = self._priors().replace(category_counts.withColumn("prior", prior))

        words = _explode_words(examples, "category").dropna()
        word_counts = materialize(words.groupBy("word", "category").count())
        totals = word_counts.groupBy("word").agg(F.sum("count").alias("total"))
        word_counts = join_lookup(word_counts, totals, ["word"], spread_by=["category"])
        word_counts = join_lookup(word_counts, priors, ["category"], spread_by=["word"])
        posterior = (F.col("count") + F.col("prior")) / (F.col("total") + 1)
        # With only one category the prior is 1, so its words get null weights.
        weighted = word_counts.withColumn(
            "weight", F.log1p(-F.col("prior")) - F.log1p(-posterior)
        )
        self._evidence().replace(
            get_latest_rows(weighted, ["word"], ["weight", "category"])
        )

    def commonest_category(self) -> str | None:
        """Return the most frequent training category, or None if the training set was empty."""
        top_row = self._priors().read().orderBy(F.desc("prior"), "category").first()
        return top_row and top_row.category

    def predict(self, offers: DataFrame, *extra_cols: str) -> DataFrame:
        """Return ``book_url``, the ``extra_cols`` and ``predicted_category`` for each offer."""
        weights = self._evidence().read().withColumnRenamed("category", "proposal")
        keys = ["book_url", *extra_cols]
        votes = join_lookup(
            _explode_words(offers, *keys), weights, ["word"], spread_by=["book_url"]
        )
        scores = votes.groupBy(*keys, "proposal").agg(F.sum("weight").alias("score"))
        # Round scores so that ties are broken by category name rather than by summation order.
        top_category = F.min(F.struct(-F.round(F.zeroifnull("score"), 9), "proposal"))[
            "proposal"
        ]
        predicted = F.coalesce(top_category, F.lit(self.commonest_category()))
        return scores.groupBy(*keys).agg(predicted.alias("predicted_category"))

    def _evidence(self) -> Table:
        schema = build_schema(word=TEXT, category=TEXT, weight=DOUBLE)
        return Table(self.spark, f"{self.folder}/word_evidence", schema)

    def _priors(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/priors",
            build_schema(category=TEXT, prior=DOUBLE),
        )


def get_labelled_offers(records: DataFrame) -> DataFrame:
    """Return the latest record for each offer, with its assigned ``split``."""
    order_by = ["scraped_at", "seq"]
    texts = records.select(
        "book_url", *order_by, "title", "product_description", "category", "upc"
    )
    is_labelled = ~F.col("category").isin("", DEFAULTS["category"])
    split = F.when(is_labelled, assign_split_by_upc(F.col("upc"))).otherwise(
        "unlabelled"
    )
    return (
        get_latest_rows(texts, ["book_url"], order_by)
        .withColumn("split", split)
        .drop(*order_by, "upc")
    )


def evaluate_accuracy(predictions: DataFrame, majority_class: str | None) -> Row:
    """Return the test accuracy of the ``model`` and of a majority-class ``baseline``."""
    predictors = {
        "model": F.col("predicted_category"),
        "baseline": F.lit(majority_class),
    }
    accuracies = [
        F.avg((F.col("category") == pred).cast("int")).alias(name)
        for name, pred in predictors.items()
    ]
    return predictions.where(in_split(TEST)).agg(*accuracies).first()


def learn_missing_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a category for every offer from its text, and log the test accuracy."""
    offers = materialize(
        get_labelled_offers(read_table(spark, data_dir, "book_records"))
    )
    model = CategoryModel(
        spark, f"{output_dir or new_scratch_path(spark, 'learning')}/category_model"
    )
    model.fit(offers.where(in_split(TRAIN)))
    predictions = materialize(model.predict(offers, "category", "split"))
    accuracy = evaluate_accuracy(predictions, model.commonest_category())
    log.info("accuracy on held-out offers: %s", accuracy.asDict())
    return predictions
