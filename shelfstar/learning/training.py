"""Shared training helpers: train/test splitting and model persistence."""

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.sources.tables import publish_version

TRAIN, TEST = "train", "test"


def assign_split_by_upc(upc: Column) -> Column:
    """Hold out a quarter of the UPCs for testing, so that no product appears in both splits."""
    return F.when(upc.rlike(r"[0-3]\z"), TEST).otherwise(TRAIN)


def in_split(name: str) -> Column:
    """Return a predicate that matches rows in the given ``split``."""
    return F.col("split") == name


def fit_and_save(estimator: Estimator, examples: DataFrame, path: str) -> Model:
    """Fit a model, save it as the next version under ``path``, and return the reloaded model."""
    model = estimator.fit(examples)
    return type(model).load(publish_version(examples.sparkSession, path, model.save))
