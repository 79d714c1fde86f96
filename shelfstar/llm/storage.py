"""Model persistence, so a model can be trained once and applied to many corpora."""

import pickle

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelfstar.schemas import build_schema
from shelfstar.sources.tables import Table

_MODEL_SCHEMA = build_schema(pickled=BinaryType())


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a model returned by a ``fit_`` function as a new version under ``path``."""
    model_df = spark.range(1, numPartitions=1).select(
        F.lit(pickle.dumps(model)).alias("pickled")
    )
    Table(spark, path, _MODEL_SCHEMA).replace(model_df)


def load_model(spark: SparkSession, path: str):
    """Load the latest model under ``path``. Models are pickled, so only load ones you trust."""
    table = Table(spark, path, _MODEL_SCHEMA)
    if not table.exists():
        raise FileNotFoundError(f"no model is stored under {path}")
    return pickle.loads(table.read().first().pickled)
