"""Test datasets and their associated Spark settings."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from shelfstar.operators.joins import BROADCAST_LIMIT_SETTING

# Representative data, edge-case data (run with the large-input settings), and empty tables.
DATASET_NAMES = ["sample", "awkward", "empty"]


def get_scale_dir(name: str) -> str:
    """Return the test data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def large_input_settings(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and partition coalescing so small inputs use large-input code paths.

    Also change the session time zone, since results must not depend on it.
    """
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
