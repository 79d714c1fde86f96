"""Shared fixtures for the Spark session and the test datasets."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfstar.operators import markup
from shelfstar.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables
from tests.support.settings import DATASET_NAMES, large_input_settings, get_scale_dir

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with large_input_settings(spark):
        yield


@pytest.fixture
def small_workers(spark, monkeypatch) -> None:
    """Reset the Arrow batch size to Spark's default and fail on HTML batches of 8 MiB or more."""
    original_pick = markup._pick_in_stretches

    def pick_with_memory_limit(batch, *args):
        if batch.get_total_buffer_size() >= 8 << 20:
            raise MemoryError("the task was sent too much HTML at once")
        return original_pick(batch, *args)

    monkeypatch.setattr(markup, "_pick_in_stretches", pick_with_memory_limit)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_scale_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=DATASET_NAMES)
def data_dir(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
