"""Tests for the command-line interface."""

import pytest

from shelfstar import cli
from shelfstar.sources.inputs import read_table
from tests.support.compare import collect_rows
from tests.support.rows import make_timestamp, make_raw_record, write_tables


def test_job_writes_output_tables_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, book_records=[make_raw_record(1)])
    options = ["--output-dir", f"{tmp_path}/out", "--save", f"{tmp_path}/result"]
    arguments = cli.parse_arguments(
        ["load_staging", data_dir, "--load-time", "2024-05-01", *options]
    )
    cli.run_job(spark, arguments)
    saved_rows = collect_rows(spark.read.parquet(f"{tmp_path}/result"))
    assert [(row["id"], row["created_at"]) for row in saved_rows] == [
        (1, make_timestamp())
    ]
    assert collect_rows(read_table(spark, f"{tmp_path}/out", "raw_books")) == saved_rows


def test_prints_result_when_not_saved(spark, empty_dir, capsys):
    cli.run_job(spark, cli.parse_arguments(["price_agreement", empty_dir]))
    assert "net_equals_gross" in capsys.readouterr().out


def test_job_rejects_unsupported_options(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["price_bands", "tables", "--load-time", "2024-05-01"])
    assert "--load-time" in capsys.readouterr().err
