"""Ingest raw files into the input tables that the other jobs read.

Imports are incremental: each one appends to the existing tables and skips files already imported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.operators.joins import join_lookup
from shelfstar.operators.ordering import add_row_numbers
from shelfstar.operators.picking import get_earliest_rows
from shelfstar.schemas import LONG, RECORD_FIELDS, TABLES, TEXT, build_schema
from shelfstar.sources import files
from shelfstar.sources.page_files import list_page_files, list_site_mirror, with_html
from shelfstar.sources.record_lines import scan_record_files
from shelfstar.sources.scratch import materialize, new_scratch_path, scratch_scope
from shelfstar.sources.tables import Table

_REQUEST_KEY = ["run_id", "fetch_id", "url"]
_EXPORT_KEY = ["run_id", "source_file"]
_LINEAGE_COLUMNS = {"source_file": TEXT, "source_checksum": LONG}
_RECORDS_SCHEMA = build_schema(
    **{field.name: field.dataType for field in TABLES["book_records"]},
    **_LINEAGE_COLUMNS,
)
_BAD_LINES_SCHEMA = build_schema(
    run_id=LONG, outcome=TEXT, bad_line=TEXT, **_LINEAGE_COLUMNS
)


def import_page_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_url: str | None = None,
    run_id: int = 0,
) -> DataFrame:
    """Append a folder of saved HTML files to the ``crawl_pages`` table, and return the table.

    With ``base_url``, the folder is treated as a mirror of that site and imported as run
    ``run_id``; a page that has changed since it was imported into that run raises a ValueError.
    Without it, request metadata is parsed from each file name, and files whose names cannot be
    parsed are recorded in ``misnamed_files``.
    """
    folder = output_dir or new_scratch_path(spark, "imported")
    pages_table = Table(spark, f"{folder}/crawl_pages", TABLES["crawl_pages"]).create()
    misnamed_table = Table(
        spark, f"{folder}/misnamed_files", build_schema(path=TEXT)
    ).create()
    with scratch_scope(spark):
        if base_url:
            source_files = list_site_mirror(spark, data_dir, base_url, run_id)
        else:
            source_files = list_page_files(spark, data_dir)
        full_path = F.concat(F.lit(files.qualify_path(spark, data_dir)), "path").alias(
            "path"
        )
        misnamed_table.append(
            source_files.where(F.isnull("url"))
            .select(full_path)
            .subtract(misnamed_table.read())
        )
        requests = get_earliest_rows(
            source_files.where(F.isnotnull("url")), _REQUEST_KEY, ["path"]
        )
        pages_table.append(
            with_html(
                _filter_new_files(requests, pages_table, _REQUEST_KEY, "fetched_at"),
                data_dir,
            )
        )
    return pages_table.read()


def import_record_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, run_id: int = 0
) -> DataFrame:
    """Append a folder of JSON Lines files to the ``book_records`` and ``bad_lines`` tables.

    Returns the rows of both tables with their outcome. The files contain no scrape time or order,
    so records are assigned the import timestamp and the next ``seq`` values. A file that has
    changed since it was imported into the same run raises a ValueError.
    """
    folder = output_dir or new_scratch_path(spark, "imported")
    records_table = Table(spark, f"{folder}/book_records", _RECORDS_SCHEMA).create()
    bad_lines_table = Table(spark, f"{folder}/bad_lines", _BAD_LINES_SCHEMA).create()
    with scratch_scope(spark):
        run_id_column = F.lit(run_id).cast("bigint")
        lines = materialize(
            scan_record_files(spark, data_dir).withColumn("run_id", run_id_column)
        )
        checksum = F.sum(F.hash("bad_line", *RECORD_FIELDS)).alias("source_checksum")
        file_checksums = materialize(lines.groupBy(*_EXPORT_KEY).agg(checksum))

        def get_new_lines(table: Table, condition: str) -> DataFrame:
            new_files = _filter_new_files(
                file_checksums, table, _EXPORT_KEY, "source_checksum"
            )
            spread_by = ["bad_line", "book_url"]
            return join_lookup(
                lines.where(condition),
                new_files,
                _EXPORT_KEY,
                spread_by=spread_by,
                how="inner",
            )

        new_records = get_new_lines(records_table, "outcome = 'ok'")
        new_bad_lines = get_new_lines(bad_lines_table, "outcome != 'ok'")
        next_seq = records_table.read().agg(F.zeroifnull(F.max("seq")) + 1).first()[0]
        timestamped_records = new_records.withColumn(
            "scraped_at", F.current_timestamp()
        )
        bad_lines_table.append(new_bad_lines)
        records_table.append(add_row_numbers(timestamped_records, [], "seq", next_seq))
    valid_lines = records_table.read().select(
        F.lit("ok").alias("outcome"), *RECORD_FIELDS
    )
    rejected_lines = bad_lines_table.read().select("outcome", "bad_line")
    return rejected_lines.unionByName(valid_lines, allowMissingColumns=True)


def _filter_new_files(
    source_files: DataFrame, table: Table, key_columns: list[str], version_column: str
) -> DataFrame:
    """Return the files whose key is not yet in ``table``.

    Raises a ValueError if a file was already imported with a different ``version_column`` value.
    """
    if not table.batches():
        return source_files
    imported_versions = (
        table.read().groupBy(*key_columns).agg(F.max(version_column).alias("imported"))
    )
    joined = materialize(source_files.join(imported_versions, key_columns, "left"))
    if (
        changed := joined.where(F.col("imported") != F.col(version_column))
        .select(*key_columns)
        .first()
    ):
        raise ValueError(
            f"{changed.asDict()} has changed since its import; give it a new run"
        )
    return joined.where(F.isnull("imported")).drop("imported")
