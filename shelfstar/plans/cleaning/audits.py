"""Data quality reports on raw records: duplicates, and what cleaning drops, imputes and repairs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.text import fingerprint
from shelfstar.operators.picking import deduplicate_rows
from shelfstar.operators.profiling import find_frequent_values
from shelfstar.plans.cleaning.records import (
    category_means,
    impute_and_repair,
    parse_amount_columns,
    drop_null_titles,
)
from shelfstar.schemas import AMOUNT_COLUMNS, RECORD_FIELDS
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize

PLACEHOLDER_CHECK_COLUMNS = (
    "title",
    "upc",
    "product_description",
    "book_thumbnail_url",
    "category",
)
PLACEHOLDER_FREQUENCY_ONE_IN = 500

_PASSTHROUGH_COLUMNS = (
    "book_url",
    "book_thumbnail_url",
    "product_description",
    "upc",
    "no_of_reviews",
)


def _deduplicate_and_parse_prices(records: DataFrame) -> DataFrame:
    """Keep the first copy of each record, parse its amounts and drop the passthrough columns.

    Those columns are only needed to detect duplicates, so their hash is shuffled instead.
    """
    hashed_df = records.select(
        "seq",
        "run_id",
        *RECORD_FIELDS,
        fingerprint(*_PASSTHROUGH_COLUMNS).alias("rest"),
    )
    deduplicated_df = deduplicate_rows(
        hashed_df.drop(*_PASSTHROUGH_COLUMNS), "seq", carried=["run_id"]
    )
    return materialize(parse_amount_columns(deduplicated_df.drop("rest")))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each group of duplicate raw records, with the copy that cleaning keeps.

    Raw values are compared, so records that differ only by an encoding error are not duplicates.
    """
    counts_per_run = (
        read_table(spark, data_dir, "book_records")
        .groupBy(fingerprint(*RECORD_FIELDS).alias("content"), "book_url", "run_id")
        .agg(
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
            F.count("*").alias("rows"),
        )
    )
    record_groups = counts_per_run.groupBy("content", "book_url").agg(
        F.min("first").alias("kept_seq"),
        F.max("last").alias("last_seq"),
        F.sum("rows").alias("copies"),
        F.count("*").alias("runs"),
    )
    return record_groups.where("copies > 1").select(
        "kept_seq", "last_seq", "book_url", "copies", "runs"
    )


def price_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every amount that cleaning overwrites, and whether an imputed category mean caused it.

    Review rows with ``from_mean`` set, where an imputed value has overridden the shop's own.
    """
    parsed_df = _deduplicate_and_parse_prices(
        drop_null_titles(read_table(spark, data_dir, "book_records"))
    )

    def build_repair_entry(field: str, from_mean: Column) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            F.col(f"{field}_replaced").alias("old_value"),
            F.col(field).alias("new_value"),
            from_mean.alias("from_mean"),
        )

    is_gross_imputed = F.col("price_incl_tax_filled")
    repairs = F.array(
        build_repair_entry("price_excl_tax", is_gross_imputed | F.col("tax_filled")),
        build_repair_entry("price", is_gross_imputed),
    )
    cleaned_df = impute_and_repair(parsed_df, category_means(parsed_df))
    return cleaned_df.select("seq", F.inline(repairs)).where(F.isnotnull("old_value"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per crawl run, what cleaning all records as one load drops, imputes and repairs.

    ``duplicates``, ``untitled`` and ``cleaned`` add up to ``records``. The next four columns count
    amounts (four per record), and the last two count repaired records.
    """
    records = read_table(spark, data_dir, "book_records")
    parsed_df = _deduplicate_and_parse_prices(records)
    has_title = F.isnotnull("title")

    def count_amounts_where(condition: Callable[[str], Column]) -> Column:
        return sum(F.count_if(condition(name)) for name in AMOUNT_COLUMNS)

    def count_parse_outcome(outcome: str) -> Column:
        return count_amounts_where(lambda name: F.col(f"{name}_outcome") == outcome)

    metrics = {
        "untitled": F.count_if(~has_title),
        "cleaned": F.count_if(has_title),
        "unknown_currency": count_parse_outcome("unknown_currency"),
        "unparsable": count_parse_outcome("unparsable"),
        "filled": count_amounts_where(lambda name: has_title & F.col(f"{name}_filled")),
        "null_amounts": count_amounts_where(lambda name: has_title & F.isnull(name)),
        "tax_mismatches": F.count_if(
            has_title & F.isnotnull("price_excl_tax_replaced")
        ),
        "price_mismatches": F.count_if(has_title & F.isnotnull("price_replaced")),
    }
    metrics_df = (
        impute_and_repair(parsed_df, category_means(drop_null_titles(parsed_df)))
        .groupBy("run_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    input_counts = records.groupBy("run_id").agg(F.count("*").alias("records"))
    duplicate_count = F.col("records") - F.col("untitled") - F.col("cleaned")
    return (
        input_counts.join(metrics_df, "run_id", "left")
        .fillna(0, list(metrics))
        .select("run_id", "records", duplicate_count.alias("duplicates"), *metrics)
    )


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent values, such as placeholder UPCs and cover images.

    A value is reported, with its exact count, if it appears in at least one in 500 records.
    """
    records = read_table(spark, data_dir, "book_records")
    frequent_df = find_frequent_values(
        records, PLACEHOLDER_CHECK_COLUMNS, PLACEHOLDER_FREQUENCY_ONE_IN
    )
    return frequent_df.withColumnRenamed("count", "estimate")
