"""Strict parsing of raw records from JSON Lines files.

Spark's JSON reader coerces numbers and arrays to strings in string fields, and ignores anything
after the first object on a line. This module reads each field as a variant to preserve its JSON
type, and requires each line to contain exactly one object.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from shelfstar.functions.numbers import coerce_count, int_or_default
from shelfstar.functions.text import first_matching_label
from shelfstar.schemas import RAW_RECORD_SCHEMA, RECORD_FIELDS, TEXT, build_schema
from shelfstar.sources import files

_TEXT_FIELDS = [field.name for field in RAW_RECORD_SCHEMA if field.dataType == TEXT]
_LINE_WITH_SENTINEL_SCHEMA = ArrayType(
    build_schema(**dict.fromkeys([*RECORD_FIELDS, "_seal"], VariantType()))
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def scan_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`parse_record_lines` on all UTF-8 files under a folder, adding ``source_file``."""
    lines = spark.read.text(
        files.literal(folder), lineSep="\n", recursiveFileLookup=True
    )
    lines_with_source = lines.select("value", "_metadata.file_path").toDF(
        "line", "source_file"
    )
    return parse_record_lines(lines_with_source)


def parse_record_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` into an ``outcome`` and either the 15 fields or ``bad_line``.

    The outcome is ``ok``, ``malformed``, or ``wrong_type`` if a string field has another JSON type.
    Other input columns are passed through.
    """
    line = F.col("line")
    # Wrap the line in an array, followed by its own hash as a sentinel. The sentinel parses as the
    # second of two elements only if the line is exactly one JSON value.
    sentinel = F.xxhash64(line)
    wrapped = F.concat(
        F.lit("["), line, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed_df = lines.where(F.trim(line) != "").select(
        "*",
        F.from_json(wrapped, _LINE_WITH_SENTINEL_SCHEMA, _STRICT_JSON_OPTIONS).alias(
            "parts"
        ),
    )

    record = F.get("parts", 0)
    sentinel_matches = (
        F.get("parts", 1)["_seal"].try_cast("bigint").eqNullSafe(sentinel)
    )
    is_single_object = sentinel_matches & line.rlike(r"\A\s*\{")
    type_errors = [
        ~_json_type(record[name]).isin("STRING", "VOID") for name in _TEXT_FIELDS
    ]
    outcome = first_matching_label(
        {
            "malformed": ~is_single_object,
            "wrong_type": F.greatest(*type_errors),
            "ok": F.lit(True),
        }
    )

    values = {name: record[name].try_cast("string") for name in RECORD_FIELDS}
    is_int_or_str = _json_type(record["no_of_reviews"]).isin("BIGINT", "STRING")
    values["no_of_reviews"] = int_or_default(
        F.when(is_int_or_str, F.trim(values["no_of_reviews"]))
    )
    values["available_quantity"] = coerce_count(values["available_quantity"])
    is_valid = F.col("outcome") == "ok"
    return parsed_df.withColumn("outcome", outcome).select(
        "outcome",
        F.when(~is_valid, line).alias("bad_line"),
        *(F.when(is_valid, value).alias(name) for name, value in values.items()),
        *lines.drop("line").columns,
    )


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)
