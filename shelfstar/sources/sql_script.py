"""Run multi-statement SQL scripts against tables registered as temporary views."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.operators.constraints import union_all

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT_RE = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)
_EMPTY_STATEMENT_RE = re.compile(rf"(?:{_COMMENT_PATTERN}|\s)*+", re.DOTALL)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def read_script(spark: SparkSession, path: str) -> str:
    """Read a script from any file system that Spark supports."""
    return "\n".join(
        row.value for row in spark.read.text(path, wholetext=True).collect()
    )


def split_statements(script: str) -> list[str]:
    """Split a script into statements, ignoring semicolons inside quotes and comments."""
    statements = _STATEMENT_RE.findall(script)
    return [
        stmt.strip() for stmt in statements if not _EMPTY_STATEMENT_RE.fullmatch(stmt)
    ]


def run_script(spark: SparkSession, script: str) -> list[DataFrame]:
    """Return one DataFrame per statement. Commands run eagerly in order; queries stay lazy."""
    statements = split_statements(script)
    if not statements:
        raise ValueError("the script holds no SQL statement")
    return [spark.sql(statement) for statement in statements]


def union_results_as_json(results: Sequence[DataFrame]) -> DataFrame:
    """Union results of any schema into one DataFrame of ``statement_no`` and ``row_json``."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json")
    return union_all(
        df.select(F.lit(statement_no).alias("statement_no"), row_json)
        for statement_no, df in enumerate(results, start=1)
    )
