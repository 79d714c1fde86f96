"""Helpers for building small test corpora. All text in this directory is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Column names that operators add or use internally, plus one that needs quoting.
COLLIDING_NAMES = (
    "row key size order count digest pool spread leads found number times draw fingerprint"
    " shard slot score spans n_tokens n_words toxic label _slice _row _piece odd.name"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate random words in a sequence that is unlikely to overlap with another seed's."""
    rng = random.Random(seed)
    word_chars = (
        rng.choices("abcdeéfghilmnorst", k=rng.randint(2, 7)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples; trailing values are optional."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long text, duplicate rows and IDs."""
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\r\n\x0b\x0c", "en", ""),
        (4, "One", None, "a"),
        (5, "ONE two", "en", None),
        (6, "Straße 😀 naïve café 日本語 \x00 end", "de", "é"),
        (7, prose(7, 40_000), "en", "a"),
        (8, "x" * 30_000, "en", "b"),
        (9, prose(9, 60), "en", "b"),
        (9, prose(9, 60), "en", "b"),
        (10, prose(10, 50), "en", "b"),
        (10, prose(11, 50), "en", "a"),
        (None, prose(9, 60), "en", "b"),
        (None, prose(12, 30), "en", None),
        (-(2**62), prose(13, 20), "en", "Z"),
    ]


def with_colliding_columns(docs_df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``COLLIDING_NAMES``, with the column name as its value."""
    return docs_df.withColumns({name: F.lit(name) for name in COLLIDING_NAMES})


def preserves_colliding_columns(
    result_df: DataFrame, replaced: tuple[str, ...] = ()
) -> bool:
    """Return whether names are unique and colliding columns not in ``replaced`` are unchanged."""
    expected_names = [name for name in COLLIDING_NAMES if name not in replaced]
    has_unique_columns = len(set(result_df.columns)) == len(result_df.columns)
    distinct_rows = (
        result_df.select(*(f"`{name}`" for name in expected_names)).distinct().collect()
    )
    return has_unique_columns and [list(row) for row in distinct_rows] == [
        expected_names
    ]


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows) -> list[tuple]:
    """Return a DataFrame or iterable of rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
