"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.texts import Texts
from shelfstar.operators.joins import join_lookup
from shelfstar.operators.picking import get_top_n_rows
from shelfstar.sources.scratch import materialize

Shared = TypeVar("Shared")

BATCH_BYTES = 2 * 1024 * 1024


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def sample_excerpt(text: Column, length: int) -> Column:
    """Take a training excerpt of up to ``length`` characters at an offset set by the text's hash."""
    num_offsets = F.greatest(F.length(text) - length + 1, F.lit(1))
    return F.substr(text, F.pmod(F.hash(text), num_offsets) + 1, F.lit(length))


def make_text_udf(
    func: Callable[[Texts], pa.Array], result_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to batches of texts of roughly equal byte size.

    Only the text is sent to Python. The UDF is deterministic but marked nondeterministic, so that
    Spark does not evaluate it a second time for a filter on its result.
    """

    def apply(array: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for texts in Texts.batches(array, batch_bytes)]
        )

    return F.arrow_udf(apply, result_type).asNondeterministic()


def broadcast_to_workers(spark: SparkSession, value: Shared) -> Callable[[], Shared]:
    """Broadcast an object of bounded size and return a getter to call from within tasks.

    All tasks in a Python worker share one instance, so any state it caches persists across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> Shared:
        cache = broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["loaded"]

    return get_value


def apply_with_temp_column(
    df: DataFrame, value: Column, transform: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    """Compute ``value`` once in a uniquely named column, apply ``transform``, then drop it."""
    temp_name = f"value_{uuid4().hex}"
    return transform(df.withColumn(temp_name, value), F.col(temp_name)).drop(temp_name)


def pack_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add ``extra_cols``, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"), *(v.alias(name) for name, v in extra_cols.items())
    )


def unpack_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_columns`, adding or overwriting ``extra_cols``."""
    row = F.col("row")
    for name, value in extra_cols.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span (``start`` and ``end`` in code points, sorted ascending) in ``text``.

    A span that starts inside the previous one only extends it. Spark locates a code point by
    scanning from the start of the string, so texts with spans are edited in Python, in one pass.
    """

    def to_edit(span: Column) -> Column:
        bounds = (span[name].alias(name) for name in ("start", "end"))
        return F.struct(*bounds, replacement(span).alias("replacement"))

    def apply(texts: pa.Array, edits: pa.Array) -> pa.Array:
        pairs = zip(texts, edits, strict=True)
        return pa.array(
            [
                _apply_edits(row_text.as_py(), row_edits.as_py())
                for row_text, row_edits in pairs
            ],
            pa.string(),
        )

    text_to_edit = F.when(F.size(spans) > 0, text)
    return F.coalesce(
        F.arrow_udf(apply, "string")(text_to_edit, F.transform(spans, to_edit)), text
    )


def _apply_edits(text: str | None, edits: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for edit in edits:
        if edit["start"] >= cursor:
            parts += [text[cursor : edit["start"]], edit["replacement"]]
        cursor = max(cursor, edit["end"])
    return "".join([*parts, text[cursor:]])


def bounded_sample(
    df: DataFrame, limit: int, by: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample up to ``limit`` distinct rows, per value of ``by`` if given.

    Rows are ranked by a content hash, added as ``draw``, so the sample does not depend on
    partitioning. Counting the rows first lets the scan filter out nearly all unsampled rows before
    the shuffle.
    """
    hashed_df = pack_columns(
        df,
        stratum=F.col(by) if by else F.lit(0),
        draw=F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 11)
        / float(2**53),
    )
    if by:
        stratum_counts = materialize(hashed_df.groupBy("stratum").count())
        counted_df = join_lookup(
            hashed_df, stratum_counts, ["stratum"], spread_by=["draw"], nulls_equal=True
        )
    elif (count := df.count()) > limit:
        counted_df = hashed_df.withColumn("count", F.lit(count))
    else:
        return unpack_columns(hashed_df.distinct(), draw=F.col("draw"))
    candidates_df = counted_df.where(
        F.col("draw") * F.col("count") < 1.2 * limit + 10
    ).distinct()
    sampled_df = get_top_n_rows(
        candidates_df, ["stratum"], [F.col("draw")], limit, "place"
    )
    return unpack_columns(sampled_df, draw=F.col("draw"))


def collect_sample(
    df: DataFrame, limit: int, by: str | None = None, seed: int = 0
) -> pa.Table:
    """Collect a :func:`bounded_sample` to the driver for training, in a deterministic order."""
    return bounded_sample(df, limit, by, seed).toArrow().sort_by("draw")
