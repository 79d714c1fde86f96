"""Build slowly changing dimension (SCD Type 2) history from repeated observations of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_versions(
    observations: DataFrame,
    key_col: str,
    timestamp_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Collapse consecutive observations with equal ``tracked_cols`` into SCD Type 2 versions.

    The input must have at most one observation per key and timestamp.
    """
    snapshots_df = observations.select(
        key_col, *tracked_cols, F.col(timestamp_col).alias("valid_from")
    )
    window = Window.partitionBy(key_col).orderBy("valid_from")
    tracked_values = F.struct(*tracked_cols)
    flagged_df = snapshots_df.withColumn(
        "changed", tracked_values != F.lag(tracked_values).over(window)
    )
    version = 1 + F.count_if("changed").over(window)
    versions_df = (
        flagged_df.withColumn("version", version.cast("int"))
        .groupBy(key_col, "version", *tracked_cols)
        .agg(
            F.min("valid_from").alias("valid_from"), F.count("*").alias("observations")
        )
    )
    valid_to = F.lead("valid_from").over(window)
    return versions_df.select(
        key_col,
        "version",
        *tracked_cols,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "observations",
    )
