"""Read a directory of saved HTML files into the response table used for extraction.

Each response is one UTF-8 file whose path encodes all the request metadata::

    run-<run id>/<fetch id>-<status>-<epoch microseconds>-<percent-encoded URL>.html

A response with no body is an empty file with a ``.none`` extension instead. A name too long for the
file system may be split into subdirectories anywhere within the URL. There is no index to join, so
page contents are loaded without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.session import shuffle_partitions
from shelfstar.sources.folders import file_content, list_files

_EXTENSION_PATTERN = r"\.(?:html|none)\z"
_PAGE_PATH_PATTERN = rf"/run-(-?\d+)/(-?\d+)-(-?\d+)-(-?\d+)-(.*){_EXTENSION_PATTERN}"
_MAX_URL_SEGMENT_LENGTH = 180


def page_file_name() -> Column:
    """Build the relative file path for a response row."""
    encoded = F.replace(F.url_encode("url"), F.lit("*"), F.lit("%2A"))
    # Spark skips names that start with a dot or an underscore, so escape those at segment starts.
    chunked = F.regexp_replace(encoded, f"(.{{{_MAX_URL_SEGMENT_LENGTH}}})(?=.)", "$1/")
    escaped = F.replace(
        F.replace(chunked, F.lit("/."), F.lit("/%2E")), F.lit("/_"), F.lit("/%5F")
    )
    stem = F.concat_ws("-", "fetch_id", "status", F.unix_micros("fetched_at"), escaped)
    extension = F.when(F.isnull("html"), "none").otherwise("html")
    return F.format_string("run-%d/%s.%s", "run_id", stem, extension)


def list_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each response's request metadata and ``path``; ``url`` is null for malformed paths."""
    run_id, fetch_id, status, epoch_micros, url = (
        F.regexp_extract("path", _PAGE_PATH_PATTERN, group) for group in range(1, 6)
    )
    files_df = list_files(spark, folder).where(F.col("path").rlike(_EXTENSION_PATTERN))
    return files_df.select(
        fetch_id.try_cast("bigint").alias("fetch_id"),
        run_id.try_cast("bigint").alias("run_id"),
        F.when(run_id != "", F.try_url_decode(F.replace(url, F.lit("/")))).alias("url"),
        status.try_cast("int").alias("status"),
        F.timestamp_micros(epoch_micros.try_cast("bigint")).alias("fetched_at"),
        "path",
    )


def list_site_mirror(
    spark: SparkSession, folder: str, base_url: str, run_id: int
) -> DataFrame:
    """Like :func:`list_page_files`, but for a site mirror with paths relative to ``base_url``.

    Each HTML file is treated as a successful response fetched at the file's modification time.
    """
    url = F.concat(F.lit(base_url.rstrip("/")), "path")
    files_df = list_files(spark, folder).where(F.col("path").endswith(".html"))
    return files_df.select(
        F.xxhash64(F.lit(run_id), url).alias("fetch_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        url.alias("url"),
        F.lit(200).alias("status"),
        F.col("modified_at").alias("fetched_at"),
        "path",
    )


def with_html(files_df: DataFrame, folder: str) -> DataFrame:
    """Read the listed files into an ``html`` column, replacing invalid UTF-8 sequences."""
    spark, path = files_df.sparkSession, F.col("path")
    content = F.make_valid_utf8(file_content(spark, folder, path).cast("string"))
    # A fixed partition count stops AQE from coalescing: the listing is small, but the files aren't.
    repartitioned_df = files_df.repartition(shuffle_partitions(spark), path)
    return repartitioned_df.withColumn("html", F.when(path.endswith(".html"), content))
