"""File system helpers built on the Hadoop API, so they work on any path Spark can write to."""

import re

from pyspark.sql import DataFrame, SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme, the form Spark uses for file paths."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names starting with ``prefix`` in ``folder``, or ``[]`` if it is absent."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if name.startswith(prefix))


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    filesystem, hadoop_path = get_filesystem_and_path(
        spark, f"{literal(folder)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename the staging directory ``draft`` to ``target``, failing if ``target`` exists."""
    filesystem, source = get_filesystem_and_path(spark, draft)
    _, destination = get_filesystem_and_path(spark, target)
    if filesystem.exists(destination):
        raise FileExistsError(target)
    filesystem.mkdirs(destination.getParent())
    if not filesystem.rename(source, destination):
        raise OSError(f"could not rename {draft} to {target}")


def is_input_within_size(df: DataFrame, size: int) -> bool:
    """Return whether the input files of ``df`` total at most ``size`` bytes.

    Returns ``False`` if the DataFrame has no input files, since its size is unknown.
    """
    spark = df.sparkSession
    to_uri = getattr(spark._jvm, "java.net.URI")
    paths = df.inputFiles()
    for path in paths:
        filesystem, hadoop_path = get_filesystem_and_path(spark, to_uri(path))
        size -= filesystem.getFileStatus(hadoop_path).getLen()
        if size < 0:
            return False
    return bool(paths)
