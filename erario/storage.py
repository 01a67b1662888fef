"""Directory-level operations on any Hadoop-compatible file system."""

import posixpath
from collections.abc import Iterable, Sequence
from contextlib import closing
from functools import lru_cache
from urllib.parse import quote

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Spark's placeholder for a null value in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return the Hadoop ``Path`` class and configuration, cached as JVM lookups are slower than most file operations."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, percent-encoded URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return quote(fs.makeQualified(hadoop_path).toUri().toString(), safe="%/:@")


def find_first_file(spark: SparkSession, folder: str, suffix: str) -> str | None:
    """Return the first file name in ``folder`` ending in ``suffix``, if any. The listing is lazy and non-recursive."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if (name := status.getPath().getName()).endswith(suffix) and status.isFile():
            return name
    return None


def get_disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under ``folder`` and their total size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return 0, 0
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def get_folder_version(spark: SparkSession, folder: str) -> str:
    """Return a version token that changes on every Spark write to ``folder``, as each write uses new file names."""
    fs, glob_path = resolve_hadoop_path(spark, f"{folder}/part-*")
    part_files = fs.globStatus(glob_path)
    return (
        f"{len(part_files)} {part_files[0].getPath().getName()}" if part_files else ""
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    make_folder(spark, posixpath.dirname(target))
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def list_folders(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths, relative to ``root``, of the directories matching a glob pattern."""
    fs, glob_path = resolve_hadoop_path(spark, f"{root}/{pattern}")
    paths = [
        status.getPath().toString()
        for status in fs.globStatus(glob_path) or ()
        if status.isDirectory()
    ]
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small binary file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def overwrite_partitions(
    df: DataFrame,
    root: str,
    file_format: str,
    partition_cols: Sequence[str],
    expected_partitions: Iterable[str] = (),
) -> None:
    """Write ``df`` partitioned by ``partition_cols`` using dynamic partition overwrite.

    Spark commits the new partitions only after every task succeeds, so a failed write leaves the old ones
    intact. Dynamic overwrite skips partitions with no new rows, so any such partition listed in
    ``expected_partitions`` is explicitly overwritten with an empty one.
    """
    spark = df.sparkSession
    old_versions = {
        path: get_folder_version(spark, path)
        for path in (f"{root}/{folder}" for folder in expected_partitions)
    }
    df.write.option("partitionOverwriteMode", "dynamic").save(
        root, file_format, "overwrite", list(partition_cols)
    )
    for path, old_version in old_versions.items():
        if get_folder_version(spark, path) == old_version:
            df.drop(*partition_cols).limit(0).write.save(path, file_format, "overwrite")
