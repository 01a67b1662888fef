"""List, read, write and copy files on the executors. Each file is one row, with its relative path in ``caminho``.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, so this module uses Arrow's
file systems, which require storage access on every executor.
"""

import posixpath
import re
import shutil
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario import storage
from erario.runtime import ship_package, create_small_df
from erario.schema import TEXT, Columns, to_ddl
from erario.session import temporarily

# A single task lists to this depth, which reaches a lake's month partitions. Those are then listed in parallel.
TOP_LEVELS = 3
# Maximum number of rows a task buffers before emitting a batch.
BATCH_ROWS = 10_000
# Batches of file content sent to and from Python are flushed once a file brings them to this size. Each worker
# holds several copies of a batch and retains that memory after its task finishes.
BATCH_BYTES = 1 << 20

_ENTRY_COLUMNS = {"caminho": TEXT, "is_file": "boolean"}


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a percent-encoded ``uri``, mapping ``s3a`` to Arrow's ``s3`` scheme."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class _SerializableFolder:
    """A folder handle that can be serialized and opened lazily on an executor."""

    def __init__(self, spark: SparkSession, path: str):
        self._uri = storage.uri(spark, path)
        self._opened: tuple[FileSystem, str] | None = None

    def entries(self, folder: str, max_depth: float) -> Iterator[dict]:
        """Yield the files up to ``max_depth`` levels below ``folder``, and the folders at that depth."""
        file_system, path = self._locate(folder)
        for entry in file_system.get_file_info(FileSelector(path)):
            relative_path = posixpath.join(folder, entry.base_name)
            if entry.is_file or max_depth == 1:
                yield {"caminho": relative_path, "is_file": entry.is_file}
            else:
                yield from self.entries(relative_path, max_depth - 1)

    def open(self, relative_path: str) -> pa.NativeFile:
        file_system, path = self._locate(relative_path)
        return file_system.open_input_stream(path, compression=None)

    def create(self, relative_path: str) -> pa.NativeFile:
        file_system, path = self._locate(relative_path)
        file_system.create_dir(posixpath.dirname(path))
        return file_system.open_output_stream(path, compression=None)

    def _locate(self, relative_path: str) -> tuple[FileSystem, str]:
        if ".." in relative_path.split("/"):
            raise ValueError(f"{relative_path} would be outside its root")
        file_system, base_path = self._opened = self._opened or resolve_file_system(
            self._uri
        )
        return file_system, posixpath.normpath(f"{base_path}/{relative_path}")


def listing(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] = ("",),
    recursive: bool = True,
) -> DataFrame:
    """List all files in the given ``folders`` under ``root``, including hidden and empty files."""
    source = _SerializableFolder(spark, root)

    def expand_folders(entries_df: DataFrame, max_depth: float) -> DataFrame:
        return _map_rows(
            entries_df,
            lambda row: (
                [row] if row["is_file"] else source.entries(row["caminho"], max_depth)
            ),
            _ENTRY_COLUMNS,
        )

    entries_df = create_small_df(
        spark, _ENTRY_COLUMNS, [(folder, False) for folder in folders]
    )
    entries_df = (
        expand_folders(
            _repartition_files(expand_folders(entries_df, TOP_LEVELS)), float("inf")
        )
        if recursive
        else expand_folders(entries_df, 1)
    )
    return entries_df.where("is_file").select("caminho")


def read(files_df: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column with the bytes of each file in ``files_df``."""
    source = _SerializableFolder(files_df.sparkSession, root)

    def read_file(row: dict) -> Iterator[dict]:
        with source.open(row["caminho"]) as stream:
            yield {**row, "content": stream.read()}

    return _map_rows(
        _repartition_files(files_df),
        read_file,
        {**dict(files_df.dtypes), "content": "binary"},
    )


def unpack(archive_df: DataFrame, root: str) -> None:
    """Restore a table of files to a folder: each ``conteudo`` is written to ``root/caminho`` in UTF-8."""
    storage.make_folder(archive_df.sparkSession, root)
    target = _SerializableFolder(archive_df.sparkSession, root)

    def write_file(row: dict) -> list[dict]:
        with target.create(row["caminho"]) as stream:
            stream.write(row["content"])
        return []

    # Cast to binary in Spark: a Python string could use four times the memory, and encoding it makes another copy.
    contents_df = archive_df.select(
        "caminho", archive_df["conteudo"].cast("binary").alias("content")
    )
    with temporarily(
        archive_df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    ):
        _map_rows(contents_df, write_file, {"caminho": TEXT}).write.save(
            format="noop", mode="append"
        )


def copy_files(files_df: DataFrame, root: str, targets: Sequence[str]) -> DataFrame:
    """Return ``files_df``, copying each file byte for byte when its row is evaluated.

    The ``target`` column is an index into ``targets``.
    """
    source, *destinations = (
        _SerializableFolder(files_df.sparkSession, path) for path in (root, *targets)
    )

    def copy_file(row: dict) -> list[dict]:
        with source.open(row["caminho"]) as input_stream, destinations[
            row["target"]
        ].create(row["caminho"]) as output_stream:
            shutil.copyfileobj(input_stream, output_stream, 1 << 20)
        return [row]

    return _map_rows(_repartition_files(files_df), copy_file, dict(files_df.dtypes))


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition by path. File listings are so small that Spark would otherwise process them in a single task."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "caminho"
    )


def _map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], columns: Columns
) -> DataFrame:
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        ):
            buffer.append(result)
            buffered_bytes += len(result.get("content", b""))
            if len(buffer) == BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)
