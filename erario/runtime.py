"""Scratch storage, intermediate tables and concurrency helpers for multi-step jobs."""

import io
import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from typing import Any
from uuid import uuid4
from zipfile import ZipFile

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from erario import storage
from erario.schema import Columns, to_ddl

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark does not create file splits smaller than this, even when cores are idle.
MIN_SPLIT_BYTES = 4 << 20
# Compressed input size that justifies a separate task when per-row processing is expensive.
BUSY_TASK_BYTES = 128 << 10

_RUN_FOLDER = f"erario-{uuid4().hex}"
_APPLICATIONS_WITH_PACKAGE: set[str] = set()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. Its contents are deleted when the application exits."""
    run_folder = f"{_shared_folder(spark).rstrip('/')}/{_RUN_FOLDER}"
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, run_folder)
    if not file_system.exists(hadoop_path):
        # This per-run folder, created here, is the only one that the library ever marks for deletion.
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
    return f"{run_folder}/{label}-{uuid4().hex[:12]}"


def _shared_folder(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python tasks can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _APPLICATIONS_WITH_PACKAGE:
        return
    with ZipFile(buffer := io.BytesIO(), "w") as archive:
        pending = [(__package__, resources.files(__package__))]
        for name, entry in pending:
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{scratch_folder(spark, __package__)}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(storage.uri(spark, path))
    _APPLICATIONS_WITH_PACKAGE.add(sc.applicationId)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so that it is computed only once.

    The table survives executor loss. Unlike a checkpoint, it supports column pruning and gives the
    optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def largest_input_bytes(rows: DataFrame) -> int:
    """Return the size of the largest input to ``rows``. Unlike the plan estimate, it is not inflated by joins."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def repartition_small_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input that is too small for Spark to split across cores. Larger inputs are not shuffled."""
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = largest_input_bytes(rows)
    num_tasks = min(num_cores, input_bytes // BUSY_TASK_BYTES)
    num_splits = 1 + input_bytes // MIN_SPLIT_BYTES
    return rows.repartition(num_tasks, *keys) if num_tasks > 2 * num_splits else rows


def create_small_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame of metadata such as months or snapshots, using Arrow to avoid Python workers."""
    rows = list(rows)
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    )
    return spark.createDataFrame(table, to_ddl(columns))


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
