"""Compact the small files that incremental loads leave in month partitions, sorting rows by member."""

import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, struct, xxhash64

from erario import storage
from erario.runtime import run_in_parallel, create_small_df
from erario.schema import INTEGER, MEMBER_ID, MONTH_KEY, MONTH_COLUMNS, Month, to_ddl
from erario.sources.tables import MONTH_PARTITION_COLUMNS, MonthlyTable, month_folder

TARGET_FILE_BYTES = 128 << 20

_MARKER = "_COMPACTED"


def compact(
    table: MonthlyTable,
    months: Iterable[Month] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[Month]:
    """Compact ``months`` (default: all) into files of up to roughly ``file_bytes`` and return the months rewritten.

    Rows are sorted by member, nulls first, within and across a partition's files, so a query for one member can
    skip most files. Partitions unchanged since their last compaction are skipped. Rewritten partitions are
    committed together once all are staged, so an interrupted run neither loses nor duplicates rows.
    """
    table.swap.finish()
    existing_months = table.months()
    selected_months = (
        existing_months
        if months is None
        else sorted(set(months) & set(existing_months))
    )
    months_to_compact = [
        month
        for month in selected_months
        if not _is_compacted(table, month, file_bytes)
    ]
    stage = table.swap.new_stage()
    run_in_parallel(
        table.spark,
        *(
            partial(_rewrite_partition, table, month, stage, file_bytes)
            for month in months_to_compact
        ),
    )
    table.swap.commit(stage, [month_folder(*month) for month in months_to_compact])
    return months_to_compact


def describe_layout(table: MonthlyTable) -> DataFrame:
    """Return the number of ``files`` in each non-empty month and whether they are ``clustered`` (sorted by member)."""
    if not table.months():
        return create_small_df(
            table.spark, {**MONTH_COLUMNS, "clustered": "boolean", "files": INTEGER}
        )
    reader = table.spark.read.schema(
        to_ddl(dict.fromkeys([MEMBER_ID, *MONTH_PARTITION_COLUMNS], INTEGER))
    )
    rows = reader.parquet(table.path, pathGlobFilter="*.parquet").select(
        *(
            col(partition_column).alias(column)
            for partition_column, column in zip(MONTH_PARTITION_COLUMNS, MONTH_KEY)
        ),
        "_metadata.file_name",
        "_metadata.row_index",
        # Wrap the id in a struct so that null compares as the smallest value.
        struct(MEMBER_ID).alias("member"),
    )
    previous_member = lag("member").over(
        Window.partitionBy("file_name", *MONTH_KEY).orderBy("row_index")
    )
    previous_file_max = lag("last").over(
        Window.partitionBy(*MONTH_KEY).orderBy("file_name")
    )
    return (
        rows.withColumn("falls", previous_member > col("member"))
        .groupBy("file_name", *MONTH_KEY)
        .agg(
            bool_or("falls").alias("falls"),
            F.min("member").alias("first"),
            F.max("member").alias("last"),
        )
        .withColumn("falls", col("falls") | (previous_file_max > col("first")))
        .groupBy(*MONTH_KEY)
        .agg((count_if("falls") == 0).alias("clustered"), count("*").alias("files"))
    )


def _is_compacted(table: MonthlyTable, month: Month, file_bytes: int) -> bool:
    folder = f"{table.path}/{month_folder(*month)}"
    return storage.read_text(
        table.spark, f"{folder}/{_MARKER}"
    ) == _compaction_fingerprint(table, folder, file_bytes)


def _compaction_fingerprint(table: MonthlyTable, folder: str, file_bytes: int) -> str:
    return f"{file_bytes} {storage.get_folder_version(table.spark, folder)}"


def _rewrite_partition(
    table: MonthlyTable, month: Month, stage: str, file_bytes: int
) -> None:
    source_path, staging_path = (
        f"{root}/{month_folder(*month)}" for root in (table.path, stage)
    )
    _, size_bytes = storage.get_disk_usage(table.spark, source_path)
    rows = table.spark.read.parquet(source_path, mergeSchema=True)
    # Salt by source file position so even one member's identical rows can span files, deterministically on retry.
    salt = xxhash64("_metadata.file_name", "_metadata.row_index").alias("_place")
    repartitioned = rows.select("*", salt).repartitionByRange(
        max(1, math.ceil(size_bytes / file_bytes)), MEMBER_ID, "_place"
    )
    repartitioned.drop("_place").sortWithinPartitions(MEMBER_ID).write.parquet(
        staging_path
    )
    storage.write_text(
        table.spark,
        f"{staging_path}/{_MARKER}",
        _compaction_fingerprint(table, staging_path, file_bytes),
    )
