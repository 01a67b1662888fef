"""Scratch storage and a fixed load timestamp for running jobs as repeatable queries without side effects."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

from erario.errors import JobError
from erario.runtime import run_in_parallel, scratch_folder, repartition_small_input
from erario.schema import MONTH_KEY, Month
from erario.sources import exports, files
from erario.sources.lake import Lake
from erario.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# When the API responses were recorded, the months they cover, and the default month for a run.
LOADED_AT = datetime(2026, 5, 1, 12, tzinfo=timezone.utc)
LOAD_DAY = LOADED_AT.date()
RECORDED_MONTHS = (Month(2026, 2), Month(2026, 3), Month(2026, 4))
DEFAULT_MONTH = Month(2026, 3)


@contextmanager
def failure_logged() -> Iterator[None]:
    """Log and suppress a ``JobError`` so that the query can show that nothing was written."""
    try:
        yield
    except JobError as error:
        log.error("%s", error)


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake on scratch storage."""
    return Lake(spark, scratch_folder(spark, "lake"))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse on scratch storage."""
    return Warehouse(
        spark, f"erario_{uuid4().hex[:12]}", scratch_folder(spark, "warehouse")
    )


def restore_lake(
    spark: SparkSession, data_dir: str, archive: str = "lago_arquivos"
) -> Lake:
    """Restore the files of an exported ``archive`` into a new lake on scratch storage."""
    lake = create_empty_lake(spark).create()
    files.unpack(exports.table(spark, data_dir, archive), lake.root)
    return lake


def restore_expenses(lake: Lake, data_dir: str) -> None:
    """Write the exported expenses to the lake's monthly Silver partitions."""
    lake.expenses.replace(
        repartition_small_input(exports.expenses(lake.spark, data_dir), *MONTH_KEY)
    )


def restore_silver(lake: Lake, data_dir: str) -> None:
    """Write the exported members and expenses to the lake's Silver tables."""
    members_df = exports.members(lake.spark, data_dir)
    run_in_parallel(
        lake.spark,
        lambda: lake.members.replace(members_df),
        lambda: restore_expenses(lake, data_dir),
    )
