"""Queries that replay an exported table through a streaming job in micro-batches and return its sink table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from erario.runtime import scratch_folder
from erario.sources import exports
from erario.sources.tables import MonthlyTable, Table
from erario.streaming import monitors, tables
from erario.streaming.files import Schedule, replay

SinkTable = Table | tables.MergingTable
StreamingJob = Callable[[DataFrame, SinkTable, Schedule], StreamingQuery]


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver expenses from a stream of raw records that may arrive out of order."""
    table = tables.expense_table(spark, scratch_folder(spark, "expenses"))
    return _backfill(tables.maintain_expenses, data_dir, "bronze_despesas", table).drop(
        "posicao"
    )


def stream_member_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every member ever listed, with their latest attributes and when they were first and last seen."""
    table = tables.member_table(spark, scratch_folder(spark, "members"))
    return _backfill(tables.maintain_members, data_dir, "bronze_deputados", table).drop(
        "posicao"
    )


def stream_new_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an append-only notification feed with one row per expense."""
    feed = MonthlyTable(spark, scratch_folder(spark, "feed"), tables.FEED_COLUMNS)
    return _backfill(tables.announce_expenses, data_dir, "bronze_despesas", feed)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per snapshot as records arrive instead of after the load."""
    table = Table(spark, scratch_folder(spark, "quality"), monitors.QUALITY_COLUMNS)
    return _backfill(monitors.monitor_quality, data_dir, "bronze_despesas", table)


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly totals incrementally."""
    table = Table(
        spark, scratch_folder(spark, "monthly-totals"), monitors.MONTHLY_COLUMNS
    )
    return _backfill(monitors.track_monthly_totals, data_dir, "despesas", table).drop(
        monitors.LAST_BATCH
    )


def stream_party_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending per party and state incrementally."""
    table = Table(spark, scratch_folder(spark, "party-spend"), monitors.PARTY_COLUMNS)
    job = partial(monitors.track_party_spend, members=exports.members(spark, data_dir))
    return _backfill(job, data_dir, "despesas", table).drop(monitors.LAST_BATCH)


def stream_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate API request outcomes in ten-minute windows."""
    table = Table(spark, scratch_folder(spark, "api-health"), monitors.HEALTH_COLUMNS)
    return _backfill(monitors.monitor_api, data_dir, "api_despesas", table)


def _backfill(
    job: StreamingJob, data_dir: str, source_name: str, table: SinkTable
) -> DataFrame:
    spark = table.spark
    stream_df = replay(
        exports.table(spark, data_dir, source_name), scratch_folder(spark, "arrivals")
    )
    job(
        stream_df, table, Schedule(scratch_folder(spark, "progress"))
    ).awaitTermination()
    return table.read()
