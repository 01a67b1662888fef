"""Queries that build, update and publish the Silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from erario.functions.measures import EXPENSE_COUNT, NET_TOTAL
from erario.jobs import publish, reprocess, transform
from erario.jobs.gold import read_fact
from erario.plans.cleaning import parse_records
from erario.queries.sandbox import (
    LOADED_AT,
    create_empty_lake,
    create_empty_warehouse,
    failure_logged,
    restore_expenses,
    restore_silver,
    restore_lake,
)
from erario.runtime import run_in_parallel
from erario.schema import EXPENSES, MONTH_KEY, Month
from erario.sources.bronze import BronzeTables


def coerce_expense_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw expense into typed columns, before snapshot selection and deduplication."""
    return parse_records(
        BronzeTables(spark, data_dir).records(EXPENSES.name), EXPENSES
    ).drop("registro")


def silver_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver members: one typed row per id from the latest snapshot."""
    lake = create_empty_lake(spark)
    with failure_logged():
        transform.build_members(BronzeTables(spark, data_dir), lake, LOADED_AT)
    return lake.members.read()


def silver_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver expenses: one typed row per month and key from that month's latest snapshot."""
    lake = create_empty_lake(spark)
    transform.build_expenses(BronzeTables(spark, data_dir), lake, LOADED_AT)
    return lake.expenses.read()


def silver_from_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver expenses from the archive. A month with any malformed file is rejected entirely."""
    archive = restore_lake(spark, data_dir, "bronze_arquivos")
    lake = create_empty_lake(spark)
    with failure_logged():
        transform.import_archived_expenses(archive.root, lake, LOADED_AT)
    return lake.expenses.read()


def silver_members_from_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver members from the latest folder of JSON array files. Return no rows if any is malformed."""
    lake = create_empty_lake(spark)
    with failure_logged():
        transform.build_members(restore_lake(spark, data_dir).bronze, lake, LOADED_AT)
    return lake.members.read()


def sink_silver_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite monthly partitions with their latest snapshots and return the totals per month."""
    lake = create_empty_lake(spark)
    restore_expenses(lake, data_dir)
    replaced_months = transform.build_expenses(
        BronzeTables(spark, data_dir), lake, LOADED_AT
    )
    totals_df = reprocess.get_month_totals(
        lake.expenses.read(), dict.fromkeys(replaced_months, reprocess.REPLACED)
    )
    return totals_df.select(
        *MONTH_KEY,
        (col("status") == reprocess.REPLACED).alias("replaced"),
        NET_TOTAL,
        EXPENSE_COUNT
    )


def upsert_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshots into the stored expenses, retaining claims withdrawn at the source."""
    lake = create_empty_lake(spark)
    restore_expenses(lake, data_dir)
    return transform.merge_expenses(BronzeTables(spark, data_dir), lake, LOADED_AT)


def quarantine_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records into Silver and return the quarantined ones with their raw text and failed rules."""
    lake = create_empty_lake(spark)
    transform.build_expenses_with_quarantine(
        BronzeTables(spark, data_dir), lake, LOADED_AT
    )
    return lake.quarantine.read()


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts before and after cleaning for each Silver table and month."""
    bronze = BronzeTables(spark, data_dir)
    lake = create_empty_lake(spark)
    with failure_logged():
        run_in_parallel(
            spark,
            lambda: transform.build_expenses(bronze, lake, LOADED_AT),
            lambda: transform.build_members(bronze, lake, LOADED_AT),
        )
    return transform.reconcile_row_counts(bronze, lake)


def reprocess_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a validated rebuild from Bronze and return each month's status and fact table totals."""
    lake = create_empty_lake(spark)
    warehouse = create_empty_warehouse(spark)
    restore_silver(lake, data_dir)
    statuses = reprocess.reprocess(
        BronzeTables(spark, data_dir), lake, warehouse, LOADED_AT
    )
    return reprocess.get_month_totals(read_fact(warehouse), statuses)


def publish_layers(
    spark: SparkSession, data_dir: str, year: int = LOADED_AT.year
) -> DataFrame:
    """Publish the full lake, republish one year's expenses, and return record counts per destination folder."""
    bronze = BronzeTables(spark, data_dir)
    full_lake = create_empty_lake(spark).create()
    year_lake = create_empty_lake(spark).create()
    destination = create_empty_lake(spark)
    snapshots = bronze.snapshots_with_records()
    run_in_parallel(
        spark,
        lambda: full_lake.bronze.write_from(bronze, snapshots),
        lambda: restore_silver(full_lake, data_dir),
    )
    run_in_parallel(
        spark,
        lambda: publish.publish(full_lake, destination),
        lambda: year_lake.bronze.write_from(
            bronze, [snapshot for snapshot in snapshots if snapshot.year == year]
        ),
        lambda: year_lake.expenses.replace(
            full_lake.expenses.read(Month(year, 1).through(Month(year, 12)))
        ),
    )
    publish.publish(year_lake, destination)
    return publish.build_inventory(destination)
