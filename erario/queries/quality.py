"""Data quality checks on the stored tables and audits of the raw source snapshots."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from erario.operators.checks import profile
from erario.plans import quality, snapshots
from erario.queries.sandbox import DEFAULT_MONTH
from erario.runtime import run_in_parallel
from erario.schema import EXPENSES, MEMBERS, Entity, Month
from erario.sources import exports
from erario.sources.bronze import BronzeTables

EXPECTED_MONTHS = tuple(Month(2024, 1).through(DEFAULT_MONTH))


def quality_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each data quality rule for the member table."""
    return quality.member_report(
        spark, exports.as_stored(spark, data_dir, MEMBERS.name)
    )


def quality_expenses(
    spark: SparkSession, data_dir: str, months: Sequence[Month] = EXPECTED_MONTHS
) -> DataFrame:
    """Return the result of each data quality rule for every month that is stored or listed in ``months``."""
    return quality.expense_report(
        spark, exports.as_stored(spark, data_dir, EXPENSES.name), months
    )


def check_dataset_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored months with their snapshots to show which months need loading."""
    expense_snapshots = BronzeTables(spark, data_dir).snapshots(EXPENSES.name)
    return quality.month_coverage(exports.expenses(spark, data_dir), expense_snapshots)


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate expense keys with the number of distinct rows for each."""
    return quality.find_duplicate_keys(exports.expenses(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in the member and expense tables."""
    member_profile_df, expense_profile_df = (
        profile(exports.table(spark, data_dir, entity.name)).select(
            lit(entity.name).alias("table_name"), "*"
        )
        for entity in (MEMBERS, EXPENSES)
    )
    return member_profile_df.union(expense_profile_df)


def document_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents per month whose date is missing, too late or far too early."""
    return quality.audit_document_dates(exports.expenses(spark, data_dir))


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map category spelling variants, which split the category reports, to their canonical spelling."""
    return quality.category_spellings(exports.expenses(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence of each JSON field per load date to detect API schema drift early."""
    return _audit_both_entities(snapshots.field_presence, BronzeTables(spark, data_dir))


def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per snapshot and typed column whether nulls come from missing source values or failed casts."""
    return snapshots.coercion_outcomes(
        BronzeTables(spark, data_dir).records(EXPENSES.name), EXPENSES
    )


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record dropped by deduplication, with the retained record and whether the two conflict."""
    return _audit_both_entities(
        snapshots.dropped_duplicates, BronzeTables(spark, data_dir)
    )


def expense_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level changes from each reload of a month, with the net amount before and after."""
    bronze = BronzeTables(spark, data_dir)
    expense_snapshots = bronze.snapshots(EXPENSES.name)
    return snapshots.expense_changes(
        bronze.read(EXPENSES.name, expense_snapshots), expense_snapshots
    )


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals that each load of a month would have published and the change from the previous load."""
    bronze = BronzeTables(spark, data_dir)
    expense_snapshots = bronze.snapshots(EXPENSES.name)
    return snapshots.restatements(
        bronze.read(EXPENSES.name, expense_snapshots), expense_snapshots
    )


def _audit_both_entities(
    audit: Callable[[DataFrame, Entity], DataFrame], bronze: BronzeTables
) -> DataFrame:
    audits = [
        partial(audit, bronze.records(entity.name), entity)
        for entity in (MEMBERS, EXPENSES)
    ]
    member_audit_df, expense_audit_df = run_in_parallel(bronze.spark, *audits)
    return member_audit_df.union(expense_audit_df)
