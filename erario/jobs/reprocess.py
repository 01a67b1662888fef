"""Rebuild Silver and Gold from Bronze without calling the API, for instance after the cleaning rules change."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from erario.errors import JobError
from erario.functions.measures import EXPENSE_COUNT, spending_aggregates
from erario.functions.months import in_months
from erario.jobs.gold import build_gold
from erario.jobs.staging import load_staging
from erario.jobs.transform import latest_expenses, latest_members
from erario.operators.checks import get_failed_errors
from erario.plans import quality
from erario.plans.cleaning import clean
from erario.runtime import run_in_parallel, materialize, create_small_df
from erario.schema import EXPENSES, MEMBERS, MONTH_KEY, MONTH_COLUMNS, TEXT, Month
from erario.sources.bronze import Bronze
from erario.sources.lake import Lake
from erario.sources.tables import cluster_by_month, collect_months
from erario.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPLACED = "replaced"
REJECTED = "rejected"
UNTOUCHED = "untouched"


def reprocess(
    bronze: Bronze, lake: Lake, warehouse: Warehouse, loaded_at: datetime
) -> dict[Month, str]:
    """Clean each month's latest snapshot, overwrite the months that pass validation, and rebuild staging and Gold.

    Quality checks run before Silver is written, so an invalid or malformed snapshot cannot overwrite valid data.
    If the members fail validation, every month is rejected. The quality reports are saved in the lake.
    Returns each month's status.
    """
    spark = lake.spark
    raw = latest_expenses(bronze, lake)
    months = raw.accepted

    def clean_and_validate_members() -> tuple[DataFrame, bool]:
        try:
            df = materialize(
                clean(latest_members(bronze, lake), MEMBERS, loaded_at), "members"
            )
        except JobError as error:
            log.error("%s", error)
            df = create_small_df(spark, MEMBERS.silver_columns)
        lake.member_checks.replace(quality.member_report(spark, df))
        return df, get_failed_errors(lake.member_checks.read()).isEmpty()

    def clean_and_validate_expenses() -> tuple[DataFrame, set[Month]]:
        df = materialize(clean(raw.records, EXPENSES, loaded_at), "expenses")
        lake.expense_checks.replace(quality.expense_report(spark, df, months))
        return df, set(months) - set(
            collect_months(get_failed_errors(lake.expense_checks.read(months)))
        )

    (members, members_valid), (expenses, valid_months) = run_in_parallel(
        spark, clean_and_validate_members, clean_and_validate_expenses
    )
    if members_valid:
        run_in_parallel(
            spark,
            lambda: lake.members.replace(members),
            lambda: lake.expenses.replace(
                cluster_by_month(expenses.filter(in_months(valid_months)), valid_months)
            ),
        )
    load_staging(lake, warehouse)
    build_gold(warehouse)
    replaced_months = valid_months if members_valid else ()
    return {
        month: REPLACED if month in replaced_months else REJECTED
        for month in sorted(months + raw.refused)
    }


def get_month_totals(expenses: DataFrame, statuses: Mapping[Month, str]) -> DataFrame:
    """Return the ``status`` and spending totals of each month that has rows or a status.

    Months missing from ``statuses`` are reported as ``untouched``.
    """
    rows = [(*month, status) for month, status in statuses.items()]
    status_df = create_small_df(
        expenses.sparkSession, {**MONTH_COLUMNS, "status": TEXT}, rows
    )
    totals_df = status_df.join(
        expenses.groupBy(*MONTH_KEY).agg(*spending_aggregates()),
        list(MONTH_KEY),
        "full",
    )
    return totals_df.fillna({"status": UNTOUCHED, EXPENSE_COUNT: 0})
