"""Maintain a monthly spending summary per member, refreshed incrementally by month."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.measures import spending_aggregates
from erario.functions.months import to_utc_date
from erario.plans.snapshots import deduplicated_amounts
from erario.runtime import create_small_df
from erario.schema import EXPENSES, MEMBER_ID, MONTH_KEY, Month
from erario.sources.bronze import Bronze
from erario.sources.lake import SUMMARY_VERSION_COLUMNS, Lake
from erario.sources.tables import cluster_by_month


def build_summary(expenses: DataFrame, lake: Lake) -> None:
    """Summarise every month in ``expenses``, using the UTC date of its latest load as the version."""
    latest_loads = (
        expenses.groupBy(*MONTH_KEY).agg(to_utc_date(F.max("data_carga"))).collect()
    )
    _summarise(
        expenses,
        lake,
        {Month(year, month): load_date for year, month, load_date in latest_loads},
        _versions(lake),
    )


def refresh_summary(bronze: Bronze, lake: Lake) -> list[Month]:
    """Recompute only the months whose latest snapshot is newer than their summary, and return those months."""
    versions = _versions(lake)
    new_snapshots = [
        snapshot
        for snapshot in bronze.latest_expenses()
        if snapshot.day > versions.get(snapshot.period, date.min)
    ]
    if new_snapshots:
        amounts_df = deduplicated_amounts(bronze.read(EXPENSES.name, new_snapshots))
        _summarise(
            amounts_df,
            lake,
            {snapshot.period: snapshot.day for snapshot in new_snapshots},
            versions,
        )
    return [snapshot.period for snapshot in new_snapshots]


def _versions(lake: Lake) -> dict[Month, date]:
    return {
        Month(year, month): load_date
        for year, month, load_date in lake.summary_versions.read().collect()
    }


def _summarise(
    expenses: DataFrame,
    lake: Lake,
    new_versions: Mapping[Month, date],
    old_versions: Mapping[Month, date],
) -> None:
    """Overwrite the summary for the months in ``new_versions`` and record their versions.

    Versions are written last, so a failure between the two writes only causes the months to be recomputed.
    """
    summary_df = expenses.groupBy(*MONTH_KEY, MEMBER_ID).agg(*spending_aggregates())
    lake.member_summary.replace(
        cluster_by_month(summary_df, new_versions), new_versions
    )
    version_rows = [
        (*month, load_date)
        for month, load_date in {**old_versions, **new_versions}.items()
    ]
    lake.summary_versions.replace(
        create_small_df(lake.spark, SUMMARY_VERSION_COLUMNS, version_rows).coalesce(1)
    )
