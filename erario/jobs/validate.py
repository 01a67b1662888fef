"""Data quality checks that Silver must pass before it is published."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from erario.errors import MissingDataError
from erario.functions.months import in_months
from erario.operators.checks import enforce_checks
from erario.plans import quality
from erario.runtime import run_in_parallel
from erario.schema import EXPENSES, MEMBERS, Month
from erario.sources.lake import Lake
from erario.sources.tables import collect_months


def validate_members(lake: Lake) -> None:
    """Validate the stored members, raising an error that lists every failed check."""
    enforce_checks(
        quality.member_report(lake.spark, lake.members.as_stored()), MEMBERS.name
    )


def validate_expenses(lake: Lake, months: Sequence[Month]) -> None:
    """Validate the stored expenses for ``months``. Log warnings and raise all errors in a single exception."""
    if not months:
        raise MissingDataError("there is no expense month to check")
    enforce_checks(build_expense_quality_report(lake, months), EXPENSES.name)


def build_expense_quality_report(lake: Lake, months: Sequence[Month]) -> DataFrame:
    """Build the quality report for the stored ``months``.

    Each month is validated using the schema of its own files. Months with the same schema are checked together.
    """
    dfs_by_month = dict(
        zip(
            months,
            run_in_parallel(
                lake.spark, *(partial(lake.expenses.as_stored, [m]) for m in months)
            ),
        )
    )
    months_by_schema: dict[tuple, list[Month]] = {}
    for month, df in dfs_by_month.items():
        months_by_schema.setdefault(() if df is None else tuple(df.dtypes), []).append(
            month
        )

    def build_report(group: list[Month]) -> DataFrame:
        df = (
            dfs_by_month[group[0]]
            if len(group) == 1
            else lake.expenses.as_stored(group)
        )
        return quality.expense_report(lake.spark, df, group)

    return reduce(DataFrame.union, map(build_report, months_by_schema.values() or [[]]))


def require_months(expenses: DataFrame, months: Sequence[Month]) -> None:
    """Raise if any of ``months`` has no rows in ``expenses``."""
    if missing_months := sorted(
        set(months) - set(collect_months(expenses.filter(in_months(months))))
    ):
        raise MissingDataError(
            f"no stored expenses for {', '.join(map(str, missing_months))}"
        )
