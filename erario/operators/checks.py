"""Declarative data quality checks, evaluated in batches to avoid one scan per check."""

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from erario.errors import QualityError

log = logging.getLogger(__name__)

ERROR = "error"
WARNING = "warning"
WHOLE_TABLE = "*"

REPORT_COLUMNS = {
    "check_name": "string",
    "column_name": "string",
    "severity": "string",
    "violations": "bigint",
    "passed": "boolean",
}


@dataclass(frozen=True)
class Check:
    """An aggregate expression that counts violations, with a fallback count for empty input."""

    name: str
    column: str
    violations: Column
    severity: str = ERROR
    when_empty: int = 0
    shuffles_rows: bool = False


def precomputed_check(name: str, violations: int) -> Check:
    """Create a table-level check whose violation count is known without scanning any rows."""
    return Check(name, WHOLE_TABLE, lit(violations), when_empty=violations)


def not_empty() -> Check:
    """Count one violation if there are no rows."""
    return Check("not_empty", WHOLE_TABLE, (count("*") == 0).cast("int"), when_empty=1)


def required_columns(required: Iterable[str], present: Collection[str]) -> Check:
    """Count one violation per missing required column."""
    return precomputed_check(
        "required_columns", sum(column not in present for column in required)
    )


def not_null(column: str, name: str = "not_null") -> Check:
    """Count one violation per null. Empty strings pass."""
    return Check(name, column, count_if(col(column).isNull()))


def equal_to(column: str, expected: Column, name: str) -> Check:
    """Count one violation per value that differs from ``expected``. Nulls pass."""
    return Check(name, column, count_if(col(column) != expected))


def not_negative(column: str, name: str, severity: str = ERROR) -> Check:
    """Count one violation per negative value."""
    return Check(name, column, count_if(col(column) < 0), severity)


def unique_key(key: Sequence[str]) -> Check:
    """Count one violation per duplicate after a key's first row. The struct makes nulls compare equal."""
    column = key[0] if len(key) == 1 else WHOLE_TABLE
    return Check(
        "unique_key",
        column,
        count("*") - count_distinct(struct(*key)),
        shuffles_rows=True,
    )


def evaluate(
    df: DataFrame, checks: Sequence[Check], groups: DataFrame | None = None
) -> DataFrame:
    """Evaluate every check, regardless of failures, and return one report row per check.

    If ``groups`` is given, ``df`` is grouped by its columns and each group is checked separately. Every
    listed group is reported even if it has no rows.
    """
    # Run distinct counts separately; otherwise the other aggregates would be shuffled with every distinct key.
    batches = [[check] for check in checks if check.shuffles_rows]
    batches.append([check for check in checks if not check.shuffles_rows])
    return reduce(
        DataFrame.union,
        (_evaluate_checks(df, batch, groups) for batch in batches if batch),
    )


def _evaluate_checks(
    df: DataFrame, checks: Sequence[Check], groups: DataFrame | None
) -> DataFrame:
    group_cols = groups.columns if groups is not None else []
    counts = df.groupBy(*group_cols).agg(
        array(*(check.violations.cast("bigint") for check in checks)).alias("counts")
    )
    if groups is not None:
        counts = counts.join(groups.distinct(), group_cols, "full")
    results = arrays_zip(
        lit([check.name for check in checks]).alias("check_name"),
        lit([check.column for check in checks]).alias("column_name"),
        lit([check.severity for check in checks]).alias("severity"),
        coalesce("counts", lit([check.when_empty for check in checks])).alias(
            "violations"
        ),
    )
    return counts.select(*group_cols, inline(results)).withColumn(
        "passed", col("violations") == 0
    )


def get_failed_errors(report: DataFrame) -> DataFrame:
    """Return the failed error-level checks, which block publication."""
    return report.filter(~col("passed") & (col("severity") == ERROR))


def enforce_checks(report: DataFrame, table: str) -> None:
    """Log the report's warnings, and raise :class:`QualityError` listing every failed error-level check."""
    group_cols = [column for column in report.columns if column not in REPORT_COLUMNS]
    failures = []
    for row in report.filter(~col("passed")).collect():
        group_label = "".join(f" {column}={row[column]}" for column in group_cols)
        message = f"{table}{group_label}: {row.check_name}({row.column_name}) has {row.violations} violation(s)"
        if row.severity == ERROR:
            failures.append(message)
        else:
            log.warning("%s", message)
    if failures:
        raise QualityError("; ".join(sorted(failures)))


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, row count and non-null count."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(name).alias("non_null"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
