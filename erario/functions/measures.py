"""Aggregate measures shared by most reports, aliased to their published column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from erario.schema import NET_AMOUNT, TOTAL_TYPE

NET_TOTAL = "total_valor_liquido"
EXPENSE_COUNT = "quantidade_despesas"
MEMBER_COUNT = "quantidade_deputados"


def sum_amount(amount: Column | str) -> Column:
    """Return the exact sum of an amount column, or null if it has no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null total with zero."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def spending_aggregates() -> list[Column]:
    """Return aggregate expressions for the net total and the expense count."""
    return [sum_amount(NET_AMOUNT).alias(NET_TOTAL), count("*").alias(EXPENSE_COUNT)]


def spending_rollup_aggregates() -> list[Column]:
    """Return expressions that roll up the output of :func:`spending_aggregates` to a coarser grain."""
    return [
        sum_amount(NET_TOTAL).alias(NET_TOTAL),
        coalesce(F.sum(EXPENSE_COUNT), lit(0)).alias(EXPENSE_COUNT),
    ]
