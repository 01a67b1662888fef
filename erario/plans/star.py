"""The star schema: four dimensions and a fact table, joined on natural keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from erario.functions.measures import (
    EXPENSE_COUNT,
    MEMBER_COUNT,
    spending_rollup_aggregates,
    spending_aggregates,
)
from erario.operators.joins import lookup
from erario.schema import (
    CATEGORY,
    FACT_TABLE,
    GOLD_TABLES,
    MEMBER_ID,
    MEMBER_LABELS,
    MEMBER_TABLE,
    MONTH_KEY,
    SUPPLIER_ID,
)


def member_dimension(members: DataFrame) -> DataFrame:
    """Return the distinct member rows, including members without expenses."""
    return members.select(*GOLD_TABLES[MEMBER_TABLE]).distinct()


def party_dimension(members: DataFrame) -> DataFrame:
    """Return the distinct parties that have members."""
    return _distinct_values(members, "sigla_partido")


def supplier_dimension(expenses: DataFrame) -> DataFrame:
    """Return the distinct tax id and name pairs, without normalisation. One tax id can have several names."""
    return _distinct_values(expenses, SUPPLIER_ID, "nome_fornecedor")


def category_dimension(expenses: DataFrame) -> DataFrame:
    """Return the distinct expense categories, without normalisation."""
    return _distinct_values(expenses, CATEGORY)


def build_fact_table(expenses: DataFrame) -> DataFrame:
    """Return all expense rows, unfiltered, in the published column order."""
    return expenses.select(*GOLD_TABLES[FACT_TABLE])


def member_labels(members: DataFrame) -> DataFrame:
    """Return the deduplicated name, party and state for each non-null member id."""
    return (
        members.select(MEMBER_ID, *MEMBER_LABELS)
        .filter(col(MEMBER_ID).isNotNull())
        .distinct()
    )


def add_member_labels(totals: DataFrame, members: DataFrame) -> DataFrame:
    """Left join member labels to ``totals``, which is already aggregated by member and so has no key skew."""
    return totals.join(member_labels(members), MEMBER_ID, "left")


def join_members(expenses: DataFrame, members: DataFrame) -> DataFrame:
    """Left join member labels to expenses, setting ``member_found`` to false for unmatched rows."""
    labels = member_labels(members).withColumn("member_found", lit(True))
    return lookup(expenses, labels, [MEMBER_ID]).fillna({"member_found": False})


def monthly_metrics(expenses: DataFrame, members: DataFrame) -> DataFrame:
    """Compute spending, active member count and unmatched expense count per reference month.

    An expense is unmatched if its member is not in ``members``.
    """
    known_members = members.select(MEMBER_ID, lit(True).alias("known")).distinct()
    member_totals = (
        expenses.groupBy(*MONTH_KEY, MEMBER_ID)
        .agg(*spending_aggregates())
        .join(known_members, MEMBER_ID, "left")
    )
    unmatched_count = F.sum(when(col("known"), 0).otherwise(col(EXPENSE_COUNT))).alias(
        "unmatched_expenses"
    )
    return member_totals.groupBy(*MONTH_KEY).agg(
        *spending_rollup_aggregates(),
        count(MEMBER_ID).alias(MEMBER_COUNT),
        unmatched_count
    )


def _distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df.select(*columns).distinct()
