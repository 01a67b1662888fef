"""Sorted reports and precomputed dashboard tables."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, grouping, when

from erario.functions.measures import (
    EXPENSE_COUNT,
    MEMBER_COUNT,
    NET_TOTAL,
    spending_rollup_aggregates,
    spending_aggregates,
    sum_amount,
)
from erario.plans.star import add_member_labels
from erario.schema import (
    CATEGORY,
    MEMBER_ID,
    MEMBER_LABELS,
    MONTH_KEY,
    NET_AMOUNT,
    SUPPLIER_ID,
)


def total_net(expenses: DataFrame) -> DataFrame:
    """Return the grand total of net spending."""
    return expenses.agg(sum_amount(NET_AMOUNT).alias(NET_TOTAL))


def by_member_name(expenses: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate spending by member name, party and state, sorted by descending total.

    Different members with the same name, party and state are merged into one row.
    """
    member_totals = add_member_labels(
        expenses.groupBy(MEMBER_ID).agg(*spending_aggregates()), members
    )
    return _sort_by_total_desc(
        member_totals.groupBy(*MEMBER_LABELS).agg(*spending_rollup_aggregates()),
        *MEMBER_LABELS,
    )


def by_category(expenses: DataFrame) -> DataFrame:
    """Aggregate spending by category, sorted by descending total."""
    return _sort_by_total_desc(
        expenses.groupBy(CATEGORY).agg(*spending_aggregates()), CATEGORY
    )


def by_supplier(expenses: DataFrame) -> DataFrame:
    """Aggregate spending by supplier name and tax id, sorted by descending total."""
    supplier_cols = ("nome_fornecedor", SUPPLIER_ID)
    return _sort_by_total_desc(
        expenses.groupBy(*supplier_cols).agg(*spending_aggregates()), *supplier_cols
    )


def by_month(expenses: DataFrame) -> DataFrame:
    """Aggregate spending by the year and month stated on the records, in chronological order."""
    return (
        expenses.groupBy("ano", "mes").agg(*spending_aggregates()).orderBy("ano", "mes")
    )


def spend_cube(expenses: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate spending over all 16 grouping sets of year, party, state and category.

    ``rolled_up`` is a bitmask of the rolled-up columns: year = 8, party = 4, state = 2, category = 1.

    The cube is built in two stages of four grouping sets each. The first yields one row per member and
    cell. A member has one party and state, so the second can count members without a distinct aggregation.
    """
    year = "ano_referencia"
    party = "sigla_partido"
    state = "sigla_uf"
    base_totals = expenses.groupBy(MEMBER_ID, year, CATEGORY).agg(
        *spending_aggregates()
    )
    member_cube = _cube(base_totals, year, CATEGORY, within=[MEMBER_ID]).agg(
        (8 * grouping(year) + grouping(CATEGORY)).alias("level"),
        *spending_rollup_aggregates(),
    )
    full_cube = _cube(
        add_member_labels(member_cube, members),
        party,
        state,
        within=["level", year, CATEGORY],
    ).agg(
        (col("level") + 4 * grouping(party) + 2 * grouping(state)).alias("rolled_up"),
        *spending_rollup_aggregates(),
        count(MEMBER_ID).alias(MEMBER_COUNT),
    )
    return full_cube.select(
        "rolled_up",
        year,
        party,
        state,
        CATEGORY,
        NET_TOTAL,
        EXPENSE_COUNT,
        MEMBER_COUNT,
    )


def category_by_month(expenses: DataFrame) -> DataFrame:
    """Pivot net spending to one row per year and category, with one column per reference month."""
    monthly_totals = expenses.groupBy(*MONTH_KEY, CATEGORY).agg(
        F.sum(NET_AMOUNT).alias("net")
    )
    month_cols = [
        sum_amount(when(col("mes_referencia") == m, col("net"))).alias(f"mes_{m:02d}")
        for m in range(1, 13)
    ]
    return monthly_totals.groupBy("ano_referencia", CATEGORY).agg(
        *month_cols, sum_amount("net").alias(NET_TOTAL)
    )


def _cube(
    df: DataFrame, first_col: str, second_col: str, within: list[str]
) -> GroupedData:
    subsets = [[first_col, second_col], [first_col], [second_col], []]
    return df.groupingSets(
        [within + subset for subset in subsets], *within, first_col, second_col
    )


def _sort_by_total_desc(df: DataFrame, *tiebreakers: str) -> DataFrame:
    """Sort by descending net total with nulls last, then by ``tiebreakers``.

    The tiebreakers also let Spark spread many rows with the same total across partitions.
    """
    return df.orderBy(desc_nulls_last(NET_TOTAL), *tiebreakers)
