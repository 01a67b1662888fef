"""Build the star schema and its views in the warehouse."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from erario.functions.measures import spending_rollup_aggregates
from erario.functions.months import in_months
from erario.plans import star
from erario.plans.views import VIEWS
from erario.runtime import run_in_parallel
from erario.schema import (
    EXPENSES,
    FACT_TABLE,
    GOLD_TABLES,
    MEMBER_TABLE,
    MEMBERS,
    MONTH_KEY,
    Month,
)
from erario.sources.warehouse import Warehouse

# Maps each dimension to its builder function and source staging table.
DIMENSIONS = {
    MEMBER_TABLE: (star.member_dimension, MEMBERS),
    "dim_partido": (star.party_dimension, MEMBERS),
    "dim_fornecedor": (star.supplier_dimension, EXPENSES),
    "dim_tipo_despesa": (star.category_dimension, EXPENSES),
}
TARGETS = ("tables", "views", "all")


def build_gold(warehouse: Warehouse, target: str = "all") -> None:
    """Create or replace the Gold layer from staging. ``target`` selects ``tables``, ``views`` or ``all``."""
    if target not in TARGETS:
        raise ValueError(f"target must be one of {', '.join(TARGETS)}")
    if target != "views":
        build_tables(
            warehouse,
            warehouse.table(MEMBERS.name),
            warehouse.table(EXPENSES.name),
            by_month=True,
        )
    if target != "tables":
        create_views(warehouse)


def build_tables(
    warehouse: Warehouse,
    members: DataFrame,
    expenses: DataFrame,
    by_month: bool = False,
) -> None:
    """Create or replace the four dimensions and the fact table. For ``by_month``, see :func:`write_fact`."""
    staging = {MEMBERS: members, EXPENSES: expenses}
    writes = [
        partial(warehouse.replace, name, build(staging[source]))
        for name, (build, source) in DIMENSIONS.items()
    ]
    run_in_parallel(
        warehouse.spark, partial(write_fact, warehouse, expenses, by_month), *writes
    )


def write_fact(
    warehouse: Warehouse, expenses: DataFrame, by_month: bool = False
) -> None:
    """Write the fact table, partitioned by reference month.

    Set ``by_month`` if the expenses are already clustered by month, as they are in staging. Otherwise they are
    rebalanced first, to avoid every task writing a small file to every partition.
    """
    fact_df = star.build_fact_table(expenses)
    warehouse.replace(
        FACT_TABLE, fact_df if by_month else fact_df.hint("rebalance", *MONTH_KEY)
    )


def read_fact(warehouse: Warehouse, months: Iterable[Month] | None = None) -> DataFrame:
    """Read the fact table in its published column order, pruning partitions to ``months`` if given."""
    fact_df = star.build_fact_table(warehouse.table(FACT_TABLE))
    return fact_df if months is None else fact_df.filter(in_months(months))


def create_views(warehouse: Warehouse) -> None:
    """Create or replace the analytical views without modifying the tables."""
    warehouse.require(FACT_TABLE, MEMBER_TABLE)
    tables = {
        "fact": warehouse.name(FACT_TABLE),
        "members": warehouse.name(MEMBER_TABLE),
    }
    view_tasks = [
        partial(warehouse.create_view, view, query.format(**tables))
        for view, query in VIEWS.items()
    ]
    run_in_parallel(warehouse.spark, *view_tasks)


def get_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row and column counts of each Gold table."""

    def get_size(name: str) -> DataFrame:
        df = warehouse.table(name)
        column_count = lit(len(df.columns)).alias("column_count")
        return df.agg(
            lit(name).alias("table_name"), count("*").alias("row_count"), column_count
        )

    return reduce(DataFrame.union, map(get_size, GOLD_TABLES))


def get_view_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, net total and expense count of each view.

    The net total and expense count match across views unless a view drops or duplicates expenses.
    """

    def get_totals(view: str) -> DataFrame:
        view_name = lit(view).alias("view_name")
        row_count = count("*").alias("row_count")
        return warehouse.table(view).agg(
            view_name, row_count, *spending_rollup_aggregates()
        )

    return reduce(DataFrame.union, map(get_totals, VIEWS))
