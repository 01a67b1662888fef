"""Load Silver into the warehouse's staging tables."""

import logging
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from erario.errors import MissingDataError
from erario.runtime import run_in_parallel
from erario.schema import EXPENSES, MEMBERS, Month
from erario.sources.lake import Lake
from erario.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLES = {
    MEMBERS.name: (MEMBERS.name,),
    EXPENSES.name: (EXPENSES.name,),
    "all": (MEMBERS.name, EXPENSES.name),
}
WRITE_MODES = ("truncate", "append", "if_empty")


class LoadResult(NamedTuple):
    """The outcome of a load and the resulting size of the staging table."""

    table_name: str
    write_mode: str
    accepted: bool
    row_count: int
    column_count: int


LOAD_RESULT_COLUMNS = dict(
    zip(LoadResult._fields, ("string", "string", "boolean", "bigint", "int"))
)


def load_staging(
    lake: Lake,
    warehouse: Warehouse,
    table: str = "all",
    months: Collection[Month] | None = None,
    mode: str = "truncate",
) -> list[LoadResult]:
    """Load ``deputados``, ``despesas`` or ``all`` from Silver, limiting expenses to ``months`` if given.

    ``truncate`` overwrites the table, ``append`` adds to it, and ``if_empty`` skips the load if the table has rows.
    """
    if table not in TABLES:
        raise ValueError(f"table must be one of {', '.join(TABLES)}")
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {', '.join(WRITE_MODES)}")

    if months is not None and (
        missing_months := sorted(set(months) - set(lake.expenses.months()))
    ):
        log.warning(
            "Silver has no expenses for %s", ", ".join(map(str, missing_months))
        )

    load_tasks = []
    for name in TABLES[table]:
        silver_table = lake.members if name == MEMBERS.name else lake.expenses
        if not silver_table.exists():
            raise MissingDataError(f"{silver_table.path} does not exist")
        df = lake.members.read() if name == MEMBERS.name else lake.expenses.read(months)
        load_tasks.append(partial(_load, warehouse, name, df, mode))
    return run_in_parallel(lake.spark, *load_tasks)


def _load(warehouse: Warehouse, table: str, rows: DataFrame, mode: str) -> LoadResult:
    if mode == "truncate" or not warehouse.exists(table):
        accepted = True
        row_count = warehouse.replace(table, rows)
    else:
        if accepted := mode == "append" or warehouse.table(table).isEmpty():
            warehouse.append(table, rows)
        row_count = warehouse.table(table).count()
    result = LoadResult(
        table, mode, accepted, row_count, len(warehouse.table(table).columns)
    )
    log.log(logging.INFO if accepted else logging.WARNING, "%s", result)
    return result
