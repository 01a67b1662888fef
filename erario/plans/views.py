"""Analytical view definitions.

Views are SQL templates over a ``{fact}`` and a ``{members}`` table, so the same definition can be
registered in the catalog or run directly on DataFrames. ``{members}`` must have one row per id.
"""

from pyspark.sql import DataFrame

from erario.functions.measures import EXPENSE_COUNT, MEMBER_COUNT
from erario.plans.star import member_labels
from erario.schema import (
    AMOUNT_COLUMNS,
    CATEGORY,
    MEMBER_ID,
    MEMBER_LABELS,
    NET_AMOUNT,
    SUPPLIER_ID,
    TOTAL_TYPE,
)


def _subtotals_sql(*keys: str) -> str:
    """Build a view's base subquery, which pre-aggregates the fact table by ``keys``. Spark prunes unused sums.

    Including the member id in the keys avoids join skew and allows counting members without DISTINCT.
    """
    sums = ", ".join(f"sum({amount}) AS {amount}" for amount in AMOUNT_COLUMNS)
    counts = f"count(*) AS expenses, count({NET_AMOUNT}) AS net_amounts"
    return f"(SELECT {', '.join(keys)}, {counts}, {sums} FROM {{fact}} GROUP BY ALL) AS spent"


def _view_sql(source: str, *measures: str, by: tuple[str, ...] = ()) -> str:
    group_by_clause = f" GROUP BY {', '.join(by)}" if by else ""
    return f"SELECT {', '.join(by + measures)} FROM {source}{group_by_clause}"


def _total_sql(amount: str) -> str:
    return f"cast(sum({amount}) AS {TOTAL_TYPE}) AS total_{amount}"


_SUPPLIER_COLUMNS = ("nome_fornecedor", SUPPLIER_ID)
_SPENDING_SQL = f"{_total_sql(NET_AMOUNT)}, sum(expenses) AS {EXPENSE_COUNT}"
_MEMBER_COUNT_SQL = f"count(spent.{MEMBER_ID}) AS {MEMBER_COUNT}"
# A decimal average is limited to six decimal places. Whole cents are exact as doubles, so dividing in cents
# gives the double closest to the true mean.
_MEAN_NET_SQL = (
    f"double(100 * sum({NET_AMOUNT})) / (100 * sum(net_amounts)) AS media_valor_liquido"
)
_MONTH_START_SQL = "CASE WHEN ano BETWEEN 1 AND 9999 AND mes BETWEEN 1 AND 12 THEN make_date(ano, mes, 1) END"
_MEMBER_JOIN_SQL = f"{_subtotals_sql(MEMBER_ID)} LEFT JOIN {{members}} AS member ON member.{MEMBER_ID} = spent.{MEMBER_ID}"

VIEWS = {
    # Use subqueries: with several distinct counts in one aggregation, Spark would expand every row once per count.
    "vw_kpis_gerais": _view_sql(
        _subtotals_sql(CATEGORY),
        f"coalesce(sum(expenses), 0) AS {EXPENSE_COUNT}",
        f"(SELECT count(DISTINCT {MEMBER_ID}) FROM {{fact}}) AS {MEMBER_COUNT}",
        f"(SELECT count(DISTINCT {SUPPLIER_ID}) FROM {{fact}}) AS quantidade_fornecedores",
        f"count({CATEGORY}) AS quantidade_tipos_despesa",
        *map(_total_sql, AMOUNT_COLUMNS),
        _MEAN_NET_SQL,
    ),
    "vw_ranking_deputados": _view_sql(
        _MEMBER_JOIN_SQL,
        _SPENDING_SQL,
        _MEAN_NET_SQL,
        by=(f"member.{MEMBER_ID}", *MEMBER_LABELS),
    ),
    "vw_ranking_partidos": _view_sql(
        _MEMBER_JOIN_SQL, _SPENDING_SQL, _MEMBER_COUNT_SQL, by=("sigla_partido",)
    ),
    "vw_ranking_ufs": _view_sql(
        _MEMBER_JOIN_SQL, _SPENDING_SQL, _MEMBER_COUNT_SQL, by=("sigla_uf",)
    ),
    "vw_ranking_fornecedores": _view_sql(
        _subtotals_sql(*_SUPPLIER_COLUMNS, MEMBER_ID),
        _SPENDING_SQL,
        _MEMBER_COUNT_SQL,
        by=_SUPPLIER_COLUMNS,
    ),
    "vw_ranking_tipos_despesa": _view_sql(
        _subtotals_sql(CATEGORY), _SPENDING_SQL, _MEAN_NET_SQL, by=(CATEGORY,)
    ),
    "vw_evolucao_mensal": _view_sql(
        _subtotals_sql("ano", "mes", MEMBER_ID),
        f"{_MONTH_START_SQL} AS data_referencia",
        _SPENDING_SQL,
        _MEMBER_COUNT_SQL,
        by=("ano", "mes"),
    ),
}


def evaluate(
    view_name: str, expenses: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Evaluate one of :data:`VIEWS` on DataFrames. The member, party and state rankings require ``members``."""
    tables = (
        {"fact": expenses}
        if members is None
        else {"fact": expenses, "members": member_labels(members)}
    )
    return expenses.sparkSession.sql(VIEWS[view_name], **tables)
