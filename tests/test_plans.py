"""Tests for row ordering, physical plan properties and plans used only for large inputs."""

import re

import pytest

from erario.plans import cleaning
from erario.queries import catalog, gold
from erario.queries.sandbox import LOADED_AT
from erario.schema import EXPENSES
from erario.sources.bronze import BronzeTables
from tests.support import assert_matches_sql, sort_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "report", [gold.report_members, gold.report_categories, gold.report_suppliers]
)
def test_reports_are_sorted_by_total_descending_with_nulls_last(spark, awkward, report):
    totals = [(row.total_valor_liquido,) for row in report(spark, awkward).collect()]
    assert totals == sort_rows(totals)[::-1]


def test_monthly_report_is_sorted_chronologically_with_nulls_first(spark, awkward):
    months = [
        (row.ano, row.mes) for row in gold.report_monthly(spark, awkward).collect()
    ]
    assert months == sort_rows(months)


def test_cleaning_parses_json_once_in_jvm_and_deduplicates_before_single_shuffle(
    spark, awkward, plan_of
):
    bronze = BronzeTables(spark, awkward)
    plan = plan_of(
        cleaning.clean(
            bronze.read(EXPENSES.name, bronze.latest_expenses()), EXPENSES, LOADED_AT
        )
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Exchange") == 1 and operators.index(
        "WindowGroupLimit"
    ) < operators.index("Exchange")
    assert plan.count("from_json") == 1 and "Python" not in plan
    assert re.search(r"PushedFilters: .*dt_carga", plan)


def test_member_ranking_prunes_columns_and_aggregates_before_join(
    spark, awkward, plan_of
):
    plan = plan_of(gold.vw_ranking_deputados(spark, awkward))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert "ReadSchema: struct<id_deputado:bigint,valor_liquido:decimal(18,2)>" in plan
    assert operators[:2] == ["Scan", "HashAggregate"]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        "amount_outliers",
        "dropped_duplicates",
        "join_fact_members",
        "party_spend_as_of",
        "refund_matching",
        "supplier_centrality",
        "supplier_entities",
        "supplier_pareto",
        "upsert_expenses",
    ],
)
def test_large_input_plans_match_reference_sql(spark, awkward, query):
    assert_matches_sql(catalog()[query](spark, awkward), query, awkward)
