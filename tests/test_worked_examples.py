"""Test queries on small synthetic inputs against results calculated by hand from each query's requirements."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from erario.queries import catalog
from erario.schema import AMOUNT_COLUMNS
from tests.made_up_tables import build_response_body, build_request_log, write_tables
from tests.support import collect_sorted_rows

COLUMN_ALIASES = {
    "member": "id_deputado",
    "supplier": "cnpj_cpf_fornecedor",
    "kind": "tipo_despesa",
    "gross": "valor_documento",
    "net": "valor_liquido",
    "cut": "valor_glosa",
}
DAYS = [date(2025, 2, day) for day in (1, 2, 3, 4)]


def build_expense(month: int = 1, **fields) -> dict:
    load_metadata = {
        "ano_referencia": 2025,
        "mes_referencia": month,
        "data_carga": datetime(2025, 6, 1, tzinfo=timezone.utc),
    }
    row = {
        "ano": 2025,
        "mes": month,
        **load_metadata,
        **{COLUMN_ALIASES.get(name, name): value for name, value in fields.items()},
    }
    return row | {
        name: Decimal(str(row[name]))
        for name in AMOUNT_COLUMNS
        if row.get(name) is not None
    }


def snapshots(entity: str, *daily_records: list[dict]) -> dict[str, list[dict]]:
    """Build bronze tables with one snapshot per record list, taking load dates from ``DAYS`` in order."""
    month = (
        {"ano_referencia": 2025, "mes_referencia": 1} if entity == "despesas" else {}
    )
    rows = [
        {**month, "dt_carga": day, "registro": json.dumps(record)}
        for day, records in zip(DAYS, daily_records)
        for record in records
    ]
    snapshot_listing = [
        {"caminho": str(day), "entidade": entity, **month, "dt_carga": day}
        for day in DAYS[: len(daily_records)]
    ]
    return {
        f"bronze_{entity}": [
            {"posicao": position, **row} for position, row in enumerate(rows)
        ],
        "bronze_cargas": snapshot_listing,
    }


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query: str, **tables: list[dict]) -> list[tuple]:
        rows = collect_sorted_rows(
            catalog()[query](spark, write_tables(tmp_path, tables))
        )
        return [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def test_member_history_opens_version_on_reappearance_but_not_on_email_change(result):
    ana, bia = (
        {"id": member_id, "nome": name, "siglaPartido": "P"}
        for member_id, name in ((1, "Ana"), (2, "Bia"))
    )
    ana_new_party = {**ana, "siglaPartido": "Q"}
    daily_records = (
        [ana, ana_new_party, bia],
        [{**ana, "email": "a@example.org"}],
        [ana_new_party, bia, {"nome": "no id"}],
    )
    assert result("member_history", **snapshots("deputados", *daily_records)) == [
        (1, DAYS[0], DAYS[2], "Ana", "P", None),
        (1, DAYS[2], None, "Ana", "Q", None),
        (2, DAYS[0], DAYS[1], "Bia", "P", None),
        (2, DAYS[2], None, "Bia", "P", None),
    ]


def test_member_monthly_trend_fills_gaps_and_resets_ytd_total(result):
    rows = [
        build_expense(12, ano_referencia=2024, member=1, net=30),
        *[build_expense(2, member=1, net=3)] * 2,
        build_expense(net=9),
    ]
    assert result(
        "member_monthly_trend", despesas=[*rows, build_expense(3, member=1, net=-3)]
    ) == [
        (1, 2024, 12, 30, None, 30.0, 30),
        (1, 2025, 1, 0, -30, 15.0, 0),
        (1, 2025, 2, 6, 6, 12.0, 6),
        (1, 2025, 3, -3, -9, 1.0, 3),
    ]


def test_member_rank_in_state_handles_ties_and_even_count_median(result):
    members = [
        {"id_deputado": member_id, "sigla_uf": "XA" if member_id < 5 else None}
        for member_id in (1, 1, 2, 3, 4, 5)
    ]
    rows = [
        build_expense(member=member_id, net=net)
        for member_id, net in enumerate([9, 9, 4, 1, 99, 99], 1)
    ]
    assert result("member_rank_in_state", despesas=rows, deputados=members) == [
        (2025, member_id, "XA", net, 4, rank, 6.5)
        for member_id, net, rank in [(1, 9, 1), (2, 9, 1), (3, 4, 3), (4, 1, 4)]
    ]


def test_orphan_expenses_use_name_from_first_record_in_latest_snapshot(result):
    bronze = snapshots(
        "deputados",
        [{"id": 2, "nome": "old"}],
        [{"id": "2", "nome": "Bia"}, {"id": 2}, {"nome": "?"}],
    )
    rows = [
        build_expense(member=1, net=1),
        build_expense(member=2, net=5),
        build_expense(member=2),
        build_expense(member=3),
        build_expense(net=-2),
    ]
    assert result(
        "orphan_expenses", despesas=rows, deputados=[{"id_deputado": 1}, {}], **bronze
    ) == [
        (None, -2, 1, None, None),
        (2, 5, 2, DAYS[1], "Bia"),
        (3, None, 1, None, None),
    ]


def test_supplier_turnover_has_no_retention_or_churn_across_empty_month(result):
    suppliers_by_month = {
        1: ["a", "b", ""],
        2: ["a", "a", "c"],
        3: ["b"],
        5: ["b", "d"],
    }
    rows = [
        build_expense(month, supplier=supplier)
        for month, suppliers in suppliers_by_month.items()
        for supplier in suppliers
    ]
    assert result("supplier_turnover", despesas=rows) == [
        (2025, 1, 2, 2, 0, 0, 0),
        (2025, 2, 2, 1, 1, 0, 1),
        (2025, 3, 1, 0, 0, 1, 2),
        (2025, 5, 2, 1, 0, 1, 0),
    ]


def test_supplier_concentration_ignores_refunds_and_missing_suppliers(result):
    rows = [
        build_expense(supplier=supplier, net=net)
        for supplier, net in [("a", 3), ("a", 3), ("b", 2), ("b", -2), ("", 50)]
    ]
    assert result("supplier_concentration", despesas=rows) == [
        (2025, None, 8, 2, 0.75, 0.625)
    ]


def test_forecast_excludes_latest_month_and_zero_fills_months_without_spend(result):
    rows = [
        build_expense(1, kind="A", net=30),
        build_expense(2, kind="A", net=20),
        build_expense(4),
        build_expense(5, kind="A", net=999),
    ]
    expected = [
        ("A", 2025, 6, -20.0, -10.0),
        ("A", 2025, 7, -30.0, -10.0),
        ("A", 2025, 8, -40.0, -10.0),
    ]
    assert result("forecast_category_spend", despesas=rows) == expected


def test_spend_cube_distinguishes_null_party_from_subtotal(result):
    rows = [
        build_expense(member=1, kind="A", net=1),
        build_expense(member=1, kind="B", net=2),
        build_expense(member=2, kind="A"),
    ]
    cube = result(
        "spend_cube",
        despesas=rows,
        deputados=[{"id_deputado": 1, "sigla_partido": "P"}] * 2,
    )
    assert len(cube) == 4 * (3 + 2 + 2 + 1)
    assert [row for row in cube if row[0] in (11, 15)] == [
        (11, None, None, None, None, None, 1, 1),
        (11, None, "P", None, None, 3, 2, 1),
        (15, None, None, None, None, 3, 3, 2),
    ]


THREE_EXPENSE_SNAPSHOTS = snapshots(
    "despesas",
    [
        {"codDocumento": code, "valorLiquido": net}
        for code, net in [(1, 99), (1, 10), (2, 20)]
    ],
    [
        {"codDocumento": code, "valorLiquido": net}
        for code, net in [("1.0", "10.00"), (2, 25), (3, -5)]
    ],
    [],
)


def test_snapshot_diff_ignores_number_formatting_and_handles_empty_snapshot(result):
    assert [
        (row[2], row[6], *row[9:])
        for row in result("expense_snapshot_diff", **THREE_EXPENSE_SNAPSHOTS)
    ] == [
        (DAYS[1], 2, "changed", 20, 25),
        (DAYS[1], 3, "added", None, -5),
        (DAYS[2], 1, "removed", 10, None),
        (DAYS[2], 2, "removed", 25, None),
        (DAYS[2], 3, "removed", -5, None),
    ]


def test_monthly_restatements_compare_consecutive_loads(result):
    assert result("monthly_restatements", **THREE_EXPENSE_SNAPSHOTS) == [
        (2025, 1, DAYS[0], 30, 2, None, None),
        (2025, 1, DAYS[1], 30, 3, 1, 0),
        (2025, 1, DAYS[2], 0, 0, -3, -30),
    ]


def test_schema_drift_counts_top_level_fields_case_sensitively(result):
    report = result(
        "schema_drift_report",
        **snapshots("deputados", [{"id": "", "Id": {"nome": 1}}, {"id": None}, [1]]),
    )
    counts = {row[2]: row[3:] for row in report}
    assert len(counts) == 10
    assert [counts[name] for name in ("id", "Id", "nome")] == [
        (True, 1, 1, 1),
        (False, 1, 0, 2),
        (True, 0, 0, 3),
    ]


def test_coercion_failures_distinguish_missing_from_unparseable_values(result):
    records = [
        {},
        *(
            {"valorLiquido": value, "ano": value}
            for value in (None, "", "1,5", 3.105, " 12 ")
        ),
    ]
    counts = {
        row[3]: row[4:]
        for row in result("coercion_failures", **snapshots("despesas", records))
    }
    assert len(counts) == 11
    assert [counts[name] for name in ("valor_liquido", "ano", "mes")] == [
        (2, 2, 2),
        (2, 3, 1),
        (6, 0, 0),
    ]


def test_duplicate_receipts_exclude_instalments(result):
    claims = [
        ("1", 1, 7, 1),
        ("1", 1, 7, 2),
        ("2", 1, 8, 0),
        ("2", 1, 9, 0),
        ("2", None, 9, 0),
    ]
    claims += [("", 1, 1, 0), ("", 2, 2, 0)]
    receipt = {"supplier": "a", "data_documento": DAYS[0], "gross": 10}
    rows = [
        build_expense(
            num_documento=number,
            member=member_id,
            cod_documento=code,
            parcela=instalment,
            **receipt,
        )
        for number, member_id, code, instalment in claims
    ]
    assert result("duplicate_receipts", despesas=rows) == [
        ("a", "2", DAYS[0], 10, 3, 1, 20)
    ]


def test_shared_supplier_pairs_count_suppliers_with_at_most_twenty_members(result):
    members_by_supplier = {
        **dict.fromkeys("abcd", [1, 2, 21]),
        "of twenty": range(1, 21),
        "of twenty-one": range(1, 22),
    }
    rows = [
        build_expense(member=member_id, supplier=supplier)
        for supplier, member_ids in members_by_supplier.items()
        for member_id in member_ids
    ]
    assert result("shared_supplier_pairs", despesas=rows * 2) == [(1, 2, 5)]


def test_amount_reconciliation_sums_signed_differences_of_complete_rows(result):
    rows = [
        build_expense(gross=10, cut=disallowed, net=net)
        for disallowed, net in [(1, 9), (2, 7), (0, 13), (None, 10)]
    ]
    assert result("amount_reconciliation", despesas=rows) == [
        (2025, 1, None, 4, 1, 2, -2, 0.1)
    ]


def test_instalment_gaps_count_missing_numbers(result):
    instalments = [(7, 1), (7, 4), (7, 4), (8, 1), (8, 2), (9, 0), (None, 3)]
    rows = [
        build_expense(member=1, cod_documento=code, parcela=instalment, net=5)
        for code, instalment in instalments
    ]
    assert result("instalment_gaps", despesas=rows) == [(1, 7, 4, 2, 15, 3)]


def test_category_spellings_map_to_most_frequent_variant(result):
    rows = [
        build_expense(kind=category, net=1)
        for category in ("TÁXI AÉREO", "TÁXI AÉREO", "taxi  aereo.", "TÁXI", None)
    ]
    assert result("category_spellings", despesas=rows) == [
        ("TÁXI", "TÁXI", 1, 1),
        ("TÁXI AÉREO", "TÁXI AÉREO", 2, 2),
        ("taxi  aereo.", "TÁXI AÉREO", 1, 1),
    ]


def test_document_date_buckets_are_mutually_exclusive(result):
    document_dates = [
        "2025-06-02",
        "2025-06-01",
        "2025-02-01",
        "2025-01-31",
        "2024-10-01",
        "2024-09-30",
    ]
    rows = [
        build_expense(),
        *(
            build_expense(data_documento=date.fromisoformat(day))
            for day in document_dates
        ),
    ]
    assert result("document_date_check", despesas=rows) == [(2025, 1, 1, 1, 2, 1, 1, 1)]


def test_extraction_coverage_accounts_for_every_listed_member(result):
    member_requests = build_request_log(
        [
            {
                "corpo": build_response_body(
                    *({"id": member_id} for member_id in (1, 1, 2, 3, 4, 5))
                )
            }
        ]
    )
    response_bodies = {
        1: build_response_body({}),
        2: build_response_body(),
        3: None,
        9: build_response_body({}),
    }
    expense_requests = build_request_log(
        [
            {
                "endpoint": f"/deputados/{member_id}/despesas",
                "corpo": response_bodies[member_id],
            }
            for member_id in response_bodies
        ]
    )
    assert result(
        "extraction_coverage",
        api_deputados=member_requests,
        api_despesas=expense_requests,
    ) == [(2026, 3, 5, 1, 1, 1, 2, 1)]
