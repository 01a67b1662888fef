"""Tests for batch job quality gates, reruns and failure handling, using synthetic records."""

import json
from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from erario import cli
from erario.errors import (
    JobError,
    MalformedSnapshotError,
    MissingDataError,
    QualityError,
)
from erario.jobs import gold, staging, summary, transform, validate
from erario.jobs.refresh import MonthlyRefresh, refresh_from_bronze
from erario.jobs.reprocess import reprocess
from erario.operators.checks import enforce_checks, get_failed_errors
from erario.plans import quality
from erario.runtime import create_small_df
from erario.schema import EXPENSES, MEMBERS, Month
from erario.sources.api import RecordedApi
from erario.sources.files import unpack
from erario.sources.warehouse import Warehouse
from tests.made_up_tables import (
    build_response_body,
    build_raw_expense,
    write_request_logs,
)
from tests.support import (
    create_expenses_df,
    get_parquet_mtimes,
    write_bronze_snapshot,
    collect_sorted_rows,
)

MARCH, APRIL = Month(2026, 3), Month(2026, 4)
NOW = datetime(2026, 5, 1, 12, tzinfo=timezone.utc)


def write_bronze_expenses(lake, month: Month, *document_ids: int, **fields) -> None:
    records = [
        build_raw_expense(document_id, month=month, idDeputado=1, **fields)
        for document_id in document_ids
    ]
    write_bronze_snapshot(lake, EXPENSES, month, NOW.date(), map(json.dumps, records))


def write_bronze_members(lake, *members: dict) -> None:
    write_bronze_snapshot(lake, MEMBERS, None, NOW.date(), map(json.dumps, members))


@pytest.fixture
def recording(tmp_path) -> str:
    """Recorded API responses for one member: valid March data with a refund, and April data with a missing amount."""
    endpoint = "/deputados/1/despesas"
    expenses = [
        {
            "endpoint": endpoint,
            "corpo": build_response_body(
                build_raw_expense(1, 99),
                build_raw_expense(1, 10),
                build_raw_expense(2, -4),
            ),
        },
        {
            "endpoint": endpoint,
            "mes": 4,
            "corpo": build_response_body(build_raw_expense(3, "n/d", APRIL)),
        },
    ]
    members = [{"corpo": build_response_body({"id": 1, "nome": "Ana"})}]
    return write_request_logs(tmp_path / "api", members, expenses)


def test_failed_month_is_not_published_and_rerun_is_idempotent(
    recording, lake, published, warehouse
):
    march_refresh = MonthlyRefresh(
        RecordedApi(recording), lake, published, warehouse, MARCH, NOW
    )
    expected_ranking = [(1, "Ana", None, None, Decimal(6), 2, 3.0)]
    march_refresh.run()
    assert (
        collect_sorted_rows(warehouse.table("vw_ranking_deputados")) == expected_ranking
    )

    with pytest.raises(QualityError, match="amount_null"):
        replace(march_refresh, month=APRIL).run()
    assert (
        collect_sorted_rows(warehouse.table("vw_ranking_deputados")) == expected_ranking
    )

    replace(march_refresh, api=None).run(skip=["extract"])
    assert (
        collect_sorted_rows(warehouse.table("vw_ranking_deputados")) == expected_ranking
    )
    assert published.expenses.months() == [MARCH]
    assert [snapshot.period for snapshot in published.bronze.listing()] == [None, MARCH]


def test_resume_does_not_skip_failed_stage(recording, lake, published, warehouse):
    april_refresh = MonthlyRefresh(None, lake, published, warehouse, APRIL, NOW)
    with pytest.raises(MissingDataError, match="not been transformed"):
        april_refresh.run_stage("load")
    replace(april_refresh, api=RecordedApi(recording)).run_stage("extract")
    for _ in range(2):
        with pytest.raises(QualityError):
            april_refresh.resume()
    with pytest.raises(JobError, match="because quality failed"):
        april_refresh.run_stage("load")
    assert [result.status for result in april_refresh.progress()] == [
        "done",
        "done",
        "failed",
        "skipped",
        "skipped",
    ]
    assert not warehouse.exists(EXPENSES.name)


def test_rerunning_transform_does_not_bypass_quality_gate(
    recording, lake, published, warehouse
):
    april_refresh = MonthlyRefresh(
        RecordedApi(recording), lake, published, warehouse, APRIL, NOW
    )
    with pytest.raises(QualityError):
        april_refresh.run()
    april_refresh.run_stage("transform")
    with pytest.raises(JobError, match="quality has not passed"):
        april_refresh.run_stage("load")
    assert not warehouse.exists(EXPENSES.name) and not published.expenses.exists()


def test_silver_modified_after_validation_is_revalidated(
    recording, lake, published, warehouse
):
    march_refresh = MonthlyRefresh(
        RecordedApi(recording), lake, published, warehouse, MARCH, NOW
    )
    march_refresh.run(skip=["load", "gold"])
    write_bronze_members(lake, {"id": 1})
    transform.build_members(lake.bronze, lake, NOW)
    with pytest.raises(JobError, match="quality has not passed"):
        march_refresh.run_stage("load")
    with pytest.raises(QualityError, match="nome_deputado"):
        march_refresh.resume()


def test_partition_with_missing_column_fails_alone_or_with_other_months(spark, lake):
    months = [Month(2026, 2), MARCH, APRIL]
    for month in months:
        write_bronze_expenses(lake, month, 1)
    transform.build_expenses(lake.bronze, lake, NOW)
    partition_path = f"{lake.expenses.path}/ano=2026/mes=03"
    incomplete_table = (
        spark.read.parquet(partition_path).drop("nome_fornecedor").toArrow()
    )
    spark.createDataFrame(incomplete_table).write.parquet(partition_path, "overwrite")
    for selected_months in ([MARCH], months[:2], months[1:], months):
        failed_checks = get_failed_errors(
            validate.build_expense_quality_report(lake, selected_months)
        )
        assert collect_sorted_rows(failed_checks, "mes_referencia", "check_name") == [
            (3, "required_columns")
        ]


def write_bronze_files(lake, files: dict[str, str]) -> None:
    unpack(
        create_small_df(
            lake.spark, {"caminho": "string", "conteudo": "string"}, files.items()
        ),
        lake.bronze.root,
    )


JSON_ARRAY_FILES = {
    "deputados/dt_carga=2026-05-01/_deputados.json": '[{"id": 1, "nome": "Ana"}, {"id": 1, "nome": "second"}]',
    "despesas/ano=2026/mes=03/dt_carga=2026-05-01/10.json": json.dumps(
        [build_raw_expense(7, 1, idDeputado=1)], indent=2
    ),
    "despesas/ano=2026/mes=03/dt_carga=2026-05-01/9.json": json.dumps(
        [build_raw_expense(7, 2, idDeputado=1)]
    ),
    "despesas/ano=2026/mes=04/dt_carga=2026-05-01/.despesas.json": '[{"cut on purpose',
}


def test_standard_jobs_accept_json_array_snapshots(lake, published, warehouse):
    write_bronze_files(lake, JSON_ARRAY_FILES)
    MonthlyRefresh(None, lake, published, warehouse, MARCH, NOW).run(skip=["extract"])
    assert collect_sorted_rows(
        warehouse.table("vw_ranking_deputados"), "nome_deputado", "total_valor_liquido"
    ) == [("Ana", 2)]
    write_bronze_expenses(lake, Month(2026, 2), 1)
    status_by_month = reprocess(lake.bronze, lake, warehouse, NOW)
    assert status_by_month == {
        Month(2026, 2): "replaced",
        MARCH: "replaced",
        APRIL: "rejected",
    }
    with pytest.raises(MalformedSnapshotError, match="2026-04"):
        transform.build_expenses(lake.bronze, lake, NOW)


def test_malformed_members_snapshot_blocks_refresh_and_leaves_tables_unchanged(
    lake, published, warehouse
):
    write_bronze_files(lake, JSON_ARRAY_FILES)
    assert refresh_from_bronze(lake, published, warehouse, NOW) == {
        MARCH: "published",
        APRIL: "malformed",
    }
    write_bronze_files(lake, {"deputados/dt_carga=2026-05-02/blank.json": ""})
    assert refresh_from_bronze(lake, published, warehouse, NOW, [MARCH]) == {
        MARCH: "blocked"
    }
    with pytest.raises(MalformedSnapshotError, match="2026-05-02/blank.json"):
        transform.build_members(lake.bronze, lake, NOW)
    for members_df in (
        lake.members.read(),
        published.members.read(),
        warehouse.table("dim_deputado"),
    ):
        assert collect_sorted_rows(members_df, "nome_deputado") == [("Ana",)]


def test_if_empty_mode_loads_only_into_empty_table(spark, lake, warehouse):
    lake.expenses.replace(
        create_expenses_df(spark, {MARCH: [1], APRIL: [2, 3]}), [Month(2026, 2)]
    )
    months = (Month(2026, 2), APRIL, MARCH)
    loads = [
        staging.load_staging(lake, warehouse, EXPENSES.name, [month], "if_empty")[0]
        for month in months
    ]
    assert [(load.accepted, load.row_count) for load in loads] == [
        (True, 0),
        (True, 2),
        (False, 2),
    ]


def test_each_job_runs_standalone_from_cli(
    spark, recording, lake, published, warehouse, tmp_path, capsys
):
    lake_args = ["--lake", lake.root]
    warehouse_args = [
        "--warehouse",
        warehouse.location,
        "--database",
        warehouse.database,
    ]
    for expected_exit_code, argv in (
        (1, ["transform", *lake_args]),
        (
            0,
            [
                "extract-expenses",
                *lake_args,
                "--api",
                recording,
                "--month",
                "2026-03",
                "--loaded-at",
                "2026-05-01T23:00-03",
            ],
        ),
        (0, ["retry", *lake_args, "--api", recording]),
        (0, ["transform", *lake_args, "--table", "deputados"]),
        (1, ["validate", *lake_args]),
        (0, ["transform", *lake_args, "--strategy", "merge"]),
        (0, ["validate", *lake_args]),
        (0, ["summarise", *lake_args]),
        (0, ["compact", *lake_args]),
        (0, ["publish", *lake_args, "--published", published.root]),
        (0, ["load", "--lake", published.root, *warehouse_args]),
        (0, ["gold", *warehouse_args, "--target", "tables"]),
        (
            0,
            [
                "view",
                "vw_kpis_gerais",
                *warehouse_args,
                "--output",
                str(tmp_path / "kpis"),
            ],
        ),
        (0, ["report", "members", *warehouse_args]),
        (
            0,
            [
                "train",
                "category",
                *lake_args,
                "--model-path",
                str(tmp_path / "model"),
                "--held-out-from",
                "2027",
            ],
        ),
        (0, ["query", "source_paginated", "--tables", recording]),
    ):
        assert cli.main(argv) == expected_exit_code, argv
    assert {snapshot.day for snapshot in published.bronze.listing()} == {
        date(2026, 5, 2)
    }
    for totals_df in (
        spark.read.parquet(str(tmp_path / "kpis")),
        lake.member_summary.read(),
    ):
        assert collect_sorted_rows(totals_df, "total_valor_liquido") == [(Decimal(6),)]
    assert "Ana" in capsys.readouterr().out


def test_archive_import_skips_malformed_month(lake, tmp_path):
    files = {
        "deputados/dt_carga=2026-04-01/deputados.json": '[{"id": 1, "nome": "old"}]',
        "deputados/dt_carga=2026-05-01/deputados.json": '[{"id": 2, "nome": "first"}, {"id": 2, "nome": "second"}]',
        "despesas/ano=2026/mes=03/dt_carga=2026-05-01/despesas.json": json.dumps(
            [build_raw_expense(7)], indent=2
        ),
        "despesas/ano=2026/mes=04/dt_carga=2026-05-01/despesas.json": '[{"cut on purpose',
    }
    archive_path = str(tmp_path / "archive")
    unpack(
        create_small_df(
            lake.spark, {"caminho": "string", "conteudo": "string"}, files.items()
        ),
        archive_path,
    )
    assert (
        cli.main(["import-archive", "--archive", archive_path, "--lake", lake.root])
        == 1
    )
    assert collect_sorted_rows(lake.members.read(), "nome_deputado") == [("first",)]
    assert collect_sorted_rows(
        lake.expenses.read(), "mes_referencia", "cod_documento"
    ) == [(3, 7)]
    assert collect_sorted_rows(lake.malformed_files.read()) == [
        (2026, 4, list(files)[-1])
    ]


def test_quality_error_lists_all_failed_checks(spark, lake):
    with pytest.raises(QualityError, match="exists.*not_empty.*required_columns"):
        validate.validate_members(lake)
    members_df = create_small_df(
        spark,
        {"id_deputado": "bigint", "nome_deputado": "string"},
        [(None, ""), (None, "Ana")],
    )
    report_df = quality.member_report(spark, members_df)
    failed_checks = collect_sorted_rows(
        get_failed_errors(report_df), "check_name", "violations"
    )
    assert failed_checks == [
        ("not_null", 2),
        ("required_columns", 4),
        ("unique_key", 1),
    ]
    with pytest.raises(QualityError, match="not_null.*required_columns.*unique_key"):
        enforce_checks(report_df, MEMBERS.name)


def test_validation_warns_on_refunds_and_fails_on_missing_month(lake, caplog):
    write_bronze_expenses(lake, MARCH, 1, net=-5)
    transform.build_expenses(lake.bronze, lake, NOW)
    validate.validate_expenses(lake, [MARCH])
    assert "amount_negative(valor_liquido)" in caplog.text
    with pytest.raises(QualityError, match="mes_referencia=4: not_empty"):
        validate.validate_expenses(lake, [MARCH, APRIL])
    with pytest.raises(MissingDataError, match="for 2026-04$"):
        validate.require_months(lake.expenses.read(), [MARCH, APRIL])


def test_rerun_overwrites_silver_and_quarantine(lake):
    write_bronze_expenses(lake, MARCH, 1, tipoDespesa=None, ano=1999)
    transform.build_expenses_with_quarantine(lake.bronze, lake, NOW)
    assert (
        collect_sorted_rows(lake.quarantine.read(), "reasons"),
        lake.expenses.read().count(),
    ) == ([("period,category",)], 0)
    write_bronze_expenses(lake, MARCH, 1)
    transform.build_expenses_with_quarantine(lake.bronze, lake, NOW)
    assert (lake.quarantine.read().count(), lake.expenses.read().count()) == (0, 1)


def test_merge_is_idempotent_and_skips_months_without_source_rows(spark, lake):
    lake.expenses.replace(create_expenses_df(spark, {MARCH: [1, 1, 2, 2], APRIL: [9]}))
    april_mtimes = get_parquet_mtimes(lake.expenses.path, "ano=2026/mes=04")
    write_bronze_expenses(lake, MARCH, 2, 3)
    write_bronze_expenses(lake, APRIL)

    merged_df = transform.merge_expenses(lake.bronze, lake, NOW)
    actions = collect_sorted_rows(merged_df, "cod_documento", "action")
    assert actions == [
        (1, "kept"),
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
        (9, "kept"),
    ]
    assert all(
        "-replaced" in str(file) for file in get_parquet_mtimes(lake.versions)
    ), "the new month was written twice"
    stored_rows = collect_sorted_rows(lake.expenses.read())
    assert stored_rows == collect_sorted_rows(merged_df.drop("action"))
    transform.merge_expenses(lake.bronze, lake, NOW)
    assert collect_sorted_rows(lake.expenses.read()) == stored_rows
    assert get_parquet_mtimes(lake.expenses.path, "ano=2026/mes=04") == april_mtimes


def test_reprocess_rejects_all_months_when_member_validation_fails(
    spark, lake, warehouse
):
    write_bronze_members(lake, {"id": 1, "nome": "Ana"})
    write_bronze_expenses(lake, MARCH, 1)
    write_bronze_expenses(lake, APRIL)
    assert reprocess(lake.bronze, lake, warehouse, NOW) == {
        MARCH: "replaced",
        APRIL: "rejected",
    }
    assert collect_sorted_rows(
        get_failed_errors(lake.expense_checks.read()), "mes_referencia", "check_name"
    ) == [(4, "not_empty")]

    write_bronze_members(lake, {"id": 1})
    write_bronze_expenses(lake, MARCH, 2)
    assert set(reprocess(lake.bronze, lake, warehouse, NOW).values()) == {"rejected"}
    assert collect_sorted_rows(warehouse.table("dim_deputado"), "nome_deputado") == [
        ("Ana",)
    ]
    assert collect_sorted_rows(gold.read_fact(warehouse), "cod_documento") == [(1,)]


def test_summary_refresh_rewrites_stale_months_once(spark, lake):
    summary.build_summary(create_expenses_df(spark, {MARCH: [1], APRIL: [2]}), lake)
    april_mtimes = get_parquet_mtimes(lake.member_summary.path, "ano=2026/mes=04")
    write_bronze_expenses(lake, MARCH, 1, 2, 2)
    assert summary.refresh_summary(lake.bronze, lake) == [MARCH]
    assert summary.refresh_summary(lake.bronze, lake) == []
    assert collect_sorted_rows(
        lake.member_summary.read(), "mes_referencia", "quantidade_despesas"
    ) == [(3, 2), (4, 1)]
    assert (
        get_parquet_mtimes(lake.member_summary.path, "ano=2026/mes=04") == april_mtimes
    )


def test_views_reflect_rebuild_and_tables_are_readable_without_metastore(
    spark, lake, warehouse
):
    with pytest.raises(MissingDataError):
        gold.build_gold(warehouse, "views")
    lake.members.replace(create_small_df(spark, MEMBERS.silver_columns))
    lake.expenses.replace(create_expenses_df(spark, {MARCH: [1], APRIL: [2, 3]}))
    count_query = f"SELECT quantidade_despesas FROM {warehouse.database}.vw_kpis_gerais"

    staging.load_staging(lake, warehouse, months=[MARCH])
    gold.build_gold(warehouse)
    assert collect_sorted_rows(spark.sql(count_query)) == [(1,)]
    staging.load_staging(lake, warehouse, EXPENSES.name, [APRIL], "append")
    gold.build_gold(warehouse, "tables")
    assert collect_sorted_rows(spark.sql(count_query)) == [(3,)]

    unregistered_warehouse = Warehouse(
        spark, warehouse.database + "_again", warehouse.location
    )
    assert (
        gold.read_fact(unregistered_warehouse).dtypes
        == gold.read_fact(warehouse).dtypes
    )
    assert collect_sorted_rows(
        gold.read_fact(unregistered_warehouse, [APRIL]), "cod_documento"
    ) == [(2,), (3,)]


def test_empty_fact_table_is_readable_without_metastore(spark, warehouse):
    gold.write_fact(warehouse, create_expenses_df(spark, {}))
    assert gold.read_fact(
        Warehouse(spark, warehouse.database + "_again", warehouse.location)
    ).isEmpty()


def test_read_fact_prunes_partitions_by_month(spark, warehouse, tmp_path):
    gold.write_fact(warehouse, create_expenses_df(spark, {MARCH: [1], APRIL: [2]}))
    (april_file,) = tmp_path.glob("*/fato_despesas/v*/*/mes_referencia=4/*.parquet")
    april_file.write_text("corrupted on purpose")
    assert collect_sorted_rows(gold.read_fact(warehouse, [MARCH]), "cod_documento") == [
        (1,)
    ]
