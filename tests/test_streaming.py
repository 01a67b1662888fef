"""Tests for streaming queries under failures, restarts and micro-batch replay."""

import json
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from erario.plans.cleaning import parse_records
from erario.queries.streams import stream_new_expenses
from erario.schema import EXPENSES, MONTH_KEY
from erario.sources import exports
from erario.sources.tables import MonthlyTable, Table
from erario.streaming import monitors, tables
from erario.streaming.files import Schedule, read_file_stream
from tests.made_up_tables import build_raw_expense
from tests.support import assert_matches_sql, get_parquet_mtimes, collect_sorted_rows


class FailAfterWrite(Schedule):
    """Simulate the worst-case failure: after a micro-batch is written but before its checkpoint commit."""

    def start(self, stream_df, write_batch, output_mode="append"):
        def write_and_fail(*args):
            write_batch(*args)
            raise InterruptedError

        return super().start(stream_df, write_and_fail, output_mode)


def run(
    spark, job, source: str, table: Table, base_dir: Path, schedule_cls=Schedule
) -> None:
    stream_df = read_file_stream(spark, str(base_dir / "in"), exports.TABLES[source])
    job(stream_df, table, schedule_cls(str(base_dir / "progress"))).awaitTermination()


def write_input_batch(rows: pa.Table, base_dir: Path) -> None:
    (base_dir / "in").mkdir(exist_ok=True)
    pq.write_table(
        rows, base_dir / "in" / f"{len(list((base_dir / 'in').iterdir()))}.parquet"
    )


def build_bronze_expenses(*records: tuple[int, int, int, int]) -> pa.Table:
    """Build synthetic March bronze records from (position, load day in May, document code, net amount) tuples."""
    rows = [
        (
            position,
            2026,
            3,
            date(2026, 5, load_day),
            json.dumps(build_raw_expense(document_code, net_amount)),
        )
        for position, load_day, document_code, net_amount in records
    ]
    return pa.Table.from_pylist(
        [dict(zip(EXPENSES.bronze_columns, row)) for row in rows]
    )


def make_table_factory(columns):
    return partial(Table, columns=columns)


JOBS = [
    (
        "stream_bronze_to_silver",
        tables.maintain_expenses,
        "bronze_despesas",
        tables.expense_table,
    ),
    (
        "stream_member_dimension",
        tables.maintain_members,
        "bronze_deputados",
        tables.member_table,
    ),
    (
        "stream_monthly_totals",
        monitors.track_monthly_totals,
        "despesas",
        make_table_factory(monitors.MONTHLY_COLUMNS),
    ),
    (
        "stream_party_spend",
        monitors.track_party_spend,
        "despesas",
        make_table_factory(monitors.PARTY_COLUMNS),
    ),
    (
        "stream_quality_monitor",
        monitors.monitor_quality,
        "bronze_despesas",
        make_table_factory(monitors.QUALITY_COLUMNS),
    ),
    (
        "stream_api_health",
        monitors.monitor_api,
        "api_despesas",
        make_table_factory(monitors.HEALTH_COLUMNS),
    ),
]


@pytest.mark.parametrize(("job", "source", "make_table"), [job[1:] for job in JOBS[:4]])
def test_small_batch_is_processed_incrementally(
    spark, awkward, tmp_path, job, source, make_table
):
    if job is monitors.track_party_spend:
        job = partial(job, members=exports.members(spark, awkward))
    table = make_table(spark, str(tmp_path / "table"))
    rows = pq.read_table(f"{awkward}/{source}.parquet")
    write_input_batch(rows[1:], tmp_path)
    run(spark, job, source, table, tmp_path)
    mtimes_before = get_parquet_mtimes(tmp_path, "table")
    batch_row_counts = []

    class RowCountingSchedule(Schedule):
        def start(self, stream_df, write_batch, output_mode="append"):
            def count_and_write(batch_df, batch_id):
                batch_row_counts.append(batch_df.cache().count())
                write_batch(batch_df, batch_id)

            return super().start(stream_df, count_and_write, output_mode)

    write_input_batch(rows[:1], tmp_path)
    run(spark, job, source, table, tmp_path, RowCountingSchedule)
    assert batch_row_counts in ([1], [2])
    if isinstance(table, tables.MergingTable):
        mtimes_after = get_parquet_mtimes(tmp_path, "table")
        assert mtimes_before.items() <= mtimes_after.items()
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in mtimes_after.keys() - mtimes_before.keys()
            )
            <= 1
        )


@pytest.mark.parametrize(("query", "job", "source", "make_table"), JOBS)
def test_restart_causes_no_data_loss_or_duplicates(
    spark, awkward, tmp_path, query, job, source, make_table
):
    if job is monitors.track_party_spend:
        job = partial(job, members=exports.members(spark, awkward))
    table = make_table(spark, str(tmp_path / "table"))
    rows = pq.read_table(f"{awkward}/{source}.parquet")

    write_input_batch(rows[len(rows) // 2 :], tmp_path)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run(spark, job, source, table, tmp_path, FailAfterWrite)
    assert not table.read().isEmpty()
    run(spark, job, source, table, tmp_path)
    write_input_batch(rows[10 : len(rows) // 2], tmp_path)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run(spark, job, source, table, tmp_path, FailAfterWrite)
    write_input_batch(rows[:10], tmp_path)
    run(spark, job, source, table, tmp_path)
    assert_matches_sql(
        table.read().drop("posicao", monitors.LAST_BATCH), query, awkward
    )


@pytest.mark.parametrize("rewrite_from", [0, tables.SMALLEST_REWRITE_BYTES])
def test_newer_snapshot_supersedes_older_snapshot_and_its_late_records(
    spark, tmp_path, monkeypatch, rewrite_from
):
    monkeypatch.setattr(tables, "SMALLEST_REWRITE_BYTES", rewrite_from)
    table = tables.expense_table(spark, str(tmp_path / "table"))
    for input_batch, expected in [
        (build_bronze_expenses((1, 1, 1, 10), (2, 1, 2, 20)), [(1, 10), (2, 20)]),
        (build_bronze_expenses((8, 2, 2, 21)), [(2, 21)]),
        (build_bronze_expenses((99, 1, 3, 30)), [(2, 21)]),
        (build_bronze_expenses((7, 2, 2, 22), (6, 2, 4, 40)), [(2, 21), (4, 40)]),
    ]:
        write_input_batch(input_batch, tmp_path)
        run(spark, tables.maintain_expenses, "bronze_despesas", table, tmp_path)
        assert (
            collect_sorted_rows(table.read(), "cod_documento", "valor_liquido")
            == expected
        )
    assert (table.stored.read().count() < 6) == (rewrite_from == 0)


def test_feed_deduplicates_across_restarts_and_is_append_only(spark, tmp_path):
    feed = MonthlyTable(spark, str(tmp_path / "feed"), tables.FEED_COLUMNS)
    write_input_batch(build_bronze_expenses((5, 2, 1, 10), (6, 2, None, 20)), tmp_path)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run(
            spark,
            tables.announce_expenses,
            "bronze_despesas",
            feed,
            tmp_path,
            FailAfterWrite,
        )
    mtimes_before = get_parquet_mtimes(feed.path, "ano=2026")

    write_input_batch(
        build_bronze_expenses((1, 1, 1, 11), (2, 1, None, 21), (3, 1, 3, 30)), tmp_path
    )
    run(spark, tables.announce_expenses, "bronze_despesas", feed, tmp_path)
    assert collect_sorted_rows(
        feed.read(), "cod_documento", "posicao", "valor_liquido"
    ) == [(None, 6, 20), (1, 5, 10), (3, 3, 30)]
    assert mtimes_before.items() < get_parquet_mtimes(feed.path, "ano=2026").items()


@pytest.mark.parametrize("source", ["realistic", "awkward", "empty"])
def test_feed_has_one_source_record_per_key(spark, request, source):
    data_dir = request.getfixturevalue(source)
    feed_df = stream_new_expenses(spark, data_dir)
    source_df = parse_records(
        exports.table(spark, data_dir, "bronze_despesas"), EXPENSES
    ).select(*feed_df.columns)
    assert collect_sorted_rows(
        feed_df, *MONTH_KEY, *EXPENSES.key
    ) == collect_sorted_rows(source_df.select(*MONTH_KEY, *EXPENSES.key).distinct())
    assert set(collect_sorted_rows(feed_df)) <= set(collect_sorted_rows(source_df))
