"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from erario.queries import expected
from erario.runtime import create_small_df
from erario.schema import EXPENSES, MONTH_KEY, Entity, Month, Snapshot
from erario.sources.exports import TABLES
from erario.sources.lake import Lake


def create_expenses_df(
    spark: SparkSession, codes_by_month: Mapping[Month, Iterable[int]]
) -> DataFrame:
    """Create synthetic Silver expenses for member 1 from each month's document codes."""
    defaults = {
        "id_deputado": 1,
        "data_carga": datetime(2026, 1, 1, tzinfo=timezone.utc),
    }
    rows = [
        {
            **defaults,
            "cod_documento": code,
            **dict(zip(("ano", "mes", *MONTH_KEY), month * 2)),
        }
        for month, codes in codes_by_month.items()
        for code in codes
    ]
    return create_small_df(
        spark,
        EXPENSES.silver_columns,
        [list(map(row.get, EXPENSES.silver_columns)) for row in rows],
    )


def write_bronze_snapshot(
    lake: Lake,
    entity: Entity,
    month: Month | None,
    load_date: date,
    records: Iterable[str],
) -> Snapshot:
    """Write raw records as a Bronze snapshot."""
    snapshot = Snapshot(entity.name, *(month or (None, None)), load_date)
    rows = [
        (position, *(month or ()), load_date, record)
        for position, record in enumerate(records)
    ]
    lake.bronze.write(
        entity.name,
        [snapshot],
        create_small_df(lake.spark, entity.bronze_columns, rows),
    )
    return snapshot


def get_parquet_mtimes(*path_parts: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under the given path."""
    mtimes = {
        file: file.stat().st_mtime_ns for file in Path(*path_parts).rglob("*.parquet")
    }
    assert mtimes
    return mtimes


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, since floats may differ in their last digits."""
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against a directory of exported tables."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(actual_df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that a result matches the query's reference SQL, ignoring row order, and return the row count."""
    return assert_same_rows(actual_df, run_sql(expected.sql(query_name), data_dir))


def assert_same_rows(actual_df: DataFrame, expected_rows: list[dict]) -> int:
    """Assert that the actual and expected rows are equal as multisets, and return the row count."""
    if expected_rows:
        assert sorted(actual_df.columns) == sorted(expected_rows[0])
    exact_columns = [name for name, dtype in actual_df.dtypes if dtype != "double"]
    float_columns = [name for name, dtype in actual_df.dtypes if dtype == "double"]

    def normalize_rows(rows: list[dict]) -> list[tuple]:
        pairs = [
            (
                [_normalize_value(name, row[name]) for name in exact_columns],
                [row[name] for name in float_columns],
            )
            for row in rows
        ]
        return sorted(
            pairs, key=lambda pair: [(value is not None, value) for value in pair[0]]
        )

    actual_rows = normalize_rows(actual_df.toArrow().to_pylist())
    expected_rows = normalize_rows(expected_rows)
    for (values, floats), (expected_values, expected_floats) in zip(
        actual_rows, expected_rows
    ):
        assert (
            values == expected_values
        ), f"{exact_columns}: {values} instead of {expected_values}"
        assert all(
            map(_is_close, floats, expected_floats)
        ), f"{values}: {floats} instead of {expected_floats}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    return len(actual_rows)


def _normalize_value(column: str, value):
    """Canonicalize raw JSON records so that comparisons ignore whitespace and key order."""
    if column != "registro":
        return value
    try:
        return json.dumps(json.loads(value), sort_keys=True)
    except ValueError:
        return value


def _is_close(a: float | None, b: float | None) -> bool:
    return (
        a is b
        if a is None or b is None
        else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    )
