"""Tests for bronze snapshots, Parquet tables, archives, publishing and scratch storage."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, least, lit, raise_error, when

from erario import runtime, storage
from erario.errors import MissingDataError
from erario.jobs.compact import compact, describe_layout
from erario.jobs.publish import build_inventory, publish
from erario.runtime import create_small_df
from erario.schema import EXPENSES, FACT_TABLE, MEMBERS, Month, Snapshot
from erario.sources import array_files, files
from erario.sources.warehouse import Warehouse
from tests.support import (
    create_expenses_df,
    get_parquet_mtimes,
    write_bronze_snapshot,
    collect_sorted_rows,
)

MARCH, APRIL = Month(2026, 3), Month(2026, 4)
DAY_1, DAY_2 = date(2026, 5, 1), date(2026, 5, 2)
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def read_document_keys(table) -> list[tuple]:
    return collect_sorted_rows(table.read(), "mes_referencia", "cod_documento")


def test_bronze_preserves_raw_text_and_order(lake):
    # Synthetic records, two of them intentionally malformed.
    raw_records = ['{"nome": "São João", "ano": 1999}', '{\n "cut": ', ""]
    snapshot = write_bronze_snapshot(lake, EXPENSES, MARCH, DAY_1, raw_records)
    bronze_df = lake.bronze.read(EXPENSES.name, [snapshot])
    assert collect_sorted_rows(bronze_df) == [
        (position, 2026, 3, DAY_1, text) for position, text in enumerate(raw_records)
    ]
    partition_dir = Path(
        lake.root, "bronze/despesas/ano=2026/mes=03/dt_carga=2026-05-01"
    )
    assert "São João" in "".join(
        file.read_text("utf-8") for file in partition_dir.glob("*.json")
    )


def test_rerun_overwrites_only_its_load_date_even_with_empty_input(lake):
    write_bronze_snapshot(lake, EXPENSES, MARCH, DAY_1, ["a"])
    write_bronze_snapshot(lake, EXPENSES, APRIL, DAY_1, ["b", "c"])
    write_bronze_snapshot(lake, EXPENSES, MARCH, DAY_2, ["d"])
    write_bronze_snapshot(lake, EXPENSES, MARCH, DAY_2, [])
    counts_df = lake.bronze.record_counts(lake.bronze.listing())
    assert collect_sorted_rows(counts_df, "mes_referencia", "dt_carga", "records") == [
        (3, DAY_1, 1),
        (3, DAY_2, 0),
        (4, DAY_1, 2),
    ]
    assert lake.bronze.latest_expenses([MARCH]) == [
        Snapshot(EXPENSES.name, *MARCH, DAY_2)
    ]
    with pytest.raises(MissingDataError, match="2026-05"):
        lake.bronze.latest_expenses([MARCH, Month(2026, 5)])


def test_partition_values_do_not_override_record_year_and_month(spark, lake):
    lake.expenses.replace(
        create_expenses_df(spark, {MARCH: [1]}).withColumns(
            {"ano": lit(1999), "mes": lit(13)}
        )
    )
    assert Path(lake.root, "silver/despesas/ano=2026/mes=03").is_dir()
    for df in (lake.expenses.read(), lake.expenses.as_stored()):
        assert collect_sorted_rows(
            df, "ano", "mes", "ano_referencia", "mes_referencia"
        ) == [(1999, 13, 2026, 3)]


def test_partition_overwrite_preserves_other_partitions_and_accepts_empty_input(
    spark, lake
):
    lake.expenses.replace(create_expenses_df(spark, {MARCH: [1, 1], APRIL: [2]}))
    april_mtimes = get_parquet_mtimes(lake.expenses.path, "ano=2026/mes=04")
    lake.expenses.replace(create_expenses_df(spark, {MARCH: [3]}), [MARCH])
    assert read_document_keys(lake.expenses) == [(3, 3), (4, 2)]
    lake.expenses.replace(create_expenses_df(spark, {}), [MARCH])
    assert read_document_keys(lake.expenses) == [(4, 2)]
    assert dict(lake.expenses.as_stored([MARCH]).dtypes) == EXPENSES.silver_columns
    assert get_parquet_mtimes(lake.expenses.path, "ano=2026/mes=04") == april_mtimes
    assert all("mes=04" in file for file in lake.expenses.read([APRIL]).inputFiles())


def test_failed_write_preserves_existing_partition(spark, lake):
    lake.expenses.replace(create_expenses_df(spark, {MARCH: [1]}))
    failing_df = (
        create_expenses_df(spark, {MARCH: [2]})
        .repartition(2)
        .withColumn("parcela", raise_error("made-up failure"))
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        lake.expenses.replace(failing_df, [MARCH])
    assert read_document_keys(lake.expenses) == [(3, 1)]


@contextmanager
def stopping_after(moves: int):
    """Allow ``moves`` directory moves, then inject an ``InterruptedError`` and assert that the block raises it."""
    remaining_moves = [storage.move] * moves

    def move_or_fail(*args):
        if not remaining_moves:
            raise InterruptedError
        remaining_moves.pop()(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move", move_or_fail)
        yield


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_interrupted_update_is_fully_visible_and_recovered_by_next_update(
    spark, lake, moves
):
    table = lake.expenses
    table.replace(create_expenses_df(spark, {MARCH: [1], APRIL: [2]}))
    with stopping_after(moves):
        table.update(
            table.read().union(create_expenses_df(spark, {MARCH: [3], APRIL: [5]}))
        )
    assert read_document_keys(table) == [(3, 1), (3, 3), (4, 2), (4, 5)]

    table.update(table.read([MARCH]).union(create_expenses_df(spark, {MARCH: [4]})))
    assert read_document_keys(table) == [(3, 1), (3, 3), (3, 4), (4, 2), (4, 5)]


def create_members_df(spark, num_rows: int, failing: bool = False):
    should_fail = lit(failing) & (col("id") == num_rows - 1)
    member_id = when(should_fail, raise_error("made-up failure")).otherwise(col("id"))
    null_columns = {
        name: lit(None).cast(dtype) for name, dtype in MEMBERS.silver_columns.items()
    }
    return (
        spark.range(num_rows)
        .withColumns(null_columns | {"id_deputado": member_id})
        .drop("id")
    )


def test_failed_or_interrupted_overwrite_leaves_member_table_complete(spark, lake):
    lake.members.replace(create_members_df(spark, 20))
    with pytest.raises(SPARK_EXCEPTIONS, match="made-up failure"):
        lake.members.replace(create_members_df(spark, 500, failing=True))
    assert lake.members.read().count() == 20
    with stopping_after(1):
        lake.members.replace(create_members_df(spark, 3))
    assert lake.members.read().count() == 3
    lake.members.replace(create_members_df(spark, 0))
    assert spark.read.parquet(lake.members.path).count() == 0


@pytest.mark.parametrize("table", [EXPENSES.name, FACT_TABLE])
def test_failed_overwrite_leaves_warehouse_table_unchanged(spark, warehouse, table):
    warehouse.replace(table, create_expenses_df(spark, {MARCH: [1]}))
    new_df = create_expenses_df(spark, {APRIL: [2, 3]}).repartition(2)
    with pytest.raises(SPARK_EXCEPTIONS, match="made-up failure"):
        warehouse.replace(
            table,
            new_df.union(new_df.withColumn("parcela", raise_error("made-up failure"))),
        )
    for reader in (
        warehouse,
        Warehouse(spark, warehouse.database + "_again", warehouse.location),
    ):
        assert collect_sorted_rows(reader.table(table), "cod_documento") == [(1,)]
    warehouse.replace(table, new_df)
    assert collect_sorted_rows(
        warehouse.table(table), "mes_referencia", "cod_documento"
    ) == [(4, 2), (4, 3)]


def test_compaction_clusters_partition_across_files_and_is_idempotent(spark, lake):
    table = lake.expenses
    member_id = when(
        col("cod_documento") % 7 > 0, least(col("cod_documento") % 11, lit(3))
    )
    for _ in range(3):
        table.append(
            create_expenses_df(spark, {MARCH: range(200), APRIL: [1]})
            .withColumn("id_deputado", member_id)
            .coalesce(1)
        )
    expected_rows = collect_sorted_rows(table.read())
    april_mtimes = get_parquet_mtimes(table.path, "ano=2026/mes=04")
    assert collect_sorted_rows(describe_layout(table)) == [
        (2026, 3, False, 3),
        (2026, 4, True, 3),
    ]

    target_file_bytes = (
        1 + storage.get_disk_usage(spark, f"{table.path}/ano=2026/mes=03")[1] // 5
    )
    with stopping_after(1):
        compact(table, [MARCH], target_file_bytes)
    assert collect_sorted_rows(table.read()) == expected_rows
    assert compact(table, [MARCH], target_file_bytes) == []
    assert collect_sorted_rows(describe_layout(table)) == [
        (2026, 3, True, 5),
        (2026, 4, True, 3),
    ]
    assert get_parquet_mtimes(table.path, "ano=2026/mes=04") == april_mtimes

    assert (compact(table), compact(table)) == ([MARCH, APRIL], [])
    assert (
        collect_sorted_rows(describe_layout(table), "clustered", "files")
        == [(True, 1)] * 2
        and collect_sorted_rows(table.read()) == expected_rows
    )
    table.append(create_expenses_df(spark, {APRIL: [2]}))
    assert compact(table) == [APRIL]


def test_every_file_is_published_byte_for_byte(spark, lake, published):
    # Synthetic files, one of them intentionally truncated.
    contents = {
        "bronze/deputados/dt_carga=2026-05-01/_deputados.json": b'[\n {"id": 1, "nome": "A"}\n]',
        "bronze/deputados/dt_carga=2026-05-01/.cut.json": b'[{"id"',
        "bronze/a/b/c/d/e/empty": b"",
        "silver/unknown/export.csv.gz": bytes(range(256)),
        "audit/private.txt": b"not published",
    }
    for name, content in contents.items():
        Path(lake.root, name).parent.mkdir(parents=True, exist_ok=True)
        Path(lake.root, name).write_bytes(content)
    create_members_df(spark, 3).withColumn("extra", lit(1)).write.parquet(
        lake.members.path
    )

    def read_layer_files(root: str) -> dict:
        paths = [
            file
            for layer in ("bronze", "silver")
            for file in Path(root, layer).rglob("*")
            if file.is_file()
        ]
        return {file.relative_to(root): file.read_bytes() for file in paths}

    original_files = read_layer_files(lake.root)
    for whole_folders in (True, True, False):
        publish(lake, published, whole_folders=whole_folders)
        assert (
            read_layer_files(published.root)
            == read_layer_files(lake.root)
            == original_files
        )
    assert not Path(published.root, "audit").exists()


def test_bronze_read_fails_on_line_missing_required_fields(lake):
    snapshot = write_bronze_snapshot(lake, EXPENSES, MARCH, DAY_1, ["a"])
    part_file = next(Path(lake.root).rglob("part-*.json"))
    part_file.with_name(part_file.name.replace("part-0", "part-9")).write_text(
        '{"id": 1}\n'
    )
    with pytest.raises(SPARK_EXCEPTIONS, match="lacks posicao or registro"):
        lake.bronze.read(EXPENSES.name, [snapshot]).count()


def test_publish_overwrites_only_partitions_present_in_source(spark, lake, published):
    published.expenses.replace(
        create_expenses_df(spark, {Month(2025, 1): [9], MARCH: [8, 8, 8], APRIL: [7]})
    )
    unrelated_file = Path(published.root, "silver/despesas/NOTE.txt")
    unrelated_file.write_text("made up for the test")
    lake.expenses.replace(create_expenses_df(spark, {MARCH: [1]}), [APRIL])
    snapshots = [
        write_bronze_snapshot(lake, EXPENSES, MARCH, DAY_1, ["é\n", "b"]),
        write_bronze_snapshot(lake, EXPENSES, APRIL, DAY_1, []),
    ]

    publish(lake, published)
    assert collect_sorted_rows(build_inventory(published), "folder", "records") == [
        ("bronze/despesas/ano=2026/mes=03/dt_carga=2026-05-01", 2),
        ("silver/despesas/ano=2025/mes=01", 1),
        ("silver/despesas/ano=2026/mes=03", 1),
    ]
    assert published.bronze.listing() == snapshots
    assert collect_sorted_rows(
        published.bronze.read(EXPENSES.name, snapshots), "posicao", "registro"
    ) == [(0, "é\n"), (1, "b")]
    assert unrelated_file.exists()


def test_publish_raises_on_missing_layer_and_warns_on_empty_layer(
    lake, published, caplog
):
    with pytest.raises(MissingDataError, match="silver"):
        publish(lake, published, "silver")
    publish(lake.create(), published, "bronze")
    assert "bronze layer" in caplog.text and "silver layer" not in caplog.text
    with pytest.raises(ValueError):
        publish(lake, lake)


@pytest.mark.parametrize(
    ("bad", "content"),
    [("0.json", ""), ("0.json", '[{"a": 1}'), (".x.json", '[{"a": 1}')],
)
def test_reads_all_archived_files_and_strict_mode_reports_malformed_file(
    spark, tmp_path, bad, content
):
    # One file is intentionally malformed.
    for name, text in {
        "good.json": '[{"a": 1}]',
        "_x.json": "[2]",
        bad: content,
        "_SUCCESS": "",
        ".a.crc": "",
    }.items():
        (tmp_path / name).write_text(text)
    assert collect_sorted_rows(array_files.read_records(spark, str(tmp_path))) == [
        (bad, 0, True, None),
        ("_x.json", 1, False, "2"),
        ("good.json", 1, False, '{"a":1}'),
    ]
    with pytest.raises(SPARK_EXCEPTIONS, match=bad):
        array_files.read_records(spark, str(tmp_path), strict=True).count()


def test_unpack_rejects_path_traversal(spark, tmp_path):
    archive_df = create_small_df(
        spark, {"caminho": "string", "conteudo": "string"}, [("../outside.json", "[]")]
    )
    with pytest.raises(SPARK_EXCEPTIONS, match="outside"):
        files.unpack(archive_df, str(tmp_path / "archive"))
    assert not (tmp_path / "outside.json").exists()


@pytest.fixture
def bulky_files() -> dict[str, str]:
    """Return synthetic files totalling 12 MB of 1- to 4-byte UTF-8 characters, plus an empty file."""
    return {f"{index}.json": f"{index:03}é€🧾" * 5_000 for index in range(200)} | {
        "empty.json": ""
    }


@pytest.fixture
def one_small_task(spark, monkeypatch):
    """Patch ``mapInArrow`` to run as a single task that fails if an input or output batch exceeds 2 MB."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def enforce_batch_limit(batches):
        for batch in batches:
            if batch.nbytes > 2 << 20:
                raise ValueError(f"{batch.nbytes} bytes at once")
            yield batch

    def map_with_limit(df, func, schema):
        return map_in_arrow(
            df.coalesce(1),
            lambda batches: enforce_batch_limit(func(enforce_batch_limit(batches))),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_limit)


def test_archive_is_unpacked_in_bounded_batches(
    spark, tmp_path, bulky_files, one_small_task
):
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    files.unpack(
        create_small_df(
            spark, {"caminho": "string", "conteudo": "string"}, bulky_files.items()
        ),
        str(tmp_path),
    )
    assert {
        file.name: file.read_text("utf-8") for file in tmp_path.iterdir()
    } == bulky_files
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_files_are_read_in_bounded_batches(
    spark, tmp_path, bulky_files, one_small_task
):
    for name, text in bulky_files.items():
        (tmp_path / name).write_text(text, "utf-8")
    contents_df = files.read(files.listing(spark, str(tmp_path)), str(tmp_path))
    assert {
        name: content.decode() for name, content in contents_df.collect()
    } == bulky_files


def test_file_larger_than_batch_size_round_trips(spark, tmp_path):
    texts = {"a.json": "[]", "b.json": "ação\r\n" * files.BATCH_BYTES, "c.json": "[1]"}
    files.unpack(
        create_small_df(
            spark, {"caminho": "string", "conteudo": "string"}, texts.items()
        ),
        str(tmp_path),
    )
    contents_df = files.read(files.listing(spark, str(tmp_path)), str(tmp_path))
    assert {name: content.decode() for name, content in contents_df.collect()} == texts


def test_scratch_space_requires_shared_checkpoint_dir_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(
        spark.conf, "get", {runtime.CHECKPOINT_SETTING: str(tmp_path)}.get
    )
    assert Path(runtime.scratch_folder(spark, "x")).is_relative_to(tmp_path)

    monkeypatch.setattr(spark.conf, "get", {}.get)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.scratch_folder(spark, "x")
    monkeypatch.setattr(spark.sparkContext, "master", "local[2]")
    assert runtime.materialize(spark.range(3), "x").count() == 3
