"""The Bronze layer: dated snapshots of raw records."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property, partial, reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, concat, concat_ws, lit, shiftleft

from erario import storage
from erario.errors import MissingDataError
from erario.operators.ordered import add_row_numbers
from erario.runtime import run_in_parallel, materialize, create_small_df
from erario.schema import (
    EXPENSES,
    MEMBERS,
    MONTH_KEY,
    SNAPSHOT_COLUMNS,
    Columns,
    Month,
    Snapshot,
    to_ddl,
    get_latest_snapshots,
)
from erario.sources import array_files, exports, files
from erario.sources.tables import (
    MONTH_PARTITION_COLUMNS,
    month_folder,
    month_partition_values,
)

_RECORD_COLUMNS = {"posicao": "bigint", "registro": "string"}
_SUFFIX = ".json"
_SPARK_PART_FILE_PATTERN = re.compile(r"part-\d{5,}-[0-9a-f-]{36}")
# For JSON array files, `posicao` stores the array position in these low bits and the file's rank by path above them.
_ARRAY_BITS = 32


class Bronze(ABC):
    """Base class for reading snapshots. Snapshots can be empty, so they are listed separately from their records."""

    spark: SparkSession

    @abstractmethod
    def listing(self) -> list[Snapshot]:
        """List all snapshots. There is at most one per entity, month and load date, regardless of data volume."""

    @abstractmethod
    def read(self, entity: str, snapshots: Sequence[Snapshot]) -> DataFrame:
        """Read an entity's records from the given snapshots."""

    def read_leniently(
        self, entity: str, snapshots: Sequence[Snapshot]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the records and the malformed files that would fail :meth:`read` (None if not applicable)."""
        return self.read(entity, snapshots), None

    def snapshots(self, entity: str) -> list[Snapshot]:
        """List all snapshots of an entity."""
        return [snapshot for snapshot in self.listing() if snapshot.entity == entity]

    def latest_members(self) -> list[Snapshot]:
        """Return a list containing the latest member snapshot, or an empty list if there is none."""
        return sorted(self.snapshots(MEMBERS.name), key=lambda snapshot: snapshot.day)[
            -1:
        ]

    def latest_expenses(self, months: Iterable[Month] | None = None) -> list[Snapshot]:
        """Return the latest expense snapshot for each of ``months`` (default: all months with a snapshot)."""
        latest_by_month = {
            snapshot.period: snapshot
            for snapshot in get_latest_snapshots(self.snapshots(EXPENSES.name))
            if snapshot.period
        }
        requested_months = sorted(latest_by_month if months is None else set(months))
        if missing := [
            str(month) for month in requested_months if month not in latest_by_month
        ]:
            raise MissingDataError(f"no expense snapshot for {', '.join(missing)}")
        return [latest_by_month[month] for month in requested_months]

    def record_counts(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        """Return one row per snapshot, with its record count in ``records``."""
        counts_df = create_small_df(self.spark, SNAPSHOT_COLUMNS, snapshots).withColumn(
            "records", lit(0)
        )
        for entity, entity_snapshots in group_by_entity(snapshots).items():
            records_df = self.read(entity, entity_snapshots).withColumns(
                {"entidade": lit(entity), "records": lit(1)}
            )
            counts_df = counts_df.unionByName(records_df, allowMissingColumns=True)
        return counts_df.groupBy(*SNAPSHOT_COLUMNS).agg(
            F.sum("records").alias("records")
        )


def group_by_entity(snapshots: Iterable[Snapshot]) -> dict[str, list[Snapshot]]:
    """Group snapshots by entity."""
    groups: dict[str, list[Snapshot]] = {}
    for snapshot in snapshots:
        groups.setdefault(snapshot.entity, []).append(snapshot)
    return groups


class BronzeTables(Bronze):
    """Snapshots listed in the exported table ``bronze_cargas``, with their records in one table per entity."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def _listed(self) -> list[Snapshot]:
        rows = (
            exports.table(self.spark, self.data_dir, "bronze_cargas")
            .select(*SNAPSHOT_COLUMNS)
            .collect()
        )
        snapshots = [
            (
                Snapshot(entity, year, month, load_date)
                if _is_monthly(entity)
                else Snapshot(entity, None, None, load_date)
            )
            for entity, year, month, load_date in rows
        ]
        return list(dict.fromkeys(snapshots))

    def listing(self) -> list[Snapshot]:
        return list(self._listed)

    def records(self, entity: str) -> DataFrame:
        """Read all records of an entity, whether or not their snapshot is listed."""
        return exports.table(self.spark, self.data_dir, f"bronze_{entity}")

    def snapshots_with_records(self) -> list[Snapshot]:
        """Return the distinct snapshots in the record tables, whether or not they are listed."""
        members_df, expenses_df = (
            self.records(e.name).withColumn("entidade", lit(e.name))
            for e in (MEMBERS, EXPENSES)
        )
        snapshots_df = (
            expenses_df.unionByName(members_df, allowMissingColumns=True)
            .select(*SNAPSHOT_COLUMNS)
            .distinct()
        )
        return [Snapshot(*row) for row in snapshots_df.collect()]

    def read(self, entity: str, snapshots: Sequence[Snapshot]) -> DataFrame:
        if entity not in (MEMBERS.name, EXPENSES.name):
            return create_small_df(self.spark, _get_bronze_columns(entity))
        # These simple IN filters are pushed down to the Parquet reader, which skips most row groups.
        df = self.records(entity).filter(
            col("dt_carga").isin(sorted({snapshot.day for snapshot in snapshots}))
        )
        if _is_monthly(entity):
            years = list({snapshot.year for snapshot in snapshots})
            months = list({snapshot.month for snapshot in snapshots})
            df = df.filter(
                col("ano_referencia").isin(years) & col("mes_referencia").isin(months)
            )
            snapshot_keys = [
                f"{snapshot.year}/{snapshot.month}/{snapshot.day}"
                for snapshot in snapshots
            ]
            df = df.filter(concat_ws("/", *MONTH_KEY, "dt_carga").isin(snapshot_keys))
        return df


class BronzeFolder(Bronze):
    """Snapshots stored as ``.json`` files directly under ``<entity>[/ano=YYYY/mes=MM]/dt_carga=YYYY-MM-DD``.

    Snapshots are written as JSON Lines, where each line holds a record's ``posicao`` and its raw text, ``registro``.
    This allows parallel reads and writes without losing record order. Externally produced snapshots contain
    one JSON array per file; their records are ordered by file path, then by array position.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def listing(self) -> list[Snapshot]:
        snapshots = []
        for pattern in ("*/dt_carga=*", "*/ano=*/mes=*/dt_carga=*"):
            for folder in storage.list_folders(self.spark, self.root, pattern):
                if not storage.find_first_file(
                    self.spark, f"{self.root}/{folder}", _SUFFIX
                ):
                    continue
                entity, *period, load_date = (
                    segment.rpartition("=")[2] for segment in folder.split("/")
                )
                year, month = [
                    None if part == storage.NULL_PARTITION else int(part)
                    for part in period
                ] or (None, None)
                snapshots.append(
                    Snapshot(
                        _parse_entity_folder(entity),
                        year,
                        month,
                        date.fromisoformat(load_date),
                    )
                )
        return snapshots

    def read(self, entity: str, snapshots: Sequence[Snapshot]) -> DataFrame:
        jsonl_folders, array_folders = self._by_format(snapshots)
        return self._records(
            entity,
            jsonl_folders,
            self._elements(array_folders, strict=True) if array_folders else None,
        )

    def read_leniently(
        self, entity: str, snapshots: Sequence[Snapshot]
    ) -> tuple[DataFrame, DataFrame | None]:
        jsonl_folders, array_folders = self._by_format(snapshots)
        if not array_folders:
            return self._records(entity, jsonl_folders, None), None
        elements_df = materialize(
            self._elements(array_folders, strict=False), "array-records"
        )
        return self._records(
            entity, jsonl_folders, elements_df.filter("NOT malformed")
        ), elements_df.filter("malformed")

    def write(
        self, entity: str, snapshots: Sequence[Snapshot], records_df: DataFrame
    ) -> None:
        """Write snapshots, including empty ones. Each overwrites only the partition for its own load date."""
        folders = map(_day_folder, snapshots)
        storage.overwrite_partitions(
            _to_storage_layout(entity, records_df),
            self._path(entity),
            "json",
            list(_partition_values(entity)),
            folders,
        )

    def write_from(self, source: Bronze, snapshots: Iterable[Snapshot]) -> None:
        """Copy the given snapshots from another store using :meth:`write`."""
        groups = group_by_entity(snapshots).items()
        writes = [
            partial(
                self.write,
                entity,
                entity_snapshots,
                source.read(entity, entity_snapshots),
            )
            for entity, entity_snapshots in groups
        ]
        run_in_parallel(self.spark, *writes)

    def extend(
        self, entity: str, snapshots: Sequence[Snapshot], records_df: DataFrame
    ) -> None:
        """Append records to stored snapshots. Existing positions are skipped, so this is idempotent."""
        join_keys = [
            column for column in _get_bronze_columns(entity) if column != "registro"
        ]
        new_records_df = records_df.join(
            self.read(entity, snapshots).select(*join_keys), join_keys, "left_anti"
        )
        _to_storage_layout(entity, new_records_df).write.save(
            self._path(entity), "json", "append", list(_partition_values(entity))
        )

    def _path(self, entity: str) -> str:
        return f"{self.root}/{_entity_folder(entity)}"

    def _by_format(self, snapshots: Sequence[Snapshot]) -> tuple[list[str], list[str]]:
        """Split the snapshot folders by file format: JSON Lines first, JSON arrays second."""
        jsonl_folders, array_folders = [], []
        for folder in map(snapshot_folder, snapshots):
            file_name = storage.find_first_file(
                self.spark, f"{self.root}/{folder}", _SUFFIX
            )
            (
                jsonl_folders
                if _SPARK_PART_FILE_PATTERN.match(file_name or "")
                else array_folders
            ).append(folder)
        return jsonl_folders, array_folders

    def _records(
        self, entity: str, jsonl_folders: Sequence[str], elements_df: DataFrame | None
    ) -> DataFrame:
        columns = _get_bronze_columns(entity)
        dfs = [self._lines(entity, jsonl_folders)] if jsonl_folders else []
        dfs += [] if elements_df is None else [elements_df]
        typed_dfs = [
            df.select(
                *(col(name).cast(data_type) for name, data_type in columns.items())
            )
            for df in dfs
        ]
        return (
            reduce(DataFrame.union, typed_dfs)
            if typed_dfs
            else create_small_df(self.spark, columns)
        )

    def _lines(self, entity: str, folders: Sequence[str]) -> DataFrame:
        schema = to_ddl(
            {**_RECORD_COLUMNS, **dict.fromkeys(_partition_values(entity), "string")}
        )
        reader = self.spark.read.option("basePath", self._path(entity))
        lines_df = reader.json(
            [f"{self.root}/{folder}" for folder in folders], schema, mode="FAILFAST"
        )
        error_message = concat(
            lit("a line lacks posicao or registro in "), col("_metadata.file_path")
        )
        is_valid = assert_true(
            col("posicao").isNotNull() & col("registro").isNotNull(), error_message
        ).isNull()
        return lines_df.filter(is_valid).withColumnsRenamed(
            dict(zip(MONTH_PARTITION_COLUMNS, MONTH_KEY))
        )

    def _elements(self, folders: Sequence[str], strict: bool) -> DataFrame:
        files_df = files.listing(self.spark, self.root, folders, recursive=False)
        ranked_files_df = add_row_numbers(
            files_df.filter(col("caminho").endswith(_SUFFIX)), ["caminho"], "file_rank"
        )
        position = shiftleft("file_rank", _ARRAY_BITS) + col("record_position")
        elements_df = array_files.read_records(
            self.spark, self.root, ranked_files_df, strict
        )
        return elements_df.withColumns(
            {"posicao": position, **array_files.parse_snapshot_path()}
        )


def snapshot_folder(snapshot: Snapshot) -> str:
    """Return a snapshot's path relative to the root of a :class:`BronzeFolder`."""
    return f"{_entity_folder(snapshot.entity)}/{_day_folder(snapshot)}"


def _is_monthly(entity: str) -> bool:
    return entity != MEMBERS.name


def _get_bronze_columns(entity: str) -> Columns:
    return (EXPENSES if _is_monthly(entity) else MEMBERS).bronze_columns


def _partition_values(entity: str) -> dict[str, Column]:
    return (month_partition_values() if _is_monthly(entity) else {}) | {
        "dt_carga": col("dt_carga")
    }


def _to_storage_layout(entity: str, records_df: DataFrame) -> DataFrame:
    partition_columns = _partition_values(entity)
    return (
        records_df.withColumns(partition_columns)
        .select(*partition_columns, *_RECORD_COLUMNS)
        .sortWithinPartitions(*partition_columns, "posicao")
    )


def _day_folder(snapshot: Snapshot) -> str:
    date_partition = f"dt_carga={snapshot.day}"
    return (
        f"{month_folder(snapshot.year, snapshot.month)}/{date_partition}"
        if _is_monthly(snapshot.entity)
        else date_partition
    )


def _entity_folder(entity: str) -> str:
    """Escape an entity name to prevent path traversal, since names can come from input data."""
    return quote(entity, safe="").replace(".", "%2E") or storage.NULL_PARTITION


def _parse_entity_folder(folder: str) -> str:
    return "" if folder == storage.NULL_PARTITION else unquote(folder)
