"""Path-based Parquet tables, unpartitioned or partitioned by reference month. Concurrent writers are not supported."""

import re
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat, length, lit, when

from erario import storage
from erario.runtime import create_small_df
from erario.schema import INTEGER, MONTH_KEY, Columns, Month, to_ddl
from erario.sources.swaps import ROOT_FOLDER, FolderSwap

MONTH_PARTITION_COLUMNS = ("ano", "mes")
MONTH_FOLDER_GLOB = "ano=*/mes=*"

# The `ano=` and `mes=` partitions hold the reference month. In Spark, a partition column overrides a data
# column of the same name, so a record's own year and month are stored under different names.
_STORED_NAMES = {
    "ano": "ano_registro",
    "mes": "mes_registro",
    **dict(zip(MONTH_KEY, MONTH_PARTITION_COLUMNS)),
}
_PUBLIC_NAMES = {stored: public for public, stored in _STORED_NAMES.items()}


def month_folder(year: int | None, month: int | None) -> str:
    """Return the partition path ``ano=YYYY/mes=MM``."""
    year_value = storage.NULL_PARTITION if year is None else year
    month_value = storage.NULL_PARTITION if month is None else f"{month:02d}"
    return f"ano={year_value}/mes={month_value}"


def month_partition_values() -> dict[str, Column]:
    """Return the partition expressions that map a row to the :func:`month_folder` of its reference month."""
    year, month = (col(column).cast("string") for column in MONTH_KEY)
    return {
        "ano": year,
        "mes": when(length(month) == 1, concat(lit("0"), month)).otherwise(month),
    }


def collect_months(df: DataFrame) -> list[Month]:
    """Return the sorted, distinct reference months in ``df``. One row per month is safe to collect."""
    return sorted(Month(*row) for row in df.select(*MONTH_KEY).distinct().collect())


def cluster_by_month(df: DataFrame, months: Collection[Month]) -> DataFrame:
    """Rebalance shuffled rows by month to avoid every task writing a small file to every partition.

    Spark splits a large month across as many tasks as its size requires.
    """
    return df.hint("rebalance", *MONTH_KEY) if len(months) > 1 else df


class Table:
    """A table with a declared schema that is overwritten in full. It reads as empty until its first write.

    A new version is fully staged before it replaces the old one, so a failed write leaves the table unchanged.
    Staged and replaced versions are stored in ``versions``, by default ``_versions/<name>`` next to the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        versions_path: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns
        parent, separator, name = self.path.rpartition("/")
        self.swap = FolderSwap(
            spark, self.path, versions_path or f"{parent}{separator}_versions/{name}"
        )

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return storage.exists(self.spark, self.swap.root_of(ROOT_FOLDER))

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        if not self.exists():
            return create_small_df(self.spark, self.columns)
        return self.spark.read.schema(to_ddl(self.columns)).parquet(
            self.swap.root_of(ROOT_FOLDER)
        )

    def as_stored(self) -> DataFrame | None:
        """Read the table with the schema inferred from its files, for validation. Return None if it is missing."""
        return (
            self.spark.read.parquet(self.swap.root_of(ROOT_FOLDER))
            if self.exists()
            else None
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        staging_path = self.swap.new_stage()
        self._conformed(df).write.parquet(staging_path)
        self.swap.commit(staging_path, [ROOT_FOLDER])

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self.swap.finish()
        self._conformed(df).write.parquet(self.path, mode="append")

    def update(self, df: DataFrame) -> None:
        """Overwrite the table with a DataFrame derived from the table itself."""
        self.replace(df)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"cast(`{name}` AS {data_type})"
                for name, data_type in self.columns.items()
            )
        )


class MonthlyTable(Table):
    """A table partitioned by reference month. Overwrites replace only the affected partitions."""

    def months(self) -> list[Month]:
        """List the months that have a partition, including empty ones."""
        return sorted(self._roots())

    def read(self, months: Iterable[Month] | None = None) -> DataFrame:
        """Read the given ``months`` (default: all) without listing the files in other partitions."""
        stored_columns = {
            _STORED_NAMES.get(name, name): data_type
            for name, data_type in self.columns.items()
        }
        df = self._load(self.spark.read.schema(to_ddl(stored_columns)), months)
        return (
            create_small_df(self.spark, self.columns)
            if df is None
            else df.select(*stored_columns).toDF(*self.columns)
        )

    def as_stored(self, months: Iterable[Month] | None = None) -> DataFrame | None:
        """Read ``months`` as in :meth:`Table.as_stored`. Their files must share the same schema."""
        if (df := self._load(self.spark.read, months)) is None:
            return None
        df = df.toDF(*(_PUBLIC_NAMES.get(name, name) for name in df.columns))
        return df.withColumns(
            {column: col(column).cast(INTEGER) for column in MONTH_KEY}
        )

    def replace(self, df: DataFrame, months: Iterable[Month] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any of ``months`` that are absent from it."""
        self.swap.finish()
        folders = [month_folder(*month) for month in months]
        storage.overwrite_partitions(
            self._as_files(df), self.path, "parquet", MONTH_PARTITION_COLUMNS, folders
        )

    def update(self, df: DataFrame) -> None:
        """Atomically replace the partitions present in ``df``, which is derived from this table.

        The old partitions may hold the only copy of some data, so they are backed up rather than overwritten.
        """
        staging_path = self.swap.new_stage()
        self._as_files(df).write.parquet(
            staging_path, partitionBy=list(MONTH_PARTITION_COLUMNS)
        )
        self.swap.commit(
            staging_path,
            storage.list_folders(self.spark, staging_path, MONTH_FOLDER_GLOB),
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to their month partitions without modifying existing files."""
        self.swap.finish()
        self._as_files(df).write.parquet(
            self.path, mode="append", partitionBy=list(MONTH_PARTITION_COLUMNS)
        )

    def _roots(self) -> dict[Month, str]:
        """Map each month to its base path: the table path, or a staging path if a swap was interrupted."""
        roots = (
            dict.fromkeys(
                storage.list_folders(self.spark, self.path, MONTH_FOLDER_GLOB),
                self.path,
            )
            | self.swap.waiting()
        )
        return {
            Month(*map(int, re.findall(r"=(\d+)", folder))): root
            for folder, root in roots.items()
        }

    def _load(
        self, reader: DataFrameReader, months: Iterable[Month] | None
    ) -> DataFrame | None:
        roots = self._roots()
        paths_by_root: dict[str, list[str]] = {}
        for month in sorted(roots if months is None else roots.keys() & set(months)):
            paths_by_root.setdefault(roots[month], []).append(
                f"{roots[month]}/{month_folder(*month)}"
            )
        dfs = [
            reader.option("basePath", root).parquet(*folders)
            for root, folders in paths_by_root.items()
        ]
        return reduce(DataFrame.unionByName, dfs) if dfs else None

    def _as_files(self, df: DataFrame) -> DataFrame:
        df = self._conformed(df).withColumns(
            dict(zip(MONTH_KEY, month_partition_values().values()))
        )
        return df.toDF(*(_STORED_NAMES.get(name, name) for name in self.columns))
