"""Staging and Gold tables in Spark's catalog."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from erario import storage
from erario.errors import MissingDataError
from erario.schema import EXPENSES, FACT_TABLE, GOLD_TABLES, MEMBERS, MONTH_KEY, to_ddl
from erario.session import temporarily

TABLES = {
    MEMBERS.name: MEMBERS.silver_columns,
    EXPENSES.name: EXPENSES.silver_columns,
    **GOLD_TABLES,
}
PARTITIONS = {FACT_TABLE: list(MONTH_KEY)}

_COMPLETE_MARKER = "_COMPLETE"
# Catalog-managed partitions each have their own location, so they could not be switched atomically.
_UNMANAGED_PARTITION_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}


class Warehouse:
    """A catalog database of versioned Parquet tables stored in ``location/<table>/vNNNNNN``.

    The catalog switches to a new version only once it is fully written, and older versions are retained, so readers
    always see a complete version. A table that has a version but no catalog entry is registered on first use.
    Pipeline stages can therefore run as separate applications that share storage but not a metastore.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = storage.qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {{location}}",
            location=self.location,
        )

    def name(self, table: str) -> str:
        """Return the qualified name of a table or view, for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def exists(self, table: str) -> bool:
        """Return whether the table or view can be queried, registering its latest complete version if needed."""
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        for version in reversed(self._versions(table)) if table in TABLES else ():
            if storage.exists(
                self.spark, f"{self._path(table, version)}/{_COMPLETE_MARKER}"
            ):
                self._point_at(table, self._path(table, version))
                return True
        return False

    def require(self, *tables: str) -> None:
        """Raise :class:`MissingDataError` if any of ``tables`` cannot be queried."""
        if missing := [table for table in tables if not self.exists(table)]:
            raise MissingDataError(
                f"database {self.database} has no {', '.join(missing)}"
            )

    def table(self, table: str) -> DataFrame:
        """Read the current contents of a table or view."""
        self.require(table)
        return self.spark.table(self.name(table))

    def replace(self, table: str, df: DataFrame) -> int:
        """Create or replace one of :data:`TABLES` and return its row count. A failed write leaves it unchanged."""
        path = self._path(table, 1 + max(self._versions(table), default=0))
        df = df.select(*TABLES[table]).observe(
            observation := Observation(), count("*").alias("rows")
        )
        df.write.parquet(path, partitionBy=PARTITIONS.get(table))
        storage.write_text(self.spark, f"{path}/{_COMPLETE_MARKER}", "")
        self._point_at(table, path)
        return observation.get["rows"]

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table, matching columns by name."""
        df.select(*self.table(table).columns).write.insertInto(self.name(table))

    def create_view(self, view: str, query: str) -> None:
        """Create or replace a view. It is stored as SQL text, so it stays current when its tables are rebuilt."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")

    def _versions(self, table: str) -> list[int]:
        return sorted(
            int(name[1:])
            for name in storage.list_folders(
                self.spark, f"{self.location}/{table}", "v[0-9]*"
            )
        )

    def _path(self, table: str, version: int) -> str:
        return f"{self.location}/{table}/v{version:06d}"

    def _point_at(self, table: str, path: str) -> None:
        if self.spark.catalog.tableExists(self.name(table)):
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} SET LOCATION {{path}}", path=path
            )
            self.spark.catalog.refreshTable(self.name(table))
            return
        definition = f"{self.name(table)} ({to_ddl(TABLES[table])}) USING parquet"
        if table in PARTITIONS:
            definition += f" PARTITIONED BY ({', '.join(PARTITIONS[table])})"
        with temporarily(self.spark, _UNMANAGED_PARTITION_SETTINGS):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {definition} LOCATION {{path}}", path=path
            )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
