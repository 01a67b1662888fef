"""Readers for a folder of exported tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from erario import storage
from erario.schema import (
    EXPENSES,
    TIMESTAMP,
    INTEGER,
    MEMBERS,
    SNAPSHOT_COLUMNS,
    TEXT,
    to_ddl,
)
from erario.sources.paging import ATTEMPT_COLUMNS

_REQUEST_LOG_COLUMNS = {**ATTEMPT_COLUMNS, "recebido_em": TIMESTAMP}

TABLES = {
    "deputados": MEMBERS.silver_columns,
    "despesas": EXPENSES.silver_columns,
    "bronze_deputados": MEMBERS.bronze_columns,
    "bronze_despesas": EXPENSES.bronze_columns,
    "bronze_cargas": {"caminho": TEXT, **SNAPSHOT_COLUMNS},
    "bronze_arquivos": {"caminho": TEXT, "conteudo": TEXT},
    "lago_arquivos": {"caminho": TEXT, "conteudo": TEXT},
    "api_deputados": _REQUEST_LOG_COLUMNS,
    "api_despesas": {
        "endpoint": TEXT,
        "ano": INTEGER,
        "mes": INTEGER,
        **_REQUEST_LOG_COLUMNS,
    },
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`TABLES` with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")


def as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a table with the schema inferred from its files, for validation. Return None if it is missing."""
    path = f"{data_dir}/{name}.parquet"
    return spark.read.parquet(path) if storage.exists(spark, path) else None


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the members table with its Silver schema."""
    return table(spark, data_dir, MEMBERS.name)


def expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the expenses table with its Silver schema."""
    return table(spark, data_dir, EXPENSES.name)
