"""Queries on supplier master data and the distribution of spending across suppliers."""

from pyspark.sql import DataFrame, SparkSession

from erario.plans import estimates, network, suppliers
from erario.sources.exports import expenses


def supplier_tax_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate tax ids as CNPJ or CPF numbers and report the spending for each."""
    return suppliers.validate_tax_ids(expenses(spark, data_dir))


def supplier_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tax id, ignoring punctuation, with its most frequent supplier name."""
    return suppliers.master(expenses(spark, data_dir))


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos: pairs of supplier names with an edit distance of one."""
    return suppliers.similar_names(expenses(spark, data_dir))


def supplier_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve tax ids to business entities, treating all ids connected by shared names as one entity."""
    return suppliers.resolve_entities(expenses(spark, data_dir))


def top_suppliers_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's top three suppliers by spending."""
    return suppliers.top_per_member(expenses(spark, data_dir))


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure supplier concentration per category and year."""
    return suppliers.concentration(expenses(spark, data_dir))


def supplier_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis to separate the suppliers that account for most spending from the long tail."""
    return suppliers.pareto(expenses(spark, data_dir))


def supplier_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month changes in the set of active suppliers."""
    return suppliers.turnover(expenses(spark, data_dir))


def supplier_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's PageRank, which is high when many members depend on it."""
    return network.supplier_centrality(expenses(spark, data_dir))


def frequent_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the suppliers that appear on at least 1% of expenses, using a fixed-size sketch."""
    return estimates.frequent_suppliers(expenses(spark, data_dir))
