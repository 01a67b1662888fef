"""Audit queries for anomalous claims and members linked by shared suppliers."""

from pyspark.sql import DataFrame, SparkSession

from erario.plans import claims, network
from erario.sources.exports import expenses


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise discrepancies between each claim's three amounts by month and category."""
    return claims.reconcile_amounts(expenses(spark, data_dir))


def duplicate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate payments: receipts filed under multiple documents, batches or members."""
    return claims.duplicate_receipts(expenses(spark, data_dir))


def instalment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with gaps in their instalment sequence, which may indicate upstream data loss."""
    return claims.instalment_gaps(expenses(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the earlier charge it most likely reverses, if any."""
    return claims.match_refunds(expenses(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims above their category's upper fence (Q3 + 3 * IQR)."""
    return claims.find_outliers(expenses(spark, data_dir))


def shared_supplier_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member pairs sharing at least five suppliers that few other members use."""
    return network.shared_niche_suppliers(expenses(spark, data_dir))


def similar_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member pairs whose supplier sets have a Jaccard similarity of at least 0.5."""
    return network.similar_members(expenses(spark, data_dir))


def member_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member and supplier to a community and measure how self-contained that community is."""
    return network.detect_communities(expenses(spark, data_dir))
