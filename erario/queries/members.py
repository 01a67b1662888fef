"""Queries for member history, spending trends and peer rankings."""

from pyspark.sql import DataFrame, SparkSession

from erario.plans import members
from erario.queries.sandbox import create_empty_lake
from erario.sources import exports


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each member's name, party and state."""
    lake = create_empty_lake(spark)
    lake.member_history.replace(
        members.build_member_history(exports.table(spark, data_dir, "bronze_deputados"))
    )
    return lake.member_history.read()


def party_spend_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly spending by point-in-time party affiliation, so later party changes do not distort it."""
    records = exports.table(spark, data_dir, "bronze_deputados")
    return members.party_spend_as_of(exports.expenses(spark, data_dir), records)


def orphan_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the member ranking's unmatched members from historical member snapshots, where possible."""
    records = exports.table(spark, data_dir, "bronze_deputados")
    return members.find_orphan_spending(
        exports.expenses(spark, data_dir), exports.members(spark, data_dir), records
    )


def member_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spending trend metrics per member, including months without expenses."""
    return members.monthly_trend(exports.expenses(spark, data_dir))


def member_rank_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank members by yearly spending within their state."""
    return members.rank_in_state(
        exports.expenses(spark, data_dir), exports.members(spark, data_dir)
    )
