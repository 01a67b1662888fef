"""Queries that train, save and apply models on the expense data."""

from pyspark.sql import DataFrame, SparkSession

from erario.models import anomalies, category, disallowance, forecast, profiles
from erario.queries.sandbox import LOADED_AT
from erario.runtime import scratch_folder
from erario.schema import CATEGORY, MEMBER_ID, MONTH_KEY, SUPPLIER_ID
from erario.sources.exports import expenses, members

_EXPENSE_KEY = (*MONTH_KEY, MEMBER_ID, "cod_documento")


def predict_expense_category(
    spark: SparkSession, data_dir: str, held_out_from: int = LOADED_AT.year
) -> DataFrame:
    """Predict the category of each held-out expense, using a model trained only on earlier years."""
    predictions = category.train_and_test(
        expenses(spark, data_dir), scratch_folder(spark, "model"), held_out_from
    )
    return predictions.select(
        *_EXPENSE_KEY, "nome_fornecedor", SUPPLIER_ID, CATEGORY, category.PREDICTION
    )


def predict_disallowance(
    spark: SparkSession, data_dir: str, held_out_from: int = LOADED_AT.year
) -> DataFrame:
    """Predict the disallowance risk of each held-out claim, using a model trained only on earlier years."""
    predictions = disallowance.train_and_test(
        expenses(spark, data_dir), scratch_folder(spark, "model"), held_out_from
    )
    return predictions.select(
        *_EXPENSE_KEY, CATEGORY, "valor_documento", "disallowed", "risk"
    )


def cluster_member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active member to one of five clusters by spending profile."""
    return profiles.cluster_members(
        expenses(spark, data_dir), scratch_folder(spark, "mean-profiles")
    )


def forecast_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's spending for the next three months from its linear trend."""
    return forecast.forecast_category_trends(expenses(spark, data_dir))


def expense_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all expenses from most to least anomalous, with the reason for each score."""
    return anomalies.rank_expenses(expenses(spark, data_dir), members(spark, data_dir))
