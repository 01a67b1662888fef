"""Holdout evaluation helpers shared by the classifiers."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from erario import storage

log = logging.getLogger(__name__)

# The leading underscore makes Spark skip this file when it reads the model directory.
REPORT_FILE = "_held_out.json"


def split_by_year(df: DataFrame, held_out_from: int) -> tuple[DataFrame, DataFrame]:
    """Split chronologically into train and test sets, since a production model is only ever trained on past data."""
    is_train = col("ano_referencia") < held_out_from
    return df.filter(is_train), df.filter(~is_train)


def report(spark: SparkSession, model_path: str, **metrics: float | None) -> None:
    """Log the holdout metrics and write them to the model directory."""
    log.info("held-out figures of %s: %s", model_path, metrics)
    storage.write_text(spark, f"{model_path}/{REPORT_FILE}", json.dumps(metrics))
