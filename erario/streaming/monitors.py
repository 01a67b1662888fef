"""Streaming aggregations for spending, data quality and API health.

Batch writes are idempotent, and their cost depends only on the batch and the small result table. There is no
watermark, so late rows are always counted. Rows are partially aggregated before the shuffle, so a hot member
or month does not cause task skew.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    greatest,
    least,
    lit,
    max_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from erario.functions import json_text
from erario.functions.measures import (
    EXPENSE_COUNT,
    MEMBER_COUNT,
    NET_TOTAL,
    spending_rollup_aggregates,
    spending_aggregates,
)
from erario.plans import quality
from erario.plans.cleaning import parse_records
from erario.plans.star import add_member_labels
from erario.schema import (
    AMOUNT_COLUMNS,
    DATE,
    EXPENSES,
    TIMESTAMP,
    INTEGER,
    MEMBER_ID,
    MONTH_KEY,
    MONTH_COLUMNS,
    TEXT,
    TOTAL_TYPE,
)
from erario.session import temporarily
from erario.sources.paging import MIN_ERROR_STATUS
from erario.sources.tables import Table
from erario.streaming.files import Schedule

# Sufficient for state with one row per snapshot or time window, regardless of input volume.
SMALL_STATE_PARTITIONS = 2

# Column holding the ID of the last batch merged into an aggregate table.
LAST_BATCH = "last_batch"

_SPENDING_COLUMNS = {NET_TOTAL: TOTAL_TYPE, EXPENSE_COUNT: INTEGER}
_QUALITY_COUNTS = (
    "records",
    "null_critical",
    "wrong_period",
    "null_amount",
    "negative_amount",
)
_ATTEMPT_COUNTS = ("attempts", "timeouts", "http_errors", "bad_bodies")

QUALITY_COLUMNS = {
    **MONTH_COLUMNS,
    "dt_carga": DATE,
    **dict.fromkeys(_QUALITY_COUNTS, INTEGER),
    "alert": "boolean",
}
MONTHLY_COLUMNS = {
    "ano": INTEGER,
    "mes": INTEGER,
    **_SPENDING_COLUMNS,
    MEMBER_COUNT: INTEGER,
    LAST_BATCH: INTEGER,
}
PARTY_COLUMNS = {
    "sigla_partido": TEXT,
    "sigla_uf": TEXT,
    **_SPENDING_COLUMNS,
    LAST_BATCH: INTEGER,
}
HEALTH_COLUMNS = {
    "window_start": TIMESTAMP,
    **dict.fromkeys(_ATTEMPT_COUNTS, INTEGER),
    "failure_rate": "double",
}


def monitor_quality(
    records: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Count quality rule violations in raw expenses per snapshot, setting ``alert`` on any error-level violation."""
    critical_cols = quality.CRITICAL_COLUMNS[EXPENSES]
    counts_df = (
        parse_records(records, EXPENSES, [*critical_cols, *AMOUNT_COLUMNS])
        .groupBy(*MONTH_KEY, "dt_carga")
        .agg(
            count("*").alias("records"),
            count_if(quality.any_null(critical_cols)).alias("null_critical"),
            count_if(quality.is_wrong_period()).alias("wrong_period"),
            count_if(quality.any_null(AMOUNT_COLUMNS)).alias("null_amount"),
            count_if(least(*AMOUNT_COLUMNS) < 0).alias("negative_amount"),
        )
        .withColumn(
            "alert", greatest("null_critical", "wrong_period", "null_amount") > 0
        )
    )
    return _write_complete_output(counts_df, table, schedule)


def track_monthly_totals(
    expenses: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Maintain monthly totals. State is keyed by month and member, and each batch emits only the keys it updates."""
    # Each expense is aggregated under its member and under a null member that represents the month total.
    is_month_total = col(MEMBER_ID).isNull()
    updates_df = (
        expenses.withColumn(
            MEMBER_ID, explode(array_distinct(array(MEMBER_ID, lit(None))))
        )
        .withColumn("batch_time", current_timestamp())
        .groupBy("ano", "mes", MEMBER_ID)
        .agg(
            *spending_aggregates(),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        .withColumn(MEMBER_COUNT, (col("is_new") & ~is_month_total).cast(INTEGER))
        .withColumn(EXPENSE_COUNT, when(is_month_total, col(EXPENSE_COUNT)))
    )
    latest_totals = [
        max_by(name, EXPENSE_COUNT).alias(name) for name in _SPENDING_COLUMNS
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_batch(
            table,
            batch_df,
            batch_id,
            ["ano", "mes"],
            [*latest_totals, F.sum(MEMBER_COUNT).alias(MEMBER_COUNT)],
        )

    with _state_partitions(table, table.spark.sparkContext.defaultParallelism):
        return schedule.start(updates_df, write_batch, "update")


def track_party_spend(
    expenses: DataFrame, table: Table, schedule: Schedule, members: DataFrame
) -> StreamingQuery:
    """Maintain totals per party and state. Each batch is aggregated by member before the join to avoid skew."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = add_member_labels(
            batch_df.groupBy(MEMBER_ID).agg(*spending_aggregates()), members
        )
        _merge_batch(
            table,
            labelled_df,
            batch_id,
            ["sigla_partido", "sigla_uf"],
            spending_rollup_aggregates(),
        )

    return schedule.start(expenses, write_batch)


def monitor_api(
    attempts: DataFrame, table: Table, schedule: Schedule, window: str = "10 minutes"
) -> StreamingQuery:
    """Count request attempts and each type of failure per time window."""
    status = col("status_http")
    failure_count = col("timeouts") + col("http_errors") + col("bad_bodies")
    metrics_df = (
        attempts.groupBy(F.window("recebido_em", window))
        .agg(
            count("*").alias("attempts"),
            count_if(status.isNull()).alias("timeouts"),
            count_if(status >= MIN_ERROR_STATUS).alias("http_errors"),
            count_if(
                (status < MIN_ERROR_STATUS) & ~json_text.is_object(col("corpo"))
            ).alias("bad_bodies"),
        )
        .withColumn("window_start", col("window.start"))
        .withColumn("failure_rate", failure_count / col("attempts"))
    )
    return _write_complete_output(metrics_df, table, schedule)


def _merge_batch(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    key: Sequence[str],
    measures: Sequence[Column],
) -> None:
    """Merge a batch into the stored aggregates unless it was already applied. Batch 0 resets the table."""
    stored_df = table.read()
    if batch_id and not stored_df.filter(col(LAST_BATCH) >= batch_id).isEmpty():
        # Spark commits streaming state only if the batch is fully consumed.
        batch_df.write.save(format="noop", mode="append")
        return
    previous_df = stored_df.drop(LAST_BATCH).filter(lit(batch_id > 0))
    merged_df = (
        previous_df.union(batch_df.select(*previous_df.columns))
        .groupBy(*key)
        .agg(*measures)
    )
    table.update(merged_df.withColumn(LAST_BATCH, lit(batch_id)))


def _write_complete_output(
    aggregated_df: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Overwrite ``table`` with the complete output of a small aggregation after every batch."""
    with _state_partitions(table, SMALL_STATE_PARTITIONS):
        return schedule.start(
            aggregated_df, lambda batch_df, _: table.replace(batch_df), "complete"
        )


def _state_partitions(table: Table, num_partitions: int) -> AbstractContextManager:
    """Temporarily set the state partition count, as Spark never coalesces them and commits each after every batch."""
    return temporarily(
        table.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
