"""Profile raw snapshots for issues that cleaning hides: schema drift, failed casts, duplicates and revisions."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lit,
    map_entries,
    max_by,
    min_by,
    struct,
    transform,
    try_element_at,
    when,
)

from erario.functions import json_text
from erario.functions.measures import (
    EXPENSE_COUNT,
    NET_TOTAL,
    zero_if_null,
    spending_aggregates,
)
from erario.operators.dedup import find_duplicate_candidates
from erario.operators.joins import lookup
from erario.plans.cleaning import (
    with_raw_fields,
    get_field_text,
    parse_records,
    value_of,
)
from erario.runtime import materialize, create_small_df, repartition_small_input
from erario.schema import (
    DATE,
    EXPENSES,
    MONTH_KEY,
    MONTH_COLUMNS,
    NET_AMOUNT,
    SNAPSHOT_COLUMNS,
    TEXT,
    TOTAL_TYPE,
    Entity,
    Field,
    Snapshot,
)

SNAPSHOT_KEY = (*MONTH_KEY, "dt_carga")


def field_presence(records: DataFrame, entity: Entity) -> DataFrame:
    """Count populated, null and absent values per load date and observed or expected top-level field."""
    expected_fields = [field.source for field in entity.fields]

    def to_presence_struct(entry: Column) -> Column:
        return struct(
            entry["key"].alias("field_name"), entry["value"].isNotNull().alias("filled")
        )

    # Nearly all records have the same fields, so pre-aggregate by record shape before exploding.
    shape = transform(
        map_entries(json_text.parse(col("registro"), "map<string, string>")),
        to_presence_struct,
    )
    shape_counts = (
        repartition_small_input(records)
        .groupBy("dt_carga", shape.alias("shape"))
        .agg(count("*").alias("records"))
    )

    # For duplicate JSON keys, use the last occurrence, consistent with record parsing.
    field_names = array_union(
        lit(expected_fields), coalesce(col("shape.field_name"), array())
    )
    has_value = try_element_at(
        F.filter("shape", lambda f: f["field_name"] == col("field_name")), lit(-1)
    )["filled"]
    field_counts = (
        shape_counts.withColumn("field_name", explode(field_names))
        .groupBy("dt_carga", "field_name")
        .agg(
            F.sum(when(has_value, col("records")).otherwise(0)).alias("with_value"),
            F.sum(when(~has_value, col("records")).otherwise(0)).alias("with_null"),
        )
    )
    daily_counts = shape_counts.groupBy("dt_carga").agg(
        F.sum("records").alias("records")
    )
    # Safe to broadcast: there is only one row per load date.
    return field_counts.join(broadcast(daily_counts), "dt_carga").select(
        lit(entity.name).alias("entidade"),
        "dt_carga",
        "field_name",
        col("field_name").isin(expected_fields).alias("expected"),
        "with_value",
        "with_null",
        (col("records") - col("with_value") - col("with_null")).alias("absent"),
    )


def coercion_outcomes(records: DataFrame, entity: Entity) -> DataFrame:
    """Count cast outcomes (``missing``, ``failed``, ``converted``) per snapshot and non-text column."""
    fields = [field for field in entity.fields if field.kind != TEXT]
    snapshot_cols = [*entity.period, "dt_carga"]

    def count_outcomes(field: Field) -> Column:
        present_count = count(get_field_text(field))
        converted_count = count(value_of(field))
        return struct(
            lit(field.column).alias("column_name"),
            (count("*") - present_count).alias("missing"),
            (present_count - converted_count).alias("failed"),
            converted_count.alias("converted"),
        )

    outcome_counts = (
        with_raw_fields(records, fields)
        .groupBy(*snapshot_cols)
        .agg(array(*map(count_outcomes, fields)).alias("tallies"))
    )
    return outcome_counts.select(*snapshot_cols, inline("tallies"))


def dropped_duplicates(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the records dropped when each snapshot is deduplicated by key.

    ``differs`` flags those whose attributes differ from the retained record.
    """
    dedup_keys = [*entity.key, *entity.period, "dt_carga"]
    parsed = parse_records(records, entity).select(
        *dedup_keys, "posicao", struct(*entity.attributes).alias("values")
    )
    candidates = materialize(
        find_duplicate_candidates(materialize(parsed, "typed-records"), dedup_keys),
        "rivals",
    )

    agg_func = min_by if entity.keep == "first" else max_by
    retained = candidates.groupBy(*dedup_keys).agg(
        agg_func(struct("posicao", "values"), "posicao").alias("winner")
    )
    dropped = lookup(
        candidates,
        retained,
        dedup_keys,
        "inner",
        nulls_match=True,
        where=col("posicao") != col("winner.posicao"),
    )
    return dropped.select(
        lit(entity.name).alias("entidade"),
        "posicao",
        "dt_carga",
        col("winner.posicao").alias("kept_posicao"),
        (col("values") != col("winner.values")).alias("differs"),
    )


def deduplicated_amounts(records: DataFrame) -> DataFrame:
    """Return deduplicated expense keys and net amounts per snapshot. Cheaper than cleaning full rows."""
    parsed = parse_records(records, EXPENSES, [*EXPENSES.key, NET_AMOUNT])
    return parsed.groupBy(*SNAPSHOT_KEY, *EXPENSES.key).agg(
        max_by(NET_AMOUNT, "posicao").alias(NET_AMOUNT)
    )


def restatements(records: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Compute each expense snapshot's totals and their change since the previous snapshot of the same month."""
    snapshot_df = create_small_df(
        records.sparkSession, SNAPSHOT_COLUMNS, snapshots
    ).select(*SNAPSHOT_KEY)
    totals = snapshot_df.join(
        deduplicated_amounts(records)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*spending_aggregates()),
        list(SNAPSHOT_KEY),
        "left",
    )
    totals = totals.withColumn(NET_TOTAL, zero_if_null(NET_TOTAL)).fillna(
        {EXPENSE_COUNT: 0}
    )
    month_window = Window.partitionBy(*MONTH_KEY).orderBy("dt_carga")
    return totals.withColumns(
        {
            "count_change": col(EXPENSE_COUNT) - lag(EXPENSE_COUNT).over(month_window),
            "net_change": (col(NET_TOTAL) - lag(NET_TOTAL).over(month_window)).cast(
                TOTAL_TYPE
            ),
        }
    )


def expense_changes(records: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Diff consecutive snapshots of each month, returning the ``added``, ``changed`` and ``removed`` claims.

    A record takes part in up to two comparisons, as the new side of one and the old side of the next.
    A single aggregation then deduplicates both sides and aligns them by key.
    """
    comparison_rows = []
    for month in {snapshot.period for snapshot in snapshots} - {None}:
        for old_date, new_date in pairwise(
            sorted(snapshot.day for snapshot in snapshots if snapshot.period == month)
        ):
            comparison_rows += [
                (*month, old_date, new_date, False),
                (*month, new_date, new_date, True),
            ]
    schema = {
        **MONTH_COLUMNS,
        "dt_carga": DATE,
        "compared_on": DATE,
        "is_new": "boolean",
    }
    # Safe to broadcast: there are at most two rows per snapshot.
    comparisons = broadcast(
        create_small_df(records.sparkSession, schema, comparison_rows)
    )

    def get_latest_attributes(condition: Column) -> Column:
        return max_by(struct(*EXPENSES.attributes), when(condition, col("posicao")))

    old, new = col("old"), col("new")
    return (
        parse_records(
            records.join(comparisons, list(SNAPSHOT_KEY), "left_semi"), EXPENSES
        )
        .join(comparisons, list(SNAPSHOT_KEY))
        .groupBy(*EXPENSES.key, *MONTH_KEY, "compared_on")
        .agg(
            get_latest_attributes(~col("is_new")).alias("old"),
            get_latest_attributes(col("is_new")).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *MONTH_KEY,
            col("compared_on").alias("dt_carga"),
            *EXPENSES.key,
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            old[NET_AMOUNT].alias(f"old_{NET_AMOUNT}"),
            new[NET_AMOUNT].alias(f"new_{NET_AMOUNT}"),
        )
    )
