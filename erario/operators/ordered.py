"""Order-dependent operators for groups that are too large for one task.

A plain window sorts each group in a single task. These operators split the sort order into buckets,
process each bucket independently, and exchange one summary row per bucket. They read their input more
than once, so it should be a scan or end in a shuffle that Spark can reuse.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    exists,
    first,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    shiftright,
    signum,
    when,
)

from erario.operators.joins import lookup
from erario.runtime import materialize

# Buckets per factor of e: values in one bucket differ by 0.4% at most.
MAGNITUDE_STEPS = 256
# Sorted data is split into buckets of 2**BUCKET_BITS rows.
BUCKET_BITS = 16
# `monotonically_increasing_id` stores the partition ID above this many low-order bits.
PARTITION_ID_SHIFT = 33


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID, non-decreasing in ``value``. All decimals fit in under 50,000 buckets."""
    double_value = value.cast("double")
    return floor(signum(double_value) * log1p(F.abs(double_value)) * MAGNITUDE_STEPS)


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add column ``name`` with consecutive 1-based row numbers, ordered by ``order``."""
    position = col("_position")
    df = _sort_and_materialize(df, order).withColumn(
        "_range", shiftright(position, PARTITION_ID_SHIFT)
    )
    # One row per partition, so the partition count bounds the size of the window and the broadcast.
    partition_stats = df.groupBy("_range").agg(
        count("*").alias("_rows"), F.max(position).alias("_last")
    )
    offsets = partition_stats.select(
        "_range",
        (F.sum("_rows").over(Window.orderBy("_range")) - col("_last")).alias("_shift"),
    )
    df = df.join(broadcast(offsets), "_range").withColumn(
        name, position + col("_shift")
    )
    return df.drop("_range", "_position", "_shift")


def _sort_and_materialize(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort by ``order`` and add a monotonically increasing ``_position``.

    The result is materialized because range partition boundaries are sampled and vary between runs.
    """
    return materialize(
        df.orderBy(*order).withColumn("_position", monotonically_increasing_id()),
        "sorted",
    )


def running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    bucket: Column | None = None,
) -> DataFrame:
    """For each amount, add ``<name>_before`` (sum of the group's preceding rows) and ``<name>_total`` (group sum).

    ``bucket`` must be non-decreasing along ``order``. If it is omitted, the rows are sorted first and
    split into buckets of equal size.
    """
    if bucket is None:
        df = _sort_and_materialize(df, [*group, *order])
        bucket = shiftright("_position", BUCKET_BITS)
    df = df.withColumn("_bucket", bucket).drop("_position")
    df = df.withColumns({f"_{name}": amount for name, amount in amounts.items()})

    group_window = Window.partitionBy(*group)
    preceding_buckets_window = group_window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_offsets = (
        df.groupBy(*group, "_bucket")
        .agg(*(F.sum(f"_{name}").alias(f"_{name}") for name in amounts))
        .select(
            *group,
            "_bucket",
            lit(True).alias("_opening"),
            *(
                F.sum(f"_{name}").over(preceding_buckets_window).alias(f"_{name}")
                for name in amounts
            ),
            *(
                F.sum(f"_{name}").over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )

    preceding_rows_window = (
        Window.partitionBy(*group, "_bucket")
        .orderBy(desc_nulls_last("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        f"{name}_before": coalesce(
            F.sum(f"_{name}").over(preceding_rows_window), lit(0)
        )
        for name in amounts
    }
    group_totals = {
        f"{name}_total": first(f"{name}_total").over(preceding_rows_window)
        for name in amounts
    }
    return (
        df.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(prefix_sums | group_totals)
        .filter(col("_opening").isNull())
        .drop("_opening", "_bucket", *(f"_{name}" for name in amounts))
    )


def order_statistics(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return one row per group with the exact ``value_col`` at each named ascending rank, ignoring nulls.

    Each function in ``rank_fns`` maps the group size to a 1-based rank. A histogram locates the buckets
    containing those ranks; only the distinct values of those few buckets are shuffled and sorted.
    """
    bucketed_df = df.filter(col(value_col).isNotNull()).select(
        *group, value_col, magnitude_bucket(col(value_col)).alias("_bucket")
    )
    group_window = Window.partitionBy(*group)
    histogram = bucketed_df.groupBy(*group, "_bucket").agg(count("*").alias("_rows"))
    histogram = histogram.withColumns(
        {
            "_size": F.sum("_rows").over(group_window),
            "_before": F.sum("_rows").over(group_window.orderBy("_bucket"))
            - col("_rows"),
        }
    )
    ranks_in_bucket = {
        name: rank_fn(col("_size")) - col("_before")
        for name, rank_fn in rank_fns.items()
    }
    contains_rank = exists(
        array(*ranks_in_bucket.values()), lambda rank: rank.between(1, col("_rows"))
    )
    target_buckets = materialize(
        histogram.filter(contains_rank).drop("_rows"), "buckets"
    )

    value_counts = (
        lookup(
            bucketed_df, target_buckets, [*group, "_bucket"], "inner", nulls_match=True
        )
        .groupBy(*group, "_bucket", "_size", "_before", value_col)
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_last",
            F.sum("_rows").over(
                Window.partitionBy(*group, "_bucket").orderBy(value_col)
            ),
        )
    )
    first_rank = col("_last") - col("_rows") + 1
    last_rank = col("_last")
    return value_counts.groupBy(*group).agg(
        *(
            F.min(when(rank.between(first_rank, last_rank), col(value_col))).alias(name)
            for name, rank in ranks_in_bucket.items()
        )
    )


def ceiling_join(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    lower_bound_col: str,
    value_col: str,
) -> DataFrame:
    """Join each probe row to the smallest ``value_col >= lower_bound_col`` for its key, or null if there is none.

    To avoid join fan-out, both sides are unioned and sorted in descending order, so that each probe
    row's match is the last value seen. Key comparison is null-safe.
    """
    combined_df = (
        probe_df.withColumn("_probe", lit(True))
        .unionByName(
            lookup_df.select(*key, value_col, col(value_col).alias(lower_bound_col)),
            allowMissingColumns=True,
        )
        .withColumn("_bucket", magnitude_bucket(col(lower_bound_col)))
    )
    higher_buckets_window = (
        Window.partitionBy(*key)
        .orderBy(desc("_bucket"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    higher_bucket_minima = (
        combined_df.groupBy(*key, "_bucket")
        .agg(F.min(value_col).alias(value_col))
        .withColumn(value_col, F.min(value_col).over(higher_buckets_window))
        .withColumn(lower_bound_col, col(value_col))
    )
    candidate_window = (
        Window.partitionBy(*key, "_bucket")
        .orderBy(desc(lower_bound_col), asc_nulls_first("_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        combined_df.unionByName(higher_bucket_minima, allowMissingColumns=True)
        .withColumn(
            value_col,
            when(
                col(lower_bound_col).isNotNull(),
                F.min(value_col).over(candidate_window),
            ),
        )
        .filter("_probe")
        .drop("_probe", "_bucket")
    )
