"""Joins that handle data skew by salting hot keys."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from erario.runtime import (
    broadcast_limit,
    estimated_bytes,
    largest_input_bytes,
    materialize,
    shuffle_partitions,
    create_small_df,
)

# Only keys with at least this fraction of the rows are salted, so there are at most 1 / HOT_KEY_THRESHOLD of them.
HOT_KEY_THRESHOLD = 0.001
# With this many counters, the sketch overestimates a key's frequency by at most a quarter of HOT_KEY_THRESHOLD.
SKETCH_COUNTERS = 10_000
# Input of this size would not overload a task even if all of it had the same key.
HARMLESS_BYTES = 16 << 20
PAIRS_PER_BLOCK = 10_000_000

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = Mapping[int, int]
# Skips skew detection when keys are known to be unique or otherwise bounded in frequency.
NO_HOT_KEYS: HotKeys = MappingProxyType({})


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
    hot: HotKeys | Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, to a lookup ``table`` with few rows per join key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``, and ``where`` is an additional join
    condition. The key columns of the result come from ``rows``.

    A table within the broadcast limit is broadcast. Otherwise, each hot key is salted in proportion to its
    row count and its table rows are replicated to every salt bucket; other keys are joined as usual.
    ``hot`` is the hot keys or a callable that returns them. If it is omitted, detecting them takes one
    extra scan of the key columns of ``rows``.
    """
    table = table.withColumnsRenamed({column: f"_table_{column}" for column in key})
    key_pairs = [(col(column), col(f"_table_{column}")) for column in key]
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    if where is not None:
        conditions.append(where)

    if estimated_bytes(table) <= broadcast_limit(rows.sparkSession):
        table = broadcast(table)
    else:
        if not isinstance(hot, Mapping):
            hot = hot() if hot else hot_keys(rows, key)
        if hot:
            rows, table = _salt_hot_keys(rows, table, key, hot)
            conditions.append(col("_salt") == col("_table_salt"))
    return rows.join(table, conditions, how).drop(
        "_salt", "_table_salt", *(f"_table_{column}" for column in key)
    )


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides. Both inputs are read twice.

    A key's distinct ``left`` rows are hashed into blocks that produce about ``PAIRS_PER_BLOCK`` pairs each, and its
    ``right`` rows are replicated to every block.
    """
    key_counts = (
        left.groupBy(key)
        .agg(F.count("*").alias("_left"))
        .join(right.groupBy(key).count(), key)
    )
    num_blocks = least(
        ceil(col("_left") / PAIRS_PER_BLOCK * col("count")), col("_left")
    )
    skewed_keys = materialize(
        key_counts.withColumn("_blocks", num_blocks).filter("_blocks > 1"), "busy-keys"
    )
    if skewed_keys.isEmpty():
        return left.join(right, key)

    def with_block_count(rows: DataFrame, count: str) -> DataFrame:
        joined = lookup(
            rows,
            skewed_keys.select(key, "_blocks"),
            [key],
            hot=lambda: hot_keys_from_counts(skewed_keys, [key], count),
        )
        return joined.fillna({"_blocks": 1})

    left = with_block_count(left, "_left").withColumn(
        "_blocks", pmod(xxhash64(*left.columns), "_blocks")
    )
    right = with_block_count(right, "count").withColumn(
        "_blocks", explode(sequence(lit(0), col("_blocks") - 1))
    )
    # AQE sizes partitions by their input and would coalesce these, although each outputs far more rows than it reads.
    left = left.repartition(shuffle_partitions(left.sparkSession), key, "_blocks")
    return left.join(right.hint("shuffle_merge"), [key, "_blocks"]).drop("_blocks")


def hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys:
    """Detect the keys that would overload a task, using an approximate top-k sketch of ``rows``.

    For a chain of joins, call this once on the materialized input so that each join does not recompute those upstream.
    """
    if largest_input_bytes(rows) <= HARMLESS_BYTES:
        return NO_HOT_KEYS
    top_keys = expr(
        f"approx_top_k(key, {round(1 / HOT_KEY_THRESHOLD)}, {SKETCH_COUNTERS})"
    )
    counts, total = (
        rows.select(xxhash64(*key).alias("key")).agg(top_keys, F.count("*")).first()
    )
    return _parts(rows.sparkSession, counts, total)


def hot_keys_from_counts(counts: DataFrame, key: Sequence[str], count: str) -> HotKeys:
    """Detect hot keys like :func:`hot_keys`, using precomputed per-key row counts in the column named by ``count``."""
    counts = counts.select(xxhash64(*key), count)
    total = counts.agg(F.sum(count)).first()[0] or 0
    return _parts(
        counts.sparkSession,
        counts.filter(col(count) >= HOT_KEY_THRESHOLD * total).collect(),
        total,
    )


def _parts(
    spark: SparkSession, counts: Iterable[tuple[int, int]], total: int
) -> HotKeys:
    """Compute the number of salt buckets per hot key so that no bucket exceeds half the average partition size."""
    max_bucket_rows = max(1.0, total / (2 * shuffle_partitions(spark)))
    threshold = max(max_bucket_rows, HOT_KEY_THRESHOLD * total)
    return {
        key: math.ceil(count / max_bucket_rows)
        for key, count in counts
        if count > threshold
    }


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, key: Sequence[str], hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    bucket_counts = broadcast(
        create_small_df(
            rows.sparkSession, {"_hot": "bigint", "_parts": "int"}, hot.items()
        )
    )
    num_buckets = coalesce("_parts", lit(1))
    table_key_hash = xxhash64(
        *(
            col(f"_table_{column}").try_cast(rows.schema[column].dataType)
            for column in key
        )
    )

    # Salting by input partition id also spreads identical rows, and is deterministic across task retries.
    rows = rows.join(bucket_counts, xxhash64(*key) == col("_hot"), "left")
    rows = rows.withColumn("_salt", spark_partition_id() % num_buckets)
    table = table.join(bucket_counts, table_key_hash == col("_hot"), "left")
    table = table.withColumn("_table_salt", explode(sequence(lit(0), num_buckets - 1)))
    return rows.drop("_hot", "_parts"), table.drop("_hot", "_parts")
