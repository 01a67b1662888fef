"""Deduplication that does not depend on how rows are stored or partitioned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, xxhash64

from erario.operators.joins import lookup
from erario.runtime import materialize


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``. Null keys compare equal.

    Spark applies the limit before the shuffle as well as after it, so a hot key shuffles at most
    ``n`` rows per input partition. Put the most selective column first in ``key``: sorting is
    fastest when that column alone distinguishes rows.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire first row in ``order``."""
    return top_n_per_key(rows, key, order, 1, "_place").drop("_place")


def keep_last(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire last row in ``order``."""
    return keep_first(rows, key, [desc(column) for column in order])


def find_duplicate_candidates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives. Null keys compare equal.

    Duplicates are usually rare, and detecting them by hash shuffles eight bytes per row instead of the
    full row. The caller must group by the exact key to remove false positives from hash collisions.
    """
    key_hash = xxhash64(*key).alias("_key_hash")
    duplicate_hashes = materialize(
        rows.groupBy(key_hash).count().filter(col("count") > 1).drop("count"),
        "repeated-keys",
    )
    return lookup(
        rows.select("*", key_hash), duplicate_hashes, ["_key_hash"], "left_semi"
    ).drop("_key_hash")
