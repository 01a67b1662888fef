"""Exact Jaccard similarity self-join that uses prefix filtering to avoid comparing all pairs.

With every set sorted by ascending item frequency, two similar sets must share an item in their
prefixes (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
Candidates are joined on prefix items only, so an item common to all sets does not inflate the join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, pmod, when

from erario.operators.joins import lookup, many_to_many_join
from erario.operators.ordered import running_totals
from erario.runtime import materialize

# Sets of up to SMALL_SET items are sorted in one task; larger ones use LARGE_SET_PARTS buckets per item frequency.
SMALL_SET = 100_000
LARGE_SET_PARTS = 256


def find_similar_sets(
    memberships: DataFrame,
    owner: str,
    item: str,
    threshold: Fraction,
    min_size: int = 1,
) -> DataFrame:
    """Return all owner pairs ``a < b`` with ``similarity >= threshold``, along with their ``shared`` item count."""
    owner_items = materialize(
        memberships.select(
            col(owner).alias("owner"), col(item).alias("item")
        ).distinct(),
        "sets",
    )
    items = _sorted_sets(owner_items, min_size)
    candidates = materialize(_candidate_pairs(items, threshold), "candidates")

    shared = col("count")
    size_a = col("size_a")
    size_b = col("size_b")
    return (
        many_to_many_join(
            candidates, _rename_for_side("a", items).select("a", "item"), "a"
        )
        .join(_rename_for_side("b", items), ["b", "item"], "left_semi")
        .groupBy("a", "b", size_a, size_b)
        .count()
        .filter(_meets_threshold(threshold, shared, size_a, size_b))
        .select(
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            shared.alias("shared"),
            (shared / (size_a + size_b - shared)).alias("similarity"),
        )
    )


def _sorted_sets(owner_items: DataFrame, min_size: int) -> DataFrame:
    """Order each set by item frequency and return the items that have multiple owners.

    ``size`` is the set size, and ``ahead`` is the length of the suffix that starts at the item.
    """
    set_sizes = (
        owner_items.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    frequencies = owner_items.groupBy("item").agg(count("*").alias("frequency"))
    items = lookup(owner_items, frequencies, ["item"], "inner")
    items = materialize(lookup(items, set_sizes, ["owner"], "inner"), "items")

    sort_key = col("frequency") * LARGE_SET_PARTS + pmod(
        F.hash("item"), lit(LARGE_SET_PARTS)
    )
    bucket = when(col("size") > SMALL_SET, sort_key).otherwise(0)
    items = running_totals(
        items,
        {"items": lit(1)},
        order=[sort_key, "item"],
        group=["owner"],
        bucket=bucket,
    )
    suffix_length = (col("size") - col("items_before")).alias("ahead")
    return materialize(
        items.filter(col("frequency") > 1).select(
            "item", "owner", "size", suffix_length
        ),
        "sorted-sets",
    )


def _candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that could reach the threshold if every item after a shared item also matched."""
    suffix_length = col("ahead")
    size = col("size")
    # `a` is the smaller set, so the best case is an equal-sized set for `a` and a subset for `b`.
    prefixes_a = _rename_for_side(
        "a", items.filter(_meets_threshold(threshold, suffix_length, size, size))
    )
    prefixes_b = _rename_for_side(
        "b",
        items.filter(_meets_threshold(threshold, suffix_length, suffix_length, size)),
    )

    size_a, size_b = col("size_a"), col("size_b")
    return (
        many_to_many_join(prefixes_a, prefixes_b, "item")
        .filter((size_a < size_b) | ((size_a == size_b) & (col("a") < col("b"))))
        .filter(
            _meets_threshold(threshold, least("ahead_a", "ahead_b"), size_a, size_b)
        )
        .select("a", "b", size_a, size_b)
        .distinct()
    )


def _rename_for_side(name: str, items: DataFrame) -> DataFrame:
    return items.withColumnsRenamed(
        {"owner": name, "size": f"size_{name}", "ahead": f"ahead_{name}"}
    )


def _meets_threshold(
    threshold: Fraction, shared: Column, size_a: Column, size_b: Column
) -> Column:
    """Check Jaccard similarity using integer arithmetic, so pairs exactly at the threshold are included."""
    return (
        shared * threshold.denominator
        >= (size_a + size_b - shared) * threshold.numerator
    )
