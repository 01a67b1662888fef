"""Tests that compare generic operators with brute-force results on random rows with a hot key, ties and nulls."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from erario.errors import ConvergenceError
from erario.operators import edit_distance, joins, ordered, set_similarity
from erario.operators.communities import bipartite_communities
from erario.operators.components import connected_components
from erario.operators.joins import hot_keys, hot_keys_from_counts, lookup
from erario.operators.ordered import (
    ceiling_join,
    magnitude_bucket,
    add_row_numbers,
    order_statistics,
    running_totals,
)
from erario.operators.pagerank import bipartite_pagerank
from erario.runtime import create_small_df
from tests.support import sort_rows, collect_sorted_rows


def integers(spark, column_names: str, rows):
    return create_small_df(spark, dict.fromkeys(column_names.split(), "bigint"), rows)


def generate_skewed_rows(seed: int, num_rows: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    values = [
        0,
        1,
        1,
        1,
        -1,
        *range(10**6, 10**6 + 9),
        *(rng.randint(-(10**9), 10**9) for _ in range(20)),
    ]
    return [
        (row_id, rng.choice([None, 1, 1, 1, 2, 3]), rng.choice(values))
        for row_id in range(num_rows)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how, nulls_match):
    df = integers(spark, "id key value", generate_skewed_rows(0))
    lookup_df = integers(
        spark, "key extra", [(None, 0), (1, 10), (1, 11), (2, 20), (9, 90)]
    )
    condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, condition, how).drop(lookup_df.key)
    assert collect_sorted_rows(
        lookup(df, lookup_df, ["key"], how, nulls_match=nulls_match)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_lookup_distributes_identical_rows_across_partitions(spark):
    df = spark.range(3000, numPartitions=8).select(
        greatest("id", lit(2900)).alias("key")
    )
    joined_df = lookup(
        df, spark.range(3000).select(col("id").alias("key"), "id"), ["key"]
    )
    partition_sizes = Counter(joined_df.select(spark_partition_id()).collect()).values()
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1600


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("size", [0, 5, 200_000])
def test_unique_keys_are_not_salted(spark, size):
    assert hot_keys(spark.range(size), ["id"]) == {}


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_are_salted_in_proportion_to_row_count(spark):
    key = when(col("id") < 45_000, -1).when(col("id") < 55_000, -2).otherwise(col("id"))
    df = spark.range(100_000).select(key.alias("key"))
    assert sorted(hot_keys(df, ["key"]).values()) == [2, 8]
    assert hot_keys_from_counts(
        df.groupBy("key").count(), ["key"], "count"
    ) == hot_keys(df, ["key"])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("by_magnitude", [True, False])
def test_running_totals_match_window_sums(spark, monkeypatch, by_magnitude):
    monkeypatch.setattr(ordered, "BUCKET_BITS", 3)
    df = integers(spark, "id key value", generate_skewed_rows(1))
    bucket = magnitude_bucket(col("value")) if by_magnitude else None
    window = Window.partitionBy("key")
    preceding_sum = F.sum("value").over(window.orderBy("value", "id")) - col("value")
    expected_df = df.withColumns(
        {"v_before": preceding_sum, "v_total": F.sum("value").over(window)}
    )
    actual_df = running_totals(
        df, {"v": col("value")}, ["value", "id"], ["key"], bucket
    )
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_have_no_gaps_across_partitions(spark):
    rows = generate_skewed_rows(2)
    expected = [
        (row_number, row[0])
        for row_number, row in enumerate(
            sorted(rows, key=lambda row: (-row[2], row[0])), 1
        )
    ]
    assert (
        collect_sorted_rows(
            add_row_numbers(
                integers(spark, "id key value", rows), [desc("value"), "id"], "n"
            ),
            "n",
            "id",
        )
        == expected
    )


def test_order_statistics_are_exact(spark):
    rows = [*generate_skewed_rows(3), (900, 4, 5), (901, 4, None), (902, 5, None)]
    rank_fns = {
        "least": lambda size: lit(1),
        "middle": lambda size: ceil(size / 2),
        "greatest": lambda size: size,
    }
    values_by_key = {
        key: sorted(v for _, k, v in rows if k == key and v is not None)
        for _, key, _ in rows
    }
    expected = [
        (key, values[0], values[(len(values) - 1) // 2], values[-1])
        for key, values in values_by_key.items()
        if values
    ]
    actual_df = order_statistics(
        integers(spark, "id key value", rows), ["key"], "value", rank_fns
    )
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_ceiling_join_finds_smallest_value_at_or_above_probe(spark):
    probes, candidates = [
        *generate_skewed_rows(4),
        (900, 7, 0),
        (901, 1, 2**62),
    ], generate_skewed_rows(5, 60)
    expected = [
        (
            row_id,
            key,
            lower_bound,
            min(
                (
                    value
                    for _, candidate_key, value in candidates
                    if candidate_key == key and value >= lower_bound
                ),
                default=None,
            ),
        )
        for row_id, key, lower_bound in probes
    ]
    probes, candidates = integers(spark, "id key need", probes), integers(
        spark, "id key has", candidates
    )
    assert (
        collect_sorted_rows(ceiling_join(probes, candidates, ["key"], "need", "has"))
        == expected
    )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = [*chain, *star, (2000, 2000), (3000, 3001), (3001, 3000), (3000, 3001)]
    actual_pdf = connected_components(integers(spark, "a b", edges)).toPandas()
    components = sorted(actual_pdf.groupby("component").node.agg(sorted))
    assert components == [
        list(range(401)),
        list(range(1000, 1200)),
        [2000],
        [3000, 3001],
    ]


@pytest.mark.parametrize("iterations", [0, 3, 4])
def test_pagerank_matches_power_iteration(spark, iterations):
    rng = random.Random(6)
    edges = [
        (a, b, rng.randint(1, 50))
        for a in range(5)
        for b in range(5, 12)
        if a == 0 or (a + b) % 3 == 0
    ]
    weights = np.zeros((12, 12))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(12, 1 / 12)
    for _ in range(iterations):
        scores = 0.15 / 12 + 0.85 * (weights / weights.sum(axis=0)) @ scores
    actual = dict(
        bipartite_pagerank(
            integers(spark, "a b weight", edges), "b", "a", iterations
        ).collect()
    )
    assert actual == pytest.approx({node: scores[node] for node in range(5, 12)})


@pytest.mark.parametrize("chunk", [1, 3, 64])
def test_one_edit_pairs_match_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(edit_distance, "CHUNK", chunk)
    rng = random.Random(7)
    texts = sorted(
        {"".join(rng.choices("aaé😀", k=rng.randint(1, 8))) for _ in range(500)}
    )

    def is_one_edit_apart(a: str, b: str) -> bool:
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    pairs_df = edit_distance.one_edit_pairs(
        create_small_df(spark, {"t": "string"}, zip([*texts, "", None])), "t"
    )
    assert collect_sorted_rows(pairs_df, "a.t", "b.t") == [
        pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(set_similarity, "SMALL_SET", 5)
    monkeypatch.setattr(joins, "PAIRS_PER_BLOCK", 20)
    rng = random.Random(8)
    sets = [
        {0, *rng.sample([*range(1, 10), 100 + set_id], rng.randint(0, 9))}
        for set_id in range(90)
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 2 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    memberships_df = integers(
        spark,
        "who what",
        [(set_id, item) for set_id, items in enumerate(sets) for item in items] * 2,
    )
    actual_df = set_similarity.find_similar_sets(
        memberships_df, "who", "what", threshold, min_size=2
    )
    assert expected and collect_sorted_rows(actual_df) == expected


def test_many_to_many_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_BLOCK", 1000)
    left_df, right_df = (
        integers(spark, f"key {side}", [(int(n < 200), n) for n in range(203)])
        for side in "ab"
    )
    joined_df = joins.many_to_many_join(left_df, right_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert (
        max(Counter(joined_df.select(spark_partition_id()).collect()).values())
        < 200 * 200 / 3
    )


def test_community_detection_converges_to_local_modularity_optimum(spark):
    rng = random.Random(9)
    edges = sorted(
        {(a, 200 + (a + rng.randrange(60)) % 200) for a in range(200) for _ in range(8)}
    )
    edges_df = integers(spark, "a b", edges)
    with pytest.raises(ConvergenceError):
        bipartite_communities(edges_df, "a", "b", max_turns=5)
    labels = {
        node: community
        for side_df in bipartite_communities(edges_df, "a", "b")
        for node, community in side_df.collect()
    }

    for directed_edges in (edges, [(b, a) for a, b in edges]):
        degrees, volumes = Counter(node for node, _ in directed_edges), Counter(
            labels[neighbour] for _, neighbour in directed_edges
        )
        edge_counts = Counter(
            (node, labels[neighbour]) for node, neighbour in directed_edges
        )

        def compute_modularity_gain(node: int, community: int) -> int:
            return (
                edge_counts[node, community] * len(edges)
                - degrees[node] * volumes[community]
            )

        assert all(
            compute_modularity_gain(node, community)
            <= compute_modularity_gain(node, labels[node])
            for node, community in edge_counts
        )
