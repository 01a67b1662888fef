"""Community detection in a bipartite graph using modularity-based label propagation.

Each left node starts in its own community. The two sides are then updated alternately: every node joins the
community where its edge count most exceeds the expected count, so high-degree hubs do not collapse communities.
No edge joins two nodes on the same side, so a whole side can be updated at once, and every move raises modularity
(Barber, "Modularity and community detection in bipartite networks", 2007).

Single-node moves can stall once a node's neighbours adopt its label, so densely connected communities are also
merged. Merges only reduce the number of communities, and modularity only rises between them, so the labels converge.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, xxhash64

from erario.errors import ConvergenceError
from erario.operators.components import connected_components
from erario.operators.dedup import keep_first
from erario.operators.joins import HotKeys, hot_keys, hot_keys_from_counts, lookup
from erario.runtime import materialize

# A community merges with its closest neighbour if the edges between them exceed the expected count
# by more than this fraction of its total degree.
MERGE_THRESHOLD = 0.075

# Wide enough for the product of two edge counts, so that modularity gains compare exactly.
_WEIGHT_TYPE = "decimal(18,0)"


def bipartite_communities(
    edges: DataFrame, left: str, right: str, max_turns: int = 500
) -> tuple[DataFrame, DataFrame]:
    """Return the ``community`` of every ``left`` node and every ``right`` node, labelled with a left node's id.

    ``edges`` has one row per edge and is read several times. At convergence, no node move improves modularity and
    no communities can merge. Raises :class:`ConvergenceError` if that takes more than ``max_turns`` iterations.
    """
    edges = edges.select(left, right)
    num_edges = edges.count()
    hot_nodes = {side: hot_keys(edges, [side]) for side in (left, right)}
    labels = {
        side: edges.groupBy(side)
        .agg(count("*").alias("degree"))
        .withColumn("community", initial_label)
        for side, initial_label in ((left, col(left)), (right, lit(None)))
    }
    labels[left] = materialize(labels[left], "communities")
    for _ in range(max_turns):
        for active, fixed in ((right, left), (left, right)):
            updated = _assign_best_communities(
                edges,
                labels[active],
                labels[fixed],
                active,
                fixed,
                num_edges,
                hot_nodes[fixed],
            )
            labels[active] = materialize(updated, "communities")
        merge_pairs = materialize(
            _find_merge_candidates(edges, labels, hot_nodes, num_edges), "mergers"
        )
        if not merge_pairs.isEmpty():
            label_mapping = connected_components(merge_pairs).toDF(
                "community", "merged"
            )
            labels = {
                side: _relabel_communities(nodes, label_mapping)
                for side, nodes in labels.items()
            }
        elif all(nodes.filter("moved").isEmpty() for nodes in labels.values()):
            return labels[left].select(left, "community"), labels[right].select(
                right, "community"
            )
    raise ConvergenceError(f"communities still change after {max_turns} turns")


def _assign_best_communities(
    edges: DataFrame,
    nodes: DataFrame,
    fixed_nodes: DataFrame,
    active: str,
    fixed: str,
    num_edges: int,
    hot_nodes: HotKeys,
) -> DataFrame:
    """Assign each ``active`` node to the neighbouring community with the highest gain. Ties keep the current label."""
    fixed_nodes = fixed_nodes.select(
        fixed, "degree", col("community").alias("candidate")
    )
    volumes = fixed_nodes.groupBy("candidate").agg(F.sum("degree").alias("volume"))
    neighbours = lookup(
        edges, fixed_nodes.drop("degree"), [fixed], "inner", hot=hot_nodes
    )
    current_labels = nodes.select(
        active, col("community").alias("candidate"), lit(0).alias("links")
    ).dropna()
    candidates = (
        neighbours.select(active, "candidate", lit(1).alias("links"))
        .union(current_labels)
        .groupBy(active, "candidate")
        .agg(F.sum("links").alias("links"))
    )
    candidates = lookup(
        candidates,
        volumes,
        ["candidate"],
        hot=lambda: hot_keys_from_counts(volumes, ["candidate"], "volume"),
    )
    candidates = lookup(
        candidates,
        nodes,
        [active],
        "inner",
        hot=lambda: hot_keys_from_counts(nodes, [active], "degree"),
    )

    scaled_expected_edges = col("degree").cast(_WEIGHT_TYPE) * coalesce(
        "volume", lit(0)
    ).cast(_WEIGHT_TYPE)
    gain = (
        col("links").cast(_WEIGHT_TYPE) * lit(num_edges).cast(_WEIGHT_TYPE)
        - scaled_expected_edges
    )
    scored = candidates.withColumn(
        "moved", ~col("candidate").eqNullSafe(col("community"))
    )
    best_candidates = keep_first(
        scored, [active], [gain.desc(), "moved", xxhash64("candidate")]
    )
    return best_candidates.select(
        active, "degree", col("candidate").alias("community"), "moved"
    )


def _find_merge_candidates(
    edges: DataFrame,
    labels: Mapping[str, DataFrame],
    hot_nodes: Mapping[str, HotKeys],
    num_edges: int,
) -> DataFrame:
    """Pair each community ``a`` with its closest neighbour ``b``, if the pair exceeds ``MERGE_THRESHOLD``."""
    for side, end in zip(labels, ("_from", "_to")):
        edges = lookup(
            edges,
            labels[side].select(side, col("community").alias(end)),
            [side],
            "inner",
            hot=hot_nodes[side],
        )
    both_directions = array(array("_from", "_to"), array("_to", "_from"))
    pairs = edges.filter("_from <> _to").select(explode(both_directions).alias("ends"))
    pairs = pairs.groupBy(col("ends")[0].alias("a"), col("ends")[1].alias("b")).count()

    left_df, right_df = (
        nodes.select("community", "degree") for nodes in labels.values()
    )
    degrees = left_df.toDF("community", "left").unionByName(
        right_df.toDF("community", "right"), allowMissingColumns=True
    )
    volumes = (
        degrees.groupBy("community")
        .sum("left", "right")
        .toDF("community", "left", "right")
        .fillna(0)
    )
    get_hot_communities = cache(
        lambda: hot_keys_from_counts(volumes, ["community"], "right")
    )
    for end in "ab":
        pairs = lookup(
            pairs,
            volumes.toDF(end, f"left_{end}", f"right_{end}"),
            [end],
            "inner",
            hot=get_hot_communities,
        )

    left_a, right_a, left_b, right_b = map(
        col, ("left_a", "right_a", "left_b", "right_b")
    )
    excess_edges = (
        col("count") - left_a / num_edges * right_b - left_b / num_edges * right_a
    )
    candidates = pairs.filter(excess_edges > MERGE_THRESHOLD * (left_a + right_a))
    return keep_first(candidates, ["a"], [excess_edges.desc(), xxhash64("b")]).select(
        "a", "b"
    )


def _relabel_communities(nodes: DataFrame, label_mapping: DataFrame) -> DataFrame:
    nodes = lookup(nodes, label_mapping, ["community"])
    return materialize(
        nodes.withColumn("community", coalesce("merged", "community")).drop("merged"),
        "communities",
    )
