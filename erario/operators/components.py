"""Connected components by iterative graph contraction. Each iteration is materialized to truncate lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from erario.operators.joins import HotKeys, hot_keys, lookup
from erario.runtime import materialize

# Number of best-neighbour pointers followed per iteration. Random priorities keep these chains short.
HOPS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` in the edge list (columns ``a`` and ``b``) with its connected ``component`` id.

    Each iteration assigns new pseudo-random priorities and contracts every node into its highest-priority
    neighbour. The graph shrinks by a constant factor regardless of topology, so even long chains take a
    logarithmic number of iterations, and a star graph takes one (based on Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.select("a", "b"), "edges")
    contractions = []
    while not edges.isEmpty():
        leaders = _find_leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges, "a", leaders),
            "b",
            leaders,
            hot_keys(edges, ["b"]),
        )
        contracted = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(contracted.filter(col("a") != col("b")).distinct(), "edges")

    # Resolve the contractions in reverse order so that each one's nodes are processed only once.
    roots = contractions.pop() if contractions else edges.toDF("follower", "leader")
    for leaders in reversed(contractions):
        roots = materialize(_replace_with_leaders(leaders, "leader", roots), "roots")
    return roots.select(col("follower").alias("node"), col("leader").alias("component"))


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node (``follower``) to the representative (``leader``) reached by following best-neighbour pointers.

    Each pointer chain ends in a two-node cycle, so the higher-priority of the last two nodes is chosen.
    """

    def with_priority(column: str) -> Column:
        return struct(xxhash64(column, lit(seed)), col(column).alias("node"))

    both_directions = array(
        *(
            struct(col(x).alias("follower"), col(y).alias("neighbour"))
            for x, y in ("ab", "ba")
        )
    )
    best_neighbour = F.min(with_priority("neighbour"))["node"].alias("leader")
    pointers = materialize(
        edges.select(inline(both_directions)).groupBy("follower").agg(best_neighbour),
        "best-neighbours",
    )
    # Each hop is prepended to the paths, so every join can reuse the hot keys of the first hop.
    hot_leaders = hot_keys(pointers, ["leader"])
    paths = pointers.withColumn(
        "leader", least(with_priority("follower"), with_priority("leader"))["node"]
    )
    for _ in range(HOPS - 1):
        paths = _replace_with_leaders(pointers, "leader", paths, hot_leaders)
    return materialize(paths, "leaders")


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    leader_mapping = leaders.select(
        col("follower").alias(column), col("leader").alias("_leader")
    )
    return (
        lookup(df, leader_mapping, [column], hot=hot)
        .withColumn(column, coalesce("_leader", column))
        .drop("_leader")
    )
