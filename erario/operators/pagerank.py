"""PageRank on a bipartite graph."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from erario.operators.joins import HOT_KEY_THRESHOLD
from erario.runtime import (
    broadcast_limit,
    run_in_parallel,
    materialize,
    shuffle_partitions,
)

# Nodes below this degree fit in a single task and need no skew handling.
HOT_DEGREE = 100_000
BYTES_PER_SCORE = 64
# Materialize scores at this interval to keep query plans small and limit recomputation after executor loss.
ITERATIONS_PER_TABLE = 10


def bipartite_pagerank(
    edges: DataFrame,
    ranked_col: str,
    other_col: str,
    iterations: int,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of the nodes in ``ranked_col`` after exactly ``iterations`` steps.

    ``edges`` has one row per undirected edge between a ``ranked_col`` and an ``other_col`` node, with a
    positive ``weight``. One side's scores depend only on the other side's previous scores, so each
    iteration computes a single side.
    """
    edges = materialize(
        edges.select(ranked_col, other_col, col("weight").cast("double")), "edges"
    )
    profile_side = partial(
        _Side.of, edges, hot_degree=max(HOT_DEGREE, edges.count() * HOT_KEY_THRESHOLD)
    )
    sides = run_in_parallel(
        edges.sparkSession,
        partial(profile_side, ranked_col),
        partial(profile_side, other_col),
    )
    source, target = reversed(sides) if iterations % 2 else sides

    # Scores are scaled by the node count, so they start at 1.
    scores = edges.groupBy(source.column).agg(
        lit(1.0).alias("score"), F.sum("weight").alias("strength")
    )
    for iteration in range(1, iterations + 1):
        contributions = scores.select(
            source.column, (col("score") / col("strength")).alias("per_weight")
        )
        score = 1 - damping + damping * F.sum(col("weight") * col("per_weight"))
        contributions_by_target = _join_to_edges(
            contributions, edges, source, target
        ).groupBy(target.column)
        scores = contributions_by_target.agg(
            score.alias("score"), F.sum("weight").alias("strength")
        )
        if iteration % ITERATIONS_PER_TABLE == 0 and iteration < iterations:
            scores = materialize(scores, "scores")
        source, target = target, source
    return scores.select(
        ranked_col, (col("score") / max(source.nodes + target.nodes, 1)).alias("score")
    )


class _Side(NamedTuple):
    """One side of a bipartite graph: its column name, node count and few hot (high-degree) nodes."""

    column: str
    nodes: int
    hot: list

    @classmethod
    def of(cls, edges: DataFrame, column: str, hot_degree: float) -> "_Side":
        hot_nodes = collect_list(when(col("count") > hot_degree, col(column)))
        return cls(
            column, *edges.groupBy(column).count().agg(count("*"), hot_nodes).first()
        )


def _join_to_edges(
    contributions: DataFrame, edges: DataFrame, source: _Side, target: _Side
) -> DataFrame:
    """Join each source node's contribution to its edges. Spark reuses each edge shuffle in later iterations."""
    spark = edges.sparkSession
    if source.nodes * BYTES_PER_SCORE <= broadcast_limit(spark):
        # Edges partitioned by target can be aggregated without another shuffle.
        return (edges if target.hot else edges.repartition(target.column)).join(
            broadcast(contributions), source.column
        )
    if not source.hot:
        return edges.join(contributions.hint("shuffle_hash"), source.column)
    num_salts = when(
        col(source.column).isin(source.hot), shuffle_partitions(spark)
    ).otherwise(1)
    salted_contributions = contributions.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_edges = edges.withColumn("salt", pmod(F.hash(target.column), num_salts))
    return salted_edges.join(
        salted_contributions.hint("shuffle_hash"), [source.column, "salt"]
    )
