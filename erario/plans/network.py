"""Graph analysis of payments between members and suppliers."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    when,
)

from erario.functions.measures import MEMBER_COUNT, NET_TOTAL, zero_if_null, sum_amount
from erario.functions.suppliers import has_supplier
from erario.operators.communities import bipartite_communities
from erario.operators.dedup import top_n_per_key
from erario.operators.joins import hot_keys, lookup
from erario.operators.pagerank import bipartite_pagerank
from erario.operators.set_similarity import find_similar_sets
from erario.runtime import materialize
from erario.schema import MEMBER_ID, NET_AMOUNT, SUPPLIER_ID


def filter_member_supplier_expenses(expenses: DataFrame) -> DataFrame:
    """Return the expenses that have both a member and a supplier."""
    return expenses.filter(has_supplier() & col(MEMBER_ID).isNotNull())


def build_payment_edges(expenses: DataFrame) -> DataFrame:
    """Build one edge per member-supplier pair, with the sum of their charges as its ``weight``."""
    return (
        filter_member_supplier_expenses(expenses)
        .filter(col(NET_AMOUNT) > 0)
        .groupBy(MEMBER_ID, SUPPLIER_ID)
        .agg(F.sum(NET_AMOUNT).alias("weight"))
    )


def shared_niche_suppliers(
    expenses: DataFrame, max_members: int = 20, min_shared: int = 5
) -> DataFrame:
    """Find member pairs sharing at least ``min_shared`` suppliers that each serve at most ``max_members`` members."""
    edges = (
        filter_member_supplier_expenses(expenses)
        .select(SUPPLIER_ID, MEMBER_ID)
        .distinct()
    )
    # Keeping one extra member is enough to detect suppliers that exceed the limit.
    capped_edges = top_n_per_key(
        edges, [SUPPLIER_ID], [MEMBER_ID], max_members + 1, "place"
    )
    members_by_supplier = capped_edges.groupBy(SUPPLIER_ID).agg(
        sort_array(collect_list(MEMBER_ID)).alias("members")
    )
    return (
        members_by_supplier.filter(size("members") <= max_members)
        .select("members", posexplode("members").alias("index", "member_a"))
        .select(
            "member_a",
            explode(F.slice("members", col("index") + 2, max_members)).alias(
                "member_b"
            ),
        )
        .groupBy("member_a", "member_b")
        .agg(count("*").alias("shared_suppliers"))
        .filter(col("shared_suppliers") >= min_shared)
    )


def similar_members(
    expenses: DataFrame, threshold: Fraction = Fraction(1, 2), min_suppliers: int = 10
) -> DataFrame:
    """Find all member pairs whose supplier sets have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(
        filter_member_supplier_expenses(expenses),
        MEMBER_ID,
        SUPPLIER_ID,
        threshold,
        min_suppliers,
    )
    return pairs.withColumnsRenamed(
        {"a": "member_a", "b": "member_b", "shared": "shared_suppliers"}
    )


def supplier_centrality(expenses: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each supplier's PageRank in the payment graph, weighted by payment amount."""
    return bipartite_pagerank(
        build_payment_edges(expenses), SUPPLIER_ID, MEMBER_ID, iterations
    )


def detect_communities(expenses: DataFrame) -> DataFrame:
    """Return one row per member and per supplier, with the community it mostly transacts in.

    ``inside_share`` is the fraction of the node's payment amount that stays within its community, and
    ``cohesion`` is the same ratio for the whole community. A community with several members and a
    cohesion near 1 is a candidate for an audit.
    """
    edges = materialize(build_payment_edges(expenses), "payments")
    member_communities, supplier_communities = bipartite_communities(
        edges, MEMBER_ID, SUPPLIER_ID
    )
    hot_suppliers = hot_keys(edges, [SUPPLIER_ID])
    edges = lookup(
        edges,
        member_communities.withColumnRenamed("community", "member_circle"),
        [MEMBER_ID],
    )
    edges = lookup(
        edges,
        supplier_communities.withColumnRenamed("community", "supplier_circle"),
        [SUPPLIER_ID],
        hot=hot_suppliers,
    )

    intra_community_weight = when(
        col("member_circle") == col("supplier_circle"), col("weight")
    )
    grouping_sets = ([MEMBER_ID, "member_circle"], [SUPPLIER_ID, "supplier_circle"])
    nodes = (
        edges.withColumn("inside", intra_community_weight)
        .groupingSets(grouping_sets, *grouping_sets[0], *grouping_sets[1])
        .agg(
            sum_amount("weight").alias(NET_TOTAL),
            zero_if_null(F.sum("inside")).alias("inside"),
        )
        .withColumn("community_id", coalesce("member_circle", "supplier_circle"))
    )
    nodes = materialize(nodes, "circle-nodes")
    community_stats = nodes.groupBy("community_id").agg(
        count(MEMBER_ID).alias(MEMBER_COUNT),
        count(SUPPLIER_ID).alias("quantidade_fornecedores"),
        (F.sum("inside").cast("double") / F.sum(NET_TOTAL)).alias("cohesion"),
    )
    return lookup(nodes, community_stats, ["community_id"]).select(
        "community_id",
        when(col(MEMBER_ID).isNotNull(), "member")
        .otherwise("supplier")
        .alias("node_type"),
        MEMBER_ID,
        SUPPLIER_ID,
        NET_TOTAL,
        (col("inside").cast("double") / col(NET_TOTAL)).alias("inside_share"),
        MEMBER_COUNT,
        "quantidade_fornecedores",
        "cohesion",
    )
