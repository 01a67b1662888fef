"""Cluster members into peer groups with a similar mix of expense categories.

A single k-means run often converges to a poor local optimum. So Spark first finds many microclusters,
their centroids are clustered on the driver using the best of many restarts, and Lloyd iterations over all
members refine the result. Each category is one dimension, and all three stages run to convergence.
"""

from operator import itemgetter

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import StructType

from erario.errors import ConvergenceError
from erario.functions.measures import EXPENSE_COUNT
from erario.operators.joins import hot_keys, lookup
from erario.operators.ordered import add_row_numbers
from erario.runtime import materialize, scratch_folder
from erario.schema import CATEGORY, MEMBER_ID, TEXT, to_ddl

MEAN_PROFILE_COLUMNS = {"cluster_id": "int", CATEGORY: TEXT, "mean_share": "double"}

MICROCLUSTERS_PER_GROUP = 8
NUM_RESTARTS = 100
# The microclusters have converged when no centroid moves further than this, in units of category share.
CENTRE_TOLERANCE = 0.005
# The final clusters have converged when an iteration lowers their squared error by at most this fraction.
ERROR_TOLERANCE = 0.001
MAX_ITERATIONS = 500
SEED = 1


def cluster_members(
    expenses: DataFrame, path: str, num_clusters: int = 5, min_expenses: int = 20
) -> DataFrame:
    """Return the ``cluster_id`` and centroid ``distance`` of each member with at least ``min_expenses`` expenses.

    A profile is the share of each category in a member's expenses. The centroids (mean profiles) are
    saved to ``path``, which must not exist.
    """
    counts = (
        expenses.filter(col(MEMBER_ID).isNotNull() & col(CATEGORY).isNotNull())
        .groupBy(MEMBER_ID, CATEGORY)
        .count()
    )
    totals = (
        counts.groupBy(MEMBER_ID)
        .agg(F.sum("count").alias(EXPENSE_COUNT))
        .filter(col(EXPENSE_COUNT) >= min_expenses)
    )
    shares = counts.join(totals, MEMBER_ID).withColumn(
        "share", col("count") / col(EXPENSE_COUNT)
    )
    shares = materialize(shares, "category-shares")

    assignment = _assign_clusters(shares, num_clusters)
    shares = shares.join(assignment, MEMBER_ID)
    # The sizes and the squared norms below have one row per cluster, so they are safe to broadcast.
    cluster_sizes = broadcast(
        assignment.groupBy("cluster_id").agg(count("*").alias("members"))
    )
    sums = shares.groupBy("cluster_id", CATEGORY).agg(F.sum("share").alias("sum"))
    centroids = sums.join(cluster_sizes, "cluster_id").withColumn(
        "mean_share", col("sum") / col("members")
    )
    centroids.select(*MEAN_PROFILE_COLUMNS).write.parquet(path)
    centroids = expenses.sparkSession.read.schema(to_ddl(MEAN_PROFILE_COLUMNS)).parquet(
        path
    )

    # |p - m|^2 = |m|^2 + the sum of p(p - 2m) over the categories that the member uses.
    share, mean = col("share"), col("mean_share")
    squared_norms = broadcast(
        centroids.groupBy("cluster_id").agg(F.sum(mean * mean).alias("norm"))
    )
    return (
        lookup(shares, centroids, ["cluster_id", CATEGORY])
        .groupBy(MEMBER_ID, EXPENSE_COUNT, "cluster_id")
        .agg(F.sum(share * (share - 2 * mean)).alias("own"))
        .join(squared_norms, "cluster_id")
        .select(
            MEMBER_ID,
            EXPENSE_COUNT,
            "cluster_id",
            sqrt(F.abs(col("norm") + col("own"))).alias("distance"),
        )
    )


def _assign_clusters(shares: DataFrame, num_clusters: int) -> DataFrame:
    categories = add_row_numbers(
        shares.select(CATEGORY).distinct(), [CATEGORY], "coordinate"
    )
    if not (dimensions := categories.count()):
        return shares.select(MEMBER_ID, lit(0).alias("cluster_id"))

    profiles = _as_sparse_vectors(
        lookup(shares, categories, [CATEGORY], "inner"), dimensions
    )
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters * MICROCLUSTERS_PER_GROUP,
        tol=CENTRE_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        solver="row",
    )
    microcluster_model = k_means.setSeed(SEED).fit(profiles)
    if microcluster_model.summary.numIter == MAX_ITERATIONS:
        raise ConvergenceError(
            f"the small clusters still move after {MAX_ITERATIONS} steps"
        )
    # The R factor of the QR decomposition reduces the centroids' dimensionality while preserving pairwise distances.
    points = np.linalg.qr(np.array(microcluster_model.clusterCenters()).T, mode="r").T
    sizes = np.array(microcluster_model.summary.clusterSizes[: len(points)])
    rng = np.random.default_rng(SEED)
    _, labels = min(
        (
            _cluster_centroids(points, sizes, num_clusters, rng)
            for _ in range(NUM_RESTARTS)
        ),
        key=itemgetter(0),
    )

    initial_cluster = get(lit(labels.tolist()), "prediction").alias("cluster_id")
    assignment = materialize(
        microcluster_model.transform(profiles).select(MEMBER_ID, initial_cluster),
        "assignment",
    )
    for _ in range(MAX_ITERATIONS):
        assignment = materialize(
            _lloyd_step(shares, assignment, num_clusters), "assignment"
        )
        error, gain = assignment.agg(F.sum("error"), F.sum("gain")).first()
        if gain <= ERROR_TOLERANCE * abs(error):
            return assignment.select(MEMBER_ID, "cluster_id")
    raise ConvergenceError(f"members still change groups after {MAX_ITERATIONS} steps")


def _as_sparse_vectors(shares: DataFrame, dimensions: int) -> DataFrame:
    """Build a sparse vector of category shares per member.

    Spark has no SQL function for this, so the underlying struct is written to Parquet and read back as ``VectorUDT``.
    """
    entries = sort_array(
        collect_list(
            struct((col("coordinate") - 1).cast("int").alias("index"), "share")
        )
    )
    vector_struct = struct(lit(0), lit(dimensions), entries["index"], entries["share"])
    df = shares.groupBy(MEMBER_ID).agg(
        vector_struct.cast(VectorUDT.sqlType().simpleString()).alias("features")
    )
    path = scratch_folder(shares.sparkSession, "profiles")
    df.write.parquet(path)
    return shares.sparkSession.read.schema(
        StructType([df.schema[MEMBER_ID]]).add("features", VectorUDT())
    ).parquet(path)


def _cluster_centroids(
    points: np.ndarray, sizes: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the microcluster centroids and return the squared error and cluster labels."""

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids, sampling_weights = [], sizes
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = sizes * squared_distances(centroids).min(axis=1)
    error = np.inf
    while (new_error := sizes @ squared_distances(centroids).min(axis=1)) < error:
        error, labels = new_error, squared_distances(centroids).argmin(axis=1)
        weights = [sizes * (labels == i) for i in range(len(centroids))]
        centroids = [
            weight @ points / weight.sum() for weight in weights if weight.any()
        ]
    return error, labels


def _lloyd_step(
    shares: DataFrame, assignment: DataFrame, num_clusters: int
) -> DataFrame:
    """Reassign each member to the nearest centroid, with the new squared ``error`` and its reduction as ``gain``."""
    cluster_sizes = dict(assignment.groupBy("cluster_id").count().collect())
    share = col("share")
    cluster_id = col("cluster_id")
    assigned = shares.join(assignment.select(MEMBER_ID, "cluster_id"), MEMBER_ID)
    means = {i: col(f"mean_{i}") for i in range(num_clusters) if i in cluster_sizes}
    sums = {i: F.sum(when(cluster_id == i, share).otherwise(0)) for i in means}
    centroids = assigned.groupBy(CATEGORY).agg(
        *((sums[i] / cluster_sizes[i]).alias(f"mean_{i}") for i in means)
    )
    centroids = materialize(centroids, "centres")
    squared_norms = dict(
        zip(
            means,
            centroids.agg(*(F.sum(mean * mean) for mean in means.values())).first(),
        )
    )

    squared_distances = {
        i: squared_norms[i] + F.sum(share * (share - 2 * mean))
        for i, mean in means.items()
    }
    errors = array(
        *(squared_distances.get(i, lit(None)) for i in range(num_clusters))
    ).alias("errors")
    min_error = array_min("errors")
    return (
        lookup(
            assigned,
            centroids,
            [CATEGORY],
            "inner",
            hot=lambda: hot_keys(shares, [CATEGORY]),
        )
        .groupBy(MEMBER_ID, "cluster_id")
        .agg(errors)
        .select(
            MEMBER_ID,
            (array_position("errors", min_error) - 1).cast("int").alias("cluster_id"),
            min_error.alias("error"),
            (get("errors", cluster_id) - min_error).alias("gain"),
        )
    )
