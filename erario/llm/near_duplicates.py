"""Near-duplicate document clustering using MinHash LSH with tensored banding and exact verification.

1. Deduplicate documents with identical shingle sets, keeping the earliest as the representative.
2. Combine pairs of half keys into LSH keys. Representatives that share a key are candidates.
3. Pool overlapping buckets, so each text is shuffled roughly once instead of once per hash table.
4. Split pools into blocks of bounded weight. Each task verifies the candidates in two blocks (a tile) on their
   full shingle sets and returns a spanning forest rather than all matching pairs.

The first pass compares only adjacent blocks, which takes linear time and merges large clusters of near-identical
copies. The second pass takes the documents that remain outside a pool's largest component and overlap enough
with the pool to possibly match, and compares them against every block. Every candidate pair is therefore
resolved, regardless of bucket size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from erario.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    map_slices,
    store,
    find_duplicate_key_rows,
)
from erario.llm.minhash import (
    TensoredBands,
    merge_similar_components,
    build_shingle_sets,
)
from erario.operators.components import connected_components
from erario.operators.joins import lookup
from erario.runtime import shuffle_partitions

# Added to a document's shingle count to get its weight, which caps the number of short documents per block.
DOCUMENT_WEIGHT = 250
# Blocks stay small while the cluster has idle task slots, and grow up to LARGE_BLOCK to reduce text replication.
SMALL_BLOCK = 15_000
LARGE_BLOCK = 250_000
# In a ring of up to this many blocks, comparing adjacent blocks already covers all pairs.
_CLOSED_RING = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: a Jaccard similarity of at least ``percent`` over shingles of ``shingle_words`` words."""

    percent: int = 80
    shingle_words: int = 5
    bands: TensoredBands = TensoredBands()


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Every
    match is verified on the full shingle sets; ``config.bands.recall`` gives the probability of finding a true match.

    Texts are split on ASCII whitespace, have their ASCII letters lowercased, and are never truncated. A text shorter
    than a shingle counts as one shingle. A null or blank text has no shingles and matches nothing.
    Rows with a null id are dropped. Rows that share an id count as one document, whose text is chosen by hash.
    Other columns are ignored.
    """
    sketches = store(_compute_sketches(docs, config), "sketches")
    representatives = store(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(struct(*DOCUMENT_KEY, "n_shingles", "halves")).alias("earliest"))
        .select("digest", "earliest.*"),
        "representatives",
    )
    members = _build_candidate_pools(_build_lsh_keys(representatives, config.bands))
    candidates = representatives.select(*DOCUMENT_KEY).join(
        members, "doc_id", "left_semi"
    )
    texts = (
        select_keyed_texts(docs)
        .join(candidates, list(DOCUMENT_KEY))
        .select("doc_id", "text")
        .distinct()
    )
    components = _find_connected_components(
        members, store(texts, "candidate-texts"), config
    )

    component_ids = find_duplicate_key_rows(
        components, ["component"], component_id=F.min("doc_id")
    )
    component_by_digest = representatives.join(component_ids, "doc_id", "left").select(
        "digest", coalesce("component_id", "doc_id").alias("component_id")
    )
    return (
        lookup(
            sketches.select("doc_id", "n_shingles", "digest"),
            component_by_digest,
            ["digest"],
        )
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set ``digest`` and half keys (``halves``)."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
        return {
            **{name: batch[name] for name in DOCUMENT_KEY},
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
            "halves": [
                config.bands.halves(shingles) if len(shingles) else []
                for shingles in shingle_sets
            ],
        }

    schema = "doc_id bigint, version int, n_shingles bigint, digest binary, halves array<bigint>"
    return (
        map_slices(select_keyed_texts(docs), "text", sketch_batch, schema)
        .groupBy("doc_id")
        .agg(F.min(struct("version", "n_shingles", "digest", "halves")).alias("chosen"))
        .select("doc_id", "chosen.*")
    )


def _build_lsh_keys(representatives: DataFrame, bands: TensoredBands) -> DataFrame:
    """Build each document's LSH keys, skipping half keys that are unique and so cannot form a shared key."""
    half_keys = representatives.select(
        "doc_id", "n_shingles", posexplode("halves").alias("place", "half")
    )
    in_first_group = col("place") < bands.size
    shared_half_keys = (
        find_duplicate_key_rows(half_keys, ["half"])
        .groupBy("doc_id", "n_shingles")
        .agg(
            collect_list(when(in_first_group, col("half"))).alias("first"),
            collect_list(when(~in_first_group, col("half"))).alias("second"),
        )
    )
    return (
        store(shared_half_keys, "shared-halves")
        .withColumn("first", explode("first"))
        .withColumn("second", explode("second"))
        .select("doc_id", "n_shingles", xxhash64("first", "second").alias("key"))
    )


def _build_candidate_pools(lsh_keys: DataFrame) -> DataFrame:
    """Return the members of each ``pool``, with its block count (``blocks``) and minimum set size (``smallest``).

    Each bucket is assigned in full to the pool of the earliest document that shares any bucket with one of its members.
    """
    doc_buckets = (
        find_duplicate_key_rows(lsh_keys, ["key"], earliest=F.min("doc_id"))
        .groupBy("doc_id", "n_shingles")
        .agg(collect_set("earliest").alias("all"))
        .select(
            "doc_id",
            "n_shingles",
            array_min("all").alias("neighbour"),
            explode("all").alias("earliest"),
        )
    )
    pool_assignments = find_duplicate_key_rows(
        store(doc_buckets, "buckets"), ["earliest"], pool=F.min("neighbour")
    )
    members = store(
        pool_assignments.select("pool", "doc_id", "n_shingles").distinct(), "pools"
    )
    num_blocks = ceil(F.sum(_document_weight()) / SMALL_BLOCK)
    return store(
        find_duplicate_key_rows(
            members, ["pool"], blocks=num_blocks, smallest=F.min("n_shingles")
        ),
        "pool-members",
    )


def _find_connected_components(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``doc_id`` that has a verified match."""
    block_id = _block_id(col("blocks"))
    ring_tile_ids = array_distinct(array(block_id, (block_id + 1) % col("blocks")))
    tiles = members.select(
        "pool",
        "doc_id",
        col("doc_id").alias("component"),
        explode(ring_tile_ids).alias("tile"),
    )
    components = connected_components(
        _find_verified_edges(tiles, texts, config)
    ).withColumnRenamed("node", "doc_id")

    large_pools = members.filter(col("blocks") > _CLOSED_RING)
    if large_pools.isEmpty():
        return components
    large_pools = _prune_candidates(large_pools, texts, config).join(
        components, "doc_id", "left"
    )
    large_pools = store(
        large_pools.withColumn("component", coalesce("component", "doc_id")), "crowds"
    )
    merges = connected_components(
        _find_verified_edges(_assign_comparison_tiles(large_pools), texts, config)
    ).toDF("component", "merged")
    initial_components = store(
        components.unionByName(large_pools.select("doc_id", "component")).distinct(),
        "components",
    )
    merged = lookup(initial_components, merges, ["component"])
    return store(
        merged.select("doc_id", coalesce("merged", "component").alias("component")),
        "components",
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the members that share enough shingles with the rest of their pool to possibly match.

    This upper bound on similarity never drops a true match, and it avoids comparing large pools of documents
    that share only boilerplate.
    """

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in build_shingle_sets(batch["text"], config.shingle_words)
        ]
        return {
            "pool": batch["pool"],
            "doc_id": batch["doc_id"],
            "shingles": shingle_sets,
        }

    num_partitions = shuffle_partitions(members.sparkSession)
    member_texts = (
        members.select("pool", "doc_id")
        .join(texts, "doc_id")
        .repartition(num_partitions)
    )
    unshared_counts = (
        map_slices(
            member_texts,
            "text",
            shingle_batch,
            "pool bigint, doc_id bigint, shingles array<bigint>",
        )
        .select("pool", "doc_id", explode("shingles").alias("shingle"))
        .groupBy("pool", "shingle")
        .agg(count("*").alias("owners"), F.min("doc_id").alias("doc_id"))
        .filter("owners = 1")
        .groupBy("pool", "doc_id")
        .agg(count("*").alias("unshared"))
    )
    num_shingles = col("n_shingles")
    max_overlap = num_shingles - coalesce("unshared", lit(0))
    min_union = num_shingles + greatest(col("smallest") - max_overlap, lit(0))
    candidates = members.join(unshared_counts, ["pool", "doc_id"], "left").filter(
        100 * max_overlap >= config.percent * min_union
    )
    return candidates.select("pool", "doc_id", "n_shingles")


def _assign_comparison_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so each member outside its pool's largest component shares a ``tile`` with every other member."""
    target_num_blocks = 2 * math.sqrt(shuffle_partitions(members.sparkSession))
    total_weight = F.sum("weight")
    largest_weight = F.max("weight")
    block_weight = least(
        greatest(total_weight / target_num_blocks, lit(SMALL_BLOCK)), lit(LARGE_BLOCK)
    )
    layouts = (
        members.groupBy("pool", "component")
        .agg(F.sum(_document_weight()).alias("weight"))
        .groupBy("pool")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("largest"),
            ceil((total_weight - largest_weight) / block_weight).alias("outer"),
            ceil(largest_weight / block_weight).alias("inner"),
        )
        .filter("outer > 0")
    )

    # Outer blocks (outside the largest component) are numbered first and paired with all other blocks.
    # Inner blocks are paired only with outer blocks.
    num_outer = col("outer")
    num_inner = col("inner")
    block_id = col("block")
    other_block_id = col("other")
    is_inner = col("component") == col("largest")
    return (
        lookup(members, store(layouts, "layouts"), ["pool"], "inner")
        .withColumn(
            "block",
            when(is_inner, num_outer + _block_id(num_inner)).otherwise(
                _block_id(num_outer)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(is_inner, num_outer).otherwise(num_outer + num_inner) - 1,
                )
            ),
        )
        .filter(other_block_id != block_id)
        .withColumn(
            "tile",
            least(block_id, other_block_id) * (num_outer + num_inner)
            + greatest(block_id, other_block_id),
        )
        .select("pool", "doc_id", "component", "tile")
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify the candidates in each tile and return edges (``a``, ``b``) between the components they connect."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        shingle_sets = build_shingle_sets(
            tile["text"].combine_chunks(), config.shingle_words
        )
        new_labels = merge_similar_components(
            old_labels, shingle_sets, config.bands, config.percent
        )
        return pa.table(
            {
                "a": old_labels[old_labels != new_labels],
                "b": new_labels[old_labels != new_labels],
            }
        )

    # Assign a pool's tiles to partitions round-robin. Hash partitioning would cause skew for large pools.
    num_partitions = shuffle_partitions(tiles.sparkSession)
    tile_texts = tiles.join(texts, "doc_id").withColumn(
        "task", pmod(F.hash("pool") + col("tile"), num_partitions).cast("int")
    )
    by_tile = tile_texts.repartitionById(num_partitions, "task").groupBy(
        "task", "pool", "tile"
    )
    return by_tile.applyInArrow(verify_tile, "a bigint, b bigint").distinct()


def _document_weight() -> Column:
    return col("n_shingles") + DOCUMENT_WEIGHT


def _block_id(blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), blocks)
