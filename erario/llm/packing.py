"""Best-fit packing of tokenized documents into training sequences.

Only documents longer than a sequence are split. Pieces are packed longest first, each into the open sequence
with the least free space that still fits it (Ding et al., "Fewer truncations improve language modeling",
2024). Packing is sequential, but depends only on the histogram of piece lengths. A plan for the whole corpus is
built from that histogram, in memory bounded by the sequence capacity, and each piece looks up its position by
its rank among pieces of the same length. Token ids are materialized once and shuffled once.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from erario import storage
from erario.errors import MissingDataError
from erario.llm.corpus import map_slices, store, select_texts, with_struct_fields
from erario.llm.tokens import TOKEN_ID_DTYPE, shared_encoder
from erario.operators.ordered import running_totals

# Larger batches have proportionally fewer distinct words to encode, but increase Python worker memory usage.
_BATCH_BYTES = 2 << 20

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 2048,
    eos_token_id: int = 0,
    shard_documents: int = 8192,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each text is encoded with the given ``tokenizers`` file and followed by ``eos_token_id``. A document longer than
    a sequence is split so that every piece except the first fills a sequence. The columns are ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length``, ``ids`` (unsigned little-endian 32-bit
    integers), ``sequence_id`` and ``offset`` (both starting at 0 with no gaps).

    A null or empty text yields only ``eos_token_id``, and there is no limit on text length. Every row is packed,
    including duplicates and rows with a null id. Pieces of equal length are ranked by hash shard (about
    ``shard_documents`` documents each), then by document order, so the result does not depend on partitioning or
    task retries. Shards only parallelize the ranking and do not affect packing efficiency. Other columns are ignored.
    """
    spark = docs.sparkSession
    if not storage.exists(spark, tokenizer_file):
        raise MissingDataError(f"no tokenizer at {tokenizer_file}")
    tokenizer_json = spark.sparkContext.broadcast(
        storage.read_text(spark, tokenizer_file)
    )
    num_shards = max(1, math.ceil(docs.count() / shard_documents))

    def tokenize_and_split(batch: pa.RecordBatch) -> list[tuple]:
        encoded = shared_encoder(tokenizer_json.value).encode(batch["text"])
        return [
            (doc_id, *piece)
            for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded)
            for piece in _split_into_pieces(
                np.append(token_ids, TOKEN_ID_DTYPE.type(eos_token_id)), capacity
            )
        ]

    pieces = map_slices(
        select_texts(docs), "text", tokenize_and_split, _PIECE_SCHEMA, _BATCH_BYTES
    )
    sharded = store(
        pieces.withColumn(
            "shard", pmod(xxhash64("doc_id", "piece", "ids"), lit(num_shards))
        ),
        "pieces",
    )
    plan = spark.sparkContext.broadcast(
        _PackingPlan(dict(sharded.groupBy("length").count().collect()), capacity)
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_positions(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return plan.value.places(lengths.to_numpy(), ranks.to_numpy())

    order_by = ["doc_id", "piece", "start", "ids"]
    ranked = running_totals(
        sharded, {"pieces": lit(1)}, order_by, ["length"], col("shard")
    )
    return with_struct_fields(
        ranked, pieces.columns, assign_positions("length", "pieces_before")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``lengths`` for attention masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"],
            lit(b""),
            lambda acc, token_ids: concat(acc, token_ids),
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


class BestFitPacker:
    """Bin packer for equal-capacity bins that uses a segment tree to find the best fit in logarithmic time.

    The tree has one leaf per amount of free space. A leaf stores that amount if any bin has it, otherwise 0, and
    each internal node stores the maximum of its subtree. Identically filled bins are stored as one range of ids.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << (capacity - 1).bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins_with_room: dict[int, list[range]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, or in a new bin. Return the bin id and the item's offset."""
        bins, _, offset = self.place_some(length, 1)
        return bins.start, offset

    def place_some(self, length: int, count: int) -> tuple[range, int, int]:
        """Place up to ``count`` equal-length items in a range of identically filled bins, as if placed one by one.

        Return the bin ids, the number of items added to each bin, and the offset of the first added item.
        """
        free_space = self._tightest_room(length)
        # The bin that received an item remains the best fit for the next one, as long as it has space.
        items_per_bin = min(count, free_space // length)
        num_bins = count // items_per_bin
        if free_space == self._capacity:
            bins = range(self._opened, self._opened + num_bins)
            self._opened += num_bins
        else:
            bins = self._bins_with_room[free_space].pop()
            if len(bins) > num_bins:
                self._bins_with_room[free_space].append(bins[num_bins:])
                bins = bins[:num_bins]
            self._refresh(free_space)
        if remaining_space := free_space - items_per_bin * length:
            self._bins_with_room[remaining_space].append(bins)
            self._refresh(remaining_space)
        return bins, items_per_bin, self._capacity - free_space

    def _tightest_room(self, length: int) -> int:
        if self._most_room[1] < length:
            return self._capacity
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return self._most_room[node]

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._most_room[node] = free_space if self._bins_with_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


class _PackingPlan:
    """Best-fit decreasing plan built from piece counts by length. Each step fills a range of sequences identically."""

    def __init__(self, counts_by_length: Mapping[int, int], capacity: int):
        packer = BestFitPacker(capacity)
        steps = []
        num_placed = 0
        self._longer = np.zeros(capacity + 1, np.int64)
        for length in sorted(counts_by_length, reverse=True):
            self._longer[length], end = (
                num_placed,
                num_placed + counts_by_length[length],
            )
            while num_placed < end:
                bins, items_per_bin, offset = packer.place_some(
                    length, end - num_placed
                )
                steps.append((num_placed, bins.start, items_per_bin, offset))
                num_placed += items_per_bin * len(bins)
        self._steps = np.array(steps, np.int64).reshape(-1, 4).T.copy()

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> pa.StructArray:
        """Return each piece's sequence id and offset, given its length and zero-based rank within that length."""
        global_ranks = self._longer[lengths] + ranks
        first_rank, first_bin, items_per_bin, offset = self._steps[
            :, np.searchsorted(self._steps[0], global_ranks, "right") - 1
        ]
        bin_index, item_index = np.divmod(global_ranks - first_rank, items_per_bin)
        return pa.StructArray.from_arrays(
            [first_bin + bin_index, offset + item_index * lengths],
            ["sequence_id", "offset"],
        )


def _split_into_pieces(
    token_ids: np.ndarray, capacity: int
) -> Iterator[tuple[int, int, int, bytes]]:
    for piece_index, end in enumerate(
        range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity)
    ):
        start = max(0, end - capacity)
        yield piece_index, start, end - start, token_ids[start:end].tobytes()
