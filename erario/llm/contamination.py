"""Detect benchmark contamination: corpus passages that match benchmark items exactly or with a few edits.

The items are the query set. They are indexed in blocks of bounded size, and each block's index is broadcast,
so the corpus is scanned but never shuffled. A window starts at every word of every document. Windows that
collide with an item under a CGK embedding are verified by exact edit distance. Verbatim excerpts, which can
have a large edit distance from the full item, are looked up by hash in the same scan.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length

from erario.errors import JobError
from erario.llm.alignment import Match, find_best_match
from erario.llm.cgk import MAX_WINDOW_LENGTH, CGKEmbedding, concatenate_sequences
from erario.llm.corpus import map_slices, store, select_texts
from erario.llm.excerpts import ExcerptIndex, find_longest_excerpt
from erario.llm.words import split_normalised_words
from erario.operators.ordered import running_totals

_LEAK_SCHEMA = "doc_id bigint, item_id bigint, item_words int, edits int, first_word int, n_words int"

# Number of randomly edited item copies used to estimate an index's recall.
RECALL_TRIALS = 2000
# If an index needs more embeddings than this, its target recall is unreachable with the given config.
MAX_EMBEDDINGS = 200


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching corpus passages against benchmark items.

    A passage matches an item if their word-level edit distance is at most ``edit_percent`` of the item's length.

    Embeddings are added until they reach ``recall`` on trial copies with the maximum allowed edits. Recall is
    higher for copies with fewer edits, and exact copies are always found. Each embedding has ``tables`` hash tables
    of ``samples`` sampled steps per window size; more samples reduce false-positive candidates in large benchmarks.

    If ``excerpt_words`` is set, that many consecutive words of an item also count as a match and are always found.
    """

    edit_percent: int = 10
    recall: float = 0.95
    tables: int = 3
    samples: int = 4
    seed: int = 0
    excerpt_words: int | None = None

    def __post_init__(self):
        if self.excerpt_words is not None and self.excerpt_words < 1:
            raise ValueError("excerpt_words must be at least 1")

    def max_edits(self, word_count: int) -> int:
        """Return the maximum edit distance allowed for an item of ``word_count`` words."""
        return word_count * self.edit_percent // 100


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per match between a row of ``docs`` and an item of ``benchmark`` (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, ``item_words``, and the closest passage's ``edits``,
    ``first_word`` (zero-based) and ``n_words``. Ties go to the earliest passage. Matching ignores case and
    punctuation. Each index holds ``block_bytes`` of items, plus at most one extra item.

    If only excerpts of an item are found, the longest is reported, and ``edits`` is the number of item words
    missing from it.

    Null texts and texts with no words never match, on either side. Documents and items are never truncated.
    Null ids are preserved. Duplicate documents are reported separately, while items are deduplicated.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    leak_dfs = []
    for items in _blocks(benchmark, block_bytes):
        index = ItemIndex(
            items["item_id"].to_pylist(),
            hash_words(items["text"].combine_chunks()),
            config,
        )
        index_bc = spark.sparkContext.broadcast(index)
        if leak_dfs:
            # Materialize the previous block's result so executors can release its broadcast index.
            leak_dfs[-1] = store(leak_dfs[-1], "leaks")
        leak_dfs.append(
            map_slices(
                select_texts(docs),
                "text",
                lambda batch, index_bc=index_bc: index_bc.value.leaks(batch),
                _LEAK_SCHEMA,
            )
        )
    return (
        reduce(DataFrame.union, leak_dfs)
        if leak_dfs
        else spark.createDataFrame([], _LEAK_SCHEMA)
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = (
        benchmark.select(col("item_id").cast("bigint").alias("item_id"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    if total_bytes > block_bytes:
        items = running_totals(
            items, {"bytes": octet_length("text")}, ["item_id", "text"]
        )
        items = store(
            items.withColumn("block", floor(col("bytes_before") / block_bytes)),
            "benchmark",
        )
        for block_id in range(math.ceil(total_bytes / block_bytes)):
            yield items.filter(col("block") == block_id).toArrow()
    elif total_bytes:
        yield items.toArrow()


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return an array of 64-bit word hashes for each text."""
    words = split_normalised_words(texts)
    return [
        words.hashes[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]


class ItemIndex:
    """CGK embedding index over one block of benchmark items.

    An item longer than ``MAX_WINDOW_LENGTH`` is split into several windows, at least one of which must be within
    its share of the edit budget. Candidates are still verified against the full item.
    """

    def __init__(
        self,
        item_ids: Sequence[int | None],
        items: Sequence[np.ndarray],
        config: MatchConfig,
    ):
        self._matching = config
        non_empty_items = [
            (item_id, item) for item_id, item in zip(item_ids, items) if len(item)
        ]
        self._items = sorted(non_empty_items, key=lambda entry: entry[1].tobytes())
        item_windows = [
            np.array_split(item, math.ceil(len(item) / MAX_WINDOW_LENGTH))
            for _, item in self._items
        ]
        self._item_of_window = np.repeat(
            np.arange(len(item_windows)), [len(windows) for windows in item_windows]
        )
        self.embeddings: list[CGKEmbedding] = []
        self._excerpts: ExcerptIndex | None = None
        if item_windows:
            self._embed_until_recall(
                [
                    _to_uint32_symbols(window)
                    for windows in item_windows
                    for window in windows
                ]
            )
            if config.excerpt_words:
                self._excerpts = ExcerptIndex(
                    [_to_uint32_symbols(item) for _, item in self._items],
                    config.excerpt_words,
                )

    def leaks(self, batch: pa.RecordBatch) -> list[tuple]:
        """Return the verified matches in a batch of documents."""
        texts = hash_words(batch["text"])
        doc_ids = batch["doc_id"].to_pylist()
        symbols, offsets = concatenate_sequences(
            [_to_uint32_symbols(text) for text in texts]
        )
        hits = {
            hit
            for embedding in self.embeddings
            for hit in self._hits(embedding, symbols, offsets)
        }
        full_candidates = _group_positions_by_pair(hits)
        excerpt_candidates = {}
        if self._excerpts:
            excerpt_candidates = _group_positions_by_pair(
                _map_hits_to_texts(*self._excerpts.collisions(symbols), offsets)
            )
        rows = []
        for pair in sorted(full_candidates | excerpt_candidates):
            text_idx, item_idx = pair
            item_id, item = self._items[item_idx]
            best = self._verify(item, texts[text_idx], full_candidates.get(pair, []))
            if not best and pair in excerpt_candidates:
                best = find_longest_excerpt(
                    item,
                    texts[text_idx],
                    excerpt_candidates[pair],
                    self._matching.excerpt_words,
                )
            if best:
                rows.append(
                    (
                        doc_ids[text_idx],
                        item_id,
                        len(item),
                        best.edits,
                        best.start,
                        best.end - best.start,
                    )
                )
        return rows

    def _hits(
        self, embedding: CGKEmbedding, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, item index, position in text) for each hash collision."""
        window_indices, positions = embedding.collisions(symbols)
        return _map_hits_to_texts(
            self._item_of_window[window_indices], positions, offsets
        )

    def _verify(
        self, item: np.ndarray, text: np.ndarray, positions: Sequence[int]
    ) -> Match | None:
        """Return the best match for ``item`` near any of ``positions``, which must be sorted ascending."""
        max_edits = self._matching.max_edits(len(item))
        radius = len(item) + max_edits
        regions: list[list[int]] = []
        for position in positions:
            if regions and position - radius <= regions[-1][1]:
                regions[-1][1] = position + radius
            else:
                regions.append([max(0, position - radius), position + radius])
        matches = [
            Match(match.edits, start + match.start, start + match.end)
            for start, end in regions
            if (
                match := find_best_match(
                    item.tolist(), text[start:end].tolist(), max_edits
                )
            )
        ]
        return min(matches, default=None)

    def _embed_until_recall(self, windows: Sequence[np.ndarray]) -> None:
        config = self._matching
        rng = np.random.default_rng(config.seed)
        sampled_indices = rng.integers(len(self._items), size=RECALL_TRIALS).tolist()
        trials = concatenate_sequences(
            [
                _to_uint32_symbols(self._edited(self._items[idx][1], rng))
                for idx in sampled_indices
            ]
        )
        missed = set(enumerate(sampled_indices))
        while not self.embeddings or len(missed) > (1 - config.recall) * RECALL_TRIALS:
            if len(self.embeddings) == MAX_EMBEDDINGS:
                raise JobError(
                    f"{MAX_EMBEDDINGS} embeddings do not reach the recall of {config}"
                )
            self.embeddings.append(
                CGKEmbedding(windows, config.tables, config.samples, rng)
            )
            missed -= {hit[:2] for hit in self._hits(self.embeddings[-1], *trials)}

    def _edited(self, item: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return a copy of ``item`` with the maximum allowed random insertions, deletions and substitutions."""
        words = item.tolist()
        for _ in range(self._matching.max_edits(len(words))):
            position = rng.integers(len(words))
            n_deleted, n_inserted = ((0, 1), (1, 0), (1, 1))[rng.integers(3)]
            words[position : position + n_deleted] = rng.integers(
                1 << 63, size=n_inserted
            ).tolist()
        return np.array(words, np.uint64)


def _map_hits_to_texts(
    items: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    return zip(
        text_indices.tolist(),
        items.tolist(),
        (positions - offsets[text_indices]).tolist(),
    )


def _group_positions_by_pair(
    hits: Iterable[tuple[int, int, int]],
) -> dict[tuple[int, int], list[int]]:
    """Group hit positions by (text index, item index), sorted ascending."""
    return {
        pair: [position for *_, position in group]
        for pair, group in groupby(sorted(hits), lambda hit: hit[:2])
    }


def _to_uint32_symbols(word_hashes: np.ndarray) -> np.ndarray:
    """Convert word hashes to 32-bit symbols for the CGK random walk. No symbol equals ``END_SYMBOL``."""
    return word_hashes.astype(np.uint32) | 1
