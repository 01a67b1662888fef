"""Shingling, MinHash LSH with tensored banding, and exact Jaccard verification of bounded batches."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm.words import distinct, mix64, split_on_whitespace

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Shingles are permuted in batches to bound memory usage on very long texts.
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding scheme with two groups of ``size`` half keys, each built from ``width`` minhashes.

    Each pair of half keys, one from each group, forms an LSH key (Andoni and Indyk, "Efficient algorithms for
    substring near neighbor problem", 2006). The defaults give 144 keys of 6 minhashes each while computing
    only 72 minhashes instead of 864.
    """

    size: int = 12
    width: int = 3
    seed: int = 0

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share an LSH key.

        With the default settings, this is 0.99998 at a similarity of 0.85.
        """
        return (1 - (1 - similarity**self.width) ** self.size) ** 2

    def halves(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the half keys of a non-empty shingle set: the first group followed by the second."""
        values = (shingles >> 32).astype(np.uint32) | 1
        minhashes = np.full(len(self._permutations), np.iinfo(np.uint32).max, np.uint64)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._permutations * values[start : start + _SHINGLE_BATCH_SIZE]
            minhashes = np.minimum(minhashes, permuted.min(axis=1))
        return (
            (minhashes * self._salts).reshape(-1, self.width).sum(axis=1).view(np.int64)
        )

    @cached_property
    def _salts(self) -> np.ndarray:
        return (
            mix64(
                (
                    np.arange(2 * self.size * self.width, dtype=np.uint64)
                    + (self.seed << 32 | 1)
                )
                * _HASH_MULTIPLIER
            )
            | 1
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, which suffice as permutations because the inputs are already random."""
        return (mix64(self._salts).astype(np.uint32) | 1)[:, None]


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_words`` words.

    Only ASCII letters are lowercased. A text shorter than a shingle yields one shingle with all its words,
    and a text without words yields none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    padded_hashes = np.insert(
        words.hashes, np.repeat(words.bounds[1:], shingle_words), 0
    )
    num_windows = len(padded_hashes) - shingle_words + 1
    shingles = padded_hashes[:num_windows]
    for offset in range(1, shingle_words):
        shingles = (
            shingles * _HASH_MULTIPLIER + padded_hashes[offset : offset + num_windows]
        )
    shingles = mix64(shingles)

    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + shingle_words * np.arange(len(texts))
    ends = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return [distinct(shingles[start:end]) for start, end in zip(starts, ends)]


def merge_similar_components(
    labels: np.ndarray,
    shingle_sets: list[np.ndarray],
    bands: TensoredBands,
    min_percent: int,
) -> np.ndarray:
    """Merge the component labels of sets that share an LSH key and reach ``min_percent`` Jaccard similarity.

    All sets must be non-empty. Pairs that already have the same label are skipped, so near-identical copies
    cost one comparison each.
    """
    labels = labels.copy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    half_keys = np.array([bands.halves(shingles) for shingles in shingle_sets]).reshape(
        len(shingle_sets), 2, -1
    )
    bitmap = _build_shared_shingle_bitmap(shingle_sets, sizes)
    for i in range(1, len(shingle_sets)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        candidates = candidates[
            (half_keys[candidates] == half_keys[i]).any(axis=2).all(axis=1)
        ]
        overlap = np.bitwise_count(bitmap[candidates] & bitmap[i]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * overlap >= min_percent * (sizes[candidates] + sizes[i] - overlap)
        ]
        if len(matches):
            labels_to_merge = distinct(np.append(labels[matches], labels[i]))
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge[0]
    return labels


def _build_shared_shingle_bitmap(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Build a bitmap with one row per set and one bit per shingle that occurs in more than one set."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    mask = is_shared[shingle_ids]
    row = np.repeat(np.arange(len(shingle_sets)), sizes)[mask]
    column = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]
    bitmap = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmap, (row, column // 64), np.uint64(1) << (column % 64).astype(np.uint64)
    )
    return bitmap
