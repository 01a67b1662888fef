"""Find verbatim excerpts of benchmark items in a text using word n-grams.

Every n-gram of the minimum length is hashed on both sides, so there are no false negatives. Hits are verified
against the words.
"""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np

from erario.llm.alignment import Match
from erario.llm.words import positions_in_runs

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ExcerptIndex:
    """Hash index of every n-gram of ``length`` symbols in ``items``, deduplicated per item."""

    def __init__(self, items: Sequence[np.ndarray], length: int):
        self._length = length
        keys = _hash_ngrams(np.concatenate(items), length)
        item_indices = np.repeat(
            np.arange(len(items), dtype=np.int32), [len(item) for item in items]
        )
        ngram_starts = np.flatnonzero(
            item_indices[: len(keys)] == item_indices[length - 1 :]
        )
        ngram_starts = ngram_starts[np.argsort(keys[ngram_starts], kind="stable")]
        keys = keys[ngram_starts]
        item_indices = item_indices[ngram_starts]
        is_first_occurrence = np.ones(len(keys), bool)
        is_first_occurrence[1:] = (keys[1:] != keys[:-1]) | (
            item_indices[1:] != item_indices[:-1]
        )
        self._keys = keys[is_first_occurrence]
        self._owners = item_indices[is_first_occurrence]

        # A sparsely populated lookup table of hash prefixes rejects most probes before the binary search.
        self._dropped_bits = max(42, 56 - len(self._keys).bit_length())
        self._may_exist = np.zeros(1 << 64 - self._dropped_bits, bool)
        self._may_exist[self._keys >> self._dropped_bits] = True

    def collisions(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and the start position in ``symbols`` of each n-gram hash match."""
        probes = _hash_ngrams(symbols, self._length)
        positions = np.flatnonzero(self._may_exist[probes >> self._dropped_bits])
        lower_bounds = np.searchsorted(self._keys, probes[positions])
        counts = np.searchsorted(self._keys, probes[positions], "right") - lower_bounds
        return self._owners[
            np.repeat(lower_bounds, counts) + positions_in_runs(counts)
        ], np.repeat(positions, counts)


def find_longest_excerpt(
    item: np.ndarray, text: np.ndarray, positions: Sequence[int], min_length: int
) -> Match | None:
    """Return the longest excerpt of ``item`` in ``text`` with at least ``min_length`` words. Ties go to the earliest.

    ``positions`` holds the start of every colliding n-gram, sorted ascending. The match's ``edits`` is the number
    of item words outside the excerpt.
    """
    item_bytes = item.tobytes()
    best_length = min_length - 1
    best = None
    for consecutive_starts in np.split(
        positions, np.flatnonzero(np.diff(positions) > 1) + 1
    ):
        max_end = min(len(text), consecutive_starts[-1] + min_length)
        for start in consecutive_starts.tolist():
            ends = range(start + best_length + 1, max_end + 1)
            if extra_length := bisect_left(
                ends,
                True,
                key=lambda end, start=start: text[start:end].tobytes()
                not in item_bytes,
            ):
                best_length += extra_length
                best = Match(len(item) - best_length, start, start + best_length)
    return best


def _hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    symbols = symbols.astype(np.uint64)
    hashes = np.zeros(max(0, len(symbols) - length + 1), np.uint64)
    for offset in range(length):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes
