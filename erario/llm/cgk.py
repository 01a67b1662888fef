"""Locality-sensitive hashing for edit distance, based on sampling CGK random walk embeddings.

At each step, a walk emits the current symbol of a sequence and either advances or stays, based on a random bit
determined by the step and the symbol. Walks over similar sequences resynchronise after an edit, so a
small edit distance becomes a small Hamming distance (Chakraborty, Goldenberg and Koucký, 2016), and a few
sampled steps of the output form a hash key (Zhang and Zhang, "EmbedJoin", 2017).

Sequences are concatenated into one array, each terminated by ``END_SYMBOL``, which a walk never advances past.
"""

from bisect import bisect_right
from collections.abc import Sequence

import numpy as np

from erario.llm.words import positions_in_runs

END_SYMBOL = np.uint32(0)

# Each window is sampled within the largest of these step counts that does not exceed its walk length, so that
# windows of similar size can share hash tables. A walk takes two steps per symbol on average.
_SAMPLING_RANGES = np.array([1, 2, 3, 6, 12, 24, 48, 96])
MAX_WINDOW_LENGTH = 64
# Walks that converge on the same position stay identical, so they are deduplicated before each of these steps.
_MERGING_STEPS = (2, 6, 14, 30, 60)


def concatenate_sequences(
    sequences: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated sequences, each terminated by ``END_SYMBOL``, and their start offsets."""
    lengths = np.array([len(sequence) for sequence in sequences])
    ends = np.cumsum(lengths)
    return np.insert(
        np.concatenate(sequences), ends, END_SYMBOL
    ), ends - lengths + np.arange(len(lengths))


class CGKEmbedding:
    """A CGK embedding of ``windows``, indexed by hash tables that each sample up to ``num_samples`` steps."""

    def __init__(
        self,
        windows: Sequence[np.ndarray],
        tables: int,
        num_samples: int,
        rng: np.random.Generator,
    ):
        self._coins = _random_odd_integers(rng, _SAMPLING_RANGES[-1])
        symbols, positions = concatenate_sequences(windows)
        embedded = np.empty((len(self._coins), len(windows)), np.uint32)
        for step, multiplier in enumerate(self._coins):
            embedded[step] = symbols[positions]
            positions += embedded[step] * multiplier >> 31
        ranges = _SAMPLING_RANGES[
            np.searchsorted(
                _SAMPLING_RANGES, (embedded != END_SYMBOL).sum(axis=0), "right"
            )
            - 1
        ]

        # Each table maps a sampled step to the coefficient of its symbol in the hash key.
        self._tables: list[dict[int, np.uint32]] = []
        keys, key_window_ids = [], []
        for sampling_range in np.unique(ranges):
            window_ids = np.flatnonzero(ranges == sampling_range)
            for _ in range(tables):
                strata = np.array_split(
                    np.arange(sampling_range), min(num_samples, sampling_range)
                )
                table = dict(
                    zip(
                        (int(rng.choice(stratum)) for stratum in strata),
                        _random_odd_integers(rng, num_samples),
                    )
                )
                self._tables.append(table)
                keys.append(
                    sum(
                        embedded[step, window_ids] * coefficient
                        for step, coefficient in table.items()
                    )
                )
                key_window_ids.append(window_ids)
        order = np.argsort(np.concatenate(keys))
        self._keys = np.concatenate(keys)[order]
        self._owners = np.concatenate(key_window_ids)[order].astype(np.int32)

        # A sparse bitmap of the keys' leading bits filters out most probes before the binary search.
        self._dropped_bits = max(10, 24 - len(self._keys).bit_length())
        self._may_exist = np.zeros(1 << 32 - self._dropped_bits, bool)
        self._may_exist[self._keys >> self._dropped_bits] = True

    def collisions(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embed the text from every start position and probe the hash tables.

        Returns, for each collision, the index of the window and a text position inside the candidate match.
        """
        emitted, positions, merge_maps = self._walk_from_everywhere(symbols)
        probes, probe_positions = [], []
        for table in self._tables:
            # Accumulate keys backwards from the last sampled step, expanding to the pre-merge walks at each merge.
            keys = 0
            merge_level = bisect_right(_MERGING_STEPS, max(table))
            for step in reversed(table):
                while merge_level > bisect_right(_MERGING_STEPS, step):
                    merge_level -= 1
                    keys = keys.take(merge_maps[merge_level])
                keys = keys + emitted[step] * table[step]
            candidates = np.flatnonzero(
                self._may_exist.take(keys >> self._dropped_bits)
            )
            probes.append(keys[candidates])
            probe_positions.append(positions[min(table)][candidates])

        probes = np.concatenate(probes)
        bucket_starts = np.searchsorted(self._keys, probes)
        counts = np.searchsorted(self._keys, probes, "right") - bucket_starts
        entries = np.repeat(bucket_starts, counts) + positions_in_runs(counts)
        return self._owners[entries], np.repeat(np.concatenate(probe_positions), counts)

    def _walk_from_everywhere(
        self, symbols: np.ndarray
    ) -> tuple[dict, dict, list[np.ndarray]]:
        """Run a walk from every start position in ``symbols``.

        Returns the emitted symbols and walk positions, both keyed by step, and one array per merge that maps
        pre-merge walk indices to post-merge indices.
        """
        emitted, positions, merge_maps = {}, {}, []
        sampled_steps = set().union(*self._tables)
        first_sampled_steps = set(map(min, self._tables))
        current_positions = np.arange(len(symbols))
        for step, multiplier in enumerate(self._coins[: max(sampled_steps) + 1]):
            if step in _MERGING_STEPS:
                is_group_start = np.concatenate(
                    [[True], current_positions[1:] != current_positions[:-1]]
                )
                merge_maps.append(np.cumsum(is_group_start) - 1)
                current_positions = current_positions.take(
                    np.flatnonzero(is_group_start)
                )
            current_symbols = symbols.take(current_positions)
            if step in sampled_steps:
                emitted[step] = current_symbols
            if step in first_sampled_steps:
                positions[step] = current_positions.copy()
            current_positions += current_symbols * multiplier >> 31
        return emitted, positions, merge_maps


def _random_odd_integers(rng: np.random.Generator, count: int) -> np.ndarray:
    return rng.integers(1 << 32, size=count, dtype=np.uint32) | 1
