"""Compute the exact edit distance between a word sequence and its best-matching span in a text."""

from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A span ``text[start:end]`` whose Levenshtein distance from the pattern is ``edits``."""

    edits: int
    start: int
    end: int


def find_best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> Match | None:
    """Return the best match for a non-empty ``pattern`` within ``max_edits``, or ``None`` if there is none.

    Ties are broken by earliest end offset, then by shortest span.
    """
    edits, end = _find_best_match_end(pattern, text)
    if edits > max_edits:
        return None
    _, length = _find_best_match_end(
        pattern[::-1], text[max(0, end - len(pattern) - edits) : end][::-1]
    )
    return Match(edits, end - length, end)


def _find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance and its earliest end offset, using the bit-vector algorithm of Myers (1999)."""
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1

    vertical_pos, vertical_neg = full_mask, 0
    distance = min_distance = len(pattern)
    best_end = 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        if distance < min_distance:
            min_distance, best_end = distance, end
    return min_distance, best_end
