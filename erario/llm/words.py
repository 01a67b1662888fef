"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")
_WHITESPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_WHITESPACE_TO_SPACE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalisation. A null text has no words."""
    content, text_starts = concatenate_texts(texts, "\n")
    return _build_words(
        content,
        text_starts,
        np.frombuffer(content.translate(_WHITESPACE_TO_SPACE), np.uint8) != _SPACE,
    )


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, treating punctuation as whitespace. A null text has no words."""
    content, text_starts = concatenate_texts(pc.utf8_lower(texts), "\n")
    data = np.frombuffer(content.translate(_PUNCTUATION_TO_SPACE), np.uint8)
    is_word_byte = data != _SPACE
    # The UTF-8 lead byte and sequence length of the punctuation and symbols at U+0080-00BF and U+2000-2FFF.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_word_byte.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(length),
            False,
            mode="clip",
        )
    return _build_words(content, text_starts, is_word_byte)


def concatenate_texts(texts: pa.Array, terminator: str) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 texts, each followed by ``terminator``, and the offsets that delimit them."""
    empty, terminator = (
        pa.scalar(text, pa.large_string()) for text in ("", terminator)
    )
    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(""), empty, terminator
    )
    _, offsets, content = terminated_texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return content[: offsets[-1]].to_pybytes(), offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers, using the SplitMix64 constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based positions within consecutive runs: lengths 2, 0, 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _build_words(
    content: bytes, text_starts: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2].copy()
    lengths = ends - starts

    # Hash words in 8-byte blocks, using a strided view that exposes a 64-bit integer at every byte offset.
    blocks = np.ndarray(len(content), "<u8", content + bytes(8), strides=1)
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_blocks)
    offsets = 8 * (1 + positions_in_runs(n_extra_blocks))
    extra_blocks = (
        blocks[starts[word_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(
        hashes, word_indices, mix64(extra_blocks ^ mix64(offsets.view(np.uint64)))
    )

    bounds = np.searchsorted(starts, text_starts)
    return Words(
        mix64(hashes),
        starts,
        ends,
        bounds,
        np.frombuffer(content, np.uint8),
        text_starts,
    )
