"""Encode full texts as token ids using a ``tokenizers`` definition file."""

import json
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from erario.llm.words import concatenate_texts, distinct

TOKEN_ID_DTYPE = np.dtype("<u4")

# The pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# `tiktoken` slows down, and eventually fails, on very long words and whitespace runs.
_LONG_RUN_LENGTH = 512


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE never merges a word with the whitespace after it, so each distinct word in a batch is
    encoded once, using ``tiktoken`` with the file's vocabulary. This is about ten times as fast. Other
    tokenizer types, added tokens and very long words fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._exact = Tokenizer.from_str(definition)
        self._exact.no_truncation()
        self._exact.no_padding()
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = None
        if _is_plain_byte_level(config):
            self._fast = _to_tiktoken_encoding(config["model"]["vocab"], self._added)
            tokens = map(
                self._exact.id_to_token,
                range(1 + max(self._exact.get_vocab().values())),
            )
            self._token_bytes = np.array(
                [
                    len(token.encode() if token in self._added else token or "")
                    for token in tokens
                ]
            )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without truncation. A null text produces an empty array."""
        content, text_starts = concatenate_texts(texts, "")
        if self._fast is None or not content:
            return [self._encode(text or "") for text in texts.to_pylist()]
        word_starts = _find_word_starts(np.frombuffer(content, np.uint8), text_starts)
        words = pa.LargeStringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(content)
        )
        words = words.dictionary_encode()
        bounds = np.searchsorted(word_starts, text_starts)
        boundary_words = words.indices.to_numpy().take(
            np.concatenate([bounds, bounds - 1]), mode="clip"
        )
        ids = self._encode_words(words.dictionary, boundary_words).take(words.indices)
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[bounds[1:-1]])

    def _encode_words(self, words: pa.Array, boundary_words: np.ndarray) -> pa.Array:
        """Return each word's token ids. Words can be concatenated without merging, unless they start or end a text."""
        content, starts = concatenate_texts(words, "")
        segment_offsets = starts[
            distinct(
                np.concatenate([[0, len(words)], boundary_words, boundary_words + 1])
            )
        ]
        ids = np.concatenate(
            [
                self._encode(content[start:end].decode())
                for start, end in pairwise(segment_offsets)
            ]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), starts, "right"), ids
        )

    def _encode(self, text: str) -> np.ndarray:
        if (
            self._fast is None
            or any(token in text for token in self._added)
            or _has_long_run(text)
        ):
            return np.array(
                self._exact.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
            )
        return self._fast.encode_to_numpy(text, disallowed_special=()).astype(
            TOKEN_ID_DTYPE, copy=False
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return an encoder cached per Python worker, so that only the worker's first task has to build it."""
    return Encoder(definition)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer uses standard byte-level pre-tokenization and applies merges in token id order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if config["normalizer"] or model.get("type") != "BPE" or model.get("dropout"):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    for token in config["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
        ):
            return False
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model["merges"]
    ]
    return (
        merged_ids == sorted(merged_ids)
        and -1 not in merged_ids
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )


def _to_tiktoken_encoding(
    vocabulary: dict[str, int], added_tokens: list[str]
) -> tiktoken.Encoding:
    # Printable bytes map to themselves; the rest map, in order, to the characters starting at U+0100.
    alphabet = sorted(ByteLevel.alphabet())
    printable = [ord(character) for character in alphabet if ord(character) < 256]
    char_to_byte = dict(
        zip(alphabet, [*printable, *sorted(set(range(256)) - set(printable))])
    )
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _find_word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or newline after a known non-whitespace character."""
    separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    last_byte = data.take(separators - 1, mode="clip")
    second_last_byte = data.take(separators - 2, mode="clip")
    is_word_start = np.zeros(len(data) + 1, bool)
    # Known non-whitespace means visible ASCII, or a two-byte character from U+00C0 upwards.
    is_word_start[separators] = ((last_byte > ord(" ")) & (last_byte < 0x7F)) | (
        (second_last_byte >= 0xC3) & (second_last_byte <= 0xDF)
    )
    is_word_start[text_starts] = True
    return np.flatnonzero(is_word_start)


def _has_long_run(text: str) -> bool:
    chunks = (
        text[end - _LONG_RUN_LENGTH : end]
        for end in range(_LONG_RUN_LENGTH, len(text) + 1, _LONG_RUN_LENGTH)
    )
    return any(" " not in chunk or chunk.isspace() for chunk in chunks)
