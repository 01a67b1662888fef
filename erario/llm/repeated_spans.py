"""Corpus-wide deduplication of repeated passages, detected as spans of consecutive sentences.

Every span of a few sentences is hashed, the hashes are joined across the corpus, and all but the first
occurrence of each span are removed (following Raffel et al., "Exploring the limits of transfer learning with
a unified text-to-text transformer", 2020). Texts are shuffled once, to join them with the ranges to remove.

A passage that starts and ends inside long sentences may contain no complete span. In that case a word n-gram is
used as a fallback, selected by content so that all copies agree (Schleimer et al., "Winnowing", 2003).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, collect_set, pmod, struct
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from erario.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_annotations,
    map_slices,
    store,
    with_struct_fields,
    find_duplicate_key_rows,
)
from erario.llm.words import Words, distinct, split_on_whitespace

_SENTENCE_TERMINATORS = np.isin(np.arange(256), list(b".!?"))
_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))

# Fewer words than this past the boundary of a repeated sentence can match by chance.
_MIN_SIGNIFICANT_WORDS = 5
# Spans are joined in this many hash buckets, sequentially, so that only one bucket's shuffle data is on disk.
_HASH_RANGES = 2

_SPAN_SCHEMA = "doc_id bigint, version int, start int, end int, low bigint, high int"
_CLEANED_TEXT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_removed_chars": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class SpanRule:
    """Span thresholds: consecutive sentences must reach both ``sentences`` and ``min_words``, or ``enough_words``.

    ``min_words`` prevents chance matches such as "Yes. No. Maybe.", and ``enough_words`` catches long passages
    with few full stops. A window of ``passage_words`` words with no such span falls back to an n-gram of
    ``stand_in_words`` words.
    """

    sentences: int = 3
    min_words: int = 25
    enough_words: int = 50
    passage_words: int = 51
    stand_in_words: int = 40

    def __post_init__(self):
        if not 0 < self.stand_in_words <= self.passage_words:
            raise ValueError("stand_in_words must be from 1 to passage_words")


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return every row of ``docs``, with spans that occur earlier in the corpus removed from ``text``.

    A sentence ends at the end of a line, or at a word ending in ``.``, ``!`` or ``?`` and an optional closing
    quote or bracket. Spans are compared by their words, ignoring whitespace. They are ordered by ``doc_id`` and
    then by offset, so duplicates within a text are removed too. A passage of ``rule.passage_words`` words that
    recurs with the same line breaks always has a span removed, regardless of its position or punctuation.

    Adds ``n_removed_chars`` and ``removed`` (the code point ranges removed from the original text), replacing
    any existing columns with those names. Null and empty texts, and rows without an id, are returned unchanged.
    Duplicate rows count as one document and get the same result; other rows that share an id are ordered by a
    hash of their text. Texts are never truncated.
    """
    spans = store(
        map_slices(
            select_keyed_texts(docs),
            "text",
            lambda batch: _hash_spans(batch, rule),
            _SPAN_SCHEMA,
        ),
        "spans",
    )
    buckets = (
        spans.where(pmod("low", _HASH_RANGES) == bucket_id)
        for bucket_id in range(_HASH_RANGES)
    )
    duplicates = reduce(
        DataFrame.union,
        (store(_find_duplicate_spans(bucket), "repeats") for bucket in buckets),
    )
    cuts = duplicates.groupBy(*DOCUMENT_KEY).agg(
        collect_set(array("start", "end")).alias("cuts")
    )
    annotated_docs, annotation = join_annotations(docs, store(cuts, "span-cuts"))
    remove_ranges_udf = arrow_udf(
        _remove_ranges_batch, from_arrow_type(_CLEANED_TEXT_TYPE)
    )
    return with_struct_fields(
        annotated_docs, docs.columns, remove_ranges_udf("text", annotation["cuts"])
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    position = struct(*DOCUMENT_KEY, "start")
    occurrences = find_duplicate_key_rows(spans, ["low", "high"], first=F.min(position))
    return occurrences.where(position != col("first")).select(
        *DOCUMENT_KEY, "start", "end"
    )


def _hash_spans(docs: pa.RecordBatch, rule: SpanRule) -> dict:
    """Return each span's document key, byte range and 96-bit hash. Collisions are unlikely at ten trillion spans."""
    words = split_on_whitespace(docs["text"])
    boundaries = _find_sentence_boundaries(words)
    spans = _find_sentence_spans(words, boundaries, rule)
    fallback_spans = _find_fallback_spans(words, *spans, rule)
    starts, ends = np.hstack([spans, fallback_spans])
    cut_starts, cut_ends = np.hstack(
        [spans, _trim_partial_sentences(*fallback_spans, boundaries)]
    )
    text_indices = words.owners[starts]

    hashes = memoryview(words.hashes)
    digests = b"".join(
        [
            xxh3_128_digest(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )
    low, high = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return {
        **{name: docs[name].take(text_indices) for name in DOCUMENT_KEY},
        "start": words.starts[cut_starts] - words.text_starts[text_indices],
        "end": words.ends[cut_ends - 1] - words.text_starts[text_indices],
        "low": low,
        "high": high.astype(np.int32),
    }


def _find_sentence_spans(
    words: Words, boundaries: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of the shortest span starting at, and the shortest span ending at, each sentence.

    Together these cover every sentence of any longer span, so longer spans do not need to be hashed.
    """
    indices = np.arange(len(boundaries))

    def seek_ahead(n_words: int) -> np.ndarray:
        return np.searchsorted(boundaries, boundaries + n_words)

    def seek_back(n_words: int) -> np.ndarray:
        return np.searchsorted(boundaries, boundaries - n_words, "right") - 1

    end_indices = np.minimum(
        np.maximum(indices + rule.sentences, seek_ahead(rule.min_words)),
        seek_ahead(rule.enough_words),
    )
    start_indices = np.maximum(
        np.minimum(indices - rule.sentences, seek_back(rule.min_words)),
        seek_back(rule.enough_words),
    )
    forward_mask = end_indices < len(boundaries)
    backward_mask = (start_indices >= 0) & (end_indices[start_indices] != indices)
    starts = boundaries[
        np.concatenate([indices[forward_mask], start_indices[backward_mask]])
    ]
    ends = boundaries[
        np.concatenate([end_indices[forward_mask], indices[backward_mask]])
    ]
    same_text = ends <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
    return starts[same_text], ends[same_text]


def _find_fallback_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return a fallback word range for each passage without a span, starting at the eligible word with the lowest hash.

    A span touching the passage boundary does not count, since its sentence may continue in another copy.
    """
    passage_starts = np.arange(len(words.hashes))
    passage_ends = passage_starts + rule.passage_words
    span_ends = np.full(len(passage_starts) + 1, np.iinfo(np.int64).max)
    np.minimum.at(span_ends, starts, ends)
    next_span_end = np.minimum.accumulate(span_ends[::-1])[::-1][1:]
    fallback_starts = passage_starts = passage_starts[
        (next_span_end >= passage_ends)
        & (passage_ends <= words.bounds[words.owners + 1])
    ]
    for offset in range(1, rule.passage_words - rule.stand_in_words + 1):
        fallback_starts = np.where(
            words.hashes[passage_starts + offset] < words.hashes[fallback_starts],
            passage_starts + offset,
            fallback_starts,
        )
    fallback_starts = distinct(fallback_starts)
    return fallback_starts, fallback_starts + rule.stand_in_words


def _trim_partial_sentences(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim word ranges to a sentence boundary where they extend only a few words past it."""
    inner_starts = boundaries[np.searchsorted(boundaries, starts)]
    inner_ends = boundaries[np.searchsorted(boundaries, ends + 1) - 1]
    starts = np.where(
        inner_starts < np.minimum(starts + _MIN_SIGNIFICANT_WORDS, ends),
        inner_starts,
        starts,
    )
    return starts, np.where(
        inner_ends > np.maximum(ends - _MIN_SIGNIFICANT_WORDS, starts), inner_ends, ends
    )


def _find_sentence_boundaries(words: Words) -> np.ndarray:
    """Return each sentence's first word index, followed by the word count. The end of a text counts as a line break."""
    last_byte = words.data[words.ends - 1]
    second_last_byte = words.data[words.ends - 2]
    is_boundary = np.concatenate(
        [
            [True],
            _SENTENCE_TERMINATORS[last_byte]
            | (
                _CLOSING_PUNCTUATION[last_byte]
                & _SENTENCE_TERMINATORS[second_last_byte]
            ),
        ]
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    return np.flatnonzero(is_boundary)


def _remove_ranges_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    return pa.array(
        [
            _remove_ranges(text.as_py(), ranges.as_py())
            for text, ranges in zip(texts, cuts)
        ],
        _CLEANED_TEXT_TYPE,
    )


def _remove_ranges(text: str | None, ranges: list[list[int]] | None) -> tuple:
    """Return ``text`` without the byte ``ranges``, along with the count and ranges of the removed code points."""
    if not ranges:
        return text, 0, []
    content = text.encode()
    retained_ranges, prev_end = [], 0
    for start, end in sorted(ranges):
        if not retained_ranges or content[prev_end:start].strip():
            retained_ranges.append([prev_end, start])
        prev_end = max(prev_end, end)
    retained_ranges.append([prev_end, len(content)])

    # Around a removed range, keep only the whitespace with more newlines. At either end of the text, keep none.
    for left, right in zip(retained_ranges, retained_ranges[1:]):
        before = content[slice(*left)]
        after = content[slice(*right)]
        trailing = before[len(before.rstrip()) :]
        leading = after[: len(after) - len(after.lstrip())]
        at_text_boundary = trailing == before or leading == after
        prefer_leading = leading.count(b"\n") > trailing.count(b"\n")
        left[1] -= len(trailing) if at_text_boundary or prefer_leading else 0
        right[0] += len(leading) if at_text_boundary or not prefer_leading else 0

    parts = [content[start:end].decode() for start, end in retained_ranges]
    removed_ranges, char_offset = [], 0
    for part, left, right in zip(parts, retained_ranges, retained_ranges[1:]):
        start = char_offset + len(part)
        char_offset = start + len(content[left[1] : right[0]].decode())
        removed_ranges.append((start, char_offset))
    return (
        "".join(parts),
        sum(end - start for start, end in removed_ranges),
        removed_ranges,
    )
