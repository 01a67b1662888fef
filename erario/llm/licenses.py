"""Detect license statements in documents by conditional compression, and verify them by word-level alignment.

A block that matches a template compresses much better with that template as a zstandard dictionary. Templates
are ranked by bytes saved, and the top candidates are aligned with the block to list exactly which words differ.
Text with no license keyword never leaves the JVM, and no shuffle is required.
"""

import re
from bisect import bisect_right
from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array, when

from erario.llm.alignment import find_best_match
from erario.llm.corpus import map_slices, select_texts
from erario.llm.license_texts import (
    LICENSE_KEYWORDS,
    DISTINGUISHING_WORDS,
    TEMPLATES,
    LicenseTemplate,
)

# A candidate template must save at least this fraction of the bytes it saves on an exact copy of itself.
MIN_COMPRESSION_GAIN = 0.3

_COMPRESSION_LEVEL = 6
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_VERSION_PATTERN = re.compile(r"v?\d[\d.]*")

_FINDINGS_SCHEMA = (
    "array<struct<license: string, start: int, end: int, saved_bytes: int, edits: int,"
    " missing_words: array<string>, added_words: array<string>>>"
)


class LicenseFinding(NamedTuple):
    """A match for ``license`` at code point offsets ``start`` to ``end``, with its word diff against the template."""

    license: str
    start: int
    end: int
    saved_bytes: int
    edits: int
    missing_words: list[str]
    added_words: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    *,
    edit_percent: int = 20,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted distinct ``licenses``, and ``findings`` in text order.

    Each finding has the fields of ``LicenseFinding``. Matching ignores case, punctuation and line breaks. Up to
    ``edit_percent`` of a template's words may differ, but versions, negations and license names must match.
    Overlapping findings are resolved by most matching words, then most bytes saved, then template order.

    Null and empty texts have no findings, and texts are never truncated. Rows are processed independently,
    so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    keyword_pattern = "(?i)" + "|".join(
        r"\s+".join(map(re.escape, phrase.split())) for phrase in cues
    )
    if unmatched_licenses := [
        template.license
        for template in templates
        if not re.search(keyword_pattern, template.text)
    ]:
        raise ValueError(f"no cue occurs in a template of {unmatched_licenses}")

    def scan_batch(batch: pa.RecordBatch) -> dict:
        dictionaries = _build_dictionaries(tuple(templates), edit_percent)
        findings = [
            _find_licenses(text, keyword_pattern, dictionaries) if text else []
            for text in batch["text"].to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "findings": findings}

    masked_df = select_texts(docs).withColumn(
        "text", when(col("text").rlike(keyword_pattern), col("text"))
    )
    findings_df = map_slices(
        masked_df, "text", scan_batch, f"doc_id bigint, findings {_FINDINGS_SCHEMA}"
    )
    return findings_df.select(
        "doc_id",
        sort_array(array_distinct("findings.license")).alias("licenses"),
        "findings",
    )


class _CompressionDictionary:
    """A license template prepared as a raw-content zstandard dictionary."""

    def __init__(self, template: LicenseTemplate, edit_percent: int):
        self.license = template.license
        self.words = [
            _normalise_word(word) for word in _WORD_PATTERN.findall(template.text)
        ]
        self.max_edits = len(self.words) * edit_percent // 100
        # Search radius: a match lies within this many words of any keyword it contains.
        self.reach = len(self.words) + self.max_edits
        dictionary = zstandard.ZstdCompressionDict(
            _encode_words(self.words), zstandard.DICT_TYPE_RAWCONTENT
        )
        self._aided = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
        self._unaided = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self.full_saving = self.saving(self.words)

    def saving(self, block: list[str]) -> int:
        """Return the bytes saved by compressing ``block`` with this dictionary rather than without it."""
        content = _encode_words(block)
        return len(self._unaided.compress(content)) - len(self._aided.compress(content))

    def confirm(
        self, block: list[str], spans: list[re.Match], saved_bytes: int
    ) -> LicenseFinding | None:
        """Return a finding if ``block`` contains the template with only allowed differences, otherwise None."""
        if not (match := find_best_match(self.words, block, self.max_edits)):
            return None
        matched_words = block[match.start : match.end]
        missing, added = [], []
        for opcode, *bounds in SequenceMatcher(
            None, self.words, matched_words, autojunk=False
        ).get_opcodes():
            if opcode != "equal":
                missing += self.words[slice(*bounds[:2])]
                added += matched_words[slice(*bounds[2:])]
        if DISTINGUISHING_WORDS.intersection(missing + added) or any(
            map(_VERSION_PATTERN.fullmatch, missing)
        ):
            return None
        start = spans[match.start].start()
        end = spans[match.end - 1].end()
        return LicenseFinding(
            self.license, start, end, saved_bytes, match.edits, missing, added
        )


@lru_cache(maxsize=1)
def _build_dictionaries(
    templates: tuple[LicenseTemplate, ...], edit_percent: int
) -> list[_CompressionDictionary]:
    return [_CompressionDictionary(template, edit_percent) for template in templates]


def _find_licenses(
    text: str, keyword_pattern: str, dictionaries: list[_CompressionDictionary]
) -> list[LicenseFinding]:
    """Rank the templates around each keyword not covered by an earlier finding, and verify the top candidates."""
    spans = list(_WORD_PATTERN.finditer(text))
    words = [_normalise_word(span[0]) for span in spans]
    word_ends = [span.end() for span in spans]
    findings: list[LicenseFinding] = []
    last_finding_end = 0
    for hit in re.finditer(keyword_pattern, text):
        if hit.start() < last_finding_end:
            continue
        min_idx, keyword_idx = bisect_right(word_ends, last_finding_end), bisect_right(
            word_ends, hit.start()
        )
        blocks = [
            slice(
                max(min_idx, keyword_idx - dictionary.reach + 1),
                keyword_idx + dictionary.reach,
            )
            for dictionary in dictionaries
        ]
        candidates = [
            (dictionary.saving(words[block]), dictionary, block)
            for dictionary, block in zip(dictionaries, blocks)
        ]
        confirmed = [
            (len(dictionary.words) - 2 * finding.edits, finding)
            for gain, dictionary, block in sorted(
                candidates, key=lambda entry: -entry[0]
            )
            if gain >= MIN_COMPRESSION_GAIN * dictionary.full_saving
            and (finding := dictionary.confirm(words[block], spans[block], gain))
        ]
        if confirmed := [
            entry for entry in confirmed if entry[1].start <= hit.start() < entry[1].end
        ]:
            findings.append(max(confirmed, key=lambda entry: entry[0])[1])
            last_finding_end = findings[-1].end
    return findings


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _normalise_word(word: str) -> str:
    return word.lower().replace("licence", "license")
