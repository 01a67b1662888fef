"""Exact and fuzzy line deduplication with a deletion-neighbourhood join, using only built-in Spark SQL functions.

A variant of a line has one gap per allowed edit, each deleting zero or one character. Two lines are within the
maximum edit distance if and only if they share a variant. All lines that share a variant therefore match each
other, so each is compared only with the earliest, regardless of group size.

Generating variants for every character would produce many times more data than the corpus. For a single edit,
whole blocks are deleted first: unless another line has the same text around a block, no variant inside that
block can match. This prunes only variants with no join match and keeps the cost linear for very long lines.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    first,
    flatten,
    get,
    inline,
    left,
    levenshtein,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    substr,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from erario.functions.binding import let
from erario.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_annotations,
    store,
    with_struct_fields,
    find_duplicate_key_rows,
)
from erario.operators.joins import lookup

# Each line is split into this many blocks. Only the few lines that share the text around a block become candidates.
SCREENING_BLOCKS = 4
# Candidates are repeatedly split into this many blocks until no piece is longer than MAX_PIECE_LENGTH.
REFINEMENT_BLOCKS = 16
MAX_PIECE_LENGTH = 48

_WHITESPACE = " \t\v\f\r"
_MAX_UTF8_CHAR_BYTES = 4


def remove_repeated_lines(
    docs: DataFrame, *, max_edits: int = 1, min_fuzzy_chars: int = 20
) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus from each row's ``text``, keeping all rows.

    Lines are split on ``\\n``, trimmed for comparison, and ordered by ``doc_id`` and then by line number. A line is
    a duplicate if any earlier line, even a removed one, is identical to it, or is within ``max_edits`` character
    edits when both have at least ``min_fuzzy_chars`` characters. With more than one edit, a line of n
    characters has about (2n) ** max_edits variants, which is practical only for corpora of short lines.

    Adds ``n_lines``, ``n_equal_removed`` and ``n_similar_removed``, replacing any columns with those names.
    Blank lines are kept and not counted. Null and empty texts, and rows with a null id, are returned unchanged.
    Duplicate rows count as one document and get the same result; other rows that share an id are ordered by a
    hash of their text. There is no limit on line or text length.
    """
    first_occurrences = store(
        _find_first_occurrences(_lines(docs), min_fuzzy_chars), "first-lines"
    )
    line_flags = first_occurrences.select("place", lit(False).alias("similar"))
    if max_edits:
        screening_keys = first_occurrences.select(
            "place", explode("screening_keys").alias("key")
        )
        candidates = (
            find_duplicate_key_rows(screening_keys, ["key"])
            if max_edits == 1
            else screening_keys
        )
        near_duplicates = _find_near_duplicate_lines(
            store(_fetch(docs, candidates), "suspect-lines"), max_edits
        )
        line_flags = line_flags.unionByName(
            near_duplicates.select("place", lit(True).alias("similar"))
        )

    annotations = (
        line_flags.select("place.*", "similar")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_list(when(~col("similar"), col("number"))).alias("firsts"),
            collect_set(when(col("similar"), col("number"))).alias("similar"),
        )
    )
    annotated_docs, annotation = join_annotations(
        docs, store(annotations, "line-marks")
    )
    return with_struct_fields(
        annotated_docs,
        docs.columns,
        let(split("text", "\n"), lambda lines: _rebuild_text(lines, annotation)),
    )


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only when present, since trimming a character set decodes the whole line."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    return when(is_padded, trim(line, lit(_WHITESPACE))).otherwise(line)


def _lines(docs: DataFrame) -> DataFrame:
    """Explode documents into one row per trimmed ``line`` with its position (``place``)."""
    lines = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("number", "line")
    )
    return lines.select(
        struct(*DOCUMENT_KEY, "number").alias("place"),
        _trim_line(col("line")).alias("line"),
    )


def _find_first_occurrences(lines: DataFrame, min_fuzzy_chars: int) -> DataFrame:
    """Deduplicate lines by a 128-bit hash, returning the earliest ``place`` and the ``screening_keys`` of each."""
    line = col("line")
    # Binary values can be sliced without counting characters.
    line_bytes = line.cast("binary")
    gaps = _block_gaps(line_bytes, SCREENING_BLOCKS, edit_size=_MAX_UTF8_CHAR_BYTES)
    keys = transform(gaps, lambda gap: xxhash64(*_split_around_gap(line_bytes, gap)))
    return (
        lines.select(
            xxhash64(line).alias("low"),
            xxhash64(lit(1), line).alias("high"),
            "place",
            when(F.length(line) >= max(1, min_fuzzy_chars), keys).alias(
                "screening_keys"
            ),
        )
        .groupBy("low", "high")
        .agg(
            F.min("place").alias("place"),
            first("screening_keys").alias("screening_keys"),
        )
        .drop("low", "high")
    )


def _fetch(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up the trimmed ``line`` at each distinct ``place`` in ``positions``."""
    line_numbers = (
        positions.select("place.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("number").alias("numbers"))
    )

    def select_lines(lines: Column) -> Column:
        def build_entry(line_number: Column) -> Column:
            position = struct(*DOCUMENT_KEY, line_number.alias("number"))
            return struct(
                position.alias("place"),
                _trim_line(get(lines, line_number)).alias("line"),
            )

        return transform("numbers", build_entry)

    matched_docs = select_keyed_texts(docs).join(
        store(line_numbers, "suspect-places"), list(DOCUMENT_KEY)
    )
    return matched_docs.select(
        inline(let(split("text", "\n"), select_lines))
    ).distinct()


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` of an earlier line. ``lines`` must be distinct."""
    full_line_gap = _make_gap(lit(0), lit(0))
    pieces = lines.select(
        "place",
        full_line_gap.alias("gap"),
        lit(0).alias("key"),
        col("line").alias("piece"),
    )
    while (
        max_edits == 1
        and not pieces.filter(F.length("piece") > MAX_PIECE_LENGTH).isEmpty()
    ):
        pieces = store(
            find_duplicate_key_rows(_delete_blocks(pieces), ["key"]), "line-pieces"
        )

    variants = pieces
    for _ in range(max_edits):
        variants = _delete_characters(variants)
    variants = variants.select(
        "place", "gap", xxhash64("key", "piece").alias("variant")
    )
    pairs = (
        find_duplicate_key_rows(variants, ["variant"], earliest=F.min("place"))
        .filter(col("earliest") < col("place"))
        .groupBy("place", "earliest")
        .agg(F.max("gap").alias("gap"))
    )

    pairs = lookup(
        store(pairs, "line-pairs"),
        lines.toDF("earliest", "other"),
        ["earliest"],
        "inner",
    )
    line = col("line")
    earlier_line = col("other")
    gap = col("gap")
    # `levenshtein` takes quadratic time, so run it only on the gap and check the prefix and suffix for equality.
    affixes_match = array(*_split_around_gap(line, gap)) == array(
        *_split_around_gap(earlier_line, gap)
    )
    within_max_edits = (
        levenshtein(_extract_gap_text(line, gap), _extract_gap_text(earlier_line, gap))
        <= max_edits
    )
    return (
        pairs.join(lines, "place")
        .filter(affixes_match & within_max_edits)
        .select("place")
    )


def _delete_blocks(pieces: DataFrame) -> DataFrame:
    """Split each ``piece`` into blocks, emitting each as a new piece whose ``key`` hashes the rest of its line."""
    piece = col("piece")
    outer_gap = col("gap")
    inner_gap = col("inner")
    return pieces.withColumn(
        "inner", explode(_block_gaps(piece, REFINEMENT_BLOCKS))
    ).select(
        "place",
        _make_gap(
            outer_gap["head"] + inner_gap["head"], outer_gap["tail"] + inner_gap["tail"]
        ).alias("gap"),
        xxhash64("key", *_split_around_gap(piece, inner_gap)).alias("key"),
        _extract_gap_text(piece, inner_gap).alias("piece"),
    )


def _delete_characters(pieces: DataFrame) -> DataFrame:
    """Generate variants by deleting zero or one character at every position.

    The prefix is hashed into ``key`` and the suffix becomes the new ``piece``.
    """
    piece = col("piece")
    offset = col("cut")
    num_deleted = col("deleted")
    return (
        pieces.withColumn("deleted", explode(lit([0, 1])))
        .filter(num_deleted <= F.length(piece))
        .withColumn("cut", explode(sequence(lit(0), F.length(piece) - num_deleted)))
        .select(
            "place",
            "gap",
            xxhash64("key", left(piece, offset)).alias("key"),
            substr(piece, offset + num_deleted + 1).alias("piece"),
        )
    )


def _make_gap(head: Column, tail: Column) -> Column:
    """Build a struct describing the span between the first ``head`` and the last ``tail`` characters of a text."""
    return struct(head.alias("head"), tail.alias("tail"))


def _split_around_gap(text: Column, gap: Column) -> tuple[Column, Column]:
    return substring(text, 1, gap["head"]), substring(text, -gap["tail"], gap["tail"])


def _extract_gap_text(text: Column, gap: Column) -> Column:
    return substring(text, gap["head"] + 1, F.length(text) - gap["head"] - gap["tail"])


def _block_gaps(text: Column, num_blocks: int, edit_size: int = 1) -> Column:
    """Return a gap for each of ``num_blocks`` blocks. Texts one edit apart share a gap that contains the edit.

    Gaps are measured from both ends, so an insertion does not shift them. Block widths are computed for both the
    text's length and that length minus ``edit_size``, so the two texts always have a width in common.
    """

    def compute_widths(length: Column) -> Column:
        lengths = (length, length - edit_size)
        return array_distinct(
            array(
                *(
                    (size / (num_blocks * edit_size)).cast("int") * edit_size
                    for size in lengths
                )
            )
        )

    def build_gaps(width: Column) -> Column:
        return transform(
            lit(list(range(num_blocks))),
            lambda block: _make_gap(block * width, (num_blocks - 1 - block) * width),
        )

    return flatten(
        transform(
            let(F.length(text), compute_widths),
            lambda width: array_distinct(build_gaps(width)),
        )
    )


def _rebuild_text(lines: Column, annotation: Column) -> Column:
    """Rebuild the text from blank lines and those ``annotation`` keeps, and count the non-blank and removed lines."""
    empty_array = array().cast("array<int>")
    first_occurrences = coalesce(annotation["firsts"], empty_array)
    near_duplicates = coalesce(annotation["similar"], empty_array)

    def build_result(non_blank: Column) -> Column:
        exact_duplicates = when(col("doc_id").isNull(), empty_array).otherwise(
            array_except(non_blank, first_occurrences)
        )
        retained = array_except(
            sequence(lit(0), F.size(lines) - 1),
            concat(exact_duplicates, near_duplicates),
        )
        text = array_join(
            transform(retained, lambda line_number: get(lines, line_number)), "\n"
        )
        return struct(
            when(lines.isNotNull(), text).alias("text"),
            F.size(non_blank).alias("n_lines"),
            F.size(exact_duplicates).alias("n_equal_removed"),
            F.size(near_duplicates).alias("n_similar_removed"),
        )

    line_numbers = transform(
        lines, lambda line, line_number: when(_trim_line(line) != "", line_number)
    )
    return let(
        coalesce(
            F.filter(line_numbers, lambda line_number: line_number.isNotNull()),
            empty_array,
        ),
        build_result,
    )
