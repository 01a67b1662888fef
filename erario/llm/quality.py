"""Quality filtering by the likelihood ratio of hashed n-grams, using only built-in Spark SQL functions.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted documents and one on the raw
corpus (Xie et al., "Data selection for language models via importance resampling", 2023). A document's score
is the mean log ratio of its n-grams. The ratios have a fixed number of buckets and are embedded in the query
plan as a literal, so scoring a corpus is a projection with no shuffle.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from erario.functions.binding import let
from erario.llm.corpus import broadcast_sample, select_texts, with_struct_fields

SYMBOLS = "#*$%&|<>"
# Punctuation runs are separate tokens and case is preserved, since both help distinguish prose from low-quality
# text. Java matches a character class much faster if it lists single characters instead of ranges or properties.
_TOKEN_PATTERN = f"[^{re.escape(string.whitespace + string.punctuation)}]+|[{re.escape(string.punctuation)}]+"

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Must be a small power of two, since window hashes are built by repeatedly doubling the width.
REPEAT_WINDOW = 8

# Log ratios use fixed-point millionths, so scores do not depend on summation order.
_UNITS_PER_NAT = 1_000_000


def with_trusted_flag(
    docs: DataFrame, labels: DataFrame, *, max_trusted: int = 1_000_000
) -> DataFrame:
    """Return each row's ``text``, flagged ``trusted`` if its ``doc_id`` has ``quality`` 1 in any row of ``labels``.

    At most ``max_trusted`` ids are flagged, sampled by hash. That is enough to fit the target multinomial,
    and it limits the size of the broadcast used to avoid shuffling the corpus.
    """
    trusted_ids = (
        labels.filter(col("quality") == 1)
        .select("doc_id", lit(True).alias("trusted"))
        .distinct()
    )
    return (
        select_texts(docs)
        .join(broadcast_sample(trusted_ids, max_trusted), "doc_id", "left")
        .select("text", "trusted")
    )


def fit_log_ratios(
    corpus: DataFrame,
    target: DataFrame | None = None,
    *,
    bucket_bits: int = 16,
    prior: float = 1.0,
) -> list[float]:
    """Compute the log ratio of each bucket's probability in the trusted texts to that in the whole ``corpus``.

    The trusted texts are the ``corpus`` rows where ``trusted`` is true, plus all rows of the optional ``target``.
    Both multinomials are smoothed with ``prior`` trusted pseudocounts per bucket (rescaled for the raw corpus),
    so an unseen bucket has a log ratio of 0. If the trusted or raw texts have no words, all log ratios are 0.
    """
    num_buckets = 1 << bucket_bits
    texts = corpus.select("text", "trusted", lit(True).alias("raw"))
    if target is not None:
        texts = texts.union(target.select("text", lit(True), lit(False)))
    bucket_counts = (
        # A separate projection plus explode_outer evaluates the array only once and lets the counting use codegen.
        texts.withColumn("ngrams", _hash_ngrams(col("text")))
        .withColumn("ngram", explode_outer("ngrams"))
        .filter(col("ngram").isNotNull())
        .groupBy(col("ngram").bitwiseAND(num_buckets - 1))
        .agg(count_if("trusted"), count_if("raw"))
        .collect()
    )
    trusted_total = sum(row[1] for row in bucket_counts)
    raw_total = sum(row[2] for row in bucket_counts)
    log_ratios = [0.0] * num_buckets
    if raw_total:
        for bucket, trusted_count, raw_count in bucket_counts:
            log_ratios[bucket] = math.log(
                (trusted_count + prior)
                / (raw_count * trusted_total / raw_total + prior)
            )
    return log_ratios


def score_quality(
    docs: DataFrame, log_ratios: Sequence[float], *, threshold: float = -0.5
) -> DataFrame:
    """Add the following quality columns to ``docs``, replacing any existing columns with the same names.

    - ``n_words``, ``word_chars``: the number of words (split on ASCII whitespace) and their total code points.
    - ``n_symbols``: the number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by repeated 8-word windows, including the first occurrence.
    - ``base_failed``: true if there are fewer than 20 words, or over 30% of them are repeated.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams, or 0 if it has none.
    - ``kept``: true if not ``base_failed`` and ``log_ratio`` is at least ``threshold``.

    A null text is treated as empty: its counts are 0 and it is not kept. Texts are never truncated. Rows are
    scored independently, so duplicate rows and null ids are preserved, and identical texts get identical results.
    """
    text = coalesce(col("text"), lit(""))
    words = array_remove(
        split(_replace_characters(text, string.whitespace.replace(" ", ""), " "), " "),
        "",
    )

    def compute_metrics(words: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            length(concat_ws("", words)).cast("bigint").alias("word_chars"),
            (octet_length(text) - octet_length(_replace_characters(text, SYMBOLS, "")))
            .cast("bigint")
            .alias("n_symbols"),
            _count_duplicate_lines(text).cast("bigint").alias("n_dup_lines"),
            _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
            _mean_log_ratio(text, log_ratios).alias("log_ratio"),
        )

    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        with_struct_fields(docs, docs.columns, let(words, compute_metrics))
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= threshold))
    )


def _replace_characters(text: Column, characters: str, replacement: str) -> Column:
    """Replace each of ``characters`` with ``replacement``.

    For a few characters, this is several times faster than a regular expression or ``translate``.
    """
    for character in characters:
        text = replace(text, lit(character), lit(replacement))
    return text


def _combine_window_hashes(hashes: Column, width: int) -> Column:
    """Combine the hashes of all ``width``-word windows into hashes of windows twice as wide.

    Each word's hash is shifted by its distance from the end of the window, so an n-word window loses n - 1 bits.
    """
    num_pairs = greatest(size(hashes) - width, lit(0))
    left_hashes = F.slice(hashes, 1, num_pairs)
    right_hashes = F.slice(hashes, 1 + width, num_pairs)
    return zip_with(
        left_hashes,
        right_hashes,
        lambda left, right: shiftleft(left, width).bitwiseXOR(right),
    )


def _hash_ngrams(text: Column) -> Column:
    """Hash every unigram and bigram in the text."""
    unigrams = transform(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), lambda token: F.hash(token)
    )
    return let(
        unigrams, lambda hashes: concat(hashes, _combine_window_hashes(hashes, 1))
    )


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    # The optimizer constant-folds this into one array, which is much faster than one expression per element.
    serialized_ratios = " ".join(
        str(round(ratio * _UNITS_PER_NAT)) for ratio in log_ratios
    )
    lookup_table = split(lit(serialized_ratios), " ").cast("array<bigint>")

    def add_log_ratio(acc: Column, ngram: Column) -> Column:
        return acc + get(lookup_table, ngram.bitwiseAND(len(log_ratios) - 1))

    def compute_mean(ngrams: Column) -> Column:
        return (
            aggregate(ngrams, lit(0).cast("bigint"), add_log_ratio)
            / greatest(size(ngrams), lit(1))
            / _UNITS_PER_NAT
        )

    return let(_hash_ngrams(text), compute_mean)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    window_hashes = transform(words, lambda word: xxhash64(word))
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        window_hashes = let(
            window_hashes,
            lambda hashes, width=1 << level: _combine_window_hashes(hashes, width),
        )

    def count_repeats(hashes: Column) -> Column:
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(_find_duplicate_positions(hashes), _count_covered_words)
        )

    return let(window_hashes, count_repeats)


def _find_duplicate_positions(values: Column) -> Column:
    """Return the sorted positions of the values that occur more than once."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["value"].isin(
                get(sorted_entries, index - 1)["value"],
                get(sorted_entries, index + 1)["value"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["place"])

    entries = transform(
        values,
        lambda value, position: struct(value.alias("value"), position.alias("place")),
    )
    return let(sort_array(entries), find_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows that begin at ``starts``, which must be in ascending order."""
    increments = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0), lambda acc, increment: acc + increment)
