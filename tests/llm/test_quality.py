"""Test quality rules against a pure-Python reference, using synthetic high- and low-quality text."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from erario.llm import queries
from erario.llm.quality import fit_log_ratios, score_quality, with_trusted_flag
from erario.runtime import create_small_df
from tests.llm.made_up import (
    make_corpus,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "a ",
        "a ",
        "b ",
        "😀#",
        "\n",
        "\r\n",
        "\v",
        "\u00a0",
        "\u2028",
        "<|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(300)]
    repeated_phrase = random_text(rng, 15)
    texts += [None, "", " \n", "a " * 8, "a " * 9, random_text(rng, 100_000) + " x" * 9]
    texts += [
        f"{repeated_phrase} {random_text(rng, word_count)} {repeated_phrase}"
        for word_count in (69, 70)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    scored_df = score_quality(make_corpus(spark, rows), [0.0])
    assert collect_sorted_rows(scored_df, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert scored_df.filter("kept = base_failed").isEmpty()


def test_score_is_mean_smoothed_log_ratio_of_unigrams_and_bigrams(spark):
    trusted_df = make_corpus(spark, [(1, "a b")])
    raw_df = make_corpus(spark, [(1, "a b"), (2, "a!")])
    log_ratios = fit_log_ratios(raw_df.withColumn("trusted", col("doc_id") == 1))
    assert log_ratios == fit_log_ratios(
        raw_df.withColumn("trusted", lit(False)), trusted_df
    )
    scores = dict(
        collect_sorted_rows(score_quality(raw_df, log_ratios), "doc_id", "log_ratio")
    )
    assert scores == pytest.approx(
        {1: 2 * math.log(2 / 1.5) / 3, 2: 2 * math.log(1 / 1.5) / 3}, abs=1e-6
    )


def test_score_threshold_is_inclusive(spark):
    docs_df = make_corpus(spark, [(1, random_text(random.Random(1), 30))])
    assert [
        score_quality(docs_df, [log_ratio], threshold=-0.5).first().kept
        for log_ratio in (-0.5, -0.500001)
    ] == [True, False]


def test_separates_high_and_low_quality_held_out_documents(spark, realistic):
    docs_df, labels_df = (
        queries.table(spark, realistic, name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        with_trusted_flag(docs_df, labels_df.filter("doc_id % 3 > 0"))
    )
    held_out_df = (
        score_quality(docs_df, log_ratios)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .filter("NOT base_failed")
    )
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] == 1 and retention_rates[0] < 0.1


def test_quality_query_computes_metrics_for_every_document(spark, realistic):
    texts = collect_sorted_rows(
        queries.table(spark, realistic, "documents"), "doc_id", "text"
    )
    result_df = queries.quality_verdicts(spark, realistic)
    assert collect_sorted_rows(result_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in texts
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))


def test_preserves_extra_columns_and_overwrites_conflicting_output_columns(spark):
    row = score_quality(
        with_conflicting_columns(
            make_corpus(spark, [(1, "a b")]), "KEPT n_words bucket trusted"
        ),
        [0.0],
    ).first()
    assert (row.kept, row.n_words, row.bucket, row["a.b`c"]) == (
        False,
        2,
        "own bucket",
        "own a.b`c",
    )


def test_log_ratios_are_zero_for_empty_corpus_or_no_trusted_documents(spark):
    empty_df = make_corpus(spark, [])
    docs_df = make_corpus(spark, [(1, "a b"), (2, None)])
    labels_df = create_small_df(
        spark, {"doc_id": "bigint", "quality": "int"}, [(None, 1), (1, None), (1, 0)]
    )
    assert (
        set(fit_log_ratios(with_trusted_flag(empty_df, labels_df), docs_df))
        == set(fit_log_ratios(with_trusted_flag(docs_df, labels_df)))
        == {0}
    )
    assert score_quality(empty_df, [0.0]).collect() == []
