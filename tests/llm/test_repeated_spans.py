"""Test span deduplication against a brute-force search over all sentence spans in synthetic text."""

import random

import pytest

from erario.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.llm.made_up import make_corpus, random_text, with_conflicting_columns
from tests.support import sort_rows, collect_sorted_rows

THREE_SENTENCE_RULE = SpanRule(sentences=3, min_words=1)


def dedupe_spans_brute_force(docs: list[list[str]], rule: SpanRule) -> list[list[str]]:
    """Return each document's words after removing every previously seen span that satisfies ``rule``."""
    seen, result = set(), []
    for sentences in docs:
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = " ".join(sentences[start:end])
                word_count = len(span.split())
                if word_count >= rule.enough_words or (
                    end - start >= rule.sentences and word_count >= rule.min_words
                ):
                    duplicate_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        result.append(
            " ".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            ).split()
        )
    return result


@pytest.mark.parametrize(
    "rule", [THREE_SENTENCE_RULE, SpanRule(sentences=3, min_words=8, enough_words=14)]
)
def test_span_deduplication_matches_brute_force(spark, as_if_large, rule):
    rng = random.Random(0)
    sentence_pool = [
        random_text(rng, word_count) + rng.choice([".", "!", '?"'])
        for word_count in (1, 1, 1, 2, 2, 3, 5, 9, 15)
    ]
    docs = [rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(120)]
    texts = [
        "".join(
            sentence + rng.choice([" ", "  ", "\n", "\r\n\n"]) for sentence in sentences
        )
        for sentences in docs
    ]
    deduped_rows = (
        remove_repeated_spans(make_corpus(spark, enumerate(texts)).repartition(5), rule)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split() for row in deduped_rows] == dedupe_spans_brute_force(
        docs, rule
    )
    for row, text in zip(deduped_rows, texts):
        removed_offsets = {
            offset for start, end in row.removed for offset in range(start, end)
        }
        assert row.text == "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )
        assert row.n_removed_chars == len(removed_offsets)


def test_keeps_only_first_occurrence_of_passage_regardless_of_document_length(spark):
    rng = random.Random(1)
    passage = f"{random_text(rng, 52)}. {random_text(rng, 2)}."
    unique_parts = [
        (random_text(rng, 100_000 if i < 2 else 30), f"{random_text(rng, 30)}.")
        for i in range(300)
    ]
    deduped_df = remove_repeated_spans(
        make_corpus(
            spark,
            enumerate(
                f"{prefix}\n{passage}\n\n{suffix}" for prefix, suffix in unique_parts
            ),
        )
    )
    expected = [
        f"{unique_parts[0][0]}\n{passage}\n\n{unique_parts[0][1]}",
        *(f"{prefix}\n\n{suffix}" for prefix, suffix in unique_parts[1:]),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def generate_sentences(
    rng: random.Random, word_count: int, words_per_sentence: int
) -> str:
    """Generate ``word_count`` random words split into sentences of about ``words_per_sentence`` words."""
    separators = rng.choices(
        [" ", ". ", "\n"], [2 * words_per_sentence, 1, 1], k=word_count
    )
    return "".join(
        word + separator
        for word, separator in zip(random_text(rng, word_count).split(), separators)
    ).rstrip()


def test_removes_long_duplicate_passage_mid_sentence_and_preserves_surrounding_text(
    spark,
):
    rng = random.Random(2)
    passages = [
        generate_sentences(rng, word_count, words_per_sentence)
        for word_count in (51, 60, 200)
        for words_per_sentence in (3, 12, 30, 10**6) * 25
    ]
    parts = [
        (f"{generate_sentences(rng, 70, 20)} x{i} ", passage, f" y{i} .")
        for i, passage in enumerate(passages * 2)
    ]
    deduped_rows = (
        remove_repeated_spans(make_corpus(spark, enumerate(map("".join, parts))))
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.removed for row in deduped_rows[: len(passages)])
    for row, (prefix, passage, suffix) in list(zip(deduped_rows, parts))[
        len(passages) :
    ]:
        assert row.text.startswith(prefix.rstrip()) and row.text.endswith(
            suffix.lstrip()
        )
        n_remaining_words = len(row.text.split()) - len(f"{prefix}{suffix}".split())
        assert (
            n_remaining_words <= len(passage.split()) - SpanRule().min_words
            and n_remaining_words < 2 * SpanRule().stand_in_words
        )


def test_keeps_short_duplicate_phrase_within_sentence(spark):
    rng = random.Random(3)
    phrase = random_text(rng, 39)
    texts = [
        f"{random_text(rng, 60)} x{i} {phrase} y{i} {random_text(rng, 60)}"
        for i in range(20)
    ]
    assert collect_sorted_rows(
        remove_repeated_spans(make_corpus(spark, enumerate(texts))), "doc_id", "text"
    ) == list(enumerate(texts))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    span = "A. B. C."
    rows = [
        (1, span),
        (1, span),
        (2, None),
        (3, ""),
        (None, span),
        (4, f"X. {span} Y."),
        (5, span),
    ]
    docs_df = with_conflicting_columns(
        make_corpus(spark, rows), "version start cuts removed"
    )
    deduped_df = remove_repeated_spans(docs_df, THREE_SENTENCE_RULE)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        [*rows[:5], (4, "X. Y."), (5, "")]
    )
    assert deduped_df.filter("doc_id = 4").select("removed", "start").first() == (
        [(3, 12)],
        "own start",
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_corpus(spark, [])).collect() == []
