"""Tests comparing benchmark leak detection with exact search on synthetic items and documents."""

import random
import re
from difflib import SequenceMatcher

import pytest

from erario.errors import JobError
from erario.llm import contamination, queries
from erario.llm.contamination import MatchConfig, find_leaks
from tests.llm.made_up import (
    make_corpus,
    edit_distance,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    edited = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice(
            [[], ["other"], ["other", edited[index]]]
        )
    return edited


def test_meets_recall_target_at_max_edit_distance_without_false_positives(spark):
    rng = random.Random(0)
    items = [words(rng, rng.choice([12, 20, 30, 45, 60, 140])) for _ in range(60)]
    texts, expected = [], {}
    for doc_id in range(720):
        item_id = doc_id % 60
        max_edits = len(items[doc_id % 60]) // 10
        passage = apply_random_edits(
            rng,
            items[item_id],
            [0, max_edits, max_edits, max_edits, max_edits, 2 * max_edits][
                doc_id // 120
            ],
        )
        texts.append(
            [
                *words(rng, rng.choice([0, 15])),
                *passage,
                *words(rng, rng.choice([0, 15])),
            ]
        )
        if (
            edits := edit_distance(items[item_id], texts[-1], anywhere=True)
        ) <= max_edits:
            expected[doc_id, item_id] = edits

    docs_df = make_corpus(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_corpus(spark, enumerate(map(" ".join, items)), "item_id")
    leaks_df = find_leaks(docs_df, benchmark_df)
    actual = {(row.doc_id, row.item_id): row.edits for row in leaks_df.collect()}
    assert actual.items() <= expected.items() and "Exchange" not in get_executed_plan(
        leaks_df
    )
    assert all(pair in actual for pair, edits in expected.items() if edits == 0)
    assert sum(map(bool, actual.values())) >= 0.93 * sum(map(bool, expected.values()))
    assert collect_sorted_rows(
        find_leaks(docs_df.repartition(3), benchmark_df.repartition(2))
    ) == collect_sorted_rows(leaks_df)
    assert find_leaks(
        docs_df, benchmark_df, MatchConfig(recall=0.999)
    ).count() >= 0.995 * len(expected)


def test_finds_all_excerpts_of_at_least_thirteen_words_and_ignores_shorter_ones(spark):
    rng = random.Random(4)
    items = [words(rng, num_words) for num_words in (5, 13, 30, 48, 140)]
    items += [
        items[3][:20] + words(rng, 20),
        ["ha"] * 40,
        rng.choices(["ba", "ce"], k=90),
    ]
    texts = [[], *items]
    for item in items:
        for start in range(len(item)):
            excerpt = item[start : start + rng.choice([12, 13])]
            suffix = item[-rng.choice([1, 12, 13, 25]) :]
            texts.append(
                [
                    *words(rng, rng.choice([0, 9])),
                    *excerpt,
                    *words(rng, rng.randrange(2)),
                    *suffix,
                ]
            )

    docs_df = make_corpus(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_corpus(spark, enumerate(map(" ".join, items)), "item_id")
    excerpt_matches = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            start, _, size = SequenceMatcher(
                None, text, item, autojunk=False
            ).find_longest_match()
            if size >= 13:
                excerpt_matches[doc_id, item_id] = (
                    doc_id,
                    item_id,
                    len(item),
                    len(item) - size,
                    start,
                    size,
                )
    full_matches = {
        row[:2]: row for row in collect_sorted_rows(find_leaks(docs_df, benchmark_df))
    }
    assert len(excerpt_matches) > 10 * len(full_matches)
    assert sorted(
        collect_sorted_rows(
            find_leaks(docs_df, benchmark_df, queries.LEAK_MATCH_CONFIG)
        )
    ) == sorted((excerpt_matches | full_matches).values())


def test_excerpts_do_not_cross_document_or_item_boundaries(spark):
    tokens = words(random.Random(5), 40)
    split_rows = [(1, " ".join(tokens[:12])), (2, " ".join(tokens[12:24]))]
    full_rows = [(1, " ".join(tokens))]
    boundary_rows = [
        (1, " ".join(tokens[4:20])),
        (2, " ".join(tokens[16:24] + tokens[:8])),
    ]
    for docs, items in (
        (split_rows, full_rows),
        (boundary_rows, split_rows),
        ([(1, None)], full_rows),
    ):
        assert not find_leaks(
            make_corpus(spark, docs).coalesce(1),
            make_corpus(spark, items, "item_id"),
            queries.LEAK_MATCH_CONFIG,
        ).collect()


def test_benchmark_leaks_exact_matches_agree_with_substring_search(spark, realistic):
    def load_normalised_texts(table_name: str, id_column: str) -> list[tuple]:
        rows = collect_sorted_rows(
            queries.table(spark, realistic, table_name), id_column, "text"
        )
        return [
            (row_id, " {} ".format(" ".join(re.findall(r"\w+", text.lower()))))
            for row_id, text in rows
        ]

    items = load_normalised_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in load_normalised_texts("documents", "doc_id")
        for item_id, passage in items
        if passage in text
    ]
    exact_matches_df = queries.benchmark_leaks(spark, realistic).filter("edits = 0")
    assert (
        expected
        and collect_sorted_rows(exact_matches_df, "doc_id", "item_id") == expected
    )


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_handles_edge_case_rows_and_conflicting_columns_across_block_sizes(
    spark, block_bytes
):
    rng = random.Random(1)
    first_text = random_text(rng, 20)
    second_text = random_text(rng, 20)
    items = [
        (1, first_text),
        (1, first_text),
        (None, second_text),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "solitary"),
    ]
    long_text = f"{random_text(rng, 150_000)} {first_text}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(4, f"x {first_text.upper()}, {first_text}")] * 2,
        (None, f"{second_text}\nSolitary"),
    ]
    docs_df = make_corpus(spark, rows)
    benchmark_df = make_corpus(spark, items, "item_id")
    leaks_df = find_leaks(
        with_conflicting_columns(docs_df, "item_id edits"),
        with_conflicting_columns(benchmark_df, "block"),
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "first_word", "n_words"
    ) == [
        (None, None, 0, 20),
        (None, 5, 20, 1),
        (3, 1, 150_000, 20),
        *[(4, 1, 1, 20)] * 2,
    ]


def test_does_not_match_item_split_across_documents(spark):
    item = words(random.Random(2), 40)
    docs_df = make_corpus(
        spark, [(1, " ".join(item[:20])), (2, " ".join(item[20:]))]
    ).coalesce(1)
    assert (
        find_leaks(
            docs_df, make_corpus(spark, [(1, " ".join(item))], "item_id")
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, "...")])]
)
def test_empty_corpus_or_benchmark_returns_no_rows(spark, docs, items):
    assert (
        find_leaks(
            make_corpus(spark, docs), make_corpus(spark, items, "item_id")
        ).collect()
        == []
    )


def test_raises_when_recall_target_is_unreachable(spark, monkeypatch):
    monkeypatch.setattr(contamination, "MAX_EMBEDDINGS", 1)
    with pytest.raises(JobError, match="recall"):
        find_leaks(
            make_corpus(spark, []),
            make_corpus(spark, [(1, random_text(random.Random(3), 50))], "item_id"),
        )
