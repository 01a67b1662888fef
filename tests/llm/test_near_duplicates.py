"""Tests comparing near-duplicate grouping with a brute-force all-pairs search on synthetic text."""

import random
import re
import string

import numpy as np
import pytest

from erario.llm import near_duplicates, queries
from erario.llm.minhash import TensoredBands
from erario.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tests.llm.made_up import make_corpus, random_text, with_conflicting_columns, words
from tests.support import collect_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets, components = {}, {}
    for doc_id, text in sorted(rows):
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        shingles = {
            hash(tuple(tokens[start : start + 5]))
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        linked_components = {
            components[other_id]
            for other_id, other_shingles in shingle_sets.items()
            if (overlap := len(shingles & other_shingles))
            and 100 * overlap
            >= threshold_pct * (len(shingles) + len(other_shingles) - overlap)
        }
        shingle_sets[doc_id], components[doc_id] = shingles, min(
            linked_components, default=doc_id
        )
        components = {
            node_id: components[doc_id] if label in linked_components else label
            for node_id, label in components.items()
        }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    ]


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = rng.choice(["one", "two"])
    return edited


def test_near_duplicate_groups_match_brute_force(spark, realistic):
    rows = collect_sorted_rows(
        queries.table(spark, realistic, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, realistic)
    ) == brute_force(rows, 85)


def test_dense_clusters_chains_and_boilerplate_match_brute_force_across_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SMALL_BLOCK", 2500)
    monkeypatch.setattr(near_duplicates, "LARGE_BLOCK", 8000)
    rng = random.Random(0)
    original = words(rng, 150)
    boilerplate = words(rng, 80)
    chain = [words(rng, 100)]
    while len(chain) < 60:
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        apply_random_edits(rng, original, rng.choice([1, 2, 2, 2, 2, 2, 2, 3, 6]))
        for _ in range(250)
    ]
    texts += [
        *chain,
        *(boilerplate + words(rng, rng.randint(3, 40)) for _ in range(80)),
        *[chain[9]] * 150,
    ]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), map(" ".join, texts)))
    assert collect_sorted_rows(
        group_near_duplicates(make_corpus(spark, rows), SimilarityConfig(85))
    ) == brute_force(rows, 85)


def test_handles_edge_case_rows_conflicting_columns_and_threshold_boundary(spark):
    rng = random.Random(1)
    at_threshold = words(rng, 24)
    below_threshold = words(rng, 104)
    long_text = random_text(rng, 150_000)
    texts = [
        None,
        "",
        " \n",
        "",
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "x " * 6,
        long_text,
        f"{long_text} more",
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *map(
                    " ".join,
                    (
                        at_threshold,
                        at_threshold[:21],
                        below_threshold,
                        below_threshold[:88],
                    ),
                ),
            ]
        )
    )
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*rows, *rows[4:7], (None, "a b")]),
        "version digest kept component_id pool",
    )
    actual = collect_sorted_rows(group_near_duplicates(docs_df, SimilarityConfig(85)))
    assert actual == brute_force(rows, 85)
    assert [doc_id for doc_id, *_, is_kept in actual if not is_kept] == [5, 10, 12, 14]


def test_treats_rows_with_same_id_as_one_document(spark):
    assert collect_sorted_rows(
        group_near_duplicates(make_corpus(spark, [(1, "a"), (1, "b")]))
    ) == [(1, 1, 1, True)]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize("shared", [30, 50, 85])
def test_lsh_collision_rate_matches_theoretical_recall(shared):
    bands = TensoredBands()
    rng = np.random.default_rng(0)

    def random_pair_collides() -> bool:
        union = rng.integers(1 << 64, size=100, dtype=np.uint64)
        return (
            (bands.halves(union) == bands.halves(union[:shared]))
            .reshape(2, -1)
            .any(axis=1)
            .all()
        )

    assert np.mean([random_pair_collides() for _ in range(3000)]) == pytest.approx(
        bands.recall(shared / 100), abs=0.025
    )
