"""Test line deduplication against a brute-force pairwise comparison of synthetic lines."""

import random

import pytest

from erario.llm import corpus as steps
from erario.llm.repeated_lines import remove_repeated_lines
from tests.llm.made_up import (
    make_corpus,
    edit_distance,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def dedupe_lines_brute_force(
    rows: list[tuple], max_edits: int, min_chars: int
) -> list[tuple]:
    def is_near_duplicate(a: str, b: str) -> bool:
        return min(len(a), len(b)) >= min_chars and abs(
            len(a) - len(b)
        ) <= max_edits >= edit_distance(a, b)

    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, match_types = [], []
        for line in text.split("\n"):
            if trimmed := line.strip():
                match_types.append(
                    "equal"
                    if trimmed in seen
                    else (
                        "near"
                        if any(is_near_duplicate(trimmed, s) for s in seen)
                        else "new"
                    )
                )
                seen.add(trimmed)
            if not trimmed or match_types[-1] == "new":
                retained_lines.append(line)
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(match_types),
                match_types.count("equal"),
                match_types.count("near"),
            )
        )
    return result


def apply_random_edits(rng: random.Random, line: str) -> str:
    for _ in range(rng.choice([0, 1, 1, 1, 2])):
        position = rng.choice([0, len(line), *rng.choices(range(len(line) + 1), k=4)])
        line = (
            line[:position]
            + rng.choice(["", "a", "😀"])
            + line[position + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize(
    ("max_edits", "lengths"),
    [(0, [9]), (1, [2, 4, 5, 16, 47, 48, 49, 64, 80]), (2, [4, 7, 9])],
)
def test_line_deduplication_matches_brute_force(spark, as_if_large, max_edits, lengths):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("aaaé", "abcd😀")
    ]
    lines = [
        apply_random_edits(rng, rng.choice(originals)) + rng.choice(["", "", " \r"])
        for _ in range(400)
    ] + ["", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=6)))
        for doc_id in rng.sample(range(-50, 50), 80)
    ]
    deduped_df = remove_repeated_lines(
        make_corpus(spark, rows), max_edits=max_edits, min_fuzzy_chars=4
    )
    assert collect_sorted_rows(deduped_df) == dedupe_lines_brute_force(
        rows, max_edits, 4
    )


def test_deduplicates_long_lines_and_many_variants_without_python_udfs(
    spark, monkeypatch
):
    plans = []
    original_materialize = steps.materialize
    monkeypatch.setattr(
        steps,
        "materialize",
        lambda df, name: plans.append(get_executed_plan(df))
        or original_materialize(df, name),
    )
    long_line = random_text(random.Random(3), 60_000)
    transposed_line = (
        f"{long_line[:500]}{long_line[501]}{long_line[500]}{long_line[502:]}"
    )
    variants = [
        long_line,
        f"{long_line[:99_999]}X{long_line[99_999:]}",
        f"Y{long_line}Y",
        transposed_line,
    ]
    templated_lines = [
        f"a templated line with the mark {chr(0x4E00 + i)} in it" for i in range(3000)
    ]
    deduped_df = remove_repeated_lines(
        make_corpus(spark, enumerate(variants + templated_lines))
    )
    assert collect_sorted_rows(deduped_df.filter("text <> ''"), "doc_id") == [
        (0,),
        (2,),
        (3,),
        (4,),
    ]
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*plans, get_executed_plan(deduped_df)]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, None),
        (3, ""),
        (None, "a\na"),
        (4, "b\n\nc\nc\n"),
        (5, "d\ne"),
        (5, "e\nd"),
    ]
    deduped_df = remove_repeated_lines(
        with_conflicting_columns(
            make_corpus(spark, rows), "version place line n_lines similar"
        )
    )
    assert collect_sorted_rows(
        deduped_df.filter("doc_id IS DISTINCT FROM 5"), "doc_id", "text", "n_lines"
    ) == sort_rows(
        [
            (1, "a\nb", 2),
            (1, "a\nb", 2),
            (2, None, 0),
            (3, "", 0),
            (None, "a\na", 2),
            (4, "\nc\n", 3),
        ]
    )
    assert collect_sorted_rows(
        deduped_df.filter("doc_id = 5"), "n_equal_removed", "version"
    ) == [(0, "own version"), (2, "own version")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).collect() == []
