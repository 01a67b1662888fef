"""Tests for word hashing, alignment and the shared Spark helpers."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, spark_partition_id

from erario.llm.alignment import find_best_match
from erario.llm.corpus import (
    SLICE_BYTES,
    broadcast_sample,
    map_slices,
    find_duplicate_key_rows,
)
from erario.llm.words import split_normalised_words, split_on_whitespace
from tests.llm.made_up import make_corpus, edit_distance
from tests.support import collect_sorted_rows


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aaaaaaab\0é😀\u00a0 \n\t\v", max_size=60),
        min_size=2,
        max_size=8,
    )
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    actual = split_on_whitespace(pa.array(texts, pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts[1:]]
    assert actual.owners.tolist() == [
        row_index for row_index, words in enumerate(expected) for _ in words
    ]
    pairs = set(zip(sum(expected, []), actual.hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_normalised_words_ignore_case_and_punctuation():
    actual = split_normalised_words(
        pa.array(["“ÉTÉ”,\u00a0don’t—stop!", "été don t stop"])
    )
    assert (
        actual.bounds.tolist() == [0, 4, 8]
        and actual.hashes[:4].tolist() == actual.hashes[4:].tolist()
    )


def test_find_best_match_agrees_with_reference_edit_distance():
    rng = random.Random(0)
    for _ in range(1500):
        pattern = rng.choices("abc", k=rng.randint(1, 9))
        text = rng.choices("abc", k=rng.randint(0, 14))
        edits = edit_distance(pattern, text, anywhere=True)
        best_match = find_best_match(pattern, text, edits)
        assert (
            best_match.edits
            == edits
            == edit_distance(pattern, text[best_match.start : best_match.end])
        )
        assert find_best_match(pattern, text, edits - 1) is None


def test_map_slices_limits_slice_size_without_splitting_rows(spark):
    sizes = [3 * SLICE_BYTES, *[SLICE_BYTES // 3] * 10, 0]
    docs_df = make_corpus(
        spark, [*enumerate("x" * size for size in sizes), (99, None)]
    ).coalesce(1)
    slices = map_slices(
        docs_df,
        "text",
        lambda batch: [(batch["doc_id"].to_pylist(),)],
        "ids array<bigint>",
    ).collect()
    assert [doc_id for row in slices for doc_id in row.ids] == [*range(12), 99]
    assert max(len(row.ids) for row in slices) <= 4


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_aggregated_without_partition_skew(spark):
    skewed_df = spark.range(4000, numPartitions=8).withColumn(
        "key", greatest("id", lit(3000))
    )
    duplicates_df = find_duplicate_key_rows(skewed_df, ["key"], first=F.min("id"))
    assert collect_sorted_rows(duplicates_df) == [
        (row_id, 3000, 0) for row_id in range(3001)
    ]
    assert (
        duplicates_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 1600
    )


@pytest.mark.parametrize(("size", "taken"), [(0, 0), (50, 50), (5000, 50)])
def test_sample_is_bounded_and_independent_of_partitioning(spark, size, taken):
    samples = [
        collect_sorted_rows(
            broadcast_sample(spark.range(size, numPartitions=n).toDF("doc_id"), 50)
        )
        for n in (1, 7)
    ]
    assert len(samples[0]) == taken and samples[0] == samples[1]
