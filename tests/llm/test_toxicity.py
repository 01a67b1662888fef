"""Test the toxicity classifier on held-out documents. The synthetic corpora use invented words as toxic terms."""

import random

import pytest

from erario.llm import queries
from erario.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from erario.runtime import create_small_df
from tests.llm.made_up import make_corpus, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def create_labels_df(spark, rows):
    return create_small_df(spark, {"doc_id": "bigint", "toxic": "int"}, rows)


def test_sharded_training_learns_phrase_detectable_only_by_skip_gram(spark):
    rng = random.Random(0)
    templates = ["grok {} zib", "zib {} grok"]
    texts = [
        f"{random_text(rng, 15)} {templates[i % 2].format(random_text(rng, 1))} {random_text(rng, 15)}"
        for i in range(900)
    ]
    docs_df = make_corpus(spark, enumerate(texts))
    labels_df = create_labels_df(spark, [(i, i % 2) for i in range(700)])
    config = TrainingConfig(shard_bytes=40_000)
    model = train_toxicity(docs_df, labels_df, config)
    held_out_rows = collect_sorted_rows(
        score_toxicity(docs_df.filter("doc_id >= 700"), model), "doc_id", "predicted"
    )
    assert sum(predicted == doc_id % 2 for doc_id, predicted in held_out_rows) >= 198
    assert len(model.weights) < 100
    assert (
        train_toxicity(docs_df.repartition(3), labels_df, config).weights.tolist()
        == model.weights.tolist()
    )


def test_toxicity_query_ranks_held_out_documents_without_label_leakage(
    spark, realistic, tmp_path
):
    scores_df = queries.toxicity_scores(spark, realistic)
    labels_df = queries.table(spark, realistic, "labels")
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    toxic_scores, clean_scores = (
        [row.score for row in held_out_rows if row.toxic == label] for label in (1, 0)
    )
    assert sum(a > b for a in toxic_scores for b in clean_scores) > 0.85 * len(
        toxic_scores
    ) * len(clean_scores)
    assert sum(row.predicted == row.toxic for row in held_out_rows) > len(clean_scores)

    queries.table(spark, realistic, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df.join(scores_df.filter("held_out"), "doc_id", "left_anti").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(1)
    rows = [(i, f"{random_text(rng, 9)} {'ZIB!' * (i % 4 == 0)}") for i in range(200)]
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (999, 1),
        (300, 0),
    ]
    edge_case_rows = [
        (300, None),
        (301, ""),
        (302, "calm " * 200_000 + "zib"),
        *[(303, "zib")] * 2,
        (None, "zib"),
    ]
    docs_df = with_conflicting_columns(
        make_corpus(spark, rows + edge_case_rows), "toxic score shard"
    )
    model = train_toxicity(
        docs_df, with_conflicting_columns(create_labels_df(spark, labels), "text")
    )
    predictions = collect_sorted_rows(
        score_toxicity(docs_df.filter("doc_id >= 300 OR doc_id IS NULL"), model),
        "doc_id",
        "predicted",
    )
    assert predictions == [(None, 1), (300, 0), (301, 0), (302, 1), (303, 1), (303, 1)]


@pytest.mark.parametrize("rows", [[], [(1, "a")]])
def test_scores_default_to_one_half_without_training_examples(spark, rows):
    docs_df = make_corpus(spark, rows)
    assert collect_sorted_rows(
        score_toxicity(docs_df, train_toxicity(docs_df, create_labels_df(spark, [])))
    ) == [(1, 0.5, 1)] * len(rows)
