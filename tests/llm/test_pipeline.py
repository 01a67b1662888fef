"""Test the corpus pipeline on synthetic documents that include a targeted case for each stage."""

import random

import pytest

import corpus_pipeline
from erario.llm.corpus import store
from erario.runtime import create_small_df
from tests.llm.made_up import make_corpus, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows

RNG = random.Random(0)
ITEM = random_text(RNG, 30)
FOOTER = random_text(RNG, 10)
CLEAN_TEXTS = [random_text(RNG, 200) for _ in range(40)]
COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string", "n_chars": "bigint"}
EDGE_CASE_TEXTS = {
    100: "too short",
    101: " ### ".join(random_text(RNG, 200).split()),
    102: CLEAN_TEXTS[0],
    103: f"{random_text(RNG, 200)}\n{FOOTER}",
    104: f"{random_text(RNG, 200)}\n{FOOTER}s",
    105: f"{CLEAN_TEXTS[1]} with a new ending",
    106: f"{random_text(RNG, 100)} {ITEM} {random_text(RNG, 100)}",
}

pytestmark = pytest.mark.usefixtures("tokenizer_file")


def create_documents_df(spark, rows):
    return create_small_df(
        spark, COLUMNS, [(doc_id, text, None, len(text or "")) for doc_id, text in rows]
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    create_documents_df(
        spark, [*enumerate(CLEAN_TEXTS), *EDGE_CASE_TEXTS.items()]
    ).write.parquet(f"{path}/documents.parquet")
    make_corpus(spark, [(1, ITEM)], "item_id").write.parquet(
        f"{path}/benchmark.parquet"
    )
    spark.range(20).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder, monkeypatch):
    stage_outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df, name: stage_outputs.setdefault(name, store(df, name)),
    )
    pieces_df = corpus_pipeline.run(spark, folder)

    remaining_ids = {*range(len(CLEAN_TEXTS)), *EDGE_CASE_TEXTS}
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102}, {105}, {106}]
    ):
        remaining_ids -= removed_ids
        assert dict(stage_outputs[stage_name].dtypes) == COLUMNS
        assert collect_sorted_rows(stage_outputs[stage_name], "doc_id") == sorted(
            zip(remaining_ids)
        )
    assert collect_sorted_rows(pieces_df, "doc_id") == sorted(zip(remaining_ids))
    unique_line = EDGE_CASE_TEXTS[104].split("\n")[0]
    assert collect_sorted_rows(
        stage_outputs[stage_name].filter("doc_id = 104"), "text", "n_chars"
    ) == [(unique_line, len(unique_line))]


def test_drops_contaminated_document_after_line_dedup_removes_part_of_benchmark_item(
    spark, tmp_path
):
    rng = random.Random(1)
    # Insert a synthetic three-line benchmark item into two documents.
    lines = [random_text(rng, word_count) for word_count in (20, 15, 5)]
    benchmark_item = "\n".join(lines)
    make_corpus(spark, [(1, benchmark_item)], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    contaminated_texts = [
        f"{random_text(rng, 100)} {benchmark_item} {random_text(rng, 100)}"
        for _ in range(2)
    ]
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark,
        create_documents_df(spark, enumerate([*contaminated_texts, CLEAN_TEXTS[0]])),
        str(tmp_path),
    )
    assert collect_sorted_rows(deduped_df.filter("doc_id = 1"), "text") == [
        (contaminated_texts[1].replace(f"{lines[1]}\n", ""),)
    ]
    assert collect_sorted_rows(
        corpus_pipeline.drop_contaminated(spark, deduped_df, str(tmp_path)), "doc_id"
    ) == [(2,)]


def test_drops_near_duplicates_with_at_least_80_percent_shingle_overlap(spark, folder):
    def make_text(prefix: str, shingle_count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(shingle_count + 4))

    docs_df = create_documents_df(
        spark,
        enumerate(
            [
                make_text("a", 100),
                make_text("a", 80),
                make_text("b", 100),
                make_text("b", 79),
            ]
        ),
    )
    assert collect_sorted_rows(
        corpus_pipeline.drop_near_duplicates(spark, docs_df, folder), "doc_id"
    ) == [(0,), (2,), (3,)]


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        (corpus_pipeline.drop_low_quality, [None, None, 3, 3, 4]),
        (corpus_pipeline.drop_repeated_lines, [None, None, 1, 2, 3, 3, 4]),
        (corpus_pipeline.drop_near_duplicates, [None, None, 1, 2, 3, 4]),
        (corpus_pipeline.drop_contaminated, [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_preserves_retained_edge_case_rows_and_conflicting_columns(
    spark, folder, stage, survivors
):
    rows = [
        (None, ITEM),
        (None, CLEAN_TEXTS[0]),
        (1, None),
        (2, ""),
        *[(3, CLEAN_TEXTS[0])] * 2,
        (4, random_text(RNG, 50_000)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "row kept rank n_lines version"
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes and set(result_df.collect()) <= set(
        docs_df.collect()
    )
    assert collect_sorted_rows(result_df, "doc_id") == list(zip(survivors))


def test_packing_handles_edge_case_rows(spark, folder):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, "a"), (1, None), (2, ""), (2, "")]),
        "ids piece",
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert collect_sorted_rows(pieces_df, "doc_id", "length", "offset") == [
        (None, 2, 0),
        (1, 1, 2),
        (2, 1, 3),
        (2, 1, 4),
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert stage(spark, create_documents_df(spark, []), folder).collect() == []
