"""Test sequence packing on synthetic text: lossless round trips and parity with linear-scan best fit."""

import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from erario.errors import MissingDataError
from erario.llm import queries
from erario.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from erario.llm.tokens import Encoder
from tests.llm.made_up import make_corpus, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def decode_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_packer_matches_linear_scan(capacity):
    rng = random.Random(capacity)
    packer = BestFitPacker(capacity)
    free_space = defaultdict(lambda: capacity)
    for length in rng.choices(range(1, capacity + 1), k=1000):
        best_fit_space = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        bin_id, offset = packer.place(length)
        assert free_space[bin_id] == best_fit_space == capacity - offset
        free_space[bin_id] -= length


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(tokenizer_file, name):
    path = Path(tokenizer_file).with_name(name)
    rng = random.Random(0)
    fragments = [
        *"aB1.,'\0é😀中\u00a0\u2003\u0301\x1c\x85\ufeff",
        " ",
        " ",
        "\n",
        "\r\n",
        "'s",
        "'LL",
        "the",
        "tion",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [
        " ".join(f"a{chr(code_point)}1" for code_point in range(0xD800)),
        " " * 300_000,
        "ab" * 100_000,
        "a<|endoftext|>b",
    ]
    encoder = Encoder(path.read_text())
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    assert [
        encoder.encode(pa.array([text]))[0].tolist() for text in texts[:500]
    ] == expected[:500]


def test_edge_case_rows_round_trip_across_shards(spark, tokenizer_file):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        random_text(rng, 30_000),
        *[" b" * 20] * 30,
    ]
    rows = [
        *enumerate(texts + [random_text(rng, rng.randint(1, 30)) for _ in range(200)]),
        (1, ""),
        (None, "x"),
    ]

    def pack(docs_df):
        return pack_documents(docs_df, tokenizer_file, capacity=64, shard_documents=50)

    pieces_df = pack(
        with_conflicting_columns(make_corpus(spark, rows), "ids shard length offset")
    )
    packed_rows = collect_sorted_rows(pieces_df)
    assert packed_rows == collect_sorted_rows(
        pack(make_corpus(spark, rows[::-1]).repartition(3))
    )

    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(pieces_df).collect()
    }
    reconstructed = defaultdict(list)
    expected = defaultdict(list)
    for doc_id, piece, start, length, ids, sequence_id, offset in packed_rows:
        assert (
            (start, length) == (len(reconstructed[doc_id]), 64) if piece else start == 0
        )
        assert sequences[sequence_id][offset : offset + length] == decode_token_ids(ids)
        reconstructed[doc_id] += decode_token_ids(ids)
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    assert reconstructed == expected
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, expected.values()))


@pytest.mark.parametrize("shard_documents", [10, 1000])
def test_sequence_lengths_match_global_best_fit_decreasing(
    spark, tokenizer_file, shard_documents
):
    rng = random.Random(2)
    docs_df = make_corpus(
        spark,
        enumerate(
            " a" * rng.choice([2, 20, 36, rng.randrange(150)]) for _ in range(600)
        ),
    )
    pieces = pack_documents(
        docs_df, tokenizer_file, capacity=64, shard_documents=shard_documents
    ).collect()

    expected_lengths = []
    for length in sorted((row.length for row in pieces), reverse=True):
        if best_fit_length := max(
            (used for used in expected_lengths if used + length <= 64), default=0
        ):
            expected_lengths.remove(best_fit_length)
        expected_lengths.append(best_fit_length + length)
    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) == len(expected_lengths)
    assert sorted(sequence_lengths.values()) == sorted(expected_lengths)


def test_packed_pieces_query_uses_near_optimal_sequence_count(
    spark, realistic, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = collect_sorted_rows(
        queries.table(spark, realistic, "documents"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, realistic).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == (
        total_tokens := sum(map(len, token_ids.values()))
    )
    assert len({row.sequence_id for row in pieces}) <= 1.01 * math.ceil(
        total_tokens / 2048
    )


def test_empty_input_returns_no_rows_and_missing_tokenizer_raises(
    spark, tokenizer_file
):
    assert pack_documents(make_corpus(spark, []), tokenizer_file).collect() == []
    with pytest.raises(MissingDataError):
        pack_documents(make_corpus(spark, []), f"{tokenizer_file}.missing")
