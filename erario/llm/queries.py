"""Queries that run each corpus operator with production settings on a directory of ``<name>.parquet`` tables.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from erario.llm.contamination import MatchConfig, find_leaks
from erario.llm.corpus import select_texts
from erario.llm.licenses import scan_licenses
from erario.llm.main_text import extract_main_text
from erario.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from erario.llm.packing import pack_documents
from erario.llm.quality import fit_log_ratios, score_quality, with_trusted_flag
from erario.llm.repeated_lines import remove_repeated_lines
from erario.llm.repeated_spans import remove_repeated_spans
from erario.llm.toxicity import score_toxicity, train_toxicity

NEAR_DUPLICATE_CONFIG = SimilarityConfig(percent=85)
LEAK_MATCH_CONFIG = MatchConfig(excerpt_words=13)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """Return the URI of the production tokenizer under ``TOKENIZER_DIR``, which may be a local path or a URI."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    uri = (
        tokenizer_dir
        if "://" in tokenizer_dir
        else f"file://{Path(tokenizer_dir).resolve()}"
    )
    return f"{uri}/byte_bpe_50k.json"


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses found in each document, with their locations and differences from the reference text."""
    return scan_licenses(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity over 5-word shingles, marking the earliest per cluster as kept."""
    return group_near_duplicates(
        table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth of the ids are ``held_out`` and excluded from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, data_dir, "documents")
    model = train_toxicity(docs, table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing markup and boilerplate."""
    return extract_main_text(table(spark, data_dir, "pages"))


def texts_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans seen earlier in the corpus from each document, and report what was removed."""
    return remove_repeated_spans(select_texts(table(spark, data_dir, "documents")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a 2,048-token sequence and a checksum of its token ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's heuristic quality metrics, trusted-to-raw log-likelihood ratio and ``kept`` flag."""
    docs = select_texts(table(spark, data_dir, "documents"))
    log_ratios = fit_log_ratios(
        with_trusted_flag(docs, table(spark, data_dir, "labels"))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(docs, log_ratios).select(
        "doc_id", *metric_columns, "base_failed", "kept", "log_ratio"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains, either with at most 10% edits or as a 13-word excerpt."""
    return find_leaks(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "benchmark"),
        LEAK_MATCH_CONFIG,
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one edit of an earlier line from each document, and report how many were removed."""
    return remove_repeated_lines(select_texts(table(spark, data_dir, "documents")))
