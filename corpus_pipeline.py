"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``: a Spark session, the output of the previous stage, and the directory
containing the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, row_number, struct, when, xxhash64

from erario.llm.contamination import find_leaks
from erario.llm.corpus import store
from erario.llm.near_duplicates import group_near_duplicates
from erario.llm.packing import pack_documents
from erario.llm.quality import fit_log_ratios, score_quality, with_trusted_flag
from erario.llm.queries import LEAK_MATCH_CONFIG, table, tokenizer_file
from erario.llm.repeated_lines import remove_repeated_lines


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too dissimilar to those labelled as good.

    Null and empty texts count as too short. Duplicate rows and rows with a null id are scored like any other row.
    """
    log_ratios = fit_log_ratios(with_trusted_flag(docs, table(spark, sf_dir, "labels")))
    return score_quality(_wrap_rows(docs), log_ratios).filter("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, drop emptied documents, and update ``n_chars``.

    Null and empty texts and rows with a null id are unchanged. Duplicate rows have the same lines removed.
    """
    deduplicated = remove_repeated_lines(_wrap_rows(docs))
    n_removed = col("n_equal_removed") + col("n_similar_removed")
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(n_removed > 0, n_chars).otherwise(col("row.n_chars"))
        )
    return (
        deduplicated.filter((n_removed == 0) | (n_removed < col("n_lines")))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate group, then deduplicate by ``doc_id``.

    Near duplicates share at least 80% of their 5-word shingles. Null and empty texts are never treated as near
    duplicates, and rows with a null id are always kept.
    """
    duplicate_ids = group_near_duplicates(docs).filter(~col("kept")).select("doc_id")
    rows = _wrap_rows(docs)
    deduplicated = rows.filter(col("doc_id").isNotNull()).join(
        store(duplicate_ids, "later-copies"), "doc_id", "left_anti"
    )
    rank = row_number().over(Window.partitionBy("doc_id").orderBy(F.hash("text")))
    deduplicated = (
        deduplicated.select("row", rank.alias("rank"))
        .filter("rank = 1")
        .select("row.*")
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item or 13 consecutive words of one. Null and empty texts are kept.

    Partial matches count because line deduplication can remove the inner lines from a later copy of an item.
    Rows are keyed by a hash of id and text, so a null or duplicate id neither hides a leak nor drops clean rows.
    """
    rows = _wrap_rows(docs).withColumn("doc_id", xxhash64("doc_id", "text"))
    contaminated_ids = store(
        find_leaks(rows, table(spark, sf_dir, "benchmark"), LEAK_MATCH_CONFIG)
        .select("doc_id")
        .distinct(),
        "leaking",
    )
    return rows.join(contaminated_ids, "doc_id", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the chunks into 2,048-token sequences. Null or empty text yields one end token."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full row as a ``row`` struct, so added columns cannot overwrite its fields."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
