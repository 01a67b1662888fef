"""Predict an expense's category from its supplier, document type and amount.

The model is a table of scores per feature and category, so it grows with the number of suppliers and
is applied with joins; nothing has to fit into one machine's memory. Supplier features (the tax id and
name tokens) generate candidate categories, scored by how often they co-occur. The document type and
the binned amount then rerank the candidates, as in naive Bayes.

In the model table, ``clue`` is the feature value, ``proposal`` the candidate score and ``tilt`` the
reranking adjustment.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    log1p,
    map_from_entries,
    row_number,
    struct,
    when,
    xxhash64,
)

from erario.functions.suppliers import extract_digits
from erario.functions.text import tokenize
from erario.models import evaluation
from erario.operators.dedup import keep_first
from erario.operators.joins import hot_keys, lookup
from erario.runtime import materialize
from erario.schema import CATEGORY, SUPPLIER_ID, TEXT, to_ddl

PREDICTION = "predicted_tipo"
MODEL_COLUMNS = {
    "kind": TEXT,
    "clue": TEXT,
    "label": TEXT,
    "proposal": "double",
    "tilt": "double",
}

# Weight per feature kind. Every expense has the `prior` feature, which makes the most frequent category a candidate.
CANDIDATE_WEIGHTS = {"tax_id": 1.0, "word": 0.4, "prior": 0.2}
RERANKING_KINDS = ("document", "amount")
# A feature's candidates are its most frequent category and any with at least this share of its rows, so at most 20.
MIN_CANDIDATE_SHARE = 0.05
# Pseudo-count that down-weights rare features.
SMOOTHING = 1.0
# Likelihood assigned to a document type or amount bin never seen with a category.
LIKELIHOOD_FLOOR = 0.001
AMOUNT_BINS_PER_LOG_UNIT = 2


def train_and_test(expenses: DataFrame, path: str, held_out_from: int) -> DataFrame:
    """Train on earlier years and save the model, then score the held-out years with the saved copy and report accuracy."""
    spark = expenses.sparkSession
    train_df, test_df = evaluation.split_by_year(expenses, held_out_from)
    train(train_df, path)
    predictions = predict(load(spark, path), test_df)
    evaluation.report(spark, path, accuracy=accuracy(predictions))
    return predictions


def train(expenses: DataFrame, path: str) -> None:
    """Train on the expenses that have a category and save the model to ``path``, which must not exist."""
    inputs = expenses.filter(col(CATEGORY) != "").select(
        col(CATEGORY).alias("label"), inline(_model_inputs())
    )
    features = _explode_features(inputs.groupBy("kind", "text", "label").count())
    counts = materialize(
        features.groupBy("kind", "clue", "label").agg(F.sum("count").alias("rows")),
        "clue-counts",
    )
    label_counts = counts.filter(col("kind") == "prior").select(
        "label", col("rows").alias("label_rows")
    )

    # Each window partition has only one row per category.
    feature_window = Window.partitionBy("clue", "kind")
    row_count = col("rows").cast("double")
    feature_total = F.sum(row_count).over(feature_window)
    # Purity is near 1 for a discriminative token such as "hotel" and low for "ltda".
    purity = F.sum(row_count * row_count).over(feature_window) / (
        feature_total * feature_total
    )
    weight = coalesce(
        *(
            when(col("kind") == kind, weight)
            for kind, weight in CANDIDATE_WEIGHTS.items()
        )
    )
    is_most_frequent = (
        row_number().over(feature_window.orderBy(desc("rows"), "label")) == 1
    )
    is_candidate = is_most_frequent | (
        (col("kind") != "prior") & (row_count >= MIN_CANDIDATE_SHARE * feature_total)
    )
    model = lookup(counts, materialize(label_counts, "labels"), ["label"]).withColumns(
        {
            "proposal": when(
                is_candidate, weight * purity * row_count / (feature_total + SMOOTHING)
            ),
            "tilt": when(
                weight.isNull(), log1p(row_count / col("label_rows") / LIKELIHOOD_FLOOR)
            ),
        }
    )
    model.select(*MODEL_COLUMNS).dropna(
        "all", subset=["proposal", "tilt"]
    ).write.parquet(path)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Load the model saved by :func:`train`."""
    return spark.read.schema(to_ddl(MODEL_COLUMNS)).parquet(path)


def predict(model: DataFrame, expenses: DataFrame) -> DataFrame:
    """Add ``predicted_tipo`` to ``expenses``. Identical inputs are deduplicated before scoring."""
    input_hash = xxhash64(_model_inputs()).alias("case")
    unique_inputs = keep_first(
        expenses.select(input_hash, _model_inputs().alias("inputs")), ["case"], ["case"]
    )
    scores = score_candidates(model, unique_inputs)
    top_labels = keep_first(scores, ["case"], [desc("score"), "label"]).select(
        "case", col("label").alias(PREDICTION)
    )
    return lookup(
        expenses.select("*", input_hash),
        materialize(top_labels, "predictions"),
        ["case"],
    ).drop("case")


def score_candidates(model: DataFrame, unique_inputs: DataFrame) -> DataFrame:
    """Return a ``score`` per ``case`` and ``label``, only for the candidate labels generated from its ``inputs``."""
    text_by_kind = map_from_entries("inputs")
    inputs = unique_inputs.select(
        "case",
        *(text_by_kind[kind].alias(kind) for kind in RERANKING_KINDS),
        inline("inputs")
    )
    features = materialize(
        _explode_features(inputs.filter(col("kind").isin(*CANDIDATE_WEIGHTS))).drop(
            "text"
        ),
        "clues",
    )
    scores = (
        lookup(features, model.drop("tilt"), ["kind", "clue"], "inner")
        .groupBy("case", "label", *RERANKING_KINDS)
        .agg(log(F.sum("proposal")).alias("score"))
    )
    scores = candidates = materialize(scores, "proposals")
    for kind in RERANKING_KINDS:
        adjustments = model.filter(col("kind") == kind).select(
            col("clue").alias(kind), "label", "tilt"
        )
        scores = lookup(
            scores,
            adjustments,
            [kind, "label"],
            hot=partial(hot_keys, candidates, [kind, "label"]),
        )
        scores = scores.withColumn(
            "score", col("score") + coalesce("tilt", lit(0.0))
        ).drop("tilt")
    return scores.select("case", "label", "score")


def accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy over the expenses that have a category, or None if there are none."""
    is_correct = (col(PREDICTION) == col(CATEGORY)).cast("double")
    return predictions.filter(col(CATEGORY) != "").agg(avg(is_correct)).first()[0]


def _model_inputs() -> Column:
    """Build an expense's model inputs as an array of (``kind``, ``text``) structs."""
    inputs = {
        "prior": lit("any"),
        "tax_id": col(SUPPLIER_ID),
        "word": col("nome_fornecedor"),
        "document": col("tipo_documento"),
        "amount": floor(
            log1p(F.abs("valor_documento")) * AMOUNT_BINS_PER_LOG_UNIT
        ).cast(TEXT),
    }
    return array(
        *(
            struct(lit(kind).alias("kind"), text.alias("text"))
            for kind, text in inputs.items()
        )
    )


def _explode_features(inputs: DataFrame) -> DataFrame:
    """Return one row per feature. Names become tokens without case or accents, and tax ids keep only their digits."""
    kind = col("kind")
    features = (
        when(kind == "word", array_distinct(tokenize("text")))
        .when(kind == "tax_id", array(extract_digits("text")))
        .otherwise(array("text"))
    )
    return inputs.withColumn("clue", explode(features)).filter(col("clue") != "")
