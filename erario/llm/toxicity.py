"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

Each coordinate has its own learning rate, and L1 regularisation keeps its weight at exactly zero until there is
strong evidence (McMahan et al., "Ad click prediction: a view from the trenches", 2013). Examples are partitioned
into shards that train in parallel from a shared state. Spark averages each coordinate's delta over only the shards
that updated it, so an update to a rare word is not diluted. Only coordinates that became non-zero are exchanged
and stored, and their count is bounded by the hash space, so the model is broadcast and scoring needs no shuffle.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, octet_length, pmod

from erario.llm.corpus import broadcast_sample, map_slices, store, select_texts
from erario.llm.words import distinct, mix64, split_normalised_words
from erario.runtime import ship_package, shuffle_partitions

# A feature pairs a word with the word at this offset: 0 for unigrams, 1 for bigrams, 2 and 3 for skip-grams.
DISTANCES = (0, 1, 2, 3)
# Each distance has its own coordinate range, so that the many rare pairs do not collide with unigrams.
HASH_BITS = 22
BIAS_INDEX = len(DISTANCES) << HASH_BITS


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-proximal hyperparameters and distributed training settings.

    At most ``max_examples`` labelled documents are used, sampled by the hash of their id. Each shard holds about
    ``shard_bytes`` of text and is trained for ``passes`` epochs before each of the ``merges`` averaging steps.
    """

    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.01
    passes: int = 4
    merges: int = 3
    max_examples: int = 100_000
    shard_bytes: int = 8 << 20

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights. ``sqrt_n`` is the square root of the sum of squared gradients."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


class _FTRLState(NamedTuple):
    coordinates: np.ndarray
    z: np.ndarray
    root: np.ndarray


class ToxicityModel(NamedTuple):
    """Sparse model: the coordinates with non-zero weights, in ascending order, and their weights."""

    coordinates: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_indices, coordinates = _extract_features(texts)
        in_model = np.isin(coordinates, self.coordinates, kind="table")
        text_indices, coordinates = _deduplicate_features(
            text_indices[in_model], coordinates[in_model]
        )
        weights = self.weights[np.searchsorted(self.coordinates, coordinates)]
        return _sigmoid(np.bincount(text_indices, weights, len(texts)))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Null labels, null ids and labels without a matching document are ignored. Conflicting labels resolve to 1, and
    duplicate rows count once. With no examples, the model is empty and scores every text 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labels = labels.dropna(subset=["doc_id", "toxic"])
    labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sample = broadcast_sample(labels, config.max_examples)
    examples = store(select_texts(docs).join(sample, "doc_id").distinct(), "examples")
    total_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / config.shard_bytes)
    examples = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
    by_shard = examples.repartitionById(
        min(n_shards, shuffle_partitions(spark)), "shard"
    ).groupBy("shard")

    state = _FTRLState(np.empty(0, np.int64), np.empty(0), np.empty(0))
    for _ in range(config.merges):
        broadcast_state = spark.sparkContext.broadcast(state)

        def compute_deltas(shard: pa.Table) -> pa.Table:
            return pa.table(
                _train_shard(shard, broadcast_state.value, config)._asdict()
            )

        # Decimal sums do not depend on the order in which shards finish.
        means = (
            avg(col(name).cast("decimal(28,12)")).cast("double").alias(name)
            for name in ("z", "root")
        )
        deltas = by_shard.applyInArrow(
            compute_deltas, "coordinates bigint, z double, root double"
        )
        deltas = deltas.groupBy("coordinates").agg(*means).toArrow()
        state = _sum_states(
            state, _FTRLState(*(column.to_numpy() for column in deltas.columns))
        )
        broadcast_state.unpersist()
    weights = config.weights(state.z, state.root)
    return ToxicityModel(state.coordinates[weights != 0], weights[weights != 0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if the score is at least 0.5).

    Only the text is scored, and it is never truncated. A null or empty text is scored from the bias alone.
    Duplicate rows and rows with null ids are scored like any others, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "score": broadcast_model.value.scores(batch["text"]),
        }

    scores = map_slices(
        select_texts(docs), "text", score_batch, "doc_id bigint, score double"
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and coordinate of each text's bias term and of every feature occurrence."""
    words = split_normalised_words(texts)
    word_to_text = words.owners
    left_hashes = mix64(words.hashes)
    text_indices = [np.arange(len(texts))]
    coordinates = [np.full(len(texts), BIAS_INDEX)]
    for namespace, distance in enumerate(DISTANCES):
        n_pairs = max(0, len(word_to_text) - distance)
        same_text = word_to_text[:n_pairs] == word_to_text[distance:]
        hashes = (left_hashes[:n_pairs] + words.hashes[distance:])[
            same_text
        ] >> 64 - HASH_BITS
        text_indices.append(word_to_text[distance:][same_text])
        coordinates.append(hashes.view(np.int64) | namespace << HASH_BITS)
    return np.concatenate(text_indices), np.concatenate(coordinates)


def _deduplicate_features(
    text_indices: np.ndarray, coordinates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct(text_indices << 32 | coordinates)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _train_shard(
    shard: pa.Table, initial_state: _FTRLState, config: TrainingConfig
) -> _FTRLState:
    """Run FTRL-proximal on a shard and return the deltas of existing and newly non-zero coordinates."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    labels = shard["toxic"].to_numpy()
    text_indices, features = _deduplicate_features(
        *_extract_features(shard["text"].combine_chunks())
    )
    coordinates, indices = np.unique(
        np.concatenate([initial_state.coordinates, features]), return_inverse=True
    )
    existing_indices, indices = np.split(indices, [len(initial_state.coordinates)])
    examples = np.split(indices, np.flatnonzero(np.diff(text_indices)) + 1)

    z, sqrt_n = np.zeros((2, len(coordinates)))
    z[existing_indices], sqrt_n[existing_indices] = initial_state.z, initial_state.root
    rng = np.random.default_rng(len(initial_state.coordinates))
    for _ in range(config.passes):
        for example_index in rng.permutation(len(examples)):
            active_indices = examples[example_index]
            old_z = z[active_indices]
            old_sqrt_n = sqrt_n[active_indices]
            weights = config.weights(old_z, old_sqrt_n)
            gradient = _sigmoid(weights.sum()) - labels[example_index]
            new_sqrt_n = np.sqrt(old_sqrt_n * old_sqrt_n + gradient * gradient)
            z[active_indices] = (
                old_z + gradient - (new_sqrt_n - old_sqrt_n) / config.alpha * weights
            )
            sqrt_n[active_indices] = new_sqrt_n

    updated_indices = np.union1d(
        existing_indices, np.flatnonzero(np.abs(z) > config.l1)
    )
    z[existing_indices] -= initial_state.z
    sqrt_n[existing_indices] -= initial_state.root
    updated_indices = updated_indices[z[updated_indices] != 0]
    return _FTRLState(
        coordinates[updated_indices], z[updated_indices], sqrt_n[updated_indices]
    )


def _sum_states(*states: _FTRLState) -> _FTRLState:
    coordinates, z, sqrt_n = map(np.concatenate, zip(*states))
    coordinates, indices = np.unique(coordinates, return_inverse=True)
    return _FTRLState(
        coordinates, np.bincount(indices, z), np.bincount(indices, sqrt_n)
    )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)
