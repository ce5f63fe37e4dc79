"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Each shard of the labelled data runs follow-the-regularised-leader updates independently, and the
shard states are averaged after each epoch (McDonald et al., 2010). Sharding and example order depend
only on the data, so training is reproducible across runs and clusters.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.llm.arrays import hash_fields, owners, value_counts
from levelcast.llm.tables import Scratch
from levelcast.llm.words import (
    WHITE_SPACE,
    byte_classes,
    split_words,
    text_chunks,
    text_slices,
)

# Case and punctuation are strong quality signals, so case is preserved and punctuation runs become tokens.
_WORDS_AND_SYMBOLS = byte_classes(WHITE_SPACE, string.punctuation)

_INTERCEPT_SLOT = 0
_REPEAT_TOKEN = 0


@dataclass(frozen=True)
class QualitySettings:
    longest_ngram: int = 2
    slots: int = 1 << 18
    # The per-coordinate learning rate is alpha / (beta + sqrt(sum of squared gradients)).
    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 4
    # Target examples per shard and minimum updates per epoch. Smaller shards cycle through their examples.
    shard_examples: int = 4096
    # Maximum number of labelled rows used for training, sampled by a hash of their ID.
    max_examples: int = 50_000
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    settings: QualitySettings


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a classifier on ``labels(doc_id, label)`` and the full texts in ``documents(doc_id, text)``.

    Labels other than 0 and 1, null IDs and labels with no matching document are ignored, and labels
    are deduplicated. With no training examples, all weights are 0 and every score is 0.5.
    """
    valid_labels_df = labels.filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    ).selectExpr("doc_id", "int(label) AS label")
    hashed_df = valid_labels_df.distinct().withColumn(
        "draw", F.xxhash64("doc_id", "label", F.lit(settings.seed))
    )
    state = np.zeros((2, settings.slots))
    with Scratch() as scratch:
        sample_df = scratch.store(
            hashed_df.orderBy("draw").limit(settings.max_examples)
        )
        texts_df = (
            documents.select("doc_id", "text")
            .join(F.broadcast(sample_df), "doc_id")
            .drop("doc_id")
        )
        schema = "draw bigint, label int, slots array<int>, values array<float>"
        examples_df = scratch.store(
            texts_df.mapInArrow(partial(_build_training_examples, settings), schema)
        )
        num_shards = max(math.ceil(examples_df.count() / settings.shard_examples), 1)
        for epoch in range(settings.epochs):
            deltas_df = scratch.store(
                examples_df.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
                .groupBy("shard")
                .applyInArrow(
                    _make_epoch_trainer(state, settings, epoch),
                    "slot bigint, z double, n double",
                )
                .groupBy("slot")
                .sum("z", "n")
            )
            slots, *delta_sums = (
                column.to_numpy() for column in deltas_df.toArrow().columns
            )
            state[:, slots] += np.array(delta_sums) / num_shards
    return QualityModel(_ftrl_weights(*state, settings), settings)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1 for each row's full ``text``. Requires no shuffle.

    Null and blank texts are scored using only the intercept. An existing ``score`` column is
    overwritten; all others are preserved.
    """

    def predict_proba(texts: pa.Array) -> np.ndarray:
        offsets, slots, values = text_features(texts, model.settings)
        return _sigmoid(np.add.reduceat(model.weights[slots] * values, offsets[:-1]))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([predict_proba(texts[rows]) for rows in text_slices(texts)])
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return documents.withColumn("score", score.asNondeterministic()("text"))


def text_features(
    texts: pa.Array, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one CSR row per text as (offsets, slots, values): L2-normalised n-gram counts, plus 1 for the intercept.

    A word that repeats the previous one is replaced with a special repeat token, so that what the
    model learns about repetition generalises to any repeated word.
    """
    words = split_words(texts, _WORDS_AND_SYMBOLS)
    hashes = words.hashes()
    word_row_starts = words.text_numbers() * settings.slots
    hashes[1:][
        (hashes[1:] == hashes[:-1]) & (word_row_starts[1:] == word_row_starts[:-1])
    ] = _REPEAT_TOKEN
    row_starts = np.arange(len(texts) + 1) * settings.slots
    flat_indices = [row_starts[:-1] + _INTERCEPT_SLOT]
    keys = hashes
    for shift in range(settings.longest_ngram):
        if shift:
            keys = hash_fields(np.stack([keys[:-1], hashes[shift:]]))
        in_same_text = word_row_starts[: len(keys)] == word_row_starts[shift:]
        flat_indices.append(
            (word_row_starts[shift:] + 1 + keys % (settings.slots - 1))[in_same_text]
        )
    flat_indices, counts = value_counts(np.concatenate(flat_indices))
    offsets = np.searchsorted(flat_indices, row_starts)
    rows = owners(np.diff(offsets))
    norms = np.sqrt(np.maximum(np.add.reduceat(counts**2, offsets[:-1]) - 1, 1))
    values = counts / norms[rows]
    values[offsets[:-1]] = 1
    return offsets, flat_indices - row_starts[rows], values


def _build_training_examples(
    settings: QualitySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        offsets, slots, values = text_features(chunk["text"], settings)
        yield pa.record_batch(
            {
                "draw": chunk["draw"],
                "label": chunk["label"],
                "slots": pa.ListArray.from_arrays(offsets, slots.astype(np.int32)),
                "values": pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
            }
        )


def _make_epoch_trainer(state: np.ndarray, settings: QualitySettings, epoch: int):
    """Build a function that trains on one shard for one epoch and returns the deltas to ``state``."""

    def train_shard(shard: pa.Table) -> pa.Table:
        z, n = local_state = state.copy()
        slot_lists = shard["slots"].combine_chunks()
        value_lists = shard["values"].combine_chunks()
        offsets = slot_lists.offsets.to_numpy()
        labels = shard["label"].to_numpy()
        all_slots = slot_lists.values.to_numpy()
        all_values = value_lists.values.to_numpy()
        order = np.random.default_rng([settings.seed, epoch]).permutation(
            np.argsort(shard["draw"].to_numpy())
        )
        for row in np.resize(order, max(len(order), settings.shard_examples)):
            slots = all_slots[offsets[row] : offsets[row + 1]]
            values = all_values[offsets[row] : offsets[row + 1]]
            prev_z, prev_n = z[slots], n[slots]
            weights = _ftrl_weights(prev_z, prev_n, settings)
            gradient = (_sigmoid(weights @ values) - labels[row]) * values
            n[slots] = new_n = prev_n + gradient**2
            z[slots] = (
                prev_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(prev_n)) / settings.alpha * weights
            )
        updated_slots = np.flatnonzero((local_state != state).any(axis=0))
        return pa.table(
            [updated_slots, *(local_state - state)[:, updated_slots]],
            names=["slot", "z", "n"],
        )

    return train_shard


def _ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Compute the weights that minimise the cumulative regularised loss. The L1 penalty keeps most at exactly 0."""
    return (np.clip(z, -settings.l1, settings.l1) - z) / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
