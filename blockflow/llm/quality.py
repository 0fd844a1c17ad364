"""A weakly supervised quality classifier that needs no annotated documents.

The :mod:`weak_labels` label model is fitted to the labeller votes over the whole corpus. Its posterior probabilities
serve as soft labels for a logistic regression over hashed features. The regression generalises beyond the heuristics,
so it also scores texts on which they abstain or disagree.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    positions_in_runs,
    split_text_batches,
)
from blockflow.llm.corpus import text_or_empty
from blockflow.llm.weak_labels import (
    PROSE_LABELLERS,
    LabelModel,
    Labeller,
    sigmoid,
    votes,
)
from blockflow.operators.joins import spread_by
from blockflow.scratch import materialize

MAX_TRAINING_ROWS = 8000
MIN_SCORE = 0.5

# Feature layout: hashed words, hashed word shapes, hashed shape bigrams, then word repetition buckets.
_WORD_SLOTS = 1 << 10
_SHAPE_SLOTS = 1 << 10
_RECURRENCE_SLOTS = 32
N_FEATURES = _WORD_SLOTS + 2 * _SHAPE_SLOTS + _RECURRENCE_SLOTS

# Word shapes keep punctuation and map other bytes to their character class. Non-ASCII bytes count as lowercase.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_STEPS = 1200
_ROWS_PER_STEP = 48
_LEARNING_RATE = 1.0
_MOMENTUM = 0.9
_L2 = 1e-5


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted ``label_model``, and the ``weights`` and ``bias`` of the logistic regression trained on its labels."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labellers: Sequence[Labeller] = PROSE_LABELLERS,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> QualityClassifier:
        """Fit the label model on all ``documents`` and the regression on a sample of at most ``max_training_rows``.

        Distinct texts are sampled by hash, so neither duplicates nor partitioning bias the regression. Only their
        features are collected to the driver, at most ``N_FEATURES`` per text.
        """
        texts = documents.select(text_or_empty().alias("text"))
        votes_col = votes(F.col("text"), labellers).alias("votes")
        vote_patterns = texts.select(votes_col).groupBy("votes").count().toArrow()
        counts = vote_patterns["count"].to_numpy()
        label_model = LabelModel.fit(
            _vote_matrix(vote_patterns, len(labellers)), counts
        )

        sample_key = F.shiftrightunsigned(F.xxhash64("text"), 1)
        sampled_texts = texts.filter(
            sample_key / 2.0**63 <= max_training_rows / max(int(counts.sum()), 1)
        ).distinct()
        texts_with_votes = spread_by(sampled_texts, "text").select(
            sample_key.alias("lot"), votes_col, F.col("text").cast("binary")
        )
        sample = texts_with_votes.mapInArrow(
            _featurize_batches,
            "lot long, votes array<int>, slots array<short>, values array<float>",
        )
        sample = materialize(sample).orderBy("lot").limit(max_training_rows).toArrow()
        labels = label_model.posterior(_vote_matrix(sample, len(labellers)))
        return cls(label_model, *_fit_logistic(sample, labels))

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            vectors = (hashed_features(scalar.as_py()) for scalar in texts)
            log_odds = [
                vector @ self.weights + self.bias if vector.any() else -np.inf
                for vector in vectors
            ]
            return pa.array(sigmoid(np.array(log_odds, float)))

        return quality_score(text_or_empty(text).cast("binary"))


def score_quality(
    documents: DataFrame, classifier: QualityClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each document's ``doc_id``, ``quality_score``, and a ``keep`` flag for scores of ``min_score`` or more."""
    scored = documents.select(
        "doc_id", classifier.score(F.col("text")).alias("quality_score")
    )
    return scored.withColumn("keep", F.col("quality_score") >= min_score)


def drop_low_quality(
    documents: DataFrame, classifier: QualityClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the rows :func:`score_quality` keeps, preserving all columns. Identical texts get the same outcome."""
    return documents.filter(classifier.score(F.col("text")) >= min_score)


def hashed_features(text: bytes) -> np.ndarray:
    """Return the square root of the fraction of words in each feature bucket, or all zeros if there are no words."""
    word_hashes, shape_hashes = (
        np.array(list(map(crc32, variant.split())), np.int64)
        for variant in (text, text.translate(_CHAR_SHAPE_TABLE))
    )
    _, word_counts = np.unique(word_hashes, return_counts=True)
    bucket_counts = [
        np.bincount(word_hashes % _WORD_SLOTS, minlength=_WORD_SLOTS),
        np.bincount(shape_hashes % _SHAPE_SLOTS, minlength=_SHAPE_SLOTS),
        np.bincount(
            (shape_hashes[:-1] >> 16 ^ shape_hashes[1:]) % _SHAPE_SLOTS,
            minlength=_SHAPE_SLOTS,
        ),
        np.bincount(
            np.log2(len(word_hashes) / word_counts).astype(int),
            word_counts - 1,
            _RECURRENCE_SLOTS,
        ),
    ]
    return np.sqrt(np.concatenate(bucket_counts) / max(len(word_hashes), 1))


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        sparse_rows = [
            (np.flatnonzero(row), row[row > 0])
            for row in map(hashed_features, batch["text"].to_pylist())
        ]
        indices, values = (np.concatenate(parts) for parts in zip(*sparse_rows))
        lengths = np.array([len(row_indices) for row_indices, _ in sparse_rows])
        features = [
            to_list_array(indices.astype(np.int16), lengths),
            to_list_array(values.astype(np.float32), lengths),
        ]
        yield pa.record_batch(
            [batch["lot"], batch["votes"], *features],
            ["lot", "votes", "slots", "values"],
        )


def _vote_matrix(table: pa.Table, n_labellers: int) -> np.ndarray:
    return table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_labellers)


def _fit_logistic(sample: pa.Table, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Minimise the cross-entropy against soft ``labels`` by stochastic gradient descent with momentum."""
    indices, values = (
        sample[name].combine_chunks().flatten().to_numpy()
        for name in ("slots", "values")
    )
    lengths = sample["slots"].combine_chunks().value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    rng = np.random.default_rng(0)
    parameters, velocity = np.zeros((2, N_FEATURES + 1))
    for step in range(_STEPS if len(labels) else 0):
        batch_rows = rng.integers(len(labels), size=_ROWS_PER_STEP)
        entry_rows = np.repeat(np.arange(_ROWS_PER_STEP), lengths[batch_rows])
        entries = offsets[batch_rows][entry_rows] + positions_in_runs(
            lengths[batch_rows]
        )
        batch_indices = indices[entries]
        batch_values = values[entries]
        errors = (
            sigmoid(
                np.bincount(
                    entry_rows, parameters[batch_indices] * batch_values, _ROWS_PER_STEP
                )
                + parameters[-1]
            )
            - labels[batch_rows]
        )
        gradient = (
            np.append(
                np.bincount(
                    batch_indices, errors[entry_rows] * batch_values, N_FEATURES
                ),
                errors.sum(),
            )
            / _ROWS_PER_STEP
        )
        velocity = _MOMENTUM * velocity + gradient + _L2 * parameters
        parameters -= _LEARNING_RATE * (1 - step / _STEPS) * velocity
    return parameters[:-1], float(parameters[-1])
