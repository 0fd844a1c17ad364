"""Test the label model against known accuracies, and the quality classifier on held-out documents and labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockflow.llm.quality import QualityClassifier, drop_low_quality, score_quality
from blockflow.llm.weak_labels import LabelModel
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import collect_sorted_rows


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(7)
    accuracy_on_good = np.array([0.98, 0.9, 0.6, 0.55, 0.7])
    accuracy_on_bad = np.array([0.95, 0.7, 0.6, 0.55, 0.4])
    true_labels = np.where(rng.random((60_000, 1)) < 0.75, 1, -1)
    is_correct = rng.random((len(true_labels), 5)) < np.where(
        true_labels == 1, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.share_good == pytest.approx(0.75, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.04)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.06)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == (true_labels[:, 0] == 1)).mean() > (
        majority_preds == (true_labels[:, 0] == 1)
    ).mean() + 0.05


def junk(seed):
    """Generate deliberately corrupted synthetic text."""
    words = generate_prose(seed).split()
    variants = [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(words[:1] * 70 + words[1:2] * 50),
    ]
    return variants[seed % len(variants)]


def make_training_rows():
    good_rows = [(n, generate_prose(n, 60 + n)) for n in range(200)]
    bad_rows = [(n, junk(n)) for n in range(200, 260)]
    return (
        make_edge_case_documents()
        + good_rows
        + bad_rows
        + [(n, "Thanks for reading.") for n in range(300, 440)]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return QualityClassifier.fit(documents(spark, make_training_rows()))


def test_drops_only_low_quality_documents_on_held_out_data(spark, classifier):
    good_rows = [(n, generate_prose(n)) for n in range(1000, 1040)] + [
        (None, generate_prose("no id")),
        *[(7, generate_prose("long", 30_000))] * 2,
    ]
    corpus_df = documents(
        spark,
        good_rows
        + [(n, junk(n)) for n in range(1000, 1040)]
        + [(1, None), (2, ""), (3, " \n")],
    )
    filtered_df = drop_low_quality(corpus_df, classifier)
    assert filtered_df.schema == corpus_df.schema
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents(spark, good_rows)
    )


def test_scores_every_row(spark, classifier):
    scores = collect_sorted_rows(
        score_quality(documents(spark, make_edge_case_documents()), classifier)
    )
    assert [row[0] for row in scores] == [
        row[0] for row in sort_rows(make_edge_case_documents())
    ]
    assert all(0 <= score <= 1 and keep == (score >= 0.5) for _, score, keep in scores)
    assert [score for doc_id, score, _ in scores if doc_id in (1, 2, 3)] == [0, 0, 0]


def test_fit_is_independent_of_partitioning(spark, classifier):
    refitted = QualityClassifier.fit(documents(spark, make_training_rows()[::-1], 5))
    assert refitted.weights == pytest.approx(classifier.weights, abs=1e-6)


def test_classifier_fitted_on_sample_agrees_with_annotations(spark, sample_dir):
    corpus_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = QualityClassifier.fit(
        corpus_df.join(labels_df, "doc_id", "left_anti"), max_training_rows=400
    )
    scored_df = score_quality(corpus_df, model).join(labels_df, "doc_id")
    keep_rate_by_label = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.08
