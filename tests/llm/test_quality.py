"""Tests for the label model on votes of known accuracy and the quality classifier on held-out labels."""

import numpy as np
import pytest

from quoteloom.llm.quality.classifier import (
    classify_quality,
    fit_quality,
    score_quality,
)
from quoteloom.llm.quality.weak_labels import LABELLERS, fit_label_model
from tests.llm.corpus import column, make_documents, prose, generate_words


def generate_corrupted_text(seed: int) -> str:
    """Generate synthetic low-quality text, using the seed to select the type of corruption."""
    words = generate_words(80, seed)
    variants = [
        " ".join(f"{word}$$$" for word in words),
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(words[:1] * 80),
        " ".join(str(seed * number) for number in range(80)),
    ]
    return variants[seed % len(variants)]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.7, 0.97])
    accuracy_on_bad = np.array([0.5, 0.9, 0.7, 0.35, 0.8])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((100_000, 5)) < 0.8)
    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), defects=["any"] * 5
    )
    accuracies = np.hstack([model.shares[0], 1 - model.alarms[0], model.alarms[1]])
    assert accuracies == pytest.approx(
        np.hstack([0.7, accuracy_on_good, accuracy_on_bad]), abs=0.04
    )
    model_labels = model.posterior(votes)[:, :1] > 0.5
    majority_labels = votes.sum(axis=1, keepdims=True) >= 0
    assert (model_labels == is_good).mean() > (majority_labels == is_good).mean()


@pytest.mark.parametrize("scale", [1, 100, 10**7])
def test_label_model_flags_rare_defects_but_not_other_languages_at_any_scale(scale):
    pattern_counts = {
        "": 600,
        "function_words": 250,
        "irregular symbols sign_runs function_words": 80,
        "irregular sign_runs capitals function_words": 60,
        "stutter top_word monotony": 10,
    }
    votes = np.array(
        [
            [-1 if labeller.measure in pattern.split() else 1 for labeller in LABELLERS]
            for pattern in pattern_counts
        ]
    )
    model = fit_label_model(
        votes,
        scale * np.array(list(pattern_counts.values())),
        [labeller.defect for labeller in LABELLERS],
    )
    assert model.posterior(votes)[:, 0] == pytest.approx([1, 1, 0, 0, 0], abs=0.05)


def test_classifier_matches_manual_labels_on_sample_corpus(spark, sample_dir):
    predictions = classify_quality(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    rows = predictions.collect()
    assert np.mean([row.kept for row in rows if row.quality == 1]) >= 0.99
    assert np.mean([row.kept for row in rows if row.quality == 0]) <= 0.05


def test_model_fitted_on_sample_generalizes_to_unseen_texts(spark):
    corpus = [prose(40 + seed, seed) for seed in range(400)] + [
        generate_corrupted_text(seed) for seed in range(1, 100)
    ]
    model = fit_quality(make_documents(spark, corpus), sample_size=250)
    assert all(
        model.score(prose(count, 1000 + count)) > 0.5
        for count in (3, 10, 100, 1000, 100_000)
    )
    assert all(
        model.score(generate_corrupted_text(seed)) < 0.5 for seed in range(1000, 1010)
    )
    assert (
        model.score(prose(300, 1) + " " + " ".join([generate_corrupted_text(5)] * 50))
        < 0.5
    )


def test_rejects_only_blank_texts_in_clean_corpus(spark):
    texts = [prose(1 + seed % 200, seed) for seed in range(300)] + [prose(50, 0)] * 150
    assert (
        column(score_quality(make_documents(spark, [*texts, None, "", " \n"])), "kept")
        == [True] * 450 + [False] * 3
    )
