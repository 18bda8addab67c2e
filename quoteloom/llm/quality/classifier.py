"""Train and apply the document quality classifier.

Heuristic labelling functions vote on every document, and their accuracies are estimated from the counts
of all vote patterns. The posterior labels of a bounded sample then train a logistic regression on hashed
features, which gives a continuous score and also covers texts on which the heuristics abstain.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.planning import pushdown_barrier
from quoteloom.llm.fitting import minimize_adam, sigmoid
from quoteloom.llm.quality import features
from quoteloom.llm.quality.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    fit_label_model,
    apply_labellers,
)
from quoteloom.llm.tables import read_corpus_table
from quoteloom.llm.workers import map_text

# One row per vote pattern is collected to the driver, and n labellers can produce 3^n patterns.
MAX_LABELLERS = 12

_L2_PENALTY = 0.02


class QualityModel(NamedTuple):
    """A fitted label model and the weights of the logistic regression trained on its labels."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, text: str) -> float:
        """Return the probability that the text is good quality, or 0 if it has no words."""
        vector = features.extract_hashed_features(text)
        return (
            float(sigmoid(self.labels.prior_odds + vector @ self.weights))
            if vector[features.BIAS_INDEX]
            else 0.0
        )


def fit_quality(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_size: int = 20_000,
) -> QualityModel:
    """Fit the label model on every `text`, and the scorer on a hash sample of at most `sample_size` distinct texts.

    The result does not depend on row order or partitioning. Empty input returns the prior.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"use 1 to {MAX_LABELLERS} labellers")
    spark = docs.sparkSession
    texts_df = docs.select("text")
    profile = map_text(spark, features.profile, "text", features.PROFILE_TYPE).alias(
        "profile"
    )
    votes = apply_labellers(F.col("profile"), labellers).alias("votes")
    patterns = sorted(texts_df.select(profile).groupBy(votes).count().collect())
    counts = np.array([row["count"] for row in patterns])
    label_model = fit_label_model(
        _vote_matrix(patterns, len(labellers)),
        counts,
        [labeller.defect for labeller in labellers],
    )

    text_hash = F.xxhash64("text")
    sampled_df = texts_df.where(
        F.pmod(text_hash, F.lit(max(1, int(counts.sum())))) < sample_size
    )
    sparse = map_text(
        spark, features.sparse_features, "text", features.FEATURES_TYPE
    ).alias("sparse")
    features_df = sampled_df.select(text_hash.alias("draw"), profile, sparse).select(
        "draw", votes, "sparse.*"
    )
    sample = features_df.distinct().orderBy("draw").take(sample_size)
    return QualityModel(label_model, _fit_scorer(sample, label_model))


def score_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add `quality_score` (the probability that the full `text` is good) and `kept` (score >= `threshold`).

    If `model` is omitted, one is fitted on `docs`. Null or blank texts score 0, and identical texts get the
    same score. Other columns and duplicate rows are preserved; existing output columns are overwritten.
    """
    score = map_text(
        docs.sparkSession, (model or fit_quality(docs)).score, "text", "double"
    )
    scored_df = docs.withColumn("quality_score", pushdown_barrier(score))
    return scored_df.withColumn("kept", F.col("quality_score") >= threshold)


def _vote_matrix(rows: list[Row], num_labellers: int) -> np.ndarray:
    return np.array([row.votes for row in rows], int).reshape(len(rows), num_labellers)


def _fit_scorer(sample: list[Row], label_model: LabelModel) -> np.ndarray:
    """Fit a logistic regression on soft labels, using the prior log-odds as a fixed offset."""
    sample = [row for row in sample if row.positions]
    if not sample:
        return np.zeros(features.NUM_FEATURES)
    targets = label_model.posterior(_vote_matrix(sample, label_model.alarms.shape[1]))[
        :, 0
    ]
    row_indices = np.repeat(
        np.arange(len(sample)), [len(row.positions) for row in sample]
    )
    feature_indices = np.concatenate([row.positions for row in sample])
    values = np.concatenate([row.amounts for row in sample])

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(
                label_model.prior_odds
                + np.bincount(row_indices, weights[feature_indices] * values)
            )
            - targets
        )
        return (
            np.bincount(
                feature_indices, errors[row_indices] * values, features.NUM_FEATURES
            )
            + _L2_PENALTY * weights
        )

    return minimize_adam(gradient, features.NUM_FEATURES, steps=200, rate=0.5)


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score and `kept` flag for each document."""
    return score_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "quality_score", "kept"
    )
