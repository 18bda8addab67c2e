"""PII detection using candidate generation and gradient boosting.

Strict formats are always reported. Loose generators produce additional, overlapping candidate spans;
boosted trees score each by its format and context, and calibrated thresholds select the ones to redact.
Inference is a single projection of built-in functions, with no Python worker, shuffle or broadcast.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.planning import pushdown_barrier, let
from quoteloom.llm.fitting import minimize_adam, sigmoid
from quoteloom.llm.personal.boosting import Tree, fit_boosted_trees, predict_margin
from quoteloom.llm.personal.candidates import (
    BASE_GENERATORS,
    KINDS,
    LOOSE_GENERATORS,
    extract_features,
    contains_digit,
    propose,
)
from quoteloom.llm.personal.examples import generate_annotated_sentences
from quoteloom.llm.spans import redact, running_maxima, span_report_columns
from quoteloom.llm.tables import read_corpus_table, unique_column_name


class SpanModel(NamedTuple):
    """Boosted trees, the scale and shift that map their margin to calibrated log-odds, and a threshold per kind."""

    trees: list[Tree]
    scale: float
    shift: float
    thresholds: dict[str, float]

    def probability(self, features: Column) -> Column:
        return 1 / (
            1 + F.exp(-self.shift - self.scale * predict_margin(features, self.trees))
        )

    def threshold(self, kind: Column) -> Column:
        return F.create_map(
            *(F.lit(part) for entry in self.thresholds.items() for part in entry)
        )[kind]


def fit_span_model(
    annotated_df: DataFrame, miss_cost: float = 2.0, sample_size: int = 20_000
) -> SpanModel:
    """Train on at most `sample_size` candidates from rows with `text` and its ground-truth spans in `personal`.

    A third of the texts are held out to calibrate the scores (Platt scaling) and select the lowest-cost
    threshold for each kind. `miss_cost` is the cost of a false negative relative to a false positive.
    """
    text = F.col("text")
    candidates_df = annotated_df.select(
        "text",
        "personal",
        F.explode(propose(text, contains_digit(text), LOOSE_GENERATORS)),
    )
    span_key = F.struct(
        *(F.col("col")[field].alias(field) for field in ("kind", "start", "end"))
    )
    sample = (
        candidates_df.select(
            F.xxhash64(text, span_key).alias("draw"),
            (F.xxhash64(text) % 3 == 0).alias("held_out"),
            F.coalesce(F.array_contains("personal", span_key), F.lit(False)).alias(
                "label"
            ),
            extract_features(F.col("col")).alias("features"),
            "col.kind",
        )
        .orderBy("draw")
        .take(sample_size)
    )
    if len({(row.held_out, row.label) for row in sample}) < 4:
        raise ValueError(
            "too few annotations: training and calibration each need true and false proposals"
        )
    _, held_out, labels, features, kinds = map(np.array, zip(*sample))
    trees = fit_boosted_trees(features[~held_out], labels[~held_out])

    labels, kinds = labels[held_out], kinds[held_out]
    inputs = np.stack(
        [sum(tree.margins(features[held_out]) for tree in trees), np.ones(len(labels))],
        axis=1,
    )
    smoothed_labels = np.where(
        labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    platt_params = minimize_adam(
        lambda weights: (sigmoid(inputs @ weights) - smoothed_labels) @ inputs,
        2,
        steps=300,
        rate=0.1,
    )
    probs = sigmoid(inputs @ platt_params)
    thresholds = {
        kind: _select_threshold(probs[kinds == kind], labels[kinds == kind], miss_cost)
        for kind in KINDS
    }
    return SpanModel(trees, *platt_params.tolist(), thresholds)


def _select_threshold(probs: np.ndarray, labels: np.ndarray, miss_cost: float) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum for perfectly calibrated scores."""

    def cost(threshold: float) -> tuple[float, float]:
        weighted_errors = (
            miss_cost * (probs[labels] < threshold).sum()
            + (probs[~labels] >= threshold).sum()
        )
        return weighted_errors, abs(threshold - 1 / (1 + miss_cost))

    return min((step / 100 for step in range(1, 100)), key=cost)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a `personal` column with the PII spans in the full `text`, sorted by kind (in `KINDS` order), then start.

    Each span has `kind`, `start`, `end`, `probability` and `base`. Base spans match the strict formats,
    have probability 1 and are always kept. A selected candidate is dropped if it is nested in another
    span; for identical ranges, the higher probability is kept, then the earlier kind. If no `model` is
    given, one is trained on the built-in sentences. Null or empty text has no spans. Other columns and
    duplicate rows are preserved; an existing `personal` column is replaced.
    """
    model = model or fit_span_model(generate_annotated_sentences(docs.sparkSession))
    text = F.col("text")
    has_digit_col, base_col, loose_col = (
        unique_column_name(docs, name) for name in ("has_digit", "base", "loose")
    )
    base_spans = F.transform(
        propose(text, F.col(has_digit_col), BASE_GENERATORS),
        lambda candidate: _build_span(candidate, F.lit(1.0), True),
    )
    scored_spans = F.transform(
        loose_col,
        lambda candidate: _build_span(
            candidate, let(extract_features(candidate), model.probability), False
        ),
    )
    selected_spans = F.filter(
        scored_spans, lambda span: span["probability"] >= model.threshold(span["kind"])
    )
    return (
        docs.withColumn(has_digit_col, contains_digit(text))
        .withColumns(
            {
                base_col: base_spans,
                loose_col: propose(text, F.col(has_digit_col), LOOSE_GENERATORS),
            }
        )
        .withColumn(loose_col, selected_spans)
        .withColumn(
            "personal",
            pushdown_barrier(_drop_nested_spans(F.concat(base_col, loose_col))),
        )
        .drop(has_digit_col, base_col, loose_col)
    )


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Run `find_personal_data` and replace each span in `text` with a marker like `[EMAIL]`. Null text stays null."""
    return find_personal_data(docs, model).withColumn(
        "text", redact(F.col("text"), F.col("personal"))
    )


def _build_span(candidate: Column, probability: Column, is_base: bool) -> Column:
    key_fields = (candidate[field].alias(field) for field in ("kind", "start", "end"))
    return F.struct(
        *key_fields, probability.alias("probability"), F.lit(is_base).alias("base")
    )


def _drop_nested_spans(spans: Column) -> Column:
    def kind_order(span: Column) -> Column:
        return F.array_position(F.lit(list(KINDS)), span["kind"])

    def drop_nested(ordered: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                ordered,
                lambda span, i: span["base"]
                | (i == 0)
                | (span["end"] > F.get(max_ends, i - 1)),
            )

        return let(running_maxima(ordered["end"]), filter_by_end)

    sorted_spans = _sort_spans(
        spans,
        lambda span: (
            span["start"],
            -span["end"],
            ~span["base"],
            -span["probability"],
            kind_order(span),
        ),
    )
    return _sort_spans(
        let(sorted_spans, drop_nested), lambda span: (kind_order(span), span["start"])
    )


def _sort_spans(spans: Column, key) -> Column:
    return F.sort_array(
        F.transform(
            spans, lambda span: F.struct(F.struct(*key(span)), span.alias("span"))
        )
    )["span"]


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of its base spans, and all reported spans."""
    scanned_df = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id",
        *span_report_columns(
            F.col("personal"), [generator.kind for generator in BASE_GENERATORS]
        ),
    )
