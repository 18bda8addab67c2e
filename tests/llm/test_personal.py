"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteloom.llm.personal.boosting import fit_boosted_trees, predict_margin
from quoteloom.llm.personal.detection import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
    scan_personal_data,
)
from quoteloom.llm.personal.examples import (
    ANNOTATED_SCHEMA,
    generate_annotated_sentences,
)
from quoteloom.llm.tables import read_corpus_table
from tests.llm.corpus import column, make_documents


def is_card(value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_annotated_sentences(spark))


def test_base_spans_match_reference_regexes_without_udfs_or_shuffle(
    spark, sample_dir, tmp_path
):
    rng = random.Random(1)
    fragments = [
        *"a_@.. +-(\n🙂٣",
        "b.c",
        "1.2",
        "255",
        "256",
        "000000000001",
        "+49 30",
        "4111 1111 1111 1111",
        "x@y.z",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1000)] + [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    texts += column(read_corpus_table(spark, sample_dir, "documents"), "text")
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = scan_personal_data(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Exchange", report._jdf.queryExecution().executedPlan().toString()
    )
    for row, text in zip(sorted(report.collect()), texts, strict=True):
        spans_by_type = [
            [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        ]
        spans = sum(spans_by_type, [])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == list(
            map(len, spans_by_type)
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
        assert not row.spans or re.search("[0-9@]", text)


def test_margin_expression_matches_fitted_trees(spark):
    features = np.random.default_rng(1).integers(0, 6, (400, 4))
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 1)
    trees = fit_boosted_trees(features, labels, count=10)
    df = spark.createDataFrame(
        list(enumerate(features.tolist())), "doc_id long, features array<int>"
    )
    margins = column(
        df.withColumn("margin", predict_margin(F.col("features"), trees)), "margin"
    )
    assert margins == pytest.approx(sum(tree.margins(features) for tree in trees))
    assert [margin > 0 for margin in margins] == labels.tolist()


def test_precision_and_recall_on_held_out_sentences(spark, model):
    held_out = generate_annotated_sentences(spark, 1500, seed=7).withColumnRenamed(
        "personal", "truth"
    )
    rows = find_personal_data(held_out, model).collect()
    expected = {(index, *span) for index, row in enumerate(rows) for span in row.truth}
    predicted = {
        (index, *span[:3]) for index, row in enumerate(rows) for span in row.personal
    }
    assert len(expected & predicted) >= 0.97 * max(len(expected), len(predicted))


def test_redacts_ambiguous_formats_based_on_context(spark, model):
    cases = {
        "Ring her on (415) 555-0132 tonight": "Ring her on [PHONE] tonight",
        "Her phone is 4155550132.": "Her phone is [PHONE].",
        "🙂 jo [at] example [dot] org, 078-05-1120": "🙂 [EMAIL], [SSN]",
        "seen at 2001:db8::8a2e:370:7334 at 12:30:45": "seen at [IP] at 12:30:45",
        "via 192.0.2.86 4111111111111111 ok": "via [IP] [CARD] ok",
    }
    non_pii_texts = [
        "Your order 4155550132 is late",
        "From 1914-1918, ISBN 9780306406158",
        "It took 123456789 ms",
        None,
    ]
    redacted = redact_personal_data(
        make_documents(spark, [*cases, *non_pii_texts]), model
    )
    assert column(redacted, "text") == [*cases.values(), *non_pii_texts]


def test_handles_very_long_words_numbers_and_lists(spark, model):
    texts = [
        "a" * 300_000 + " @ dot",
        "1" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
        "é a@b.cc " * 20_000,
    ]
    detections = find_personal_data(make_documents(spark, texts), model)
    assert column(detections.withColumn("count", F.size("personal")), "count") == [
        0,
        0,
        0,
        1,
        20_000,
    ]


def test_training_without_annotations_raises(spark):
    with pytest.raises(ValueError, match="too few annotations"):
        fit_span_model(
            spark.createDataFrame(
                [(None, None), ("call 415-555-0132", None)], ANNOTATED_SCHEMA
            )
        )
