"""Test every transform and stage on empty tables, nulls, duplicate rows and conflicting column names."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_pipeline import COLUMNS, PIPELINE_STAGES
from quoteloom.llm.bpe import Tokenizer
from quoteloom.llm.contamination.leaks import (
    drop_contaminated,
    find_leaks,
    summarize_leaks,
)
from quoteloom.llm.credentials import redact_secrets
from quoteloom.llm.duplicates.components import drop_near_duplicates, near_duplicates
from quoteloom.llm.licences.scan import find_licences
from quoteloom.llm.neighbours.search import find_nearest_neighbours
from quoteloom.llm.personal.detection import redact_personal_data
from quoteloom.llm.quality.classifier import score_quality
from quoteloom.llm.sharding import assign_shards
from quoteloom.llm.webpages.extraction import extract_main_text
from tests.llm.corpus import make_documents, prose

# Names that the transforms use for intermediate and output columns.
CONFLICTING_COLUMNS = """id group count parent row root Score rank Shard slot position shift run tie first length block buckets
    kept quality_score profile votes draw leaks text_md5 item_id base loose has_digit personal secrets licence_matches
    token_ids decoded component_id n_shingles sketch query_id col coded""".split()

LEAKED_TEXT = prose(40, 1)
TEXTS = [
    None,
    "",
    " \n",
    LEAKED_TEXT,
    LEAKED_TEXT,
    LEAKED_TEXT,
    prose(200_000, 2),
    "\x00🙂",
    None,
]
IDS = [0, 1, 2, 3, 3, 4, 5, None, None]


def create_edge_case_docs(spark, num_rows: int) -> DataFrame:
    docs = make_documents(spark, TEXTS[:num_rows], IDS[:num_rows])
    derived_cols = {
        "html": F.concat(F.lit("<article>"), "text"),
        "vec_id": F.col("doc_id"),
        "embedding": F.array("n_chars"),
    }
    return docs.withColumns(
        derived_cols
        | {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def create_benchmark_items(docs: DataFrame) -> DataFrame:
    items_df = docs.sparkSession.createDataFrame(
        [(1, LEAKED_TEXT, None)], "item_id long, question string, answer string"
    )
    return items_df.withColumns(
        {name: F.lit("mine") for name in ("item", "pieces", "entries", "text")}
    )


def encode_and_decode(docs: DataFrame) -> DataFrame:
    tokenizer = Tokenizer(docs.sparkSession)
    return tokenizer.decode(tokenizer.encode(docs))


# Values are (transform, expected row count for the edge-case table, conflicting columns it overwrites).
PASSTHROUGH_TRANSFORMS = {
    "bpe": (encode_and_decode, 9, {"token_ids", "decoded"}),
    "bpe in one pass": (
        lambda docs: Tokenizer(docs.sparkSession).round_trip(docs),
        9,
        {"token_ids", "decoded"},
    ),
    "webpages": (extract_main_text, 9, set()),
    "duplicates": (drop_near_duplicates, 7, set()),
    "quality": (score_quality, 9, {"quality_score", "kept"}),
    "contamination": (
        lambda docs: drop_contaminated(docs, create_benchmark_items(docs)),
        6,
        set(),
    ),
    "personal": (redact_personal_data, 9, {"personal"}),
    "credentials": (redact_secrets, 9, {"secrets"}),
    "sharding": (lambda docs: assign_shards(docs, 3), 9, {"Shard", "slot"}),
    "licences": (find_licences, 9, {"licence_matches"}),
}
REPORT_TRANSFORMS = {
    "duplicates": (near_duplicates, 9),
    "contamination": (lambda docs: find_leaks(docs, create_benchmark_items(docs)), 3),
    "contamination summary": (
        lambda docs: summarize_leaks(docs, create_benchmark_items(docs)),
        9,
    ),
    "neighbours": (lambda df: find_nearest_neighbours(df, df), 12),
}


@pytest.mark.parametrize("name", PASSTHROUGH_TRANSFORMS)
def test_transforms_preserve_unrelated_columns(spark, name):
    transform, expected_count, overwritten_cols = PASSTHROUGH_TRANSFORMS[name]
    result = transform(create_edge_case_docs(spark, 9)).toArrow()
    empty_result = transform(create_edge_case_docs(spark, 0)).toArrow()
    assert (len(result), len(empty_result), empty_result.column_names) == (
        expected_count,
        0,
        result.column_names,
    )
    preserved_cols = {
        name
        for name in result.column_names
        if result[name].to_pylist() == ["mine"] * expected_count
    }
    assert preserved_cols == {*CONFLICTING_COLUMNS, "odd.name"} - overwritten_cols


@pytest.mark.parametrize("name", REPORT_TRANSFORMS)
def test_reports_ignore_unrelated_columns(spark, name):
    transform, expected_count = REPORT_TRANSFORMS[name]
    result_df = transform(create_edge_case_docs(spark, 9))
    empty_df = transform(create_edge_case_docs(spark, 0))
    assert (len(result_df.collect()), empty_df.collect(), empty_df.dtypes) == (
        expected_count,
        [],
        result_df.dtypes,
    )


@pytest.mark.parametrize(
    ("name", "count"), list(zip(dict(PIPELINE_STAGES), (5, 7, 9, 9, 9)))
)
def test_stages_handle_edge_cases_and_empty_input(spark, sample_dir, name, count):
    result_df, empty_df = (
        dict(PIPELINE_STAGES)[name](
            spark, create_edge_case_docs(spark, num_rows), sample_dir
        )
        for num_rows in (9, 0)
    )
    assert (len(result_df.collect()), empty_df.collect(), empty_df.dtypes) == (
        count,
        [],
        result_df.dtypes,
    )
    assert (
        name == "tokens"
        or result_df.dtypes == make_documents(spark, []).select(*COLUMNS).dtypes
    )
