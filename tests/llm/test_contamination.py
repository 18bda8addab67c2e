"""Test block-max WAND against exhaustive scoring, and detection of leaks injected into synthetic documents."""

import math
import random
from collections import Counter

import pytest

from quoteloom.llm.contamination.items import (
    split_questions_and_answers,
    iter_weighted_shards,
)
from quoteloom.llm.contamination.leaks import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    summarize_leaks,
)
from quoteloom.llm.contamination.wand import ImpactIndex
from quoteloom.llm.tables import read_corpus_table
from tests.llm.corpus import column, make_documents, prose, generate_words

BENCHMARK_ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.25, 1, 2, 3])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = random.Random(1)
    terms = [bytes([byte]) for byte in range(60)]
    entries = [
        {term: rng.randint(1, 8) / 8 for term in rng.sample(terms, rng.randint(0, 12))}
        for _ in range(203)
    ]
    index = ImpactIndex(entries)
    for query_size in range(40):
        query = [*rng.choices(terms, k=query_size), b"unknown"]
        scores = enumerate(
            sum(impact for term, impact in entry.items() if term in query)
            for entry in entries
        )
        assert list(index.search(query, threshold)) == [
            hit for hit in scores if hit[1] >= threshold
        ]


def test_impacts_are_normalized_bm25_scores_across_shards(spark):
    texts = ["a b b c", "a d", "a b e f g h"]
    items_df = spark.createDataFrame(
        [(item_id, text, None) for item_id, text in enumerate(texts)],
        BENCHMARK_ITEM_SCHEMA,
    )
    actual = {
        item.item_id: item.entries
        for shard in iter_weighted_shards(items_df, shard_words=5)
        for item in shard
    }
    for item_id, text in enumerate(texts):
        bm25 = {}
        for term, term_freq in Counter(text.split()).items():
            doc_freq = sum(term in doc for doc in texts)
            idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            bm25[term] = (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(text.split()) / 4))
            )
        assert actual[item_id] == [
            pytest.approx(
                {term: score / sum(bm25.values()) for term, score in bm25.items()}
            )
        ]


def test_splits_items_into_question_and_answer(spark):
    texts = [
        "Why? And how? Like so.",
        "Name it. Answer: this",
        "one two three",
        "Is it so?",
        "",
        None,
    ]
    items_df = split_questions_and_answers(
        spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    )
    assert [row[1:] for row in sorted(items_df.collect())] == [
        ("Why? And how?", "Like so."),
        ("Name it.", "Answer: this"),
        ("one two", "three"),
        ("Is it", "so?"),
        ("", ""),
        (None, None),
    ]


def test_detects_injected_leaks_without_false_positives(spark):
    items = [(seed, prose(30, seed), prose(20, 100 + seed)) for seed in range(20)]
    long_question = prose(500, 50)
    edge_case_items = [
        items[0],
        (20, long_question, None),
        (21, None, None),
        (22, "Yes", ""),
        (23, "Which is the largest moon?", "Ganymede"),
    ]
    question = items[3][1].split()
    answer = items[3][2].split()
    texts = [
        f"{prose(50_000, 1000)} {items[0][1]} {items[0][2]}",
        f"{prose(55, 1001)} {items[1][1].upper().replace(' ', ' — ')} {prose(200, 1002)}",
        " ".join(
            "edit" if i % 10 == 9 else word
            for i, word in enumerate(f"{items[2][1]} {items[2][2]}".split())
        ),
        " ".join(sorted(question + answer)),
        " ".join(
            [*generate_words(100, 1003), *question[:7], *generate_words(100, 1004)]
        ),
        " ".join(long_question.split()[100:200]),
        "Yes, which is the largest moon: Ganymede!",
        None,
    ]
    leaks = find_leaks(
        make_documents(spark, texts),
        spark.createDataFrame(items + edge_case_items, BENCHMARK_ITEM_SCHEMA),
        shard_words=800,
    ).collect()
    actual = sorted(
        (leak.doc_id, leak.item_id, leak.question_overlap, leak.answer_overlap)
        for leak in leaks
    )
    assert actual == [
        (0, 0, 1, 1),
        (1, 1, 1, 0),
        (2, 2, 0.9, 0.9),
        (5, 20, 0.2, 0),
        (6, 23, 1, 1),
    ]


def test_drops_contaminated_rows_by_text_regardless_of_id(spark):
    question = prose(40, 1)
    docs = make_documents(
        spark, [question, question, "clean", None], [None, 1, 1, None]
    )
    assert column(
        drop_contaminated(
            docs, spark.createDataFrame([(None, question, None)], BENCHMARK_ITEM_SCHEMA)
        ),
        "text",
    ) == ["clean", None]
    assert (
        drop_contaminated(
            docs, spark.createDataFrame([], BENCHMARK_ITEM_SCHEMA)
        ).count()
        == 4
    )


def test_detects_short_question_only_and_answer_only_leaks(spark):
    items = [
        (0, prose(12, 1), prose(50, 2)),
        (1, prose(300, 3), prose(11, 4)),
        (2, prose(50, 5), prose(6, 6)),
    ]
    texts = [
        f"{prose(90, 7)} {fragment} {prose(90, 8)}"
        for fragment in (items[0][1], items[1][2], items[2][2])
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts),
        spark.createDataFrame(items, BENCHMARK_ITEM_SCHEMA),
    )
    assert sorted(map(tuple, leaks_df.drop("text_md5").collect())) == [
        (0, 0, 1, 1, 0),
        (1, 1, 1, 0, 1),
    ]


def test_summary_flags_rows_by_text_with_null_and_duplicate_ids(spark):
    text_a, text_b = prose(40, 1), prose(40, 2)
    docs = make_documents(
        spark,
        [text_a, text_a, text_a, "clean", f"{text_b} {text_a}", None],
        [None, 1, 1, 1, 2, 3],
    )
    summary_df = summarize_leaks(
        docs,
        spark.createDataFrame(
            [(7, text_a, None), (8, text_b, None)], BENCHMARK_ITEM_SCHEMA
        ),
    )
    assert Counter(row[:4] for row in summary_df.collect()) == {
        (None, True, 1, 7): 1,
        (1, True, 1, 7): 2,
        (1, False, 0, None): 1,
        (2, True, 2, 7): 1,
        (3, False, 0, None): 1,
    }


def test_flags_verbatim_leaks_in_sample_corpus(spark, sample_dir):
    items = column(read_corpus_table(spark, sample_dir, "benchmark"), "text", "item_id")
    texts = column(read_corpus_table(spark, sample_dir, "documents"), "text")
    expected_flags = [any(item in text for item in items) for text in texts]
    assert (
        column(flag_contaminated(spark, sample_dir), "contaminated") == expected_flags
    )
    assert any(expected_flags)
