"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quoteloom.llm.duplicates import spanning
from quoteloom.llm.duplicates.candidates import build_candidate_groups
from quoteloom.llm.duplicates.components import (
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicates,
)
from quoteloom.llm.duplicates.minhash import MinHash
from quoteloom.llm.tables import read_corpus_table
from tests.llm.corpus import column, make_documents, generate_words


def brute_force_clusters(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(1, len(words) - shingle_size + 1))
            }
            - {()}
        )
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingle_sets[a]
            and 0.8 <= len(shingle_sets[b]) / len(shingle_sets[a]) <= 1.25
        ):
            intersection_size = len(shingle_sets[a] & shingle_sets[b])
            if 100 * intersection_size >= 80 * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
            ):
                min_label, max_label = sorted((labels[a], labels[b]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(
    base_words: list[str], num_edits: int, rng: random.Random
) -> str:
    edited_words = list(base_words)
    for i in rng.sample(range(len(base_words)), num_edits):
        edited_words[i] = rng.choice(["x", "y"])
    return " ".join(edited_words)


def test_minhash_estimates_are_unbiased_with_expected_variance():
    minhash = MinHash(shingle_words=1)
    for overlap, similarity in [(0, 0.0), (60, 0.5), (80, 0.8)]:
        estimates = []
        for trial in range(300):
            pair = (
                " ".join(f"{trial}-{n}" for n in range(start, start + 90))
                for start in (0, 90 - overlap)
            )
            signatures = minhash.unpack([minhash.sketch(text)[3] for text in pair])
            estimates.append(minhash.estimate(signatures[0], signatures[1:])[0])
        collision_prob = similarity + (1 - similarity) / 4
        assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
        assert np.std(estimates) == pytest.approx(
            np.sqrt(collision_prob * (1 - collision_prob) / 192) / 0.75, rel=0.15
        )
    assert len(minhash.sketch("a")[3]) == 192 * 2 // 8


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    texts = column(read_corpus_table(spark, sample_dir, "documents"), "text")
    assert sorted(
        map(tuple, group_near_duplicates(spark, sample_dir).collect())
    ) == brute_force_clusters(texts, 4)


def test_handles_multi_block_clusters_transitive_matches_and_threshold_boundary(
    strained, monkeypatch
):
    monkeypatch.setattr(spanning, "BLOCK_ROWS", 16)
    monkeypatch.setattr(spanning, "ANCHORS", 2)
    rng = random.Random(1)
    base_words = generate_words(120, 1)
    numbers = [str(number) for number in range(400)]
    texts = [apply_random_edits(base_words, rng.randint(0, 5), rng) for _ in range(150)]
    texts += [" ".join(numbers[start : start + 100]) for start in range(0, 120, 8)]
    texts += [" ".join(numbers[300:end]) for end in (314, 312)] + [
        " ".join(numbers[350:end]) for end in (363, 361)
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "A\tb",
        "a B",
        "a b a",
        "É",
        "é",
        "a\xa0b",
        *[texts[0]] * 40,
    ]
    rng.shuffle(texts)
    assert sorted(
        map(tuple, near_duplicates(make_documents(strained, texts)).collect())
    ) == brute_force_clusters(texts, 5)


def test_shared_boilerplate_does_not_inflate_candidate_groups(spark, monkeypatch):
    monkeypatch.setattr(spanning, "BLOCK_ROWS", 2)
    minhash = MinHash()
    boilerplate = generate_words(150, 0)
    texts = [
        " ".join([*boilerplate, f"own-{seed}", *generate_words(60, seed)])
        for seed in range(1, 300)
    ]
    texts.append(f"{texts[0]} twin")
    rows = [(i, text, minhash.sketch(text)[2].tolist()) for i, text in enumerate(texts)]
    sketches_df = spark.createDataFrame(rows, "id long, text string, bands array<long>")
    groups = [
        sorted(ids)
        for ids in build_candidate_groups(sketches_df, sketches_df, minhash)
        .toPandas()
        .groupby("group")
        .id.agg(list)
    ]
    assert max(Counter(band for *_, bands in rows for band in bands).values()) > 100
    assert [0, 299] in groups and max(map(len, groups)) == 2 and len(groups) < 10


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_doc_words = generate_words(60_000, 1)
    short_text = " ".join(generate_words(50, 2))
    rows = [
        (5, " ".join(long_doc_words)),
        (3, " ".join(long_doc_words[:-500])),
        (7, short_text),
        (7, short_text),
        (8, short_text),
        (None, short_text),
    ]
    rows += [
        (9, None),
        (10, None),
        (11, "one text"),
        (11, "another text"),
        (12, " ".join(long_doc_words[:30_000])),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )
    )
    assert deduplicated_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert column(deduplicated_df, "doc_id") == [3, 7, 9, 10, 11, 12, None]
