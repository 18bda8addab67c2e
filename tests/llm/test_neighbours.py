"""Test multi-probe LSH against brute-force nearest neighbour search."""

from collections import defaultdict

import numpy as np
import pytest

from quoteloom.llm.neighbours import search
from quoteloom.llm.neighbours.hashing import (
    TABLES,
    BucketIndex,
    HashTables,
    tune_hash_tables,
)
from quoteloom.llm.neighbours.search import find_nearest_neighbours, search_embeddings
from quoteloom.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import column


def compute_recall(
    neighbours_df, points: np.ndarray, query_ids: range, k: int
) -> float:
    hits_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        assert row.score == pytest.approx(
            points[row.query_id] @ points[row.vec_id], rel=1e-12, abs=1e-14
        )
        assert row.rank == len(hits_by_query[row.query_id]) + 1
        hits_by_query[row.query_id].append((-row.score, row.vec_id))
    assert list(hits_by_query) == list(query_ids)
    assert all(
        len(hits) == k and hits == sorted(hits) for hits in hits_by_query.values()
    )
    true_positives = 0
    for query_id, hits in hits_by_query.items():
        ranked_ids = np.argsort(-(points * points[query_id]).sum(axis=1), kind="stable")
        true_positives += len(
            {vec_id for _, vec_id in hits} & set(ranked_ids[ranked_ids != query_id][:k])
        )
    return true_positives / (k * len(hits_by_query))


def test_probes_start_at_query_buckets_and_decrease_in_hit_rate():
    rng = np.random.default_rng(1)
    tables = HashTables(np.zeros(16), hashes=8, width=3.0)
    query = rng.normal(size=16)
    probes = tables.probe_order(query)
    assert set(probes[:TABLES]) == set(tables.buckets(query[None])[0])
    assert len(set(probes)) == len(probes)
    neighbour_buckets = tables.buckets(query + rng.normal(scale=0.25, size=(3000, 16)))
    hit_counts = [
        np.isin(neighbour_buckets, chunk).sum() for chunk in np.array_split(probes, 8)
    ]
    assert hit_counts == sorted(hit_counts, reverse=True)


def test_high_recall_with_few_candidates_on_clustered_points():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 32)).repeat(50, axis=0) + rng.normal(
        scale=0.15, size=(10_000, 32)
    )
    tables = tune_hash_tables(
        [(points[i], points[i + 1 : i + 50]) for i in range(0, 2500, 50)],
        points[::40],
        10_000,
        0.96,
    )
    bucket_index = BucketIndex(tables.buckets(points))
    candidate_masks = {
        i: bucket_index.candidates(tables.probe_order(points[i]))
        for i in range(5000, 10_000, 50)
    }
    assert np.mean([mask[i : i + 50] for i, mask in candidate_masks.items()]) > 0.93
    assert np.mean(list(candidate_masks.values())) < 0.03


def test_recall_on_sample_embeddings(spark, sample_dir):
    points = np.array(
        column(
            read_corpus_table(spark, sample_dir, "embeddings"), "embedding", "vec_id"
        )
    )
    assert (
        compute_recall(
            search_embeddings(spark, sample_dir), points, range(0, len(points), 20), 20
        )
        >= 0.93
    )


def test_recall_with_varying_norms_and_skew_across_shards_and_blocks(
    strained, monkeypatch
):
    monkeypatch.setattr(search, "SHARD_VALUES", 64 * 400)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 100)
    rng = np.random.default_rng(2)
    points = (
        (rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.4, (1500, 1)))
        .astype(np.float32)
        .astype(float)
    )
    points[::3] = points[0]
    vectors_df = strained.createDataFrame(
        list(enumerate(points.tolist())), SCHEMAS["embeddings"]
    )
    assert (
        compute_recall(
            find_nearest_neighbours(vectors_df, vectors_df.where("vec_id % 5 = 0"), 10),
            points,
            range(0, 1500, 5),
            10,
        )
        >= 0.9
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
        (2, [1.0]),
        (1, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = spark.createDataFrame(
        rows + list(enumerate(invalid_vectors, 10)), SCHEMAS["embeddings"]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 or vec_id >= 10")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
