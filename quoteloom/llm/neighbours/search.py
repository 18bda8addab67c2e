"""Maximum inner product search using Euclidean LSH tables.

An extra coordinate lifts all vectors onto a sphere, where the nearest neighbour has the largest inner
product (Neyshabur and Srebro, 2015). The index is sharded by id rather than by bucket, so even a bucket
with a third of all vectors causes no skew. Each task probes one shard for one block of queries,
merges the candidates from all tables, scores them exactly and emits the top k per query.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.llm.neighbours.hashing import BucketIndex, HashTables, tune_hash_tables
from quoteloom.llm.tables import read_corpus_table
from quoteloom.llm.workers import prepare_workers
from quoteloom.session import materialize

# Approximate limits on vector components per shard and queries per block.
SHARD_VALUES = 2**22
BLOCK_QUERIES = 8192
# Shards shrink to as few as this many vectors if that increases parallelism.
MIN_SHARD_ROWS = 16_384

_SAMPLE_ROWS = 256
_HIT_SCHEMA = "query_id long, vec_id long, score double"


class VectorIndex(NamedTuple):
    """All valid vectors with their `shard` and `buckets` columns, plus the parameters needed to query them."""

    rows: DataFrame
    tables: HashTables
    radius: float
    dimension: int
    shards: int


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    If fewer than `k` exist, all are returned. Both inputs need `vec_id` and `embedding`; other columns are
    ignored. The score is the exact inner product in double precision. Ties go to the smaller id, and a
    query never matches its own id. A row is dropped if its id is null or its vector is null, zero, or has
    a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. Shorter vectors are padded with zeros.
    """
    queries = materialize(_clean_vectors(queries))
    return search(build_index(vectors, queries, k, recall), queries, k)


def build_index(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_queries: int = 100,
) -> VectorIndex:
    """Index all valid vectors, tuning the tables on `sample_queries` queries to reach `recall` against brute force."""
    prepare_workers(vectors.sparkSession)
    valid_df = materialize(_clean_vectors(vectors))
    norm = F.aggregate("embedding", F.lit(0.0), F.hypot)
    count, dimension, radius = (
        valid_df.agg(F.count("*"), F.max(F.size("embedding")), F.max(norm))
        .fillna(1)
        .first()
    )
    rows = valid_df.withColumn("embedding", _resize_embedding(dimension))
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        math.ceil(count / MIN_SHARD_ROWS),
    )
    num_shards = max(
        1, parallelism, math.ceil(count * max(64, dimension) / SHARD_VALUES)
    )

    query_sample = _sample_rows(
        _clean_vectors(queries).withColumn("embedding", _resize_embedding(dimension)),
        sample_queries,
    )
    exact_hits = (
        find_exact_neighbours(rows, query_sample, k)
        .join(rows, "vec_id")
        .select("query_id", "embedding")
        .toArrow()
    )
    if len(exact_hits):
        query_ids = exact_hits["query_id"].to_numpy()
        neighbours = _lift_to_unit_sphere(_to_matrix(exact_hits), radius)
        ground_truth = [
            (_normalize_query(query), neighbours[query_ids == query_id])
            for query_id, query in zip(
                _vector_ids(query_sample), _to_matrix(query_sample)
            )
        ]
        tables = tune_hash_tables(
            ground_truth,
            _lift_to_unit_sphere(_to_matrix(_sample_rows(rows, _SAMPLE_ROWS)), radius),
            count // num_shards,
            recall,
        )
    else:
        tables = HashTables(np.zeros(dimension + 1), hashes=0, width=1.0, probes=1)

    @F.arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        points = _lift_to_unit_sphere(
            embeddings.flatten().to_numpy().reshape(-1, dimension).astype(float), radius
        )
        return pa.array(list(tables.buckets(points)), pa.list_(pa.int64()))

    indexed_df = rows.withColumns(
        {
            "shard": F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)),
            "buckets": compute_buckets("embedding"),
        }
    )
    return VectorIndex(materialize(indexed_df), tables, radius, dimension, num_shards)


def search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Probe the index for all valid queries. See `find_nearest_neighbours` for the output format."""
    queries = _clean_vectors(queries).withColumn(
        "embedding", _resize_embedding(index.dimension)
    )
    num_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    replicated_queries = queries.select(
        _explode_range(index.shards).alias("shard"), "*"
    )
    replicated_queries = replicated_queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    replicated_vectors = index.rows.withColumn("block", _explode_range(num_blocks))
    probe = partial(_probe_shard, index.tables, k)
    cogrouped = replicated_queries.groupBy("shard", "block").cogroup(
        replicated_vectors.groupBy("shard", "block")
    )
    return _rank_hits(
        cogrouped.applyInArrow(lambda block, shard: probe(block, shard), _HIT_SCHEMA), k
    )


def find_exact_neighbours(rows: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact top `k` by brute force, as ground truth for measuring recall.

    `queries` must be bounded in size, and `rows` must be cleaned and have the same dimension.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full_mask = np.ones(len(batch), bool)
            yield from _select_top_k(
                queries, batch, (full_mask for _ in range(len(queries))), k
            ).to_batches()

    return _rank_hits(rows.mapInArrow(scan_batches, _HIT_SCHEMA), k)


def _probe_shard(
    tables: HashTables, k: int, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    if not len(shard) or not len(queries):
        return _hits_to_arrow([])
    bucket_index = BucketIndex(_to_matrix(shard, "buckets", np.int64))
    is_first_shard = shard["shard"][0].as_py() == 0

    def get_candidate_mask(query: np.ndarray) -> np.ndarray:
        mask = bucket_index.candidates(tables.probe_order(_normalize_query(query)))
        # Fall back to a full scan of the first shard if it has too few candidates, so every query gets k results.
        return mask | (is_first_shard and mask.sum() <= k)

    return _select_top_k(
        queries, shard, map(get_candidate_mask, _to_matrix(queries)), k
    )


def _select_top_k(
    queries: pa.Table, rows: pa.Table, masks: Iterator[np.ndarray], k: int
) -> pa.Table:
    """Return each query's `k` highest-scoring rows among those selected by its mask."""
    ids = _vector_ids(rows)
    points = _to_matrix(rows)
    hits = []
    for query_id, query, mask in zip(
        _vector_ids(queries).tolist(), _to_matrix(queries), masks
    ):
        candidates = np.flatnonzero(mask & (ids != query_id))
        # Unlike a matrix product, einsum rounds the same way at every row position, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", points.take(candidates, axis=0), query)
        top_k = (
            np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            if len(scores) > k
            else np.arange(len(scores))
        )
        top_k = top_k[np.lexsort((ids[candidates[top_k]], -scores[top_k]))[:k]]
        hits += [
            (query_id, *hit)
            for hit in zip(ids[candidates[top_k]].tolist(), scores[top_k].tolist())
        ]
    return _hits_to_arrow(hits)


def _hits_to_arrow(hits: list[tuple]) -> pa.Table:
    hit_type = pa.struct(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(hits, hit_type))


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _resize_embedding(dimension: int) -> Column:
    return F.slice(
        F.concat("embedding", F.array_repeat(F.lit(0).cast("float"), dimension)),
        1,
        dimension,
    )


def _sample_rows(rows: DataFrame, count: int) -> pa.Table:
    return rows.orderBy(F.hash("vec_id"), "vec_id").limit(count).toArrow()


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _vector_ids(rows: pa.Table) -> np.ndarray:
    return np.asarray(rows["vec_id"])


def _to_matrix(
    rows: pa.Table, column: str = "embedding", kind: type = float
) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows[column]), kind).reshape(
        len(rows), -1 if len(rows) else 0
    )


def _lift_to_unit_sphere(points: np.ndarray, radius: float) -> np.ndarray:
    scaled = points / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def _normalize_query(query: np.ndarray) -> np.ndarray:
    return np.append(query / (np.linalg.norm(query) or 1), 0)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
