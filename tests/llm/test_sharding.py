"""Tests for jump consistent hashing against the published algorithm, and for manifest slot assignment."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quoteloom.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    shard_documents,
    compute_shard_id,
    write_shards,
)
from quoteloom.llm.tables import read_corpus_table
from tests.llm.corpus import make_documents
from tests.sessions import create_session


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = [*range(-50, 50), 2**63 - 1, -(2**63)]
    assert jump_hash(np.array(keys), shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys
    ]


def test_resharding_is_balanced_and_moves_keys_only_to_new_shard():
    keys = np.arange(170_000)
    before = jump_hash(keys, 16)
    after = jump_hash(keys, 17)
    assert set(after[before != after]) == {16}
    assert np.bincount(after) == pytest.approx(10_000, rel=0.04)


def test_sample_corpus_manifest_matches_reference(spark, sample_dir):
    expected, shard_sizes = [], Counter()
    for doc in sorted(read_corpus_table(spark, sample_dir, "documents").collect()):
        content = doc.text.encode()
        shard = reference_jump_hash(doc.doc_id, 16)
        assignment = (shard, shard_sizes[shard], reference_jump_hash(doc.doc_id, 17))
        expected.append(
            (doc.doc_id, len(content) + 1, zlib.crc32(content), "key", *assignment)
        )
        shard_sizes[shard] += 1
    assert sorted(map(tuple, shard_documents(spark, sample_dir).collect())) == expected


def test_slots_are_contiguous_when_null_and_hot_keys_span_partitions(spark):
    session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    ids = [7] * 200 + [None] * 50 + list(range(100))
    slots_by_shard = defaultdict(list)
    shards_by_doc_id = defaultdict(set)
    for row in assign_shards(
        make_documents(session, ["same"] * len(ids), ids), 3
    ).collect():
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc_id[row.doc_id].add(row.shard)
    assert sum(map(len, slots_by_shard.values())) == len(ids)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        shards == {reference_jump_hash(doc_id or 0, 3)}
        for doc_id, shards in shards_by_doc_id.items()
    )


def test_writes_shards_and_finds_moved_rows_with_string_keys(spark, target):
    docs = make_documents(spark, [f"text {number}" for number in range(200)])
    write_shards(docs, target, 5, key="text")
    shard_by_text = {
        row.text: row.shard for row in spark.read.parquet(target).collect()
    }
    assert shard_by_text == dict(
        docs.select("text", compute_shard_id(docs, 5, "text")).collect()
    )
    moved_texts = {row.text for row in find_moved_rows(docs, 4, 5, "text").collect()}
    assert (
        moved_texts
        == {text for text, shard in shard_by_text.items() if shard == 4}
        != set()
    )
