"""Find connected components within each group without enumerating all pairs or loading the group into one task.

A task processes a tile of one or two blocks from a group and emits one link per member. Pairs that are
already connected are skipped, so a cluster of near duplicates costs about one verification per member.

Groups larger than one block take two passes. The first replicates the same few anchors to every block.
Members connected to the same anchor are connected across blocks and need no further comparison. The
second pass compares the remaining block pairs so that no link is missed. Only this pass can scale
superlinearly with group size, depending on how many members are similar but not connected to an anchor.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.duplicates.minhash import ShingleSets, MinHash
from quoteloom.operators.joins import lookup_join
from quoteloom.session import materialize

BLOCK_BYTES = 4 * 2**20
BLOCK_ROWS = 1024
ANCHORS = 8

_LINK_TYPES = {
    "tile": pa.int64(),
    "id": pa.int64(),
    "root": pa.int64(),
    "anchored": pa.bool_(),
}
_LINKS_PER_BATCH = 10_000


def find_spanning_links(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return links (`id_a`, `id_b`) that form the same connected components as all pairwise links within groups.

    `members` must have `group`, `id` and `signature`. If it also has `text`, links are verified on the
    full shingle sets. Otherwise, any pair whose estimated similarity meets the cutoff is linked.
    """
    members = materialize(members).withColumns(
        {"root": F.col("id"), "anchor": F.lit(False)}
    )
    large_groups_df = materialize(
        _count_blocks(members, ["group"]).where(F.col("blocks") > 1)
    )
    if large_groups_df.isEmpty():
        return _components_to_links(
            _connect_tiles(members.withColumn("tile", F.col("group")), minhash)
        )

    blocked_df = _assign_blocks(members, large_groups_df, ["group"]).withColumn(
        "tile", F.xxhash64("group", "block")
    )
    multi_block_df = blocked_df.where(F.col("blocks") > 1)
    first_pass_df = materialize(
        _connect_tiles(blocked_df.unionByName(_sample_anchors(multi_block_df)), minhash)
    )
    labelled_df = (
        multi_block_df.drop("root", "block", "blocks")
        .join(first_pass_df, ["tile", "id"])
        .drop("tile")
    )
    unresolved_df = _build_unresolved_tiles(
        materialize(
            labelled_df.withColumn("side", F.when(F.col("anchored"), F.col("root")))
        )
    )
    return _components_to_links(
        first_pass_df.unionByName(_connect_tiles(unresolved_df, minhash))
    )


def _count_blocks(members: DataFrame, keys: list[str]) -> DataFrame:
    total_bytes = F.sum(F.length("text" if "text" in members.columns else "signature"))
    num_blocks = F.ceil(
        F.greatest(total_bytes / BLOCK_BYTES, F.count("*") / BLOCK_ROWS)
    )
    return members.groupBy(*keys).agg(num_blocks.alias("blocks"))


def _assign_blocks(
    members: DataFrame, block_counts_df: DataFrame, keys: list[str]
) -> DataFrame:
    joined_df = lookup_join(members, block_counts_df, keys).fillna({"blocks": 1})
    return joined_df.withColumn(
        "block", F.pmod(F.xxhash64("id", "signature"), F.col("blocks"))
    )


def _sample_anchors(members: DataFrame) -> DataFrame:
    """Sample up to `ANCHORS` members per group by hash and replicate them to every block in the group."""
    id_hash = F.xxhash64("group", "id")
    anchors_df = members.groupBy("group", F.pmod(id_hash, F.lit(ANCHORS))).agg(
        F.min_by(F.struct("*"), id_hash).alias("member")
    )
    replicated_df = anchors_df.select("member.*").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return replicated_df.withColumns(
        {"tile": F.xxhash64("group", "block"), "anchor": F.lit(True)}
    )


def _build_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Reassign members to blocks by anchor (`side`) and build a tile for each block pair with no common anchor."""
    members = members.withColumn("party", F.xxhash64("group", "side"))
    block_counts_df = materialize(_count_blocks(members, ["group", "side", "party"]))
    blocks_df = block_counts_df.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    left_df = blocks_df.select(
        "group",
        F.col("side").alias("left_side"),
        F.xxhash64("party", "block").alias("left"),
    )
    right_df = left_df.toDF("group", "right_side", "right")
    no_common_anchor = F.coalesce(
        F.col("left_side") != F.col("right_side"), F.lit(True)
    )
    pairs_df = left_df.join(right_df, "group").where(
        no_common_anchor & (F.col("left") <= F.col("right"))
    )
    tile_blocks_df = pairs_df.select(
        F.xxhash64("left", "right").alias("tile"),
        F.explode(F.array_distinct(F.array("left", "right"))).alias("seat"),
    )
    blocked_df = _assign_blocks(
        members, block_counts_df.select("party", "blocks"), ["party"]
    )
    return blocked_df.withColumn("seat", F.xxhash64("party", "block")).join(
        tile_blocks_df, "seat"
    )


def _components_to_links(components_df: DataFrame) -> DataFrame:
    return components_df.where(F.col("id") != F.col("root")).select(
        F.col("id").alias("id_a"), F.col("root").alias("id_b")
    )


def _connect_tiles(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the component `root` of each `id` within each `tile`, preferring an anchor as the root."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for _, tile_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("tile")
        ):
            links += _connect_tile(list(tile_rows), minhash)
            if len(links) >= _LINKS_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(links, pa.struct(_LINK_TYPES))
                )
                links = []
        yield pa.RecordBatch.from_struct_array(pa.array(links, pa.struct(_LINK_TYPES)))

    input_cols = [
        name
        for name in ("tile", "id", "root", "anchor", "signature", "text")
        if name in members.columns
    ]
    tiles_df = (
        members.select(*input_cols).repartition("tile").sortWithinPartitions("tile")
    )
    return tiles_df.mapInArrow(
        process_batches, "tile long, id long, root long, anchored boolean"
    )


def _connect_tile(members: list[dict], minhash: MinHash) -> set[tuple]:
    members.sort(key=lambda member: (not member["anchor"], member["root"]))
    label_by_root: dict[int, int] = {}
    labels = np.array(
        [
            label_by_root.setdefault(member["root"], idx)
            for idx, member in enumerate(members)
        ]
    )
    signatures = minhash.unpack([member["signature"] for member in members])
    texts = [
        member["text"].decode(errors="replace")
        for member in members
        if "text" in member
    ]
    shingle_sets = ShingleSets(minhash, texts) if texts else None

    for idx in range(1, len(members)):
        estimates = minhash.estimate(signatures[idx], signatures[:idx])
        candidates = np.flatnonzero(estimates >= minhash.least_estimate)
        pending = candidates[np.argsort(-estimates[candidates])]
        batch_size = 1
        while len(pending := pending[labels[pending] != labels[idx]]):
            matches = (
                shingle_sets.linked(idx, pending[:batch_size])
                if shingle_sets
                else pending
            )
            if len(matches):
                merge_mask = np.zeros(len(members), bool)
                merge_mask[labels[matches]] = merge_mask[labels[idx]] = True
                labels[merge_mask[labels]] = merge_mask.argmax()
            pending = pending[batch_size:]
            batch_size = 16 * batch_size

    return {
        (member["tile"], member["id"], members[label]["root"], members[label]["anchor"])
        for member, label in zip(members, labels.tolist())
    }
