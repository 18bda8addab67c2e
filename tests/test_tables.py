"""Tests for Parquet tables: atomic commits, idempotency, crash recovery, external readers and retention."""

from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteloom.folders import Folder
from quoteloom.operators.keyed import latest_by_key
from quoteloom.schemas import BIGINT, DATE, LATEST_QUOTE, QUOTE_ORDER, struct_schema
from quoteloom.sinks import tables
from quoteloom.sinks.state import PRESENT, SnapshotTable, UpsertTable
from quoteloom.sinks.tables import AppendTable, PublishedTable, list_commits, save_table
from tests.builders import at, frame, history, prices, quote, state
from tests.comparison import assert_same_rows

ID_DAY_SCHEMA = struct_schema(id=BIGINT, day=DATE)
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def create_ids_df(spark, *ids: int, day: date = MONDAY):
    return frame(spark, ID_DAY_SCHEMA, [{"id": row_id, "day": day} for row_id in ids])


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(
    ("kind", "partition_by"),
    [(AppendTable, "day"), (SnapshotTable, None), (PublishedTable, "day")],
)
def test_writes_are_atomic_and_idempotent(spark, target, kind, partition_by):
    table = kind(spark, target, ID_DAY_SCHEMA, partition_by)
    assert collect_sorted_ids(table.read()) == []
    table.write(create_ids_df(spark, 1), 0)
    failing_df = spark.range(8, numPartitions=8).select(
        F.expr("if(id < 7, id, raise_error('disk full')) AS id")
    )
    with pytest.raises(Exception, match="disk full"):
        table.write(failing_df, 1)
    table.write(create_ids_df(spark, 2), 0)
    assert (
        collect_sorted_ids(kind(spark, target, ID_DAY_SCHEMA, partition_by).read())
        == collect_sorted_ids(spark.read.parquet(target))
        == [1]
    )
    assert not list(Path(target).rglob("draft-*"))


def test_append_table_is_readable_as_plain_parquet(spark, target):
    table = AppendTable(spark, target, ID_DAY_SCHEMA, "day")
    table.append(create_ids_df(spark, 1, 1))
    table.append(create_ids_df(spark))
    table.append(create_ids_df(spark, 2, day=TUESDAY))
    create_ids_df(spark, 99).write.parquet(
        f"{target}/_draft-of-a-killed-job", partitionBy="day"
    )
    assert (
        collect_sorted_ids(spark.read.parquet(target))
        == collect_sorted_ids(table.read())
        == [1, 1, 2]
    )
    assert collect_sorted_ids(table.read_commit(2)) == [2]


def test_snapshot_can_be_overwritten_from_itself_without_affecting_readers(
    spark, target
):
    table = SnapshotTable(spark, target, ID_DAY_SCHEMA)
    table.replace(create_ids_df(spark, 1))
    original_df = table.read()
    table.replace(original_df.withColumn("id", F.col("id") + 1))
    assert (
        collect_sorted_ids(original_df),
        collect_sorted_ids(table.read()),
        collect_sorted_ids(table.read(before=1)),
    ) == ([1], [2], [1])
    table.replace(create_ids_df(spark))
    assert collect_sorted_ids(table.read()) == []


def test_partitions_can_be_overwritten_and_cleared_independently(spark, target):
    table = PublishedTable(spark, target, ID_DAY_SCHEMA, "day")
    table.write(create_ids_df(spark, 1).union(create_ids_df(spark, 2, day=TUESDAY)), 0)
    table.write(create_ids_df(spark, 3, day=TUESDAY), 1)
    assert (
        collect_sorted_ids(table.read()),
        collect_sorted_ids(table.read([TUESDAY])),
    ) == ([1, 3], [3])
    table.write(create_ids_df(spark), 2, partitions=[MONDAY])
    assert (
        collect_sorted_ids(table.read())
        == collect_sorted_ids(spark.read.parquet(target))
        == [3]
    )


@pytest.mark.parametrize(
    ("kind", "expected"), [(AppendTable, [1, 2, 3, 4]), (PublishedTable, [3, 4])]
)
@pytest.mark.parametrize("moves_before_crash", range(4))
def test_retry_completes_commit_after_crash_between_moves(
    spark, target, monkeypatch, kind, expected, moves_before_crash
):
    table = kind(spark, target, ID_DAY_SCHEMA, "day")
    original_move_to = Folder.move_to
    allowed_moves = iter(range(moves_before_crash))
    table.write(create_ids_df(spark, 1).union(create_ids_df(spark, 2, day=TUESDAY)), 0)
    batch_df = create_ids_df(spark, 3).union(create_ids_df(spark, 4, day=TUESDAY))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder,
            "move_to",
            lambda folder, destination: (
                next(allowed_moves),
                original_move_to(folder, destination),
            ),
        )
        table.write(batch_df, 1)
    assert kind is PublishedTable or collect_sorted_ids(table.read()) == [1, 2]
    kind(spark, target, ID_DAY_SCHEMA, "day").write(batch_df, 1)
    assert (
        collect_sorted_ids(table.read())
        == collect_sorted_ids(spark.read.parquet(target))
        == expected
    )


def test_save_table_exposes_only_latest_run_and_archives_previous_runs(
    spark, target, monkeypatch
):
    for run in range(3):
        monkeypatch.setattr(tables, "_written_by_this_process", set())
        save_table(create_ids_df(spark, 10 * run), target)
        save_table(create_ids_df(spark, 10 * run + 1), target)
    assert (
        collect_sorted_ids(spark.read.parquet(target))
        == pq.read_table(target)["id"].to_pylist()
        == [21]
    )
    assert collect_sorted_ids(
        spark.read.parquet(*map(str, Path(target, "_replaced").iterdir()))
    ) == [1, 11]


def test_version_retention_is_based_on_age(request, spark, target):
    table = SnapshotTable(spark, target, ID_DAY_SCHEMA)
    for commit_id in range(3):
        table.write(create_ids_df(spark, commit_id), commit_id)
    assert list_commits(table.versions.folder) == [0, 1, 2]
    request.getfixturevalue("eager_upkeep")
    table.write(create_ids_df(spark, 3), 3)
    assert (
        list_commits(table.versions.folder)
        == collect_sorted_ids(spark.read.parquet(target))
        == [3]
    )


@pytest.mark.parametrize("folds_always", [False, True])
def test_upserts_are_independent_of_batching_order_and_compaction(
    request, spark, target, folds_always
):
    if folds_always:
        request.getfixturevalue("eager_upkeep")
    rng = Random(folds_always)
    quotes_df = history(
        spark,
        [
            quote(rng.choice("abcdefg"), float(n), at(hours=rng.randrange(4)))
            for n in range(60)
        ],
    )
    table = UpsertTable(
        spark, target, LATEST_QUOTE, QUOTE_ORDER, state(spark, a=-1.0, z=-2.0)
    )
    for commit_id, remainder in enumerate([2, 0, 1, 0]):
        table.write(quotes_df.where(F.col("quote_id") % 3 == remainder), commit_id)
    expected = [*prices(latest_by_key(quotes_df)), ("z", -2.0)]
    assert prices(table.read()) == expected
    assert list_commits(table.changes.folder) == ([3] if folds_always else [0, 1, 2, 3])
    table.fold()
    assert prices(table.read()) == prices(spark.read.parquet(target)) == expected


def test_small_upsert_to_large_reopened_table_writes_only_changed_rows(spark, target):
    initial_df = spark.range(100_000).select(
        F.md5(F.col("id").cast("string")).alias("id")
    )
    UpsertTable(spark, target, LATEST_QUOTE, QUOTE_ORDER, initial_df)
    initial_files = set(Path(target).rglob("*.parquet"))
    reopened_table = UpsertTable(
        spark, target, LATEST_QUOTE, QUOTE_ORDER, state(spark, other=0.0)
    )
    reopened_table.write(
        history(spark, [quote(initial_df.first().id, 2.0), quote("new", 3.0)]), 0
    )
    reopened_table.fold_if_cheap()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(Path(target).rglob("*.parquet")) - initial_files
        )
        == 2
    )
    assert reopened_table.read().select(
        F.count("*"), F.sum("current_price")
    ).first() == (100_001, 5.0)


def test_delete_that_empties_partition_persists_after_compaction(spark, target):
    table = UpsertTable(
        spark,
        target,
        ID_DAY_SCHEMA,
        initial=create_ids_df(spark, 1),
        keys=["id", "day"],
        partition_by="day",
    )
    table.write(
        create_ids_df(spark, 1)
        .union(create_ids_df(spark, 2, day=TUESDAY))
        .withColumn(PRESENT, F.col("id") == 2),
        0,
    )
    assert collect_sorted_ids(table.read()) == [2]
    table.fold()
    assert (
        collect_sorted_ids(table.read())
        == collect_sorted_ids(spark.read.parquet(target))
        == [2]
    )


def test_compaction_preserves_unchanged_duplicates_and_null_keys(spark, target):
    duplicates = [
        quote(asset, 1.0) for asset in ("kept", "changed", "deleted", None)
    ] * 2
    initial_df = history(
        spark, [*duplicates, quote("newer", 1.0, at(hours=2))]
    ).coalesce(1)
    table = UpsertTable(spark, target, LATEST_QUOTE, QUOTE_ORDER, initial_df)
    changes_df = history(
        spark,
        [
            quote(asset, 2.0, at(hours=1))
            for asset in ("changed", "deleted", "newer", "", None)
        ],
    )
    table.write(changes_df.withColumn(PRESENT, F.col("id") != "deleted"), 0)
    table.write(changes_df.limit(0), 1)
    expected = [("kept", 1.0), (None, 1.0)] * 2 + [
        ("changed", 2.0),
        ("newer", 1.0),
        ("", 2.0),
        (None, 2.0),
    ]
    assert_same_rows(table.read().select("id", "current_price"), expected)
    table.fold()
    assert_same_rows(spark.read.parquet(target).select("id", "current_price"), expected)
