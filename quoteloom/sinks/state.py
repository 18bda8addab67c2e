"""Mutable tables that support concurrent reads while a streaming job updates them.

Each exposes a plain Parquet table at its path for external tools. The versions and change logs used
by its own readers are retained in hidden directories long enough for in-flight reads to finish.
"""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.folders import Folder
from quoteloom.operators.keyed import latest_by_key
from quoteloom.schemas import BOOLEAN, conform_to_schema, struct_schema
from quoteloom.sinks.tables import (
    COMMIT,
    INITIAL_COMMIT,
    AppendTable,
    PublishedTable,
    commit_folder,
    list_commits,
    distinct_values,
)

RETENTION_SETTING = "spark.quoteloom.retainSeconds"
COMPACTION_INTERVAL_SETTING = "spark.quoteloom.foldSeconds"
_DEFAULT_SECONDS = {RETENTION_SETTING: 900, COMPACTION_INTERVAL_SETTING: 300}

# Set to false in a row written to an `UpsertTable` to delete its key (a tombstone).
PRESENT = "present"
# During compaction, flags change rows and the base rows with matching keys.
_IS_MERGE_CANDIDATE = "competes_for_key"

# Compaction is considered cheap if it writes at most this multiple of the size of the changes.
_CHEAP_COMPACTION_RATIO = 4


def _get_interval(spark: SparkSession, conf_key: str) -> timedelta:
    return timedelta(
        seconds=float(spark.conf.get(conf_key, str(_DEFAULT_SECONDS[conf_key])))
    )


class SnapshotTable:
    """A versioned table where each commit overwrites all rows or, if partitioned, the listed partitions.

    Superseded versions stay readable for `spark.quoteloom.retainSeconds` (15 minutes by default).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.schema = schema
        self.published = PublishedTable(spark, path, schema, partition_by)
        self.versions = AppendTable(spark, f"{path}/_versions", schema, partition_by)

    def write(
        self, rows: DataFrame, commit_no: int, partitions: Sequence[object] = ()
    ) -> None:
        self.versions.write(rows, commit_no, partitions)
        if not self.published.has(commit_no):
            self.published.write(self.read(partitions), commit_no, partitions)
            self._expire(partitions)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows` as the next commit."""
        self.write(rows, self.versions.next_commit())

    def read(
        self, partitions: Iterable[object] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot of all or the listed partitions, optionally as of just before a recent commit."""
        return self.versions.scan(self.current_folders(partitions, before)).drop(COMMIT)

    def current_folders(
        self, partitions: Iterable[object] | None = None, before: int | None = None
    ) -> list[Folder]:
        """Return the commit directories that `read` scans."""
        if (last_commit := self.versions.last_commit()) is None:
            return []
        upper_bound = last_commit + 1 if before is None else before
        partition_commits = (
            (
                folder,
                [commit for commit in list_commits(folder) if commit < upper_bound],
            )
            for folder in self._places(partitions)
        )
        return [
            commit_folder(folder, commits[-1])
            for folder, commits in partition_commits
            if commits
        ]

    def _places(self, partitions: Iterable[object] | None) -> list[Folder]:
        if not self.versions.partition_by:
            return [self.versions.folder]
        return list(
            map(
                self.versions.place_of,
                self.versions.partitions() if partitions is None else set(partitions),
            )
        )

    def _expire(self, partitions: Sequence[object]) -> None:
        retention = _get_interval(self.versions.spark, RETENTION_SETTING)
        for partition_dir in self._places(partitions):
            for commit, next_commit in pairwise(list_commits(partition_dir)):
                if commit_folder(partition_dir, next_commit).age() < retention:
                    break
                self.versions.retire(commit_folder(partition_dir, commit))


class UpsertTable:
    """A merge-on-read table that keeps the row with the highest `order` per key, breaking ties by latest write.

    Each commit stores only its own rows, so write cost scales with batch size rather than table size.
    `read` merges these changes with the base snapshot. External tools see only the base; changes are
    compacted into it every `spark.quoteloom.foldSeconds` (five minutes by default) or by calling `fold`.
    Initial rows have no ordering value, so any upsert replaces them. The `partition_by` column must be
    functionally dependent on the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order: Sequence[str] = (),
        initial: DataFrame | None = None,
        keys: Sequence[str] = ("id",),
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.keys, self.order = list(keys), order
        self.base = SnapshotTable(spark, path, schema, partition_by)
        self.changes = AppendTable(
            spark, f"{path}/_changes", struct_schema(schema, **{PRESENT: BOOLEAN})
        )
        if initial is not None:
            self.base.write(initial, INITIAL_COMMIT, self._partitions_of(initial))

    def has(self, commit_no: int) -> bool:
        """Return whether `commit_no` has already been committed."""
        return self.changes.has(commit_no)

    def write(self, rows: DataFrame, commit_no: int) -> None:
        """Upsert `rows`, which may contain duplicate keys and records older than those stored."""
        changes_df = conform_to_schema(rows, self.changes.schema).fillna(
            {PRESENT: True}
        )
        self.changes.write(
            latest_by_key(changes_df, self.keys, [*self.order, PRESENT]), commit_no
        )
        uncompacted = self._unfolded()
        if uncompacted and self._change_folder(uncompacted[0]).age() >= _get_interval(
            self.spark, COMPACTION_INTERVAL_SETTING
        ):
            self.fold()

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Read all or the listed partitions, shuffling only the rows whose keys have changes."""
        changes_df = self._unfolded_rows(partitions)
        base_df = self.base.read(partitions)
        if changes_df is None:
            return base_df
        changed_keys = changes_df.select(*self.keys)
        return (
            base_df.join(changed_keys, self.keys, "anti")
            .select(*self.schema.names)
            .union(
                self._winners(
                    _union_base_and_changes(
                        base_df.join(changed_keys, self.keys, "semi"), changes_df
                    )
                )
            )
        )

    def read_near(
        self,
        lookup_df: DataFrame,
        on: Sequence[str] = (),
        partitions: Sequence[object] | None = None,
    ) -> DataFrame:
        """Return the stored rows that match `lookup_df` on the key, or on the subset of key columns in `on`."""
        keys_df = lookup_df.select(*(on or self.keys)).distinct()
        changes_df = self._unfolded_rows(partitions)
        base_df = self.base.read(partitions).join(keys_df, keys_df.columns, "semi")
        if changes_df is None:
            return base_df.select(*self.schema.names)
        return self._winners(
            _union_base_and_changes(
                base_df, changes_df.join(keys_df, keys_df.columns, "semi")
            )
        )

    def partitions(self) -> list[str]:
        """Return the partition values as strings."""
        changes_df = self._unfolded_rows(None)
        changed_partitions = (
            [] if changes_df is None else self._partitions_of(changes_df)
        )
        return sorted({*self.base.versions.partitions(), *map(str, changed_partitions)})

    def fold(self) -> None:
        """Compact the change log into the base snapshot, rewriting only the changed partitions."""
        if uncompacted := self._unfolded():
            changed_partitions = self._partitions_of(self._unfolded_rows(None))
            merged_df = (
                self.read(changed_partitions).hint("rebalance", self.partition_by)
                if self.partition_by
                else self._next_base()
            )
            self.base.write(merged_df, uncompacted[-1], changed_partitions)
            retention = _get_interval(self.spark, RETENTION_SETTING) + _get_interval(
                self.spark, COMPACTION_INTERVAL_SETTING
            )
            for commit in list_commits(self.changes.folder):
                if (
                    commit >= uncompacted[0]
                    or self._change_folder(commit).age() < retention
                ):
                    break
                self.changes.retire(self._change_folder(commit))

    def fold_if_cheap(self) -> None:
        """Compact the table unless the base is much larger than the uncompacted changes."""
        changed_bytes = self._changed_bytes()
        if (
            changed_bytes
            and _CHEAP_COMPACTION_RATIO * changed_bytes >= self._base_bytes()
        ):
            self.fold()

    def _next_base(self) -> DataFrame:
        """Return the same rows as `read`, with one scan per input and one shuffle if their sizes are similar."""
        smaller_bytes, larger_bytes = sorted(
            [self._changed_bytes(), self._base_bytes()]
        )
        if larger_bytes > _CHEAP_COMPACTION_RATIO * smaller_bytes:
            return self.read()
        combined_df = _union_base_and_changes(
            self.base.read(), self._unfolded_rows(None)
        )
        # Each commit has one row per key, so windows stay small for hot keys. As in a join, null keys never match.
        has_change = F.count(PRESENT).over(Window.partitionBy(*self.keys)) > 0
        matches_change = reduce(and_, map(F.isnotnull, self.keys), has_change)
        flagged_df = combined_df.withColumn(
            _IS_MERGE_CANDIDATE, F.isnotnull(COMMIT) | matches_change
        )
        unchanged_df = flagged_df.where(~F.col(_IS_MERGE_CANDIDATE)).select(
            *self.schema.names
        )
        return unchanged_df.union(
            self._winners(
                flagged_df.where(_IS_MERGE_CANDIDATE).drop(_IS_MERGE_CANDIDATE)
            )
        )

    def _changed_bytes(self) -> int:
        return sum(self._change_folder(commit).size() for commit in self._unfolded())

    def _base_bytes(self) -> int:
        return sum(map(Folder.size, self.base.current_folders()))

    def _unfolded(self) -> list[int]:
        last_compacted = self.base.published.last_commit()
        return [
            commit
            for commit in list_commits(self.changes.folder)
            if last_compacted is None or commit > last_compacted
        ]

    def _unfolded_rows(self, partitions: Sequence[object] | None) -> DataFrame | None:
        if not (uncompacted := self._unfolded()):
            return None
        changes_df = self.changes.scan(
            [self._change_folder(commit) for commit in uncompacted]
        )
        return (
            changes_df
            if partitions is None
            else changes_df.where(F.col(self.partition_by).isin(list(partitions)))
        )

    def _change_folder(self, commit_no: int) -> Folder:
        return commit_folder(self.changes.folder, commit_no)

    def _partitions_of(self, df: DataFrame) -> list:
        return distinct_values(df, self.partition_by) if self.partition_by else []

    def _winners(self, df: DataFrame) -> DataFrame:
        latest_df = latest_by_key(df, self.keys, [*self.order, COMMIT])
        return latest_df.where(F.coalesce(PRESENT, F.lit(True))).select(
            *self.schema.names
        )


def _union_base_and_changes(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Union the base and change rows, leaving `COMMIT` and `PRESENT` null for base rows."""
    return changes_df.unionByName(base_df, allowMissingColumns=True)
