"""Parquet tables with atomic commits, directly readable by any Parquet reader.

Data is stored under `[<partition>=<value>/]commit_no=N`, where N is usually the micro-batch ID.
Spark stages each commit in the hidden `_log` directory. A single rename marks it complete, and its
directories are then moved into the table. The next writer finishes any moves interrupted by a crash,
and commits are idempotent. Like a streaming checkpoint, a table requires a single writer at a time
and a file system with atomic rename.

Replaced files are deleted only if this process wrote them. Files from earlier runs are moved to the
hidden `_replaced` directory, which is never read and can safely be emptied by its owner.
"""

import uuid
from collections.abc import Iterable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.folders import Folder
from quoteloom.schemas import BIGINT, conform_to_schema, empty_df, struct_schema
from quoteloom.session import current_query_id

COMMIT = "commit_no"
# Commit number for a table's initial load; micro-batch IDs start at 0.
INITIAL_COMMIT = -1
COMMITS_PER_PARTITION = 30

_ADDING, _REPLACING = "adding", "replacing"
_written_by_this_process: set[str] = set()


class Sink(Protocol):
    """Interface for a streaming job's output table, whether Parquet or relational."""

    def write(self, rows: DataFrame, commit_no: int) -> None: ...

    def read(self) -> DataFrame: ...


class CheckpointMismatchError(RuntimeError):
    """Raised when two writers' commit numbers would conflict, causing batches to be skipped as duplicates."""


class ParquetTable:
    """A directory of commits with a declared schema, optionally partitioned by a date or integer column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self._log = self.folder / "_log"

    def last_commit(self) -> int | None:
        """Return the latest finalized commit number, or None for a new table."""
        return max(map(int, self._log.values_of("last")), default=None)

    def next_commit(self) -> int:
        """Recover any interrupted commit and return the next commit number."""
        self.recover()
        last_commit = self.last_commit()
        return 0 if last_commit is None else last_commit + 1

    def has(self, commit_no: int) -> bool:
        """Return whether `commit_no` is already committed. The first streaming query to call this owns the table."""
        self.recover()
        last_commit = self.last_commit()
        query_id = current_query_id(self.spark)
        is_committed = last_commit is not None and last_commit >= commit_no
        if query_id and (owner_ids := self._log.values_of("query")) != [query_id]:
            if owner_ids or is_committed:
                raise CheckpointMismatchError(
                    f"{self.folder.path} was written under another checkpoint; restore that one"
                )
            (self._log / f"query={query_id}").create()
        return is_committed

    def partitions(self) -> list[str]:
        """Return the partition values as strings."""
        return sorted(self.folder.values_of(self.partition_by))

    def place_of(self, partition: object = None) -> Folder:
        """Return the partition's directory, or the table root if unpartitioned."""
        return (
            self.folder / f"{self.partition_by}={partition}"
            if self.partition_by
            else self.folder
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, without listing files in other partitions."""
        return self.read_with_commits(partitions).drop(COMMIT)

    def read_with_commits(
        self, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Return the same rows as `read`, including the `commit_no` column."""
        if self._log.values_of(_REPLACING):
            raise OSError(
                f"{self.folder.path} is being replaced; if its writer was stopped, run it again"
            )
        if (last_commit := self.last_commit()) is None:
            return self.scan([])
        folders = (
            [self.folder]
            if partitions is None
            else map(self.place_of, sorted(set(partitions)))
        )
        return self.scan([folder for folder in folders if folder.exists()]).where(
            F.col(COMMIT) <= last_commit
        )

    def scan(self, folders: Sequence[Folder]) -> DataFrame:
        """Read the given table directories, including the `commit_no` column."""
        schema = struct_schema(self.schema, **{COMMIT: BIGINT})
        if not folders:
            return empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(folder.path for folder in folders)).select(
            *schema.names
        )

    def recover(self) -> None:
        """Finalize any fully staged commit left by an interrupted writer. Only the writer may call this."""
        for action in (_ADDING, _REPLACING):
            for commit in self._log.values_of(action):
                self._put_in_place(action, int(commit))
                (self._log / f"{action}={commit}").move_to(self._aside())

    def retire(self, folder: Folder) -> None:
        """Atomically remove a commit or partition directory from the table."""
        commit_paths = {
            f"{folder.path}/{COMMIT}={commit}" for commit in list_commits(folder)
        } or {folder.path}
        folder.move_to(trash_dir := self._aside())
        if commit_paths <= _written_by_this_process:
            trash_dir.remove()
        _written_by_this_process.difference_update(commit_paths)

    def _aside(self) -> Folder:
        (self.folder / "_replaced").create()
        return self.folder / f"_replaced/{uuid.uuid4().hex}"

    def _own_next_commit(self) -> int:
        if self._log.values_of("query"):
            raise CheckpointMismatchError(
                f"a streaming job numbers the commits of {self.folder.path}"
            )
        return self.next_commit()

    def _commit(
        self,
        rows: DataFrame,
        commit_no: int,
        action: str,
        partitions: Iterable[object] = (),
    ) -> None:
        self._store(self._numbered(rows, commit_no), commit_no, action, partitions)

    def _numbered(self, rows: DataFrame, commit_no: int) -> DataFrame:
        return conform_to_schema(rows, self.schema).withColumn(COMMIT, F.lit(commit_no))

    def _store(
        self,
        rows: DataFrame,
        commit_no: int,
        action: str,
        partitions: Iterable[object],
        **options: int,
    ) -> None:
        temp_dir = self._log / f"draft-{uuid.uuid4().hex}"
        staged_dir = self._log / f"{action}={commit_no}"
        try:
            if self.partition_by:
                rows.write.options(**options).parquet(
                    temp_dir.path, partitionBy=[self.partition_by, COMMIT]
                )
            else:
                rows.drop(COMMIT).write.parquet(f"{temp_dir.path}/{COMMIT}={commit_no}")
            for partition in partitions:
                (
                    temp_dir / f"{self.partition_by}={partition}/{COMMIT}={commit_no}"
                ).create()
            temp_dir.move_to(staged_dir)
        except Exception:
            temp_dir.remove()
            raise
        _written_by_this_process.update(self._put_in_place(action, commit_no))
        staged_dir.remove()

    def _put_in_place(self, action: str, commit_no: int) -> list[str]:
        """Move a staged commit's remaining directories into the table and return their new paths."""
        staged_dir = self._log / f"{action}={commit_no}"
        committed_paths = []
        for partition in (
            staged_dir.values_of(self.partition_by) if self.partition_by else [None]
        ):
            target_dir = self.place_of(partition)
            source_dir = (
                staged_dir / f"{self.partition_by}={partition}"
                if self.partition_by
                else staged_dir
            )
            if not (commits := list_commits(source_dir)):
                continue
            committed_paths += [
                f"{target_dir.path}/{COMMIT}={commit}" for commit in commits
            ]
            if action == _REPLACING:
                self._make_room(target_dir, source_dir, commit_no)
            if target_dir.exists():
                _move_commits(commits, source_dir, target_dir)
            else:
                source_dir.move_to(target_dir)
        if (last_commit := self.last_commit()) is None:
            (self._log / f"last={commit_no}").create()
        elif last_commit < commit_no:
            (self._log / f"last={last_commit}").move_to(self._log / f"last={commit_no}")
        return committed_paths

    def _make_room(self, place: Folder, staged_dir: Folder, commit_no: int) -> None:
        if not self.partition_by:
            for commit in list_commits(place):
                self.retire(commit_folder(place, commit))
        elif place.exists():
            _move_commits(
                [commit for commit in list_commits(place) if commit > commit_no],
                place,
                staged_dir,
            )
            self.retire(place)


class AppendTable(ParquetTable):
    """A table where each commit appends rows."""

    def write(
        self, rows: DataFrame, commit_no: int, partitions: Iterable[object] = ()
    ) -> None:
        """Append rows unless already committed. The listed partitions get a commit directory even if empty."""
        if not self.has(commit_no):
            self._commit(rows, commit_no, _ADDING, partitions)

    def append(self, rows: DataFrame) -> None:
        """Append rows as the next commit."""
        self._commit(rows, self._own_next_commit(), _ADDING)

    def start_from(self, rows: DataFrame, batches_ago: Column) -> None:
        """Backfill a new partitioned table in one job, simulating micro-batches that end at the initial commit."""
        if not self.has(INITIAL_COMMIT):
            backfill_df = rows.withColumn(COMMIT, INITIAL_COMMIT - batches_ago).select(
                *self.schema.names, COMMIT
            )
            self._store(
                backfill_df.hint("rebalance", self.partition_by, COMMIT),
                INITIAL_COMMIT,
                _ADDING,
                (),
            )

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Iterable[object],
        max_commit: int,
        rows_per_file: int = 0,
    ) -> None:
        """Replace these partitions' commits through `max_commit` with `rows`, without creating a new commit."""
        self.recover()
        self._store(
            self._numbered(rows, max_commit),
            max_commit,
            _REPLACING,
            partitions,
            maxRecordsPerFile=rows_per_file,
        )

    def merge_commits(self, partitions: Iterable[object]) -> None:
        """Compact each partition with too many commits into one commit. Intended for tables read on every batch."""
        if to_compact := [
            value
            for value in partitions
            if len(list_commits(self.place_of(value))) > COMMITS_PER_PARTITION
        ]:
            self.rewrite(
                self.read(to_compact).hint("rebalance", self.partition_by),
                to_compact,
                self.last_commit(),
            )

    def read_commit(self, commit_no: int) -> DataFrame:
        """Return the rows appended by a commit, or an empty DataFrame if it does not exist."""
        folders = map(self.place_of, self.partitions() if self.partition_by else [None])
        return self.scan(
            [
                commit_dir
                for folder in folders
                if (commit_dir := commit_folder(folder, commit_no)).exists()
            ]
        ).drop(COMMIT)


class PublishedTable(ParquetTable):
    """A table where each commit overwrites all rows or, if partitioned, the partitions it writes to or lists.

    As with any Parquet directory, an overwrite causes in-flight reads to fail. For frequently
    updated tables, see `sinks.state`.
    """

    def write(
        self, rows: DataFrame, commit_no: int, partitions: Iterable[object] = ()
    ) -> None:
        if not self.has(commit_no):
            self._commit(rows, commit_no, _REPLACING, partitions)

    def replace(self, rows: DataFrame, partitions: Iterable[object] = ()) -> None:
        """Write `rows` as the next commit."""
        self._commit(rows, self._own_next_commit(), _REPLACING, partitions)


def list_commits(place: Folder) -> list[int]:
    """Return the commit numbers in a directory, in ascending order."""
    return sorted(map(int, place.values_of(COMMIT)))


def commit_folder(place: Folder, commit_no: int) -> Folder:
    return place / f"{COMMIT}={commit_no}"


def _move_commits(commits: Iterable[int], source: Folder, target: Folder) -> None:
    for commit in commits:
        commit_folder(source, commit).move_to(commit_folder(target, commit))


def distinct_values(rows: DataFrame, partition: Column | str) -> list:
    """Collect the distinct partition values of `rows`. Intended for low-cardinality columns such as day or hour."""
    return sorted(row[0] for row in rows.select(partition).distinct().collect())


def cluster_for_write(rows: DataFrame, partition: str, spread_by: str) -> DataFrame:
    """Range-partition rows so that small partitions get one file and large ones are split by `spread_by`."""
    return rows.repartitionByRange(partition, spread_by)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the `PublishedTable` at `path` with `rows` and read it back."""
    table = PublishedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()
