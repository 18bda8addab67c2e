"""Replay stored rows as a stream with explicit micro-batch boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.folders import Folder
from quoteloom.functions.times import epoch_day, floor_div
from quoteloom.session import new_work_dir
from quoteloom.sources.datasets import read_table

_DELIVERY = "delivery"


class Replay:
    """A file stream with one micro-batch per value of the integer expression `batch_key`.

    Rows are staged once, without a shuffle, in one directory per batch. Moving a whole directory
    into the stream's input directory makes it a single micro-batch, regardless of file count.
    When used as a context manager, the replay deletes its copy of the data on exit.
    """

    def __init__(self, rows: DataFrame, batch_key: Column):
        spark = rows.sparkSession
        self._copy = Folder(spark, new_work_dir(spark, "replay"))
        self._waiting, self._inbox = self._copy / "waiting", self._copy / "inbox"
        self._schema = rows.schema
        rows.withColumn(_DELIVERY, batch_key).write.parquet(
            self._waiting.path, partitionBy=_DELIVERY
        )
        self._inbox.create()
        self.pending = sorted(map(int, self._waiting.values_of(_DELIVERY)))

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *_: object) -> None:
        self._copy.remove()

    def stream(self) -> DataFrame:
        """Return the released rows as a streaming DataFrame."""
        reader = self._inbox.spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._inbox.path)

    def read(self) -> DataFrame:
        """Return the rows released so far as a static DataFrame."""
        reader = self._inbox.spark.read.schema(self._schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._inbox.path)

    def deliver(self) -> None:
        """Release the next pending batch to the stream."""
        batch_no = self.pending.pop(0)
        (self._waiting / f"{_DELIVERY}={batch_no}").move_to(
            self._inbox / f"{_DELIVERY}-{batch_no}"
        )


def replay_topic_by_day(
    spark: SparkSession, data_dir: str, days_at_once: int = 1
) -> Replay:
    """Replay `topic_messages`, batched by the UTC day of `msg_ts`."""
    return Replay(
        read_table(spark, data_dir, "topic_messages"),
        floor_div(epoch_day("msg_ts"), days_at_once),
    )


def replay_quote_batches(
    spark: SparkSession,
    data_dir: str,
    batches_per_trigger: int = 1,
    columns: Sequence[str] | None = None,
) -> Replay:
    """Replay `quote_batches`, batched by `batch_no`. Pass `columns` to copy only the columns a job reads."""
    quotes_df = read_table(spark, data_dir, "quote_batches")
    projected_df = quotes_df.select("batch_no", *columns) if columns else quotes_df
    return Replay(projected_df, floor_div(F.col("batch_no"), batches_per_trigger))
