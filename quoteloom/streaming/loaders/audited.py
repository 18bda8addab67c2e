"""A loader that records every micro-batch write attempt in an audit table."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import utc_day
from quoteloom.operators.parsing import (
    INGEST_METRICS,
    accounted_quotes,
    ingest_metric_aggregates,
    add_processing_time,
    drop_null_ids,
)
from quoteloom.schemas import (
    BIGINT,
    DATE,
    INT,
    MESSAGE_ADDRESS,
    QUOTE,
    STRING,
    TIMESTAMP,
    struct_schema,
)
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import AppendTable, Sink
from quoteloom.sources.replay import replay_topic_by_day
from quoteloom.streaming.drills import FailOnceSink, replay_with_recovery
from quoteloom.streaming.job import MicroBatchJob

AUDIT = struct_schema(
    struct_schema(batch_no=INT, attempt=INT, batch_day=DATE),
    INGEST_METRICS,
    outcome=STRING,
    rows_written=BIGINT,
    finished_at=TIMESTAMP,
    error=STRING,
)


class AuditedLoader(MicroBatchJob):
    """Appends all quotes with a non-null id to `table`, and one row per write attempt to `audit`.

    Write errors are recorded and re-raised so the batch is retried rather than lost.
    """

    schema = struct_schema(
        MESSAGE_ADDRESS, struct_schema(pos=INT, msg_ts=TIMESTAMP), QUOTE
    )
    cache_batches = True

    def __init__(self, spark: SparkSession, target: str, table: Sink | None = None):
        super().__init__(spark, target)
        self.table = table or AppendTable(spark, f"{target}/quotes", self.schema)
        self.audit = AppendTable(spark, f"{target}/audit", AUDIT)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return accounted_quotes(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        previous_entry = self._previous_attempt(batch_no)
        if previous_entry and previous_entry.outcome == "written":
            return
        attempt = previous_entry.attempt + 1 if previous_entry else 1
        try:
            self.table.write(drop_null_ids(batch_df), batch_no)
        except Exception as error:
            self._record(batch_df, batch_no, attempt, error)
            raise
        self._record(batch_df, batch_no, attempt, None)

    def _previous_attempt(self, batch_no: int) -> Row | None:
        latest_entry_df = self.audit.read_commit(self.audit.next_commit() - 1)
        return latest_entry_df.where(F.col("batch_no") == batch_no).first()

    def _record(
        self, batch_df: DataFrame, batch_no: int, attempt: int, error: Exception | None
    ) -> None:
        metrics_df = batch_df.agg(
            utc_day(F.max("msg_ts")).alias("batch_day"), *ingest_metric_aggregates()
        )
        entry_df = metrics_df.withColumns(
            {
                "batch_no": F.lit(batch_no),
                "attempt": F.lit(attempt),
                "outcome": F.lit("failed" if error else "written"),
                "rows_written": (
                    F.lit(0) if error else F.col("quotes") - F.col("dropped_quotes")
                ),
                "error": F.lit(str(error) if error else None),
            }
        )
        self.audit.append(add_processing_time(entry_df, "finished_at"))


def audit_micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table for a day-by-day replay, with a failure injected into the first write of batch 1."""
    loader = AuditedLoader(spark, new_work_dir(spark, "audited"))
    loader.table = FailOnceSink(loader.table, commit_no=1)
    with replay_topic_by_day(spark, data_dir) as replay:
        replay_with_recovery(loader, replay)
    return loader.audit.read().drop("error")
