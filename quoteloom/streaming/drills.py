"""Fault injection: fail one write to verify that a job recovers without data loss or duplicates."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from quoteloom.sinks.tables import Sink
from quoteloom.sources.replay import Replay
from quoteloom.streaming.job import StreamJob


class DrillFailure(RuntimeError):
    """The planned failure of a drill."""


class FailOnceSink:
    """A sink wrapper that fails the first attempt at a given commit, before or after writing the rows."""

    def __init__(self, sink: Sink, commit_no: int, *, after_writing: bool = False):
        self._sink = sink
        self._failing_commit: int | None = commit_no
        self._after_writing = after_writing

    def write(self, rows: DataFrame, commit_no: int) -> None:
        should_fail = commit_no == self._failing_commit
        if self._after_writing or not should_fail:
            self._sink.write(rows, commit_no)
        if should_fail:
            self._failing_commit = None
            raise DrillFailure(f"planned failure of commit {commit_no}")

    def __getattr__(self, name: str) -> object:
        return getattr(self._sink, name)


def replay_with_recovery(job: StreamJob, replay: Replay) -> None:
    """Play a replay, and restart the job from its checkpoint when the planned failure stops it."""
    try:
        job.play(replay)
    except StreamingQueryException as error:
        if DrillFailure.__name__ not in str(error):
            raise
        job.play(replay)
