"""Spark session setup and the shared directory for intermediate job results."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let Spark clean up `materialize` checkpoints, which would accumulate in a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column adds significant overhead to small micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches reuse the same plans, which generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

LOCAL_SETTINGS = {
    # On local disk, Hadoop's checksum files and default rename implementation each spawn a process per file.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # A single user needs no artifact isolation, and disabling it lets streaming queries share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Tuned for megabyte-scale input: small files are still spread across cores, and tasks allocate less memory.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.buffer.pageSize": "2m",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. All jobs also run on externally created sessions."""
    return (
        SparkSession.builder.appName("quoteloom")
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for the local filesystem."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**parallelism_settings, **LOCAL_SETTINGS, **(settings or {})})


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs its tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def current_query_id(spark: SparkSession) -> str | None:
    """Return the streaming query id (stable for the life of the checkpoint), or None outside a micro-batch."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    It may only be left unset in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quoteloom-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the tables of a single job run."""
    return f"{get_shared_dir(spark)}/quoteloom/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()
