"""Utilities for running the package's Python helpers inside Spark tasks."""

import tempfile
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

import quoteloom

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**20

_archives: weakref.WeakKeyDictionary[SparkContext, tempfile.TemporaryDirectory] = (
    weakref.WeakKeyDictionary()
)


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to executors and reduce the Arrow batch size unless it is already configured.

    Several copies of each batch are held off-heap, in the JVM and in Python. At Spark's default of
    64 MB, this uses hundreds of megabytes per core, which the processes do not release.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    _distribute_package(spark.sparkContext)


def _distribute_package(sc: SparkContext) -> None:
    """Make the package importable in this application's tasks, even if it is not installed on the executors.

    Spark ships the archive to every executor, including those added later; none reads the build directory.
    """
    if sc in _archives:
        return
    package_dir = Path(quoteloom.__file__).parent
    temp_dir = tempfile.TemporaryDirectory(prefix="quoteloom-code-")
    with zipfile.ZipFile(
        Path(temp_dir.name, f"{Path(temp_dir.name).name}.zip"), "w"
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    sc.addPyFile(archive.filename)
    _archives[sc] = temp_dir


def utf8_bytes(text_col: str) -> Column:
    """Cast the named text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def iter_texts(batch: pa.Array) -> Iterator[str]:
    """Lazily decode a batch of `utf8_bytes` values, replacing invalid UTF-8 with U+FFFD."""
    return (value.as_py().decode(errors="replace") for value in batch)


def map_text(
    spark: SparkSession, function: Callable[[str], Any], text_col: str, result_type: str
) -> Column:
    """Apply `function` to each value of `text_col` in Arrow batches. Tuple results map to structs.

    The function, including any model it references, is broadcast and unpickled once per worker process.
    """
    prepare_workers(spark)
    broadcast_fn = spark.sparkContext.broadcast(function)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(broadcast_fn.value, iter_texts(batch)), arrow_type)

    return map_batch(utf8_bytes(text_col))


class BoundedCache(dict):
    """Memoizes `function` for up to `capacity` keys, evicting all entries on overflow.

    A cache hit is a plain dictionary lookup, which matters when looking up every word of a corpus.
    Keys longer than `LONGEST_KEY` are not cached, so memory is bounded in bytes too.
    """

    LONGEST_KEY = 64

    def __init__(self, function: Callable[[Any], Any], capacity: int = 300_000):
        super().__init__()
        self.function, self.capacity = function, capacity

    def __missing__(self, key: Hashable) -> Any:
        value = self.function(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value
