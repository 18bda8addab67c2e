"""Minimal Hadoop FileSystem wrapper that works on any file system Spark can read."""

import re
import time
from datetime import timedelta

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a Spark path, such as `/data/quotes` or `hdfs://namenode/quotes`."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._classes = parent._classes if parent else {}
        self._location = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = (
            parent._files
            if parent
            else self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self)

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._location).isFile()

    def age(self) -> timedelta:
        """Return the time since the folder was last modified."""
        return timedelta(
            seconds=time.time()
            - self._files.getFileStatus(self._location).getModificationTime() / 1000
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def create(self) -> None:
        if not self._files.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")

    def values_of(self, column: str) -> list[str]:
        """List the partition values from subfolders named `<column>=<value>`."""
        if not self.exists():
            return []
        # Format the listing as `{path,path}` in the JVM to avoid Py4J calls for each entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return re.findall(rf"/{column}=([^/,}}]*)[,}}]", listing)

    def move_to(self, target: "Folder") -> None:
        """Move the folder with a single rename. The target must not already exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the running job."""
        self._files.delete(self._location, True)

    def _java(self, class_name: str) -> JavaClass:
        if class_name not in self._classes:
            self._classes[class_name] = getattr(self.spark._jvm, class_name)
        return self._classes[class_name]
