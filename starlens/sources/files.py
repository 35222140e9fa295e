"""File utilities for any Hadoop-compatible file system."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def new_run_id() -> str:
    """Generate a unique, chronologically sortable run ID for use as a directory name."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Folder:
    """A directory on a Hadoop file system. Methods take names relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(path).getFileSystem(hadoop_conf)
        self.path = self._file_system.makeQualified(self._hadoop_path(path)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._file_system.exists(self._hadoop_path(self / name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        stream = self._file_system.create(self._hadoop_path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        target = self._hadoop_path(self / new_name)
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._hadoop_path(self / name), target):
            raise OSError(f"could not rename {self / name} to {self / new_name}")
