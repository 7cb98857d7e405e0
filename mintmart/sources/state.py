"""Small control files, such as watermarks, on any file system that Spark can write to."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed new state since this job read it."""


class Folder:
    """A folder on the cluster's file system, accessed using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._files.exists(self._child(name))

    def read(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f".{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name))
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target_path = self._child(new_name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._child(name), target_path
        ):
            raise ConcurrentWriteError(f"{self.uri}/{new_name} could not be created")

    def _child(self, name: str) -> Any:
        return self._path_class(f"{self.uri}/{name}")


class SavedState:
    """JSON state persisted across job runs as versioned files. The highest version is current.

    Files are never overwritten, so an interrupted write leaves either the old or the new value.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> tuple[int, Any]:
        """Return the latest version and its value, or (0, None) if no state has been saved."""
        # Exponential search takes a few requests; listing a stream's folder could take thousands.
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_free
        )
        return version, (
            json.loads(self._folder.read(_state_file_name(version)))
            if version
            else None
        )

    def write(self, base_version: int, value: Any) -> None:
        """Save `value` as version `base_version + 1`, failing if that version already exists."""
        self._folder.create(_state_file_name(base_version + 1), json.dumps(value))

    def _is_free(self, version: int) -> bool:
        return not self._folder.has(_state_file_name(version))


def _state_file_name(version: int) -> str:
    return f"{version:08d}.json"
