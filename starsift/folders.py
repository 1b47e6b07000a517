"""Directory utilities for any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/") or "/"
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a local or mounted disk, not HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def make(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not exist yet."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_note(self, name: str) -> str:
        """Read a small text file from this directory."""
        stream = self._system.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Atomically write a small text file to this directory."""
        temp_file = self / f"{name}.draft"
        stream = self._system.create(temp_file._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)


class NewFolder(Folder):
    """A path that must not exist yet, so anything written under it belongs to the current run."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


class TemporaryFolder(NewFolder):
    """A new, uniquely named directory under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/starsift-{uuid.uuid4().hex}")
        self.make()
        self._system.deleteOnExit(self._path)
