"""File operations for jobs, using the file system that Spark is configured with."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._handle)
        return self

    def names(self) -> list[str]:
        """List entry names in sorted order, skipping hidden entries as Spark's readers do."""
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._handle).getLength()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._handle).getModificationTime()

    def move_to(self, target: Folder) -> None:
        """Rename the folder; the target must not exist yet."""
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def add_text_file(self, name: str, text: str) -> None:
        """Write a small text file; an existing file is never overwritten."""
        stream = self._system.create((self / name)._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders the caller created in this run."""
        self._system.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._system.deleteOnExit(self._handle)
