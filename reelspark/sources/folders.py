"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for listing a folder and reading and writing small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def holds(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def names(self) -> list[str]:
        """List sorted entry names, skipping hidden and marker files; empty for a missing folder."""
        if not self._system.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising FileExistsError if it already exists."""
        temp_path = self._entry(f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"another writer has created {self._entry(name)}")

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")


class TemporaryFolder(Folder):
    """A uniquely named folder under `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/reelspark-{uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
