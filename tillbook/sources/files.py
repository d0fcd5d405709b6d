"""File utilities for any file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_of(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)
        self.path = self._root.toString()

    def _child(self, name: str):
        return self._path_of(self._root, name)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._root)

    def create_temporary(self) -> None:
        """Create the folder and delete it on application exit. Fail if it already exists."""
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._root)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list for a missing folder."""
        if not self._fs.isDirectory(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_empty(self) -> bool:
        """Return whether the folder exists and has no entries, including hidden ones."""
        return self._fs.isDirectory(self._root) and not len(
            self._fs.listStatus(self._root)
        )

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a new UTF-8 file atomically."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move_in(temp_path.toString(), name)

    def move_in(self, source: str, name: str) -> None:
        """Move ``source`` into this folder as ``name``. Fail if the destination exists."""
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name}")
        if not self._fs.rename(self._path_of(source), self._child(name)):
            raise OSError(f"could not rename {source} to {self.path}/{name}")
