"""Basic file operations on the Hadoop file system that Spark is configured to use for a path."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on the cluster's storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self._root.toUri().toASCIIString()

    def has_file(self, name: str) -> bool:
        return self._fs.isFile(self._new_path(f"{self.path}/{name}"))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the folder."""
        matches = self._fs.globStatus(
            self._new_path(f"{escape_glob(self.path)}/{pattern}")
        )
        paths = (status.getPath().toString() for status in matches or [])
        return sorted(path.removeprefix(f"{self.path}/") for path in paths)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it.

        Raises:
            FileExistsError: The file already exists. It is left unchanged.
        """
        temp_path = self._new_path(self._root, f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._new_path(self._root, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
