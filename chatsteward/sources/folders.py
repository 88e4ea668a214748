"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _resolve(self, name: str) -> JavaObject:
        return self._fs.makeQualified(self._hadoop_path(self / name))

    def address(self, name: str) -> str:
        """Return the fully qualified path of an entry, including its scheme."""
        return self._resolve(name).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self, name: str) -> list[str]:
        """List the entry names in a subfolder. Use only for folders known to have few entries."""
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        ]

    def is_file(self, name: str) -> bool:
        return self._fs.getFileStatus(self._resolve(name)).isFile()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        return self.read(name).decode()

    def read(self, name: str, offset: int = 0) -> bytes:
        stream = self._fs.open(self._resolve(name))
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raise FileExistsError if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._resolve(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            renamed = not self._fs.exists(target_path) and self._fs.rename(
                temp_path, target_path
            )
        except Py4JJavaError:
            if not self._fs.exists(target_path):
                raise
            renamed = False
        if not renamed:
            self._fs.delete(temp_path, False)
            raise FileExistsError(self / name)


class OwnFolder(Folder):
    """A randomly named folder that is private to one run, and therefore the only kind that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")

    def hand_over(self, name: str, path: str) -> None:
        """Move an entry to its final `path` on the same file system."""
        target_path = self._hadoop_path(path)
        if not (
            self._fs.mkdirs(target_path.getParent())
            and self._fs.rename(self._resolve(name), target_path)
        ):
            raise OSError(f"{self / name} could not be moved to {path}")

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)
        self._fs.cancelDeleteOnExit(self._hadoop_path(self.path))

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. The folder must already exist."""
        self._fs.deleteOnExit(self._hadoop_path(self.path))
