"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a Hadoop glob pattern."""
        if not (statuses := self._files.globStatus(self._resolve(pattern))):
            return []
        # Join the paths in the JVM so the number of Py4J calls does not grow with the listing.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI on this directory's file system."""
        return self._files.makeQualified(self._to_path(path)).toString()

    def make(self, name: str) -> None:
        """Create an empty directory."""
        self._files.mkdirs(self._resolve(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically. The file must not already exist."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        target = self._resolve(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._resolve(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def _resolve(self, name: str):
        return self._to_path(f"{self.path}/{name}")
