"""Small metadata files on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Never deletes or overwrites."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root)

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, including its scheme."""
        return self._root.toUri().toASCIIString()

    def create(self) -> None:
        """Create the directory, which must not already exist."""
        if self._files.exists(self._root):
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._root)

    def holds(self, name: str) -> bool:
        """Return whether the named file exists."""
        return self._files.exists(self._new_path(self._root, name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, if any."""
        matches = self._files.globStatus(self._new_path(self._root, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = self._new_path(self._root, f".pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._new_path(self._root, name)
        ):
            raise FileExistsError(f"Another writer has published {self.uri}/{name}")
