"""Small-file I/O on any file system available to the session. This module never deletes files."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._handle).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory, failing if it already exists."""
        temp_file = self.draft()
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.publish_as(self / name)

    def draft(self) -> "Location":
        """Return a unique temporary path in this directory that readers ignore."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def publish_as(self, target: "Location") -> None:
        """Rename this temporary path to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise FileExistsError(f"Another writer has created {target.path}.")
