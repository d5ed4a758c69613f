"""Helpers for small metadata files on any file system that Spark supports."""

import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A path accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def modified_millis(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def qualified(self) -> str:
        """Return the fully qualified path as Spark reports it: absolute and including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def bare(self) -> str:
        """Return the absolute path without the scheme and host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else ()
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self):
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value) -> None:
        """Atomically create a JSON file. An existing file is never overwritten."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def rename_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"{target.path} was written by another job")

    def remove(self) -> None:
        """Recursively delete this path. Only use this on directories the caller created."""
        self._system.delete(self._path, True)
