"""Metadata file I/O and directory listings on any file system that Spark can access."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder on HDFS, an object store or the local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def qualified_uri(self) -> str:
        """Return the absolute, URL-encoded URI, as Spark reports it for input files."""
        return Location(self.spark, self.qualified())._hadoop_path.toUri().toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_atomically(self, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        if self.exists() or not self._file_system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(f"{self.path} was created by another writer")

    def new_folder(self, prefix: str = "") -> "OwnFolder":
        """Create an empty subfolder with a unique name."""
        folder = OwnFolder(self.spark, (self / f"{prefix}{uuid.uuid4().hex}").path)
        self._file_system.mkdirs(folder._hadoop_path)
        return folder

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Location):
    """A folder that this run created with ``new_folder``. Only these folders may be deleted."""

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)
