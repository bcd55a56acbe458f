"""Basic file operations for jobs, on any Hadoop-compatible file system."""

import uuid
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession

# By default a file stream silently skips files that are a week older than the newest it has seen.
ANY_FILE_AGE = "1000000d"


class SharedPath:
    """A path on HDFS, an object store or local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which includes the file system and so resolves the same on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Transfer one string over Py4J, rather than an object reference for each of many thousands of entries.
        children = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = self._java("scala.Predef").genericWrapArray(children).mkString("\0")
        return [child.rpartition("/")[2] for child in listing.split("\0") if child]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = self.draft()
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)

    def draft(self) -> Self:
        """Return a unique temporary sibling path, dot-prefixed so that Spark's readers skip it."""
        parent, separator, name = self._location.rpartition("/")
        return type(self)(self.spark, f"{parent}{separator}.{name}-{uuid.uuid4().hex}")

    def rename(self, target: Self) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
