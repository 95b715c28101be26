"""File utilities for any Hadoop-compatible file system available to Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


class _HadoopHandles:
    """JVM handles, cached because resolving one usually takes more Py4J calls than using it."""

    def __init__(self, sc: SparkContext):
        apache = sc._jvm.org.apache
        self.settings = sc._jsc.hadoopConfiguration()
        self.path = apache.hadoop.fs.Path
        self.paths_of = apache.hadoop.fs.FileUtil.stat2Paths
        self.array_text = apache.commons.lang3.ArrayUtils.toString


_hadoop = lru_cache(maxsize=1)(_HadoopHandles)


class Location:
    """A file or directory, identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = _hadoop(spark.sparkContext)
        self._path = self._hadoop.path(str(path))
        self._fs = self._path.getFileSystem(self._hadoop.settings)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as one string, "{dir/a,dir/b}", to avoid a Py4J call per entry.
        listing = self._hadoop.array_text(
            self._hadoop.paths_of(self._fs.listStatus(self._path))
        )
        return sorted(
            f",{listing[1:-1]}".split(f",{self.qualified().rstrip('/')}/")[1:]
        )

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"another writer has created {self.qualified()}")

    def move_to(self, path: str) -> None:
        """Move this file or directory to ``path``, which must not already exist."""
        target = Location(self._spark, path)
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"{self.qualified()} cannot be moved to {target.qualified()}")

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when Spark exits."""
        temp_dir = Location(
            self._spark, f"{self.qualified()}/{prefix}-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir.qualified()

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[str]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        temp_dir = Location(
            self._spark, f"{self.qualified()}/{prefix}-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(temp_dir._path)
        try:
            yield temp_dir.qualified()
        finally:
            self._fs.delete(temp_dir._path, True)
