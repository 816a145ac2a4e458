"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A folder or file, identified by a Spark-compatible path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return self.with_path(f"{self.path}/{name}")

    def with_path(self, path: str) -> Folder:
        return Folder(self._spark, path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def sibling(self, name: str) -> Folder:
        return self.with_path(self.path.removesuffix(self.name) + name)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def children(self) -> list[Folder]:
        """Return the entries visible to Spark readers, or an empty list for a missing folder."""
        if not self._file_system.isDirectory(self._hadoop_path):
            return []
        paths = self._paths_of(self._file_system.listStatus(self._hadoop_path))
        names = (path.rpartition("/")[2] for path in paths)
        return [self / name for name in names if not name.startswith(("_", "."))]

    def matches(self) -> list[Folder]:
        """Expand this path as a glob and return the matches with fully qualified URIs."""
        paths = self._paths_of(self._file_system.globStatus(self._hadoop_path))
        return [self.with_path(path) for path in paths]

    def move_to(self, target: Folder) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        self.rename(target)

    def rename(self, target: Folder) -> None:
        """Rename in one file system call, assuming ``target`` is absent and its parent exists."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _paths_of(self, statuses) -> list[str]:
        """Return the sorted paths of a listing, fetched in bulk to avoid per-file JVM calls."""
        if not statuses:
            return []
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(joined.split("\0"))

    @cached_property
    def _hadoop_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration())
