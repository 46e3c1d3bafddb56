"""Marker files and directory listings on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Does not read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _resolve(self, name: str = ""):
        path = self._java("org.apache.hadoop.fs.Path")(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def create_transient(self, name: str) -> "Folder":
        """Create a subfolder that is deleted on application exit. Raises if it already exists."""
        file_system, path = self._resolve(name)
        if file_system.exists(path):
            raise FileExistsError(path.toString())
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return self / name

    @contextmanager
    def temporary(self, name: str) -> Iterator["Folder"]:
        """Create a subfolder that is deleted on context exit. Raises if it already exists."""
        folder = self.create_transient(name)
        try:
            yield folder
        finally:
            file_system, path = folder._resolve()
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        entries = file_system.listStatus(
            path, self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        )
        # Fetch the paths from the JVM as a single string to avoid a Py4J round trip per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
        )

    def has(self, name: str) -> bool:
        file_system, path = self._resolve(name)
        return file_system.exists(path)

    def has_folder(self, name: str) -> bool:
        file_system, path = self._resolve(name)
        return file_system.isDirectory(path)

    def move_to(self, target: "Folder") -> None:
        """Rename this folder within its file system. The target must not exist yet."""
        (file_system, path), (_, new_path) = self._resolve(), target._resolve()
        file_system.mkdirs(new_path.getParent())
        if file_system.exists(new_path) or not file_system.rename(path, new_path):
            raise FileExistsError(f"{self.path} cannot be moved to {target.path}")

    def write(self, name: str, text: str = "") -> None:
        """Write a small file. Creating an empty file is atomic on every file system, so it is safe as a marker."""
        file_system, path = self._resolve(name)
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self, name: str) -> str:
        file_system, path = self._resolve(name)
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
