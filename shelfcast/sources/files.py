"""File system helpers for any storage that Spark can access."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def is_folder(self) -> bool:
        """Return whether this path is an existing folder."""
        return self._file_system().isDirectory(self._hadoop_path())

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.is_folder():
            return []
        entries = self._file_system().listStatus(self._hadoop_path())
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._file_system().open(self._hadoop_path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically write ``text`` to this file, which must not already exist."""
        file_system = self._file_system()
        target = self._hadoop_path()
        temp_path = target.suffix(f".{uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(target) or not file_system.rename(temp_path, target):
            raise FileExistsError(f"{self.path} was written by another job")

    def create_folder(self) -> None:
        """Create this folder, which must not already exist."""
        file_system = self._file_system()
        folder = self._hadoop_path()
        if file_system.exists(folder):
            raise FileExistsError(self.path)
        file_system.mkdirs(folder)

    def rename(self, target: "Location") -> None:
        """Move this file to ``target``, which must not already exist."""
        file_system = self._file_system()
        target_path = target._hadoop_path()
        if file_system.exists(target_path) or not file_system.rename(
            self._hadoop_path(), target_path
        ):
            raise OSError(f"{self.path} could not be renamed to {target.path}")

    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Location):
    """A uniquely named temporary folder, created on instantiation.

    This is the only location type that supports deletion. It is deleted on application exit
    unless removed earlier.
    """

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid4().hex}").path)
        self.create_folder()
        self._file_system().deleteOnExit(self._hadoop_path())

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._file_system().delete(self._hadoop_path(), True)
