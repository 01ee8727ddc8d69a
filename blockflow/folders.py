"""Small-file I/O and directory checks using the session's Hadoop file system configuration."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or local disk. Exposes no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def has_data(self) -> bool:
        """Return whether this directory has entries other than the hidden ones Spark ignores."""
        return bool(self._visible_entries())

    def data_names(self) -> list[str]:
        """List the names of the non-hidden entries in this directory."""
        return [entry.getPath().getName() for entry in self._visible_entries()]

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the path is in remote storage."""
        uri = self._file_system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file."""
        stream = self._file_system.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _visible_entries(self) -> Sequence[JavaObject]:
        return self._file_system.globStatus(self._new_path(self._path, "[^._]*")) or []


def claim_output_dir(spark: SparkSession, path: str, declaration: str) -> str:
    """Write or validate an output directory's marker file and return its `rows` subdirectory.

    Writers only overwrite files in that subdirectory. A directory with unmanaged files or a
    different declaration is rejected, so a mistyped path cannot cause data loss.
    """
    marker = Location(spark, f"{path}/_declaration")
    existing = marker.read_text()
    if not existing:
        if Location(spark, path).has_data():
            raise ValueError(
                f"{path} holds files that were not written by this library"
            )
        marker.write_text(declaration)
    elif existing != declaration:
        raise ValueError(f"{path} was created as {existing!r}, not as {declaration!r}")
    rows_path = f"{path}/rows"
    Location(spark, rows_path).make_folder()
    return rows_path
