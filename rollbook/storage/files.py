"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, overwriting it if it exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


class TemporaryFolder:
    """A uniquely named folder under ``parent`` that is deleted when the application exits.

    This is the only place where the library deletes files.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/rollbook-{uuid4().hex}"
        make_folder(spark, self.path)
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.deleteOnExit(self._location)

    def remove(self, name: str) -> None:
        """Delete one file or subfolder immediately."""
        self._file_system.delete(self._location.suffix(f"/{name}"), True)

    def close(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move or rename a file or folder within the same file system."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_path(spark, destination)[1]):
        raise OSError(f"could not move {path} to {destination}")
