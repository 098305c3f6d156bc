"""Read and write binary files on shared storage from Spark tasks.

Tasks access storage through Arrow, which supports local and mounted folders, HDFS, S3, GCS and
Azure. A file gets its final name only once complete, so failed or duplicate task attempts are safe.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from os import fspath
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from rollbook.llm.corpus import Folder
from rollbook.storage import files

BUFFER_BYTES = 1 << 20

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_QUALIFIED_PATH = re.compile(
    r"(?P<scheme>[^:/]+):(//(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)


def create_output_folder(spark: SparkSession, folder: Folder) -> str:
    """Create an output folder and return its fully qualified path for use in tasks.

    Raises:
        FileExistsError: The folder is not empty. Its contents are left unchanged.
    """
    path = files.qualify_path(spark, fspath(folder))
    if files.children(spark, path):
        raise FileExistsError(f"{path} is not empty")
    files.make_folder(spark, path)
    return path


def open_file(path: str) -> pa.NativeFile:
    """Open a file by its fully qualified path for random-access reads."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, and rename it on success."""
    file_system, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    try:
        with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    parts = _QUALIFIED_PATH.fullmatch(path)
    scheme = _ARROW_SCHEMES.get(parts["scheme"], parts["scheme"])
    return FileSystem.from_uri(
        f"{scheme}://{parts['authority'] or ''}{quote(parts['path'])}"
    )
