"""Running this package's Python code inside Spark tasks, over Arrow and in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from pathlib import Path
from threading import Lock
from typing import TypeVar
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.storage import files
from rollbook.storage.scratch import new_scratch_path

T = TypeVar("T")

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "2m"
CHUNK_BYTES = 1 << 20
ROWS_PER_SLICE = 512
_BYTES_PER_VALUE = 64
_PACKAGE_DIR = Path(__file__).parents[1]

_upload_lock = Lock()
_prepared_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Send this library to the executors, once per application, so they need not install it.

    Unless the session says otherwise, rows also reach Python in small batches. A batch of texts is
    held on both sides and outside the heap, where Spark's default size would add up.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    context = spark.sparkContext
    with _upload_lock:
        if context.applicationId in _prepared_app_ids or not _PACKAGE_DIR.is_dir():
            return
        content = BytesIO()
        with ZipFile(content, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{new_scratch_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, content.getvalue())
        context.addPyFile(path)
        _prepared_app_ids.add(context.applicationId)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that uses this library."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``function`` as tuples, a few megabytes at a time."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunked(function(iter_rows(batches)), row_bytes):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), fields)
            ]
            yield pa.record_batch(columns, schema=fields)

    # Plans and logs show this name.
    convert.__name__ = getattr(function, "func", function).__name__
    return map_batches(rows, convert, schema)


def chunked(
    items: Iterable[T], size: Callable[[T], int], limit: int = CHUNK_BYTES
) -> Iterator[list[T]]:
    """Consecutive lists of ``items``, each closed as soon as its sizes add up to ``limit``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += size(item)
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def row_bytes(row: tuple) -> int:
    """Roughly the memory that a row takes."""
    return _BYTES_PER_VALUE * len(row) + sum(
        len(v) for v in row if isinstance(v, (str, bytes))
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as Python values."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_SLICE):
            columns = batch.slice(start, ROWS_PER_SLICE).columns
            yield from zip(*(column.to_pylist() for column in columns))
