"""Partition sizing helpers that keep task size bounded as the data grows.

Adaptive query execution (AQE) coalesces shuffle partitions by compressed size. It cannot know that
a join will fan out, or that a sort or aggregation will buffer every row. Such stages use these
helpers to set an explicit partition count, which Spark never lowers. For a join, Spark may raise
it to the session's shuffle partition count.
"""

from __future__ import annotations

from math import ceil
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import shuffle_partitions
from rollbook.storage import files

# A row of about ten bytes in Parquet takes hundreds of bytes once joined and sorted.
FILE_BYTES_PER_TASK = 4 * 1024**2
ROWS_PER_TASK = 500_000
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 8 * 1024**2

_FILE_SAMPLE_SIZE = 32


def estimate_partitions(*tables: DataFrame) -> int:
    """Estimate the partition count for ``tables`` from the size of their input files.

    If any table is not file-backed, the result is at least the shuffle partition count.
    """
    spark = tables[0].sparkSession
    sizes = [_estimate_file_bytes(table) for table in tables]
    tasks = _apply_min_parallelism(spark, sum(sizes) / FILE_BYTES_PER_TASK)
    return tasks if all(sizes) else max(tasks, shuffle_partitions(spark))


def estimate_partitions_for_rows(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count for a known number of narrow ``rows``."""
    return _apply_min_parallelism(spark, rows / ROWS_PER_TASK)


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition ``rows`` by ``key``, using :func:`estimate_partitions` for the partition count.

    Aggregations and windows that include ``key`` then need no further shuffle. There is no map-side
    aggregation, so this suits keys with few rows each, such as students, but not classes.
    """
    return rows.repartition(estimate_partitions(rows), *key)


def configure_small_splits(*tables: DataFrame) -> None:
    """Use input splits of :data:`SPLIT_BYTES` for ``tables`` and data materialized from them.

    A task that writes to more than 200 shuffle partitions buffers all its rows until it finishes,
    and Spark's default 128 MB split holds over ten million rows. The setting is session-wide and
    is not restored, because plans run lazily. It is left unchanged if already set or if every
    table fits in one split. A Parquet row group is never split.
    """
    spark = tables[0].sparkSession
    if (
        spark.conf.get(SPLIT_SETTING, None) is None
        and max(map(_estimate_file_bytes, tables)) > SPLIT_BYTES
    ):
        spark.conf.set(SPLIT_SETTING, SPLIT_BYTES)


def write_bounded_files(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new Parquet directory with at most :data:`ROWS_PER_TASK` rows per file.

    Spark would otherwise write 128 MB row groups, each read by one task regardless of split size.
    """
    rows.write.option("maxRecordsPerFile", ROWS_PER_TASK).parquet(path)


def _apply_min_parallelism(spark: SparkSession, tasks: float) -> int:
    return max(
        ceil(tasks),
        min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark)),
    )


def _estimate_file_bytes(table: DataFrame) -> float:
    """Return the total size of a table's input files, estimated from a sample if there are many."""
    paths = sorted(table.inputFiles())
    if not paths:
        return 0
    sampled_paths = paths[:: ceil(len(paths) / _FILE_SAMPLE_SIZE)]
    return len(paths) * fmean(
        files.size(table.sparkSession, unquote(path)) for path in sampled_paths
    )
