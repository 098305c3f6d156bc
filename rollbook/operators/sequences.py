"""Operators for ordered rows and intervals per key, and for replicating rows by count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    struct,
)

COPIES_PER_CHUNK = 10_000


def pair_consecutive_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str], period: Column
) -> DataFrame:
    """Pair each key's consecutive rows by ``order``, as structs ``earlier`` and ``later``.

    Works like ``lag`` without sorting a whole key in one task. ``period`` (e.g. a month) must be
    non-decreasing in ``order``. Pairs within a period are computed per key and period; pairs that
    cross a period boundary use only the first and last row of each period.
    """
    period_window = Window.partitionBy(*key, "_period").orderBy("later")
    records = df.select(*key, period.alias("_period"), struct(*order).alias("later"))
    intra_period_pairs = records.select(
        *key, lag("later").over(period_window).alias("earlier"), "later"
    )

    key_window = Window.partitionBy(*key).orderBy("_period")
    boundary_pairs = (
        records.groupBy(*key, "_period")
        .agg(F.min("later").alias("later"), F.max("later").alias("_last"))
        .select(*key, lag("_last").over(key_window).alias("earlier"), "later")
    )
    return intra_period_pairs.unionByName(boundary_pairs).filter(
        col("earlier").isNotNull()
    )


def make_intervals_disjoint(
    df: DataFrame, key: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Trim each key's closed integer intervals to remove overlaps while preserving coverage.

    Empty intervals and those with a null bound are dropped. Only the longest interval per start
    value reaches the window, so the window size does not grow with a key's row count.
    """
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy(start_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_non_empty = col(start_col) <= col(end_col)
    return (
        df.filter(is_non_empty)
        .groupBy(*key, start_col)
        .agg(F.max(end_col).alias(end_col))
        .withColumn(
            start_col, greatest(start_col, F.max(end_col).over(preceding_window) + 1)
        )
        .filter(is_non_empty)
    )


def explode_interval_deltas(start_col: str, end_col: str, at: str, step: str) -> Column:
    """Explode a closed interval into two deltas: +1 at its start and -1 just after its end.

    ``at`` and ``step`` name the output position and delta columns. The running sum of the deltas
    counts the intervals that cover each position, without expanding any of them.
    """
    return inline(
        array(
            struct(col(start_col).alias(at), lit(1).alias(step)),
            struct((col(end_col) + 1).alias(at), lit(-1).alias(step)),
        )
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Counts are split into chunks and repartitioned first, so a row with a very large count creates
    neither a huge array nor a skewed partition.
    """
    count = col(count_col).cast("long")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_size = least(lit(chunk), count - col("_done"))
    return (
        df.filter(count > 0)
        .withColumn("_done", explode(sequence(lit(0), count - 1, lit(chunk))))
        .repartition(num_partitions)
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(count_col, "_done", "_copy")
    )
