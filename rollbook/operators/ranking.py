"""Exact ranking within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from rollbook.operators.partitions import estimate_partitions
from rollbook.storage.scratch import materialize


def add_row_number(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    data_type: str = "int",
) -> DataFrame:
    """Add column ``name`` with the 1-based row number per ``within`` group, sorted by ``order``.

    Equivalent to ``row_number()`` over a window, but avoids sorting each group in a single task.
    Rows are range-partitioned evenly, regardless of group size or ties. A row's number is its
    position among its group's rows in the partition, plus the group's row count in preceding
    partitions.

    The sorted rows are materialized because range boundaries are sampled and positions must stay
    stable if an executor is lost. This function therefore evaluates ``df`` eagerly.
    """
    # Use the input partition id as the last sort key so even exact duplicates can span partitions.
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(estimate_partitions(df), *within, *order, "_origin")
        .sortWithinPartitions(*within, *order, "_origin")
        .select(
            *df.columns,
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_position"),
        ),
        compression="zstd",
    )
    join_key = struct("_slice", *within).alias("_run")
    group_window = Window.partitionBy(*within).orderBy("_slice")
    preceding_count = F.sum("_size").over(group_window) - col("_size")
    offsets = (
        sorted_df.groupBy("_slice", *within)
        .agg(count("*").alias("_size"), F.min("_position").alias("_first"))
        .select(join_key, (preceding_count + 1 - col("_first")).alias("_shift"))
    )
    row_number = (col("_position") + col("_shift")).cast(data_type)
    return (
        sorted_df.select("*", join_key)
        .join(materialize(offsets), "_run")
        .select(*df.columns, row_number.alias(name))
    )


def top_n_per_group(
    df: DataFrame, within: Sequence[str], order: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top ``places`` rows of each group, with the row number in column ``place``.

    For limits up to 1,000, Spark also applies the limit before the shuffle, so a group's task
    receives at most ``places`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= places)
