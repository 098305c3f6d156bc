"""Range partitioning with boundaries computed before the shuffle.

``repartitionByRange`` recomputes every column for its sample and does not expose its boundaries.
Here sampling reads only the key, and the boundaries can be reused to co-partition a second table
or to sum a column per range.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, rand

from rollbook.session import shuffle_partitions

SAMPLES_PER_RANGE = 100
MIN_ROWS_PER_RANGE = 16


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of a non-null key, indexed from 0, with ``splitters`` as boundaries."""

    splitters: list[tuple]

    @classmethod
    def sample(cls, df: DataFrame, *key_cols: str, weight: str = "1") -> Self:
        """Sample ``key_cols`` for ranges of similar ``weight``, at most one per shuffle partition."""
        max_ranges = shuffle_partitions(df.sparkSession)
        row_weight = expr(weight)
        (total_weight,) = df.agg(F.sum(row_weight)).first()
        is_sampled = (
            rand(seed=0) * (total_weight or 0) / (max_ranges * SAMPLES_PER_RANGE)
            < row_weight
        )
        samples = sorted(map(tuple, df.filter(is_sampled).select(*key_cols).collect()))
        num_ranges = min(max_ranges, 1 + len(samples) // MIN_ROWS_PER_RANGE)
        return cls(
            sorted(
                {samples[n * len(samples) // num_ranges] for n in range(1, num_ranges)}
            )
        )

    def __len__(self) -> int:
        return len(self.splitters) + 1

    def number(self, *key_cols: Column | str) -> Column:
        """Return the index of the range that contains each key."""
        splitters = self.splitters

        @arrow_udf("int")
        def range_number(*columns: pa.Array) -> pa.Array:
            keys = zip(*(column.to_pylist() for column in columns))
            return pa.array([bisect_right(splitters, key) for key in keys], pa.int32())

        return range_number(*key_cols)

    def last_with_prefix(self, prefix: Column | str) -> Column:
        """Return the index of the last range whose first key column can start with ``prefix``."""
        boundaries = [splitter[0] for splitter in self.splitters]

        def find_last_range(key_prefix: str) -> int:
            return bisect_right(
                boundaries, key_prefix, key=lambda boundary: boundary[: len(key_prefix)]
            )

        @arrow_udf("int")
        def last_range_number(prefixes: pa.Array) -> pa.Array:
            return pa.array(map(find_last_range, prefixes.to_pylist()), pa.int32())

        return last_range_number(prefix)

    def partition(self, df: DataFrame, *key_cols: Column | str) -> DataFrame:
        """Add a ``range`` column to ``df`` and repartition with it as the partition id."""
        return df.withColumn("range", self.number(*key_cols)).repartitionById(
            len(self), "range"
        )
