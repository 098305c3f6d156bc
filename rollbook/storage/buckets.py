"""Hash bucketing, so that key lookups can avoid a full table scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from rollbook.storage.scratch import new_scratch_path


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hashes ``key`` values evenly into ``count`` buckets."""

    key: Sequence[str]
    count: int

    def column(self) -> Column:
        """Return the expression that computes a row's ``bucket``."""
        return pmod(xxhash64(*self.key), lit(self.count)).cast("int").alias("bucket")

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct bucket ids for the keys in ``df``."""
        return sorted(
            bucket for (bucket,) in df.select(self.column()).distinct().collect()
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add ``bucket`` and rebalance by it. Only very large buckets are split across tasks."""
        return df.select("*", self.column()).hint("rebalance", "bucket")

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in scratch space, partitioned by ``bucket`` for partition pruning."""
        bucketed_df = self.arrange(df)
        path = new_scratch_path(df.sparkSession, "buckets")
        bucketed_df.write.partitionBy("bucket").parquet(path)
        return df.sparkSession.read.schema(bucketed_df.schema).parquet(path)
