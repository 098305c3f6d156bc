"""A partitioned Parquet table with incremental upserts whose cost scales with the changed data."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    equal_null,
    expr,
    get,
    isnull,
    lit,
    rank,
)

from rollbook.operators.joins import union_by_name
from rollbook.operators.partitions import spread
from rollbook.operators.sieves import split_by_bloom_filter
from rollbook.session import shuffle_partitions
from rollbook.storage import files
from rollbook.storage.buckets import BucketSpec
from rollbook.storage.scratch import materialized


@dataclass
class _CommitState:
    """The last committed ``batch`` ID, and the first and next part numbers of each bucket."""

    first: list[int]
    next: list[int]
    slots: int
    batch: int = -1
    writes: int = 0

    def is_full(self, bucket: int) -> bool:
        """Return whether the bucket's only free slot is the one reserved for compaction."""
        return self.next[bucket] - self.first[bucket] == self.slots - 1

    def parts(
        self, buckets: Iterable[int], part_slice: slice = slice(None)
    ) -> list[str]:
        """Return the directories of the given buckets' active parts, oldest first."""
        return [
            f"bucket={bucket}/slot={part % self.slots}"
            for bucket in buckets
            for part in range(self.first[bucket], self.next[bucket])[part_slice]
        ]


@dataclass(frozen=True)
class UpsertTable:
    """A bucketed merge-on-read table that returns the latest rows for each key.

    Each batch adds a part to every bucket it affects. A bucket with too many parts is compacted
    into one part and the freed directories are reused, so storage does not grow with history.
    Readers only see committed batches, and a replayed batch is skipped, which gives a restarted
    stream exactly-once semantics. Only a single writer is supported, and a read whose files are
    invalidated by a concurrent compaction fails and must be retried.

    Attributes:
        schema: The table schema as a DDL string.
        key: The upsert key. A batch replaces all earlier rows of its keys. Nulls compare as equal.
        bucket_by: The key columns to bucket by. Defaults to the whole key.
        buckets: The bucket count for a new table. Defaults to the number of shuffle partitions.
        max_parts: Parts per bucket that trigger compaction in a new table. Must be at least 2.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    bucket_by: Sequence[str] = ()
    buckets: int | None = None
    max_parts: int = 16

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        state = self._progress()
        return self._current(state, range(len(state.next))).drop("_batch")

    def read_clustered(self) -> DataFrame:
        """Like :meth:`read`, with one shuffle that a groupBy on the bucket columns can reuse."""
        state = self._progress()
        df = self._scan(state.parts(range(len(state.next))))
        return self._newest(spread(df, *self._buckets(state).key)).drop("_batch")

    def lookup(self, keys_df: DataFrame, where: Column | None = None) -> DataFrame:
        """Return the current rows matching ``keys_df``, which must include the bucket columns.

        Only the matching buckets are read. ``where`` is pushed down to the scan, so it can skip old
        files. Once it is true for a key's rows, it must be true for all their later versions.
        """
        state = self._progress()
        df = self._scan(state.parts(self._buckets(state).touched_by(keys_df)))
        df = df if where is None else df.filter(where)
        return self._newest(_join_on_keys(df, keys_df, "left_semi")).drop("_batch")

    def gather(
        self, df: DataFrame, keys: Sequence[str], where: Column | None = None
    ) -> DataFrame:
        """Union ``df`` with the current rows that match on ``keys``, flagged by ``is_stored``.

        ``keys`` must be a subset of the table key that includes the bucket columns. See
        :meth:`lookup` for ``where``. A single shuffle covers matching, selecting the latest
        versions and any downstream grouping. ``df`` is evaluated several times.
        """
        state = self._progress()
        stored_df = self._scan(state.parts(self._buckets(state).touched_by(df)))
        candidates_df, _ = split_by_bloom_filter(
            stored_df if where is None else stored_df.filter(where), df, keys
        )
        is_new = isnull("_batch")
        is_latest = col("_batch") == F.max("_batch").over(Window.partitionBy(*self.key))
        is_matched = bool_or(is_new).over(Window.partitionBy(*keys))
        return (
            spread(union_by_name(df, candidates_df), *keys)
            .withColumns(
                {"is_stored": ~is_new, "_wanted": is_new | (is_latest & is_matched)}
            )
            .filter("_wanted")
            .drop("_batch", "_wanted")
        )

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return self._progress().batch + 1

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert ``df``, replacing rows with the same keys. Usable as a ``foreachBatch`` callback.

        Raises:
            ValueError: A later batch is already committed, e.g. because a checkpoint was lost.
        """
        state = self._progress()
        if state.batch > batch_id:
            raise ValueError(
                f"{self.folder} is ahead of batch {batch_id}; was its checkpoint lost?"
            )
        # Streaming state only advances when a batch is computed, so compute replayed batches too.
        with materialized(df) as updates_df:
            if state.batch < batch_id:
                affected_buckets = self._buckets(state).touched_by(updates_df)
                if full_buckets := [
                    bucket for bucket in affected_buckets if state.is_full(bucket)
                ]:
                    self._fold(full_buckets, state)
                state.batch = batch_id
                self._write(updates_df, affected_buckets, state)

    def merge(
        self, df: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``combine`` to ``df`` and the stored rows with the same keys; upsert the result.

        ``combine`` must reduce each key to one row with the same schema, e.g. a sum or minimum.
        ``df`` is shuffled as is, so pre-aggregate it if the keys may be skewed.
        """
        if self.next_batch() == 0:
            self.upsert(combine(spread(df, *self.key)), batch_id)
            return
        with materialized(df) as incoming_df:
            self.upsert(
                combine(self.gather(incoming_df, self.key).drop("is_stored")), batch_id
            )

    def _buckets(self, state: _CommitState) -> BucketSpec:
        return BucketSpec(self.bucket_by or self.key, len(state.next))

    def _scan(self, parts: list[str]) -> DataFrame:
        schema = f"{self.schema}, _batch bigint"
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_batch"))
        )
        return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")

    def _current(self, state: _CommitState, buckets: Sequence[int]) -> DataFrame:
        # A bucket's oldest part is by far its largest, so anti-join it to avoid sorting it.
        base_df = self._scan(state.parts(buckets, slice(1)))
        updates_df = self._scan(state.parts(buckets, slice(1, None)))
        unchanged_df = _join_on_keys(base_df, updates_df.select(*self.key), "left_anti")
        return unchanged_df.unionByName(self._newest(updates_df))

    def _fold(self, buckets: list[int], state: _CommitState) -> None:
        snapshot_df = self._current(state, buckets)
        for bucket in buckets:
            state.first[bucket] = state.next[bucket]
        self._write(snapshot_df, buckets, state)

    def _write(self, df: DataFrame, buckets: list[int], state: _CommitState) -> None:
        """Overwrite each bucket's next slot, which no reader uses, then commit the new parts."""
        next_slots = expr(
            f"array({', '.join(str(part % state.slots) for part in state.next)})"
        )
        (
            self._buckets(state)
            .arrange(df.withColumn("_batch", lit(state.batch).cast("long")))
            .withColumn("slot", get(next_slots, "bucket"))
            .write.partitionBy("bucket", "slot")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.folder, mode="overwrite")
        )
        for bucket in buckets:
            state.next[bucket] += 1
        state.writes += 1
        # Alternate between two commit files so that one stays intact if the job crashes mid-write.
        path = self._progress_files()[state.writes % 2]
        files.write_bytes(self.spark, path, json.dumps(asdict(state)).encode())

    def _progress(self) -> _CommitState:
        num_buckets = self.buckets or shuffle_partitions(self.spark)
        states = [
            _CommitState([0] * num_buckets, [0] * num_buckets, self.max_parts + 1)
        ]
        for path in self._progress_files():
            if files.exists(self.spark, path):
                with suppress(json.JSONDecodeError):
                    states.append(
                        _CommitState(**json.loads(files.read_bytes(self.spark, path)))
                    )
        return max(states, key=lambda state: state.writes)

    def _progress_files(self) -> list[str]:
        return [f"{self.folder}/_progress-{index}.json" for index in range(2)]


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    conditions = [equal_null(name, f"_{name}") for name in keys_df.columns]
    return df.join(
        keys_df.toDF(*(f"_{name}" for name in keys_df.columns)), conditions, how
    )
