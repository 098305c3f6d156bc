"""Shared streaming infrastructure: file sources, checkpoints and output tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollbook.session import run_concurrently
from rollbook.sources.schemas import SCHEMAS
from rollbook.sources.warehouse import Warehouse
from rollbook.storage import files
from rollbook.storage.scratch import new_scratch_path

MAX_BYTES_PER_BATCH = 16 * 1024**3
REPLAY_BATCHES = 3

# Streams accept arbitrarily late rows, so keep their state on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A configured stream writer and a function to ``read`` the table it maintains."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def appending(cls, df: DataFrame, folder: str) -> LiveTable:
        """Append a stream's rows to Parquet files, exactly once."""
        table_path = f"{folder}/table"
        writer = df.writeStream.options(
            path=table_path, checkpointLocation=f"{folder}/checkpoint"
        )
        reader = df.sparkSession.read.schema(df.schema)
        return cls(
            df.sparkSession,
            writer.format("parquet"),
            lambda: reader.parquet(table_path),
        )

    @classmethod
    def updating(
        cls,
        df: DataFrame,
        folder: str,
        process_batch: Callable[[DataFrame, int], None],
        read: Callable[[], DataFrame],
    ) -> LiveTable:
        """Pass each batch's new or updated rows to ``process_batch``, which must be idempotent."""
        writer = df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        return cls(
            df.sparkSession,
            writer.outputMode("update").foreachBatch(process_batch),
            read,
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Poll for new files every ``interval``; if omitted, process the available files and stop.

        Applies any :data:`STATE_SETTINGS` that are not already set on the session.
        """
        for name, value in STATE_SETTINGS.items():
            if self.spark.conf.get(name, None) is None:
                self.spark.conf.set(name, value)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return self.writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start().awaitTermination()


def with_streams(
    warehouse: Warehouse,
    landing_dir: str,
    tables: Sequence[str],
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> Warehouse:
    """Return the warehouse with ``tables`` as Parquet streams from ``<landing_dir>/<table>``."""

    def read_stream(table: str) -> DataFrame:
        files.make_folder(warehouse.spark, f"{landing_dir}/{table}")
        return (
            warehouse.spark.readStream.schema(SCHEMAS[table])
            .options(recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_batch)
            .parquet(f"{landing_dir}/{table}")
        )

    return warehouse.with_tables({table: read_stream(table) for table in tables})


def replay(
    warehouse: Warehouse,
    tables: Sequence[str],
    job: Callable[[Warehouse, str], LiveTable],
    deliveries: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored ``tables`` through a streaming job in scratch space and return its output.

    Rows are split, in their stored order, into ``deliveries`` batches of files. The job resumes
    from its checkpoint for each batch, as it would under a scheduler. The result is what the live
    table would contain if it had been running from the start.
    """
    spark = warehouse.spark
    scratch_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    landing_dir = f"{scratch_dir}/landing"

    def stage_batches(table: str) -> list[list[str]]:
        df = warehouse[table]
        path = f"{staging_dir}/{table}"
        df.write.option("maxRecordsPerFile", df.count() // deliveries + 1).parquet(path)
        parts = [
            name for name in files.children(spark, path) if name.endswith(".parquet")
        ]
        bounds = [len(parts) * index // deliveries for index in range(deliveries + 1)]
        return [
            [f"{table}/{name}" for name in parts[start:end]]
            for start, end in pairwise(bounds)
        ]

    batches_per_table = run_concurrently(
        spark, *(partial(stage_batches, table) for table in tables)
    )
    live_table = job(
        with_streams(warehouse, landing_dir, tables), f"{scratch_dir}/output"
    )
    for batch_files in zip(*batches_per_table, strict=True):
        for part in chain(*batch_files):
            files.move(spark, f"{staging_dir}/{part}", f"{landing_dir}/{part}")
        live_table.catch_up()
    return live_table.read()
