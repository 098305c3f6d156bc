"""Scratch space in the cluster's shared checkpoint folder.

Intermediate tables are written there instead of being cached, so they survive executor loss.
Each application uses its own subfolder, which is deleted on exit.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rollbook.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_lock = Lock()
_scratch_folders: dict[str, TemporaryFolder] = {}
_materialized_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir()).path)
    return context.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    with _scratch_lock:
        parent = get_checkpoint_folder(spark)
        if parent not in _scratch_folders:
            _scratch_folders[parent] = TemporaryFolder(spark, parent)
        return _scratch_folders[parent]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_get_scratch_folder(spark).path}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, truncating their lineage.

    Parquet enables column pruning downstream. It also gives the planner accurate size statistics,
    so a summary of a large table is broadcast only if it is small. ``compression`` overrides the
    session's codec.
    """
    spark = rows.sparkSession
    folder = _get_scratch_folder(spark)
    name = f"table-{uuid4().hex}"
    rows.write.parquet(f"{folder.path}/{name}", compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/{name}")
    _materialized_tables[materialized_df] = folder, name
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`, ignoring any others."""
    for df in dfs:
        if df in _materialized_tables:
            folder, name = _materialized_tables.pop(df)
            folder.remove(name)


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, then drop ``previous_df``, the previous iteration's result."""
    materialized_df = materialize(rows)
    drop_materialized(previous_df)
    return materialized_df


@contextmanager
def materialized(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for a ``with`` block only, so streams do not fill up scratch space."""
    materialized_df = materialize(rows, compression)
    try:
        yield materialized_df
    finally:
        drop_materialized(materialized_df)
