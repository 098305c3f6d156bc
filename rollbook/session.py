"""Spark session defaults and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# These settings affect only performance and scalability, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A single report generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended :data:`SETTINGS`, overridden by ``settings``."""
    builder = SparkSession.builder.appName("rollbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as a proxy for job size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised. The jobs inherit the caller's
    job group and scheduler pool, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
