"""Historical snapshots of student lesson totals and effort, partitioned by report date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, greatest, lit, when

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import day_text
from rollbook.plans import rules
from rollbook.plans.attendance import Attendance
from rollbook.plans.students import with_effort_percentile
from rollbook.session import run_concurrently
from rollbook.sources.schemas import STUDENT_KEY
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.scratch import new_scratch_path

YEAR_ENDS_KEPT = 3

HISTORY_COLUMNS = {
    "as_of": "string",
    "city_id": "string",
    "stu_id": "string",
    "stu_curriculum_amounts": "bigint",
    "stu_strive_rank": "int",
    "stu_strive_ratio": "string",
}


def build_snapshots(
    warehouse: Warehouse, config: ReportConfig, days: Sequence[date]
) -> DataFrame:
    """Compute student lesson counts and effort as of each of ``days`` in one pass over the sources.

    A lesson counts once it has been held, its class has started and it has been booked.
    """
    latest_config = config.on(max(days))
    iso_dates = sorted({day.isoformat() for day in days})

    def explode_snapshot_dates(df: DataFrame, start_date: Column) -> DataFrame:
        return df.withColumn("as_of", explode(lit(iso_dates))).filter(
            start_date <= col("as_of")
        )

    effective_date = greatest("cla_s_date", "cuc_date")
    first_snapshot = coalesce(
        *(when(effective_date <= as_of, as_of) for as_of in iso_dates)
    )
    attendance = Attendance.of(warehouse, latest_config).per_booking(
        first_snapshot.alias("held_by")
    )
    lesson_counts = (
        explode_snapshot_dates(
            attendance, greatest("held_by", day_text("booking_time"))
        )
        .groupBy(*STUDENT_KEY, "as_of")
        .agg(F.sum("lessons").alias("lessons"))
    )
    branch_sizes = (
        explode_snapshot_dates(
            rules.active_students(warehouse, latest_config.as_of),
            day_text("create_time"),
        )
        .groupBy("as_of", "city_id")
        .agg(count("*").alias("city_stu_num"))
    )
    return (
        with_effort_percentile(lesson_counts, branch_sizes, within=["as_of", "city_id"])
        .withColumnRenamed("lessons", "stu_curriculum_amounts")
        .select(*HISTORY_COLUMNS)
    )


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the history table. Filters on ``as_of`` benefit from partition pruning."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in HISTORY_COLUMNS.items()
    )
    return spark.read.schema(schema).parquet(folder).select(*HISTORY_COLUMNS)


def student_snapshots_backfill(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    days: Sequence[date] = (),
    folder: str | None = None,
) -> DataFrame:
    """Backfill the history table for ``days`` using :func:`build_snapshots` and read it back.

    ``days`` defaults to the report date and the three preceding year ends. Each date overwrites its
    own partition, even if its snapshot is empty. Other partitions are left untouched.
    """
    year = config.as_of.year
    days = days or [
        *(date(year - n, 12, 31) for n in range(1, YEAR_ENDS_KEPT + 1)),
        config.as_of,
    ]
    folder = folder or new_scratch_path(spark, "history")
    snapshots = build_snapshots(
        open_warehouse(spark, source, validate=True), config, days
    )

    def write_partition(day: date) -> None:
        snapshot = snapshots.filter(col("as_of") == day.isoformat()).drop("as_of")
        snapshot.write.mode("overwrite").parquet(f"{folder}/as_of={day}")

    run_concurrently(spark, *(partial(write_partition, day) for day in set(days)))
    return read_history(spark, folder)
