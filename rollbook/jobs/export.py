"""Export each student's class history as JSON for the retrospective page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, transform

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.plans.attendance import Attendance
from rollbook.sources.schemas import SEAT_KEY, STUDENT_KEY
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.scratch import new_scratch_path

EXPORT_NAME = "student_timelines"
TIMELINE_SCHEMA = (
    "city_id string, stu_id string, lessons bigint, "
    "classes array<struct<cla_id: string, first_time: string, last_time: string, lessons: bigint>>"
)


def timelines(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    """Build one nested record per student, with their classes sorted by first lesson time."""
    seats = (
        Attendance.of(warehouse, config)
        .identified()
        .per_booking(first_time=F.min("class_time"), last_time=F.max("class_time"))
        .groupBy(*SEAT_KEY)
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("lessons").alias("lessons"),
        )
    )
    sort_struct = struct("first_time", "cla_id", "last_time", "lessons")
    sorted_seats = sort_array(collect_list(sort_struct))
    fields = ("cla_id", "first_time", "last_time", "lessons")
    classes = transform(
        sorted_seats, lambda seat: struct(*(seat[f].alias(f) for f in fields))
    )
    return (
        seats.groupBy(*STUDENT_KEY)
        .agg(F.sum("lessons").alias("lessons"), classes.alias("classes"))
        .select("city_id", "stu_id", "lessons", "classes")
    )


def read_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export in ``folder`` using :data:`TIMELINE_SCHEMA`."""
    reader = spark.read.schema(TIMELINE_SCHEMA)
    return reader.json(
        f"{folder}/{EXPORT_NAME}", mode="FAILFAST", recursiveFileLookup=True
    )


def student_timeline_export(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Export the :func:`timelines` to ``<folder>/student_timelines`` and read them back.

    The output is UTF-8 JSON Lines, partitioned as ``branch=<city_id>``. Each record also includes
    ``city_id``, so readers do not need to parse partition paths. A rerun overwrites the export and
    leaves the rest of ``folder`` untouched.
    """
    folder = folder or new_scratch_path(spark, "timelines")
    (
        timelines(open_warehouse(spark, source, validate=True), config)
        .withColumn("branch", col("city_id"))
        # Rebalance to write one file per small branch and split large branches across tasks.
        .hint("rebalance", "branch")
        .write.partitionBy("branch")
        .option("partitionOverwriteMode", "static")
        .json(
            f"{folder}/{EXPORT_NAME}",
            mode="overwrite",
            encoding="UTF-8",
            ignoreNullFields=False,
        )
    )
    return read_timelines(spark, folder)
