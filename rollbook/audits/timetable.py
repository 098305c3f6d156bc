"""Data quality checks on the timetable, covering both past and future lessons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    last,
    lit,
    struct,
    when,
    zeroifnull,
)

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import parse_date, parse_epoch_minutes
from rollbook.operators.joins import skew_join
from rollbook.plans import rules
from rollbook.sources.schemas import CLASS_KEY, CLASSES, LESSONS, STAFF_KEY
from rollbook.sources.warehouse import Source, open_warehouse
from rollbook.storage.scratch import materialize


def timetable_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find classes whose timetable does not match their plan, which distorts inferred attendance.

    Counts missing and duplicate lesson numbers, rows outside the planned range, rows without a
    valid date, and lesson numbers dated before the nearest lower number that has a date.
    """
    warehouse = open_warehouse(spark, source)
    planned_counts = (
        warehouse[CLASSES]
        .groupBy(*CLASS_KEY)
        .agg(greatest(F.max("total_cuc_cnt"), lit(0)).alias("planned"))
    )
    lesson_stats = (
        warehouse[LESSONS]
        .withColumn("day", parse_date(col("cuc_date")))
        .groupBy(*CLASS_KEY, "cuc_no")
        .agg(
            count("*").alias("rows"),
            count("day").alias("dated"),
            F.min("day").alias("day"),
        )
    )
    prior_window = (
        Window.partitionBy(*CLASS_KEY)
        .orderBy("cuc_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_number = isnotnull("cuc_no")
    row_count = col("rows")
    in_plan = col("cuc_no").between(1, col("planned"))
    issue_counts = {
        "missing_numbers": col("planned") - count_if(in_plan),
        "repeated_numbers": count_if(has_number & (row_count > 1)),
        "stray_rows": zeroifnull(F.sum(when(in_plan, 0).otherwise(row_count))),
        "undated_rows": zeroifnull(F.sum(row_count - col("dated"))),
        "reversals": count_if(col("day") < col("day_before")),
    }
    return (
        planned_counts.join(lesson_stats.hint("merge"), list(CLASS_KEY), "left")
        .withColumn(
            "day_before", last(when(has_number, col("day")), True).over(prior_window)
        )
        .groupBy("city_id", "cla_id", "planned")
        .agg(*(expr.alias(name) for name, expr in issue_counts.items()))
        .filter(greatest(*issue_counts) > 0)
    )


def teacher_timetable_clashes(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find pairs of overlapping lessons scheduled for the same teacher.

    Start times are bucketed by lesson duration, and each lesson is joined only to its own bucket
    and the next. The join scales with the number of clashes, not the teacher's total lesson count.
    """
    duration = config.lesson_minutes
    lessons = materialize(
        rules.timed_lessons(open_warehouse(spark, source))
        .filter(isnotnull("tea_id"))
        .select(*STAFF_KEY, "cuc_id", "start")
        .distinct()
        .withColumn("minute", parse_epoch_minutes("start"))
    )
    bucket = floor(col("minute") / duration)
    lesson = struct("minute", "cuc_id", "start")
    first_lessons = lessons.select(
        *STAFF_KEY,
        lesson.alias("first"),
        explode(array(bucket, bucket + 1)).alias("slot"),
    )
    second_lessons = lessons.select(
        *STAFF_KEY, lesson.alias("second"), bucket.alias("slot")
    )
    first, second = col("first"), col("second")
    overlap_minutes = duration - (second.minute - first.minute)
    return (
        skew_join(first_lessons, second_lessons, [*STAFF_KEY, "slot"])
        .filter(
            (first < second) & (first.cuc_id != second.cuc_id) & (overlap_minutes > 0)
        )
        .select(
            "city_id",
            "tea_id",
            first.cuc_id.alias("first_cuc_id"),
            first.start.alias("first_start"),
            second.cuc_id.alias("second_cuc_id"),
            second.start.alias("second_start"),
            overlap_minutes.cast("int").alias("overlap_minutes"),
        )
    )
