"""Audit the student report for excluded students and double-counted lessons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    equal_null,
    isnotnull,
    lit,
    when,
)

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.measures import hours
from rollbook.operators.joins import skew_join, union_by_name
from rollbook.plans import rules
from rollbook.plans.attendance import student_attendance
from rollbook.sources.schemas import CLASS_KEY, STUDENT_KEY, STUDENTS
from rollbook.sources.warehouse import Source, open_warehouse

# Report inclusion checks in evaluation order, mapped to the status assigned on failure.
_EXCLUSION_REASONS = {
    "active": "inactive",
    "booked": "no_enrolment",
    "eligible": "no_eligible_class",
    "attended": "no_lesson",
}


def student_report_coverage(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each student's report status: ``reported`` or the first exclusion reason."""
    warehouse = open_warehouse(spark, source)
    attendance = student_attendance(spark, warehouse, config)
    passed = lit(True)
    is_active = rules.is_active_student(config.as_of).eqNullSafe(passed)
    eligible_classes = attendance.classes.select(
        *CLASS_KEY, passed.alias("eligible")
    ).distinct()
    bookings = skew_join(attendance.bookings, eligible_classes, CLASS_KEY, "left")
    check_results = union_by_name(
        warehouse[STUDENTS].select(*STUDENT_KEY, is_active.alias("active")),
        bookings.select(*STUDENT_KEY, passed.alias("booked"), "eligible"),
        attendance.per_booking().select(*STUDENT_KEY, passed.alias("attended")),
    )
    failures = (
        when(~equal_null(name, passed), status)
        for name, status in _EXCLUSION_REASONS.items()
    )
    return (
        check_results.groupBy(*STUDENT_KEY)
        .agg(*(bool_or(name).alias(name) for name in _EXCLUSION_REASONS))
        .filter(isnotnull("active"))
        .select(
            "city_id", "stu_id", coalesce(*failures, lit("reported")).alias("status")
        )
    )


def double_counted_lessons(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find students whose lesson counts are inflated by duplicate or overlapping source rows."""
    excess_lessons = col("counted_lessons") - col("distinct_lessons")
    return (
        student_attendance(spark, source, config)
        .per_seat()
        .groupBy("city_id", "stu_id")
        .agg(
            F.sum("lessons").alias("counted_lessons"),
            F.sum("lesson_numbers").alias("distinct_lessons"),
            count_if(col("lessons") > col("lesson_numbers")).alias("affected_classes"),
        )
        .filter(excess_lessons > 0)
        .withColumn("excess_hours", hours(excess_lessons, config.lesson_hours))
    )
