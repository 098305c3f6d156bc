"""The student retrospective report and its intermediate transformations.

Metrics are computed for every ``(city_id, stu_id)`` that has bookings, including deleted students,
unknown students and null ids. Only the final report is filtered to active students.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, struct, when

from rollbook.config import DEFAULT_CONFIG, ONLINE, ReportConfig
from rollbook.functions.dates import on_or_before, years_since
from rollbook.functions.measures import hours, mode_mask, mode_segment
from rollbook.functions.predicates import all_not_null
from rollbook.functions.text import clean_name, percent_label, report_id
from rollbook.operators.joins import is_broadcastable, lookup_join, skew_join
from rollbook.operators.partitions import configure_small_splits, estimate_partitions
from rollbook.operators.ranking import add_row_number
from rollbook.plans import rules
from rollbook.plans.attendance import Attendance
from rollbook.session import run_concurrently
from rollbook.sources.schemas import CLASS_KEY, STUDENT_KEY, STUDENTS, TEACHERS
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.database import Database
from rollbook.storage.scratch import materialize

# The published table is written by column position, so this order is part of the interface.
REPORT_COLUMNS = {
    "id": "string",
    "stu_id": "string",
    "stu_name": "string",
    "stu_register_time": "string",
    "city_id": "string",
    "city_name": "string",
    "stu_city_rank": "int",
    "stu_first_class_time": "string",
    "class_type": "string",
    "stu_first_class_venue_id": "string",
    "stu_first_class_venue_name": "string",
    "stu_first_class_teacher_id": "string",
    "stu_first_class_teacher_name": "string",
    "stu_first_class_subject_id": "string",
    "stu_first_class_subject_name": "string",
    "stu_study_years": "int",
    "stu_curriculum_amounts": "bigint",
    "stu_handout_numbers": "bigint",
    "stu_first_online_class_time": "string",
    "stu_study_time_amounts": "double",
    "stu_strive_ratio": "string",
}

# Lessons are ordered by time; the other fields are only deterministic tie-breakers.
_LESSON_ORDER = (
    "class_time",
    "cla_id",
    "tea_id",
    "venue_id",
    "venue_name",
    "subj_id",
    "subj_name",
)
_FIRST_LESSON_NAMES = {
    "class_time": "stu_first_class_time",
    "venue_id": "stu_first_class_venue_id",
    "venue_name": "stu_first_class_venue_name",
    "tea_id": "stu_first_class_teacher_id",
    "subj_id": "stu_first_class_subject_id",
    "subj_name": "stu_first_class_subject_name",
}


def memberships(warehouse: Warehouse, until: date | None) -> DataFrame:
    """Return distinct student-class memberships booked by ``until`` (no cutoff if ``None``)."""
    bookings = rules.bookings(warehouse, until)
    return bookings.select("stu_id", "city_id", "city_name", "cla_id").distinct()


def student_scope(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    work: Database | None = None,
) -> DataFrame:
    """Write class memberships as of the report date to the ``student_scope`` work table."""
    scope = memberships(open_warehouse(spark, source, validate=True), config.as_of)
    return (work or Database.scratch(spark)).replace("student_scope", scope)


def student_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Return all student-class memberships, regardless of booking date."""
    return memberships(open_warehouse(spark, source), until=None)


def student_profiles(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    """Return active student rows with cleaned names and calendar years since registration."""
    configure_small_splits(warehouse[STUDENTS])
    return rules.active_students(warehouse, config.as_of).select(
        "city_id",
        "city_name",
        "stu_id",
        clean_name("stu_real_name").alias("stu_name"),
        col("create_time").alias("stu_register_time"),
        years_since("create_time", config.as_of.year).alias("stu_study_years"),
    )


def student_seniority(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank active students by registration time within each branch.

    Ranks are also partitioned by ``city_name``, so each spelling of it is ranked separately.
    """
    ranked = add_row_number(
        student_profiles(open_warehouse(spark, source), config),
        within=["city_id", "city_name"],
        order=["stu_register_time", "stu_id", "stu_name"],
        name="stu_city_rank",
    )
    return ranked.select(
        "city_id",
        "city_name",
        "stu_id",
        "stu_name",
        "stu_register_time",
        "stu_city_rank",
        "stu_study_years",
    )


def student_first_lesson(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the time, venue, teacher and subject of each student's first lesson.

    Times are compared as strings, with nulls first.
    """
    return _get_first_lessons(Attendance.of(open_warehouse(spark, source), config))


def student_first_online(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each student's first online lesson. See :func:`student_first_lesson`."""
    return _get_first_lessons(
        Attendance.of(open_warehouse(spark, source), config).in_modes(ONLINE)
    )


def _get_first_lessons(attendance: Attendance) -> DataFrame:
    return (
        attendance.by_student(attendance.openings())
        .groupBy(*STUDENT_KEY)
        .agg(_first_lesson_aggregate())
        .filter(isnotnull("first"))
        .select("city_id", "stu_id", *_first_lesson_columns())
    )


def _first_lesson_aggregate() -> Column:
    """Aggregate :meth:`Attendance.openings` to the ``first`` lesson attended, or null if none."""
    return F.min(when(col("lessons") > 0, struct(*_LESSON_ORDER))).alias("first")


def _first_lesson_columns() -> list[Column]:
    return [
        col(f"first.{field}").alias(name) for field, name in _FIRST_LESSON_NAMES.items()
    ]


def count_lessons(attendance: Attendance, *group_cols: str) -> DataFrame:
    """Count attended ``lessons``, grouped by student and the timetable's ``group_cols``."""
    per_booking = attendance.per_booking(*group_cols)
    return per_booking.groupBy(*STUDENT_KEY, *group_cols).agg(
        F.sum("lessons").alias("lessons")
    )


def total_columns(config: ReportConfig) -> list[Column]:
    """Build the lesson, handout and hour totals from the ``lessons`` column."""
    lessons = col("lessons")
    return [
        lessons.alias("stu_curriculum_amounts"),
        (lessons * config.student_handouts).alias("stu_handout_numbers"),
        hours(lessons, config.lesson_hours).alias("stu_study_time_amounts"),
    ]


def student_totals(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return lesson, handout and hour totals for each student who attended at least one lesson."""
    lesson_counts = count_lessons(Attendance.of(open_warehouse(spark, source), config))
    return lesson_counts.select("city_id", "stu_id", *total_columns(config))


def branch_sizes(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count active student rows per branch, including students with no lessons."""
    students = rules.active_students(open_warehouse(spark, source), config.as_of)
    return students.groupBy("city_id").agg(count("*").alias("city_stu_num"))


def with_effort_percentile(
    lesson_counts: DataFrame,
    group_sizes: DataFrame,
    within: Sequence[str] = ("city_id",),
) -> DataFrame:
    """Add a rank by ``lessons`` and its percentile relative to ``group_sizes.city_stu_num``.

    All students with lessons are ranked, but branch sizes count only active students, so the
    percentile can be negative. Groups missing from ``group_sizes`` are dropped.
    """
    ranked, group_sizes = run_concurrently(
        lesson_counts.sparkSession,
        lambda: add_row_number(
            lesson_counts, within, [desc("lessons"), "stu_id"], "stu_strive_rank"
        ),
        lambda: materialize(group_sizes),
    )
    label = percent_label(col("stu_strive_rank"), col("city_stu_num"))
    return skew_join(ranked, group_sizes, within).withColumn("stu_strive_ratio", label)


def student_effort(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each student's rank and percentile within their branch by lessons attended."""
    warehouse = open_warehouse(spark, source)
    lesson_counts = count_lessons(Attendance.of(warehouse, config))
    return with_effort_percentile(
        lesson_counts, branch_sizes(spark, warehouse, config)
    ).select("city_id", "stu_id", "stu_strive_rank", "city_stu_num", "stu_strive_ratio")


def student_mode_segment(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the delivery modes each student has booked, as a bitmask and a segment code.

    No date filter is applied: later bookings and classes that have not started are included.
    """
    warehouse = open_warehouse(spark, source)
    class_modes = (
        rules.valid_classes(warehouse, config)
        .select(*CLASS_KEY, "class_type")
        .distinct()
    )
    return (
        skew_join(rules.bookings(warehouse, until=None), class_modes, CLASS_KEY)
        .groupBy("city_id", "stu_id")
        .agg(mode_mask().alias("mode_mask"))
        .withColumn("class_type", mode_segment(col("mode_mask")))
    )


def student_mode_mask(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each student's bitmask from :func:`student_mode_segment` as ``class_type``."""
    segments = student_mode_segment(spark, source, config)
    return segments.select("city_id", "stu_id", col("mode_mask").alias("class_type"))


def study_summary(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    """Return the lesson count, first lessons and mode segment of each student with attendance.

    Bookings are shuffled only twice: by class and then by student.
    """
    # Bookings with a null count or made after the cutoff add no lessons, but their mode counts.
    has_counts = all_not_null("reg_cuc_cnt", "ret_cuc_cnt")
    booked_by_cutoff = on_or_before("booking_time", config.as_of)
    bookings = rules.bookings(warehouse, until=None).withColumn(
        "kind", when(has_counts & booked_by_cutoff, col("kind"))
    )
    attendance = replace(
        Attendance.of(warehouse, config, bookings),
        classes=rules.valid_classes(warehouse, config),
    )
    openings = attendance.openings(counts=rules.has_started(config.as_of))
    has_attended = col("lessons") > 0
    is_online = col("class_type") == ONLINE
    return (
        attendance.by_student(openings)
        .groupBy(*STUDENT_KEY)
        .agg(
            F.sum("lessons").alias("lessons"),
            _first_lesson_aggregate(),
            F.min(when(has_attended & is_online, struct("class_time")))[
                "class_time"
            ].alias("stu_first_online_class_time"),
            mode_segment(mode_mask()).alias("class_type"),
        )
        .filter(col("lessons") > 0)
        .select("*", *_first_lesson_columns())
        .drop("first")
    )


def join_report_rows(
    warehouse: Warehouse,
    students: DataFrame,
    summary: DataFrame,
    *,
    stored: bool = True,
) -> DataFrame:
    """Join each student row to its :func:`study_summary` and its first teacher's name.

    Students with no lessons are dropped. Duplicate teacher keys produce one row per match.
    If ``stored`` is false, ``summary`` is materialized when the teacher join would read it twice.
    """
    teachers = warehouse[TEACHERS].select(
        "city_id",
        col("tea_id").alias("stu_first_class_teacher_id"),
        clean_name("tea_real_name").alias("stu_first_class_teacher_name"),
    )
    join_key = ["city_id", "stu_id"]
    num_partitions = estimate_partitions(students, summary)
    if not stored and not is_broadcastable(teachers):
        summary = materialize(summary, compression="zstd")
    enriched = lookup_join(
        summary, teachers, ["stu_first_class_teacher_id", "city_id"], spread_by=join_key
    )
    # Avoid shuffling full report rows. The merge join sorts them by branch, which compresses well.
    return students.repartition(num_partitions, *join_key).join(
        enriched.repartition(num_partitions, *join_key).hint("merge"), join_key
    )


def build_student_report(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the student retrospective report without publishing it.

    Both rankings are computed before the final join drops students, so ranks can have gaps.
    """
    warehouse = open_warehouse(spark, source)
    summary, students = run_concurrently(
        spark,
        lambda: with_effort_percentile(
            study_summary(warehouse, config), branch_sizes(spark, warehouse, config)
        ),
        lambda: student_seniority(spark, warehouse, config),
    )
    return (
        join_report_rows(warehouse, students, summary)
        .select("*", report_id("stu_id").alias("id"), *total_columns(config))
        .select(*REPORT_COLUMNS)
    )
