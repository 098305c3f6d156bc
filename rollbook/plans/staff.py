"""The retrospective report for teachers and tutors, and its intermediate stages.

A class is credited in full to both its lead teacher and its tutor, whoever taught each lesson.

Duplicate staff rows fan out: an id with ``k`` active rows has ``k`` seniority ranks, and each row
is joined to each rank. Totals account for this with a weight column, ``copies``, instead of
expanding the rows. Lessons and bookings are pre-aggregated per class before the join to staff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, struct, when

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import day_text, years_since
from rollbook.functions.measures import min_struct, hours
from rollbook.functions.text import clean_name, percent_label, report_id
from rollbook.operators.joins import skew_join, union_by_name
from rollbook.operators.partitions import configure_small_splits, estimate_partitions
from rollbook.operators.ranking import add_row_number
from rollbook.operators.sequences import repeat_rows
from rollbook.plans import rules
from rollbook.session import run_concurrently
from rollbook.sources.schemas import CLASS_KEY, STAFF_KEY
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.database import Database
from rollbook.storage.scratch import materialize

# The published table is written by position, so column order is part of the interface. So are the
# names: both ``tea_first_class_cuc`` columns hold the class level, and ``hourse`` must stay as is.
REPORT_COLUMNS = {
    "id": "string",
    "tea_id": "string",
    "tea_name": "string",
    "tea_city_id": "string",
    "tea_city_name": "string",
    "tea_city_rank": "int",
    "tea_first_class_time": "string",
    "tea_first_class_venue_id": "string",
    "tea_first_class_venue_name": "string",
    "tea_first_class_cuc_id": "string",
    "tea_first_class_cuc_name": "string",
    "tea_teach_years": "int",
    "tea_teach_student_amounts": "bigint",
    "tea_cuc_amounts": "bigint",
    "tea_handout_numbers": "bigint",
    "tea_class_hourse": "double",
    "tea_strive_ratio": "string",
}

_CLASS_DETAILS = ("venue_id", "venue_name", "lvl_id", "lvl_name")


def hiring_order(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank active teacher and tutor rows within each branch by hire date and employee number."""
    staff = rules.active_staff(open_warehouse(spark, source), config.as_of).select(
        *STAFF_KEY, day_text("create_time").alias("hired"), "emp_no"
    )
    ranked = add_row_number(
        staff, ["city_id"], ["hired", "emp_no", "tea_id"], "tea_city_rank"
    )
    return ranked.select("city_id", "tea_id", "tea_city_rank")


def staff_seniority(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each active teacher and tutor row to every :func:`hiring_order` rank for its id."""
    warehouse = open_warehouse(spark, source)
    staff = rules.active_staff(warehouse, config.as_of)
    return skew_join(staff, hiring_order(spark, warehouse, config), STAFF_KEY).select(
        "city_id", "tea_id", "role", "tea_city_rank"
    )


def teacher_seniority(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter :func:`staff_seniority` to teachers, leaving gaps for the tutors' ranks."""
    return _filter_by_role(staff_seniority(spark, source, config), rules.TEACHER)


def tutor_seniority(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter :func:`staff_seniority` to tutors, leaving gaps for the teachers' ranks."""
    return _filter_by_role(staff_seniority(spark, source, config), rules.TUTOR)


def _filter_by_role(df: DataFrame, role: str) -> DataFrame:
    return df.filter(col("role") == role).drop("role")


def eligible_classes(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the classes eligible for reporting (active, regular and started), with staff ids."""
    classes = rules.started_classes(open_warehouse(spark, source), config)
    return classes.select("city_id", "cla_id", "tea_id", "tutor_id", *_CLASS_DETAILS)


def _class_roles(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    """Unpivot each eligible class row into one row per role, with the staff id as ``tea_id``."""
    return rules.started_classes(warehouse, config).unpivot(
        [*CLASS_KEY, *_CLASS_DETAILS],
        [col("tea_id").alias(rules.TEACHER), col("tutor_id").alias(rules.TUTOR)],
        "role",
        "tea_id",
    )


def _ranked_class_roles(
    spark: SparkSession, source: Source, config: ReportConfig
) -> DataFrame:
    warehouse = open_warehouse(spark, source)
    staff = staff_seniority(spark, warehouse, config)
    return skew_join(
        _class_roles(warehouse, config), staff, [*STAFF_KEY, "role"]
    ).select("city_id", "tea_id", "role", "tea_city_rank", "cla_id", *_CLASS_DETAILS)


def staff_classes(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the eligible classes that each active teacher leads and each active tutor assists."""
    return _ranked_class_roles(spark, source, config).drop("role")


def teacher_classes(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the eligible classes that each active teacher leads."""
    return _filter_by_role(_ranked_class_roles(spark, source, config), rules.TEACHER)


def tutor_classes(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the eligible classes that each active tutor assists."""
    return _filter_by_role(_ranked_class_roles(spark, source, config), rules.TUTOR)


def _count_seniority_rows(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    """Count the :func:`staff_seniority` rows for each id, with one column per role."""
    role_counts = [
        (count_if(col("role") == role) * count("*")).alias(role)
        for role in (rules.TEACHER, rules.TUTOR)
    ]
    return (
        rules.active_staff(warehouse, config.as_of)
        .groupBy(*STAFF_KEY)
        .agg(*role_counts)
    )


def get_staff_assignments(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    """Return :func:`staff_classes` rows weighted by ``copies``, avoiding the cost of ranking."""
    is_teacher = col("role") == rules.TEACHER
    weight = when(is_teacher, col(rules.TEACHER)).otherwise(col(rules.TUTOR))
    return (
        skew_join(
            _class_roles(warehouse, config),
            _count_seniority_rows(warehouse, config),
            STAFF_KEY,
        )
        .select(*STAFF_KEY, "cla_id", *_CLASS_DETAILS, weight.alias("copies"))
        .filter(col("copies") > 0)
    )


def staff_lessons(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    work: Database | None = None,
) -> DataFrame:
    """Write the held lessons credited to staff to work table ``staff_lessons`` and return them."""
    warehouse = open_warehouse(spark, source, validate=True)
    held_lessons = rules.held_lessons(warehouse, config.as_of).drop("tea_id")
    assignments = repeat_rows(get_staff_assignments(warehouse, config), "copies")
    lessons = skew_join(held_lessons, assignments, CLASS_KEY).select(
        "city_id", "cla_id", "tea_id", *_CLASS_DETAILS, "class_time", "cuc_id", "cuc_no"
    )
    return (work or Database.scratch(spark)).replace("staff_lessons", lessons)


def _lessons_per_class(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    return (
        rules.held_lessons(warehouse, config.as_of)
        .groupBy(*CLASS_KEY)
        .agg(
            count("*").alias("held"),
            min_struct("class_time", "cuc_no").alias("opening"),
        )
    )


def _bookings_per_class(warehouse: Warehouse) -> DataFrame:
    booking_count = count("*").alias("booked")
    return rules.bookings(warehouse, until=None).groupBy(*CLASS_KEY).agg(booking_count)


def _lesson_aggregates() -> list[Column]:
    """Build the ``lessons`` count and ``first`` lesson aggregates over a person's assignments."""
    first_lesson = struct(
        "opening.class_time", "cla_id", "opening.cuc_no", *_CLASS_DETAILS
    )
    return [
        F.sum(col("held") * col("copies")).alias("lessons"),
        F.min(when(isnotnull("held"), first_lesson)).alias("first"),
    ]


def _student_count_aggregate() -> Column:
    return F.sum(col("booked") * col("copies")).alias("tea_stu_nums")


def _teaching_summary(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    """Compute :func:`_lesson_aggregates` for each staff member with a held lesson."""
    return (
        skew_join(
            get_staff_assignments(warehouse, config),
            _lessons_per_class(warehouse, config),
            CLASS_KEY,
        )
        .groupBy(*STAFF_KEY)
        .agg(*_lesson_aggregates())
    )


def career_summary(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    """Compute lesson count, first lesson and student count per staff member in one aggregation.

    Only staff with a held lesson are included. Pre-aggregating lessons and bookings removes skew
    on the class key, so the counts are combined and joined to staff using a partition count that
    scales with the timetable.
    """
    lesson_counts = _lessons_per_class(warehouse, config)
    booking_counts = _bookings_per_class(warehouse)
    assignments = get_staff_assignments(warehouse, config)
    configure_small_splits(lesson_counts, booking_counts, assignments)
    join_keys = ["city_id", "cla_id"]
    num_partitions = estimate_partitions(lesson_counts, assignments)
    class_metrics = (
        union_by_name(lesson_counts, booking_counts)
        .repartition(num_partitions, *join_keys)
        .groupBy(*join_keys)
        .agg(*(F.max(name).alias(name) for name in ("held", "opening", "booked")))
    )
    return (
        assignments.repartition(num_partitions, *join_keys)
        .join(class_metrics.hint("merge"), join_keys)
        .groupBy(*STAFF_KEY)
        .agg(*_lesson_aggregates(), _student_count_aggregate())
        .filter(isnotnull("lessons"))
    )


def _first_lesson_columns(config: ReportConfig) -> list[Column]:
    return [
        col("first.class_time").alias("tea_first_class_time"),
        col("first.venue_id").alias("tea_first_class_venue_id"),
        col("first.venue_name").alias("tea_first_class_venue_name"),
        col("first.lvl_id").alias("tea_first_class_cuc_id"),
        col("first.lvl_name").alias("tea_first_class_cuc_name"),
        years_since("first.class_time", config.as_of.year).alias("tea_teach_years"),
    ]


def _total_columns(config: ReportConfig) -> list[Column]:
    lesson_count = col("lessons")
    return [
        lesson_count.alias("tea_cuc_amounts"),
        (lesson_count * config.staff_handouts).alias("tea_handout_numbers"),
        hours(lesson_count, config.lesson_hours).alias("tea_class_hourse"),
    ]


def staff_first_lesson(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each staff member's first lesson and the calendar years of teaching since then."""
    summary = _teaching_summary(open_warehouse(spark, source), config)
    return summary.select("city_id", "tea_id", *_first_lesson_columns(config))


def staff_totals(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return total lessons, handouts and hours for each staff member with a held lesson."""
    summary = _teaching_summary(open_warehouse(spark, source), config)
    return summary.select("city_id", "tea_id", *_total_columns(config))


def staff_student_count(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the bookings in each staff member's classes, regardless of booking date.

    A student in two classes counts twice.
    """
    warehouse = open_warehouse(spark, source)
    return (
        skew_join(
            get_staff_assignments(warehouse, config),
            _bookings_per_class(warehouse),
            CLASS_KEY,
        )
        .groupBy("city_id", "tea_id")
        .agg(_student_count_aggregate())
    )


def _with_effort_percentile(
    summary: DataFrame, warehouse: Warehouse, config: ReportConfig
) -> DataFrame:
    teacher_counts = (
        _count_seniority_rows(warehouse, config)
        .groupBy("city_id")
        .agg(F.sum(rules.TEACHER).alias("city_teacher_nums"))
        .filter(col("city_teacher_nums") > 0)
    )
    ranked, materialized_counts = run_concurrently(
        warehouse.spark,
        lambda: add_row_number(
            summary, ["city_id"], [desc("lessons"), "tea_id"], "tea_strive_rank"
        ),
        lambda: materialize(teacher_counts),
    )
    label = percent_label(col("tea_strive_rank"), col("city_teacher_nums"))
    return skew_join(ranked, materialized_counts, ["city_id"]).withColumn(
        "tea_strive_ratio", label
    )


def staff_effort(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each staff member's percentile rank by lesson count within their branch.

    Both roles are ranked together, but the denominator counts only teachers. The percentage can
    therefore be negative, and a branch without an active teacher has no rows.
    """
    warehouse = open_warehouse(spark, source)
    lesson_counts = _teaching_summary(warehouse, config).drop("first")
    return _with_effort_percentile(lesson_counts, warehouse, config).select(
        "city_id", "tea_id", "tea_strive_rank", "city_teacher_nums", "tea_strive_ratio"
    )


def build_staff_report(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the staff retrospective report without publishing it.

    Only staff with a held lesson and a booking are included. Names come from every teacher or tutor
    row with a matching id, active or not, and each match produces a report row.
    """
    warehouse = open_warehouse(spark, source)
    careers, seniority = run_concurrently(
        spark,
        lambda: _with_effort_percentile(
            career_summary(warehouse, config), warehouse, config
        ),
        lambda: staff_seniority(spark, warehouse, config),
    )
    names = rules.staff_rows(warehouse).select(
        *STAFF_KEY,
        clean_name("tea_name").alias("tea_name"),
        col("city_name").alias("tea_city_name"),
    )
    metrics = careers.filter(isnotnull("tea_stu_nums"))
    return (
        skew_join(skew_join(seniority, metrics, STAFF_KEY), names, STAFF_KEY)
        .select(
            "*",
            report_id("tea_id").alias("id"),
            col("city_id").alias("tea_city_id"),
            col("tea_stu_nums").alias("tea_teach_student_amounts"),
            *_first_lesson_columns(config),
            *_total_columns(config),
        )
        .select(*REPORT_COLUMNS)
    )
