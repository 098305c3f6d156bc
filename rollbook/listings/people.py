"""Student, teacher and tutor listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import day_text, years_since
from rollbook.functions.measures import mode_mask, mode_segment
from rollbook.functions.text import clean_name, percent_label, report_id
from rollbook.jobs.inspection import SPOT_CHECK_FRAGMENT
from rollbook.operators.joins import skew_join
from rollbook.operators.ranking import add_row_number
from rollbook.plans import rules
from rollbook.plans.students import branch_sizes
from rollbook.sources.schemas import STUDENTS
from rollbook.sources.warehouse import Source, open_warehouse
from rollbook.storage.scratch import materialize


def staff_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return all teacher and tutor rows with a common schema."""
    staff = rules.staff_rows(open_warehouse(spark, source))
    return staff.select("city_id", "city_name", "role", "tea_id", "tea_name", "emp_no")


def staff_tenure(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each active teacher's and tutor's tenure in calendar years."""
    staff = rules.active_staff(open_warehouse(spark, source), config.as_of)
    service_years = years_since("create_time", config.as_of.year).alias("service_years")
    return staff.select("city_id", "role", "tea_id", service_years)


def teacher_modes(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate the delivery modes of each teacher's valid classes into a bitmask."""
    classes = rules.valid_classes(open_warehouse(spark, source), config).dropna(
        subset="tea_id"
    )
    return classes.groupBy("city_id", "tea_id").agg(mode_mask().alias("mode_mask"))


def teacher_segments(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Map :func:`teacher_modes` to the segment codes used in the student report."""
    segment = mode_segment(col("mode_mask")).alias("segment")
    return teacher_modes(spark, source, config).select("city_id", "tea_id", segment)


def student_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw name and report display name for each student row."""
    display_name = clean_name("stu_real_name").alias("stu_name")
    students = open_warehouse(spark, source)[STUDENTS]
    return students.select("city_id", "stu_id", "stu_real_name", display_name)


def student_search(
    spark: SparkSession, source: Source, *, pattern: str = f"%{SPOT_CHECK_FRAGMENT}%"
) -> DataFrame:
    """Filter all student rows, reported or not, by a SQL ``LIKE`` pattern on the display name."""
    return student_names(spark, source).filter(col("stu_name").like(pattern))


def student_report_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the id used to publish each student row's retrospective report."""
    students = open_warehouse(spark, source)[STUDENTS]
    return students.select("city_id", "stu_id", report_id("stu_id").alias("id"))


def signup_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student row's sign-up date and year strings, used for cutoffs and seniority."""
    return open_warehouse(spark, source)[STUDENTS].select(
        "city_id",
        "stu_id",
        day_text("create_time").alias("signup_day"),
        substring("create_time", 1, len("yyyy")).alias("signup_year"),
    )


def branch_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct branch name spellings in student rows; seniority is ranked per spelling."""
    return (
        open_warehouse(spark, source)[STUDENTS]
        .select("city_id", "city_name")
        .distinct()
    )


def students_with_branch_size(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each active student row to the count of active student rows in its branch."""
    warehouse = open_warehouse(spark, source)
    sizes = materialize(branch_sizes(spark, warehouse, config))
    return skew_join(
        rules.active_students(warehouse, config.as_of), sizes, ["city_id"]
    ).select("city_id", "stu_id", "create_time", "city_stu_num")


def signup_standing(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the exact percentage of the branch that signed up after each active student row."""
    students = students_with_branch_size(spark, source, config)
    ranked = add_row_number(
        students, ["city_id"], ["create_time", "stu_id"], "signup_rank"
    )
    label = percent_label(col("signup_rank"), col("city_stu_num")).alias("ahead_of")
    return ranked.select("city_id", "stu_id", "signup_rank", label)
