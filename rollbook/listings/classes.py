"""Class and lesson listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import parse_date
from rollbook.functions.measures import min_struct, hours
from rollbook.functions.text import clean_name
from rollbook.operators.joins import skew_join
from rollbook.plans import rules
from rollbook.sources.schemas import (
    CLASS_KEY,
    CLASSES,
    LESSONS,
    STAFF_KEY,
    TEACHERS,
    TUTORS,
)
from rollbook.sources.warehouse import Source, open_warehouse
from rollbook.storage.database import Database

_CLASS_COLUMNS = ("city_id", "cla_id", "class_type", "term_id", "cla_s_date")


def live_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Return class rows that are not deleted, cancelled or closed."""
    classes = open_warehouse(spark, source)[CLASSES]
    return classes.filter(rules.is_live_class()).select(*_CLASS_COLUMNS)


def regular_classes(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return class rows with a regular term and a known delivery mode, ignoring status flags."""
    classes = open_warehouse(spark, source)[CLASSES]
    return classes.filter(rules.is_regular_class(config)).select(*_CLASS_COLUMNS)


def typed_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Cast class codes to integers and parse the start date; malformed values become null."""
    return open_warehouse(spark, source)[CLASSES].select(
        "city_id",
        "cla_id",
        col("class_type").try_cast("int"),
        col("term_id").try_cast("int"),
        parse_date(col("cla_s_date")).alias("start_day"),
    )


def planned_hours(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the total planned lesson hours for each class row."""
    hours_col = hours(col("total_cuc_cnt"), config.lesson_hours).alias("planned_hours")
    classes = open_warehouse(spark, source)[CLASSES]
    return classes.select("city_id", "cla_id", "total_cuc_cnt", hours_col)


def held_timetable(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join eligible class rows to their lessons held up to the report date."""
    warehouse = open_warehouse(spark, source)
    lessons = rules.held_lessons(warehouse, config.as_of)
    return skew_join(
        lessons, rules.started_classes(warehouse, config), CLASS_KEY
    ).select(
        "city_id", "cla_id", "venue_id", "subj_id", "cuc_id", "cuc_no", "class_time"
    )


def lesson_teachers(spark: SparkSession, source: Source) -> DataFrame:
    """Return every scheduled lesson with its teacher's name (null for unknown teachers)."""
    warehouse = open_warehouse(spark, source)
    return skew_join(warehouse[LESSONS], warehouse[TEACHERS], STAFF_KEY, "left").select(
        "city_id",
        "cla_id",
        "cuc_id",
        "tea_id",
        clean_name("tea_real_name").alias("tea_name"),
    )


def opening_lessons(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the earliest held lesson of each class; null lesson times sort first."""
    return (
        rules.held_lessons(open_warehouse(spark, source), config.as_of)
        .dropna(subset="cla_id")
        .groupBy(*CLASS_KEY)
        .agg(min_struct("class_time", "cuc_no", "cuc_id", "tea_id").alias("opening"))
        .select("city_id", "cla_id", "opening.*")
    )


def class_totals(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count held lessons per class, along with the handouts and hours credited to its staff."""
    lesson_count = count("*")
    return (
        rules.held_lessons(open_warehouse(spark, source), config.as_of)
        .dropna(subset="cla_id")
        .groupBy("city_id", "cla_id")
        .agg(
            lesson_count.alias("lessons"),
            (lesson_count * config.staff_handouts).alias("handouts"),
            hours(lesson_count, config.lesson_hours).alias("hours"),
        )
    )


def class_sheet(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return totals, booking counts and staff names for eligible class rows with a held lesson."""
    warehouse = open_warehouse(spark, source)
    booking_counts = rules.bookings(warehouse, config.as_of).groupBy(*CLASS_KEY).count()
    sheet = rules.started_classes(warehouse, config)
    sheet = skew_join(sheet, class_totals(spark, warehouse, config), CLASS_KEY)
    sheet = skew_join(sheet, booking_counts, CLASS_KEY, "left")
    sheet = skew_join(sheet, warehouse[TEACHERS], STAFF_KEY, "left")
    sheet = skew_join(sheet, warehouse[TUTORS], ["tutor_id", "city_id"], "left")
    return sheet.select(
        "city_id",
        "cla_id",
        "subj_name",
        "lessons",
        "hours",
        zeroifnull("count").alias("bookings"),
        clean_name("tea_name").alias("tea_name"),
        clean_name("tutor_real_name").alias("tutor_name"),
    )


def store_class_totals(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    work: Database | None = None,
) -> DataFrame:
    """Replace the data and schema of the ``class_totals`` work table and read it back."""
    totals = class_totals(spark, open_warehouse(spark, source, validate=True), config)
    return (work or Database.scratch(spark)).replace("class_totals", totals)


def publish_class_sheet(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    work: Database | None = None,
    target: Database | None = None,
) -> DataFrame:
    """Stage :func:`class_sheet`, overwrite ``class_sheet`` by column position and read it back."""
    sheet = class_sheet(spark, open_warehouse(spark, source, validate=True), config)
    staged = (work or Database.scratch(spark)).replace("class_sheet_staged", sheet)
    return (target or Database.scratch(spark)).overwrite("class_sheet", staged)
