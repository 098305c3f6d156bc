"""Enrolment order and refund listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnotnull, try_divide

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import on_or_before
from rollbook.operators.ranking import add_row_number
from rollbook.plans import rules
from rollbook.plans.attendance import Attendance, booked_classes
from rollbook.sources.schemas import ENROLMENTS, REFUNDS
from rollbook.sources.warehouse import Source, open_warehouse


def orders_to_date(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return paid and unpaid enrolment orders placed on or before the report date."""
    return open_warehouse(spark, source)[ENROLMENTS].filter(
        on_or_before("reg_time", config.as_of)
    )


def booking_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Union all paid enrolments and refunds made after class start, keeping duplicates."""
    bookings = rules.bookings(open_warehouse(spark, source), until=None)
    return bookings.select("kind", "city_id", "stu_id", "cla_id", "booking_time")


def paying_students(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct students who ever paid for a class, including those who later withdrew."""
    return booking_ledger(spark, source).select("city_id", "stu_id").dropna().distinct()


def booked_subjects(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return bookings for eligible classes with each class's subject and level."""
    return booked_classes(open_warehouse(spark, source), config).select(
        "kind",
        "city_id",
        "stu_id",
        "cla_id",
        "subj_id",
        "subj_name",
        "lvl_id",
        "lvl_name",
    )


def refunded_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lessons kept and percentage refunded (null if none were purchased) per refund."""
    purchased = col("reg_cuc_cnt").cast("long")
    refunded = col("ret_cuc_cnt")
    return open_warehouse(spark, source)[REFUNDS].select(
        "city_id",
        "stu_id",
        "rc_cla_id",
        (purchased - refunded).alias("lessons_kept"),
        (try_divide(refunded, purchased) * 100).alias("percent_refunded"),
    )


def enrolment_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the paid enrolments in each class by registration time."""
    orders = (
        open_warehouse(spark, source)[ENROLMENTS]
        .filter(rules.is_paid() & isnotnull("cur_cla_id"))
        .select("city_id", "cur_cla_id", "stu_id", "reg_time")
    )
    return add_row_number(
        orders, ["cur_cla_id", "city_id"], ["reg_time", "stu_id"], "queue_no"
    )


def class_popularity(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank booked classes within each branch by booking count, breaking ties by smallest id."""
    booking_counts = (
        rules.bookings(open_warehouse(spark, source), config.as_of)
        .dropna(subset="cla_id")
        .groupBy("city_id", "cla_id")
        .agg(count("*").alias("bookings"))
    )
    return add_row_number(
        booking_counts, ["city_id"], [desc("bookings"), "cla_id"], "place"
    )


def _package_lessons(attendance: Attendance, kind: str) -> DataFrame:
    packages = attendance.of_bookings(col("kind") == kind).packages()
    return attendance.lessons_of(packages).select(
        "city_id",
        "cla_id",
        "reg_cuc_cnt",
        "ret_cuc_cnt",
        "bookings",
        "cuc_id",
        "cuc_no",
    )


def paid_package_lessons(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the held lessons covered by each package size sold for a class."""
    attendance = Attendance.of(open_warehouse(spark, source), config)
    return _package_lessons(attendance, rules.PAID).drop("ret_cuc_cnt")


def refund_package_lessons(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the held lessons still covered per class, purchased count and refunded count."""
    return _package_lessons(
        Attendance.of(open_warehouse(spark, source), config), rules.REFUND
    )
