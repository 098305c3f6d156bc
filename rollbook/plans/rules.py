"""Business rules for selecting active people, bookings, eligible classes and held lessons.

Flags, codes and dates are compared as stored. Nulls fail every predicate, empty date strings pass
cutoff filters, and rows are not deduplicated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, length, lit

from rollbook.config import MODES, ReportConfig
from rollbook.functions.dates import on_or_before
from rollbook.sources.schemas import (
    CLASSES,
    ENROLMENTS,
    LESSONS,
    REFUNDS,
    STUDENTS,
    TEACHERS,
    TUTORS,
)
from rollbook.sources.warehouse import Warehouse

# Boolean encoding used by every status flag in the warehouse.
FLAG_FALSE = "0"
FLAG_TRUE = "1"

# Values of ``ret_cla_type``.
REFUND_BEFORE_START = "1"
REFUND_AFTER_START = "2"

# Booking types.
PAID = "paid"
REFUND = "refund"

# Staff roles.
TEACHER = "teacher"
TUTOR = "tutor"


def is_active_student(as_of: date) -> Column:
    """Match student accounts that are not deleted and were created on or before ``as_of``."""
    return (col("is_del") == FLAG_FALSE) & on_or_before("create_time", as_of)


def is_paid() -> Column:
    """Match enrolment orders flagged as paid."""
    return col("pay_flag") == FLAG_TRUE


def is_refund() -> Column:
    """Match refunds of a known type: before or after the class started."""
    return col("ret_cla_type").isin(REFUND_BEFORE_START, REFUND_AFTER_START)


def is_withdrawal() -> Column:
    """Match refunds issued after the class started."""
    return col("ret_cla_type") == REFUND_AFTER_START


def is_live_class() -> Column:
    """Match classes that are not deleted, cancelled or closed."""
    return (
        (col("is_del") == FLAG_FALSE)
        & (col("is_lvl_can") == FLAG_FALSE)
        & (col("is_cla_clo") == FLAG_FALSE)
    )


def is_regular_class(config: ReportConfig) -> Column:
    """Match classes with a regular term and a known delivery mode, excluding one-off events."""
    return col("term_id").isin(*config.terms) & col("class_type").isin(*MODES)


def has_started(as_of: date) -> Column:
    """Match classes that started on or before ``as_of``."""
    return col("cla_s_date") <= as_of.isoformat()


def active_students(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return the student rows that are active on ``as_of``."""
    return warehouse[STUDENTS].filter(is_active_student(as_of))


def bookings(warehouse: Warehouse, until: date | None) -> DataFrame:
    """Return the union of paid enrolments and refunds issued after the class started.

    Args:
        until: Inclusive cutoff for the payment or refund date. ``None`` keeps all bookings,
            including those without a date.
    """
    common_cols = ("city_id", "city_name", "stu_id", "reg_cuc_cnt")
    paid_enrolments = warehouse[ENROLMENTS].filter(is_paid())
    withdrawals = warehouse[REFUNDS].filter(is_withdrawal())
    all_bookings = paid_enrolments.select(
        *common_cols,
        lit(PAID).alias("kind"),
        col("cur_cla_id").alias("cla_id"),
        col("reg_time").alias("booking_time"),
        lit(0).alias("ret_cuc_cnt"),
    ).unionByName(
        withdrawals.select(
            *common_cols,
            lit(REFUND).alias("kind"),
            col("rc_cla_id").alias("cla_id"),
            col("refund_time").alias("booking_time"),
            "ret_cuc_cnt",
        )
    )
    return (
        all_bookings
        if until is None
        else all_bookings.filter(on_or_before("booking_time", until))
    )


def valid_classes(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    """Return the active, regular class rows, whether or not they have started."""
    return warehouse[CLASSES].filter(is_live_class() & is_regular_class(config))


def started_classes(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    """Return the eligible class rows: valid classes that started by the report date."""
    return valid_classes(warehouse, config).filter(has_started(config.as_of))


def held_lessons(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return timetable rows dated up to ``as_of``, with their start time as ``class_time``."""
    return (
        warehouse[LESSONS]
        .filter(col("cuc_date") <= as_of.isoformat())
        .withColumn("class_time", lesson_start())
    )


def lesson_start() -> Column:
    """Concatenate a lesson's raw date and start time with a space; null if either is null."""
    return concat("cuc_date", lit(" "), "cuc_s_time")


def timed_lessons(warehouse: Warehouse) -> DataFrame:
    """Return past and future timetable rows whose date and time strings have the expected length.

    ``start`` concatenates the two; use :func:`rollbook.functions.dates.parse_epoch_minutes` to
    check that it is a valid timestamp.
    """
    has_valid_length = (length("cuc_date") == len("yyyy-MM-dd")) & (
        length("cuc_s_time") == len("HH:mm")
    )
    return (
        warehouse[LESSONS].filter(has_valid_length).withColumn("start", lesson_start())
    )


def staff_rows(warehouse: Warehouse) -> DataFrame:
    """Union all teacher and tutor rows under a common schema.

    Both roles share one id space: a teacher and a tutor with the same id count as one person.
    """
    common_cols = ("city_id", "city_name", "emp_no", "create_time")
    teachers = warehouse[TEACHERS].select(
        *common_cols, lit(TEACHER).alias("role"), "tea_id", "tea_name", "tea_state"
    )
    tutors = warehouse[TUTORS].select(
        *common_cols,
        lit(TUTOR).alias("role"),
        col("tutor_id").alias("tea_id"),
        col("tutor_real_name").alias("tea_name"),
        col("is_freeze").alias("tea_state"),
    )
    return teachers.unionByName(tutors)


def active_staff(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return the rows of active staff hired on or before ``as_of``."""
    is_active = col("tea_state") == FLAG_FALSE
    return staff_rows(warehouse).filter(is_active & on_or_before("create_time", as_of))
