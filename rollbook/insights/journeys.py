"""Student lifecycle analyses: conversion, retention, mode transitions, churn and subject mix."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    bit_or,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    product,
    sequence,
    size,
    sort_array,
    trunc,
    when,
    year,
)

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import (
    day_number,
    month_text,
    date_from_day_number,
    on_or_before,
    parse_date_prefix,
)
from rollbook.operators.calendars import (
    bit_mask,
    build_calendar_bitmaps,
    find_first_set_bit,
    word_index,
)
from rollbook.operators.joins import union_by_name
from rollbook.operators.sequences import pair_consecutive_rows
from rollbook.plans import rules
from rollbook.plans.attendance import student_attendance
from rollbook.sources.schemas import ENROLMENTS, SEAT_KEY, STUDENT_KEY, STUDENTS
from rollbook.sources.warehouse import Source, open_warehouse
from rollbook.storage.scratch import materialize

MIN_SUPPORT = Fraction(1, 200)


def cohort_retention(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute yearly retention for cohorts defined by branch and year of first lesson.

    Students who return after a break count again, and years with zero retention are included.
    """
    cohort_key = ["city_id", "cohort_year"]
    activity_patterns = (
        student_attendance(spark, source, config)
        .dated()
        .per_booking(year("lesson_day").alias("year"))
        .groupBy(*STUDENT_KEY)
        .agg(
            F.min("year").alias("cohort_year"),
            sort_array(collect_set("year")).alias("years"),
        )
        .groupBy(*cohort_key, "years")
        .count()
    )
    years_later = explode(sequence(lit(0), config.as_of.year - col("cohort_year")))
    is_retained = array_contains("years", col("cohort_year") + col("years_later"))
    return (
        activity_patterns.withColumn("years_later", years_later)
        .groupBy(*cohort_key, "years_later")
        .agg(
            F.sum("count").alias("cohort_size"),
            F.sum(when(is_retained, col("count")).otherwise(0)).alias("retained"),
        )
        .withColumn("retention", col("retained") / col("cohort_size"))
    )


def signup_conversion(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the funnel from sign-up to payment to first lesson, by branch and sign-up month.

    Each stage uses the earliest matching event on or after the date of the previous stage.
    """
    warehouse = open_warehouse(spark, source)

    def encode_days(df: DataFrame, time_column: str, mask_column: str) -> DataFrame:
        day = col("day")
        return (
            df.filter(on_or_before(time_column, config.as_of))
            .select(
                *STUDENT_KEY, day_number(parse_date_prefix(time_column)).alias("day")
            )
            .dropna()
            .select(*STUDENT_KEY, word_index(day), bit_mask(day).alias(mask_column))
        )

    lesson_day = day_number("lesson_day")
    events = union_by_name(
        encode_days(
            warehouse[STUDENTS].filter(col("is_del") == rules.FLAG_FALSE),
            "create_time",
            "signups",
        ),
        encode_days(
            warehouse[ENROLMENTS].filter(rules.is_paid()), "reg_time", "payments"
        ),
        student_attendance(spark, warehouse, config)
        .dated()
        .per_booking(word_index(lesson_day), studies=bit_or(bit_mask(lesson_day)))
        .select(*STUDENT_KEY, "word", "studies"),
    )
    calendar = col("calendar")
    signup_day = col("signed_up")
    return (
        build_calendar_bitmaps(events, STUDENT_KEY, "signups", "payments", "studies")
        .withColumn("signed_up", find_first_set_bit(calendar, "signups", since=lit(0)))
        .withColumn("paid", find_first_set_bit(calendar, "payments", since=signup_day))
        .withColumn(
            "started", find_first_set_bit(calendar, "studies", since=col("paid"))
        )
        .groupBy(
            "city_id",
            month_text(date_from_day_number(signup_day)).alias("signup_month"),
        )
        .agg(
            count(signup_day).alias("signups"),
            count("paid").alias("paid"),
            count("started").alias("started"),
            avg(col("paid") - signup_day).alias("mean_days_to_pay"),
            avg(col("started") - signup_day).alias("mean_days_to_start"),
        )
        .filter(col("signups") > 0)
    )


def mode_transitions(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count delivery mode transitions between students' consecutive classes, by branch and year."""
    seats = (
        student_attendance(spark, source, config)
        .dated()
        .per_booking(
            day=F.min("lesson_day"), mode=F.min(col("class_type").try_cast("int"))
        )
        .groupBy(*SEAT_KEY)
        .agg(F.min("day").alias("day"), F.min("mode").cast("string").alias("mode"))
    )
    total_outgoing = F.sum("moves").over(
        Window.partitionBy("city_id", "move_year", "from_mode")
    )
    return (
        pair_consecutive_rows(
            seats, STUDENT_KEY, ["day", "cla_id", "mode"], trunc("day", "month")
        )
        .groupBy(
            "city_id",
            year("later.day").alias("move_year"),
            col("earlier.mode").alias("from_mode"),
            col("later.mode").alias("to_mode"),
        )
        .agg(count("*").alias("moves"))
        .withColumn("share", col("moves") / total_outgoing)
    )


def refund_survival(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the probability that a student has not withdrawn, by delivery mode and lesson count.

    Uses the Kaplan-Meier estimator over seats; unrefunded seats are censored at their lesson count.
    """
    attendance = student_attendance(spark, source, config)
    refunds = attendance.bookings.filter(col("kind") == rules.REFUND)
    survival_window = Window.partitionBy("class_type").orderBy("lessons")
    at_risk_window = Window.partitionBy("class_type").orderBy(desc("lessons"))
    survival = product(1 - col("refunds") / col("at_risk")).over(survival_window)
    return (
        attendance.per_seat("class_type")
        .join(refunds.select(*SEAT_KEY, "kind").distinct(), list(SEAT_KEY), "left")
        .groupBy("class_type", col("lesson_numbers").alias("lessons"))
        .agg(count("*").alias("seats"), count("kind").alias("refunds"))
        .withColumn("at_risk", F.sum("seats").over(at_risk_window))
        .select(
            "class_type", "lessons", "at_risk", "refunds", survival.alias("survival")
        )
    )


def subject_combinations(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Find frequent subject itemsets taken by at least ``min_support`` of students over all years.

    ``lift`` is an itemset's support divided by its expected support if subjects were independent.
    """
    baskets = materialize(
        student_attendance(spark, source, config)
        .with_subject()
        .per_booking("subj_id")
        .groupBy(*STUDENT_KEY)
        .agg(collect_set("subj_id").alias("items"))
        .select("items")
    )
    student_count = max(baskets.count(), 1)
    # Subtract 0.5 so that floating-point error cannot change the minimum student count.
    threshold = (ceil(min_support * student_count) - 0.5) / student_count
    frequent_itemsets = materialize(
        FPGrowth(minSupport=threshold).fit(baskets).freqItemsets
    )

    support = col("freq") / student_count
    subject_support = frequent_itemsets.filter(size("items") == 1).select(
        col("items")[0].alias("subj_id"), support.alias("single_support")
    )
    return (
        frequent_itemsets.withColumn("subj_id", explode("items"))
        .join(subject_support, "subj_id")
        .groupBy("items", "freq")
        .agg(product("single_support").alias("expected"))
        .select(
            array_join(sort_array("items"), ",").alias("subjects"),
            size("items").alias("subject_count"),
            col("freq").alias("students"),
            support.alias("support"),
            (support / col("expected")).alias("lift"),
        )
    )
