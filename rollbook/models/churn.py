"""Churn models for mid-class refunds and year-over-year student retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    col,
    datediff,
    dayofyear,
    floor,
    lag,
    lead,
    lit,
    log2,
    width_bucket,
)

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import parse_date, parse_date_prefix
from rollbook.functions.measures import min_struct, mode_mask
from rollbook.models.logistic import predict_probability
from rollbook.operators.joins import salted_join, union_by_name
from rollbook.operators.partitions import spread
from rollbook.plans import rules
from rollbook.plans.attendance import student_attendance
from rollbook.sources.schemas import (
    CLASS_KEY,
    ENROLMENTS,
    REFUNDS,
    SEAT_KEY,
    STUDENT_KEY,
)
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.scratch import materialize


def _log2_bucket(count_col: str) -> Column:
    """Bucket a positive count by powers of two, for use as a categorical feature."""
    return floor(log2(count_col))


def _get_ordered_seats(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    """Return one row per student and eligible, dated class ordered, with a ``refunded`` flag."""
    orders = warehouse[ENROLMENTS].select(
        *STUDENT_KEY,
        col("cur_cla_id").alias("cla_id"),
        lit(False).alias("is_refund"),
        "reg_cuc_cnt",
        parse_date_prefix("reg_time").alias("ordered"),
    )
    withdrawals = (
        warehouse[REFUNDS]
        .filter(rules.is_withdrawal())
        .select(
            *STUDENT_KEY, col("rc_cla_id").alias("cla_id"), lit(True).alias("is_refund")
        )
    )
    seats = (
        spread(
            union_by_name(orders, withdrawals).dropna(subset=list(SEAT_KEY)), *SEAT_KEY
        )
        .groupBy(*SEAT_KEY)
        .agg(
            bool_or("is_refund").alias("refunded"),
            bool_and("is_refund").alias("never_ordered"),
            F.max("reg_cuc_cnt").alias("bought"),
            F.min("ordered").alias("ordered"),
        )
        .filter(~col("never_ordered"))
    )
    classes = (
        rules.started_classes(warehouse, config)
        .withColumn("start", parse_date(col("cla_s_date")))
        .dropna(subset="start")
        .groupBy(*CLASS_KEY)
        .agg(
            min_struct(
                "start", "class_type", "subj_id", "term_id", "total_cuc_cnt"
            ).alias("first")
        )
        .select(*CLASS_KEY, "first.*")
    )
    order_counts = materialize(orders.groupBy(*CLASS_KEY).count())
    classes_with_counts = classes.join(order_counts, list(CLASS_KEY))
    return salted_join(
        seats,
        classes_with_counts,
        CLASS_KEY,
        sizes=order_counts,
        size="count",
        spread_by=["stu_id"],
    )


def refund_risk_model(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    from_year: int | None = None,
) -> DataFrame:
    """Predict the probability (``risk``) that a seat is refunded after its class has started.

    The model trains on classes that started before ``from_year`` and scores all later ones.
    ``from_year`` defaults to the year before the report date. To avoid target leakage, features use
    only data known at order time. In particular, ``pay_flag`` is excluded because a refund resets it.
    """
    features = {
        "mode": col("class_type"),
        "subject": col("subj_id"),
        "term": col("term_id"),
        "class_length": _log2_bucket("total_cuc_cnt"),
        "joined_late": col("bought") < col("total_cuc_cnt"),
        "weeks_ahead": width_bucket(datediff("start", "ordered"), lit(0), lit(56), 4),
    }
    seats = materialize(
        _get_ordered_seats(open_warehouse(spark, source), config)
    ).withColumns(features)
    is_train = F.year("start") < (from_year or config.as_of.year - 1)
    predictions = predict_probability(
        seats.filter(is_train), seats.filter(~is_train), [*features], "refunded", "risk"
    )
    return predictions.select("city_id", "stu_id", "cla_id", "refunded", "risk")


def student_return_model(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    year: int | None = None,
) -> DataFrame:
    """Predict the probability that each student active in ``year`` returns the following year.

    ``year`` defaults to the latest year whose outcome is fully known. The model trains on retention
    in earlier years and uses no lessons after the end of ``year``.
    """
    year = year or config.as_of.year - 2
    day_of_year = dayofyear("lesson_day")
    student_window = Window.partitionBy(*STUDENT_KEY).orderBy("year")
    student_years = materialize(
        student_attendance(spark, source, config)
        .dated()
        .per_booking(
            F.year("lesson_day").alias("year"),
            first=F.min(day_of_year),
            last=F.max(day_of_year),
            modes=mode_mask(),
        )
        .groupBy(*STUDENT_KEY, "year")
        .agg(
            F.sum("lessons").alias("lessons"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            bit_or("modes").alias("modes"),
        )
        .withColumn(
            "came_back", lead("year").over(student_window).eqNullSafe(col("year") + 1)
        )
        .withColumn(
            "carried_on", lag("year").over(student_window).eqNullSafe(col("year") - 1)
        )
    )
    features = {
        "first_quarter": floor(col("first") / 92),
        "last_fortnight": floor((366 - col("last")) / 14),
        "volume": _log2_bucket("lessons"),
        "modes": col("modes"),
        "carried_on": col("carried_on"),
    }
    student_years = student_years.withColumns(features)
    train_df = student_years.filter(col("year") < year)
    scoring_df = student_years.filter(col("year") == year)
    return predict_probability(
        train_df, scoring_df, [*features], "came_back", "return_chance"
    ).select("city_id", "stu_id", "lessons", "came_back", "return_chance")
