"""Per-branch ledger of prepaid lessons: sold, taught, refunded and outstanding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import month_text, parse_date_prefix
from rollbook.operators.joins import skew_join, union_by_name
from rollbook.plans import rules
from rollbook.plans.attendance import booked_classes, first_remaining_lesson
from rollbook.sources.schemas import CLASS_KEY, ENROLMENTS, LESSONS, SEAT_KEY
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.scratch import materialize

EVENTS = ("sold", "taught", "refunded")


def build_ticket_ranges(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    """Split each seat's lesson numbers into ranges with the same ``sale_day`` and ``refund_day``.

    A range covers ``[from_no, until_no)``, or runs to the end of the class if ``until_no`` is null.
    A refund covers all lessons from a given number on, so the earliest refund date never increases
    with the lesson number. Bookings are aggregated to range boundaries before sorting.
    """
    start = first_remaining_lesson("reg_cuc_cnt")
    end = first_remaining_lesson("ret_cuc_cnt")
    is_refund = (col("kind") == rules.REFUND) & end.isNotNull()
    purchase_boundary = struct(
        start.alias("from_no"), lit(None).cast("date").alias("refund_day")
    )
    refund_boundary = struct(
        greatest(start, end).alias("from_no"),
        parse_date_prefix("booking_time").alias("refund_day"),
    )
    boundaries = (
        booked_classes(warehouse, config)
        .filter(start.isNotNull())
        .select(
            *SEAT_KEY,
            inline(array(purchase_boundary, when(is_refund, refund_boundary))),
        )
    )
    # Sales have a null ``from_no`` after the union, so they sort before the seat's boundaries.
    sales = warehouse[ENROLMENTS].select(
        "stu_id",
        "city_id",
        col("cur_cla_id").alias("cla_id"),
        parse_date_prefix("reg_time").alias("sale_day"),
    )
    seat_window = Window.partitionBy(*SEAT_KEY).orderBy("from_no")
    date_columns = ("sale_day", "refund_day")
    return (
        union_by_name(boundaries, sales)
        .dropna(subset=list(SEAT_KEY))
        .groupBy(*SEAT_KEY, "from_no")
        .agg(*(F.min(column).alias(column) for column in date_columns))
        .withColumns(
            {column: F.min(column).over(seat_window) for column in date_columns}
        )
        .withColumn("until_no", lead("from_no").over(seat_window))
        .dropna(subset=["from_no", "sale_day"])
    )


def prepaid_lesson_ledger(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count prepaid lessons sold, taught, refunded and outstanding per branch and month.

    A ticket entitles one student to one numbered lesson of a class, regardless of repeat bookings.
    It is sold with the student's first order for the class. It counts as refunded if the refund is
    on or before the lesson date, and otherwise as taught on the lesson date; neither event is dated
    before the sale. Tickets without a valid sale or lesson date are ignored, as are events after
    the report date. Every month from a branch's first sale onwards has a row.
    """
    warehouse = open_warehouse(spark, source)
    ticket_ranges = build_ticket_ranges(warehouse, config).drop("stu_id")
    lesson_date = F.min(parse_date_prefix("cuc_date")).alias("due")
    lessons = warehouse[LESSONS].groupBy(*CLASS_KEY, "cuc_no").agg(lesson_date).dropna()
    lesson_no = col("cuc_no")
    outcome = when(col("refund_day") <= col("due"), "refunded").otherwise("taught")
    settlement_date = greatest("sale_day", least("refund_day", "due"))
    event_dates = create_map(lit("sold"), "sale_day", outcome, settlement_date)
    monthly_counts = materialize(
        skew_join(
            ticket_ranges.groupBy(ticket_ranges.columns).count(), lessons, CLASS_KEY
        )
        .filter(
            (lesson_no >= col("from_no"))
            & coalesce(lesson_no < col("until_no"), lit(True))
        )
        .select("city_id", "count", explode(event_dates).alias("event", "day"))
        .filter(col("day") <= config.as_of.isoformat())
        .groupBy("city_id", trunc("day", "month").alias("month"))
        .pivot("event", list(EVENTS))
        .sum("count")
    )

    report_date = lit(config.as_of.isoformat()).cast("date")
    month_range = sequence(F.min("month"), report_date, expr("INTERVAL 1 MONTH"))
    month_spine = monthly_counts.groupBy("city_id").agg(
        explode(month_range).alias("month")
    )
    net_change = col("sold") - col("taught") - col("refunded")
    cumulative_window = Window.partitionBy("city_id").orderBy("ledger_month")
    return (
        union_by_name(monthly_counts, month_spine)
        .groupBy("city_id", month_text("month").alias("ledger_month"))
        .agg(*(zeroifnull(F.sum(event)).alias(event) for event in EVENTS))
        .withColumn("owed", F.sum(net_change).over(cumulative_window))
    )
