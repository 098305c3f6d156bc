"""Teacher and tutor metrics: yearly recaps, student counts, substitutions, renewals, PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    year,
)

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import (
    day_number,
    month_text,
    parse_date,
    parse_date_prefix,
)
from rollbook.functions.measures import hours
from rollbook.functions.predicates import all_not_null
from rollbook.operators.graphs import page_rank
from rollbook.operators.joins import skew_join
from rollbook.operators.sequences import pair_consecutive_rows
from rollbook.plans import rules
from rollbook.plans.attendance import student_attendance
from rollbook.plans.staff import get_staff_assignments
from rollbook.sources.schemas import CLASS_KEY, SEAT_KEY, STAFF_KEY, STUDENT_KEY
from rollbook.sources.warehouse import Source, open_warehouse
from rollbook.storage.scratch import materialize


def staff_yearly_recap(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count yearly lessons, classes and venues per teacher or tutor, plus cumulative lessons."""
    warehouse = open_warehouse(spark, source)
    class_year_counts = (
        rules.held_lessons(warehouse, config.as_of)
        .groupBy(
            *CLASS_KEY, year(parse_date_prefix("class_time")).alias("teaching_year")
        )
        .count()
        .dropna()
    )
    lesson_count = F.sum(col("count") * col("copies"))
    year_window = Window.partitionBy(*STAFF_KEY).orderBy("teaching_year")
    return (
        skew_join(
            get_staff_assignments(warehouse, config), class_year_counts, CLASS_KEY
        )
        .groupBy("city_id", "tea_id", "teaching_year")
        .agg(
            lesson_count.alias("lessons"),
            hours(lesson_count, config.lesson_hours).alias("hours"),
            count_distinct("cla_id").alias("classes"),
            count_distinct("venue_id").alias("venues"),
        )
        .withColumn("running_lessons", F.sum("lessons").over(year_window))
    )


def staff_distinct_students(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count distinct and returning students for each teacher and tutor.

    Unlike the metric in the staff report, these counts are unaffected by duplicate rows.
    """
    warehouse = open_warehouse(spark, source)
    bookings = rules.bookings(warehouse, until=None).filter(isnotnull("stu_id"))
    assignments = (
        get_staff_assignments(warehouse, config).select(*STAFF_KEY, "cla_id").distinct()
    )
    return (
        skew_join(bookings, assignments, CLASS_KEY)
        .groupBy("stu_id", *STAFF_KEY)
        .agg(count_distinct("cla_id").alias("classes"))
        .groupBy("city_id", "tea_id")
        .agg(
            F.sum("classes").alias("seats"),
            count("*").alias("students"),
            count_if(col("classes") > 1).alias("returning_students"),
        )
    )


def teacher_substitutions(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the lessons credited to each lead teacher with those they actually taught."""
    warehouse = open_warehouse(spark, source)
    classes = rules.started_classes(warehouse, config).withColumnRenamed(
        "tea_id", "lead"
    )
    held_lessons = rules.held_lessons(warehouse, config.as_of).withColumnRenamed(
        "tea_id", "giver"
    )
    is_lead, did_teach = (
        col("tea_id").eqNullSafe(col(role)) for role in ("lead", "giver")
    )

    def sum_lessons_if(condition: Column) -> Column:
        return F.sum(when(condition, col("lessons")).otherwise(0))

    return (
        skew_join(held_lessons, classes, CLASS_KEY)
        .groupBy("lead", "giver", "city_id")
        .agg(count_distinct("cla_id", "cuc_id").alias("lessons"))
        .withColumn("tea_id", explode(array_distinct(array("lead", "giver"))))
        .filter(isnotnull("tea_id"))
        .groupBy("city_id", "tea_id")
        .agg(
            sum_lessons_if(is_lead).alias("credited"),
            sum_lessons_if(is_lead & did_teach).alias("given_own"),
            sum_lessons_if(is_lead & ~did_teach & isnotnull("giver")).alias(
                "covered_by_others"
            ),
            sum_lessons_if(is_lead & isnull("giver")).alias("unstaffed"),
            sum_lessons_if(did_teach & ~is_lead).alias("covered_for_others"),
        )
    )


def teacher_renewal_rates(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    within_days: int = 180,
) -> DataFrame:
    """Compute same-subject renewal counts and rates per lead teacher and year.

    A seat is ``renewed`` if the student has another class in the subject starting 1 to
    ``within_days`` days later, even after the report date, and ``kept`` if such a class has the
    same teacher.
    """
    warehouse = open_warehouse(spark, source)
    classes = rules.valid_classes(warehouse, config).select(
        *CLASS_KEY, "tea_id", "subj_id", parse_date(col("cla_s_date")).alias("start")
    )
    bookings = rules.bookings(warehouse, config.as_of).select(*SEAT_KEY)

    # Explode each seat into two rows: one is compared with all of the student's seats in the
    # subject, the other only with those that have the same teacher.
    renewal_key = [*STUDENT_KEY, "subj_id", "same_teacher", "track_teacher"]
    seats = (
        skew_join(bookings, classes.distinct(), CLASS_KEY)
        .filter(all_not_null(*SEAT_KEY, "tea_id", "subj_id", "start"))
        .distinct()
        .withColumn("same_teacher", explode(lit([False, True])))
        .withColumn(
            "track_teacher", when(col("same_teacher"), col("tea_id")).otherwise("")
        )
    )

    # The min and max class id in the lookahead window are enough to detect a different class. This
    # avoids pairing seats, and window partitions hold at most one row per day.
    window = (
        Window.partitionBy(*renewal_key)
        .orderBy(day_number("start"))
        .rangeBetween(1, within_days)
    )
    upcoming_id_bounds = (
        seats.groupBy(*renewal_key, "start")
        .agg(F.min("cla_id").alias("low"), F.max("cla_id").alias("high"))
        .withColumns(
            {"low": F.min("low").over(window), "high": F.max("high").over(window)}
        )
        .filter(isnotnull("low"))
    )
    is_renewed = (col("low") != col("cla_id")) | (col("high") != col("cla_id"))
    has_started = col("start") <= lit(config.as_of)
    same_teacher = col("same_teacher")
    return (
        skew_join(seats, upcoming_id_bounds, [*renewal_key, "start"], "left")
        .groupBy("city_id", "tea_id", year("start").alias("start_year"))
        .agg(
            count_if(has_started & ~same_teacher).alias("seats"),
            count_if(has_started & ~same_teacher & is_renewed).alias("renewed"),
            count_if(has_started & same_teacher & is_renewed).alias("kept"),
        )
        .filter(col("seats") > 0)
        .withColumn("renewal_rate", col("renewed") / col("seats"))
    )


def teacher_flow_rank(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score teachers by student transitions from other teachers in the same branch.

    Each student's teachers, ordered by first lesson, form a path. ``inflow`` counts a teacher's
    incoming transitions, and ``score`` is their PageRank in the branch's transition graph.
    """
    first_lessons = (
        student_attendance(spark, source, config)
        .of_lessons(isnotnull("tea_id") & isnotnull("class_time"))
        .per_booking("tea_id", met=F.min("class_time"))
        .groupBy(*STUDENT_KEY, "tea_id")
        .agg(F.min("met").alias("met"))
    )
    src = col("earlier.tea_id").alias("src")
    dst = col("later.tea_id").alias("dst")
    edges = materialize(
        pair_consecutive_rows(
            first_lessons, STUDENT_KEY, ["met", "tea_id"], month_text("met")
        )
        .groupBy("city_id", src, dst)
        .agg(count("*").alias("weight"))
    )
    inflows = edges.groupBy(col("dst").alias("node"), "city_id").agg(
        F.sum("weight").alias("inflow")
    )
    return (
        page_rank(edges, ["city_id"], iterations, damping)
        .join(inflows, ["node", "city_id"], "left")
        .fillna(0, ["inflow"])
        .select("city_id", col("node").alias("tea_id"), "inflow", "score")
    )
