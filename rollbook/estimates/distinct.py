"""Approximate distinct counts from mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    size,
    sort_array,
    substring,
    when,
    xxhash64,
)

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import month_text
from rollbook.operators.joins import salted_join, skew_join
from rollbook.operators.overlaps import LARGE_GROUP_THRESHOLD
from rollbook.plans.attendance import student_attendance
from rollbook.sources.schemas import CLASS_KEY, STUDENT_KEY
from rollbook.sources.warehouse import Source, open_warehouse
from rollbook.storage.database import Database
from rollbook.storage.scratch import materialize

# 2**14 registers give a standard error of 0.8% in at most 16 KB. Small sets take four bytes per
# element and are practically exact.
PRECISION = 14
# A class sketch is merged once per student, so it uses half the registers, for an error of 1.1%.
CLASS_PRECISION = 13

SKETCH_TABLE = "monthly_student_sketches"


def _student_sketch(precision: int = PRECISION) -> Column:
    # Hash the id first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("stu_id"), precision).alias("sketch")


def estimate_students_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students per branch by month, year and ``all`` from monthly sketches."""
    periods = array("month", substring("month", 1, len("yyyy")), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("city_id", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("students"))
    )


def approx_active_students(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    work: Database | None = None,
) -> DataFrame:
    """Write a sketch of attending students per branch and month, and return estimated counts."""
    sketches = (
        student_attendance(spark, open_warehouse(spark, source, validate=True), config)
        .dated()
        .per_booking(month_text("class_time").alias("month"))
        .groupBy("month", "city_id")
        .agg(_student_sketch())
    )
    return estimate_students_by_period(
        (work or Database.scratch(spark)).replace(SKETCH_TABLE, sketches)
    )


def approx_classmate_reach(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    large_class_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Estimate each student's number of distinct classmates, including the student.

    The sketches of a student's classes are merged, so each classmate counts once. The estimate is
    then clamped between the size of the largest class and the combined size of all their classes.

    Only sketches of classes with at most ``large_class_threshold`` members are shuffled by student.
    Those of larger classes are merged once per distinct set of large classes (``crowds``), and
    students are then joined on that set.
    """
    attendance = student_attendance(spark, source, config)
    seats = materialize(attendance.seats())
    class_size = count("*").alias("members")
    classes = materialize(
        seats.groupBy(*CLASS_KEY).agg(class_size, _student_sketch(CLASS_PRECISION))
    )
    is_large = col("members") > large_class_threshold
    class_set_key = ["crowds", "city_id"]
    large_class_ids = sort_array(collect_list(when(is_large, col("cla_id")))).alias(
        "crowds"
    )

    def join_to_seats(df: DataFrame) -> DataFrame:
        sized = df.withColumn("seats", col("members"))
        sizes = sized.select(*CLASS_KEY, "seats")
        return salted_join(
            seats, sized, CLASS_KEY, sizes=sizes, size="seats", spread_by=["stu_id"]
        )

    large_class_sets = (
        join_to_seats(classes.filter(is_large).drop("sketch"))
        .groupBy(*STUDENT_KEY)
        .agg(large_class_ids)
        .groupBy(*class_set_key)
        .count()
        .withColumn("cla_id", explode("crowds"))
    )
    class_set_sketches = materialize(
        skew_join(large_class_sets, classes.filter(is_large), CLASS_KEY)
        .groupBy(*class_set_key, "count")
        .agg(hll_union_agg("sketch").alias("crowd_sketch"))
    )
    students = (
        join_to_seats(classes.withColumn("sketch", when(~is_large, col("sketch"))))
        .repartition(attendance.tasks, *STUDENT_KEY)
        .groupBy(*STUDENT_KEY)
        .agg(
            count("*").alias("classes"),
            F.max("members").alias("least"),
            (F.sum(col("members") - 1) + 1).alias("most"),
            hll_union_agg("sketch").alias("sketch"),
            large_class_ids,
        )
    )
    large_class_count = size("crowds")
    merged_sketch = when(
        large_class_count == col("classes"), col("crowd_sketch")
    ).otherwise(hll_union("crowd_sketch", "sketch"))
    large_class_students = salted_join(
        students.filter(large_class_count > 0),
        class_set_sketches,
        class_set_key,
        sizes=class_set_sketches.drop("crowd_sketch"),
        size="count",
        spread_by=["stu_id"],
    ).withColumn("sketch", merged_sketch)
    reach = greatest("least", least(hll_sketch_estimate("sketch"), "most"))
    return (
        students.filter(large_class_count == 0)
        .unionByName(large_class_students.drop("crowd_sketch"))
        .select("city_id", "stu_id", "classes", reach.alias("reach"))
    )
