"""Approximate quantiles and percentile ranks from mergeable sketches, with no per-branch sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import parse_epoch_seconds, format_epoch_seconds
from rollbook.operators.joins import skew_join
from rollbook.plans import rules
from rollbook.plans.attendance import student_attendance
from rollbook.plans.students import count_lessons
from rollbook.sources.schemas import STUDENT_KEY
from rollbook.sources.warehouse import Source, open_warehouse
from rollbook.storage.scratch import materialize

# The relative rank error of a quantile sketch is at most 1 / ACCURACY.
ACCURACY = 2_000

# Each branch is split into 2**7 equal-frequency buckets, so using a midpoint adds under 0.4% error.
BAND_BITS = 7


def approx_lesson_quantiles(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate lesson count percentiles per branch and school-wide (null ``city_id``)."""
    quantiles = percentile_approx(
        "lessons", [percent / 100 for percent in percents], ACCURACY
    )
    return (
        count_lessons(student_attendance(spark, source, config))
        .rollup("city_id")
        .agg(map_from_arrays(lit(list(percents)), quantiles).alias("quantiles"))
        .select("city_id", explode("quantiles").alias("pct", "lessons"))
    )


def approx_seniority_percentile(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate, for each active student, the fraction of their branch that signed up later."""
    num_buckets = 2**BAND_BITS
    probabilities = [n / num_buckets for n in range(1, num_buckets)]
    students = materialize(
        rules.active_students(open_warehouse(spark, source), config.as_of)
        .groupBy(*STUDENT_KEY)
        .agg(F.min(parse_epoch_seconds("create_time")).alias("signup"))
        .dropna()
    )
    boundaries = students.groupBy("city_id").agg(
        percentile_approx("signup", probabilities, ACCURACY).alias("borders")
    )
    bucketed = skew_join(students, materialize(boundaries), ["city_id"])

    # Binary search, one bit at a time, for the number of boundaries at or before the sign-up time.
    bucket = col("band")
    bucketed = bucketed.withColumn("band", lit(0))
    for bit in reversed(range(BAND_BITS)):
        in_upper_half = element_at("borders", bucket + 2**bit) <= col("signup")
        bucketed = bucketed.withColumn(
            "band", when(in_upper_half, bucket + 2**bit).otherwise(bucket)
        )
    return bucketed.select(
        "city_id",
        "stu_id",
        format_epoch_seconds("signup").alias("signup_time"),
        (1 - (bucket + 0.5) / num_buckets).alias("share_later"),
    )
