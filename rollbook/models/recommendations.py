"""Subject recommendations for each student, using item-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    desc_nulls_last,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
    year,
)

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.operators.joins import skew_join, union_by_name
from rollbook.operators.ranking import top_n_per_group
from rollbook.plans.attendance import student_attendance
from rollbook.sources.schemas import STUDENT_KEY
from rollbook.sources.warehouse import Source
from rollbook.storage.scratch import materialize


def recommend_subjects(histories: DataFrame, top_n: int) -> DataFrame:
    """Return the top new subjects for each distinct ``history``, given its ``count`` of students.

    A candidate's score is the sum, over the subjects in the history, of the fraction of that
    subject's students who also took the candidate. Remaining slots fall back to the most popular
    subjects. Intermediate data scales with the subject catalogue, not the number of students.
    """
    taken = histories.withColumn("taken", explode("history"))
    cooccurrences = (
        taken.withColumn("subj_id", explode("history"))
        .groupBy("taken", "subj_id")
        .agg(F.sum("count").alias("students"))
    )
    # A subject co-occurs most often with itself, so the maximum is its total student count.
    confidence = col("students") / F.max("students").over(Window.partitionBy("taken"))
    related = taken.join(cooccurrences.withColumn("score", confidence), "taken")

    subjects_by_popularity = (
        cooccurrences.filter(col("taken") == col("subj_id"))
        .agg(sort_array(collect_list(struct(-col("students"), "subj_id")))["subj_id"])
        .scalar()
    )
    fallback_subjects = F.slice("popular", 1, size("history") + top_n)
    popular = histories.withColumn("popular", subjects_by_popularity).select(
        "history", posexplode(fallback_subjects).alias("position", "subj_id")
    )
    candidates = (
        union_by_name(related, popular)
        .filter(~array_contains("history", col("subj_id")))
        .groupBy("history", "subj_id")
        .agg(
            F.round(F.sum("score"), 9).alias("score"),
            F.min("position").alias("position"),
        )
    )
    order = [desc_nulls_last("score"), asc_nulls_last("position"), "subj_id"]
    return top_n_per_group(candidates, ["history"], order, top_n).drop(
        "score", "position"
    )


def subject_recommendations(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    before_year: int | None = None,
    top_n: int = 3,
) -> DataFrame:
    """Return up to ``top_n`` subjects that each student has not taken yet, ranked best first.

    Only lessons before ``before_year`` count. It defaults to the report date's year minus one.
    """
    histories = materialize(
        student_attendance(spark, source, config)
        .with_subject()
        .of_lessons(year("lesson_day") < (before_year or config.as_of.year - 1))
        .per_booking("subj_id")
        .groupBy(*STUDENT_KEY)
        .agg(sort_array(collect_set("subj_id")).alias("history"))
    )
    recommendations = materialize(
        recommend_subjects(histories.groupBy("history").count(), top_n)
    )
    return skew_join(histories, recommendations, ["history"]).select(
        "city_id", "stu_id", "place", "subj_id"
    )
