"""Per-student highlights that supplement the retrospective report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    btrim,
    col,
    collect_set,
    concat,
    count,
    dayofyear,
    desc,
    explode,
    floor,
    isnotnull,
    length,
    lit,
    position,
    replace,
    sequence,
    size,
    split,
    when,
    year,
    zeroifnull,
)

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import month_text, week_number, week_start
from rollbook.functions.measures import min_struct, hours
from rollbook.functions.text import clean_name
from rollbook.operators.calendars import (
    WORD_BITS,
    bit_mask,
    build_calendar_bitmaps,
    to_bit_string,
    word_index,
)
from rollbook.operators.joins import skew_join
from rollbook.operators.ranking import add_row_number, top_n_per_group
from rollbook.plans import rules
from rollbook.plans.attendance import PACKAGE_KEY, student_attendance
from rollbook.plans.students import count_lessons
from rollbook.sources.schemas import STAFF_KEY, STUDENT_KEY, TEACHERS
from rollbook.sources.warehouse import Source, open_warehouse
from rollbook.storage.scratch import materialize

EARLY_MILESTONES = (10, 50)
MILESTONE_STEP = 100

_WORDS_PER_YEAR = 366 // WORD_BITS + 1


def student_yearly_recap(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each student's lessons, study days, classes, subjects and teachers per year.

    ``running_lessons`` is the cumulative lesson count. ``lesson_change`` is the change from the
    previous calendar year, which counts as 0 if it had no lessons.
    """
    day = dayofyear("lesson_day")
    day_bitmaps = {
        f"days_{word}": bit_or(
            when(word_index(day) == word, bit_mask(day)).otherwise(0)
        )
        for word in range(_WORDS_PER_YEAR)
    }
    year_window = Window.partitionBy(*STUDENT_KEY).orderBy("study_year")
    previous_year_lessons = zeroifnull(
        F.sum("lessons").over(year_window.rangeBetween(-1, -1))
    )
    attendance = student_attendance(spark, source, config)

    def count_unique(column: str) -> Column:
        # Cardinality per student-year is low, and each ``count_distinct`` would duplicate all rows.
        return size(collect_set(column)).cast("long")

    return (
        attendance.dated()
        .per_booking(
            year("lesson_day").alias("study_year"), "subj_id", "tea_id", **day_bitmaps
        )
        .repartition(attendance.tasks, *STUDENT_KEY)
        .groupBy("city_id", "stu_id", "study_year")
        .agg(
            F.sum("lessons").alias("lessons"),
            hours(F.sum("lessons"), config.lesson_hours).alias("hours"),
            sum(bit_count(bit_or(c)) for c in day_bitmaps)
            .cast("long")
            .alias("study_days"),
            count_unique("cla_id").alias("classes"),
            count_unique("subj_id").alias("subjects"),
            count_unique("tea_id").alias("teachers"),
        )
        .select(
            "*",
            F.sum("lessons").over(year_window).alias("running_lessons"),
            (col("lessons") - previous_year_lessons).alias("lesson_change"),
        )
    )


def student_favourite_teacher(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the teacher who taught each student the most lessons, breaking ties by smallest id."""
    warehouse = open_warehouse(spark, source)
    attendance = student_attendance(spark, warehouse, config).of_lessons(
        isnotnull("tea_id")
    )
    favourites = (
        count_lessons(attendance, "tea_id")
        .groupBy(*STUDENT_KEY)
        .agg(
            min_struct(-col("lessons"), "tea_id")["tea_id"].alias("tea_id"),
            F.max("lessons").alias("lessons"),
            (F.max("lessons") / F.sum("lessons")).alias("share"),
        )
    )
    name_agg = F.min(clean_name("tea_real_name")).alias("tea_name")
    teacher_names = warehouse[TEACHERS].groupBy(*STAFF_KEY).agg(name_agg)
    return skew_join(favourites, teacher_names, STAFF_KEY, "left").select(
        "city_id", "stu_id", "tea_id", "tea_name", "lessons", "share"
    )


def student_study_streaks(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each student's longest streak of active weeks (earliest if tied) and longest break."""
    week = week_number("lesson_day")
    week_bitmaps = (
        student_attendance(spark, source, config)
        .dated()
        .per_booking(word_index(week), weeks=bit_or(bit_mask(week)))
    )
    week_bits, week_offset = to_bit_string(col("calendar"), "weeks")
    # ``weeks`` has one character per week. Among runs of the same digit, the longest sorts last.
    longest_streak = array_max(split("weeks", "0+"))
    longest_break = array_max(split(btrim("weeks", lit("0")), "1+"))
    return (
        build_calendar_bitmaps(week_bitmaps, STUDENT_KEY, "weeks")
        .withColumn("weeks", week_bits)
        .withColumn("streak", longest_streak)
        .select(
            "city_id",
            "stu_id",
            length(replace("weeks", lit("0"))).cast("long").alias("active_weeks"),
            length("streak").cast("long").alias("streak_weeks"),
            week_start(week_offset + position("streak", "weeks") - 1).alias(
                "streak_start"
            ),
            length(longest_break).cast("long").alias("break_weeks"),
        )
    )


def _count_milestones(lesson_count: Column) -> Column:
    early_count = sum(
        (lesson_count >= milestone).cast("int") for milestone in EARLY_MILESTONES
    )
    return early_count + floor(lesson_count / MILESTONE_STEP)


def _filter_milestone_crossings(
    df: DataFrame, window: WindowSpec, head_start: Column
) -> DataFrame:
    """Keep rows where the running lesson total crosses a milestone from ``before`` to ``after``."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("after", head_start + F.sum("lessons").over(cumulative_window))
        .withColumn("before", col("after") - col("lessons"))
        .filter(_count_milestones(col("after")) > _count_milestones(col("before")))
    )


def student_milestones(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each student's 10th, 50th and every 100th lesson, ignoring null timestamps.

    Monthly counts identify the months that contain a milestone. Only those months are expanded to
    individual lessons, and each month is sorted separately.
    """
    attendance = student_attendance(spark, source, config).of_lessons(
        isnotnull("class_time")
    )
    month = month_text("class_time")
    student_month_key = [*STUDENT_KEY, "month"]
    lesson_columns = ["class_time", "cla_id", "tea_id", "subj_id"]

    booking_months = attendance.per_booking(month.alias("month"))
    milestone_months = _filter_milestone_crossings(
        booking_months.groupBy(*student_month_key).agg(
            F.sum("lessons").alias("lessons")
        ),
        Window.partitionBy(*STUDENT_KEY).orderBy("month"),
        head_start=lit(0),
    ).select(*student_month_key, col("before").alias("earlier_months"))

    milestone_packages = (
        skew_join(booking_months, milestone_months, student_month_key)
        .groupBy("stu_id", "month", "earlier_months", *PACKAGE_KEY)
        .agg(count("*").alias("lessons"))
    )
    crossings = _filter_milestone_crossings(
        attendance.lessons_of(milestone_packages).filter(month == col("month")),
        Window.partitionBy(*student_month_key).orderBy(*lesson_columns),
        head_start=col("earlier_months"),
    )

    before = col("before")
    after = col("after")
    lesson_no = col("lesson_no")
    steps = sequence(before - before % MILESTONE_STEP, after, lit(MILESTONE_STEP))
    return (
        crossings.withColumn(
            "lesson_no", explode(concat(lit([*EARLY_MILESTONES]), steps))
        )
        .filter((lesson_no > before) & (lesson_no <= after))
        .select("city_id", "stu_id", lesson_no.cast("int"), *lesson_columns)
    )


def student_overall_effort(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank students by lesson count across all branches.

    ``overall_rank`` breaks ties by branch and id; ``shared_rank`` and ``share_below`` do not.
    """
    counts = count_lessons(student_attendance(spark, source, config))
    order_by = [desc("lessons"), "city_id", "stu_id"]
    ranked = add_row_number(counts, [], order_by, "overall_rank", "long")
    student_count = ranked.count()
    # One row per distinct lesson count, so fewer than sqrt(2 * total lessons) rows.
    shared_ranks = ranked.groupBy("lessons").agg(
        F.min("overall_rank").alias("shared_rank"),
        ((student_count - F.max("overall_rank")) / student_count).alias("share_below"),
    )
    return skew_join(ranked, materialize(shared_ranks), ["lessons"]).select(
        "city_id", "stu_id", "lessons", "overall_rank", "shared_rank", "share_below"
    )


def subject_top_students(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    top_n: int = 10,
) -> DataFrame:
    """Return the top active students by lessons per branch and subject; smallest id breaks ties."""
    warehouse = open_warehouse(spark, source)
    counts = count_lessons(
        student_attendance(spark, warehouse, config).with_subject(), "subj_id"
    )
    active_students = (
        rules.active_students(warehouse, config.as_of).select(*STUDENT_KEY).distinct()
    )
    candidates = counts.join(active_students, list(STUDENT_KEY), "left_semi")
    return top_n_per_group(
        candidates, ["city_id", "subj_id"], [desc("lessons"), "stu_id"], top_n
    ).select("city_id", "subj_id", "place", "stu_id", "lessons")
