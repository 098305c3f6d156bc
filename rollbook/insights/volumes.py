"""Teaching volume metrics by branch, month, lesson, day and venue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    grouping,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    median,
    sequence,
    when,
    zeroifnull,
)

from rollbook.config import CLASSROOM_MODES, DEFAULT_CONFIG, MODES, ReportConfig
from rollbook.functions.dates import (
    day_number,
    month_text,
    date_from_day_number,
    parse_epoch_minutes,
)
from rollbook.functions.measures import min_struct, mode_mask
from rollbook.operators.joins import skew_join, union_by_name
from rollbook.operators.sequences import (
    make_intervals_disjoint,
    explode_interval_deltas,
)
from rollbook.plans import rules
from rollbook.plans.attendance import (
    PACKAGE_COLUMNS,
    Attendance,
    covered_range,
    student_attendance,
)
from rollbook.plans.students import join_report_rows, student_profiles, study_summary
from rollbook.sources.schemas import CLASS_KEY, SEAT_KEY, STUDENT_KEY
from rollbook.sources.warehouse import Source, open_warehouse


def branch_report_summary(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up the student report by branch and mode segment, with branch and school totals.

    Uses the report rows without computing either ranking. The median is exact; Spark computes it
    by merging one count per distinct lesson total rather than individual rows.
    """
    warehouse = open_warehouse(spark, source)
    students = student_profiles(warehouse, config)
    study_stats = study_summary(warehouse, config)
    report_df = join_report_rows(warehouse, students, study_stats, stored=False)
    level = (
        when(grouping("city_id") == 1, "school")
        .when(grouping("class_type") == 1, "branch")
        .otherwise("segment")
    )
    summary = report_df.rollup("city_id", "class_type").agg(
        count("*").alias("report_rows"),
        F.sum("lessons").alias("lessons"),
        median("lessons").alias("median_lessons"),
        avg("stu_study_years").alias("mean_years"),
        count("stu_first_online_class_time").alias("online_rows"),
        level.alias("level"),
    )
    return summary.select("level", *summary.columns[:-1])


def _count_students_by_month_and_mode(
    attendance: Attendance, month: Column
) -> DataFrame:
    """Return partial distinct student counts per branch by month and mode (null means all).

    Bookings are shuffled by student with their months in an array, which is exploded only after
    the shuffle. Modes are then aggregated into a bitmask to avoid row fan-out.
    """
    package_months = (
        attendance.per_package(month, "class_type")
        .groupBy(*PACKAGE_COLUMNS, "class_type")
        .agg(collect_list("lesson_month").alias("months"))
    )
    has_mode = col("modes").bitwiseAND(col("class_type").cast("long")) > 0
    return (
        attendance.by_student(attendance.bookings_of(package_months))
        .withColumn(
            "lesson_month", explode(array_append("months", lit(None).cast("string")))
        )
        .groupBy(*STUDENT_KEY, "lesson_month")
        .agg(mode_mask().alias("modes"))
        .groupBy("city_id", "lesson_month", "modes")
        .agg(count("*").alias("students"))
        .withColumn("class_type", explode(lit([*MODES, None])))
        .filter(isnull("class_type") | has_mode)
        .drop("modes")
    )


def lesson_volume_cube(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count lessons, distinct students and distinct classes over a cube of branch, month and mode.

    A null dimension marks the total over all its values. Each student and class belongs to one
    branch, so school-wide distinct counts are the sums of the branch counts.
    """
    attendance = student_attendance(spark, source, config).dated()
    month = month_text("class_time").alias("lesson_month")
    dims = ["lesson_month", "class_type"]
    grouping_sets = [["city_id", *subset] for subset in (dims, dims[:1], dims[1:], [])]
    branch_counts = union_by_name(
        attendance.volume(*CLASS_KEY, month, "class_type")
        .groupingSets(grouping_sets, "city_id", *dims)
        .agg(
            F.sum("lessons").alias("lessons"), count_distinct("cla_id").alias("classes")
        ),
        _count_students_by_month_and_mode(attendance, month),
    )
    return branch_counts.groupingSets([["city_id", *dims], dims], "city_id", *dims).agg(
        *(
            F.sum(measure).alias(measure)
            for measure in ("lessons", "students", "classes")
        )
    )


def lesson_headcounts(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each held lesson's expected headcount and the change from the class's previous lesson.

    Headcounts are a running sum of deltas at the start and end of each student's lesson range, so
    the cost scales with the number of bookings rather than lessons attended.
    """
    attendance = student_attendance(spark, source, config)
    first, last = covered_range(config.refund_bounds)
    classes = attendance.classes.select(*CLASS_KEY, "total_cuc_cnt").distinct()
    intervals = skew_join(attendance.bookings, classes, CLASS_KEY).select(
        *SEAT_KEY, first.alias("first"), last.alias("last")
    )
    deltas = make_intervals_disjoint(intervals, SEAT_KEY, "first", "last").select(
        *CLASS_KEY,
        explode_interval_deltas("first", "last", at="cuc_no", step="joining"),
    )
    held_lessons = skew_join(attendance.timetable, classes, CLASS_KEY, "left_semi")
    lesson_window = Window.partitionBy(*CLASS_KEY).orderBy("cuc_no")
    return (
        union_by_name(
            deltas,
            held_lessons.select(*CLASS_KEY, "cuc_no", lit(True).alias("held")).dropna(),
        )
        .groupBy(*CLASS_KEY, "cuc_no")
        .agg(F.sum("joining").alias("joining"), bool_or("held").alias("held"))
        .withColumn("students", zeroifnull(F.sum("joining").over(lesson_window)))
        .filter("held")
        .withColumn(
            "student_change", col("students") - lag("students").over(lesson_window)
        )
        .select(
            "city_id", "cla_id", col("cuc_no").cast("int"), "students", "student_change"
        )
    )


def daily_enrolled_students(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count occupied seats and distinct enrolled students per branch and day.

    A seat is occupied from the student's first lesson in the class to their last. Deltas are
    aggregated per branch before expanding to calendar days, which avoids a row per seat per day.
    """
    day = day_number("lesson_day")
    seat_intervals = (
        student_attendance(spark, source, config)
        .dated()
        .per_booking(first=F.min(day), last=F.max(day))
        .groupBy(*SEAT_KEY)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    student_intervals = make_intervals_disjoint(
        seat_intervals, STUDENT_KEY, "first", "last"
    )
    deltas = union_by_name(
        seat_intervals.select(
            "city_id", explode_interval_deltas("first", "last", at="day", step="seats")
        ),
        student_intervals.select(
            "city_id",
            explode_interval_deltas("first", "last", at="day", step="students"),
        ),
    )
    day_window = Window.partitionBy("city_id").orderBy("day")
    return (
        deltas.groupBy("city_id", "day")
        .agg(F.sum("seats").alias("seats"), F.sum("students").alias("students"))
        .withColumns(
            {
                "seats": F.sum("seats").over(day_window),
                "students": F.sum("students").over(day_window),
                "until": lead("day").over(day_window) - 1,
            }
        )
        .filter(col("seats") > 0)
        .withColumn("day", explode(sequence("day", "until")))
        .select(
            "city_id",
            date_from_day_number(col("day")).alias("on_day"),
            "seats",
            "students",
        )
    )


def venue_peak_load(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the ``rooms`` needed per venue and month from peak concurrent classroom lessons.

    Includes future scheduled lessons. ``peak_start`` is the first start time to reach the peak.
    """
    warehouse = open_warehouse(spark, source)
    venue_key = ["venue_id", "city_id"]
    class_venues = (
        rules.valid_classes(warehouse, config)
        .filter(col("class_type").isin(*CLASSROOM_MODES) & isnotnull("venue_id"))
        .select("cla_id", *venue_key)
        .distinct()
    )
    # Lessons have a fixed duration, so a trailing window of that length covers those in progress.
    overlap_window = (
        Window.partitionBy(*venue_key)
        .orderBy("minute")
        .rangeBetween(1 - config.lesson_minutes, 0)
    )
    return (
        skew_join(rules.timed_lessons(warehouse), class_venues, CLASS_KEY)
        .groupBy(*venue_key, "start")
        .agg(count_distinct("cla_id").alias("starting"))
        .withColumn("minute", parse_epoch_minutes("start"))
        .withColumn("running", F.sum("starting").over(overlap_window))
        .filter(isnotnull("minute"))
        .groupBy("city_id", "venue_id", month_text("start").alias("lesson_month"))
        .agg(
            F.sum("starting").alias("lessons"),
            F.max("running").alias("rooms"),
            min_struct(-col("running"), "start")["start"].alias("peak_start"),
        )
    )
