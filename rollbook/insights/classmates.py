"""Co-attendance analyses: closest classmates, study circles and class progression chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead

from rollbook.config import CLASSROOM_MODES, DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import day_number
from rollbook.functions.measures import min_struct
from rollbook.operators.graphs import connected_components, find_roots
from rollbook.operators.joins import skew_join, union_by_name
from rollbook.operators.overlaps import LARGE_GROUP_THRESHOLD, Overlaps
from rollbook.plans.attendance import PACKAGE_COLUMNS, Attendance, student_attendance
from rollbook.sources.schemas import CLASS_KEY
from rollbook.sources.warehouse import Source
from rollbook.storage.scratch import materialize


def _build_class_overlaps(attendance: Attendance, crowd_size: int) -> Overlaps:
    """Build overlaps with in-person and dual-teacher classes as groups and attendees as members."""
    seats = attendance.in_modes(*CLASSROOM_MODES).seats()
    memberships = seats.withColumnsRenamed({"cla_id": "group", "stu_id": "member"})
    return Overlaps(memberships, ["city_id"], crowd_size)


def student_closest_classmate(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    crowd_size: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return each student's classmate count and the classmate with the most shared classes."""
    closest = _build_class_overlaps(
        student_attendance(spark, source, config), crowd_size
    ).closest()
    return closest.select(
        "city_id",
        col("member").alias("stu_id"),
        col("partners").alias("classmates"),
        col("closest").alias("closest_id"),
        col("shared").alias("shared_classes"),
    )


def study_circles(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    min_shared: int = 3,
    crowd_size: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Group students into study circles, the connected components of the co-attendance graph.

    Two students are linked if they share at least ``min_shared`` classes. ``circle_id`` is the
    smallest student id in the component, and ``links`` is the student's degree.
    """
    overlaps = _build_class_overlaps(
        student_attendance(spark, source, config), crowd_size
    )
    edges, degrees = overlaps.graph(min_shared)
    components = connected_components(edges.toDF("city_id", "src", "dst"), ["city_id"])
    students = materialize(
        components.withColumnRenamed("node", "member").join(
            degrees, ["member", "city_id"]
        )
    )
    circles = students.groupBy("component", "city_id").agg(
        F.min("member").alias("circle_id"), count("*").alias("circle_size")
    )
    return skew_join(students, circles, ["component", "city_id"]).select(
        "city_id",
        col("member").alias("stu_id"),
        "circle_id",
        "circle_size",
        col("partners").alias("links"),
    )


def class_progression_chains(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    min_shared: int = 3,
    crowd_size: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return each class's predecessor, root class and depth in its progression chain.

    The predecessor is the earlier class in the same subject that shares the most students, and at
    least ``min_shared``. Ties are broken by latest start date, then by smallest id.
    """
    attendance = student_attendance(spark, source, config).dated()
    packages = materialize(
        attendance.per_package(
            start=day_number(F.min("lesson_day")), subj_id=F.min("subj_id")
        )
    )
    classes = materialize(
        packages.groupBy(*CLASS_KEY).agg(
            F.min("start").alias("start"), F.min("subj_id").alias("subj_id")
        )
    )
    package_sizes = packages.select(*PACKAGE_COLUMNS)
    # To get class-to-class overlaps, treat each student as a group and their classes as members.
    memberships = (
        attendance.bookings_of(
            package_sizes.join(classes, list(CLASS_KEY)), package_sizes
        )
        .selectExpr("stu_id AS group", "cla_id AS member", "city_id", "subj_id")
        .dropna()
        .distinct()
    )
    overlaps = Overlaps(memberships, ["city_id", "subj_id"], crowd_size)
    best_candidate = min_struct(-col("shared"), -col("other_start"), "other")["other"]
    parents = (
        _find_predecessor_candidates(overlaps, classes, min_shared)
        .groupBy(col("member").alias("cla_id"), "city_id")
        .agg(best_candidate.alias("parent"))
    )
    forest = classes.join(parents, list(CLASS_KEY), "left").select(
        "city_id", col("cla_id").alias("node"), "parent"
    )
    return find_roots(forest, ["city_id"]).select(
        "city_id",
        col("node").alias("cla_id"),
        col("parent").alias("previous_id"),
        col("root").alias("root_id"),
        "depth",
    )


def _find_predecessor_candidates(
    overlaps: Overlaps, classes: DataFrame, min_shared: int
) -> DataFrame:
    """Pair each class ``member`` with earlier classes ``other`` that include its predecessor."""
    starts = classes.select("city_id", col("cla_id").alias("member"), "start")
    other_starts = starts.toDF("city_id", "other", "other_start")
    candidates = skew_join(
        overlaps.pairs(min_shared), other_starts, ["other", "city_id"]
    )
    candidates = skew_join(candidates, starts, ["member", "city_id"])
    if overlaps.has_crowds:
        # Classes in a profile share the same large groups with any given class, so only the latest
        # to start before it is a candidate. Window partitions hold at most one row per day.
        profile_key = ["profile", *overlaps.scope]
        class_profiles = overlaps.profiles.join(starts, ["member", "city_id"])
        start_window = Window.partitionBy(*profile_key).orderBy("other_start")
        profile_starts = (
            class_profiles.groupBy(*profile_key, col("start").alias("other_start"))
            .agg(F.min("member").alias("other"))
            .withColumn("next_start", lead("other_start").over(start_window))
        )
        linked_starts = overlaps.across(
            overlaps.profile_links(min_shared), profile_starts
        )
        profile_candidates = skew_join(class_profiles, linked_starts, profile_key)
        candidates = union_by_name(
            candidates,
            profile_candidates.filter("next_start IS NULL OR start <= next_start"),
        )
    return candidates.filter(col("other_start") < col("start"))
