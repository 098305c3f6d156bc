"""Attendance, inferred from bookings and the timetable.

The school does not record attendance. A booking pays for the last ``reg_cuc_cnt`` lessons of a
class and a refund cancels the last ``ret_cuc_cnt``, so each booking covers a range of lesson
numbers, and the student is assumed to have attended every held lesson in that range.

At student-lesson grain the data is about ten times the size of the largest source table, and few
queries need it. Bookings of one class with the same lesson counts form a *package* and cover the
same lessons. :class:`Attendance` aggregates lessons once per package and joins the result back to
the bookings. The number of packages per class is nearly independent of class size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from rollbook.config import DEFAULT_CONFIG, RefundBounds, ReportConfig
from rollbook.functions.dates import parse_date_prefix
from rollbook.functions.predicates import all_not_null
from rollbook.operators.joins import (
    repartition_with_salt,
    salted_join,
    skew_join,
    union_by_name,
)
from rollbook.operators.partitions import configure_small_splits, estimate_partitions
from rollbook.plans import rules
from rollbook.session import shuffle_partitions
from rollbook.sources.schemas import CLASS_KEY, SEAT_KEY, STUDENT_KEY
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.buckets import BucketSpec
from rollbook.storage.database import Database

PACKAGE_KEY = (*CLASS_KEY, "kind", "reg_cuc_cnt", "ret_cuc_cnt")
PACKAGE_COLUMNS = (*PACKAGE_KEY, "bookings")

_VENUE_AND_SUBJECT = ("venue_id", "venue_name", "subj_id", "subj_name")
_CLASS_DETAILS = (*_VENUE_AND_SUBJECT, "class_type")
_LESSON_COLUMNS = (
    "city_id",
    "stu_id",
    "cla_id",
    "class_time",
    "venue_id",
    "venue_name",
    "tea_id",
    "subj_id",
    "subj_name",
    "class_type",
)

# Sentinel for open-ended ranges; larger than any 32-bit lesson number.
_OPEN_END = 2**32


def first_remaining_lesson(count_col: str) -> Column:
    """Return the first lesson number of a class's last ``count_col`` lessons, without clamping."""
    return col("total_cuc_cnt").cast("long") - col(count_col) + 1


def covered_range(bounds: RefundBounds) -> tuple[Column, Column]:
    """Return the inclusive bounds of the lesson numbers that a booking covers in a class.

    A null lesson count or an unknown ``kind`` yields a null bound, which matches no lessons.
    """
    start = first_remaining_lesson("reg_cuc_cnt")
    end = first_remaining_lesson("ret_cuc_cnt")
    if bounds is RefundBounds.LITERAL:
        # The boolean result of ``end >= n`` (0 or 1) is compared with the start. A late enrolment
        # never matches, and a start below 1 always does.
        lower = when(end.isNotNull() & (start <= 1), -_OPEN_END)
        upper = when(start == 1, end).otherwise(_OPEN_END)
    else:
        lower = start
        upper = end if bounds is RefundBounds.INCLUSIVE else end - 1
    is_paid = col("kind") == rules.PAID
    is_refund = col("kind") == rules.REFUND
    return (
        when(is_paid, start).when(is_refund, lower),
        when(is_paid, _OPEN_END).when(is_refund, upper),
    )


def covers_lesson(bounds: RefundBounds) -> Column:
    """Return a predicate for whether a booking covers a lesson of its class."""
    return col("cuc_no").between(*covered_range(bounds))


@dataclass(frozen=True)
class Attendance:
    """Bookings and their candidate lessons, joined on demand at the grain each query needs.

    Inputs are not deduplicated: duplicate booking, class and timetable rows are all counted.

    Attributes:
        bookings: Rows of :func:`rollbook.plans.rules.bookings`.
        classes: Eligible class rows, without the lead teacher column.
        timetable: Held lessons. ``tea_id`` is the teacher who taught the lesson, and
            ``lesson_day`` is the date parsed from ``class_time``, if valid.
        bounds: How lessons are credited after a withdrawal.
    """

    bookings: DataFrame
    classes: DataFrame
    timetable: DataFrame
    bounds: RefundBounds

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        config: ReportConfig,
        bookings: DataFrame | None = None,
    ) -> Attendance:
        """Build attendance as of the report date; ``bookings`` defaults to all made by then."""
        held_lessons = rules.held_lessons(warehouse, config.as_of)
        return cls(
            bookings=(
                rules.bookings(warehouse, config.as_of)
                if bookings is None
                else bookings
            ),
            classes=rules.started_classes(warehouse, config).drop("tea_id"),
            timetable=held_lessons.withColumn(
                "lesson_day", parse_date_prefix("class_time")
            ),
            bounds=config.refund_bounds,
        )

    def of_bookings(self, condition: Column) -> Attendance:
        """Filter the bookings by ``condition``."""
        return replace(self, bookings=self.bookings.filter(condition))

    def of_classes(self, condition: Column) -> Attendance:
        """Filter the class rows by ``condition``."""
        return replace(self, classes=self.classes.filter(condition))

    def of_lessons(self, condition: Column) -> Attendance:
        """Filter the timetable rows by ``condition``."""
        return replace(self, timetable=self.timetable.filter(condition))

    def prepare_batches(self) -> Callable[[DataFrame], Attendance]:
        """Bucket classes and timetable by class key, and return a per-batch attendance builder.

        Each batch of bookings then reads only the buckets containing its classes, and filters out
        the other classes in those buckets before any shuffle.
        """
        join_keys = list(CLASS_KEY)
        bucket_spec = BucketSpec(
            join_keys, shuffle_partitions(self.classes.sparkSession)
        )
        bucketed_dfs = [
            bucket_spec.materialize(df) for df in (self.classes, self.timetable)
        ]

        def build_batch_attendance(bookings: DataFrame) -> Attendance:
            bucket_filter = col("bucket").isin(bucket_spec.touched_by(bookings))
            batch_keys = bookings.select(*join_keys).distinct()
            classes, timetable = (
                df.filter(bucket_filter)
                .drop("bucket")
                .join(batch_keys, join_keys, "left_semi")
                for df in bucketed_dfs
            )
            return replace(
                self, bookings=bookings, classes=classes, timetable=timetable
            )

        return build_batch_attendance

    def identified(self) -> Attendance:
        """Filter to bookings with a non-null student id."""
        return self.of_bookings(isnotnull("stu_id"))

    def dated(self) -> Attendance:
        """Filter to lessons with a valid date."""
        return self.of_lessons(isnotnull("lesson_day"))

    def with_subject(self) -> Attendance:
        """Filter to classes with a non-null subject id."""
        return self.of_classes(isnotnull("subj_id"))

    def in_modes(self, *modes: str) -> Attendance:
        """Filter to classes with one of the given delivery modes."""
        return self.of_classes(col("class_type").isin(*modes))

    @cached_property
    def tasks(self) -> int:
        """The estimated partition count for stages that process the bookings or their lessons."""
        return estimate_partitions(self.bookings, self.timetable)

    def by_class(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by class, keeping partitions small after the timetable fan-out."""
        return df.repartition(self.tasks, *CLASS_KEY)

    def lessons_of(self, packages: DataFrame) -> DataFrame:
        """Join rows with a package key to their class and the lessons they cover.

        Packages are not skewed by class, so both joins and a downstream sum share one partitioning.
        """
        join_keys = list(CLASS_KEY)
        # Sort-merge join: both sides grow with the data, and the shuffle distributes the fan-out.
        timetable = self.by_class(self.timetable).hint("merge")
        joined = (
            self.by_class(packages)
            .join(self.by_class(self.classes), join_keys)
            .join(timetable, join_keys)
        )
        return joined.filter(covers_lesson(self.bounds))

    def lessons(self) -> DataFrame:
        """Return one row per booking and attended lesson."""
        return self.bookings_of(self.lessons_of(self.packages())).select(
            *_LESSON_COLUMNS
        )

    def packages(self) -> DataFrame:
        """Count ``bookings`` per package, excluding those with a null in the package key."""
        valid_bookings = self.bookings.filter(all_not_null(*PACKAGE_KEY))
        return valid_bookings.groupBy(*PACKAGE_KEY).agg(count("*").alias("bookings"))

    def per_package(self, *group_cols: Column | str, **aggregates: Column) -> DataFrame:
        """Compute the ``lessons`` count and ``aggregates`` per package and ``group_cols``."""
        return (
            self.lessons_of(self.packages())
            .groupBy(*PACKAGE_COLUMNS, *group_cols)
            .agg(
                count("*").alias("lessons"),
                *(expr.alias(name) for name, expr in aggregates.items()),
            )
        )

    def bookings_of(
        self, packages: DataFrame, sizes: DataFrame | None = None
    ) -> DataFrame:
        """Join rows containing :data:`PACKAGE_COLUMNS` to each booking in the same package.

        Pass a materialized copy of :meth:`packages` as ``sizes`` to avoid recomputing the counts.
        """
        return salted_join(
            self.bookings,
            packages,
            PACKAGE_KEY,
            sizes=self.packages() if sizes is None else sizes,
            size="bookings",
            spread_by=["stu_id", "booking_time"],
        )

    def per_booking(self, *group_cols: Column | str, **aggregates: Column) -> DataFrame:
        """Join the :meth:`per_package` results to each booking with an attended lesson."""
        return self.bookings_of(self.per_package(*group_cols, **aggregates))

    def openings(self, counts: Column | None = None) -> DataFrame:
        """Return the ``lessons`` count and first lesson for each booking and matching class row.

        Time, teacher, class, venue and subject come from the first lesson. They are null when the
        booking has no lessons, including when the class row fails the ``counts`` predicate. Each
        class's timetable is collected into one row, co-partitioned with its bookings, so all three
        tables are shuffled only once.
        """
        configure_small_splits(self.bookings, self.classes, self.timetable)
        counts = (lit(True) if counts is None else counts).alias("counts")
        class_struct = struct("total_cuc_cnt", *_CLASS_DETAILS, counts).alias(
            "class_row"
        )
        lesson_struct = struct("class_time", "tea_id", "cuc_no").alias("lesson")
        class_data = union_by_name(
            self.classes.select(*CLASS_KEY, class_struct),
            self.timetable.select(*CLASS_KEY, lesson_struct),
        )
        # Put the branch first so adjacent rows are similar and compress better in the next shuffle.
        join_keys = ["city_id", "cla_id"]
        bookings, class_data = repartition_with_salt(
            self.bookings,
            class_data.filter(all_not_null(*join_keys)),
            join_keys,
            spread_by=["stu_id", "booking_time"],
        )
        join_keys = [*join_keys, "_salt"]
        classes = (
            class_data.groupBy(*join_keys)
            .agg(
                collect_list("class_row").alias("class_rows"),
                sort_array(collect_list("lesson")).alias("held"),
            )
            .select(*join_keys, "held", inline("class_rows"))
        )
        lower, upper = covered_range(self.bounds)
        range_struct = struct(
            when(col("counts"), lower).alias("lowest"), upper.alias("highest")
        )
        attended = F.filter(
            "held", lambda x: x.cuc_no.between(col("lowest"), col("highest"))
        )
        lesson_count = size("attended")
        first_lesson = get("attended", 0)
        class_cols = ("cla_id", *_VENUE_AND_SUBJECT)
        return (
            bookings.join(classes.hint("merge"), join_keys)
            # Use a generator so the bounds are evaluated once per booking, not once per lesson.
            .select("*", inline(array(range_struct)))
            .withColumn("attended", attended)
            .select(
                lesson_count.alias("lessons"),
                *(when(lesson_count > 0, col(name)).alias(name) for name in class_cols),
                "class_type",
                "city_id",
                *(first_lesson[name].alias(name) for name in ("class_time", "tea_id")),
                "stu_id",
            )
        )

    def by_student(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` (about one row per booking) by student into small partitions."""
        return df.repartition(self.tasks, *STUDENT_KEY)

    def seats(self) -> DataFrame:
        """Return the distinct student-class pairs with at least one attended lesson."""
        return (
            self.per_booking()
            .select(*SEAT_KEY)
            .repartition(self.tasks, *SEAT_KEY)
            .distinct()
        )

    def per_seat(self, *group_cols: str) -> DataFrame:
        """Count ``lessons`` and distinct ``lesson_numbers`` per student, class and ``group_cols``.

        Each collected set holds only one class's lesson numbers, regardless of its row count.
        """
        distinct_numbers = array_distinct(flatten(collect_set("numbers")))
        return (
            self.per_booking(*group_cols, numbers=sort_array(collect_set("cuc_no")))
            .groupBy(*SEAT_KEY, *group_cols)
            .agg(
                F.sum("lessons").alias("lessons"),
                size(distinct_numbers).cast("long").alias("lesson_numbers"),
            )
        )

    def volume(self, *group_cols: Column | str) -> DataFrame:
        """Count attended ``lessons`` across all students, grouped by ``group_cols``."""
        return (
            self.lessons_of(self.packages())
            .groupBy(*group_cols)
            .agg(F.sum("bookings").alias("lessons"))
        )


def student_attendance(
    spark: SparkSession, source: Source, config: ReportConfig
) -> Attendance:
    """Build attendance for bookings with a non-null student id, the input to most analyses."""
    return Attendance.of(open_warehouse(spark, source), config).identified()


def booked_classes(warehouse: Warehouse, config: ReportConfig) -> DataFrame:
    """Join bookings made by the report date to their eligible class rows."""
    bookings = rules.bookings(warehouse, config.as_of)
    return skew_join(bookings, rules.started_classes(warehouse, config), CLASS_KEY)


def enrolment_spans(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the lesson number range for each booking of an eligible class.

    ``cuc_start_no`` is the first lesson purchased. ``cuc_end_no`` is the first lesson refunded, or
    null for paid enrolments.
    """
    end = when(col("kind") == rules.REFUND, first_remaining_lesson("ret_cuc_cnt"))
    return booked_classes(open_warehouse(spark, source), config).select(
        "kind",
        "city_id",
        "stu_id",
        "cla_id",
        first_remaining_lesson("reg_cuc_cnt").try_cast("int").alias("cuc_start_no"),
        end.try_cast("int").alias("cuc_end_no"),
        *_CLASS_DETAILS,
    )


def paid_spans(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the :func:`enrolment_spans` of paid enrolments, which run to the end of the class."""
    spans = enrolment_spans(spark, source, config).filter(col("kind") == rules.PAID)
    return spans.drop("kind", "cuc_end_no").withColumnRenamed("cla_id", "cur_cla_id")


def refund_spans(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the :func:`enrolment_spans` of students who withdrew."""
    spans = enrolment_spans(spark, source, config).filter(col("kind") == rules.REFUND)
    return spans.drop("kind").withColumnRenamed("cla_id", "rc_cla_id")


def paid_lessons(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every lesson attended on a paid enrolment."""
    attendance = Attendance.of(open_warehouse(spark, source), config)
    lessons = attendance.of_bookings(col("kind") == rules.PAID).lessons()
    return lessons.withColumnRenamed("cla_id", "cur_cla_id")


def refund_lessons(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every lesson attended before a withdrawal, according to ``config.refund_bounds``."""
    attendance = Attendance.of(open_warehouse(spark, source), config)
    lessons = attendance.of_bookings(col("kind") == rules.REFUND).lessons()
    return lessons.withColumnRenamed("cla_id", "rc_cla_id")


def student_lessons(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    work: Database | None = None,
) -> DataFrame:
    """Write each student's attended lessons to work table ``student_lessons`` and return them.

    The teacher is the one who taught the lesson; venue, subject and mode come from the class.
    """
    lessons = Attendance.of(
        open_warehouse(spark, source, validate=True), config
    ).lessons()
    return (work or Database.scratch(spark)).replace("student_lessons", lessons)


def refund_bounds_compare(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count credited lessons per withdrawn student and class under each :class:`RefundBounds`."""
    warehouse = open_warehouse(spark, source)
    # Wrap the lesson counts in a struct to make the join on them null-safe.
    refunds = (
        rules.bookings(warehouse, config.as_of)
        .filter(col("kind") == rules.REFUND)
        .select(
            *SEAT_KEY, struct("kind", "reg_cuc_cnt", "ret_cuc_cnt").alias("package")
        )
    )
    join_keys = [*CLASS_KEY, "package"]
    bounds_by_col = {f"{bounds}_lessons": bounds for bounds in RefundBounds}
    package_lesson_counts = (
        refunds.select(*join_keys)
        .distinct()
        .select("*", "package.*")
        .join(rules.started_classes(warehouse, config), list(CLASS_KEY))
        .join(
            rules.held_lessons(warehouse, config.as_of).hint("merge"),
            list(CLASS_KEY),
            "left",
        )
        .groupBy(*join_keys)
        .agg(
            *(
                count_if(covers_lesson(bounds)).alias(name)
                for name, bounds in bounds_by_col.items()
            )
        )
    )
    return (
        skew_join(refunds, package_lesson_counts, join_keys)
        .groupBy("city_id", "stu_id", "cla_id")
        .agg(*(F.sum(name).alias(name) for name in bounds_by_col))
    )
