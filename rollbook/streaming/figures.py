"""Metrics from both reports, updated incrementally between full runs using the same rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.measures import min_struct
from rollbook.operators.ranking import top_n_per_group
from rollbook.plans import rules
from rollbook.plans.attendance import Attendance
from rollbook.plans.staff import get_staff_assignments
from rollbook.plans.students import memberships, total_columns
from rollbook.sources.schemas import (
    CLASS_KEY,
    ENROLMENTS,
    LESSONS,
    REFUNDS,
    STAFF_KEY,
    STUDENT_KEY,
)
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.scratch import materialize, materialized
from rollbook.storage.upserts import UpsertTable
from rollbook.streaming.live import LiveTable, replay

LEADERBOARD_SIZE = 10

TOTALS_SCHEMA = (
    "city_id string, stu_id string, stu_curriculum_amounts bigint, stu_handout_numbers bigint, "
    "stu_study_time_amounts double, stu_first_class_time string"
)
LEADERBOARD_SCHEMA = "city_id string, place int, tea_id string, tea_cuc_amounts bigint"


def live_student_scope(warehouse: Warehouse, folder: str) -> LiveTable:
    """Emit each class membership once, when its first payment or refund arrives."""
    return LiveTable.appending(memberships(warehouse, until=None), folder)


def stream_student_scope(spark: SparkSession, source: Source) -> DataFrame:
    """Stream all stored orders and refunds through :func:`live_student_scope`."""
    return replay(
        open_warehouse(spark, source), [ENROLMENTS, REFUNDS], live_student_scope
    )


def live_student_totals(
    warehouse: Warehouse, folder: str, config: ReportConfig = DEFAULT_CONFIG
) -> LiveTable:
    """Maintain each student's totals and first lesson time as orders and refunds arrive.

    Classes and the timetable are static and prepared once. The output table is the only state.
    """
    attendance = Attendance.of(warehouse, config)
    get_batch_attendance = attendance.prepare_batches()
    table = UpsertTable(warehouse.spark, f"{folder}/table", TOTALS_SCHEMA, STUDENT_KEY)

    def aggregate_totals(df: DataFrame) -> DataFrame:
        first_class = min_struct("stu_first_class_time").alias("first")
        return (
            df.groupBy(*STUDENT_KEY)
            .agg(F.sum("stu_curriculum_amounts").alias("lessons"), first_class)
            .select(*STUDENT_KEY, *total_columns(config), "first.*")
        )

    def process_batch(bookings_df: DataFrame, batch_id: int) -> None:
        first_class_time = min_struct("class_time")["class_time"]
        with materialized(bookings_df) as incoming_df:
            increments_df = get_batch_attendance(incoming_df).per_booking(
                stu_first_class_time=first_class_time
            )
            totals_df = aggregate_totals(
                increments_df.withColumnRenamed("lessons", "stu_curriculum_amounts")
            )
            table.merge(totals_df, batch_id, aggregate_totals)

    return LiveTable.updating(attendance.bookings, folder, process_batch, table.read)


def stream_student_totals(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stream all stored orders and refunds through :func:`live_student_totals`."""
    job = partial(live_student_totals, config=config)
    return replay(open_warehouse(spark, source), [ENROLMENTS, REFUNDS], job)


def live_staff_leaderboard(
    warehouse: Warehouse, folder: str, config: ReportConfig = DEFAULT_CONFIG
) -> LiveTable:
    """Maintain each branch's top ten teachers and tutors by lesson count as timetable rows arrive.

    Counts only increase, so each batch only needs to rank the previous leaders and the staff whose
    counts changed.
    """
    assignments_df = materialize(
        get_staff_assignments(warehouse, config).select(*CLASS_KEY, "tea_id", "copies")
    )
    counts_df = (
        rules.held_lessons(warehouse, config.as_of)
        .select(*CLASS_KEY)
        .join(assignments_df, list(CLASS_KEY))
        .groupBy(*STAFF_KEY)
        .agg(F.sum("copies").alias("tea_cuc_amounts"))
    )
    table = UpsertTable(
        warehouse.spark, f"{folder}/table", LEADERBOARD_SCHEMA, ["city_id"]
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            updates_df.unionByName(table.read().drop("place"))
            .groupBy(*STAFF_KEY)
            .agg(F.max("tea_cuc_amounts").alias("tea_cuc_amounts"))
        )
        order_by = [desc("tea_cuc_amounts"), "tea_id"]
        table.upsert(
            top_n_per_group(candidates_df, ["city_id"], order_by, LEADERBOARD_SIZE),
            batch_id,
        )

    return LiveTable.updating(counts_df, folder, process_batch, table.read)


def stream_staff_leaderboard(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stream the stored timetable through :func:`live_staff_leaderboard`."""
    job = partial(live_staff_leaderboard, config=config)
    return replay(open_warehouse(spark, source), [LESSONS], job)
