"""Sessionisation of each student's orders, split on inactivity gaps of more than 30 minutes.

Spark's ``session_window`` requires a watermark, but a late order must still be counted and may
merge two sessions. Sessions are therefore stored in a table, with one *line* per session and class.
This lets sessions be merged without rereading the orders or collecting a session's classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from rollbook.functions.dates import parse_epoch_seconds, format_epoch_seconds
from rollbook.plans import rules
from rollbook.sources.schemas import ENROLMENTS, STUDENT_KEY
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.scratch import materialized
from rollbook.storage.upserts import UpsertTable
from rollbook.streaming.live import LiveTable, replay

GAP_SECONDS = 30 * 60

# ``start`` and ``end`` are the session bounds. A superseded line is a tombstone with zero orders.
LINE_KEY = (*STUDENT_KEY, "start", "cla_id")
LINE_SCHEMA = (
    "stu_id string, city_id string, start bigint, cla_id string, "
    "end bigint, order_rows bigint, paid_rows bigint"
)


def to_session_lines(orders_df: DataFrame) -> DataFrame:
    """Convert each order with a student ID and a valid timestamp into a single-line session."""
    order_time = parse_epoch_seconds("reg_time")
    return orders_df.select(
        *STUDENT_KEY,
        order_time.alias("start"),
        col("cur_cla_id").alias("cla_id"),
        order_time.alias("end"),
        lit(1).cast("long").alias("order_rows"),
        rules.is_paid().eqNullSafe(True).cast("long").alias("paid_rows"),
    ).dropna(subset=["stu_id", "start"])


def merge_sessions(lines_df: DataFrame) -> DataFrame:
    """Set each line's ``start`` and ``end`` to the bounds of its merged session.

    Input already partitioned by student needs no shuffle, here or in a downstream grouping.
    """
    student_window = Window.partitionBy(*STUDENT_KEY).orderBy("start")
    previous_end = F.max("end").over(
        student_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("start") - previous_end <= GAP_SECONDS
    return (
        lines_df.withColumn(
            "opening", when(is_same_session, None).otherwise(col("start"))
        )
        .withColumn("start", F.max("opening").over(student_window))
        .withColumn("end", F.max("end").over(Window.partitionBy(*STUDENT_KEY, "start")))
        .drop("opening")
    )


def upsert_sessions(table: UpsertTable, incoming_df: DataFrame, batch_id: int) -> None:
    """Merge the lines in ``incoming_df`` into the stored sessions of the same students.

    Only those students' buckets are read. A session that ended more than the session gap before
    its student's earliest new order cannot change and is not rewritten. Files that only contain
    sessions too old for any order in the batch are skipped.
    """
    min_start = incoming_df.agg(F.min("start")).first()[0]
    if min_start is None:
        return
    is_stored = col("is_stored")
    first_new_start = F.min(when(~is_stored, col("start"))).over(
        Window.partitionBy(*STUDENT_KEY)
    )
    candidates_df = (
        table.gather(
            incoming_df, STUDENT_KEY, where=col("end") >= min_start - GAP_SECONDS
        )
        .withColumn("since", first_new_start - GAP_SECONDS)
        .filter((col("end") >= col("since")) & (col("order_rows") > 0))
        .withColumn("former", when(is_stored, struct("start", "end")))
    )
    # Write a tombstone for each reprocessed stored line, unless a merged line has the same key.
    zero_counts = (
        lit(0).cast("long").alias(name) for name in ("order_rows", "paid_rows")
    )
    tombstone = struct("former.start", "former.end", *zero_counts)
    merged_line = struct("start", "end", "order_rows", "paid_rows")
    lines_df = (
        merge_sessions(candidates_df)
        .select(*STUDENT_KEY, "cla_id", inline(array(merged_line, tombstone)))
        .dropna(subset="start")
        .groupBy(*LINE_KEY)
        .agg(
            F.max("end").alias("end"),
            F.sum("order_rows").alias("order_rows"),
            F.sum("paid_rows").alias("paid_rows"),
        )
    )
    table.upsert(lines_df, batch_id)


def summarise_sessions(lines_df: DataFrame) -> DataFrame:
    """Return one row per current session, with counts of orders, payments and distinct classes."""
    return (
        lines_df.filter(col("order_rows") > 0)
        .groupBy("city_id", "stu_id", "start")
        .agg(
            format_epoch_seconds("start").alias("session_start"),
            format_epoch_seconds(F.max("end")).alias("session_end"),
            F.sum("order_rows").alias("order_rows"),
            F.sum("paid_rows").alias("paid_rows"),
            count("cla_id").alias("classes"),
        )
        .drop("start")
    )


def live_enrolment_sessions(warehouse: Warehouse, folder: str) -> LiveTable:
    """Maintain each student's booking sessions, which show retries and classes booked together."""
    table = UpsertTable(
        warehouse.spark, f"{folder}/table", LINE_SCHEMA, LINE_KEY, STUDENT_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as incoming_df:
            upsert_sessions(table, incoming_df, batch_id)

    lines_df = to_session_lines(warehouse[ENROLMENTS])
    return LiveTable.updating(
        lines_df,
        folder,
        process_batch,
        lambda: summarise_sessions(table.read_clustered()),
    )


def stream_enrolment_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Stream all stored orders through :func:`live_enrolment_sessions`."""
    return replay(open_warehouse(spark, source), [ENROLMENTS], live_enrolment_sessions)
