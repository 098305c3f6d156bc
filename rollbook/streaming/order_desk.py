"""Streaming order tables: daily counts and refund-to-order matching."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    timestamp_seconds,
    when,
    zeroifnull,
)

from rollbook.functions.dates import (
    parse_date_prefix,
    parse_epoch_seconds,
    format_epoch_seconds,
)
from rollbook.operators.joins import skew_join, union_by_name
from rollbook.plans import rules
from rollbook.sources.schemas import ENROLMENTS, REFUNDS, SEAT_KEY, STUDENT_KEY
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.scratch import materialized
from rollbook.storage.upserts import UpsertTable
from rollbook.streaming.live import LiveTable, replay

REFUND_WINDOW = timedelta(days=180)
SEAT_SALTS = 4

DAILY_SCHEMA = "city_id string, reg_day date, order_rows bigint, paid_rows bigint, paid_lessons bigint"
# ``arrival`` is the row's batch ID. Including it in the key makes upserts append-only.
ARRIVAL_KEY = (*SEAT_KEY, "arrival")
HISTORY_SCHEMA = (
    "stu_id string, city_id string, cla_id string, ordered bigint, refunded bigint, "
    "ret_cla_type string, ret_cuc_cnt int, arrival bigint"
)
PAIR_SCHEMA = (
    "city_id string, stu_id string, cla_id string, reg_time string, refund_time string, "
    "seconds_between bigint, ret_cla_type string, ret_cuc_cnt int, arrival bigint"
)


def live_daily_enrolments(warehouse: Warehouse, folder: str) -> LiveTable:
    """Count orders, payments and lessons sold per branch and day. Invalid dates become null."""
    paid_lessons = F.sum(when(rules.is_paid(), col("reg_cuc_cnt")))
    counts_df = (
        warehouse[ENROLMENTS]
        .groupBy("city_id", parse_date_prefix("reg_time").alias("reg_day"))
        .agg(
            count("*").alias("order_rows"),
            count_if(rules.is_paid()).alias("paid_rows"),
            zeroifnull(paid_lessons).alias("paid_lessons"),
        )
    )
    table = UpsertTable(
        warehouse.spark, f"{folder}/table", DAILY_SCHEMA, ["reg_day", "city_id"]
    )
    return LiveTable.updating(counts_df, folder, table.upsert, table.read)


def stream_daily_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Stream all stored orders through :func:`live_daily_enrolments`."""
    return replay(open_warehouse(spark, source), [ENROLMENTS], live_daily_enrolments)


def live_refund_matching(
    warehouse: Warehouse,
    folder: str,
    max_lateness: timedelta | None = None,
    salts: int = SEAT_SALTS,
) -> LiveTable:
    """Match each refund to every order, paid or not, for the same seat in the preceding 180 days.

    Either side may arrive first. By default lateness is unbounded, so all rows are kept in a
    bucketed history table that each batch is joined with. If the source guarantees a
    ``max_lateness``, a watermarked stream-stream join is used instead. It evicts rows that can no
    longer match, so rows that exceed ``max_lateness`` may be missed.

    The stream-stream join salts each seat's orders across ``salts`` partitions, at the cost of
    replicating each refund that many times. Like the partition count, neither the salt count nor
    the join strategy can change after the first run.
    """
    orders_df = warehouse[ENROLMENTS].select(
        *STUDENT_KEY,
        col("cur_cla_id").alias("cla_id"),
        parse_epoch_seconds("reg_time").alias("ordered"),
    )
    refunds_df = (
        warehouse[REFUNDS]
        .filter(rules.is_refund())
        .select(
            *STUDENT_KEY,
            col("rc_cla_id").alias("cla_id"),
            parse_epoch_seconds("refund_time").alias("refunded"),
            "ret_cla_type",
            "ret_cuc_cnt",
        )
    )
    if max_lateness is None:
        return _match_with_history(orders_df, refunds_df, folder)
    orders_df = _with_watermark(orders_df, "ordered", max_lateness)
    refunds_df = _with_watermark(refunds_df, "refunded", max_lateness)
    # Apply the refund window to the event times too, with a one-day margin for daylight saving.
    order_time = col("ordered_at")
    dst_margin = timedelta(days=1)
    in_window = col("refunded_at").between(
        order_time, order_time + lit(REFUND_WINDOW + dst_margin)
    )
    orders_df = orders_df.withColumn("salt", pmod(F.hash("ordered"), lit(salts)))
    refunds_df = refunds_df.withColumn("salt", explode(lit(list(range(salts)))))
    return LiveTable.appending(
        _select_refund_pairs(
            orders_df.join(refunds_df, [*SEAT_KEY, "salt"]), in_window
        ),
        folder,
    )


def _select_refund_pairs(joined_df: DataFrame, condition: Column) -> DataFrame:
    delay = col("refunded") - col("ordered")
    return joined_df.filter(
        delay.between(0, int(REFUND_WINDOW.total_seconds())) & condition
    ).select(
        "city_id",
        "stu_id",
        "cla_id",
        format_epoch_seconds("ordered").alias("reg_time"),
        format_epoch_seconds("refunded").alias("refund_time"),
        delay.alias("seconds_between"),
        "ret_cla_type",
        "ret_cuc_cnt",
    )


def _match_with_history(
    orders_df: DataFrame, refunds_df: DataFrame, folder: str
) -> LiveTable:
    """Join each batch with the history of its seats and append the new order-refund pairs.

    Spark's state store would write and probe every order individually, though few match a refund.
    """
    spark = orders_df.sparkSession
    history_table = UpsertTable(
        spark, f"{folder}/history", HISTORY_SCHEMA, ARRIVAL_KEY, SEAT_KEY
    )
    pairs_table = UpsertTable(
        spark, f"{folder}/table", PAIR_SCHEMA, ARRIVAL_KEY, SEAT_KEY
    )
    is_order = isnotnull("ordered")
    is_refund = isnotnull("refunded")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrival = lit(batch_id).cast("long")
        with materialized(batch_df.withColumn("arrival", arrival)) as incoming_df:

            def build_join_side(
                is_this_side: Column, is_other_side: Column, *columns: Column | str
            ) -> DataFrame:
                seats_df = incoming_df.filter(is_other_side).select(*SEAT_KEY)
                history_df = history_table.lookup(
                    seats_df, where=is_this_side & (col("arrival") < batch_id)
                )
                return union_by_name(
                    incoming_df.filter(is_this_side), history_df
                ).select(*SEAT_KEY, *columns)

            joined_df = skew_join(
                build_join_side(
                    is_order,
                    is_refund,
                    "ordered",
                    col("arrival").alias("order_arrival"),
                ),
                build_join_side(
                    is_refund,
                    is_order,
                    "refunded",
                    "ret_cla_type",
                    "ret_cuc_cnt",
                    "arrival",
                ),
                SEAT_KEY,
            )
            new_pairs_df = _select_refund_pairs(
                joined_df, greatest("order_arrival", "arrival") == batch_id
            )
            pairs_table.upsert(new_pairs_df.withColumn("arrival", arrival), batch_id)
            history_table.upsert(incoming_df, batch_id)

    events_df = union_by_name(orders_df, refunds_df).dropna(subset=list(SEAT_KEY))
    return LiveTable.updating(
        events_df,
        folder,
        process_batch,
        lambda: pairs_table.read_clustered().drop("arrival"),
    )


def _with_watermark(
    df: DataFrame, epoch_col: str, max_lateness: timedelta
) -> DataFrame:
    timestamped_df = df.withColumn(f"{epoch_col}_at", timestamp_seconds(epoch_col))
    return timestamped_df.withWatermark(
        f"{epoch_col}_at", f"{int(max_lateness.total_seconds())} seconds"
    )


def stream_refund_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Stream all stored orders and refunds through :func:`live_refund_matching`."""
    return replay(
        open_warehouse(spark, source), [ENROLMENTS, REFUNDS], live_refund_matching
    )
