"""Maintain the latest status of each class membership from batches of payments and refunds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from rollbook.functions.dates import parse_epoch_seconds, time_text
from rollbook.plans import rules
from rollbook.sources.schemas import ENROLMENTS, REFUNDS, SEAT_KEY
from rollbook.sources.warehouse import Warehouse
from rollbook.storage.upserts import UpsertTable

STATUS_SCHEMA = (
    "city_id string, stu_id string, cla_id string, "
    "status string, status_time string, first_time string"
)


def build_membership_events(warehouse: Warehouse) -> DataFrame:
    """Return the payments and refunds that have a student id, a class id and a valid timestamp.

    Events use the status table's schema. Each holds the state its membership would have if there
    were no other events.
    """

    def to_events(
        rows: DataFrame, class_id_column: str, time_column: str, status: str
    ) -> DataFrame:
        return rows.filter(parse_epoch_seconds(time_column).isNotNull()).select(
            "city_id",
            "stu_id",
            col(class_id_column).alias("cla_id"),
            lit(status).alias("status"),
            time_text(time_column).alias("status_time"),
            time_text(time_column).alias("first_time"),
        )

    payments = warehouse[ENROLMENTS].filter(rules.is_paid())
    refunds = warehouse[REFUNDS].filter(rules.is_refund())
    return (
        to_events(payments, "cur_cla_id", "reg_time", "paid")
        .unionByName(to_events(refunds, "rc_cla_id", "refund_time", "refunded"))
        .dropna(subset=["stu_id", "cla_id"])
    )


def latest_status(rows: DataFrame) -> DataFrame:
    """Aggregate events or status rows into the latest status for each membership.

    Timestamp ties resolve to ``refunded``, which sorts after ``paid``. Row order and duplicates do
    not affect the result.
    """
    latest = F.max(struct("status_time", "status"))
    return rows.groupBy(*SEAT_KEY).agg(
        latest["status"].alias("status"),
        latest["status_time"].alias("status_time"),
        F.min("first_time").alias("first_time"),
    )


def upsert_memberships(
    spark: SparkSession, batches: Iterable[DataFrame], folder: str
) -> DataFrame:
    """Upsert :func:`build_membership_events` batches into the table in ``folder`` and read it back.

    The initial batch creates the table. Late or replayed batches are safe, as an older event never
    overwrites a newer status. Each batch reads only the affected buckets and writes only the
    affected memberships.
    """
    table = UpsertTable(spark, folder, STATUS_SCHEMA, SEAT_KEY)
    for events in batches:
        table.merge(events, table.next_batch(), latest_status)
    return table.read_clustered()
