"""Validate raw enrolment orders: accept valid rows and quarantine the rest with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from rollbook.functions.dates import parse_epoch_seconds
from rollbook.operators.joins import skew_join
from rollbook.operators.sequences import repeat_rows
from rollbook.plans import rules
from rollbook.session import run_concurrently
from rollbook.sources.schemas import CLASSES, ENROLMENTS, STUDENT_KEY, STUDENTS
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.database import Database
from rollbook.storage.scratch import materialize

ACCEPTED_TABLE = "enrolments_accepted"
QUARANTINE_TABLE = "enrolments_quarantined"


def _validation_rules() -> dict[str, Column]:
    """Return the validation predicates in evaluation order, keyed by rejection reason."""
    purchased_lessons = col("reg_cuc_cnt")
    return {
        "missing_id": (col("stu_id") != "") & (col("cur_cla_id") != ""),
        "bad_flag": col("pay_flag").isin(rules.FLAG_FALSE, rules.FLAG_TRUE),
        "bad_time": parse_epoch_seconds("reg_time").isNotNull(),
        "unknown_student": col("student_known"),
        "unknown_class": col("class_known"),
        "bad_count": purchased_lessons.between(
            1, coalesce("planned", purchased_lessons)
        ),
    }


def validate_orders(warehouse: Warehouse) -> DataFrame:
    """Return distinct orders with a ``copies`` count and the first failure ``reason``, if any."""
    orders = warehouse[ENROLMENTS]
    students = warehouse[STUDENTS].select(
        *STUDENT_KEY, lit(True).alias("student_known")
    )
    classes = (
        warehouse[CLASSES]
        .groupBy(col("cla_id").alias("cur_cla_id"), "city_id")
        .agg(F.max("total_cuc_cnt").alias("planned"), lit(True).alias("class_known"))
    )
    enriched = orders.groupBy(*orders.columns).agg(count("*").alias("copies"))
    enriched = skew_join(enriched, students.distinct(), STUDENT_KEY, "left")
    enriched = skew_join(enriched, classes, ["cur_cla_id", "city_id"], "left")
    failures = (
        when(~rule.eqNullSafe(True), reason)
        for reason, rule in _validation_rules().items()
    )
    return enriched.select(
        *orders.columns, coalesce(*failures).alias("reason"), "copies"
    )


def enrolment_quarantine(
    spark: SparkSession, source: Source, *, target: Database | None = None
) -> DataFrame:
    """Split orders into accepted and quarantine tables, and return the quarantined rows.

    Valid orders are deduplicated: one copy is accepted and the rest are quarantined as ``repeat``.
    Every input row is written to exactly one table. A rerun overwrites both tables.
    """
    target = target or Database.scratch(spark)
    validated = materialize(
        validate_orders(open_warehouse(spark, source, validate=True))
    )
    is_valid = isnull("reason")
    rejected = validated.withColumns(
        {
            "copies": col("copies") - is_valid.cast("long"),
            "reason": coalesce("reason", lit("repeat")),
        }
    )
    _, quarantined = run_concurrently(
        spark,
        lambda: target.replace(
            ACCEPTED_TABLE, validated.filter(is_valid).drop("reason", "copies")
        ),
        lambda: target.replace(QUARANTINE_TABLE, repeat_rows(rejected, "copies")),
    )
    return quarantined
