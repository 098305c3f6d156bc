"""Detect duplicate student accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rollbook.functions.dates import day_text, parse_date_prefix
from rollbook.functions.measures import min_struct
from rollbook.functions.text import name_key
from rollbook.operators.joins import skew_join
from rollbook.sources.schemas import STUDENTS
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse


def get_named_accounts(warehouse: Warehouse) -> DataFrame:
    """Return student rows, deleted or not, with a non-empty ``name_key`` and valid sign-up date."""
    return (
        warehouse[STUDENTS]
        .withColumn("name_key", name_key("stu_real_name"))
        .filter((col("name_key") != "") & parse_date_prefix("create_time").isNotNull())
    )


def duplicate_student_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts with the same name, sign-up date and branch; ``keep_id`` is the oldest."""
    dedup_key = ["name_key", "signup_day", "city_id"]
    accounts = (
        get_named_accounts(open_warehouse(spark, source))
        .withColumn("signup_day", day_text("create_time"))
        .groupBy("stu_id", *dedup_key)
        .agg(F.min("create_time").alias("create_time"))
    )
    duplicate_groups = (
        accounts.groupBy(*dedup_key)
        .agg(
            min_struct("create_time", "stu_id")["stu_id"].alias("keep_id"),
            count("*").alias("accounts"),
        )
        .filter(col("accounts") > 1)
    )
    return skew_join(accounts, duplicate_groups, dedup_key).select(
        "city_id", "name_key", "signup_day", "stu_id", "keep_id", "accounts"
    )
