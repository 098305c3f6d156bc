"""Find heavy hitters: classes with a disproportionate share of all orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from rollbook.sources.schemas import ENROLMENTS
from rollbook.sources.warehouse import Source, open_warehouse


def approx_crowded_classes(
    spark: SparkSession, source: Source, *, one_in: int = 1000
) -> DataFrame:
    """Return classes with at least ``1 / one_in`` of all enrolment orders, paid or unpaid.

    The counts are exact, although an estimate would suffice. Orders are clustered by class, so
    map-side aggregation leaves little to shuffle, and the total reuses that shuffle. A sketch
    would need a second scan to identify its candidates.
    """
    order_counts = (
        open_warehouse(spark, source)[ENROLMENTS]
        .filter(isnotnull("cur_cla_id"))
        .groupBy("city_id", col("cur_cla_id").alias("cla_id"))
        .agg(count("*").alias("order_rows"))
    )
    total_orders = order_counts.agg(F.sum("order_rows")).scalar()
    is_heavy_hitter = col("order_rows") * one_in >= col("total_rows")
    return order_counts.withColumn("total_rows", total_orders).filter(is_heavy_hitter)
