"""Copy the warehouse, fixing data quality issues that duplicate report rows and split rankings.

The reports do not clean their sources. When run on the cleaned copy, they produce one row per
person and one seniority ranking per branch.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    zeroifnull,
)

from rollbook.functions.measures import min_struct
from rollbook.operators.joins import skew_join, union_by_name
from rollbook.plans import rules
from rollbook.session import run_concurrently
from rollbook.sources.loading import validate_copy
from rollbook.sources.schemas import (
    CLASSES,
    ID_COLUMNS,
    SCHEMAS,
    STUDENTS,
    TEACHERS,
    TUTORS,
)
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.database import Database
from rollbook.storage.scratch import materialize

STATUS_FLAGS = {
    STUDENTS: ("is_del",),
    CLASSES: ("is_del", "is_lvl_can", "is_cla_clo"),
    TEACHERS: ("tea_state",),
    TUTORS: ("is_freeze",),
}
TUTOR_SUFFIX = "~tutor"


def get_canonical_branch_names(warehouse: Warehouse) -> DataFrame:
    """Return each branch's most frequent name in student rows, breaking ties by smallest name."""
    return (
        warehouse[STUDENTS]
        .filter(col("city_name") != "")
        .groupBy("city_id", "city_name")
        .count()
        .groupBy("city_id")
        .agg(min_struct(-col("count"), "city_name")["city_name"].alias("usual_name"))
    )


def deduplicate_by_key(table: str, df: DataFrame) -> DataFrame:
    """Keep one row per key, preferring active rows, then fewest nulls, then smallest values.

    Active rows take precedence over deleted, closed or frozen ones because the reports already
    include those ids, and cleaning must not drop anyone from a report. Orders and refunds have no
    id column, so only their exact duplicates are removed.
    """
    if table not in ID_COLUMNS:
        return df.distinct()
    null_count = sum(isnull(name).cast("int") for name in df.columns)
    preferred_row = min_struct(~_is_active(table), null_count, *df.columns).alias("row")
    deduplicated = df.groupBy(ID_COLUMNS[table], "city_id").agg(preferred_row)
    return deduplicated.select(*(f"row.{name}" for name in df.columns))


def flag_conflicts(table: str, df: DataFrame) -> DataFrame:
    """Return the keys with both active and inactive rows, for a table in :data:`STATUS_FLAGS`."""
    is_active = _is_active(table)
    has_conflict = (bool_or(is_active) & ~bool_and(is_active)).alias("differ")
    return (
        df.groupBy(ID_COLUMNS[table], "city_id")
        .agg(has_conflict)
        .filter("differ")
        .drop("differ")
    )


def clean_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse with standardized branch names and deduplicated tables.

    See :func:`get_canonical_branch_names` and :func:`deduplicate_by_key`.

    The staff report treats a teacher and a tutor with the same id as one person, so colliding tutor
    ids get :data:`TUTOR_SUFFIX` appended in both the tutors and classes tables.
    """
    branch_names = materialize(get_canonical_branch_names(warehouse))
    tutor_key = ["tutor_id", "city_id"]
    teacher_ids = warehouse[TEACHERS].select("tea_id", "city_id")
    colliding_ids = warehouse[TUTORS].select(*tutor_key).intersect(teacher_ids)
    id_mapping = materialize(
        colliding_ids.withColumn("new", concat("tutor_id", lit(TUTOR_SUFFIX)))
    )

    def apply_mapping(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
        *join_key, replacement_column = mapping.columns
        if column not in df.columns:
            return df
        joined = skew_join(df, mapping, join_key, "left")
        return joined.withColumn(column, coalesce(replacement_column, column)).select(
            *df.columns
        )

    def open_table(table: str) -> DataFrame:
        df = apply_mapping(
            apply_mapping(warehouse[table], "city_name", branch_names),
            "tutor_id",
            id_mapping,
        )
        return deduplicate_by_key(table, df)

    return Warehouse(warehouse.spark, open_table)


def clean_sources(
    spark: SparkSession, source: Source, *, target: Database | None = None
) -> DataFrame:
    """Write the tables from :func:`clean_warehouse` to ``target``.

    Returns the source row count, cleaned row count and number of :func:`flag_conflicts` per table.
    """
    warehouse = open_warehouse(spark, source, validate=True)
    target = target or Database.scratch(spark)
    validate_copy(warehouse, SCHEMAS, target)
    cleaned = clean_warehouse(warehouse)

    def write_and_count(table: str) -> DataFrame:
        df = warehouse[table]
        dfs_by_metric = {
            "source_rows": df,
            "clean_rows": target.replace(table, cleaned[table]),
        }
        if table in STATUS_FLAGS:
            dfs_by_metric["flag_conflicts"] = flag_conflicts(table, df)
        counts = (
            metric_df.agg(count("*").alias(name))
            for name, metric_df in dfs_by_metric.items()
        )
        return union_by_name(*counts).withColumn("table_name", lit(table))

    metrics = ("source_rows", "clean_rows", "flag_conflicts")
    return (
        union_by_name(
            *run_concurrently(
                spark, *(partial(write_and_count, table) for table in SCHEMAS)
            )
        )
        .groupBy("table_name")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metrics))
    )


def _is_active(table: str) -> Column:
    conditions = (
        col(flag).eqNullSafe(rules.FLAG_FALSE) for flag in STATUS_FLAGS.get(table, ())
    )
    return reduce(and_, conditions, lit(True))
