"""Load the source files into a catalog database and profile the loaded tables."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from rollbook.operators.joins import union_by_name
from rollbook.session import run_concurrently
from rollbook.sources.schemas import SCHEMAS, STUDENTS
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.database import Database


def load_table(
    spark: SparkSession,
    source: Source,
    *,
    table: str = STUDENTS,
    target: Database | None = None,
) -> DataFrame:
    """Validate one source table, copy it unchanged into ``target`` and return the loaded table."""
    df = open_warehouse(spark, source, validate=True)[table]
    return (target or Database.scratch(spark)).replace(table, df)


def validate_copy(
    warehouse: Warehouse, tables: Collection[str], target: Database
) -> None:
    """Validate that all ``tables`` have their declared columns and are not read from ``target``."""
    warehouse.open_all(tables)
    for table in tables:
        target.refuse_own_input(table, warehouse[table])


def copy_tables(
    warehouse: Warehouse, tables: Collection[str], target: Database
) -> list[DataFrame]:
    """Run :func:`validate_copy`, then copy ``tables`` into ``target`` and return the copies."""
    validate_copy(warehouse, tables, target)
    copy_jobs = (partial(target.replace, table, warehouse[table]) for table in tables)
    return run_concurrently(warehouse.spark, *copy_jobs)


def load_sources(
    spark: SparkSession, source: Source, *, target: Database | None = None
) -> DataFrame:
    """Load all seven tables into ``target`` and return a profile of each column.

    All schemas are validated before any write, so an invalid file leaves the previous load
    intact. Rerunning the load replaces the tables.
    """
    warehouse = open_warehouse(spark, source, validate=True)
    loaded_dfs = copy_tables(warehouse, SCHEMAS, target or Database.scratch(spark))
    return union_by_name(*map(column_profile, SCHEMAS, loaded_dfs))


def column_profile(table: str, rows: DataFrame) -> DataFrame:
    """Compute row, null and empty-string counts for each column of ``rows`` in a single scan."""
    profiles = [
        struct(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(col(name).cast("string") == "").alias("empty_count"),
        )
        for position, (name, dtype) in enumerate(rows.dtypes, start=1)
    ]
    return rows.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
