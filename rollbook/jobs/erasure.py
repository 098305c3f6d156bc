"""Purge the personal data of deleted students from a stored warehouse.

Their orders and refunds are retained with a null student id, so staff metrics and accounting
totals do not change.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from rollbook.operators.joins import skew_join, union_by_name
from rollbook.operators.partitions import spread
from rollbook.operators.sieves import split_by_bloom_filter
from rollbook.plans import rules
from rollbook.session import run_concurrently
from rollbook.sources.loading import copy_tables
from rollbook.sources.schemas import (
    CONTACTS,
    ENROLMENTS,
    REFUNDS,
    STUDENT_KEY,
    STUDENTS,
    validate_schema,
)
from rollbook.sources.warehouse import Source, open_warehouse
from rollbook.storage.database import Database
from rollbook.storage.scratch import materialize, materialized

PERSONAL_TABLES = (STUDENTS, CONTACTS)
TABLES = (*PERSONAL_TABLES, ENROLMENTS, REFUNDS)

_PENDING, _APPLIED = "pending", "applied"


def erased_accounts(students: DataFrame) -> DataFrame:
    """Return the accounts with at least one deleted row and no active rows."""
    deleted_count, active_count = (
        count_if(col("is_del") == flag) for flag in (rules.FLAG_TRUE, rules.FLAG_FALSE)
    )
    accounts = students.groupBy(*STUDENT_KEY).agg(
        ((deleted_count > 0) & (active_count == 0)).alias("_erased")
    )
    return accounts.filter("_erased")


def erase_in_place(database: Database) -> DataFrame:
    """Remove the :func:`erased_accounts` from the tables in ``database`` and return audit counts.

    Each purged table is staged as ``<table>_purged`` and then copied over the original, so no file
    retains an erased row. After an interrupted run, the next run first completes any pending copy;
    nothing else may write to the tables in between. The students table is purged last because it
    identifies the accounts to erase. The contacts table is optional.

    Returns:
        One row per table (``source``) and branch, with ``rows_before``, ``rows_after``,
        ``erased_rows`` (rows this run deleted or updated), ``erased_accounts`` (distinct accounts
        in those rows) and ``students_after`` (distinct students still referenced).
    """
    for table in TABLES:
        _apply_pending_purge(database, table)
    tables = [table for table in TABLES if table != CONTACTS or database.exists(table)]
    for table in tables:
        validate_schema(table, database.read(table).schema)
    with materialized(erased_accounts(database.read(STUDENTS))) as accounts:
        return _erase_accounts(database, tables, accounts)


def _erase_accounts(
    database: Database, tables: list[str], accounts: DataFrame
) -> DataFrame:
    is_erased = isnotnull("_erased")

    def flag_erased_rows(table: str) -> DataFrame:
        # Most rows belong to other accounts, so they bypass the join shuffle and keep their order.
        candidates, unmatched = split_by_bloom_filter(
            database.read(table), accounts, STUDENT_KEY
        )
        return union_by_name(
            unmatched, skew_join(candidates, accounts, STUDENT_KEY, "left")
        )

    def purge(table: str) -> None:
        df = flag_erased_rows(table).withColumn(
            "stu_id", when(~is_erased, col("stu_id"))
        )
        df = df.filter(~is_erased) if table in PERSONAL_TABLES else df
        database.replace(
            _purged(table), df.select(database.read(table).columns), _PENDING
        )
        _apply_pending_purge(database, table)

    counts_before = materialize(
        union_by_name(
            *(
                _select_with_source(table, flag_erased_rows(table), "_erased")
                for table in tables
            )
        )
        .groupBy("source", "city_id")
        .agg(
            count("*").alias("rows_before"),
            count_if(is_erased).alias("erased_rows"),
            count_distinct(when(is_erased, col("stu_id"))).alias("erased_accounts"),
        )
    )
    if not accounts.isEmpty():
        run_concurrently(
            database.spark,
            *(partial(purge, table) for table in tables if table != STUDENTS),
        )
        purge(STUDENTS)
    remaining = union_by_name(
        *(_select_with_source(table, database.read(table)) for table in tables)
    )
    students = spread(remaining.dropna(subset="stu_id"), *STUDENT_KEY).distinct()
    counts_after = (
        union_by_name(remaining.drop("stu_id"), students)
        .groupBy("source", "city_id")
        .agg(
            count_if(isnull("stu_id")).alias("rows"), count("stu_id").alias("students")
        )
    )
    return counts_before.join(counts_after, ["source", "city_id"], "left").select(
        "source",
        "city_id",
        "rows_before",
        zeroifnull("rows").alias("rows_after"),
        "erased_rows",
        "erased_accounts",
        zeroifnull("students").alias("students_after"),
    )


def erase_deleted_students(
    spark: SparkSession, source: Source, *, target: Database | None = None
) -> DataFrame:
    """Copy the tables that reference students to ``target`` and erase deleted students there."""
    warehouse = open_warehouse(spark, source, validate=True)
    target = target or Database.scratch(spark)
    copy_tables(
        warehouse, [t for t in TABLES if t != CONTACTS or warehouse.has(t)], target
    )
    return erase_in_place(target)


def _purged(table: str) -> str:
    return f"{table}_purged"


def _apply_pending_purge(database: Database, table: str) -> None:
    if database.has_stamp(_purged(table), _PENDING):
        database.overwrite(table, database.read(_purged(table)), in_place=True)
        database.restamp(_purged(table), _PENDING, _APPLIED)


def _select_with_source(table: str, df: DataFrame, *columns: str) -> DataFrame:
    return df.select(lit(table).alias("source"), *STUDENT_KEY, *columns)
