"""Audit duplicate keys, orphan references and report id collisions, ignoring flags and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rollbook.functions.text import report_id
from rollbook.operators.joins import union_by_name
from rollbook.plans import rules
from rollbook.sources.schemas import (
    CLASSES,
    ENROLMENTS,
    LESSONS,
    ID_COLUMNS,
    REFUNDS,
    STUDENTS,
    TEACHERS,
    TUTORS,
)
from rollbook.sources.warehouse import Source, open_warehouse

# Each table's foreign key columns, mapped to the tables they reference.
FOREIGN_KEYS = {
    ENROLMENTS: {"stu_id": STUDENTS, "cur_cla_id": CLASSES},
    REFUNDS: {"stu_id": STUDENTS, "rc_cla_id": CLASSES},
    LESSONS: {"cla_id": CLASSES, "tea_id": TEACHERS},
    CLASSES: {"tea_id": TEACHERS, "tutor_id": TUTORS},
}


def source_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate source keys, which cause join fan-out in the reports.

    ``versions`` counts a key's distinct rows: 1 means exact duplicates, more means a conflict.
    Source ``staff`` lists the ids that belong to both a teacher and a tutor.
    """
    warehouse = open_warehouse(spark, source)

    def select_keyed_rows(table: str, label: str, part: int = 0) -> DataFrame:
        df = warehouse[table]
        key_columns = ("city_id", ID_COLUMNS[table])
        values = [
            col(name).cast("string") for name in df.columns if name not in key_columns
        ]
        return df.select(
            lit(label).alias("source"),
            lit(part).alias("part"),
            "city_id",
            col(ID_COLUMNS[table]).alias("local_id"),
            array(*values).alias("values"),
        )

    keyed_rows = union_by_name(
        *(select_keyed_rows(table, table) for table in ID_COLUMNS),
        select_keyed_rows(TEACHERS, "staff", part=1),
        select_keyed_rows(TUTORS, "staff", part=2),
    )
    is_duplicate = when(col("source") == "staff", col("mixed")).otherwise(
        col("row_count") > 1
    )
    return (
        keyed_rows.groupBy(*keyed_rows.columns)
        .count()
        .groupBy("source", "city_id", "local_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            (F.min("part") < F.max("part")).alias("mixed"),
        )
        .filter(is_duplicate)
        .drop("mixed")
    )


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphan references per foreign key and branch.

    Rows are aggregated by id before the join, so a hot key is looked up only once.
    """
    warehouse = open_warehouse(spark, source)

    def select_foreign_keys(table: str) -> DataFrame:
        references = [
            struct(
                lit(f"{table}.{column}").alias("link"),
                lit(target).alias("target"),
                col(column).alias("id"),
            )
            for column, target in FOREIGN_KEYS[table].items()
        ]
        return warehouse[table].select("city_id", inline(array(*references)))

    def select_ids(table: str) -> DataFrame:
        return warehouse[table].select(
            "city_id", lit(table).alias("target"), col(ID_COLUMNS[table]).alias("id")
        )

    targets = sorted(
        {target for refs in FOREIGN_KEYS.values() for target in refs.values()}
    )
    known_ids = (
        union_by_name(*map(select_ids, targets))
        .distinct()
        .withColumn("known", lit(True))
    )
    is_orphan = isnotnull("id") & isnull("known")
    return (
        union_by_name(*map(select_foreign_keys, FOREIGN_KEYS))
        .groupBy("id", "city_id", "target", "link")
        .count()
        .join(known_ids, ["id", "city_id", "target"], "left")
        .groupBy("link", "city_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("id"), col("count")).otherwise(0)).alias("null_rows"),
            F.sum(when(is_orphan, col("count")).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )


def report_id_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find people who share a report id and could be shown each other's retrospective."""
    warehouse = open_warehouse(spark, source)

    def select_report_ids(kind: str, df: DataFrame, id_column: str) -> DataFrame:
        return df.select(
            lit(kind).alias("kind"),
            report_id(id_column).alias("id"),
            "city_id",
            col(id_column).alias("local_id"),
        )

    # Window partition size is bounded by the number of ways to split an id into branch and local id.
    person_count = count("*").over(Window.partitionBy("id", "kind"))
    return (
        select_report_ids("student", warehouse[STUDENTS], "stu_id")
        .unionByName(select_report_ids("staff", rules.staff_rows(warehouse), "tea_id"))
        .distinct()
        .withColumn("holders", person_count)
        .filter(col("holders") > 1)
    )
