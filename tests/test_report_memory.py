"""Test that the number of rows per report task stays bounded as the input grows."""

import re

import pyarrow.parquet as pq
import pytest

from rollbook.config import DEFAULT_CONFIG
from rollbook.insights.volumes import branch_report_summary
from rollbook.jobs import inspection, publishing
from rollbook.operators import joins, partitions
from rollbook.plans import staff
from rollbook.sources.schemas import ENROLMENTS, STUDENTS
from rollbook.sources.warehouse import Warehouse
from tests.support import (
    course,
    order,
    get_physical_plan,
    rows_of,
    settings,
    student,
    teacher,
)

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
NO_BROADCAST = {"autoBroadcastJoinThreshold": -1}
NUM_PEOPLE = 3000


@pytest.fixture
def small_splits(spark, monkeypatch):
    monkeypatch.setattr(partitions, "SPLIT_BYTES", 8192, raising=False)
    spark.conf.unset(SPLIT_SETTING)
    yield
    spark.conf.unset(SPLIT_SETTING)


def crowd():
    stu_ids = [f"s{n}" for n in range(NUM_PEOPLE)]
    return [
        *map(student, stu_ids),
        *(order(stu_id, "c", 2) for stu_id in stu_ids),
        *course("c", 2),
    ]


def write_small_row_groups(folder, table):
    path = folder / f"{table}.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=100)
    return str(path)


def max_partition_rows(df):
    return (
        df.selectExpr("spark_partition_id() AS task", "*")
        .toPandas()
        .task.value_counts()
        .max()
    )


@pytest.mark.parametrize("table", [STUDENTS, ENROLMENTS])
def test_name_lookup_reads_sources_in_small_splits(spark, school, small_splits, table):
    folder = school(*crowd())
    path = write_small_row_groups(folder, table)
    matches_df = inspection.student_name_lookup(spark, folder, fragment="Ann")
    assert rows_of(matches_df, "stu_city_rank") == [(n + 1,) for n in range(NUM_PEOPLE)]
    assert max_partition_rows(spark.read.parquet(path)) < NUM_PEOPLE / 3


def test_split_size_is_unchanged_for_small_tables_or_explicit_config(
    spark, school, small_splits
):
    small_df, large_df = (
        spark.read.parquet(write_small_row_groups(school(*rows), STUDENTS))
        for rows in ([student("s")], crowd())
    )
    partitions.configure_small_splits(small_df)
    assert spark.conf.get(SPLIT_SETTING, None) is None
    spark.conf.set(SPLIT_SETTING, "64m")
    partitions.configure_small_splits(large_df)
    assert spark.conf.get(SPLIT_SETTING) == "64m"


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_lookup_join_distributes_hot_or_null_key_without_losing_rows(spark, hot):
    facts_df = spark.range(40_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot}, id % 1000) AS key"
    )
    lookup_df = spark.range(600).selectExpr("nullif(id % 500, 1) AS key", "id AS value")
    with settings(spark, NO_BROADCAST | {"shuffle.partitions": 16}):
        joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], spread_by=["id"])
        assert max_partition_rows(joined_df) < 10_000
        assert rows_of(joined_df) == rows_of(facts_df.join(lookup_df, "key", "left"))


def test_small_lookup_join_avoids_shuffle(spark):
    joined_df = joins.lookup_join(
        spark.range(100), spark.range(10), ["id"], spread_by=["id"]
    )
    assert "Exchange hash" not in get_physical_plan(joined_df)


def test_staff_class_join_partitions_are_not_coalesced(spark, small):
    with settings(spark, NO_BROADCAST):
        plan = get_physical_plan(
            staff.career_summary(Warehouse.from_folder(spark, small), DEFAULT_CONFIG)
        )
    assert len(re.findall("partitioning.*cla_id#.*REPARTITION_BY_NUM", plan)) == 2


def test_publishing_only_staff_report_reads_in_small_splits(
    spark, school, small_splits
):
    folder = school(*crowd(), teacher("t1"))
    path = write_small_row_groups(folder, ENROLMENTS)
    published_df = publishing.publish_reports(
        spark, folder, reports=[publishing.STAFF_REPORT]
    )
    assert rows_of(published_df) == [("staff", 1, 1, 2)]
    assert max_partition_rows(spark.read.parquet(path)) < NUM_PEOPLE / 3


def test_single_task_output_is_read_in_many_partitions(
    spark, tmp_path, small_splits, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 500)
    df = spark.range(NUM_PEOPLE, numPartitions=1).selectExpr(
        "id", "timestamp_seconds(id) AS time"
    )
    partitions.write_bounded_files(df, str(tmp_path / "copy"))
    copy_df = spark.read.parquet(str(tmp_path / "copy"))
    partitions.configure_small_splits(copy_df)
    assert max_partition_rows(copy_df) == 500
    assert rows_of(copy_df) == rows_of(df)
