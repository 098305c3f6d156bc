"""Tests that expensive stages scale partitions with input size and avoid unnecessary shuffles."""

import re
from math import ceil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from rollbook.catalogue import QUERIES
from rollbook.jobs import inspection, publishing
from rollbook.operators import partitions
from rollbook.operators.overlaps import Overlaps
from rollbook.operators.sieves import split_by_bloom_filter
from rollbook.plans.students import build_student_report
from rollbook.sources.schemas import ENROLMENTS, REFUNDS, STUDENT_KEY
from rollbook.sources.warehouse import Warehouse
from rollbook.storage.database import Database
from rollbook.storage.upserts import UpsertTable
from rollbook.streaming import order_desk, sessions
from rollbook.streaming.live import replay
from tests.support import (
    course,
    order,
    get_physical_plan,
    refund,
    rows_of,
    settings,
    student,
)

BYTES_PER_TASK = 256


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "FILE_BYTES_PER_TASK", BYTES_PER_TASK)
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1000)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every Parquet write, with automatic broadcast joins disabled."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    with settings(spark, {"autoBroadcastJoinThreshold": -1}):
        yield plans


@pytest.fixture
def table_plans(monkeypatch):
    """Capture the physical plan of each ``Database.replace`` call, keyed by table name."""
    plans, original_replace = {}, Database.replace

    def capture_plan(database, table, df, stamp=None):
        plans[table] = get_physical_plan(df)
        return original_replace(database, table, df, stamp)

    monkeypatch.setattr(Database, "replace", capture_plan)
    return plans


def get_fixed_partition_counts(plan, column):
    """Return the partition counts of shuffles on ``column`` that AQE cannot coalesce."""
    matches = re.findall(
        rf"partitioning\(.*{column}#.*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    return [int(count) for count in matches]


def assert_partitions_scale_with_orders(plan, folder, *columns):
    min_partitions = ceil(
        (folder / "dw_regist.parquet").stat().st_size / BYTES_PER_TASK
    )
    for column in columns:
        assert (
            min(get_fixed_partition_counts(plan, column), default=0)
            >= min_partitions
            > 4
        )


def test_partition_count_scales_with_file_size(spark, small_tasks, tmp_path):
    folder = tmp_path / "a 100% odd name"
    spark.range(5000, numPartitions=3).write.parquet(str(folder))
    total_bytes = sum(path.stat().st_size for path in folder.glob("*.parquet"))
    assert partitions.estimate_partitions(spark.read.parquet(str(folder))) == ceil(
        total_bytes / BYTES_PER_TASK
    )
    assert partitions.estimate_partitions(spark.range(5000)) == 4


def test_student_report_scales_join_and_ranking_partitions(
    spark, small, small_tasks, stored_plans
):
    build_student_report(spark, small)
    (summary_plan,) = (plan for plan in stored_plans if "_salt" in plan)
    assert_partitions_scale_with_orders(
        summary_plan, small, "cla_id", "_salt", "lessons"
    )


def test_student_linking_shuffles_accounts_instead_of_match_keys(
    spark, small, stored_plans
):
    QUERIES["cross_branch_student_linking"](spark, small)
    assert any(get_fixed_partition_counts(plan, "name") for plan in stored_plans)
    assert not any(re.search("Exchange.*value#", plan) for plan in stored_plans)


def test_overlap_partitions_scale_with_pair_count(spark, small_tasks):
    for num_members in (1000, 2000):
        df = spark.range(num_members).selectExpr(
            "0 AS scope", "id DIV 10 AS group", "id AS member"
        )
        pairs_df = Overlaps(df, ["scope"]).pairs()
        partition_sizes = (
            pairs_df.selectExpr("spark_partition_id() AS task")
            .toPandas()
            .value_counts()
        )
        assert partition_sizes.sum() == 9 * num_members
        assert partition_sizes.max() < 1500


def test_yearly_recap_counts_distinct_values_without_expand(spark, small, small_tasks):
    plan = get_physical_plan(QUERIES["student_yearly_recap"](spark, small))
    assert "Expand" not in plan
    assert_partitions_scale_with_orders(plan, small, "stu_id")


def test_closest_overlaps_are_found_without_shuffling_pairs(spark):
    df = spark.range(100).selectExpr("0 AS scope", "id DIV 10 AS group", "id AS member")
    plan = get_physical_plan(Overlaps(df, ["scope"]).closest())
    assert get_fixed_partition_counts(plan, "member")
    assert not re.search("Exchange.*other#", plan)


@pytest.mark.parametrize(("words", "most_suspects"), [(1, 5000), (1024, 130)])
def test_bloom_filter_preserves_rows_and_matches_even_when_saturated(
    spark, words, most_suspects
):
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.where("key IS NULL OR key < 100")
    candidates, non_matches = map(
        rows_of, split_by_bloom_filter(df, keys_df, ["key"], words)
    )
    assert set(rows_of(keys_df)) <= set(candidates) and len(candidates) <= most_suspects
    assert (
        len(candidates) + len(non_matches) == len({*candidates, *non_matches}) == 5000
    )


def test_session_upsert_shuffles_once_per_batch(spark, tmp_path, stored_plans):
    table = UpsertTable(
        spark, str(tmp_path), sessions.LINE_SCHEMA, sessions.LINE_KEY, STUDENT_KEY
    )
    for batch_id, time in enumerate((600, 0)):
        batch_df = spark.createDataFrame(
            [("s", "01", time, "c", time, 1, 1)], sessions.LINE_SCHEMA
        )
        sessions.upsert_sessions(table, batch_df, batch_id)
    assert len(re.findall("Exchange hash.*stu_id#", "".join(stored_plans))) == 2
    assert rows_of(table.read_clustered(), "start", "order_rows") == [(0, 2), (600, 0)]


def test_volume_cube_scales_partitions_for_monthly_booking_allocation(
    spark, small, small_tasks
):
    assert_partitions_scale_with_orders(
        get_physical_plan(QUERIES["lesson_volume_cube"](spark, small)), small, "_salt"
    )


def test_classmate_reach_is_independent_of_sketch_join_strategy(spark, messy):
    reach_query = QUERIES["approx_classmate_reach"]
    assert rows_of(reach_query(spark, messy, crowd_size=4)) == rows_of(
        reach_query(spark, messy)
    )


def test_erasure_finds_accounts_once_and_applies_bloom_filter_before_join(
    spark, school, stored_plans
):
    rows = (
        student("gone", is_del="1"),
        student("s"),
        order("gone", "c", 1),
        order("s", "c", 1),
    )
    result_df = QUERIES["erase_deleted_students"](spark, school(*rows))
    assert rows_of(result_df, "rows_after", "erased_rows", "students_after") == [
        (1, 1, 1),
        (2, 1, 1),
    ]
    (pre_erasure_plan,) = (plan for plan in stored_plans if "erased_rows" in plan)
    assert "is_del" not in pre_erasure_plan
    assert len(re.findall("BroadcastHashJoin.*_word#", pre_erasure_plan)) == 8


def test_refunds_are_matched_without_keeping_every_order_in_state(
    spark, school, tmp_path
):
    def job(warehouse, _):
        return order_desk.live_refund_matching(warehouse, str(tmp_path))

    rows = [order("s", "c", 1), refund("s", "c", 1, 1)] * 3
    warehouse = Warehouse.from_folder(spark, school(*rows))
    assert replay(warehouse, [ENROLMENTS, REFUNDS], job, deliveries=2).count() == 9
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_merge_shuffles_by_key_once(spark, tmp_path, stored_plans):
    table = UpsertTable(spark, str(tmp_path), "key string, n bigint", ["key"])
    for batch_id, keys in enumerate([("a", "b", None), ("a", "a", None), ("a",)]):
        batch_df = spark.createDataFrame([(key, 1) for key in keys], table.schema)
        table.merge(
            batch_df, batch_id, lambda df: df.groupBy("key").sum("n").toDF("key", "n")
        )
    assert len(re.findall("Exchange hash.*key#", "".join(stored_plans))) == 3
    assert rows_of(table.read_clustered()) == [(None, 2), ("a", 4), ("b", 1)]


def test_first_lesson_scales_sort_partitions(spark, small, small_tasks):
    plan = get_physical_plan(QUERIES["student_first_lesson"](spark, small))
    assert_partitions_scale_with_orders(plan, small, "cla_id", "_salt")


def test_refund_risk_scales_aggregation_and_join_partitions(
    spark, small, small_tasks, stored_plans
):
    QUERIES["refund_risk_model"](spark, small)
    (seats_plan,) = (plan for plan in stored_plans if "never_ordered" in plan)
    assert_partitions_scale_with_orders(seats_plan, small, "stu_id", "_salt")


def test_branch_summary_scales_class_join_partitions(spark, small, small_tasks):
    plan = get_physical_plan(QUERIES["branch_report_summary"](spark, small))
    assert_partitions_scale_with_orders(plan, small, "cla_id", "_salt")


def test_closest_classmate_scales_deduplication_partitions(
    spark, small, small_tasks, stored_plans
):
    QUERIES["student_closest_classmate"](spark, small)
    (seats_plan,) = (plan for plan in stored_plans if "_salt" in plan)
    assert_partitions_scale_with_orders(seats_plan, small, "stu_id")


def test_volume_cube_avoids_shuffle_by_student_and_month(spark, small, small_tasks):
    plan = get_physical_plan(QUERIES["lesson_volume_cube"](spark, small))
    assert_partitions_scale_with_orders(plan, small, "stu_id")
    assert not re.search("Exchange.*stu_id#.*lesson_month#", plan)


def test_first_lesson_scales_student_partitions(spark, small, small_tasks):
    plan = get_physical_plan(QUERIES["student_first_lesson"](spark, small))
    assert_partitions_scale_with_orders(plan, small, "stu_id")


def test_branch_summary_scales_student_join_partitions(spark, small, small_tasks):
    plan = get_physical_plan(QUERIES["branch_report_summary"](spark, small))
    assert_partitions_scale_with_orders(plan, small, "stu_id")


def test_name_lookup_scales_report_join_partitions(
    spark, small, small_tasks, table_plans
):
    inspection.student_name_lookup(spark, small)
    assert (
        min(
            get_fixed_partition_counts(table_plans["student_report_staged"], "stu_id"),
            default=0,
        )
        > 4
    )


def test_preview_scales_student_aggregation_partitions(
    spark, small, small_tasks, stored_plans
):
    assert inspection.student_report_preview(spark, small, rows=2).count() == 2
    (summary_plan,) = (plan for plan in stored_plans if "_salt" in plan)
    assert_partitions_scale_with_orders(
        "\n".join(re.findall("Exchange hash.*", summary_plan)), small, "stu_id"
    )


def test_publishing_avoids_shuffling_full_student_rows(spark, small, table_plans):
    with settings(spark, {"autoBroadcastJoinThreshold": -1}):
        publishing.publish_reports(spark, small)
    last_operator = re.search(
        "(Exchange|Join) .*", table_plans["student_report_staged"]
    )[0]
    assert re.match("Join .*stu_id#", last_operator)


def test_student_report_scales_partitions_for_typed_sources(
    spark, school, small_tasks, table_plans
):
    folder = school(student("s"), order("s", "c", 2), *course("c", 2))
    path = folder / "dw_regist.parquet"
    orders_df = spark.read.parquet(str(path))
    pq.write_table(
        orders_df.withColumn(
            "reg_time", orders_df.reg_time.cast("timestamp")
        ).toArrow(),
        path,
    )
    report_df = publishing.student_report(
        spark, Warehouse.from_folder(spark, folder, time_zone="UTC")
    )
    assert rows_of(report_df, "stu_id", "stu_curriculum_amounts") == [("s", 2)]
    assert (
        min(
            get_fixed_partition_counts(table_plans["student_report_staged"], "stu_id"),
            default=0,
        )
        > 4
    )
