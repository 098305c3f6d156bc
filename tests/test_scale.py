"""Test the scalability properties needed on a large cluster, using small tables."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, rand, spark_partition_id, when

from rollbook.config import DEFAULT_CONFIG
from rollbook.listings.orders import orders_to_date
from rollbook.operators.joins import repartition_with_salt, salted_join, skew_join
from rollbook.operators.overlaps import Overlaps
from rollbook.operators.ranking import add_row_number, top_n_per_group
from rollbook.operators.sequences import repeat_rows
from rollbook.plans import staff, students
from rollbook.plans.attendance import Attendance
from rollbook.sources.warehouse import Warehouse
from tests.support import (
    course,
    order,
    get_physical_plan,
    rows_of,
    settings,
)

# Disable automatic broadcast joins and treat partitions of a few kilobytes as large.
LARGE_SCALE_SETTINGS = {
    "autoBroadcastJoinThreshold": -1,
    "shuffle.partitions": 16,
    "adaptive.coalescePartitions.enabled": False,
    "adaptive.advisoryPartitionSizeInBytes": "4k",
    "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "adaptive.skewJoin.skewedPartitionFactor": 2,
}
NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which half of the rows have key 0."""
    with settings(spark, LARGE_SCALE_SETTINGS):
        key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
        yield spark.range(NUM_ROWS, numPartitions=16).select(
            "id", key.alias("key"), rand(0)
        )


def max_partition_fraction(df, partition_col):
    partition_ids = df.select(partition_col.alias("part"), "*").toPandas()["part"]
    return partition_ids.value_counts(normalize=True).max()


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(skewed):
    counts_df = skewed.groupBy("key").count()
    partition_id = spark_partition_id()
    assert max_partition_fraction(skewed.join(counts_df, "key"), partition_id) >= 0.5
    assert (
        max_partition_fraction(skew_join(skewed, counts_df, ["key"]), partition_id)
        < 0.15
    )


def test_salted_join_distributes_hot_key_without_aqe(spark, skewed):
    sizes = skewed.groupBy("key").count()
    with settings(spark, {"adaptive.enabled": False}):
        joined_df = salted_join(
            skewed, sizes, ["key"], sizes=sizes, size="count", spread_by=["id"]
        )
        assert max_partition_fraction(joined_df, spark_partition_id()) < 0.15


def test_salted_join_preserves_rows_when_hot_keys_exceed_max_keys(spark):
    facts_df = spark.range(NUM_ROWS).withColumn("key", expr("id % 3"))
    sizes = facts_df.groupBy("key").count()
    joined_df = salted_join(
        facts_df,
        sizes,
        ["key"],
        sizes=sizes,
        size="count",
        spread_by=["id"],
        max_keys=1,
    )
    assert rows_of(joined_df, "id", "key") == rows_of(facts_df)


def test_add_row_number_distributes_identical_rows(skewed):
    ranked_df = add_row_number(skewed.select("key"), ["key"], ["key"], "n")
    assert (
        max(pq.read_metadata(path).num_rows for path in ranked_df.inputFiles())
        < 0.15 * NUM_ROWS
    )
    assert rows_of(ranked_df.where("key = 0"), "n") == [
        (n + 1,) for n in range(NUM_ROWS // 2)
    ]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = spark.range(1).withColumn("copies", lit(NUM_ROWS))
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert (
            max_partition_fraction(repeat_rows(df, "copies", 500), spark_partition_id())
            < 0.15
        )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_n_per_group(skewed, ["key"], ["id"], 10))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_large_group_is_not_expanded_into_pairs(spark):
    memberships_df = spark.range(NUM_ROWS).selectExpr(
        "0 AS scope", "0 AS group", "id AS member"
    )
    overlaps = Overlaps(memberships_df, ["scope"])
    assert overlaps.pairs().isEmpty()
    summary_df = overlaps.closest().groupBy("partners", "closest").count()
    assert rows_of(summary_df) == [
        (NUM_ROWS - 1, 0, NUM_ROWS - 1),
        (NUM_ROWS - 1, 1, 1),
    ]


def test_profile_candidates_scale_linearly_when_one_group_contains_all_members(spark):
    def count_candidates(num_members):
        # Every member belongs to group -1 and to three groups of about 20 members.
        groups = ", ".join(
            f"3 * pmod(hash(id, {n}), {num_members // 20}) + {n}" for n in range(3)
        )
        columns = (
            "0 AS scope",
            f"explode(array(-1, {groups})) AS group",
            "id AS member",
        )
        overlaps = Overlaps(
            spark.range(num_members).selectExpr(*columns), ["scope"], crowd_size=4
        )
        return [
            overlaps.profile_candidates(shared, skip_largest=True).count()
            for shared in (1, 3)
        ]

    for baseline_count, scaled_count in zip(
        count_candidates(1000), count_candidates(2000)
    ):
        assert scaled_count < 2.2 * baseline_count


def test_cutoff_filter_is_pushed_down_to_scan(spark, small):
    assert "LessThan(reg_time,2018-01-09)" in get_physical_plan(
        orders_to_date(spark, small)
    )


@pytest.mark.parametrize("query", [students.student_totals, staff.staff_totals])
def test_totals_prune_unused_columns_and_avoid_sort_aggregate(spark, small, query):
    with settings(spark, {"maxMetadataStringLength": 10_000}):
        assert not re.search(
            "_name|cuc_s_time|SortAggregate", get_physical_plan(query(spark, small))
        )


def test_student_summary_scans_orders_twice_and_uses_no_window(spark, small):
    with settings(spark, LARGE_SCALE_SETTINGS):
        summary_df = students.study_summary(
            Warehouse.from_folder(spark, small), DEFAULT_CONFIG
        )
        with settings(spark, {"adaptive.enabled": False}):
            plan = get_physical_plan(summary_df)
    assert len(re.findall("FileScan.*pay_flag", plan)) == 2
    assert "Window" not in plan


@pytest.mark.parametrize(
    ("summary", "shuffles"),
    [
        (
            lambda warehouse, config: students.student_totals(
                warehouse.spark, warehouse, config
            ),
            7,
        ),
        (students.study_summary, 8),
        (staff.career_summary, 8),
    ],
)
def test_summaries_scan_classes_once_and_limit_shuffles(
    spark, small, summary, shuffles
):
    with settings(spark, LARGE_SCALE_SETTINGS | {"adaptive.enabled": False}):
        plan = get_physical_plan(
            summary(Warehouse.from_folder(spark, small), DEFAULT_CONFIG)
        )
    assert len(re.findall("FileScan.*term_id", plan)) == 1
    assert len(re.findall("- Exchange hash", plan)) <= shuffles


def test_student_summary_joins_classes_and_timetable_without_extra_shuffle(
    spark, small
):
    with settings(spark, LARGE_SCALE_SETTINGS | {"adaptive.enabled": False}):
        plan = get_physical_plan(
            students.study_summary(Warehouse.from_folder(spark, small), DEFAULT_CONFIG)
        )
    assert len(re.findall("- Exchange hash", plan)) == 4


def test_repartition_with_salt_distributes_hot_key_and_preserves_matches(spark, skewed):
    facts, lookup = repartition_with_salt(
        skewed, spark.range(1000).toDF("key"), ["key"], spread_by=["id"]
    )
    assert max_partition_fraction(facts, spark_partition_id()) < 0.3
    assert facts.join(lookup, ["key", "_salt"]).count() == NUM_ROWS


def test_booking_without_lessons_populates_only_student_and_mode(spark, school):
    warehouse = Warehouse.from_folder(
        spark, school(order("s", "c", 0), *course("c", 2))
    )
    (row,) = Attendance.of(warehouse, DEFAULT_CONFIG).openings().collect()
    non_null_fields = {
        name: value for name, value in row.asDict().items() if value is not None
    }
    assert non_null_fields == {
        "city_id": "01",
        "stu_id": "s",
        "class_type": "4",
        "lessons": 0,
    }
