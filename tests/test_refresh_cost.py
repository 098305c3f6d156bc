"""Test that a refresh shuffles mostly keys and row hashes rather than full rows."""

import re

import pytest
from pyspark.sql.functions import col

from rollbook import Database
from rollbook.jobs.publishing import STUDENT_REPORT
from rollbook.jobs.refresh import compare_reports
from rollbook.operators.sieves import filter_by_keys
from tests.support import get_physical_plan, rows_of, settings


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_reports_are_compared_in_one_shuffle(spark):
    columns = [
        col("id").cast(dtype).alias(name)
        for name, dtype in STUDENT_REPORT.columns.items()
    ]
    old_df, new_df = (
        spark.range(start, start + 2).select(*columns) for start in (0, 1)
    )
    diff_df = compare_reports(STUDENT_REPORT, old_df, new_df)
    assert len(re.findall("Exchange hash", get_physical_plan(diff_df))) == 1
    assert rows_of(diff_df, "outcome") == [("inserted",), ("removed",), ("unchanged",)]


@pytest.mark.parametrize("staying", [10, 990])
def test_filter_by_keys_shuffles_only_rows_of_smaller_key_set(spark, staying):
    keys_df = spark.range(1000).selectExpr(
        "nullif(id, 0) AS key", f"id < {staying} AS stays"
    )
    df = keys_df.union(keys_df)
    with settings(spark, {"autoBroadcastJoinThreshold": -1, "adaptive.enabled": False}):
        filtered_df = filter_by_keys(df, keys_df, ["key"], col("stays"))
        assert rows_of(filtered_df) == rows_of(df.filter("stays"))
        assert (
            0
            < count_shuffled_rows(filtered_df._jdf.queryExecution().executedPlan())
            < 100
        )


@pytest.mark.parametrize("swapped", [2, 9])
def test_small_and_large_upserts_preserve_null_and_duplicate_keys(
    spark, tmp_path, swapped
):
    database = Database.at(spark, tmp_path)
    database.replace(
        "t", spark.range(20).selectExpr("nullif(id % 10, 0) AS key", "'old' AS age")
    )
    keys = spark.range(2 * swapped).selectExpr(f"int(nullif(id % {swapped}, 0)) AS key")
    updates = spark.range(1, 2).selectExpr("id AS key", "'new' AS age")
    unchanged = [(key, "old") for key in range(swapped, 10) for _ in range(2)]
    assert rows_of(database.upsert("t", keys, updates)) == [
        *[(None, "old")] * 2,
        (1, "new"),
        *unchanged,
    ]
