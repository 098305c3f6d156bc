"""Test that deterministic queries match their reference SQL definitions."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from rollbook.catalogue import QUERIES
from rollbook.definitions import SQL_FILES, load_query_sql
from rollbook.storage.database import Database
from rollbook.storage.scratch import materialize
from tests.support import get_physical_plan

UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython"
QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_FILES]
CASES = [
    *((name, "messy") for name in QUERIES_WITH_SQL),
    *((name, "empty") for name in QUERIES_WITH_SQL),
    *((name, "sample") for name in ("student_report", "staff_report")),
]


def assert_scalable_plan(df):
    assert not re.search(UNSCALABLE_OPERATORS, get_physical_plan(df))


@pytest.fixture(scope="module")
def checked_writes():
    """Patch DataFrameWriter so the physical plans of intermediate writes are also checked."""

    def with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            assert_scalable_plan(writer._df)
            write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "json", "saveAsTable", "insertInto"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield


def test_plan_check_covers_intermediate_writes(spark, checked_writes):
    cross_joined_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    for write in (materialize, partial(Database.scratch(spark).replace, "t")):
        with pytest.raises(AssertionError):
            write(cross_joined_df)
