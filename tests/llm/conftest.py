"""Fixtures for the corpus operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_physical_plan


@pytest.fixture
def assert_native(monkeypatch):
    """Return a check that a result and its intermediate writes use no Python UDFs.

    Cartesian products and nested loop joins also fail the check.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def check_plans(result_df):
        for plan in [*plans, get_physical_plan(result_df)]:
            assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return check_plans
