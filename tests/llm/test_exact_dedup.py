"""Tests for exact deduplication against the reference SQL."""

import pytest

from rollbook.llm.corpus import read_table
from rollbook.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copies,
    find_exact_duplicates,
)
from tests.llm.support import assert_matches_reference_sql, documents
from tests.support import rows_of, settings

LONG_TEXT = "Long text. " * 100_000
TEXTS = [None, "", " ", "Abc", "aBC", "abc ", "É", "é", "ÉA", "Éa", "İ", "i", "K", "k"]
TEXTS += [f"{LONG_TEXT}x", f"{LONG_TEXT.upper()}X", f"{LONG_TEXT}y"]
# These have the same prefix and length, so only a full-text comparison distinguishes them.
TEXTS += [f"{'The same opening. ' * 4}{n % 3 or n:03d}" for n in range(90)]
ROWS = [*enumerate(TEXTS), (3, "Abc"), (4, "aBC"), (None, "abc")]


def test_sample_matches_reference_sql_without_python_udfs(spark, sample, assert_native):
    docs_df = read_table(spark, sample, "documents")
    result_df = exact_copies(spark, sample)
    assert_native(result_df)
    assert_matches_reference_sql(result_df, "exact_copies", documents=docs_df)


@pytest.mark.parametrize("rows_per_salt", [2, 1000])
def test_edge_cases_match_reference_sql_with_and_without_salting(spark, rows_per_salt):
    docs_df = documents(spark, ROWS)
    with settings(spark, {"adaptive.coalescePartitions.enabled": False}):
        result_df = find_exact_duplicates(
            docs_df, "largest", rows_per_salt=rows_per_salt
        )
        assert_matches_reference_sql(result_df, "exact_copies", documents=docs_df)


def test_dedup_keeps_smallest_id_by_default_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(2, "a"), (1, "A"), (1, "A"), (None, "b"), (4, ""), (3, None)]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows_of(deduped_df, "doc_id", "text", "row") == [
        (1, "A", "clash"),
        (3, None, "clash"),
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
