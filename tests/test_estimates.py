"""Test that approximate queries stay within their documented error bounds."""

import pytest

from rollbook import Database
from rollbook.catalogue import QUERIES
from rollbook.estimates import distinct, heavy_hitters, quantiles
from tests.support import run_sql, course, order, rows_of


@pytest.fixture(params=["sample", "messy"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_close(pairs):
    """Assert that the relative error is at most 5% for 95% of estimates and 15% for all."""
    errors = [abs(estimate / exact - 1) for estimate, exact in pairs]
    assert max(errors) <= 0.15
    assert sum(error <= 0.05 for error in errors) >= 0.95 * len(errors)


def test_active_student_estimates_match_stored_sketches(spark, source):
    work_db = Database.scratch(spark)
    result = distinct.approx_active_students(spark, source, work=work_db)
    comparison_sql = """
        WITH periods AS (
            SELECT *, unnest([left(class_time, 7), left(class_time, 4), 'all']) AS period
            FROM (${dated_lessons})
        )
        SELECT min(students), count(DISTINCT stu_id)
        FROM periods FULL JOIN result USING (city_id, period) GROUP BY city_id, period"""
    assert_close(run_sql(source, comparison_sql, result=result))
    assert rows_of(
        distinct.estimate_students_by_period(work_db.read(distinct.SKETCH_TABLE))
    ) == rows_of(result)


def test_classmate_reach_is_within_error_bounds(spark, source):
    comparison_sql = """
        WITH seats AS (
            SELECT DISTINCT city_id, cla_id, stu_id FROM (${student_lessons})
            WHERE stu_id IS NOT NULL
        ), met AS (
            SELECT city_id, own.stu_id, count(DISTINCT cla_id) AS taken,
                count(DISTINCT other.stu_id) AS people
            FROM seats AS own JOIN seats AS other USING (city_id, cla_id) GROUP BY ALL
        )
        SELECT classes = taken, reach, people FROM met FULL JOIN result USING (city_id, stu_id)"""
    rows = run_sql(
        source, comparison_sql, result=distinct.approx_classmate_reach(spark, source)
    )
    assert all(class_counts_match for class_counts_match, *_ in rows)
    assert_close([pair for _, *pair in rows])


def test_classmate_reach_accounts_for_class_overlap(spark, school):
    members = {"large": range(1000), "inside": range(40), "strangers": range(999, 1039)}
    classes = [row for cla_id in members for row in course(cla_id, 1)]
    orders = [order(str(n), cla_id, 1) for cla_id in members for n in members[cla_id]]
    result = distinct.approx_classmate_reach(spark, school(*classes, *orders))
    reach = dict(rows_of(result, "stu_id", "reach"))
    assert reach["0"] == pytest.approx(1000, abs=15)
    assert reach["999"] == pytest.approx(1039, abs=15)


def test_lesson_quantile_rank_error_is_within_half_a_percentage_point(spark, source):
    ranks_sql = """
        SELECT pct, 100 * avg((stu_curriculum_amounts < lessons)::INT),
            100 * avg((stu_curriculum_amounts <= lessons)::INT)
        FROM result JOIN (${student_totals}) AS totals
            ON stu_id IS NOT NULL AND coalesce(result.city_id = totals.city_id, true)
        GROUP BY result.city_id, pct"""
    rows = run_sql(
        source, ranks_sql, result=quantiles.approx_lesson_quantiles(spark, source)
    )
    ((branch_count,),) = run_sql(
        source, "SELECT count(DISTINCT city_id) FROM (${student_totals})"
    )
    assert len(rows) == 5 * (branch_count + 1)
    for pct, lower_rank, upper_rank in rows:
        assert lower_rank < upper_rank and lower_rank - 0.5 <= pct <= upper_rank + 0.5


def test_seniority_percentile_is_within_one_point_and_monotonic(spark, source):
    validation_sql = r"""
        WITH signups AS (
            SELECT city_id, stu_id, min(left(create_time, 19)) AS moment FROM (${active_students})
            WHERE regexp_matches(create_time, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND try_cast(left(create_time, 10) AS DATE) >= DATE '0001-01-01'
            GROUP BY ALL
        )
        SELECT signup_time = moment,
            share_later >= 1 - cume_dist() OVER oldest - 0.01
                AND share_later <= cume_dist() OVER newest + 0.01,
            share_later = min(share_later) OVER oldest
        FROM signups FULL JOIN result USING (city_id, stu_id)
        WINDOW oldest AS (PARTITION BY city_id ORDER BY moment),
            newest AS (PARTITION BY city_id ORDER BY moment DESC)"""
    result = quantiles.approx_seniority_percentile(spark, source)
    assert set(run_sql(source, validation_sql, result=result)) == {(True, True, True)}


def test_crowded_classes_match_exact_counts(spark, source):
    expected_sql = """
        SELECT city_id, cur_cla_id, count(*), sum(count(*)) OVER () AS total
        FROM dw_regist WHERE cur_cla_id IS NOT NULL GROUP BY city_id, cur_cla_id
        QUALIFY count(*) * 1000 >= total"""
    result = heavy_hitters.approx_crowded_classes(spark, source)
    assert rows_of(result) == sorted(run_sql(source, expected_sql))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("approx_")]
)
def test_empty_input_returns_no_estimates(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
