"""Test analytics queries on edge cases with hand-computed expected results."""

from datetime import date

import pytest

from rollbook.insights import (
    classmates,
    highlights,
    journeys,
    ledger,
    teaching,
    volumes,
)
from tests.support import (
    class_row,
    course,
    lesson,
    order,
    refund,
    rows_of,
    student,
    teacher,
)


@pytest.fixture(scope="module")
def long_career(school):
    """One student with 3 weeks spanning New Year 2015, a long gap, then 60 weeks ordered twice."""
    classes = [
        *course("a", 3, "2014-12-27"),
        *course("b", 60, "2016-11-05", class_type="1"),
    ]
    orders = [order("s", "a", 3, "2014-12-20 10:00:00"), *[order("s", "b", 60)] * 2]
    return school(student("s", "2015-01-01 09:00:00"), *classes, *orders)


def test_longest_study_streak_and_gap(spark, long_career):
    assert rows_of(highlights.student_study_streaks(spark, long_career)) == [
        ("01", "s", 63, 60, date(2016, 10, 31), 94)
    ]


def test_milestones_count_duplicate_lessons(spark, long_career):
    milestones = highlights.student_milestones(spark, long_career)
    assert rows_of(milestones, "lesson_no", "class_time") == [
        (10, "2016-11-26 09:00"),
        (50, "2017-04-15 09:00"),
        (100, "2017-10-07 09:00"),
    ]


def test_student_yearly_recap(spark, long_career):
    recap = highlights.student_yearly_recap(spark, long_career)
    assert rows_of(
        recap, "study_year", "study_days", "running_lessons", "lesson_change"
    ) == [
        (2014, 1, 1, 1),
        (2015, 2, 3, 1),
        (2016, 9, 21, 16),
        (2017, 51, 123, 84),
    ]


def test_conversion_ignores_payments_before_signup(spark, long_career):
    signup_date = date(2015, 1, 1)
    lag_days = [
        (day - signup_date).days for day in (date(2016, 8, 1), date(2016, 11, 5))
    ]
    result = journeys.signup_conversion(spark, long_career)
    assert rows_of(result) == [("01", "2015-01", 1, 1, 1, *lag_days)]


def test_mode_transition_uses_year_of_later_class(spark, long_career):
    transitions = journeys.mode_transitions(spark, long_career)
    assert rows_of(transitions) == [("01", 2016, "4", "1", 1, 1.0)]


def test_cohort_retention_includes_inactive_years_and_returning_students(spark, school):
    classes = [*course("a", 1, "2015-06-06"), *course("b", 1, "2017-06-03")]
    source = school(
        *classes, order("s", "a", 1), order("s", "b", 1), order("t", "a", 1)
    )
    retention = rows_of(
        journeys.cohort_retention(spark, source), "years_later", "retention"
    )
    assert retention == [(0, 1.0), (1, 0.0), (2, 0.5), (3, 0.0)]


@pytest.fixture(scope="module")
def comings_and_goings(school):
    """A four-lesson class: two students stay, one leaves after lesson 2, one joins for lesson 4."""
    retained_orders = [order("a", "c", 4), order("a", "c", 3), order("b", "c", 4)]
    return school(
        *course("c", 4),
        *retained_orders,
        refund("left", "c", 4, 3),
        order("late", "c", 1),
    )


def test_lesson_headcounts(spark, comings_and_goings):
    counts = volumes.lesson_headcounts(spark, comings_and_goings).drop(
        "city_id", "cla_id"
    )
    assert rows_of(counts) == [(1, 3, None), (2, 3, 0), (3, 2, -1), (4, 3, 1)]


def test_daily_enrolment_includes_days_between_lessons(spark, comings_and_goings):
    counts = rows_of(
        volumes.daily_enrolled_students(spark, comings_and_goings), "on_day", "students"
    )
    assert [students for _, students in counts] == [3] * 8 + [2] * 13 + [3]


def test_refund_survival_treats_late_joiner_as_censored(spark, comings_and_goings):
    assert rows_of(
        journeys.refund_survival(spark, comings_and_goings).drop("class_type")
    ) == [
        (1, 4, 0, 1.0),
        (2, 3, 1, pytest.approx(2 / 3)),
        (4, 2, 0, pytest.approx(2 / 3)),
    ]


def test_renewal_requires_another_class_within_180_days(spark, school):
    starts = [
        ("a", "2016-12-31"),
        ("a", "2017-01-07"),
        ("b", "2017-07-06"),
        ("c", "2017-07-07"),
    ]
    classes = [class_row(cla_id, 1, start, subj_id="maths") for cla_id, start in starts]
    orders = [order(stu_id, cla_id, 1) for stu_id in ("ab", "ac") for cla_id in stu_id]
    rates = teaching.teacher_renewal_rates(spark, school(*classes, *orders))
    assert rows_of(rates, "start_year", "seats", "renewed", "kept") == [
        (2016, 2, 0, 0),
        (2017, 4, 1, 1),
    ]


def test_venue_peak_load_treats_lesson_end_as_exclusive(spark, school):
    times = {"a": "09:00", "b": "11:35", "c": "11:36"}
    classes = [class_row(cla_id, 1, venue_id="v") for cla_id in times]
    lessons = [
        lesson(cla_id, 1, "2019-01-05", cuc_s_time=time)
        for cla_id, time in times.items()
    ]
    assert rows_of(volumes.venue_peak_load(spark, school(*classes, *lessons))) == [
        ("01", "v", "2019-01", 3, 2, "2019-01-05 11:35")
    ]


def test_progression_chain_continues_through_full_student_turnover(spark, school):
    rosters = {"2014": "abc", "2015": "abcdef", "2016": "def", "2017": "efg"}
    classes = [
        row
        for year in rosters
        for row in course(year, 1, f"{year}-03-01", subj_id="maths")
    ]
    orders = [order(stu_id, year, 1) for year in rosters for stu_id in rosters[year]]
    chains = classmates.class_progression_chains(spark, school(*classes, *orders))
    assert rows_of(chains.drop("city_id")) == [
        ("2014", None, "2014", 0),
        ("2015", "2014", "2014", 1),
        ("2016", "2015", "2014", 2),
        ("2017", None, "2017", 0),
    ]


def test_favourite_teacher_uses_lesson_teacher_and_breaks_ties_lexicographically(
    spark, school
):
    staff = [teacher("10", tea_real_name=name) for name in ("Wu(2)", "Xi", None)]
    assignments = enumerate(["9", "10", "9", "10", "t1", None], start=1)
    lessons = [lesson("c", n, "2017-01-07", tea_id=tea_id) for n, tea_id in assignments]
    source = school(
        *staff, class_row("c", 6), *lessons, order("s", "c", 6), order("z", "c", 1)
    )
    favourites = highlights.student_favourite_teacher(spark, source)
    assert rows_of(favourites) == [("01", "s", "10", "Wu", 2, 0.4)]


def test_overall_effort_assigns_same_rank_to_ties(spark, school):
    purchases = {"9": 2, "10": 2, "best": 3, "last": 1, None: 3}
    source = school(
        *course("c", 3), *(order(stu_id, "c", n) for stu_id, n in purchases.items())
    )
    assert rows_of(
        highlights.student_overall_effort(spark, source).drop("city_id")
    ) == [
        ("10", 2, 2, 2, 0.25),
        ("9", 2, 3, 2, 0.25),
        ("best", 3, 1, 1, 0.75),
        ("last", 1, 4, 4, 0.0),
    ]


def test_top_students_are_limited_to_ten_active_students(spark, school):
    ids = "abcdefghijk"
    accounts = [*map(student, f"{ids}a"), student("gone", is_del="1")]
    orders = [*(order(stu_id, "c", 1) for stu_id in f"{ids}k"), order("gone", "c", 3)]
    result = highlights.subject_top_students(
        spark, school(*accounts, *course("c", 3), *orders)
    )
    expected = [
        (1, "k", 2),
        *((rank, stu_id, 1) for rank, stu_id in enumerate(ids[:9], 2)),
    ]
    assert rows_of(result, "place", "stu_id", "lessons") == expected


def test_staff_yearly_recap(spark, small):
    recap = (
        teaching.staff_yearly_recap(spark, small)
        .filter("city_id = '01'")
        .drop("city_id")
    )
    assert rows_of(recap) == [
        ("t1", 2016, 4, 10.4, 1, 1, 4),
        ("t1", 2017, 5, 13.0, 1, 1, 9),
        ("t2", 2018, 2, 5.2, 1, 1, 2),
        ("u1", 2017, 5, 13.0, 1, 1, 5),
    ]


def test_staff_distinct_students(spark, small):
    # Di (deleted) is Kim's repeat student. Ann's pre-start refund and Cy's unpaid order don't count.
    assert rows_of(teaching.staff_distinct_students(spark, small)) == [
        ("01", "t1", 4, 3, 1),
        ("01", "t2", 1, 1, 0),
        ("01", "u1", 2, 2, 0),
        ("02", "t1", 1, 1, 0),
    ]


def test_substitutions_count_each_lesson_once(spark, school):
    assignments = [(1, "t1"), (1, "t1"), (2, "cover"), (3, None)]
    lessons = [
        lesson("c", number, "2017-01-07", tea_id=tea_id)
        for number, tea_id in assignments
    ]
    unassigned_class = [class_row("d", 1, tea_id=None), lesson("d", 1, "2017-01-07")]
    source = school(
        class_row("c", 4), *lessons, lesson("c", 4, "2018-01-09"), *unassigned_class
    )
    assert rows_of(teaching.teacher_substitutions(spark, source).drop("city_id")) == [
        ("cover", 0, 0, 0, 0, 1),
        ("t1", 3, 1, 1, 1, 1),
    ]


def test_flow_rank_edges_point_from_earlier_to_later_teacher(spark, school):
    teachers = {"2015-01-03": "z", "2016-01-02": "a", "2017-01-07": "z"}
    classes = [
        row for day in teachers for row in course(day, 1, day, tea_id=teachers[day])
    ]
    orders = [order(stu_id, day, 1) for stu_id in "st" for day in teachers]
    ranks = teaching.teacher_flow_rank(spark, school(*classes, *orders)).drop("city_id")
    # The only edge is z -> a, so z_rank = 0.15 / 2 + 0.85 * (1 - z_rank) / 2.
    z_rank = 0.5 / 1.425
    assert rows_of(ranks) == [
        ("a", 2, pytest.approx(1 - z_rank)),
        ("z", 0, pytest.approx(z_rank)),
    ]


def test_branch_report_summary(spark, small):
    assert rows_of(volumes.branch_report_summary(spark, small)) == [
        ("branch", "01", None, 2, 9, 4.5, 2.5, 1),
        ("branch", "02", None, 1, 1, 1.0, 1.0, 0),
        ("school", None, None, 3, 10, 3.0, 2.0, 1),
        ("segment", "01", "3", 1, 6, 6.0, 3.0, 1),
        ("segment", "01", "6", 1, 3, 3.0, 2.0, 0),
        ("segment", "02", "1", 1, 1, 1.0, 1.0, 0),
    ]


def test_cube_sums_lessons_and_counts_distinct_students(spark, small):
    cube = {
        row[:3]: row[3:] for row in rows_of(volumes.lesson_volume_cube(spark, small))
    }
    assert cube[None, None, None] == (14, 4, 4)
    assert cube[None, None, "4"] == (7, 3, 2)
    assert cube[None, "2018-01", None] == (3, 2, 2)
    assert cube["01", None, "2"] == (5, 2, 1)
    assert cube["01", "2017-03", "2"] == (4, 2, 1)
    assert cube["01", "2017-04", "2"] == (1, 1, 1)
    assert ("02", None, "1") not in cube


def test_subject_combinations_support_and_lift(spark, school):
    rosters = {"9": "abc", "10": "aab", "art": "d"}
    classes = [
        row for subject in rosters for row in course(subject, 1, subj_id=subject)
    ]
    orders = [
        order(stu_id, subject, 1) for subject in rosters for stu_id in rosters[subject]
    ]
    assert rows_of(journeys.subject_combinations(spark, school(*classes, *orders))) == [
        ("10", 1, 2, 0.5, 1.0),
        ("10,9", 2, 2, 0.5, pytest.approx(4 / 3)),
        ("9", 1, 3, 0.75, 1.0),
        ("art", 1, 1, 0.25, 1.0),
    ]


def test_prepaid_lesson_ledger(spark, school):
    days = ["2017-08-05", "2017-09-02", "2017-11-04", "2017-12-02", "2018-01-13"]
    lessons = [lesson("c", number, day) for number, day in enumerate(days, start=1)]
    # Lesson 1 was scheduled before this sale, so it counts as taught on the sale date.
    retained_rows = [order("a", "c", 5, "2017-09-01 10:00:00")] * 2
    # Lesson 2 was taught before the refund; lesson 3 falls on the refund date.
    refunded_rows = [
        order("b", "c", 4, "2017-07-01", pay_flag="0"),
        refund("b", "c", 4, 4, "2017-11-04"),
    ]
    orphan_refund = refund("x", "c", 5, 1)
    source = school(
        class_row("c", 5), *lessons, *retained_rows, *refunded_rows, orphan_refund
    )
    assert rows_of(ledger.prepaid_lesson_ledger(spark, source).drop("city_id")) == [
        ("2017-07", 4, 0, 0, 4),
        ("2017-08", 0, 0, 0, 4),
        ("2017-09", 5, 3, 0, 6),
        ("2017-10", 0, 0, 0, 6),
        ("2017-11", 0, 1, 3, 2),
        ("2017-12", 0, 1, 0, 1),
        ("2018-01", 0, 0, 0, 1),
    ]
