"""Test the student and staff reports against hand-computed results and business rule edge cases."""

from datetime import date, datetime

import pytest

from rollbook import RefundBounds, ReportConfig
from rollbook.catalogue import QUERIES
from rollbook.definitions import load_query_sql
from rollbook.plans import attendance, staff, students
from tests.schools import SOUTH_BRANCH
from tests.support import (
    assert_equals_sql,
    class_row,
    course,
    lesson,
    order,
    refund,
    rows_of,
    student,
    teacher,
    tutor,
)


def test_student_report_matches_expected_values(spark, small):
    report_df = students.build_student_report(spark, small)
    assert report_df.dtypes == list(students.REPORT_COLUMNS.items())
    assert report_df.orderBy("id").toArrow().to_pydict() == {
        "id": ["01s1", "01s2", "02s1"],
        "stu_id": ["s1", "s2", "s1"],
        "stu_name": ["Ann", "Bo", "Ed"],
        "stu_register_time": [
            "2015-03-01 09:00:00",
            "2016-05-01 09:00:00",
            "2017-12-31 09:00:00",
        ],
        "city_id": ["01", "01", "02"],
        "city_name": ["North", "North", "South"],
        "stu_city_rank": [1, 2, 1],
        "stu_first_class_time": [
            "2016-09-03 09:00",
            "2017-03-11 09:00",
            "2018-01-06 09:00",
        ],
        # Bo's online class was booked after the report date but still counts towards the segment.
        "class_type": ["3", "6", "1"],
        "stu_first_class_venue_id": ["v-c1", "v-c3", "v-c1"],
        "stu_first_class_venue_name": ["Venue c1", "Venue c3", "Venue c1"],
        # Bo's first lesson was taught by a substitute who has no teacher record.
        "stu_first_class_teacher_id": ["t1", "t9", "t1"],
        "stu_first_class_teacher_name": ["Lee", None, "Ng"],
        "stu_first_class_subject_id": ["s-c1", "s-c3", "s-c1"],
        "stu_first_class_subject_name": ["Subject c1", "Subject c3", "Subject c1"],
        "stu_study_years": [3, 2, 1],
        "stu_curriculum_amounts": [6, 3, 1],
        "stu_handout_numbers": [66, 33, 11],
        "stu_first_online_class_time": ["2018-01-01 09:00", None, None],
        "stu_study_time_amounts": [15.6, 7.8, 2.6],
        # Di (soft-deleted) takes rank 2, and Cy (no lessons) is included in North's student count.
        "stu_strive_ratio": ["66.67%", "0.0%", "0.0%"],
    }


def test_staff_report_matches_expected_values(spark, small):
    report_df = staff.build_staff_report(spark, small)
    assert report_df.dtypes == list(staff.REPORT_COLUMNS.items())
    times = [
        "2016-09-03 09:00",
        "2018-01-01 09:00",
        "2017-03-04 09:00",
        "2018-01-06 09:00",
    ]
    assert report_df.orderBy("id").toArrow().to_pydict() == {
        "id": ["01t1", "01t2", "01u1", "02t1"],
        "tea_id": ["t1", "t2", "u1", "t1"],
        "tea_name": ["Kim", "Lou", "Noa", "Max"],
        "tea_city_id": ["01", "01", "01", "02"],
        "tea_city_name": ["North", "North", "North", "South"],
        # Noa was hired later in the day than Kim, but has the lower employee number.
        "tea_city_rank": [2, 3, 1, 1],
        "tea_first_class_time": times,
        "tea_first_class_venue_id": ["v-c1", "v-c2", "v-c3", "v-c1"],
        "tea_first_class_venue_name": ["Venue c1", "Venue c2", "Venue c3", "Venue c1"],
        "tea_first_class_cuc_id": ["l-c1", "l-c2", "l-c3", "l-c1"],
        "tea_first_class_cuc_name": ["Level c1", "Level c2", "Level c3", "Level c1"],
        "tea_teach_years": [2, 0, 1, 0],
        # Di is enrolled in two of Kim's classes and is counted twice.
        "tea_teach_student_amounts": [4, 1, 2, 1],
        "tea_cuc_amounts": [9, 2, 5, 1],
        "tea_handout_numbers": [207, 46, 115, 23],
        "tea_class_hourse": [23.4, 5.2, 13.0, 2.6],
        # North has three ranked staff, but the denominator counts only its two teachers.
        "tea_strive_ratio": ["50.0%", "-50.0%", "0.0%", "0.0%"],
    }


@pytest.mark.parametrize(
    ("bounds", "from_start", "late_joiner", "overbought"),
    [("inclusive", 3, 2, 3), ("exclusive", 2, 1, 2), ("literal", 3, 0, 5)],
)
def test_refund_bounds(spark, school, bounds, from_start, late_joiner, overbought):
    refunds = [refund("a", "c", 5, 3), refund("b", "c", 4, 3), refund("c", "c", 6, 3)]
    source = school(*course("c", 5), *refunds, refund("d", "c", 6, None))
    config = ReportConfig(refund_bounds=RefundBounds(bounds))
    lessons = rows_of(attendance.refund_lessons(spark, source, config), "stu_id")
    assert (
        lessons
        == [("a",)] * from_start + [("b",)] * late_joiner + [("c",)] * overbought
    )


@pytest.mark.parametrize("name", ["student_totals", "lesson_headcounts"])
@pytest.mark.parametrize(
    ("bounds", "refund_rule"),
    [
        ("exclusive", "cuc_no >= cuc_start_no AND cuc_no < cuc_end_no"),
        ("literal", "(cuc_end_no >= cuc_no)::INT >= cuc_start_no"),
    ],
)
def test_refund_bounds_propagate_to_aggregates(spark, messy, name, bounds, refund_rule):
    default_rule = "cuc_no >= cuc_start_no AND (kind = 'paid' OR cuc_no <= cuc_end_no)"
    rule = f"if(kind = 'paid', cuc_no >= cuc_start_no, {refund_rule})"
    result = QUERIES[name](spark, messy, ReportConfig(refund_bounds=bounds)).toArrow()
    assert_equals_sql(result, load_query_sql(name).replace(default_rule, rule), messy)


def test_rates_and_report_date_are_configurable(spark, small):
    config = ReportConfig(as_of=date(2016, 9, 10), student_handouts=2, lesson_hours=1.5)
    assert rows_of(students.student_totals(spark, small, config)) == [
        ("01", "s1", 2, 4, 3.0)
    ]


def test_report_date_rejects_datetime():
    with pytest.raises(TypeError):
        ReportConfig(as_of=datetime(2018, 1, 8, 12))


def test_ties_are_broken_by_id_in_lexicographic_order(spark, school):
    records = [student("s2"), student("s10"), order("s2", "c", 1), order("s10", "c", 1)]
    report_df = students.build_student_report(spark, school(*course("c", 1), *records))
    assert rows_of(report_df, "stu_id", "stu_city_rank", "stu_strive_ratio") == [
        ("s10", 1, "50.0%"),
        ("s2", 2, "0.0%"),
    ]


def test_branch_name_variants_are_ranked_separately(spark, school):
    source = school(
        student("a"), student("b", city_name="North "), student("c", city_name=None)
    )
    assert (
        rows_of(students.student_seniority(spark, source), "stu_city_rank")
        == [(1,)] * 3
    )


def test_cutoff_keeps_empty_registration_time_and_drops_null(spark, school):
    seniority_df = students.student_seniority(
        spark, school(student("a", ""), student("b", None))
    )
    assert rows_of(seniority_df, "stu_id", "stu_study_years") == [("a", None)]


def test_duplicate_enrolment_doubles_lessons_but_not_memberships_or_modes(
    spark, school
):
    source = school(*course("c", 3), order("s", "c", 3), order("s", "c", 3))
    assert rows_of(students.student_totals(spark, source)) == [("01", "s", 6, 66, 15.6)]
    assert students.student_scope(spark, source).count() == 1
    assert rows_of(students.student_mode_segment(spark, source)) == [
        ("01", "s", 4, "1")
    ]


def test_lesson_with_null_start_time_sorts_first(spark, school):
    untimed = lesson("c", 2, "2016-09-10", cuc_s_time=None, tea_id="late")
    source = school(
        class_row("c", 2), lesson("c", 1, "2016-09-03"), untimed, order("s", "c", 2)
    )
    result = students.student_first_lesson(spark, source)
    assert rows_of(result, "stu_first_class_time", "stu_first_class_teacher_id") == [
        (None, "late")
    ]


def test_class_failing_any_filter_is_excluded(spark, school):
    invalid = {"is_del": "1", "is_lvl_can": "1", "is_cla_clo": None, "term_id": "6"}
    invalid["class_type"] = "4 "
    classes = [
        row
        for name, value in invalid.items()
        for row in course(name, 1, **{name: value})
    ]
    source = school(*classes, *(order("s", name, 1) for name in invalid))
    assert students.student_totals(spark, source).isEmpty()
    assert students.student_mode_segment(spark, source).isEmpty()


def test_extreme_lesson_counts_do_not_overflow(spark, school):
    source = school(
        *course("c", 2), order("all", "c", 2**31 - 1), order("none", "c", -(2**31))
    )
    assert rows_of(students.student_totals(spark, source)) == [
        ("01", "all", 2, 22, 5.2)
    ]


def test_shared_teacher_and_tutor_id_fans_out_to_eight_rows(spark, school):
    source = school(teacher("t1"), tutor("t1"), *course("c", 3), order("s", "c", 3))
    report_df = staff.build_staff_report(spark, source)
    assert (
        rows_of(report_df, "tea_city_rank", "tea_cuc_amounts")
        == [(1, 6)] * 4 + [(2, 6)] * 4
    )


def test_staff_report_requires_booking_and_branch_with_teacher(spark, school):
    unbooked = [teacher("t1"), *course("c", 1)]
    tutors_only = [
        tutor("u", **SOUTH_BRANCH),
        *course("c", 1, tutor_id="u", **SOUTH_BRANCH),
    ]
    source = school(*unbooked, *tutors_only, order("s", "c", 1, **SOUTH_BRANCH))
    assert rows_of(staff.staff_totals(spark, source), "tea_id") == [("t1",), ("u",)]
    assert rows_of(staff.staff_effort(spark, source), "tea_id") == [("t1",)]
    assert staff.build_staff_report(spark, source).isEmpty()


def test_spans_are_not_clamped_and_keep_unknown_students(spark, school):
    bookings = [order(None, "c", 6), order("a", "c", None), refund("b", "c", 3, 0)]
    excluded = [
        order("x", "c", 1, "2018-01-09 00:00:00"),
        refund("x", "c", 1, 1, ret_cla_type="1"),
    ]
    spans_df = attendance.enrolment_spans(
        spark, school(class_row("c", 4), *bookings, *excluded)
    )
    assert rows_of(spans_df, "stu_id", "kind", "cuc_start_no", "cuc_end_no") == [
        (None, "paid", -1, None),
        ("a", "paid", None, None),
        ("b", "refund", 2, 5),
    ]


def test_refund_bounds_comparison_matches_expected_values(spark, school):
    counts = {None: (5, 3), "late": (4, 2), "over": (6, 4), "blank": (5, None)}
    refunds = [refund(stu_id, "c", *counts[stu_id]) for stu_id in [*counts, "late"]]
    comparison_df = attendance.refund_bounds_compare(
        spark, school(*course("c", 5), *refunds)
    )
    assert rows_of(comparison_df.drop("city_id", "cla_id")) == [
        (None, 3, 2, 3),
        ("blank", 0, 0, 0),
        ("late", 6, 4, 0),
        ("over", 2, 1, 5),
    ]
