"""Test data quality audits with manually injected errors. All corrupted values are synthetic."""

from rollbook.audits import accounts, coverage, enrolments, keys, timetable
from tests.support import (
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


def test_key_audit_distinguishes_exact_duplicates_from_conflicts(spark, school):
    duplicates = [student("copy"), student("copy")]
    conflicts = [
        student("conflict", stu_real_name=None),
        student("conflict", stu_real_name=""),
    ]
    source = school(
        *duplicates, *conflicts, student("fine"), teacher("both"), tutor("both")
    )
    assert rows_of(keys.source_key_audit(spark, source).drop("city_id")) == [
        ("dw_student", "conflict", 2, 2),
        ("dw_student", "copy", 2, 1),
        ("staff", "both", 2, 2),
    ]


def test_cross_branch_reference_is_an_orphan(spark, school):
    orders = [order(stu_id, "c", 1) for stu_id in ("here", "there", "there", "", None)]
    source = school(
        student("here"), student("here"), student("there", city_id="02"), *orders
    )
    assert rows_of(keys.orphan_reference_audit(spark, source)) == [
        ("dw_regist.cur_cla_id", "01", 5, 0, 5, 1),
        ("dw_regist.stu_id", "01", 5, 1, 3, 2),
    ]


def test_report_ids_collide_only_within_an_entity_type(spark, school):
    students = [student("23", city_id="1"), student("3", city_id="12")]
    source = school(*students, tutor("3", city_id="12"))
    assert rows_of(keys.report_id_collisions(spark, source)) == [
        ("student", "123", "1", "23", 2),
        ("student", "123", "12", "3", 2),
    ]


def test_quarantine_reports_first_failed_rule(spark, school):
    # The lesson count identifies each case. Each order also has the errors of those after it.
    orders = [
        order("", "x", 11, "soon", pay_flag="2"),
        order("x", "x", 12, "soon", pay_flag="2"),
        order("x", "x", 13, "2017-02-30 10:00:00"),
        order("x", "x", 14),
        order("s", "x", 15),
        *[order("s", "c", 16)] * 2,
        *[order("s", "c", 10)] * 3,
    ]
    source = school(student("s"), class_row("c", 10), *orders)
    quarantined_df = enrolments.enrolment_quarantine(spark, source)
    assert [
        reason for _, reason in rows_of(quarantined_df, "reg_cuc_cnt", "reason")
    ] == [
        *["repeat"] * 2,
        *["missing_id", "bad_flag", "bad_time", "unknown_student", "unknown_class"],
        *["bad_count"] * 2,
    ]


def test_timetable_audit_counts_errors_per_class(spark, school):
    schedule = [
        (1, "2017-01-08"),
        (1, "2017-02-01"),
        (2, ""),
        (3, "2017-01-07"),
        (9, "2017-03-01"),
    ]
    lessons = [
        lesson("c", lesson_no, day)
        for lesson_no, day in [*schedule, (None, "2019-01-01")]
    ]
    source = school(
        class_row("c", 5), *lessons, *course("fine", 3), class_row("bare", 2)
    )
    assert rows_of(timetable.timetable_audit(spark, source).drop("city_id")) == [
        ("bare", 2, 2, 0, 0, 0, 0),
        ("c", 5, 2, 1, 2, 1, 1),
    ]


def test_lessons_clash_across_midnight_but_not_back_to_back(spark, school):
    start_times = [
        ("2017-01-01", "23:00"),
        ("2017-01-02", "01:35"),
        ("2017-01-02", "04:11"),
    ]
    lessons = [
        lesson("c", n, day, cuc_s_time=time)
        for n, (day, time) in enumerate(start_times)
    ]
    assert rows_of(
        timetable.teacher_timetable_clashes(spark, school(*lessons, lessons[0]))
    ) == [("01", "t1", "c-0", "2017-01-01 23:00", "c-1", "2017-01-02 01:35", 1)]


def test_coverage_reports_first_exclusion_reason(spark, school):
    classes = [*course("c", 1), *course("closed", 1, is_cla_clo="1")]
    # Each student's id is their expected status.
    active_ids = ["no_enrolment", "no_eligible_class", "no_lesson", "reported"]
    students = [student("inactive", is_del="1"), *map(student, active_ids)]
    orders = [order("inactive", "c", 1), order("no_eligible_class", "closed", 1)]
    orders += [order("no_lesson", "c", 0), order("reported", "c", 1)]
    result_df = coverage.student_report_coverage(
        spark, school(*classes, *orders, *students)
    )
    assert rows_of(result_df, "stu_id", "status") == sorted(
        (row["stu_id"],) * 2 for _, row in students
    )


def test_refunded_order_still_marked_paid_double_counts_lessons(spark, school):
    transactions = [order("s", "c", 5), refund("s", "c", 5, 4), order("fine", "c", 5)]
    source = school(*course("c", 5), *transactions)
    assert rows_of(coverage.double_counted_lessons(spark, source)) == [
        ("01", "s", 7, 5, 1, 5.2)
    ]


def test_duplicate_accounts_resolve_to_oldest(spark, school):
    source = school(
        student("1", "2015-01-01 10:00:00", stu_real_name="ann lee(2)"),
        student("2", "2015-01-01 09:00:00", stu_real_name="Ann Lee", is_del="1"),
        student("3", "2015-01-02 09:00:00", stu_real_name="Ann Lee"),
    )
    assert rows_of(accounts.duplicate_student_accounts(spark, source)) == [
        ("01", "annlee", "2015-01-01", "1", "2", 2),
        ("01", "annlee", "2015-01-01", "2", "2", 2),
    ]
