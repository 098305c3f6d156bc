"""Test batch job output after reruns, failures and late-arriving data."""

import json
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rollbook import Database, ReportConfig, Warehouse
from rollbook.audits.enrolments import ACCEPTED_TABLE, enrolment_quarantine
from rollbook.definitions import load_query_sql
from rollbook.jobs.cleaning import clean_sources
from rollbook.jobs.erasure import TABLES, erase_in_place
from rollbook.jobs.export import student_timeline_export
from rollbook.jobs.history import student_snapshots_backfill
from rollbook.jobs.inspection import filter_by_name, student_report_preview
from rollbook.jobs.memberships import build_membership_events, upsert_memberships
from rollbook.jobs.publishing import (
    STAFF_REPORT,
    STUDENT_REPORT,
    publish_reports,
    student_report,
)
from rollbook.jobs.refresh import staff_report_refresh, student_report_refresh
from rollbook.sources.loading import copy_tables
from rollbook.sources.schemas import ALL_SCHEMAS, CLASSES, ENROLMENTS, STUDENTS, TUTORS
from tests.support import (
    assert_equals_sql,
    contact,
    course,
    order,
    refund,
    rows_of,
    student,
    teacher,
    tutor,
)

LAST_WEEK_CONFIG = ReportConfig(as_of=date(2018, 1, 1))


@pytest.fixture
def places(spark, tmp_path):
    return {name: Database.at(spark, tmp_path / name) for name in ("work", "target")}


def make_failing_report(report):
    """Return a copy of the report that fails while its staging table is being written."""
    return replace(
        report, build=lambda spark, *_: spark.range(1).selectExpr("id DIV 0 AS broken")
    )


def test_failed_publish_preserves_previous_report_and_resumes(spark, small, places):
    target = places["target"]
    publish_reports(spark, small, LAST_WEEK_CONFIG, **places)
    assert STAFF_REPORT.figures(target) == (3, 15)

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        reports = [STUDENT_REPORT, make_failing_report(STAFF_REPORT)]
        publish_reports(spark, small, **places, reports=reports, resume=True)
    assert STUDENT_REPORT.figures(target) == (3, 10)
    assert STAFF_REPORT.figures(target) == (3, 15)

    # The student report is already staged for this date, so it is not rebuilt.
    reports = [make_failing_report(STUDENT_REPORT), STAFF_REPORT]
    resumed = publish_reports(spark, small, **places, reports=reports, resume=True)
    assert rows_of(resumed) == [("staff", 4, 4, 17), ("student", 3, 3, 10)]


def test_empty_report_truncates_target_and_preserves_its_column_names(
    spark, empty, places
):
    old_columns = [f"old_{name}" for name in STAFF_REPORT.columns]
    stale_df = spark.range(2).select(
        [col("id").cast(dtype) for dtype in STAFF_REPORT.columns.values()]
    )
    places["target"].replace(STAFF_REPORT.published_table, stale_df.toDF(*old_columns))
    result = publish_reports(spark, empty, **places, reports=[STAFF_REPORT])
    assert rows_of(result) == [("staff", 0, 0, 0)]
    assert places["target"].read(STAFF_REPORT.published_table).columns == old_columns


def test_preview_and_lookup_return_published_rows(spark, messy, places):
    preview = rows_of(
        student_report_preview(spark, messy, rows=7, target=places["target"])
    )
    published_df = STUDENT_REPORT.read(places["target"])
    assert len(preview) == 7
    assert set(preview) <= set(rows_of(published_df))
    for substring in ("%", "_", "ann"):
        expected = [row for row in rows_of(published_df) if substring in (row[2] or "")]
        assert (
            rows_of(filter_by_name(STUDENT_REPORT, published_df, substring)) == expected
        )


def test_refresh_removes_deleted_student_without_rewriting_other_rows(
    spark, small, places
):
    student_report(spark, small, **places)
    warehouse = Warehouse.from_folder(spark, small)
    without_south = warehouse.with_tables(
        {STUDENTS: warehouse[STUDENTS].filter("city_id = '01'")}
    )
    assert rows_of(student_report_refresh(spark, without_south, **places)) == [
        ("01", "s1", "unchanged", 6, 6, 1),
        ("01", "s2", "unchanged", 3, 3, 1),
        ("02", "s1", "removed", 1, None, 0),
    ]
    assert places["work"].read("student_report_changes").isEmpty()


def test_staff_refresh_upserts_changed_rows(spark, small):
    # In the last week, Lou taught a second lesson and Max a first; the other rows are unchanged.
    assert rows_of(staff_report_refresh(spark, small)) == [
        ("01", "t1", "unchanged", 9, 9, 1),
        ("01", "t2", "updated", 1, 2, 1),
        ("01", "u1", "unchanged", 5, 5, 1),
        ("02", "t1", "inserted", None, 1, 1),
    ]


def test_backfill_overwrites_only_requested_dates(spark, small, empty, tmp_path):
    days = [date(2016, 12, 31), date(2017, 12, 31)]
    folder = str(tmp_path)
    initial = rows_of(
        student_snapshots_backfill(spark, small, days=days, folder=folder)
    )
    rerun = rows_of(
        student_snapshots_backfill(spark, empty, days=days[:1], folder=folder)
    )
    assert rerun == [row for row in initial if row[0] == "2017-12-31"] != initial
    assert (
        rows_of(student_snapshots_backfill(spark, small, days=days[:1], folder=folder))
        == initial
    )


def test_export_partitions_by_branch_and_overwrites_on_rerun(
    spark, messy, small, tmp_path
):
    (tmp_path / "notes.txt").touch()
    student_timeline_export(spark, messy, folder=str(tmp_path))
    student_timeline_export(spark, small, folder=str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
    assert sorted(path.name for path in tmp_path.glob("*/branch=*")) == [
        "branch=01",
        "branch=02",
    ]
    (south_file,) = tmp_path.glob("student_timelines/branch=02/*.json")
    time = "2018-01-06 09:00"
    assert json.loads(south_file.read_text(encoding="utf-8")) == {
        "city_id": "02",
        "stu_id": "s1",
        "lessons": 1,
        "classes": [
            {"cla_id": "c1", "first_time": time, "last_time": time, "lessons": 1}
        ],
    }


def test_membership_upsert_handles_overlapping_and_late_batches(spark, messy, tmp_path):
    events = build_membership_events(Warehouse.from_folder(spark, messy))
    upsert_memberships(spark, [events.filter("status_time >= '2017'")], str(tmp_path))
    late_batches = [
        events.filter("status = 'refunded'"),
        events.filter("status_time < '2017-06'"),
    ]
    result = upsert_memberships(spark, late_batches, str(tmp_path))
    assert_equals_sql(result.toArrow(), load_query_sql("membership_status"), messy)


def test_cleaning_keeps_most_complete_row_and_produces_valid_source(
    spark, school, tmp_path
):
    accounts = [
        student("a", stu_real_name=None),
        student("a"),
        student("b", city_name="Nor"),
    ]
    orders = [
        order("a", "c", 2),
        order("a", "c", 2, city_name=None),
        order("b", "c", 1),
    ]
    source = school(*accounts, *orders, *course("c", 2), *course("c", 2))
    clean_sources(spark, source, target=Database.at(spark, tmp_path))
    columns = (
        "stu_id",
        "stu_name",
        "city_name",
        "stu_city_rank",
        "stu_curriculum_amounts",
    )
    assert rows_of(student_report(spark, tmp_path), *columns) == [
        ("a", "Ann", "North", 1, 2),
        ("b", "Ann", "North", 2, 1),
    ]


def test_cleaning_keeps_active_row_and_resolves_staff_id_collisions(
    spark, school, tmp_path
):
    accounts = [
        student("a", stu_real_name=None),
        student("a", is_del="1"),
        student("a", is_del=""),
    ]
    staff = [teacher("t1"), tutor("t1"), tutor("u")]
    source = school(*accounts, *staff, *course("c", 1, tutor_id="t1"))
    target = Database.at(spark, tmp_path)
    counts = clean_sources(spark, source, target=target)
    assert rows_of(counts.filter("flag_conflicts > 0")) == [(STUDENTS, 3, 1, 1)]
    assert rows_of(target.read(STUDENTS), "is_del") == [("0",)]
    assert rows_of(target.read(TUTORS), "tutor_id") == [("t1~tutor",), ("u",)]
    assert rows_of(target.read(CLASSES), "tea_id", "tutor_id") == [("t1", "t1~tutor")]


@pytest.mark.parametrize("warehouse", ["sample", "messy"])
def test_reports_on_cleaned_sources_have_unique_keys(
    request, spark, tmp_path, warehouse
):
    clean_sources(
        spark, request.getfixturevalue(warehouse), target=Database.at(spark, tmp_path)
    )
    for report in (STUDENT_REPORT, STAFF_REPORT):
        keys = rows_of(report.build(spark, tmp_path), *report.key)
        assert len(keys) == len(set(keys)) > 0


def test_erasure_completes_after_failure_and_is_idempotent(
    spark, school, tmp_path, monkeypatch
):
    accounts = [
        student("gone", is_del="1"),
        student("back", is_del="1"),
        student("back"),
    ]
    orders = [order("gone", "c", 1), order("gone", "c", 1), order("back", "c", 1)]
    related_rows = [
        contact("gone"),
        contact("gone", city_id="02"),
        refund("gone", "c", 1, 1),
    ]
    source = school(*accounts, *orders, *related_rows, teacher("t1"), *course("c", 1))
    db = Database.at(spark, tmp_path)
    copy_tables(Warehouse.from_folder(spark, source), ALL_SCHEMAS, db)

    def fail_on_enrolments(table, df, in_place):
        df = df.filter("raise_error('cut') IS NULL") if table == ENROLMENTS else df
        Database.overwrite(db, table, df, in_place=in_place)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="cut"):
        patch.setattr(db, "overwrite", fail_on_enrolments)
        erase_in_place(db)
    erase_in_place(db)
    assert [rows_of(db.read(table), "city_id", "stu_id") for table in TABLES] == [
        [("01", "back"), ("01", "back")],
        [("02", "gone")],
        [("01", None), ("01", None), ("01", "back")],
        [("01", None)],
    ]
    parquet_files = set(tmp_path.rglob("*.parquet"))
    rows = [row for path in parquet_files for row in pq.read_table(path).to_pylist()]
    assert ("01", "gone") not in {(row["city_id"], row.get("stu_id")) for row in rows}
    staff = STAFF_REPORT.build(spark, tmp_path).toArrow()
    assert_equals_sql(staff, load_query_sql("staff_report"), source)

    assert erase_in_place(db).filter("erased_rows > 0").isEmpty()
    assert set(tmp_path.rglob("*.parquet")) == parquet_files


def test_union_of_accepted_and_quarantined_orders_equals_input(
    spark, small, messy, places
):
    enrolment_quarantine(spark, small, target=places["target"])
    rejected_df = enrolment_quarantine(spark, messy, target=places["target"])
    combined_df = (
        places["target"].read(ACCEPTED_TABLE).union(rejected_df.drop("reason"))
    )
    assert rows_of(combined_df) == rows_of(
        Warehouse.from_folder(spark, messy)[ENROLMENTS]
    )
    assert rejected_df.select("reason").distinct().count() == 7
