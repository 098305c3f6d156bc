"""Tests for streaming tables with late data, restarts and mid-batch failures."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from rollbook import Warehouse
from rollbook.sources.schemas import ENROLMENTS, LESSONS, REFUNDS
from rollbook.storage.upserts import UpsertTable
from rollbook.streaming import figures, order_desk, sessions
from rollbook.streaming.live import STATE_SETTINGS, replay, with_streams
from tests.support import (
    class_row,
    course,
    lesson,
    order,
    refund,
    rows_of,
    settings,
    teacher,
    write_table,
)


@pytest.fixture
def feed(spark, school, tmp_path):
    """Set up a streaming job and return a function that ingests rows in a new run of it."""

    def set_up(job, tables, *static_rows):
        static = Warehouse.from_folder(spark, school(*static_rows))
        landing_dir = tmp_path / "landing"

        def ingest(*rows):
            for table in {table for table, _ in rows}:
                file_index = len(list(landing_dir.glob(f"{table}/*")))
                write_table(landing_dir / table / f"{file_index}.parquet", table, rows)
            live_table = job(
                with_streams(static, str(landing_dir), tables), str(tmp_path / "output")
            )
            live_table.catch_up()
            return live_table.read()

        return ingest

    return set_up


@pytest.fixture
def crash(monkeypatch):
    """Ingest rows in a run that fails after the upsert but before the checkpoint commit."""
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, df, batch_id):
        original_upsert(table, df, batch_id)
        raise RuntimeError("power cut")

    def ingest_with_failure(ingest, *rows):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(UpsertTable, "upsert", upsert_then_fail)
            ingest(*rows)

    return ingest_with_failure


def test_student_scope_is_deduplicated_across_restarts(feed):
    ingest = feed(figures.live_student_scope, [ENROLMENTS, REFUNDS])
    ingest(order("s", "c", 1), order(None, "c", 1))
    scope_df = ingest(
        refund("s", "c", 1, 1), order(None, "c", 1), order("new", "c", 1, None)
    )
    assert rows_of(scope_df, "stu_id") == [(None,), ("new",), ("s",)]


def test_stream_preserves_partition_count_and_stores_state_on_disk(
    spark, small, tmp_path
):
    def job(warehouse, _):
        return figures.live_student_scope(warehouse, str(tmp_path))

    for config_key in STATE_SETTINGS:
        spark.conf.unset(config_key)
    num_partitions = spark.sparkContext.defaultParallelism + 1
    with settings(spark, {"shuffle.partitions": num_partitions}):
        replay(
            Warehouse.from_folder(spark, small),
            [ENROLMENTS, REFUNDS],
            job,
            deliveries=1,
        )
    changelogs = tmp_path.glob("checkpoint/state/0/*/*.changelog")
    assert len({changelog.parent for changelog in changelogs}) == num_partitions


def test_running_stream_reads_new_files_in_size_limited_batches(spark, empty, tmp_path):
    static = Warehouse.from_folder(spark, empty)
    landing_dir = tmp_path / "landing"
    warehouse = with_streams(
        static, str(landing_dir), [ENROLMENTS], max_bytes_per_batch=1
    )
    live_table = order_desk.live_daily_enrolments(warehouse, str(tmp_path / "output"))
    for name in ("a", "b"):
        write_table(
            tmp_path / "day" / f"{name}.parquet", ENROLMENTS, [order(name, "c", 1)]
        )
    query = live_table.start("100 milliseconds")
    try:
        (tmp_path / "day").rename(landing_dir / ENROLMENTS / "day")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(live_table.read(), "order_rows") == [(2,)]
    assert max(progress.numInputRows for progress in query.recentProgress) == 1


def test_daily_counts_include_late_rows_and_recover_from_failure(feed, crash):
    ingest = feed(order_desk.live_daily_enrolments, [ENROLMENTS])
    ingest(
        order("s", "c", 5, "2011-01-01"), order("s", "c", 1, "2018-03-01", pay_flag="0")
    )
    crash(ingest, order("s", "c", 2, "2011-01-01 10:00:00"))
    assert rows_of(ingest(), "order_rows", "paid_rows", "paid_lessons") == [
        (1, 0, 0),
        (2, 2, 7),
    ]


def test_student_totals_count_retried_batch_exactly_once(feed, crash):
    ingest = feed(figures.live_student_totals, [ENROLMENTS, REFUNDS], *course("c", 4))
    ingest(order("s", "c", 1))
    crash(ingest, refund("s", "c", 4, 3))
    assert rows_of(ingest()) == [("01", "s", 3, 33, 7.8, "2016-09-03 09:00")]


def test_leaderboard_drops_displaced_teachers_and_allows_reentry(feed, crash):
    teacher_ids = "abcdefghijk"
    staff_rows = [
        row
        for id_ in teacher_ids
        for row in (teacher(id_), class_row(id_, 9, tea_id=id_))
    ]
    ingest = feed(figures.live_staff_leaderboard, [LESSONS], *staff_rows)

    def get_ranked_ids(df):
        return "".join(tea_id for _, tea_id in rows_of(df, "place", "tea_id"))

    assert (
        get_ranked_ids(ingest(*(lesson(id_, 1, "2017-01-01") for id_ in teacher_ids)))
        == "abcdefghij"
    )
    crash(ingest, lesson("k", 2, "2017-01-08"))
    leaderboard_df = ingest()
    assert get_ranked_ids(leaderboard_df) == "kabcdefghi"
    assert rows_of(leaderboard_df)[0] == ("01", 1, "k", 2)


def test_refund_may_arrive_long_before_its_order(feed):
    ingest = feed(order_desk.live_refund_matching, [ENROLMENTS, REFUNDS])
    refund_times = ["2016-01-01 11:59:59", "2016-01-01 12:00:00"]
    refund_times += ["2016-06-29 12:00:00", "2016-06-29 12:00:01"]
    later_order = order("other", "c", 1, "2018-03-01 00:00:00")
    ingest(*(refund("s", "c", 1, 1, time) for time in refund_times), later_order)
    matched_df = ingest(order("s", "c", 1, "2016-01-01 12:00:00"))
    assert rows_of(matched_df, "seconds_between") == [(0,), (180 * 24 * 3600,)]


def test_max_lateness_limits_order_retention(feed):
    job = partial(order_desk.live_refund_matching, max_lateness=timedelta(days=30))
    ingest = feed(job, [ENROLMENTS, REFUNDS])
    now = "2017-12-01 00:00:00"
    ingest(
        order("old", "c", 1, "2016-01-01 00:00:00"),
        order("s", "c", 1, "2017-06-01 00:00:00"),
    )
    ingest(order("now", "c", 1, now), refund("now", "c", 1, 1, now))
    late_refund = refund("s", "c", 1, 1, "2017-11-10 00:00:00")
    too_late_refund = refund("old", "c", 1, 1, "2016-02-01 00:00:00")
    assert rows_of(ingest(late_refund, too_late_refund), "stu_id") == [("now",), ("s",)]


def test_late_order_merges_two_sessions(feed, crash):
    ingest = feed(sessions.live_enrolment_sessions, [ENROLMENTS])
    start_time = "2017-05-01 10:00:00"
    end_time = "2017-05-01 11:00:00"
    assert (
        ingest(order("s", "a", 1, start_time), order("s", "b", 1, end_time)).count()
        == 2
    )
    crash(ingest, order("s", "a", 1, "2017-05-01 10:30:00", pay_flag="0"))
    assert rows_of(ingest()) == [("01", "s", start_time, end_time, 3, 2, 2)]
    earlier_time = "2017-05-01 09:30:00"
    assert rows_of(ingest(order("s", None, 1, earlier_time))) == [
        ("01", "s", earlier_time, end_time, 4, 3, 2)
    ]
