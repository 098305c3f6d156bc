"""Test column expressions on edge cases. The malformed strings are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from rollbook.functions import dates, measures, text


@pytest.fixture
def check(spark):
    def assert_evaluates_to(expression, expected, data_type="string"):
        df = spark.createDataFrame([(value,) for value in expected], f"x {data_type}")
        assert dict(df.select("x", expression).collect()) == expected

    return assert_evaluates_to


@pytest.mark.parametrize("day", ["2018-01-08", "2018-01-09", "2017-12-31"])
def test_on_or_before_matches_date_prefix_comparison(check, day):
    timestamps = [day[:9], day, f"{day} 23:59:59", f"{day}𠀀"]
    timestamps += ["", "2018/01/01", "2017-12-32", "2018-01-10"]
    expected = {ts: ts[:10] <= day for ts in timestamps} | {None: None}
    check(dates.on_or_before("x", date.fromisoformat(day)), expected)


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid = [
        None,
        "",
        "2017-02-29",
        "0000-01-01",
        "2017-2-3",
        "2017-02-03\n",
        "２０１７-02-03",
    ]
    check(
        dates.parse_date(col("x")),
        dict.fromkeys(invalid) | {"2016-02-29": date(2016, 2, 29)},
    )


def test_timestamps_round_trip_across_dst_transitions(check):
    valid = ["2017-03-12 02:30:00", "2017-11-05 01:30:00"]
    valid += ["1969-12-31 23:59:59", "0001-01-01 00:00:00"]
    invalid = [
        "2017-03-12",
        "2017-03-12 24:00:00",
        "2017-03-12 23:59:60",
        "2017-03-12T02:30:00",
    ]
    expected = {f"{ts}.0": ts for ts in valid} | dict.fromkeys(invalid)
    check(dates.format_epoch_seconds(dates.parse_epoch_seconds("x")), expected)


def test_weeks_start_on_monday_across_year_boundary(check):
    expected = {
        date(2017, 1, 1): date(2016, 12, 26),
        date(2017, 1, 2): date(2017, 1, 2),
    }
    check(dates.week_start(dates.week_number("x")), expected, "date")


def test_years_since_returns_calendar_year_difference(check):
    expected = {
        "2017-12-31": 1,
        "0000-00-00": 2018,
        "": None,
        "201": None,
        " 201": None,
    }
    check(dates.years_since("x", 2018), expected)


def test_clean_name_keeps_bracketed_text_and_full_width_digits(check):
    check(text.clean_name("x"), {"A1（b）,(c) 2，３": "Abc ，３", "12": "", None: None})


def test_name_key_lowercases_only_ascii(check):
    check(text.name_key("x"), {"Ann\tLEE　(2)\r\n": "annlee", "Éva": "Éva"})


def test_percent_labels(check):
    expected = {(1, 3): "66.67%", (7, 8): "12.5%", (31, 32): "3.13%"}
    expected |= {(3, 2): "-50.0%", (1, 1): "0.0%"}
    expected |= {
        (30_001, 30_000): "0.0%",
        (200_001, 1): "-20000000.0%",
        (1, 10**6): "100.0%",
    }
    label = text.percent_label(col("x.rank"), col("x.size"))
    check(label, expected, "struct<rank: int, size: bigint>")


def test_mode_segment_is_null_for_unknown_bitmasks(check):
    check(
        measures.mode_segment(col("x")),
        {4: "1", 3: "6", 0: None, 8: None, None: None},
        "long",
    )
