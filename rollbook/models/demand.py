"""Forecast classroom attendance one year ahead, for planning rooms, staff and handouts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    format_string,
    lit,
    month,
    posexplode,
    when,
)

from rollbook.config import CLASSROOM_MODES, DEFAULT_CONFIG, ReportConfig
from rollbook.plans.attendance import student_attendance
from rollbook.sources.warehouse import Source
from rollbook.storage.scratch import materialize

TREND_YEARS = 3
BACKTEST_YEARS = 3
DAMPING_GRID = [tenths / 10 for tenths in range(11)]

# Maps each year with lessons to its twelve monthly school-wide lesson counts.
History = Mapping[int, np.ndarray]


def forecast_growth(history: History, year: int, damping: float) -> float:
    """Forecast the year-over-year lesson growth factor for ``year`` using a damped linear trend.

    The trend looks back up to :data:`TREND_YEARS` for a baseline year with at least as many active
    months as the previous year. If there is none, the factor is 1.
    """
    last_year = history[year - 1]
    for lookback in range(TREND_YEARS, 0, -1):
        baseline = history.get(year - 1 - lookback)
        if baseline is not None and np.count_nonzero(baseline) >= np.count_nonzero(
            last_year
        ):
            return 1 + damping * (1 - baseline.sum() / last_year.sum()) / lookback
    return 1.0


def fit_damping(history: History, year: int) -> float:
    """Return the smallest damping that minimises backtest error in the years just before ``year``."""
    test_years = [
        y for y in range(year - BACKTEST_YEARS, year) if {y, y - 1} <= {*history}
    ]

    def backtest_error(damping: float) -> float:
        forecasts = (
            history[y - 1].sum() * forecast_growth(history, y, damping)
            for y in test_years
        )
        return sum(
            abs(forecast - history[y].sum())
            for y, forecast in zip(test_years, forecasts)
        )

    return min(DAMPING_GRID, key=backtest_error)


def forecast_monthly_factors(history: History, year: int) -> list[float]:
    """Forecast each month's lessons in ``year`` as a fraction of the previous year's total."""
    if year - 1 not in history:
        return [0.0] * 12
    month_totals = sum(history.values())
    return (
        forecast_growth(history, year, fit_damping(history, year))
        * month_totals
        / month_totals.sum()
    ).tolist()


def lesson_demand_forecast(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    year: int | None = None,
) -> DataFrame:
    """Return forecast and actual in-person and dual-teacher lessons per branch and month of ``year``.

    ``year`` defaults to the last complete year, and the forecast uses only earlier years. Each
    branch's level is its previous year's total. Trend and seasonality are estimated school-wide,
    because a single branch's monthly counts are too noisy to estimate either.
    """
    year = year or config.as_of.year - 1
    monthly_lessons = materialize(
        student_attendance(spark, source, config)
        .in_modes(*CLASSROOM_MODES)
        .of_lessons(F.year("lesson_day") <= year)
        .volume(
            "city_id",
            F.year("lesson_day").alias("year"),
            month("lesson_day").alias("month"),
        )
    )
    is_past = col("year") < year
    history = defaultdict(lambda: np.zeros(12))
    # Safe to collect: there is one row per year and month, regardless of data volume.
    for row in (
        monthly_lessons.filter(is_past)
        .groupBy("year", "month")
        .sum("lessons")
        .collect()
    ):
        history[row.year][row.month - 1] = row[-1]

    def sum_lessons_if(condition: Column) -> Column:
        return F.sum(when(condition, col("lessons")).otherwise(0))

    is_same_month = col("month") == col("place") + 1
    is_last_year = col("year") == year - 1
    factors = posexplode(lit(forecast_monthly_factors(dict(history), year))).alias(
        "place", "factor"
    )
    return (
        monthly_lessons.select("*", factors)
        .groupBy("city_id", "place", "factor")
        .agg(
            format_string(f"{year:04d}-%02d", col("place") + 1).alias("lesson_month"),
            sum_lessons_if(is_same_month & ~is_past).alias("actual_lessons"),
            sum_lessons_if(is_same_month & is_last_year).alias("last_year_lessons"),
            (sum_lessons_if(is_last_year) * col("factor")).alias("forecast_lessons"),
            bool_or(is_past).alias("has_history"),
        )
        .filter("has_history")
        .drop("place", "factor", "has_history")
    )
