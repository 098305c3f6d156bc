"""Post-publish spot checks that query the published table, as its consumers do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.jobs.publishing import (
    STUDENT_REPORT,
    Report,
    staff_report,
    student_report,
)
from rollbook.sources.warehouse import Source
from rollbook.storage.database import Database

# This character is common enough in given names for the default spot check to return a match.
SPOT_CHECK_FRAGMENT = "澜"
PREVIEW_ROWS = 100


def filter_by_name(report: Report, df: DataFrame, fragment: str) -> DataFrame:
    """Return report rows whose name contains ``fragment``; ``%`` and ``_`` are not wildcards."""
    return df.filter(col(report.name_column).contains(fragment))


def student_name_lookup(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    fragment: str = SPOT_CHECK_FRAGMENT,
    target: Database | None = None,
) -> DataFrame:
    """Publish the student report and find the students whose name contains ``fragment``."""
    published_df = student_report(spark, source, config, target=target)
    return filter_by_name(STUDENT_REPORT, published_df, fragment)


def student_report_preview(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    rows: int = PREVIEW_ROWS,
    target: Database | None = None,
) -> DataFrame:
    """Publish the student report and return up to ``rows`` arbitrary rows."""
    return student_report(spark, source, config, target=target).limit(rows)


def staff_report_preview(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    rows: int = PREVIEW_ROWS,
    target: Database | None = None,
) -> DataFrame:
    """Publish the staff report and deterministically return its first ``rows`` rows by id."""
    published_df = staff_report(spark, source, config, target=target)
    return published_df.orderBy(*published_df.columns).limit(rows)


def staff_report_size(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    target: Database | None = None,
) -> DataFrame:
    """Publish the staff report and count the published rows."""
    published_df = staff_report(spark, source, config, target=target)
    return published_df.agg(count("*").alias("published_rows"))
