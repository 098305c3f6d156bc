"""Incrementally refresh a published report by applying a change set.

The change set is stored as a separate table, so downstream caches and mailings can consume the
changes instead of doing a full reload.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.jobs.publishing import STAFF_REPORT, STUDENT_REPORT, Report, stage_report
from rollbook.operators.partitions import spread
from rollbook.operators.sieves import filter_by_keys
from rollbook.session import run_concurrently
from rollbook.sources.warehouse import Source, open_warehouse
from rollbook.storage.database import Database

REFRESH_INTERVAL = timedelta(weeks=1)


def compare_reports(report: Report, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two versions of a report and return each person's ``outcome`` and lesson counts.

    A person is ``unchanged`` if their rows match in both versions, including duplicate counts.
    Otherwise they are ``inserted``, ``updated`` or ``removed`` (e.g. after account deletion).
    Rows are compared by a 128-bit hash, so keys and hashes are shuffled once in place of full rows.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        value for name in report.columns for value in (isnull(name), col(name))
    ]
    row_hashes = [
        xxhash64(lit(salt), *hash_inputs).alias(f"digest{salt}") for salt in range(2)
    ]
    lessons = col(report.lessons_column)
    is_new = col("is_new")
    outcome = (
        when(isnull("old_lessons"), "inserted")
        .when(isnull("new_lessons"), "removed")
        .when(col("differs"), "updated")
        .otherwise("unchanged")
    )
    combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    return (
        spread(
            combined_df.select(is_new, *report.key, lessons, *row_hashes), *report.key
        )
        .groupBy(*report.key, lessons, "digest0", "digest1")
        .agg(count_if(~is_new).alias("old_rows"), count_if(is_new).alias("new_rows"))
        .groupBy(*report.key)
        .agg(
            bool_or(col("old_rows") != col("new_rows")).alias("differs"),
            F.max(when(col("old_rows") > 0, lessons)).alias("old_lessons"),
            F.max(when(col("new_rows") > 0, lessons)).alias("new_lessons"),
        )
        .select(*report.key, outcome.alias("outcome"), "old_lessons", "new_lessons")
    )


@dataclass(frozen=True)
class ChangeSet:
    """The changes to apply to a report's published table.

    Attributes:
        outcomes: The output of :func:`compare_reports`, one row per person.
        rows: All new report rows for inserted or updated keys.
    """

    report: Report
    outcomes: DataFrame
    rows: DataFrame

    @classmethod
    def write(
        cls, report: Report, old_df: DataFrame, new_df: DataFrame, work: Database
    ) -> ChangeSet:
        """Write the changes to the work tables ``<report>_outcomes`` and ``<report>_changes``."""
        table = report.published_table
        outcomes = work.replace(
            f"{table}_outcomes", compare_reports(report, old_df, new_df)
        )
        changed_df = filter_by_keys(
            new_df.dropna(subset=report.key), outcomes, report.key, _has_changed()
        )
        return cls(
            report,
            outcomes,
            work.replace(f"{table}_changes", changed_df.select(*report.columns)),
        )

    def apply(self, target: Database) -> DataFrame:
        """Replace all published rows for each changed key. This operation is idempotent."""
        changed_keys = self.outcomes.filter(_has_changed()).select(*self.report.key)
        target.upsert(self.report.published_table, changed_keys, self.rows)
        return self.report.read(target)


def _has_changed() -> Column:
    return col("outcome") != "unchanged"


def refresh(
    report: Report,
    source: Source,
    config: ReportConfig,
    work: Database,
    target: Database,
) -> DataFrame:
    """Upsert changed rows and return each person's outcome and current ``report_rows`` count.

    If the published table does not exist, the report as of a week earlier is published first as a
    baseline, so the initial change set also covers one week.
    """
    spark = work.spark
    warehouse = open_warehouse(spark, source, validate=True)

    def publish_baseline() -> None:
        if not target.exists(report.published_table):
            baseline_config = config.on(config.as_of - REFRESH_INTERVAL)
            target.replace(
                report.published_table, report.build(spark, warehouse, baseline_config)
            )

    staged_df, _ = run_concurrently(
        spark, lambda: stage_report(report, warehouse, config, work), publish_baseline
    )
    changes = ChangeSet.write(report, report.read(target), staged_df, work)
    row_counts = changes.apply(target).groupBy(*report.key).count()
    return changes.outcomes.join(row_counts, list(report.key), "left").select(
        *changes.outcomes.columns, zeroifnull("count").alias("report_rows")
    )


def student_report_refresh(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    work: Database | None = None,
    target: Database | None = None,
) -> DataFrame:
    """Upsert changed student report rows and return the outcome for each student."""
    work = work or Database.scratch(spark)
    target = target or Database.scratch(spark)
    return refresh(STUDENT_REPORT, source, config, work, target)


def staff_report_refresh(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    work: Database | None = None,
    target: Database | None = None,
) -> DataFrame:
    """Upsert changed staff report rows and return the outcome for each teacher and tutor."""
    work = work or Database.scratch(spark)
    target = target or Database.scratch(spark)
    return refresh(STAFF_REPORT, source, config, work, target)
