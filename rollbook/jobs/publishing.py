"""Build the retrospective reports, overwrite their published tables and reconcile row counts.

Each report is first written to a staging table in the work database. The published table is
overwritten with a plain copy only after staging succeeds, so a failed build leaves the previous
version intact. An interrupted run can simply be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.plans import staff, students
from rollbook.session import run_concurrently
from rollbook.sources.schemas import (
    CLASSES,
    ENROLMENTS,
    LESSONS,
    REFUNDS,
    STUDENTS,
    TEACHERS,
    TUTORS,
)
from rollbook.sources.warehouse import Source, open_warehouse
from rollbook.storage.database import Database

logger = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when the published and staged row counts differ."""


@dataclass(frozen=True)
class Report:
    """Definition of a retrospective report and its staging and published tables.

    Attributes:
        sources: The source tables that ``build`` reads.
        columns: The published columns in order, with their types.
        key: The columns that identify a person. A person may have several rows.
    """

    name: str
    build: Callable[[SparkSession, Source, ReportConfig], DataFrame]
    sources: tuple[str, ...]
    columns: Mapping[str, str]
    key: tuple[str, ...]
    name_column: str
    lessons_column: str

    @property
    def staged_table(self) -> str:
        return f"{self.name}_report_staged"

    @property
    def published_table(self) -> str:
        return f"{self.name}_report"

    def read(self, target: Database) -> DataFrame:
        """Read the published table, applying the report's column names by position."""
        return target.read(self.published_table).toDF(*self.columns)

    def figures(self, target: Database) -> tuple[int, int]:
        """Return the published table's row count and total lessons."""
        total_lessons = zeroifnull(F.sum(col(self.lessons_column).cast("long")))
        return tuple(self.read(target).agg(count("*"), total_lessons).first())


STUDENT_REPORT = Report(
    name="student",
    build=students.build_student_report,
    sources=(STUDENTS, ENROLMENTS, REFUNDS, CLASSES, LESSONS, TEACHERS),
    columns=students.REPORT_COLUMNS,
    key=("city_id", "stu_id"),
    name_column="stu_name",
    lessons_column="stu_curriculum_amounts",
)
STAFF_REPORT = Report(
    name="staff",
    build=staff.build_staff_report,
    sources=(TEACHERS, TUTORS, CLASSES, LESSONS, ENROLMENTS, REFUNDS),
    columns=staff.REPORT_COLUMNS,
    key=("tea_city_id", "tea_id"),
    name_column="tea_name",
    lessons_column="tea_cuc_amounts",
)
REPORTS = (STUDENT_REPORT, STAFF_REPORT)


@dataclass(frozen=True)
class PublishResult:
    """Reconciliation metrics for a report's staging and published tables after publishing."""

    report: str
    staged_rows: int
    published_rows: int
    published_lessons: int


def stage_report(
    report: Report,
    source: Source,
    config: ReportConfig,
    work: Database,
    *,
    resume: bool = False,
) -> DataFrame:
    """Rebuild the report's staging table and read it back.

    With ``resume``, reuse a complete staging table built for the same report date and config.
    """
    fingerprint = f"{config.as_of}_{sha256(repr(config).encode()).hexdigest()[:12]}"
    if resume and work.has_stamp(report.staged_table, fingerprint):
        logger.info("Keeping the staged %s report as of %s", report.name, config.as_of)
        return work.read(report.staged_table)
    warehouse = open_warehouse(work.spark, source, validate=True)
    warehouse.open_all(report.sources)
    return work.replace(
        report.staged_table, report.build(work.spark, warehouse, config), fingerprint
    )


def publish(
    report: Report,
    source: Source,
    config: ReportConfig,
    work: Database,
    target: Database,
    *,
    resume: bool = False,
) -> PublishResult:
    """Stage a report, overwrite its published table by column position and reconcile row counts."""
    staged_df = stage_report(report, source, config, work, resume=resume)
    staged_count, _ = run_concurrently(
        work.spark,
        staged_df.count,
        lambda: target.overwrite(report.published_table, staged_df),
    )
    result = PublishResult(report.name, staged_count, *report.figures(target))
    if result.published_rows != result.staged_rows:
        raise ReconciliationError(
            f"the published table differs from the staged one: {result}"
        )
    logger.info("Published as of %s: %s", config.as_of, result)
    return result


def publish_reports(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    work: Database | None = None,
    target: Database | None = None,
    reports: Sequence[Report] = REPORTS,
    resume: bool = False,
) -> DataFrame:
    """Publish the reports and return one :class:`PublishResult` row for each.

    The jobs run concurrently and independently: if one fails, the other still finishes. ``resume``
    continues an interrupted run without rebuilding its staged reports, and assumes the sources
    have not changed.
    """
    warehouse = open_warehouse(spark, source, validate=True)
    work, target = work or Database.scratch(spark), target or Database.scratch(spark)
    jobs = (
        partial(publish, report, warehouse, config, work, target, resume=resume)
        for report in reports
    )
    results = [asdict(result) for result in run_concurrently(spark, *jobs)]
    return spark.createDataFrame(pa.Table.from_pylist(results))


def student_report(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    work: Database | None = None,
    target: Database | None = None,
) -> DataFrame:
    """Publish the student retrospective and return the published rows.

    For each active student who attended a lesson, the report lists their seniority in the branch,
    first lesson, first online lesson, totals, delivery mode mix and effort.
    """
    target = target or Database.scratch(spark)
    publish(STUDENT_REPORT, source, config, work or Database.scratch(spark), target)
    return STUDENT_REPORT.read(target)


def staff_report(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    work: Database | None = None,
    target: Database | None = None,
) -> DataFrame:
    """Publish the staff retrospective and return the published rows.

    For each active teacher or tutor who taught a lesson, the report lists their seniority in the
    branch, first lesson, students taught, totals and effort.
    """
    target = target or Database.scratch(spark)
    publish(STAFF_REPORT, source, config, work or Database.scratch(spark), target)
    return STAFF_REPORT.read(target)
