"""Student and staff retrospective reports for a multi-branch school, built on PySpark.

Every query is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is a directory
of Parquet tables or a :class:`Warehouse`; queries that depend on the report date or on the
school's business rules also take a :class:`ReportConfig`.
"""

from rollbook.config import RefundBounds, ReportConfig
from rollbook.session import build_session
from rollbook.sources.warehouse import Warehouse
from rollbook.storage.database import Database

__all__ = ["Database", "RefundBounds", "ReportConfig", "Warehouse", "build_session"]
