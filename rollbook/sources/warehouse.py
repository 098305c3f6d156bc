"""A common interface for reading source tables from files or a catalog."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial
from os import PathLike, fspath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import format_temporal_column
from rollbook.session import run_concurrently
from rollbook.sources.schemas import ALL_SCHEMAS, NATIVE_TYPES, validate_schema
from rollbook.storage import files


class Warehouse:
    """Provides access to source tables by name, as in ``warehouse["dw_student"]``.

    Tables are opened lazily on first access, so only the tables a query reads need to exist.
    """

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = cache(open_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def open_all(self, tables: Iterable[str]) -> None:
        """Open ``tables`` eagerly and concurrently to fail fast on a missing or invalid table."""
        run_concurrently(
            self.spark, *(partial(self._open_table, table) for table in tables)
        )

    def has(self, table: str) -> bool:
        """Return whether an optional table exists."""
        try:
            self._open_table(table)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                return False
            raise
        return True

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str | PathLike,
        *,
        validate: bool = True,
        time_zone: str | None = None,
    ) -> Warehouse:
        """Read Parquet from ``<folder>/<table>.parquet``, falling back to ``<folder>/<table>``.

        Args:
            validate: Whether to validate schemas, at the cost of one small job per table. Without
                validation, a missing column is read as nulls.
            time_zone: The school's time zone, such as ``+08:00`` or ``Asia/Shanghai``. If set,
                native dates and timestamps are accepted and formatted as local-time strings.
        """

        def open_table(table: str) -> DataFrame:
            paths = (f"{fspath(folder)}/{table}.parquet", f"{fspath(folder)}/{table}")
            path = next((path for path in paths if files.exists(spark, path)), paths[0])
            if validate or time_zone:
                return _conform_to_schema(table, spark.read.parquet(path), time_zone)
            return spark.read.schema(ALL_SCHEMAS[table]).parquet(path)

        return cls(spark, open_table)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, *, time_zone: str | None = None
    ) -> Warehouse:
        """Read tables of any format registered in the catalog as ``<database>.<table>``.

        See :meth:`from_folder` for ``time_zone``.
        """
        return cls(
            spark,
            lambda name: _conform_to_schema(
                name, spark.table(f"{database}.{name}"), time_zone
            ),
        )

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Warehouse:
        """Return a new warehouse with ``tables`` overridden, e.g. by cleaned data or a stream."""
        overrides = {
            table: _conform_to_schema(table, df) for table, df in tables.items()
        }
        return Warehouse(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )


Source = str | PathLike | Warehouse


def open_warehouse(
    spark: SparkSession, source: Source, *, validate: bool = False
) -> Warehouse:
    """Resolve a query's ``source`` argument to a :class:`Warehouse`.

    Jobs that replace a table enable validation so that they fail on an invalid source.
    """
    if isinstance(source, Warehouse):
        return source
    return Warehouse.from_folder(spark, source, validate=validate)


def _conform_to_schema(
    table: str, df: DataFrame, time_zone: str | None = None
) -> DataFrame:
    if time_zone:
        temporal_cols = (
            (name, dtype)
            for name, dtype in df.dtypes
            if dtype in NATIVE_TYPES.get(name, ())
        )
        df = df.withColumns(
            {
                name: format_temporal_column(name, dtype, time_zone)
                for name, dtype in temporal_cols
            }
        )
    validate_schema(table, df.schema)
    return df.select(ALL_SCHEMAS[table].names)
