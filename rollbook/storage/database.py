"""Manage work tables and published tables in the Spark catalog."""

from __future__ import annotations

import atexit
import json
import re
from hashlib import sha256
from os import PathLike, fspath
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from rollbook.operators.sieves import filter_by_keys
from rollbook.storage import files
from rollbook.storage.scratch import materialize, materialized, new_scratch_path


class TargetMismatchError(ValueError):
    """Raised when the data to publish is incompatible with the target table."""


class InputOverwriteError(ValueError):
    """Raised when a write would overwrite its own input files."""


def _normalise_path(path: str) -> str:
    return re.sub(":/+", ":/", path, count=1)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


class Database:
    """A catalog database, created at ``location`` if it does not exist.

    New tables are Parquet folders under the database location. Without a persistent metastore,
    their catalog entries are lost when the session ends; reopening the location recovers them.
    Tables are compressed with Zstandard unless the session configures a codec.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str | PathLike | None = None
    ):
        self.spark = spark
        self.name = name
        requested_location = (
            None if location is None else files.qualify_path(spark, fspath(location))
        )
        create_sql = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}"
        if requested_location is None:
            spark.sql(create_sql)
        else:
            spark.sql(
                f"{create_sql} LOCATION :location",
                args={"location": requested_location},
            )
        self.location = unquote(
            spark.catalog.getDatabase(_quote_identifier(name)).locationUri
        )
        if requested_location not in (None, self.location):
            raise ValueError(
                f"database {name} is at {self.location}, not at {requested_location}"
            )

    @classmethod
    def at(cls, spark: SparkSession, folder: str | PathLike) -> Self:
        """Open or create the database at ``folder``, deriving its name from the path."""
        location = files.qualify_path(spark, fspath(folder))
        return cls(
            spark, f"rollbook_{sha256(location.encode()).hexdigest()[:24]}", location
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary database that is dropped when the application exits."""
        database = cls.at(spark, new_scratch_path(spark, "database"))

        @atexit.register
        def drop_database_from_metastore() -> None:
            if spark.sparkContext._jsc is not None:
                spark.sql(
                    f"DROP DATABASE IF EXISTS {_quote_identifier(database.name)} CASCADE"
                )

        return database

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def exists(self, table: str) -> bool:
        """Return whether the table exists, registering its data folder in the catalog if needed."""
        self._finish_swap(table)
        if self.spark.catalog.tableExists(self.full_name(table)):
            return True
        names = files.children(self.spark, self._folder(table))
        if all(name.startswith(("_", ".")) for name in names):
            return False
        self.spark.catalog.createTable(
            self.full_name(table), self._folder(table), "parquet"
        )
        return True

    def read(self, table: str) -> DataFrame:
        """Return the table's current contents."""
        if not self.exists(table):
            raise LookupError(
                f"there is no table {table} in the database at {self.location}"
            )
        return self.spark.table(self.full_name(table))

    def replace(self, table: str, df: DataFrame, stamp: str | None = None) -> DataFrame:
        """Create or replace a table with the data and schema of ``df``, and read it back.

        ``stamp`` identifies what the data was built for. It is recorded as a marker file after
        the write completes and is removed by the next replacement.

        Raises:
            InputOverwriteError: ``df`` reads from the table's folder. The table is left unchanged.
        """
        self.refuse_own_input(table, df)
        df.write.option("compression", self._codec()).saveAsTable(
            self.full_name(table),
            format="parquet",
            mode="overwrite",
            path=self._folder(table),
        )
        if stamp is not None:
            files.touch(self.spark, self._stamp_file(table, stamp))
        return self.read(table)

    def has_stamp(self, table: str, stamp: str) -> bool:
        """Return whether the table was fully written by :meth:`replace` with this ``stamp``."""
        return files.exists(self.spark, self._stamp_file(table, stamp)) and self.exists(
            table
        )

    def restamp(self, table: str, stamp: str, new_stamp: str) -> None:
        """Change the table's marker file from ``stamp`` to ``new_stamp`` with a single rename."""
        files.move(
            self.spark,
            self._stamp_file(table, stamp),
            self._stamp_file(table, new_stamp),
        )

    def refuse_own_input(self, table: str, df: DataFrame) -> None:
        """Raise :class:`InputOverwriteError` if ``df`` reads any file in the table's folder."""
        folder = _normalise_path(f"{self._folder(table)}/")
        if any(
            _normalise_path(unquote(path)).startswith(folder)
            for path in df.inputFiles()
        ):
            raise InputOverwriteError(
                f"{self._folder(table)} is also the source; choose another target"
            )

    def overwrite(
        self, table: str, df: DataFrame, *, in_place: bool = False
    ) -> DataFrame:
        """Overwrite all rows of a table, matching columns by position, and read it back.

        An existing table keeps its column names, format and location; a missing one is created.
        Plain Parquet tables are written to a staging folder and swapped in, so a failure leaves
        the old data readable. It is kept in ``_<table>.previous`` until the next overwrite. For
        other tables, or if ``in_place`` is set, the format's own ``INSERT OVERWRITE`` is used.

        Raises:
            TargetMismatchError: The column counts differ. The table is left unchanged.
        """
        if not self.exists(table):
            return self.replace(table, df)
        schema = self.read(table).schema
        if len(schema) != len(df.columns):
            raise TargetMismatchError(
                f"{self.name}.{table} has {len(schema)} columns, "
                f"but the rows to publish have {len(df.columns)}"
            )
        if not in_place and self._is_plain_folder(table):
            self._swap_in(table, df.toDF(*schema.names).to(schema))
        else:
            self.refuse_own_input(table, df)
            df.write.insertInto(self.full_name(table), overwrite=True)
        return self.read(table)

    def upsert(
        self, table: str, keys_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        """Replace the rows matching ``keys_df`` with ``updates_df`` and read the table back.

        Keys in ``keys_df`` with no new rows are deleted. Columns are matched by position. The
        merged result is written once, unless the table does not support a folder swap and it must
        be staged first. Only the key columns are used to determine which existing rows to keep.
        """
        if keys_df.isEmpty():
            return self.read(table)
        existing_df = self.read(table).toDF(*updates_df.columns)
        key_cols = keys_df.columns
        replaced_keys = keys_df.distinct().withColumn("_swapped", lit(True))
        with materialized(
            existing_df.select(*key_cols).join(replaced_keys, key_cols, "left"), "zstd"
        ) as flagged_keys:
            merged_df = updates_df.unionByName(
                filter_by_keys(existing_df, flagged_keys, key_cols, isnull("_swapped"))
            )
            if not self._is_plain_folder(table):
                merged_df = materialize(merged_df)
            return self.overwrite(table, merged_df)

    def _codec(self) -> str:
        return self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")

    def _is_plain_folder(self, table: str) -> bool:
        ((metadata_json,),) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.full_name(table)} AS JSON"
        ).collect()
        metadata = json.loads(metadata_json)
        location = metadata.get("location", "")
        return (
            metadata.get("provider", "").lower() == "parquet"
            and not metadata.keys() & {"partition_columns", "num_buckets"}
            and self._folder(table) in (location, unquote(location))
        )

    def _swap_in(self, table: str, df: DataFrame) -> None:
        backup_path = self._beside(table, "previous")
        staging_path = self._beside(table, "incoming")
        write_path = (
            staging_path if files.exists(self.spark, staging_path) else backup_path
        )
        df.write.parquet(write_path, mode="overwrite", compression=self._codec())
        if write_path == backup_path:
            files.move(self.spark, backup_path, staging_path)
        files.move(self.spark, self._folder(table), backup_path)
        self._finish_swap(table)

    def _finish_swap(self, table: str) -> None:
        """Complete a pending swap by moving the staging folder into place.

        The table's folder is missing only between the last two renames of a swap.
        """
        folder = self._folder(table)
        staging_path = self._beside(table, "incoming")
        if files.exists(self.spark, staging_path) and not files.exists(
            self.spark, folder
        ):
            files.move(self.spark, staging_path, folder)
            if self.spark.catalog.tableExists(self.full_name(table)):
                self.spark.catalog.refreshTable(self.full_name(table))

    def _folder(self, table: str) -> str:
        return f"{self.location}/{table}"

    def _beside(self, table: str, suffix: str) -> str:
        return f"{self.location}/_{table}.{suffix}"

    def _stamp_file(self, table: str, stamp: str) -> str:
        return f"{self._folder(table)}/_BUILT_FOR_{stamp}"
