"""Helpers for reading a corpus and filtering it by an operator's results."""

from __future__ import annotations

from os import PathLike, fspath
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    struct,
    translate,
    when,
)

Folder = str | PathLike


def read_table(spark: SparkSession, source: Folder, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the ``source`` directory."""
    return spark.read.parquet(f"{fspath(source)}/{name}.parquet")


def identified(
    df: DataFrame, id_col: str, text_col: str, *extra_cols: Column | str
) -> DataFrame:
    """Select the id, text and extra columns, dropping null ids and treating null text as empty."""
    return df.filter(isnotnull(id_col)).select(
        col(id_col).cast("long").alias(id_col),
        text_or_empty(text_col).alias(text_col),
        *extra_cols,
    )


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Apply :func:`identified` to a DataFrame with ``doc_id`` and ``text`` columns."""
    return identified(documents, "doc_id", "text", *extra_cols)


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    # For ASCII-only text, ``lower`` is equivalent to ``translate`` and many times faster.
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with temporary columns."""
    return struct(df["*"]).alias("row")


def filter_documents_by_id(documents: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Return one row of ``documents`` per ``doc_id`` in ``ids_to_keep``, preserving all columns.

    Duplicate ids are resolved by keeping the row whose text sorts first.
    """
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    return (
        documents.select(col("doc_id").cast("long"), row_as_struct(documents))
        .join(ids_to_keep.select("doc_id"), "doc_id", "left_semi")
        .withColumn("place", rank)
        .filter(col("place") == 1)
        .select("row.*")
    )
