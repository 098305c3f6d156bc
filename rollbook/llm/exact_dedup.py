"""Sort-based exact deduplication. Full texts are compared, so hash collisions are harmless."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    equal_null,
    greatest,
    isnotnull,
    lag,
    last,
    left,
    length,
    lit,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from rollbook.llm.corpus import (
    Folder,
    ascii_lower,
    filter_documents_by_id,
    read_table,
    select_texts,
)
from rollbook.operators.joins import skew_join
from rollbook.session import shuffle_partitions
from rollbook.storage.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]

SPLITTER_CHARACTERS = 48
ROWS_PER_SALT = 256
SALTS_PER_PARTITION = 4

_ID_ORDERS = {"smallest": asc, "largest": desc}


def find_exact_duplicates(
    documents: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Group documents with identical normalised text and select one to keep per group.

    Normalised texts are range-partitioned using sampled boundaries. The partition key needs only
    the text's prefix and length, which keeps the sample small. Each partition is sorted by full
    text, spilling as needed, and adjacent texts are compared in full.

    Skewed (prefix, length) keys are salted across several partitions. The leader (first row) of
    each partial group then goes through a second sort, which merges the partial groups.

    Null and empty texts form one group. Duplicate rows are each counted and returned. Rows with a
    null id are dropped, extra columns are ignored and empty input returns no rows.

    Args:
        keep: Whether to keep the smallest or largest id in each group.
        normalise: Normalises a text character by character.
        rows_per_salt: Target number of rows per salt bucket for large groups. Does not affect
            the result.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (hash of the
        normalised text) for each row.
    """
    id_order = _ID_ORDERS[keep]("doc_id")
    texts = select_texts(documents).withColumns(
        {
            "opening": normalise(left("text", lit(SPLITTER_CHARACTERS))),
            "length": length("text"),
        }
    )
    partition_key = ["opening", "length", "salt"]
    partitioned = (
        _with_salt(texts, rows_per_salt)
        .repartitionByRange(*partition_key)
        .withColumns({"text": normalise(col("text")), "copies": lit(1)})
    )
    salted_leader_text = when(col("leads") & isnotnull("salt"), col("text"))
    partial_groups = materialize(
        _mark_group_leaders(partitioned, partition_key, id_order)
        .withColumns({"text_sha256": sha2("text", 256), "text": salted_leader_text})
        .transform(_with_group_size, partition_key)
    )

    leaders = partial_groups.filter(isnotnull("text")).select(
        "doc_id", "text", "text_sha256", col("group_size").alias("copies")
    )
    merged_groups = (
        _mark_group_leaders(leaders, ["text_sha256"], id_order)
        .transform(_with_group_size, ["text_sha256"])
        .select(
            col("doc_id").alias("keep_id"),
            "text_sha256",
            struct("keep_id", "group_size").alias("whole"),
        )
    )
    group = coalesce("whole", struct("keep_id", "group_size"))
    return skew_join(
        partial_groups, merged_groups, ["keep_id", "text_sha256"], "left"
    ).select(
        "doc_id",
        group["keep_id"].alias("keep_id"),
        group["group_size"].alias("group_size"),
        (col("doc_id") == group["keep_id"]).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return one row per document kept by :func:`find_exact_duplicates`, preserving all columns."""
    return filter_documents_by_id(
        documents, find_exact_duplicates(documents, keep).filter("kept")
    )


def exact_copies(spark: SparkSession, source: Folder) -> DataFrame:
    """Return each document's duplicate group, ignoring ASCII case and keeping the largest id."""
    return find_exact_duplicates(read_table(spark, source, "documents"), keep="largest")


def _with_salt(texts: DataFrame, rows_per_salt: int) -> DataFrame:
    """Add a ``salt`` column to spread hot partition keys; it is null for all other keys.

    The broadcast is capped at a few hot keys per shuffle partition, so any key beyond the cap
    accounts for only a fraction of an average partition's rows.
    """
    max_salts = SALTS_PER_PARTITION * shuffle_partitions(texts.sparkSession)
    key_hash = xxhash64("opening", "length").alias("route")
    hot_keys = (
        texts.groupBy(key_hash)
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), "route")
        .limit(max_salts)
    )
    n_salts = ceil(
        col("count") / greatest(lit(rows_per_salt), col("count") / max_salts)
    )
    return (
        texts.select("*", key_hash)
        .join(broadcast(hot_keys), "route", "left")
        .select(*texts.columns, pmod(xxhash64("doc_id"), n_salts).alias("salt"))
    )


def _mark_group_leaders(
    rows: DataFrame, key: Sequence[str], id_order: Column
) -> DataFrame:
    """Flag each duplicate group's first row as ``leads`` and forward-fill its id as ``keep_id``."""
    text_window = Window.partitionBy(*key).orderBy("text", id_order)
    running_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    leader_id = last(when(col("leads"), col("doc_id")), ignorenulls=True)
    return rows.withColumn(
        "leads", ~equal_null(lag("text").over(text_window), "text")
    ).withColumn("keep_id", leader_id.over(running_window))


def _with_group_size(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum ``copies`` per group, reusing the existing partitioning by ``key`` to avoid a shuffle."""
    group_window = Window.partitionBy(*dict.fromkeys([*key, "keep_id", "text_sha256"]))
    group_size = F.sum("copies").over(group_window).alias("group_size")
    return rows.select("doc_id", "keep_id", "text_sha256", "text", group_size)
