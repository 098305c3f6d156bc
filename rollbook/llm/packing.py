"""Pack documents into training sequences so that similar documents share a context window."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from os import PathLike

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    crc32,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    substring,
    when,
)

from rollbook.llm.corpus import Folder, read_table, select_texts
from rollbook.llm.hilbert import KEY_BITS, hilbert_keys
from rollbook.llm.ranges import KeyRanges
from rollbook.llm.tokens import ID, encode_documents, broadcast_tokenizer
from rollbook.llm.workers import chunked, map_rows, row_bytes
from rollbook.storage.scratch import materialize

SEQUENCE_LENGTH = 2048
END_ID = 1
DIMENSIONS = 6
BUCKET_BITS = 12

# Fibonacci hashing multiplier for small integers: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def pack_documents(
    documents: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    tokenizer: str | PathLike | None = None,
    dimensions: int = DIMENSIONS,
    seed: int = 0,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split them into fixed-length sequences.

    A random projection reduces each document's hashed token counts to a few ``dimensions`` while
    keeping similar documents close, and the Hilbert curve gives a locality-preserving sort key.
    Every sequence except the last is full, and the result is independent of input partitioning.
    Texts are tokenised once, and their token ids are shuffled once.

    Every document ends with ``end_id``; a null or empty text produces only that token. Long
    documents span multiple sequences. Ties on the curve key are broken by id, which spreads a large
    group of duplicates across tasks. Duplicate rows are each packed. Rows with a null id are
    dropped, extra columns are ignored and empty input returns no rows.

    Returns:
        One row per document piece with ``doc_id``, ``start`` (within the document), ``length``,
        ``doc_tokens`` (the document's token count), ``sequence_id``, ``offset`` (within the
        sequence), ``curve_key`` and token ``ids``.
    """
    assign_keys = partial(
        _assign_hilbert_keys,
        tokenizer=broadcast_tokenizer(documents.sparkSession, tokenizer),
        end_id=end_id,
        projection=np.random.RandomState(seed).standard_normal(
            (1 << BUCKET_BITS, dimensions)
        ),
    )
    schema = "doc_id long, curve_key long, doc_tokens long, ids binary"
    keyed_docs = materialize(
        map_rows(select_texts(documents), assign_keys, schema), compression="zstd"
    )

    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")
    sequence_id_bounds = (
        call_function("div", pos, lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(doc_start, sequence_start)
    offset_in_doc = piece_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - piece_start
    return (
        _with_positions(keyed_docs)
        .withColumn("sequence_id", explode(sequence(*sequence_id_bounds)))
        .select(
            "doc_id",
            offset_in_doc.alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (piece_start - sequence_start).alias("offset"),
            "curve_key",
            substring(
                "ids", offset_in_doc * ID.itemsize + 1, length * ID.itemsize
            ).alias("ids"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate :func:`pack_documents` pieces into ``sequence_id``, ``n_tokens`` and ``ids``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    concatenated = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    padded = rpad(
        "ids", sequence_length * ID.itemsize, lit(np.array(pad_id, ID).tobytes())
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), concatenated.alias("ids"))
        .withColumn(
            "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
        )
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the unsigned CRC-32 of each piece's token ids as ``ids_crc32``."""
    leading_columns = ["doc_id", "start", "length"]
    other_columns = pieces.drop(*leading_columns).columns
    return pieces.select(
        *leading_columns, crc32("ids").alias("ids_crc32"), *other_columns
    )


def packed_pieces(spark: SparkSession, source: Folder) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's location and checksum."""
    return with_checksums(pack_documents(read_table(spark, source, "documents"))).drop(
        "ids"
    )


def _assign_hilbert_keys(
    documents: Iterator[tuple],
    tokenizer: Broadcast,
    end_id: int,
    projection: np.ndarray,
) -> Iterator[tuple]:
    bits_per_dim = KEY_BITS // max(projection.shape[1], 2)
    for chunk in chunked(encode_documents(documents, tokenizer, end_id), row_bytes):
        points = np.array([_hashed_vector(ids) @ projection for _, ids in chunk])
        # Projected unit vectors have standard normal coordinates; tanh spreads them over the grid.
        cells = ((np.tanh(points) + 1) / 2 * ((1 << bits_per_dim) - 1)).astype(np.int64)
        for (doc_id, ids), key in zip(
            chunk, hilbert_keys(cells, bits_per_dim).tolist()
        ):
            yield doc_id, key, len(ids) // ID.itemsize, ids


def _hashed_vector(ids: bytes) -> np.ndarray:
    """Hash token ids into buckets and return the square root of each bucket's relative frequency.

    The square root gives a unit vector and downweights frequent tokens.
    """
    buckets = np.frombuffer(ids, ID) * _HASH_MULTIPLIER >> 32 - BUCKET_BITS
    counts = np.bincount(buckets, minlength=1 << BUCKET_BITS).astype(np.float32)
    return np.sqrt(counts / len(buckets))


def _with_positions(keyed_docs: DataFrame) -> DataFrame:
    """Sort by Hilbert key and add each document's global token offset as ``position``."""
    sort_keys = ["curve_key", "doc_id"]
    ranges = KeyRanges.sample(keyed_docs, *sort_keys, weight="doc_tokens")
    # One row per range, so both the window and the broadcast are bounded by the partition count.
    range_totals = keyed_docs.groupBy(ranges.number(*sort_keys).alias("range")).agg(
        F.sum("doc_tokens").alias("n")
    )
    range_offset = F.sum("n").over(Window.orderBy("range")) - col("n")
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys, "ids")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ranges.partition(keyed_docs, *sort_keys)
        .withColumn(
            "within", F.sum("doc_tokens").over(cumulative_window) - col("doc_tokens")
        )
        .join(
            broadcast(range_totals.select("range", range_offset.alias("before"))),
            "range",
        )
        .select(*keyed_docs.columns, (col("before") + col("within")).alias("position"))
    )
