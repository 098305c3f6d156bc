"""Store a tokenised corpus as compressed files with random access to any range of token ids.

A folder contains shards in ascending ``doc_id`` order, and a Parquet table ``manifest`` that lists
them and is written last. All integers in a shard are little-endian:

===========  ======================================================================
blocks       the concatenated token ids, encoded by :mod:`rollbook.llm.pfor`
block index  each block's start offset and the final end offset, 64 bits each
documents    each document's id and token count, 64 bits each
footer       the block count and document count, 64 bits each, and ``PFORIDS1``
===========  ======================================================================
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from os import PathLike, fspath
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from rollbook.llm import pfor
from rollbook.llm.corpus import Folder, read_table, select_texts
from rollbook.llm.ranges import KeyRanges
from rollbook.llm.task_files import create_output_folder, create_file, open_file
from rollbook.llm.tokens import ID, encode_documents, broadcast_tokenizer
from rollbook.llm.workers import chunked, map_rows, row_bytes
from rollbook.storage import files
from rollbook.storage.scratch import new_scratch_path

MAGIC = b"PFORIDS1"
TOKENS_PER_READ = 1 << 18

_FOOTER = struct.Struct("<qq8s")
_INT64_DTYPE = np.dtype("<i8")
_SHARDS_SCHEMA = (
    "shard int, file string, first_doc_id long, last_doc_id long, n_documents long, "
    "n_tokens long, n_bytes long"
)


def write_token_files(
    documents: DataFrame,
    folder: Folder,
    end_id: int,
    tokenizer: str | PathLike | None = None,
    percentile: float = pfor.PERCENTILE,
) -> DataFrame:
    """Tokenise ``documents`` into a new ``folder``, with at most one shard per shuffle partition.

    Every document ends with ``end_id``; a null or empty text produces only that token. Duplicate
    rows are preserved, and rows that share an id are ordered by text. Rows with a null id are
    dropped, other columns are ignored and an empty input produces an empty manifest.

    Returns:
        The manifest: each shard's ``file``, ``doc_id`` range, sizes and token offset ``start``.
    """
    spark = documents.sparkSession
    folder, tokenizer_broadcast = create_output_folder(
        spark, folder
    ), broadcast_tokenizer(spark, tokenizer)

    def write_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard_id, shard_rows in groupby(rows, itemgetter(2)):
            file_name = f"shard-{shard_id:06d}.pfor"
            encoded = encode_documents(
                (row[:2] for row in shard_rows), tokenizer_broadcast, end_id
            )
            with create_file(f"{folder}/{file_name}") as stream:
                summary = write_shard(stream, encoded, percentile)
            yield shard_id, file_name, *summary

    texts = select_texts(documents)
    sorted_texts = (
        KeyRanges.sample(texts, "doc_id")
        .partition(texts, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    # The unpartitioned window is safe because there is only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest = map_rows(sorted_texts, write_shards, _SHARDS_SCHEMA).withColumn(
        "start", start
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    folder = files.qualify_path(spark, fspath(folder))
    manifest = spark.read.parquet(f"{folder}/manifest")
    shards = manifest.repartitionById(max(manifest.count(), 1), "shard").select(
        "file", "start"
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_rows(shards, partial(_read_shards, folder=folder), schema)


def stored_tokens(spark: SparkSession, source: Folder) -> DataFrame:
    """Write all documents as token files with end id 0, then read back and checksum their ids."""
    folder = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, source, "documents"), folder, end_id=0)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def write_shard(
    stream: BinaryIO,
    documents: Iterable[tuple[int, bytes]],
    percentile: float = pfor.PERCENTILE,
) -> tuple[int, int, int, int, int]:
    """Write one or more ``(doc_id, ids)`` pairs as a shard.

    Returns:
        The first and last ``doc_id``, and the document, token and byte counts.
    """
    block_offsets = array("q", [0])
    doc_table = array("q")
    buffer = b""
    block_bytes = pfor.BLOCK * ID.itemsize

    def write_blocks(ids: bytes) -> None:
        if ids:
            blocks, sizes = pfor.encode(np.frombuffer(ids, ID), percentile)
            stream.write(blocks)
            block_offsets.extend((block_offsets[-1] + np.cumsum(sizes)).tolist())

    for chunk in chunked(documents, row_bytes):
        for doc_id, ids in chunk:
            doc_table.extend((doc_id, len(ids) // ID.itemsize))
        buffer += b"".join(ids for _, ids in chunk)
        aligned_size = len(buffer) - len(buffer) % block_bytes
        write_blocks(buffer[:aligned_size])
        buffer = buffer[aligned_size:]
    write_blocks(buffer)

    num_documents = len(doc_table) // 2
    metadata = np.array(
        block_offsets + doc_table, _INT64_DTYPE
    ).tobytes() + _FOOTER.pack(len(block_offsets) - 1, num_documents, MAGIC)
    stream.write(metadata)
    return (
        doc_table[0],
        doc_table[-2],
        num_documents,
        sum(doc_table[1::2]),
        block_offsets[-1] + len(metadata),
    )


class ShardReader:
    """Random-access reader for a single shard, suitable for use in a training job.

    Attributes:
        doc_ids: The document ids in stored order.
        borders: Each document's starting token offset in the shard, then the final end offset.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, 2) - _FOOTER.size
        if footer_offset < 0 or not self._read(footer_offset, _FOOTER.size).endswith(
            MAGIC
        ):
            raise ValueError("not a complete token shard")
        num_blocks, num_documents, _ = _FOOTER.unpack(
            self._read(footer_offset, _FOOTER.size)
        )
        metadata_size = (num_blocks + 1 + 2 * num_documents) * _INT64_DTYPE.itemsize
        metadata = np.frombuffer(
            self._read(footer_offset - metadata_size, metadata_size), _INT64_DTYPE
        )
        self._index = metadata[: num_blocks + 1]
        doc_table = metadata[num_blocks + 1 :]
        self.doc_ids = doc_table[::2]
        self.borders = np.append(0, np.cumsum(doc_table[1::2]))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start < end <= self.borders[-1]:
            raise IndexError(f"the shard has no tokens {start} to {end}")
        first_block = start // pfor.BLOCK
        offsets = self._index[first_block : (end - 1) // pfor.BLOCK + 2]
        data = self._read(int(offsets[0]), int(offsets[-1] - offsets[0]))
        values = pfor.decode(data, offsets[:-1] - offsets[0])
        return values[
            start - first_block * pfor.BLOCK : end - first_block * pfor.BLOCK
        ].astype(ID, copy=False)

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)


def _read_shards(shards: Iterator[tuple], folder: str) -> Iterator[tuple]:
    for file_name, shard_offset in shards:
        with open_file(f"{folder}/{file_name}") as file:
            reader = ShardReader(file)
            doc_offsets = reader.borders.tolist()
            spans = zip(doc_offsets, doc_offsets[1:], reader.doc_ids.tolist())
            for chunk in chunked(
                spans, lambda span: span[1] - span[0], TOKENS_PER_READ
            ):
                chunk_start = chunk[0][0]
                chunk_tokens = reader.tokens(chunk_start, chunk[-1][1])
                for start, end, doc_id in chunk:
                    doc_tokens = chunk_tokens[start - chunk_start : end - chunk_start]
                    yield doc_id, shard_offset + start, len(
                        doc_tokens
                    ), doc_tokens.tobytes()
