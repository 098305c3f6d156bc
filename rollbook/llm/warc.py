"""Write WARC archives, make them seekable, and read their records through an index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. :func:`normalise_archives` does that once, rewriting each record as a separate gzip member
and storing its offset in a sidecar ``<archive>.index.json``, so any task can fetch any record.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from gzip import BadGzipFile, GzipFile
from io import BufferedReader, BytesIO
from itertools import chain, count, groupby
from operator import itemgetter
from os import fspath
from string import punctuation
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    encode,
    lit,
    octet_length,
    sha2,
    substring_index,
)

from rollbook.llm.corpus import Folder, identified
from rollbook.llm.task_files import (
    BUFFER_BYTES,
    create_output_folder,
    create_file,
    open_file,
)
from rollbook.llm.warc_records import (
    RECORD_END,
    MalformedArchiveError,
    format_record,
    decompress_gzip_member,
    read_records,
    write_gzip_member,
)
from rollbook.llm.workers import map_rows
from rollbook.operators.joins import skew_join
from rollbook.session import shuffle_partitions
from rollbook.storage import files
from rollbook.storage.scratch import materialize

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.json"
ARCHIVE_BYTES = 1 << 30
COMPRESSION_LEVEL = 4
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps each index column to the WARC header field it is copied from.
_INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_INDEX_SCHEMA = ", ".join(
    ["offset long", "length long", *(f"{name} string" for name in _INDEXED_FIELDS)]
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write one WARC record per page to a new ``folder``, with each archive as a single gzip stream.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ``page_id`` stores the payload and the others become revisit records. Each record has the ID
    ``<urn:page:ID>`` and is dated ``captured_at``, which defaults to now. The writer rolls over to
    a new archive once the uncompressed size reaches ``archive_bytes``.

    Null ``html`` becomes an empty payload, and a missing ``url`` falls back to the record ID.
    Duplicate rows each produce a record. Rows without an ID are dropped, extra columns are ignored
    and empty input produces no archives.

    Returns:
        One row per ``archive``, with its size in ``n_bytes``.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = identified(pages, "page_id", "html", "url").withColumn(
        "digest", sha2("html", 256)
    )

    # Group by digest to avoid shuffling payloads. Materializing the revisits lets Spark broadcast
    # them if their actual size allows it.
    large_page_digests = materialize(
        hashed_pages.filter(octet_length("html") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals = large_page_digests.groupBy("digest").agg(
        F.min("page_id").alias("original")
    )
    revisits = materialize(
        skew_join(large_page_digests, originals, ["digest"])
        .filter("page_id != original")
        .distinct()
    )
    # Sort so that a retried task splits its archives at the same records.
    records = (
        hashed_pages.join(revisits, ["page_id", "digest"], "left")
        .sortWithinPartitions("page_id", "digest", "url")
        .select("page_id", "url", encode("html", "UTF-8"), "digest", "original")
    )
    write_partition = partial(
        _write, folder=folder, date=date, archive_bytes=archive_bytes, level=level
    )
    return materialize(
        map_rows(records, write_partition, "archive string, n_bytes long")
    )


def normalise_archives(
    spark: SparkSession,
    folder: Folder,
    target: Folder,
    level: int = COMPRESSION_LEVEL,
    salvage: bool = False,
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in ``folder`` to a new ``target``, with one gzip member per record.

    Each archive is decompressed in one streaming pass, regardless of its existing member
    boundaries, so no archive or record has to fit in memory. Headers and blocks are copied byte for
    byte, with no filtering by type or deduplication. Empty folders and files add no index entries.

    Args:
        salvage: For a corrupt archive, keep the records before the corruption and report the error
            instead of raising :class:`MalformedArchiveError`. Each record is then buffered in
            memory until it has been read in full.

    Returns:
        One row per ``archive``, with ``n_records``, ``n_bytes`` and, if it was salvaged, the error
        message in ``damage``.
    """
    folder = files.qualify_path(spark, fspath(folder))
    target = create_output_folder(spark, target)
    # With the content column pruned, binaryFile only lists the files and partitions them by size.
    listing = spark.read.load(folder, "binaryFile", pathGlobFilter=f"*{ARCHIVE_SUFFIX}")
    names = listing.select(substring_index("path", "/", -1))
    rewrite_partition = partial(
        _normalise_partition, folder=folder, target=target, level=level, salvage=salvage
    )
    schema = "archive string, n_records long, n_bytes long, damage string"
    return materialize(map_rows(names, rewrite_partition, schema))


def read_index(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read each normalised record's ``archive``, ``offset``, ``length`` and main header fields."""
    folder = files.qualify_path(spark, fspath(folder))
    index = spark.read.json(
        folder, f"archive string, {_INDEX_SCHEMA}", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return index.withColumn("archive", concat(lit(f"{folder}/"), "archive"))


def fetch_records(index: DataFrame) -> DataFrame:
    """Read only the records referenced by the given rows of :func:`read_index`.

    Range partitioning keeps adjacent records in one task and splits large archives across tasks.

    Returns:
        The index columns, re-read from the records, plus ``http_headers`` for records that contain
        an HTTP message, and ``payload``, which is empty for revisit records.
    """
    num_partitions = shuffle_partitions(index.sparkSession)
    record_locations = (
        index.select("archive", "offset", "length")
        .repartitionByRange(num_partitions, "archive", "offset")
        .sortWithinPartitions("archive", "offset")
    )
    schema = f"archive string, {_INDEX_SCHEMA}, http_headers string, payload binary"
    return map_rows(record_locations, _fetch_partition, schema)


def _format_page_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
) -> bytes:
    is_revisit = original_id is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=punctuation) if url else f"urn:page:{page_id}"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<urn:page:{original_id}>" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _write(
    pages: Iterator[tuple], folder: str, date: str, archive_bytes: int, level: int
) -> Iterator[tuple]:
    records = (_format_page_record(date, *page) for page in pages)

    def iter_archive_records(first_record: bytes) -> Iterator[bytes]:
        size = 0
        for record in chain([first_record], records):
            yield record
            size += len(record)
            if size >= archive_bytes:
                return

    for archive_number, first_record in zip(count(), records):
        name = f"pages-{TaskContext.get().partitionId():06d}-{archive_number:04d}{ARCHIVE_SUFFIX}"
        with create_file(f"{folder}/{name}") as stream:
            bytes_written = write_gzip_member(
                stream, iter_archive_records(first_record), level
            )
        yield name, bytes_written


def _normalise_partition(
    names: Iterator[tuple], folder: str, target: str, level: int, salvage: bool
) -> Iterator[tuple]:
    for (name,) in names:
        num_records, offset, error_message = 0, 0, None
        # The index is finalised last, so its presence means the archive is complete.
        with (
            BufferedReader(open_file(f"{folder}/{name}"), BUFFER_BYTES) as compressed,
            create_file(f"{target}/{name}{INDEX_SUFFIX}") as index,
            create_file(f"{target}/{name}") as archive,
        ):
            try:
                for record in read_records(GzipFile(fileobj=compressed, mode="rb")):
                    chunks = chain([record.head], record.block, [RECORD_END])
                    length = write_gzip_member(
                        archive, list(chunks) if salvage else chunks, level
                    )
                    entry = {"archive": name, "offset": offset, "length": length}
                    index.write(
                        f"{json.dumps(entry | _extract_index_fields(record.fields))}\n".encode()
                    )
                    num_records, offset = num_records + 1, offset + length
            except (MalformedArchiveError, BadGzipFile, EOFError, zlib.error) as error:
                error_message = f"{name} is broken after {num_records} records: {error}"
                if not salvage:
                    raise MalformedArchiveError(error_message) from error
        yield name, num_records, offset, error_message


def _fetch_partition(places: Iterator[tuple]) -> Iterator[tuple]:
    for path, record_locations in groupby(places, itemgetter(0)):
        with BufferedReader(open_file(path), BUFFER_BYTES) as archive:
            for _, offset, length in record_locations:
                archive.seek(offset)
                record = next(
                    read_records(BytesIO(decompress_gzip_member(archive.read(length))))
                )
                headers, payload = None, b"".join(record.block)
                if record.fields.get("content-type", "").startswith("application/http"):
                    raw_headers, _, payload = payload.partition(b"\r\n\r\n")
                    headers = raw_headers.decode("latin-1")
                yield path, offset, length, *_extract_index_fields(
                    record.fields
                ).values(), headers, payload


def _extract_index_fields(fields: dict[str, str]) -> dict[str, str | None]:
    return {column: fields.get(name) for column, name in _INDEXED_FIELDS.items()}
