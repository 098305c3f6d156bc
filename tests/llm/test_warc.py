"""Test that WARC archives round-trip losslessly. All pages and records are synthetic."""

import gzip
from hashlib import sha256
from random import Random

import pytest
from pyspark.errors import PythonException

from rollbook.llm.warc import (
    fetch_records,
    normalise_archives,
    read_index,
    write_archives,
)
from rollbook.llm.warc_records import format_record, decompress_gzip_member
from tests.llm.support import pages
from tests.support import rows_of


def round_trip(spark, rows, folder):
    write_archives(pages(spark, rows), folder / "whole", archive_bytes=1000)
    normalise_archives(spark, folder / "whole", folder / "100% seekable")
    return fetch_records(read_index(spark, folder / "100% seekable"))


def test_pages_round_trip_and_only_large_duplicates_become_revisits(spark, tmp_path):
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    bodies = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        fake_header,
        "ab" * 10**6,
    ]
    rows = [
        (n, "http://a.test/ b\r\nc: d" if n else None, body)
        for n, body in enumerate(bodies)
    ]
    rows += rows[2:4]
    records_df = round_trip(spark, [*reversed(rows), (None, None, "no id")], tmp_path)

    expected = []
    for page_id, _, body in rows:
        payload = (body or "").encode()
        record_fields = ("revisit", "<urn:page:2>", b"")
        if page_id not in (3, 4):
            record_fields = ("response", None, payload)
        expected.append(
            (
                f"<urn:page:{page_id}>",
                f"sha256:{sha256(payload).hexdigest()}",
                *record_fields,
            )
        )
    columns = ("record_id", "payload_digest", "record_type", "refers_to", "payload")
    assert rows_of(records_df, *columns) == sorted(expected)
    urls = {row.url for row in records_df.collect()}
    assert urls == {"urn:page:0", "http://a.test/%20b%0D%0Ac:%20d"}


RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Folded: a\r\n b\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    format_record({"WARC-Type": "resource"}, Random(0).randbytes(3_000_000)),
    format_record({"WARC-Type": "metadata"}, b"last"),
]


def test_writes_one_gzip_member_per_record_regardless_of_input_boundaries(
    spark, tmp_path
):
    content = b"".join(RECORDS)
    output_dir = tmp_path / "seekable"
    archives = {
        "one": [content],
        "cut anywhere": [content[:90], content[90:]],
        "empty": [b""],
    }
    (tmp_path / "whole").mkdir()
    for name, members in archives.items():
        (tmp_path / "whole" / f"{name}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, members))
        )
    summary_df = normalise_archives(spark, tmp_path / "whole", output_dir)
    assert rows_of(summary_df, "n_records", "damage") == [
        (0, None),
        (3, None),
        (3, None),
    ]

    index_df = read_index(spark, output_dir)
    rewritten = (output_dir / "one.warc.gz").read_bytes()
    assert gzip.decompress(rewritten) == content
    assert (output_dir / "cut anywhere.warc.gz").read_bytes() == rewritten
    byte_ranges = rows_of(index_df.select("offset", "length").distinct())
    assert [
        decompress_gzip_member(rewritten[offset : offset + length])
        for offset, length in byte_ranges
    ] == RECORDS
    metadata_df = fetch_records(index_df.filter("record_type = 'metadata'"))
    assert rows_of(metadata_df, "payload") == [(b"last",)] * 2


def test_truncated_archive_fails_unless_salvage_is_enabled(spark, tmp_path):
    (tmp_path / "whole").mkdir()
    # Deliberately truncate the archive inside the second record.
    (tmp_path / "whole" / "a.warc.gz").write_bytes(
        gzip.compress(b"".join(RECORDS))[:2_500_000]
    )
    with pytest.raises(PythonException, match="broken after 1 records"):
        normalise_archives(spark, tmp_path / "whole", tmp_path / "strict")
    assert not list((tmp_path / "strict").iterdir())
    salvage_dir = tmp_path / "kept"
    (summary,) = normalise_archives(
        spark, tmp_path / "whole", salvage_dir, salvage=True
    ).collect()
    assert summary.n_records == 1 and "broken" in summary.damage
    assert rows_of(fetch_records(read_index(spark, salvage_dir)), "record_type") == [
        ("warcinfo",)
    ]
    assert gzip.decompress((salvage_dir / "a.warc.gz").read_bytes()) == RECORDS[0]


def test_empty_input(spark, tmp_path):
    assert round_trip(spark, [], tmp_path).collect() == []
