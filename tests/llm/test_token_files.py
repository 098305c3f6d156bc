"""Test that token files round-trip losslessly."""

from io import BytesIO
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from rollbook.llm import pfor
from rollbook.llm.corpus import read_table
from rollbook.llm.task_files import create_file
from rollbook.llm.token_files import (
    ShardReader,
    read_token_files,
    stored_tokens,
    write_shard,
    write_token_files,
)
from rollbook.llm.tokens import ID
from tests.llm.support import documents, reference_token_ids
from tests.support import rows_of


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(0)
    uniform = [rng.integers(0, 2**bits, 128) for bits in range(33)]
    skewed = rng.integers(0, 2**32, 1000) >> rng.integers(0, 33, 1000)
    for values in (np.concatenate([*uniform, skewed]), np.full(3, 2**32 - 1)):
        data, sizes = pfor.encode(values.astype(ID), percentile)
        assert len(data) == sizes.sum()
        assert np.array_equal(
            pfor.decode(data, np.cumsum(sizes) - sizes)[: len(values)], values
        )


def test_outlier_is_patched_without_increasing_bit_width():
    values = 1000 + np.arange(128, dtype=ID) % 8
    values[5] += 300 << 3
    data, _ = pfor.encode(values)
    assert data[:7] == (1000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert data[7 + 3 * 16 :] == bytes([5]) + (300).to_bytes(2, "little")


def test_shard_supports_random_access_reads():
    ids = np.random.default_rng(0).integers(0, 50_000, 700_000).astype(ID)
    buffer = BytesIO()
    write_shard(
        buffer, enumerate(chunk.tobytes() for chunk in np.split(ids, [1, 600_001]))
    )
    reader = ShardReader(buffer)
    assert reader.borders.tolist() == [0, 1, 600_001, 700_000]
    for start, end in [
        (0, 1),
        (127, 129),
        (128, 256),
        (599_000, 601_000),
        (699_999, 700_000),
    ]:
        assert np.array_equal(reader.tokens(start, end), ids[start:end])
    with pytest.raises(IndexError):
        reader.tokens(0, 700_001)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(BytesIO(buffer.getvalue()[:-1]))


def expected_rows(texts):
    token_arrays = [np.array([*reference_token_ids(text), 0], ID) for _, text in texts]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(texts, offsets, token_arrays)
    ]


def test_sample_round_trip(spark, sample):
    texts = rows_of(read_table(spark, sample, "documents"), "doc_id", "text")
    expected = [(*row, crc32(ids)) for *row, ids in expected_rows(texts)]
    assert rows_of(stored_tokens(spark, sample)) == expected


def test_edge_cases_round_trip_across_multiple_shards(spark, tmp_path):
    texts = [
        (-(2**62), None),
        (-1, ""),
        (0, "twice"),
        (0, "twice"),
        (1, "A long one. " * 50_000),
    ]
    texts += [(doc_id, f"Text {doc_id} 🌱") for doc_id in range(2, 100)]
    output_dir = tmp_path / "100% new"
    docs_df = documents(spark, [(None, "no id"), *reversed(texts)])
    manifest_df = write_token_files(docs_df, output_dir, end_id=0)
    file_sizes = [
        (path.name, path.stat().st_size) for path in sorted(output_dir.glob("*.pfor"))
    ]
    assert rows_of(manifest_df, "file", "n_bytes") == file_sizes and len(file_sizes) > 1
    assert rows_of(read_token_files(spark, output_dir)) == expected_rows(texts)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, end_id=0)


def test_failed_write_leaves_no_files_and_retry_overwrites(tmp_path):
    with pytest.raises(RuntimeError), create_file(f"file:{tmp_path}/shard") as stream:
        stream.write(b"half")
        raise RuntimeError("executor lost")
    assert not list(tmp_path.iterdir())
    for content in (b"first", b"second"):
        with create_file(f"file:{tmp_path}/shard") as stream:
            stream.write(content)
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"second"]


def test_empty_input(spark, tmp_path):
    assert write_token_files(documents(spark, []), tmp_path, end_id=0).collect() == []
    assert read_token_files(spark, tmp_path).collect() == []
