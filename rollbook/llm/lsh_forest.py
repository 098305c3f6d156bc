"""Candidate pair generation with a single-sort LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a document with a sequence of its MinHash values. Sorting by label flattens the
tree: documents with a long common prefix are adjacent, and every subtree is a contiguous range of
rows. The first ``min_depth`` values are hashed into the label's ``root``; the remaining values
contribute one byte each to its ``path``.

A document's candidates come from its *region*, the shallowest enclosing subtree with at most
``region_size`` members. Sparse parts of the corpus are therefore searched at the minimum depth,
where false negatives are negligible, and dense parts only as deep as necessary.

A root with more than ``region_size`` members is *oversized*. Its members are also paired with its
*hubs*, the documents with the greatest total depth in oversized subtrees across all trees. This
connects most of a dense cluster cheaply but can miss similar pairs, so the members of every root
that was not exhaustively paired are also returned for an exact search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from math import sqrt
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    struct,
)

from rollbook.llm.minhash import min_hashes, mix64, shingle_hashes, split_words
from rollbook.llm.workers import chunked, map_batches, row_bytes, iter_rows
from rollbook.operators.joins import skew_join, union_by_name
from rollbook.operators.ranking import top_n_per_group
from rollbook.storage.scratch import materialize

PATH_LEVELS = 7
SKETCH_BITS = 256
SKETCH_TOLERANCE_STDDEVS = 5

_SKETCH_COLUMNS = [f"sketch{word}" for word in range(SKETCH_BITS // 64)]
_SKETCH_FIELDS = ", ".join(f"{name} long" for name in _SKETCH_COLUMNS)
_LEVEL_VALUES = 256 ** np.arange(PATH_LEVELS)


@dataclass(frozen=True)
class ForestConfig:
    """Similarity settings and LSH forest parameters.

    A pair with similarity ``s`` is missed if it shares no root, which has probability
    ``(1 - s ** min_depth) ** trees``: two in a million at the threshold with the defaults.
    ``region_size`` and ``hubs`` only affect how much work falls back to the exact search.

    Attributes:
        percent: Minimum Jaccard similarity, in percent, for two documents to match.
    """

    shingle_words: int = 5
    percent: int = 75
    trees: int = 24
    min_depth: int = 3
    region_size: int = 32
    hubs: int = 4

    @property
    def max_distance(self) -> int:
        """High-probability upper bound on the sketch Hamming distance of a matching pair."""
        mismatch_prob = (1 - self.percent / 100) / 2
        stddev = sqrt(SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
        return int(SKETCH_BITS * mismatch_prob + SKETCH_TOLERANCE_STDDEVS * stddev)


class Candidates(NamedTuple):
    """Result of an LSH forest search.

    Attributes:
        pairs: ``doc_id``, ``other`` and the Hamming ``distance`` between their sketches. May
            contain duplicates. A hub can appear as ``other`` in any number of pairs, but the
            number of pairs per ``doc_id`` is bounded by the forest parameters.
        unfinished: ``root`` and ``doc_id`` for roots that ``pairs`` may not fully cover, because
            they are oversized or lie on a partition boundary.
    """

    pairs: DataFrame
    unfinished: DataFrame


def compute_signatures(texts: DataFrame, forest: ForestConfig) -> DataFrame:
    """Compute a word ``digest``, ``n_shingles``, labels and a sketch per ``doc_id`` and ``text``.

    The sketch stores one bit from each of 256 MinHash values, enough to prune dissimilar candidates
    without fetching their texts.
    """
    schema = "doc_id long, digest binary, n_shingles long, root array<long>, path array<long>"
    return map_batches(
        texts,
        partial(_compute_signature_batches, forest=forest),
        f"{schema}, {_SKETCH_FIELDS}",
    )


def find_candidates(signatures: DataFrame, forest: ForestConfig) -> Candidates:
    """Find candidate pairs from :func:`compute_signatures` output for distinct non-empty texts."""
    sort_keys = ["root", "path", "doc_id"]
    sorted_labels = (
        signatures.select(
            "doc_id", "n_shingles", *_SKETCH_COLUMNS, inline(arrays_zip("root", "path"))
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = f"doc_id long, other long, distance long, root long, depth long, {_SKETCH_FIELDS}"
    scan_results = materialize(
        map_batches(sorted_labels, partial(_scan_sorted_labels, forest=forest), schema)
    )
    region_pairs = scan_results.filter(isnotnull("other")).select(
        "doc_id", "other", "distance"
    )
    unfinished = scan_results.filter(isnull("other")).drop("other", "distance")
    pairs = union_by_name(
        region_pairs, _find_hub_pairs(unfinished.filter(col("depth") > 0), forest)
    )
    return Candidates(pairs, unfinished.select("root", "doc_id"))


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch], forest: ForestConfig
) -> Iterator[pa.RecordBatch]:
    depth = forest.min_depth + PATH_LEVELS
    num_hashes = max(forest.trees * depth, SKETCH_BITS)
    for chunk in chunked(iter_rows(batches), row_bytes):
        digests = []
        shingle_counts = np.zeros(len(chunk), np.int64)
        signatures = np.zeros((len(chunk), num_hashes), np.uint64)
        for row, (_, text) in enumerate(chunk):
            words = split_words(text)
            digests.append(sha256(b" ".join(words)).digest())
            if words:
                hashes = shingle_hashes(words, forest.shingle_words)
                shingle_counts[row], signatures[row] = len(hashes), min_hashes(
                    hashes, num_hashes
                )

        mixed_hashes = mix64(
            signatures | np.arange(num_hashes, dtype=np.uint64) << 32
        ).view(np.int64)
        labels = mixed_hashes[:, : forest.trees * depth].reshape(-1, depth)
        roots = labels[:, : forest.min_depth].sum(axis=1)
        paths = (labels[:, forest.min_depth :] & 255) @ _LEVEL_VALUES[::-1]
        doc_offsets = np.arange(0, len(labels) + 1, forest.trees, dtype=np.int32)
        sketches = np.packbits(mixed_hashes[:, :SKETCH_BITS] < 0, axis=1).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": [doc_id for doc_id, _ in chunk],
                "digest": digests,
                "n_shingles": shingle_counts,
                "root": pa.ListArray.from_arrays(doc_offsets, roots),
                "path": pa.ListArray.from_arrays(doc_offsets, paths),
                **dict(zip(_SKETCH_COLUMNS, sketches.T)),
            }
        )


def _scan_sorted_labels(
    batches: Iterator[pa.RecordBatch], forest: ForestConfig
) -> Iterator[pa.RecordBatch]:
    """Scan sorted labels, yielding the pairs in each region and the members of unfinished roots.

    Finding a row's region requires ``region_size`` rows on either side. That many trailing rows are
    deferred to the next batch, and as many preceding rows are buffered as context.
    """
    buffer, start, boundary_roots = None, 0, []
    for batch in filter(len, batches):
        rows = batch if buffer is None else pa.concat_batches([buffer, batch])
        boundary_roots = boundary_roots or [rows["root"][0].as_py()]
        end = max(start, rows.num_rows - forest.region_size)
        yield from _scan(rows, np.arange(start, end), boundary_roots, forest)
        buffer = rows.slice(max(0, end - forest.region_size))
        start = min(end, forest.region_size)
    if buffer is not None:
        boundary_roots.append(buffer["root"][-1].as_py())
        yield from _scan(
            buffer, np.arange(start, buffer.num_rows), boundary_roots, forest
        )


def _scan(
    rows: pa.RecordBatch,
    indices: np.ndarray,
    boundary_roots: list[int],
    forest: ForestConfig,
) -> Iterator[pa.RecordBatch]:
    doc_id, size, root, path = (
        rows[name].to_numpy() for name in ("doc_id", "n_shingles", "root", "path")
    )
    sketch = np.column_stack([rows[name].to_numpy() for name in _SKETCH_COLUMNS])
    region_size = forest.region_size

    def common_prefix_depth(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 0 if the roots differ, otherwise 1 plus the length of the common path prefix."""
        unshared_levels = np.searchsorted(
            _LEVEL_VALUES, path[left] ^ path[right], "right"
        )
        return np.where(root[left] == root[right], 1 + PATH_LEVELS - unshared_levels, 0)

    # A subtree is oversized if it contains both ends of a window of ``region_size + 1`` rows.
    starts = np.arange(max(rows.num_rows - region_size, 0))
    window_depths = np.zeros(rows.num_rows + region_size + 1, np.int64)
    window_depths[starts + region_size] = common_prefix_depth(
        starts, starts + region_size
    )
    oversized_depth = sliding_window_view(window_depths, region_size + 1).max(axis=1)

    unfinished = indices[
        (oversized_depth[indices] > 0) | np.isin(root[indices], boundary_roots)
    ]
    member_columns = dict(
        zip(_SKETCH_COLUMNS, sketch[unfinished].T),
        root=root[unfinished],
        depth=oversized_depth[unfinished],
    )
    yield _build_scan_batch(doc_id[unfinished], **member_columns)

    pairs, left = [], indices
    for offset in range(1, region_size + 1):
        left = left[left + offset < rows.num_rows]
        # Always pair adjacent rows under a root, even with identical labels or singleton regions.
        left = left[
            common_prefix_depth(left, left + offset)
            > (oversized_depth[left] if offset > 1 else 0)
        ]
        pairs.append((left, left + offset))
    left, right = np.concatenate(pairs, axis=1)
    distance = np.bitwise_count((sketch[left] ^ sketch[right]).view(np.uint64)).sum(
        1, np.int64
    )
    min_size, max_size = np.sort([size[left], size[right]], axis=0)
    is_candidate = (distance <= forest.max_distance) & (
        100 * min_size >= forest.percent * max_size
    )
    min_id, max_id = np.sort(
        [doc_id[left[is_candidate]], doc_id[right[is_candidate]]], axis=0
    )
    yield _build_scan_batch(max_id, other=min_id, distance=distance[is_candidate])


def _build_scan_batch(doc_id: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(doc_id), pa.int64())
    names = ["other", "distance", "root", "depth", *_SKETCH_COLUMNS]
    return pa.record_batch(
        {"doc_id": doc_id} | {name: columns.get(name, nulls) for name in names}
    )


def _find_hub_pairs(root_members: DataFrame, forest: ForestConfig) -> DataFrame:
    with_centrality = root_members.withColumn(
        "centrality", F.sum("depth").over(Window.partitionBy("doc_id"))
    )
    hubs = top_n_per_group(
        with_centrality, ["root"], [desc("centrality"), "doc_id"], forest.hubs
    ).select(
        "root", col("doc_id").alias("other"), struct(*_SKETCH_COLUMNS).alias("hub")
    )
    distance = reduce(
        add, (bit_count(col(c).bitwiseXOR(col("hub")[c])) for c in _SKETCH_COLUMNS)
    )
    return (
        skew_join(root_members, hubs, ["root"])
        .select("doc_id", "other", distance.alias("distance"))
        .filter(
            (col("distance") <= forest.max_distance) & (col("doc_id") != col("other"))
        )
    )
