"""Exact similarity search for documents in different connected components.

Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). With shingles sorted by
ascending document frequency, the overlap of two documents is bounded by the shorter of their
suffixes from the first shared shingle. Boilerplate found in many documents sorts last, so it only
generates candidates when it makes up most of their text.

The ``part`` column identifies a document's component, and pairs within a component are not needed.
Shingles that occur in only one component cannot produce a cross-component pair and are dropped, so
a large cluster of near-duplicates costs only one count of its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_xor,
    col,
    expr,
    size,
    xxhash64,
)

from rollbook.llm.minhash import shingle_hashes, split_words
from rollbook.llm.workers import chunked, map_batches, row_bytes, iter_rows
from rollbook.operators.joins import skew_join
from rollbook.storage.scratch import drop_materialized, materialize

# ``version`` is a hash of id and text that distinguishes rows with the same id.
_DOCUMENT_COLUMNS = ["version", "doc_id", "part", "size"]
_POSTINGS_SCHEMA = (
    "block long, shingle long, "
    "documents array<struct<version long, doc_id long, part long, size long>>"
)
_PREFIXES_SCHEMA = "token long, doc_id long, part long, size long, reach long"


def find_cross_component_pairs(
    documents: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return ``doc_id``, ``other`` candidates covering all cross-component pairs that match.

    A pair matches if its Jaccard similarity is at least ``threshold_pct`` percent. ``documents``
    must have ``doc_id``, ``part`` and ``text``, with no nulls or duplicate rows. Texts without words
    are never paired. Candidates may appear in both directions and still need to be verified.
    """
    prefixes = _build_prefixes(documents, shingle_words, threshold_pct)
    # Join at the component level first, so document pairs within a component are never generated.
    component_bounds = prefixes.groupBy("token", "part").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    sizes_compatible = (col("size") <= col("other_reach")) & (
        col("other_size") <= col("reach")
    )
    # The smaller document in a pair must have ``size <= reach``, limiting it to a shorter prefix.
    in_short_prefix = col("size") <= col("reach")

    component_pairs = (
        skew_join(
            component_bounds.where(in_short_prefix),
            _with_other_prefix(component_bounds),
            ["token"],
        )
        .where(sizes_compatible & (col("part") != col("other_part")))
        .drop("size", "reach")
    )
    probes = (
        skew_join(prefixes.where(in_short_prefix), component_pairs, ["token", "part"])
        .where(sizes_compatible)
        .drop("other_size", "other_reach")
    )
    return (
        skew_join(probes, _with_other_prefix(prefixes), ["token", "other_part"])
        .where(sizes_compatible & (col("size") <= col("other_size")))
        .select("doc_id", col("other_doc_id").alias("other"))
        .distinct()
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "token" else f"other_{name}" for name in df.columns)
    )


def _build_prefixes(
    documents: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return each ``token`` that could be the first a document shares with a cross-component match.

    Shingles that occur in exactly the same documents, such as those of a shared passage, collapse
    into one token. ``reach`` is the maximum size of a matching document.

    A *block* is about a megabyte of complete texts. Each distinct shingle is shuffled once per
    block, however many of its documents contain it. Postings are then regrouped by block with their
    global document frequencies.
    """
    version = xxhash64("doc_id", "text").alias("version")
    # Repartition to avoid skew: similar texts compress so well that a few scan tasks would
    # otherwise hold an entire cluster of near-duplicates.
    texts = documents.select(version, "doc_id", "part", "text").repartition("version")
    postings = materialize(
        map_batches(
            texts, partial(_build_inverted_index, width=shingle_words), _POSTINGS_SCHEMA
        )
    )
    fingerprint = expr("aggregate(documents, 0L, (bits, one) -> bits ^ one.version)")
    component_ids = col("documents.part")
    cross_component_shingles = materialize(
        postings.groupBy("shingle")
        .agg(
            F.sum(size("documents")).alias("holders"),
            bit_xor(fingerprint).alias("token"),
            (F.min(array_min(component_ids)) < F.max(array_max(component_ids))).alias(
                "bridges"
            ),
        )
        .where("bridges")
    )
    prefixes = materialize(
        skew_join(postings, cross_component_shingles, ["shingle"])
        .select("block", "holders", "token", "documents")
        .groupBy("block")
        .applyInArrow(
            lambda block: _select_prefix_tokens(block, threshold_pct), _PREFIXES_SCHEMA
        )
    )
    drop_materialized(postings, cross_component_shingles)
    return prefixes


def _select_prefix_tokens(block: pa.Table, threshold_pct: int) -> pa.Table:
    """Select tokens whose suffix, in ascending frequency order, is long enough to meet the threshold."""
    documents = block["documents"].combine_chunks()
    postings = pa.Table.from_struct_array(documents.flatten()).to_pandas(
        use_threads=False
    )
    for name in ("holders", "token"):
        postings[name] = block[name].take(documents.value_parent_indices()).to_numpy()
    counts_by_freq_desc = (
        postings.groupby(["holders", "token", *_DOCUMENT_COLUMNS]).size().iloc[::-1]
    )
    tokens = (
        counts_by_freq_desc.groupby("version").cumsum().reset_index(name="remaining")
    )
    tokens["reach"] = (100 + threshold_pct) * tokens[
        "remaining"
    ] // threshold_pct - tokens["size"]
    prefixes = tokens[100 * tokens["remaining"] >= threshold_pct * tokens["size"]]
    return pa.table(
        {name: prefixes[name] for name in ("token", "doc_id", "part", "size", "reach")}
    )


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Build a shingle-to-documents index per block, using its first ``version`` as the block id."""
    document_type = pa.struct([(name, pa.int64()) for name in _DOCUMENT_COLUMNS])
    for chunk in chunked(iter_rows(batches), row_bytes):
        documents, shingle_sets = [], []
        for *key, text in chunk:
            if words := split_words(text):
                shingle_sets.append(shingle_hashes(words, width).view(np.int64))
                documents.append((*key, len(shingle_sets[-1])))
        if not shingle_sets:
            continue
        hashes = np.concatenate(shingle_sets)
        order = np.argsort(hashes, kind="stable")
        doc_indices = np.repeat(
            np.arange(len(shingle_sets)), list(map(len, shingle_sets))
        )[order]
        shingles, starts = np.unique(hashes[order], return_index=True)
        offsets = np.append(starts, len(order)).astype(np.int32)
        posting_lists = pa.ListArray.from_arrays(
            offsets, pa.array(documents, document_type).take(doc_indices)
        )
        block_ids = np.full(len(shingles), documents[0][0])
        yield pa.record_batch(
            {"block": block_ids, "shingle": shingles, "documents": posting_lists}
        )
