"""Near-duplicate detection: LSH forest candidates verified against their full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col

from rollbook.llm.corpus import Folder, filter_documents_by_id, read_table, select_texts
from rollbook.llm.lsh_forest import (
    Candidates,
    ForestConfig,
    find_candidates,
    compute_signatures,
)
from rollbook.llm.minhash import shingles, split_words
from rollbook.llm.prefix_filter import find_cross_component_pairs
from rollbook.llm.workers import map_rows
from rollbook.operators.graphs import contract_graph, relabel_nodes
from rollbook.operators.joins import skew_join, union_by_name
from rollbook.storage.scratch import (
    drop_materialized,
    materialize,
    replace_materialized,
)

DEFAULT_FOREST = ForestConfig()
MAX_BROADCAST_IDS = 4_000_000
MAX_LEFTOVER_LINKS = 100_000


def find_near_duplicates(
    documents: DataFrame, forest: ForestConfig = DEFAULT_FOREST
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their shingles.

    Texts with identical word sequences are deduplicated before the LSH search. Every match between
    different texts is verified on the actual shingles, so there are no false positives; see
    :class:`ForestConfig` for the false negative rate.

    Null, empty and whitespace-only texts match nothing. Rows that share an id produce one output
    row, with their minimum component id and maximum shingle count. Rows with a null id are dropped,
    extra columns are ignored and empty input returns no rows.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        its component) and ``kept`` (whether the document has that id).
    """
    texts = select_texts(documents)
    signatures = materialize(compute_signatures(texts, forest))
    by_digest = signatures.filter(col("n_shingles") > 0).groupBy("digest")
    with_canonical_id = skew_join(
        signatures, by_digest.agg(F.min("doc_id").alias("first")), ["digest"], "left"
    )
    deduplicated = with_canonical_id.filter(col("doc_id") == col("first"))

    exact_groups = with_canonical_id.select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("group")
    )
    return (
        relabel_nodes(
            exact_groups,
            "group",
            _cluster_candidates(find_candidates(deduplicated, forest), texts, forest),
            [],
        )
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min("group").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, forest: ForestConfig = DEFAULT_FOREST
) -> DataFrame:
    """Keep one row per component: the document with the smallest id, with all its columns."""
    return filter_documents_by_id(
        documents, find_near_duplicates(documents, forest).filter("kept")
    )


def near_copies(spark: SparkSession, source: Folder) -> DataFrame:
    """Cluster the documents table at a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, source, "documents"))


def _cluster_candidates(
    candidates: Candidates, texts: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Label each matched ``node`` with the smallest id in its connected ``component``.

    Each document's top-ranked candidate is verified first, which connects most of each cluster.
    The remaining pairs can only change the result if they span two components, and all such pairs
    are checked. Finally, an exact search covers unfinished roots that still span several components.
    """
    rank = (
        F.rank()
        .over(Window.partitionBy("doc_id").orderBy("distance", "other"))
        .alias("place")
    )
    pairs = materialize(candidates.pairs.distinct().select("doc_id", "other", rank))
    top_pairs = pairs.filter("place = 1")
    other_ids = pairs.select(col("other").alias("doc_id"))
    texts = materialize(
        _lookup_texts(union_by_name(top_pairs, other_ids, candidates.unfinished), texts)
    )

    components = _find_connected_components(
        _verify_pairs(_with_edge_columns(top_pairs), texts, forest)
    )
    components = _merge_components(components, pairs.filter("place > 1"), texts, forest)
    unresolved_docs = texts.join(
        _filter_multi_component_roots(candidates.unfinished, components), "doc_id"
    )
    fallback_pairs = find_cross_component_pairs(
        unresolved_docs, forest.shingle_words, forest.percent
    )
    components = _merge_components(components, fallback_pairs, texts, forest)
    drop_materialized(pairs, texts)

    min_ids = components.groupBy(col("component").alias("label")).agg(F.min("node"))
    return relabel_nodes(components, "component", min_ids.toDF("node", "component"), [])


def _with_edge_columns(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns({"src": col("doc_id"), "dst": col("other")})


def _merge_components(
    components: DataFrame, pairs: DataFrame, texts: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Merge ``components`` connected by ``pairs`` that meet the similarity threshold."""
    component_pairs = relabel_nodes(
        relabel_nodes(_with_edge_columns(pairs), "src", components, []),
        "dst",
        components,
        [],
    )
    links = materialize(
        _verify_pairs(component_pairs.filter("src != dst"), texts, forest)
    )
    if links.isEmpty():
        return components
    merged = _find_connected_components(links)
    # Previously unmatched nodes are implicit singletons, so they have no row in ``components`` yet.
    new_nodes = merged.join(components, "node", "left_anti")
    return replace_materialized(
        components,
        relabel_nodes(components, "component", merged, []).unionByName(new_nodes),
    )


def _filter_multi_component_roots(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``part`` (component id) for members of multi-component roots."""
    labelled = relabel_nodes(
        members.withColumn("part", col("doc_id")), "part", components, []
    )
    root_flags = labelled.groupBy("root").agg(
        (F.min("part") < F.max("part")).alias("divided")
    )
    unresolved = skew_join(
        labelled, root_flags.filter("divided"), ["root"], "left_semi"
    )
    return materialize(unresolved.select("doc_id", "part").distinct())


def _lookup_texts(lookup_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts for the ids in ``lookup_keys``.

    The ids are broadcast when there are few enough, to avoid shuffling the whole corpus.
    """
    ids = materialize(lookup_keys.select("doc_id").distinct())
    join_ids = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return texts.join(join_ids, "doc_id", "left_semi").distinct()


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in ``links`` with a representative node of its ``component``.

    Distributed graph contraction runs until at most :data:`MAX_LEFTOVER_LINKS` links remain. A
    single task then runs union-find on those, which saves a dozen nearly empty rounds.
    """
    labels, remaining_links = contract_graph(links, [], MAX_LEFTOVER_LINKS)
    final_labels = map_rows(
        remaining_links.select("src", "dst").coalesce(1),
        _run_union_find,
        "node long, component long",
    )
    return materialize(
        relabel_nodes(labels, "component", materialize(final_labels), [])
    )


def _run_union_find(links: Iterator[tuple]) -> Iterator[tuple]:
    parents: dict[int, int] = {}
    for src, dst in links:
        parents[_find_root(parents, src)] = _find_root(parents, dst)
    yield from ((node, _find_root(parents, node)) for node in parents)


def _find_root(parents: dict[int, int], node: int) -> int:
    while (parent := parents.get(node, node)) != node:
        parents[node], node = parents.get(parent, parent), parent
    return node


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Return ``src``-``dst`` links with the same connectivity as the pairs that meet the threshold.

    Each task skips pairs whose endpoints it has already connected, which avoids nearly all
    comparisons within a large cluster of near-duplicates.
    """
    # Join on the hub side while rows are narrow; comparisons then distribute evenly by ``doc_id``.
    with_other_text = skew_join(pairs, texts.toDF("other", "other_text"), ["other"])
    with_both_texts = skew_join(with_other_text, texts, ["doc_id"]).select(
        "src", "dst", "text", "other_text"
    )
    return map_rows(
        with_both_texts,
        partial(_verify_partition_pairs, forest=forest),
        "src long, dst long",
    )


def _verify_partition_pairs(
    pairs: Iterator[tuple], forest: ForestConfig
) -> Iterator[tuple]:
    @lru_cache(maxsize=4)
    def get_shingles(text: str) -> set:
        return shingles(split_words(text), forest.shingle_words)

    parents: dict[int, int] = {}
    for src, dst, *texts in pairs:
        src_root = _find_root(parents, src)
        dst_root = _find_root(parents, dst)
        if src_root == dst_root:
            continue
        left, right = map(get_shingles, texts)
        overlap = len(left & right)
        if overlap and 100 * overlap >= forest.percent * (
            len(left) + len(right) - overlap
        ):
            parents[src_root] = dst_root
            yield src, dst
