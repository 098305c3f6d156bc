"""Test near-duplicate detection against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

from rollbook.llm.corpus import read_table, select_texts
from rollbook.llm.lsh_forest import ForestConfig, find_candidates, compute_signatures
from rollbook.llm.near_dedup import find_near_duplicates, near_copies
from tests.llm.support import documents, words
from tests.support import rows_of, settings


def brute_force_dedup(texts):
    shingles = {}
    for doc_id, text in texts:
        tokens = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        shingles[doc_id] = {
            " ".join(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))
        } - {""}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = 0 if b in clusters[a] else len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n]))
        for n in sorted(shingles)
    ]


def apply_random_edits(rng, original, num_edits):
    replacements = dict(
        zip(rng.sample(range(len(original)), num_edits), words(rng, num_edits))
    )
    return [replacements.get(index, word) for index, word in enumerate(original)]


def test_sample_matches_brute_force(spark, sample):
    texts = rows_of(read_table(spark, sample, "documents"), "doc_id", "text")
    assert rows_of(near_copies(spark, sample)) == brute_force_dedup(texts)


def test_large_clusters_chains_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("rollbook.llm.near_dedup.MAX_LEFTOVER_LINKS", 10)
    rng = Random(0)
    base_doc, passage, boundary_doc, long_doc = (
        words(rng, count) for count in (150, 60, 104, 60_000)
    )
    chain = [words(rng, 150)]
    while len(chain) < 25:
        chain.append(apply_random_edits(rng, chain[-1], 3))
    word_lists = [
        *(apply_random_edits(rng, base_doc, rng.randint(1, 6)) for _ in range(400)),
        *[base_doc] * 50,
        *(passage + words(rng, rng.randint(30, 80)) for _ in range(150)),
        *chain,
        # The second document is exactly at the similarity threshold; the third is just below it.
        *(boundary_doc, boundary_doc[:79], boundary_doc[-78:]),
        *(
            long_doc,
            apply_random_edits(rng, long_doc, 100),
            long_doc[:30_000] + words(rng, 30_000),
        ),
    ]
    texts = [
        None,
        "",
        " \n",
        "",
        "a b",
        "A\vb ",
        "b a",
        "É",
        "é",
        "a\xa0b",
        "x " * 5,
        "x " * 9,
    ]
    texts += map(" ".join, word_lists)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = find_near_duplicates(
        documents(spark, [*rows, *rows[:20], (None, "a b")])
    )
    assert rows_of(result_df) == brute_force_dedup(rows)


def find_forest_pairs(spark, rows, forest):
    signatures_df = compute_signatures(select_texts(documents(spark, rows)), forest)
    return rows_of(find_candidates(signatures_df, forest).pairs.distinct())


def test_finds_duplicates_missed_by_lsh_regions_and_hubs(spark):
    rng = Random(0)
    template = words(rng, 200)
    # A shared template makes all documents 71% similar. Each duplicate pair shares seven more
    # words, just enough to reach the threshold.
    prefixes = [template + words(rng, 7) for _ in range(200)]
    rows = [(n, " ".join(prefixes[n // 2] + words(rng, 33))) for n in range(400)]
    forest = ForestConfig(region_size=4)
    assert (
        sum(
            left // 2 == right // 2
            for left, right, _ in find_forest_pairs(spark, rows, forest)
        )
        < 200
    )
    result_df = find_near_duplicates(documents(spark, rows), forest)
    assert rows_of(result_df) == brute_force_dedup(rows)
    assert result_df.filter("kept").count() == 200


def test_duplicates_are_independent_of_partition_boundaries(spark):
    original = words(Random(0), 104)
    rows = [(1, " ".join(original)), (2, " ".join(original[:79]))]
    # Put each of the eight labels in its own partition.
    with settings(
        spark, {"shuffle.partitions": 8, "adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = find_near_duplicates(
            documents(spark, rows), ForestConfig(trees=4, min_depth=1)
        )
        assert rows_of(result_df) == brute_force_dedup(rows)


def find_member_pairs(spark, cluster_size, forest):
    rng = Random(0)
    base_doc = words(rng, 150)
    rows = [
        (n, " ".join(apply_random_edits(rng, base_doc, 1))) for n in range(cluster_size)
    ]
    return find_forest_pairs(spark, rows, forest)


def test_candidate_count_scales_linearly_with_cluster_size(spark):
    forest = ForestConfig(trees=4, region_size=8)
    assert len(find_member_pairs(spark, 2000, forest)) < 2.5 * len(
        find_member_pairs(spark, 1000, forest)
    )


def test_candidates_are_independent_of_arrow_batch_boundaries(spark):
    forest = ForestConfig(trees=2, region_size=8)
    with settings(spark, {"shuffle.partitions": 1}):
        expected = find_member_pairs(spark, 200, forest)
        with settings(spark, {"execution.arrow.maxRecordsPerBatch": 5}):
            assert find_member_pairs(spark, 200, forest) == expected


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
