"""Test the exact cross-component search against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

from rollbook.llm.prefix_filter import find_cross_component_pairs
from tests.llm.support import table, words
from tests.support import rows_of


def find_pairs(spark, rows, shingle_words):
    members_df = table(spark, "doc_id long, part long, text string", rows)
    return {
        frozenset(pair)
        for pair in rows_of(find_cross_component_pairs(members_df, shingle_words, 75))
    }


def test_candidates_include_all_similar_cross_component_pairs(spark):
    rng = Random(0)
    vocabulary = words(rng, 14)
    word_sets = [
        set(rng.sample(vocabulary, n % 13) + words(rng, n % 3 // 2)) for n in range(450)
    ]
    rows = [
        (n, n % 40, " ".join(sorted(word_set))) for n, word_set in enumerate(word_sets)
    ]
    similar_pairs = {
        frozenset((a, b))
        for (a, left), (b, right) in combinations(enumerate(word_sets), 2)
        if a % 40 != b % 40
        and left
        and 100 * len(left & right) >= 75 * len(left | right)
    }
    candidate_pairs = find_pairs(spark, rows, shingle_words=1)
    assert len(similar_pairs) > 500 and similar_pairs <= candidate_pairs
    assert all(a % 40 != b % 40 for a, b in candidate_pairs)


def test_large_component_and_common_passage_produce_no_candidates(spark):
    rng = Random(0)
    passage = words(rng, 100)
    component_rows = [(n, 0, " ".join(passage + words(rng, 3))) for n in range(500)]
    singleton_rows = [
        (n, n, " ".join(passage + words(rng, 30))) for n in range(500, 1000)
    ]
    assert find_pairs(spark, component_rows + singleton_rows, shingle_words=5) == set()


def test_texts_with_duplicate_ids_are_searched_separately(spark):
    rng = Random(0)
    prefix = words(rng, 40)
    first = words(rng, 40)
    second = words(rng, 40)
    texts = [(1, first), (1, second), (2, first), (3, second), (4, words(rng, 40))]
    rows = [(n, n, " ".join(prefix + body + words(rng, 2))) for n, body in texts]
    assert find_pairs(spark, rows, shingle_words=5) == {
        frozenset((1, 2)),
        frozenset((1, 3)),
    }
