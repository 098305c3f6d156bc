"""Test the generic operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, expr, floor, row_number

from rollbook.definitions import load_query_sql
from rollbook.insights import classmates
from rollbook.operators.calendars import (
    bit_mask,
    build_calendar_bitmaps,
    find_first_set_bit,
    to_bit_string,
    word_index,
)
from rollbook.operators.graphs import connected_components, page_rank, find_roots
from rollbook.operators.joins import skew_join
from rollbook.operators.overlaps import Overlaps
from rollbook.operators.ranking import add_row_number
from rollbook.operators.sequences import (
    pair_consecutive_rows,
    make_intervals_disjoint,
    repeat_rows,
)
from rollbook.storage.scratch import materialize
from tests.support import assert_equals_sql, get_physical_plan, rows_of, settings


@pytest.mark.parametrize("within", [["key"], []])
def test_add_row_number_matches_window_across_partitions(spark, within):
    rng = Random(0)
    keys = ["a", "a", "a", "b", None]
    values = [(rng.choice(keys), rng.choice([None, 1, 1, n])) for n in range(600)]
    df = spark.createDataFrame(values, "key string, value int")
    order_by = [desc("value"), "key"]
    with settings(
        spark, {"adaptive.coalescePartitions.enabled": False, "shuffle.partitions": 11}
    ):
        numbered_df = add_row_number(df, within, order_by, "n")
    window = Window.partitionBy(*within).orderBy(*order_by)
    assert rows_of(numbered_df) == rows_of(
        df.withColumn("n", row_number().over(window))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    left = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, x int"
    )
    right = spark.createDataFrame(
        [("a", 5), ("a", 6), ("c", 7), (None, 8)], "key string, y int"
    )
    assert rows_of(skew_join(left, right, ["key"], how)) == rows_of(
        left.join(right, "key", how)
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint and int"):
        skew_join(spark.range(1), spark.sql("SELECT 0 AS id"), ["id"])


def test_only_small_tables_are_broadcast(spark):
    facts_df = spark.range(100_000)
    small_df, large_df = (
        materialize(facts_df.filter(f"id < {n}").distinct()) for n in (5, 100_000)
    )
    with settings(spark, {"autoBroadcastJoinThreshold": "16k"}):
        assert "Broadcast" in get_physical_plan(skew_join(facts_df, small_df, ["id"]))
        assert "Broadcast" not in get_physical_plan(
            skew_join(facts_df, large_df, ["id"])
        )


def test_consecutive_rows_are_paired_across_periods(spark):
    times = {"a": [1, 2, 9, 10, 35, 36], "b": [4], "c": [3, 50]}
    df = spark.createDataFrame(
        [(k, t) for k in times for t in times[k]], "key string, t int"
    )
    pairs_df = pair_consecutive_rows(df, ["key"], ["t"], floor(col("t") / 10))
    expected = [(key, *pair) for key in times for pair in pairwise(times[key])]
    assert rows_of(pairs_df, "key", "earlier.t", "later.t") == expected


def test_disjoint_intervals_cover_each_number_once(spark):
    rng = Random(0)
    starts = [(rng.randrange(5), rng.randrange(60)) for _ in range(80)]
    intervals = [(key, first, first + rng.randint(-2, 6)) for key, first in starts]
    df = spark.createDataFrame(
        [*intervals, (0, None, 99)], "key int, first int, last int"
    )

    def expand_intervals(spans):
        return [(key, n) for key, first, last in spans for n in range(first, last + 1)]

    disjoint_intervals = rows_of(make_intervals_disjoint(df, ["key"], "first", "last"))
    assert expand_intervals(disjoint_intervals) == sorted(
        set(expand_intervals(intervals))
    )


def test_repeat_rows_across_chunks(spark):
    df = spark.createDataFrame(
        [(n, n) for n in (None, 0, 1, 3, 4, 10)], "n int, copies int"
    )
    repeated_rows = rows_of(repeat_rows(df, "copies", chunk=3))
    assert Counter(n for (n,) in repeated_rows) == {1: 1, 3: 3, 4: 4, 10: 10}


def test_calendar_bitmaps_preserve_all_positions(spark):
    positions = [63, 125, 126, 126, 500]
    df = spark.createDataFrame([("a", n) for n in positions], "key string, n int")
    masks_df = df.select("key", word_index(col("n")), bit_mask(col("n")).alias("bits"))
    bitmaps_df = build_calendar_bitmaps(masks_df, ["key"], "bits")
    calendar = col("calendar")

    ((bit_string, offset),) = rows_of(bitmaps_df, *to_bit_string(calendar, "bits"))
    assert {offset + n for n, bit in enumerate(bit_string) if bit == "1"} == set(
        positions
    )

    queries_df = bitmaps_df.withColumn("since", expr("explode(sequence(0, 600))"))
    assert rows_of(
        queries_df, "since", find_first_set_bit(calendar, "bits", col("since"))
    ) == [
        (since, next((n for n in positions if n >= since), None))
        for since in range(601)
    ]


def test_connected_components_on_long_path_star_and_cycles(spark):
    edges = [("x", n, n + 1) for n in range(60)] + [("y", 0, n) for n in range(1, 9)]
    edges += [("x", 100, 101), ("x", 101, 100), ("x", 200, 200)]
    edges_df = spark.createDataFrame(edges, "scope string, src int, dst int")
    components = defaultdict(list)
    labels_df = connected_components(edges_df, ["scope"])
    for scope, label, node in rows_of(labels_df, "scope", "component", "node"):
        components[scope, label].append(node)
    assert list(components.values()) == [[*range(61)], [100, 101], [200], [*range(9)]]


def test_find_roots_on_deep_chain(spark):
    forest = [(n, n - 1 if n % 40 else None) for n in range(45)]
    roots = find_roots(spark.createDataFrame(forest, "node int, parent int"), scope=[])
    assert rows_of(roots, "node", "root", "depth") == [
        (n, n - n % 40, n % 40) for n in range(45)
    ]


def test_page_rank_with_dangling_node(spark):
    weights = {("a", "pool"): 3, ("a", ""): 1, ("pool", "a"): 1, ("d", "a"): 2}
    out_weights = {"a": 4, "pool": 1, "d": 2}
    scores = dict.fromkeys(["a", "pool", "", "d"], 1 / 4)
    for _ in range(3):
        contributions = dict.fromkeys(scores, scores[""] / 4)
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {node: 0.2 / 4 + 0.8 * contributions[node] for node in scores}

    edges = [("x", *edge, weight) for edge, weight in weights.items()]
    edges_df = spark.createDataFrame(
        edges, "scope string, src string, dst string, weight int"
    )
    ranks_df = page_rank(edges_df, ["scope"], iterations=3, damping=0.8)
    assert dict(rows_of(ranks_df, "node", "score")) == pytest.approx(scores)


def make_overlapping_groups(spark, crowd_size, sizes):
    """Build random groups from a pool of 30 members.

    Return their Overlaps and the brute-force count of groups shared by each pair of members.
    """
    rng = Random(crowd_size)
    groups = [rng.sample(range(30), size) for size in sizes]
    shared_counts = defaultdict(Counter)
    for members in groups:
        for member, other in permutations(members, 2):
            shared_counts[member][other] += 1
    memberships = [
        ("x", n, member) for n, members in enumerate(groups) for member in members
    ]
    memberships_df = spark.createDataFrame(
        memberships, "scope string, group int, member int"
    )
    return Overlaps(memberships_df, ["scope"], crowd_size), shared_counts


MIXED_SIZES = (1, 2, 2, 3, 5, 6, 6, 7, 9, 12, 20)
SIZES_WITH_FULL_GROUP = (30, 2, 3, 3, *[4, 5, 6] * 4)


@pytest.mark.parametrize(
    ("crowd_size", "sizes"),
    [(1, MIXED_SIZES), (6, MIXED_SIZES), (3, SIZES_WITH_FULL_GROUP)],
)
def test_closest_partner_is_exact_for_large_groups(spark, crowd_size, sizes):
    overlaps, shared_counts = make_overlapping_groups(spark, crowd_size, sizes)
    assert rows_of(overlaps.closest(), "member", "partners", "closest", "shared") == [
        (
            member,
            len(partners),
            *min(partners.items(), key=lambda item: (-item[1], item[0])),
        )
        for member, partners in sorted(shared_counts.items())
    ]


@pytest.mark.parametrize("min_shared", [1, 3])
def test_graph_is_exact_when_one_group_contains_all_members(spark, min_shared):
    overlaps, shared_counts = make_overlapping_groups(spark, 3, SIZES_WITH_FULL_GROUP)
    expected = [
        (a, b)
        for a in shared_counts
        for b, n in shared_counts[a].items()
        if n >= min_shared
    ]

    def find_components(edges):
        components = {member: {member} for member in range(30)}
        for a, b in edges:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
        return components

    edges_df, degrees_df = overlaps.graph(min_shared)
    assert dict(rows_of(degrees_df, "member", "partners")) == Counter(
        src for src, _ in expected
    )
    assert find_components(rows_of(edges_df, "member", "other")) == find_components(
        expected
    )


@pytest.mark.parametrize(
    ("query", "crowd_size"),
    [
        (classmates.student_closest_classmate, 4),
        (classmates.study_circles, 4),
        (classmates.class_progression_chains, 2),
    ],
)
def test_large_group_threshold_does_not_change_results(spark, messy, query, crowd_size):
    result = query(spark, messy, crowd_size=crowd_size).toArrow()
    assert_equals_sql(result, load_query_sql(query.__name__), messy)
