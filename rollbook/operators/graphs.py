"""Iterative graph algorithms implemented with joins and aggregations.

Node ids are local to the ``scope`` columns, and all scopes are processed together. No scope,
component or neighbourhood is ever collected into one task. Intermediate results are materialized
in scratch storage to truncate lineage, so losing an executor only recomputes the current step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    substr,
    when,
    xxhash64,
)

from rollbook.operators.joins import skew_join, union_by_name
from rollbook.storage.scratch import materialize, replace_materialized

ITERATIONS_PER_PLAN = 7


def symmetrise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions, in a single pass."""
    directions = array(
        struct(src_col, dst_col),
        struct(col(dst_col).alias(src_col), col(src_col).alias(dst_col)),
    )
    other_cols = [
        column for column in edges.columns if column not in (src_col, dst_col)
    ]
    return edges.select(*other_cols, inline(directions))


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each ``node`` of the undirected edges ``src``-``dst`` with its ``component``.

    The label is one of the component's nodes.
    """
    return contract_graph(edges, scope, max_edges=0)[0]


def contract_graph(
    edges: DataFrame, scope: Sequence[str], max_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Merge connected nodes until at most ``max_edges`` edges remain.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into the neighbour with the smallest hash. The graph shrinks
    by a constant factor per iteration regardless of its diameter, and finished components drop out.

    Returns:
        A mapping from each ``node`` to its ``component``, and the edges between components.
    """
    edges = materialize(edges.select(*scope, "src", "dst"))
    mappings: list[DataFrame] = []
    while not mappings or edges.count() > max_edges:
        mappings.append(
            materialize(_merge_into_neighbours(edges, scope, salt=len(mappings)))
        )
        merged = relabel_nodes(
            relabel_nodes(edges, "src", mappings[-1], scope), "dst", mappings[-1], scope
        )
        remaining = merged.filter(col("src") != col("dst")).withColumns(
            {"src": least("src", "dst"), "dst": greatest("src", "dst")}
        )
        edges = replace_materialized(edges, remaining.distinct())

    # Later mappings are smaller, so compose them in reverse order.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = relabel_nodes(mapping, "component", labels, scope)
    return labels, edges


def _merge_into_neighbours(
    edges: DataFrame, scope: Sequence[str], salt: int
) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(salt)).alias("draw"), col(node_col).alias("node")
        )

    representative = least(F.min(build_sort_key("dst")), build_sort_key("src"))["node"]
    return (
        symmetrise_edges(edges, "src", "dst")
        .groupBy("src", *scope)
        .agg(representative.alias("component"))
        .withColumnRenamed("src", "node")
    )


def relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, if it has one."""
    lookup = labels.select(
        *scope, col("node").alias(column), col("component").alias("_label")
    )
    return (
        skew_join(df, lookup, [column, *scope], "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def find_roots(forest: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add each ``node``'s ``root`` and ``depth`` by following the ``parent`` column.

    A root's parent is null, every other parent must be a node, and there must be no cycles. Uses
    pointer jumping, so a chain of length ``n`` takes about ``log2(n)`` iterations.
    """
    paths = materialize(
        forest.select(
            "*",
            coalesce("parent", "node").alias("root"),
            isnotnull("parent").cast("int").alias("depth"),
            isnotnull("parent").alias("_open"),
        )
    )
    while not paths.filter("_open").isEmpty():
        next_hop = struct("root", "depth", "_open").alias("_onward")
        ancestors = paths.select(*scope, col("node").alias("root"), next_hop)
        extended = skew_join(paths.filter("_open"), ancestors, ["root", *scope]).select(
            *forest.columns,
            "_onward.root",
            (col("depth") + col("_onward.depth")).alias("depth"),
            "_onward._open",
        )
        paths = replace_materialized(
            paths, extended.unionByName(paths.filter(~col("_open")))
        )
    return paths.drop("_open")


def page_rank(
    edges: DataFrame, scope: Sequence[str], iterations: int, damping: float
) -> DataFrame:
    """Return each ``node``'s ``score`` after a fixed number of weighted PageRank iterations.

    ``edges`` must contain distinct ``src``-``dst`` pairs with a positive ``weight``, and is read
    several times. Scores are initialised uniformly and sum to 1 in each scope. A dangling node
    (one without outgoing edges) distributes its score across its whole scope.
    """
    transitions = materialize(_build_transitions(edges, scope, damping))
    # Start with all mass on the teleport node; one extra iteration yields uniform initial scores.
    scores = (
        edges.select(*scope)
        .distinct()
        .select("*", _teleport_node("src"), lit(1.0).alias("score"))
    )
    for iteration in range(1, iterations + 2):
        scores = (
            skew_join(transitions, scores, ["src", *scope])
            .groupBy("dst", *scope)
            .agg(F.sum(col("score") * col("share")).alias("score"))
            .withColumnRenamed("dst", "src")
        )
        if iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    node = substr("src", lit(len(_NODE_PREFIX) + 1)).alias("node")
    return scores.filter(col("src").startswith(_NODE_PREFIX)).select(
        *scope, node, "score"
    )


# Prefix real node ids so that they cannot collide with the teleport node.
_NODE_PREFIX = "#"


def _teleport_node(name: str) -> Column:
    return lit("pool").alias(name)


def _build_transitions(
    edges: DataFrame, scope: Sequence[str], damping: float
) -> DataFrame:
    """Build the transition matrix: the ``share`` of its score each ``src`` passes to each ``dst``.

    Uniformly distributed score is routed through one virtual teleport node per scope. That node
    is updated one iteration ahead: each contribution to a node also sends the teleport node the
    fraction that the recipient will redistribute. Each iteration is then a single join and sum,
    with no separate total per scope.
    """
    edges = edges.withColumns(
        {column: concat(lit(_NODE_PREFIX), column) for column in ("src", "dst")}
    )
    nodes = materialize(
        union_by_name(edges.drop("dst"), edges.select(*scope, col("dst").alias("src")))
        .groupBy("src", *scope)
        .agg(F.sum("weight").alias("outflow"))
    )
    teleport_prob = when(isnull("outflow"), 1.0).otherwise(1 - damping)
    dst_nodes = nodes.select(
        *scope, col("src").alias("dst"), teleport_prob.alias("spread")
    )

    direct_edges = skew_join(
        skew_join(edges, nodes, ["src", *scope]), dst_nodes, ["dst", *scope]
    )
    teleport_edges = skew_join(dst_nodes, nodes.groupBy(*scope).count(), scope).select(
        "*", _teleport_node("src")
    )
    transitions = union_by_name(
        direct_edges.withColumn("share", damping * col("weight") / col("outflow")),
        teleport_edges.withColumn("share", 1 / col("count")),
    )
    teleport_share = struct(
        _teleport_node("dst"), (col("share") * col("spread")).alias("share")
    )
    return (
        transitions.select(
            *scope, "src", inline(array(struct("dst", "share"), teleport_share))
        )
        .groupBy("src", "dst", *scope)
        .agg(F.sum("share").alias("share"))
    )
