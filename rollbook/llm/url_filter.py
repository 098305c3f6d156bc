"""URL allowlists and blocklists, applied with a sort-merge range join.

With the host's labels reversed, a rule's key is a prefix of every key it matches:
``example.net/en/`` becomes ``net.example.//en/`` and the whole domain ``net.example.``. A rule is
thus an interval of keys, and two intervals are either nested or disjoint. Rules and URLs are sorted
together, and a sweep maintains a stack of the open intervals, with the narrowest on top. Neither
side is broadcast, and a task holds only that stack in memory, so the lists can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    length,
    lit,
    nullif,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from rollbook.llm.corpus import (
    Folder,
    ascii_lower,
    identified,
    read_table,
    text_or_empty,
)
from rollbook.llm.ranges import KeyRanges
from rollbook.llm.workers import map_rows
from rollbook.operators.joins import union_by_name

ALLOW, BLOCK = "allow", "block"

# Default crawl rules as (verdict, host, path).
CRAWL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
RULE_SCHEMA = "verdict string, host string, path string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LONG_LIMIT = 2**63


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Assign each page the verdict of the longest rule matching its ``url``, or ``default``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains, ignoring ASCII
    case, if the URL's path starts with the rule's. An empty or null rule path matches every path.
    Ties in rule length go to the longer host, and then to the blocking rule. Rules
    without a host or verdict are ignored.

    The host is everything between the first ``://`` and the path, including any port. A null URL,
    or one without ``://``, has an empty host and path and matches no rule. Rows are deduplicated.
    Rows with a null id are dropped, other columns are ignored and an empty input returns no rows.

    Returns:
        ``page_id``, ``host``, ``path``, the matched ``rule`` as host and path, and the ``verdict``.
    """
    intervals = _build_rule_keys(rules)
    probes = _build_probe_keys(
        pages, [depth for (depth,) in intervals.select("depth").distinct().collect()]
    )
    # ``tie`` salts the key to avoid skew: even pages with the same URL spread over several ranges.
    ranges = KeyRanges.sample(union_by_name(probes, intervals), "key", "tie")

    first_range = ranges.number("key", lit(-_LONG_LIMIT))
    overlapping_ranges = explode(sequence(first_range, ranges.last_with_prefix("key")))
    merged = (
        union_by_name(
            probes.withColumn("range", ranges.number("key", "tie")),
            intervals.withColumn("range", overlapping_ranges),
        )
        .repartitionById(len(ranges), "range")
        .sortWithinPartitions(
            "key", asc_nulls_first("page_id"), col("verdict") == BLOCK
        )
        .select("key", "page_id", "host", "path", "verdict")
    )
    schema = "page_id long, host string, path string, rule_host string, rule string, verdict string"
    match_priority = struct(length("rule"), length("rule_host"), "rule", "verdict")
    return (
        map_rows(merged, _match_longest_prefix, schema)
        .groupBy("page_id", "host", "path")
        .agg(F.max(match_priority).alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def url_verdicts(spark: SparkSession, source: Folder) -> DataFrame:
    """Return every page's verdict under :data:`CRAWL_RULES`; unmatched pages are allowed."""
    rules = spark.createDataFrame(CRAWL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_table(spark, source, "pages"), rules)


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _build_prefix_key(labels: Column, path: Column) -> Column:
    """Build a key from dot-terminated labels, then a slash and the path if it is not null.

    The slash is a safe separator because no label can contain one.
    """
    return concat_ws("/", concat(array_join(labels, "."), lit(".")), path)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return the distinct valid rules with their ``key`` and host label count as ``depth``."""
    host = ascii_lower(col("host")).alias("host")
    return (
        rules.select("verdict", host, text_or_empty("path").alias("path"))
        .filter(isnotnull("verdict") & col("host").rlike(r"\A[^/]+\z"))
        .distinct()
        .withColumns(
            {
                "key": _build_prefix_key(
                    _reversed_host_labels(), nullif("path", lit(""))
                ),
                "tie": lit(0),
                "depth": size(_reversed_host_labels()),
            }
        )
    )


def _build_probe_keys(pages: DataFrame, depths: list[int]) -> DataFrame:
    """Explode each page into one ``key`` per host depth that has rules.

    Hosts are truncated to each depth, since subdomain labels would otherwise come between a rule's
    host and its path and break the prefix match.
    """
    parsed_urls = identified(pages, "page_id", "url").select(
        "page_id",
        ascii_lower(regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
        regexp_extract("url", _URL_PATTERN, 2).alias("path"),
    )
    keys = transform(
        lit(depths or [1]),
        lambda depth: _build_prefix_key(
            F.slice(_reversed_host_labels(), 1, depth), parsed_urls.path
        ),
    )
    return parsed_urls.select(
        "*",
        explode(array_distinct(keys)).alias("key"),
        xxhash64("page_id").alias("tie"),
    )


def _match_longest_prefix(rows: Iterator[tuple]) -> Iterator[tuple]:
    # Sentinel for "no matching rule": the empty key is a prefix of every key.
    rule_stack = [("", None, None, None)]
    for key, page_id, host, path, verdict in rows:
        while not key.startswith(rule_stack[-1][0]):
            rule_stack.pop()
        if page_id is None:
            rule_stack.append((key, host, host + path, verdict))
        else:
            yield page_id, host, path, *rule_stack[-1][1:]
