"""Test URL filtering against the reference SQL and brute-force rule matching."""

from random import Random

from rollbook.llm.corpus import read_table
from rollbook.llm.url_filter import (
    CRAWL_RULES,
    RULE_SCHEMA,
    apply_url_rules,
    url_verdicts,
)
from tests.llm.support import assert_matches_reference_sql, pages
from tests.support import rows_of, settings

# Synthetic URLs covering edge cases in rule matching.
URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://a.net?x=/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/a#b",
        "http://example.net/EN/",
        "http://badexample.net/en/",
    ),
    *(
        "http://example.net/en",
        "http://a.example.net:80/",
        "http://a.b.c.example.com/de/x?y",
    ),
    *("http://É.org/fr/\n", "http://.org/fr/", "http://a.org./fr/"),
    "http://a.com/?u=http://b.net/",
    f"http://{'a.' * 50_000}net/{'x' * 100_000}",
]


def test_sample_matches_reference_sql(spark, sample):
    pages_df = read_table(spark, sample, "pages")
    assert_matches_reference_sql(
        url_verdicts(spark, sample), "url_verdicts", pages=pages_df
    )


def test_edge_cases_match_reference_sql(spark):
    url_rows = [*enumerate(URLS), (7, URLS[7]), (None, URLS[7])]
    pages_df = pages(spark, [(page_id, url, None) for page_id, url in url_rows])
    ignored_rules = [("block", None, "/"), ("block", "", None), (None, "com", "/")]
    rules_df = spark.createDataFrame(
        [*CRAWL_RULES, *CRAWL_RULES, *ignored_rules], RULE_SCHEMA
    )
    assert_matches_reference_sql(
        apply_url_rules(pages_df, rules_df), "url_verdicts", pages=pages_df
    )


def test_nested_rules_across_range_partitions_match_brute_force(spark):
    rng = Random(0)

    def generate_url_parts(max_labels):
        host = ".".join(
            rng.choices(["a", "ab", "a-", "～", "𠀀"], k=rng.randint(1, max_labels))
        )
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randrange(4)))

    def find_longest_match(host, path):
        matches = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        return max(matches, default=(None, "neither"))[-2:]

    rules = [
        (rng.choice(["allow", "block"]), *generate_url_parts(3)) for _ in range(120)
    ]
    urls = [generate_url_parts(4) for _ in range(1000)] + [rules[0][1:]] * 500
    pages_df = pages(
        spark, [(n, "http://" + "".join(url), None) for n, url in enumerate(urls)]
    )
    with settings(spark, {"shuffle.partitions": 12}):
        result_df = apply_url_rules(
            pages_df, spark.createDataFrame(rules, RULE_SCHEMA), default="neither"
        )
        assert rows_of(result_df) == [
            (n, *url, *find_longest_match(*url)) for n, url in enumerate(urls)
        ]


def test_empty_pages_or_rules(spark):
    empty_rules_df = spark.createDataFrame([], RULE_SCHEMA)
    assert apply_url_rules(pages(spark, []), empty_rules_df).collect() == []
    single_page_df = pages(spark, [(1, "http://a.net/", None)])
    assert rows_of(apply_url_rules(single_page_df, empty_rules_df)) == [
        (1, "a.net", "/", None, "allow")
    ]
