"""Helpers for building small test corpora. All text is synthetic."""

import os
from functools import cache
from pathlib import Path
from string import ascii_lowercase

import duckdb
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rollbook.definitions import load_query_sql
from rollbook.llm.tokens import DEFAULT_VOCABULARY

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    count hash host ids keep_id kept key kind length other path place position range row salt score
    start words _route
""".split()


def table(spark, schema, rows):
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    return table(spark, "doc_id long, text string", rows)


def pages(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


def words(rng, count):
    """Generate random words, nearly all of them distinct."""
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8))) for _ in range(count)
    ]


def random_text(rng, num_sentences):
    """Generate sentences of random words."""
    lengths = (rng.randint(4, 15) for _ in range(num_sentences))
    return " ".join(
        f"{' '.join(words(rng, length)).capitalize()}." for length in lengths
    )


def tokenizer_file(name=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def _tokenizer(name):
    return Tokenizer.from_file(str(tokenizer_file(name)))


def reference_token_ids(text, name=DEFAULT_VOCABULARY):
    """Return the token IDs of ``text`` from a single direct tokenizer call."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_sql(result_df, name, **tables):
    """Assert that ``result_df`` has the schema and rows of SQL query ``name`` run on ``tables``."""
    connection = duckdb.connect()
    for view, df in tables.items():
        connection.register(view, df.toArrow())
    actual = connection.from_arrow(result_df.toArrow())
    expected = connection.sql(load_query_sql(name))
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert actual.order("ALL").fetchall() == expected.order("ALL").fetchall()
