"""Extract visible text from web pages, formatted as a text browser would display it."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rollbook.llm.corpus import Folder, identified, read_table
from rollbook.llm.html_layout import render
from rollbook.llm.html_tree import parse
from rollbook.llm.workers import map_rows


def extract_text(pages: DataFrame) -> DataFrame:
    """Render each page's ``html`` as text, in one scan without a shuffle.

    All visible text is kept, including navigation and footers. Scripts, styles, the title, comments
    and elements hidden by an attribute or inline style are removed; style sheets are not applied.
    Missing start and end tags are inferred. Paragraphs and headings are separated by a blank line,
    list items get bullets or numbers with a hanging indent, preformatted text is preserved, and
    table cells are aligned in columns.

    Malformed markup is tolerated, and null or empty markup produces an empty string. Duplicate rows
    are preserved. Rows with a null id are dropped, extra columns are ignored and empty input
    returns no rows.

    Returns:
        ``page_id``, ``text`` and its length as ``n_chars``.
    """
    texts = map_rows(
        identified(pages, "page_id", "html"), _render_pages, "page_id long, text string"
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def page_texts(spark: SparkSession, source: Folder) -> DataFrame:
    """Read the ``pages`` table and extract each page's visible text."""
    return extract_text(read_table(spark, source, "pages"))


def _render_pages(pages: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, html in pages:
        yield page_id, render(parse(html))
