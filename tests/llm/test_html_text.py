"""Tests for HTML-to-text rendering against handwritten layouts. All markup is synthetic."""

import re
from html import unescape
from random import Random

import pytest

from rollbook.llm.corpus import read_table
from rollbook.llm.html_layout import render
from rollbook.llm.html_text import extract_text, page_texts
from rollbook.llm.html_tree import parse
from tests.llm.support import pages
from tests.support import rows_of

CASES = {
    "<h1>Top</h1><p>one\n  two<p>three<div>a</div><div>b</div>": "Top\n\none two\n\nthree\n\na\nb",
    "in<b>line</b> <i> words</i><br>next<br><br>last</p>end": "inline words\nnext\n\nlast\n\nend",
    "<p><b>bold<p>still</b> one<b><div>x</b>y</div>": "bold\n\nstill one\n\nxy",
    "<pre>\n a  b\n\n  c\n</pre>d": " a  b\n\n  c\n\nd",
    "1 < 2 &amp;&nbsp;&#x1F331; <a title='>'>x</a><!-- <p> --><b cut": "1 < 2 & 🌱 x",
    '<title>t</title><style>p{}</style><script>"</p>"</SCRIPT >shown': "shown",
    "<p hidden>a<p>b<span style='color: red; DISPLAY : none !important'>c</span>": "b",
    "<div style=visibility:hidden>a<i style='visibility: visible'>b</i></div>": "b",
    "<template><td>a</template><details><summary>b</summary>c</details><dialog>d": "b",
    "<svg><title/><desc>a</desc><path/></svg>b": "b",
    "<ul><li>a<li>b<br>c<ol start=9><li>d<li>e</ol><li>f": "- a\n- b\n  c\n  9. d\n  10. e\n- f",
    "<ol reversed><li>a<li hidden>b<li>c<li value=7>d": "3. a\n2. c\n7. d",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>a<p>b": "term\n  meaning\nnext\n\n  a\n\n  b",
    "<table><caption>Pets<tr><th>Name<th>Legs<tr><td>猫<td>4<tr><td>Spider<td>8</table>": (
        "Pets\nName   | Legs\n猫     | 4\nSpider | 8"
    ),
    "<table><td colspan=2>wide one<td rowspan=2>r<td>x<tr><td>a<td>b<td>y": (
        "wide one | r | x\na | b    |   | y"
    ),
    "<table>stray<td>a<br>bb<td><table><td>1<td>2<tr><td>3</table><td>z": (
        "stray\na  | 1 | 2 | z\nbb | 3"
    ),
}


@pytest.mark.parametrize("html", CASES)
def test_renders_expected_layout(html):
    assert render(parse(html)) == CASES[html]


def test_malformed_html_does_not_drop_or_duplicate_text():
    rng = Random(0)
    tags = (
        "a b br caption dd div h1 h2 li ol option p pre table tbody td th tr ul".split()
    )
    for _ in range(500):
        fragments = (
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>w{n};" for n in range(40)
        )
        word_ids = re.findall(r"w(\d+);", render(parse("".join(fragments))))
        assert sorted(map(int, word_ids)) == list(range(40))


@pytest.mark.parametrize(
    "markup", ["<div>", "<b>", "<ul><li>", "<table><td>", "</p></i>", "<x{}>"]
)
def test_deep_nesting_preserves_visible_text_and_omits_hidden_text(markup):
    html = "".join(f"{markup.format(n)}w " for n in range(5000))
    assert render(parse(f"{html}<p hidden>w")).count("w") == 5000


def test_sample_text_matches_body_characters(spark, sample):
    def strip_separators(text):
        return "".join(text.replace("-", "").split())

    expected = [
        (
            page_id,
            strip_separators(
                unescape(re.sub("<.*?>", "", html.partition("<body>")[2]))
            ),
        )
        for page_id, html in rows_of(
            read_table(spark, sample, "pages"), "page_id", "html"
        )
    ]
    assert [
        (page_id, strip_separators(text))
        for page_id, text, _ in rows_of(page_texts(spark, sample))
    ] == expected


def test_extract_text_handles_edge_cases(spark):
    bodies = [
        (0, None),
        (1, ""),
        (2, "<p>é"),
        (2, "<p>é"),
        (3, "long " * 10**6),
        (None, "no id"),
    ]
    result_df = extract_text(
        pages(spark, [(page_id, None, html) for page_id, html in bodies])
    )
    assert rows_of(result_df, "page_id", "n_chars") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (2, 1),
        (3, 4_999_999),
    ]
    assert extract_text(pages(spark, [])).collect() == []
