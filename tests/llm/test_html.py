"""Test that HTML text extraction follows browser layout. All inline markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.html_text import extract_text, render_html

CASES = {
    "blocks": (
        "<h1>A</h1>b <i>c</i>d<div>e</div><p>f\n  g<br>h<br><br>i",
        "A\n\nb cd\ne\n\nf g\nh\n\ni",
    ),
    "implied paragraphs": (
        "<p hidden>a<p><b>b<p>c<div>d</div></p>e",
        "b\n\nc\n\nd\n\ne",
    ),
    "headings": ("<h1>a</h2>b<h2 hidden>c<h3>d", "a\n\nb\n\nd"),
    "lists": (
        "x<ol start=9><li>a<li>b<br>c<ul><li>d<li hidden>e</ul><li value=3><ul><li>f</ol>y",
        "x\n\n9. a\n10. b\n    c\n    * d\n3. * f\n\ny",
    ),
    "empty item": ("<ul><li></ul>a", "a"),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "table": (
        "<table><caption>T<thead><th>name<th>n<tbody><tr><td>a<td>1000<td>x<tr><td><td>2</table>",
        "T\nname  n\na     1000  x\n      2",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<br>bb<td>c<tr><td>d<td>e<tr><td colspan=2>wide cell<td>f",
        "a  b       c\n   bb\n   d       e\nwide cell  f",
    ),
    "stray content": (
        "<table><tr><td>a</td>b<b>c<td hidden>x<td>d</table><td>e",
        "bc\na  d\n\ne",
    ),
    "layout table": (
        "<table><tr><td>a<td><table><tr><td>b<td>c</table></table>",
        "a\nb  c",
    ),
    "preformatted": ("<pre>\n a  <b>b</b>\n\n c</pre>d  e", " a  b\n\n c\n\nd e"),
    "raw text": (
        "<script>'</p><!--'</SCRIPT >a<textarea><b>&lt;</textarea><xmp>&lt;",
        "a\n<b><\n&lt;",
    ),
    "references": (
        "a&amp;b&nbsp;&#x41;&#0000000066;&copy &bogus; &#" + "9" * 5000,
        "a&b AB© &bogus; \ufffd",
    ),
    "comments": ("<!doctype x><?x?>a<!-- <p> -->b<!-->c < d <3<!-- e", "abc < d <3"),
    "attributes": ("<a title='>' href=a\"b>c</a><p class=\"open", "c"),
    "hidden": (
        "a<template><p>x</template><b style='DISPLAY : none'>x</b><dialog>x</dialog><noscript>x"
        "</noscript><svg><title>x</title><style/></svg>b<details>x<summary>c</summary>x</details>",
        "ab\nc",
    ),
    "visibility": (
        "<p style=visibility:hidden>x<b style=visibility:visible>a</b>x</p>b",
        "a\n\nb",
    ),
    "style rules": (
        "<style>@media print{i{display:none}} /*}*/ .ad,b#x{display:none} u{display:block}</style>"
        "<i>a</i><p class='big ad'>x</p><b id=x>x</b><u class=ad style=display:inline>b</u><u>c",
        "ab\nc",
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_renders_expected_text(case):
    html, expected = CASES[case]
    assert render_html(html)[1] == expected


TAGS = "p div b span a li ul ol dd h1 pre br select option svg html".split()
TAGS += "table tr td tbody caption colgroup".split()
TAG_TEMPLATES = ["<{}>", "</{}>", "<{} rowspan=3 colspan=2>"]


@given(st.lists(st.tuples(st.sampled_from(TAG_TEMPLATES), st.sampled_from(TAGS))))
@settings(deadline=None, max_examples=1000)
def test_malformed_markup_renders_each_word_exactly_once(tags):
    text = render_html(
        "".join(f"{fmt.format(tag)} w{i}w " for i, (fmt, tag) in enumerate(tags))
    )[1]
    assert all(text.count(f"w{i}w") == 1 for i in range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<b></p></i>", "<table><td>", "<a b='", "<!--"]
)
def test_deep_nesting_renders_within_time_limit(opening):
    start_time = time.process_time()
    assert render_html("start" + opening * 20_000 + "end")[1].startswith("start")
    assert time.process_time() - start_time < 10


def test_handles_null_empty_and_duplicate_pages(frame):
    rows = [(None, 1), ("", 2), *[("<title> A &amp;\nB</title>c", 3)] * 2]
    result = extract_text(frame("html string, text int", rows))
    assert result.columns == ["html", "text", "title"]
    assert [row[1:] for row in result.collect()] == [
        (None, None),
        ("", None),
        *[("c", "A & B")] * 2,
    ]
    assert extract_text(frame("html string", [])).count() == 0


def test_sample_page_text_includes_title_and_excludes_scripts_and_tags(
    spark, medium_data
):
    for page in queries.page_texts(spark, medium_data).collect():
        assert (
            page.title in page.text
            and "track(" not in page.text
            and "</" not in page.text
        )
