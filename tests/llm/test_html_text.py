"""Layout of small pages with missing tags, hidden parts, lists and tables."""

from __future__ import annotations

import time

import pytest

from feedlens.llm import html_text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, None), ("", ""), ("plain &amp; simple", "plain & simple"),
        ("<p>One<p>Two <b>bold</b>\n word<br>next", "One\n\nTwo bold word\nnext"),
        ("<title>no</title><body>a<script>x='</p>'</script><style>p{}</style><!-- no -->b", "ab"),
        ("<div hidden>no</div><div style='DISPLAY : none'>no<p>no</div><span style='visibility:hidden'>no</span>yes", "yes"),
        ("<ul><li>a<li>b<ol><li>x</li><li>y</ol><li>c</ul>after", "- a\n- b\n  1. x\n  2. y\n- c\n\nafter"),
        ("<table><tr><th>Name<th>Price<tr><td>Tea<td>3<tr><td>Long name<td>12</table>", "Name       Price\nTea        3\nLong name  12"),
        ("<table><td>a<td>b</table>end", "a  b\n\nend"),
        ("<table><tr><th colspan=2>Tea and more<th>Sum<tr><td>green<td>black<td>3</table>", "Tea and more  Sum\ngreen  black  3"),
        ("<table><tr><td rowspan='2'>Fes<td>2023<td>5<tr><td>2024<td>7<tr><td>Rabat<td colspan=x>2024</table>", "Fes    2023  5\n       2024  7\nRabat  2024"),
        ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d<td colspan=0>e</table>", "a  b\n   c\n   d  e"),
        ("<pre>a  b\n  c</pre>", "a  b\n  c"),
        ("<details><summary>More</summary>no</details><details open><summary>S</summary>t</details>", "More\n\nS\nt"),
        ("<b>un<i>closed</b> text</i> </nothing><td>cell", "unclosed text cell"),
        ("<svg><title>no</title><text>drawn</text></svg> <math><mi>x</mi><annotation>no</annotation></math>", "drawn x"),
        ("seen<!-- never closed <p>no", "seen"), ("seen <a href='x", "seen"), ("1 < 2 & 3", "1 < 2 & 3"),
        ("<p>a<table><tr><td>b</p>c</table>d", "a\n\nbc\n\nd"),
        ("<head><meta charset=x><body><h1>T</h1>x", "T\n\nx"),
        ("<head><title>T</title><p>Hello", "Hello"), ("<html><head>\n<style>p{}</style>\nHello <b>you</b>", "Hello you"),
        ("<head><noscript><p>no</p></noscript><meta name=a><script>no</script></head>yes", "yes"),
        ("<p style='backface-visibility:hidden'>a<p style='color:red;visibility: hidden'>no<p style='--display:none'>b", "a\n\nb"),
    ],
)
def test_pages(html, text):
    assert html_text.rendered(html) == text


def test_deep_and_long_pages_keep_all_words():
    deep = "<div>" * 20_000 + "bottom"
    assert html_text.rendered(deep) == "bottom"
    page = "<p>".join(f"word{i}" for i in range(30_000))
    assert html_text.rendered(page).split() == [f"word{i}" for i in range(30_000)]


@pytest.mark.parametrize(
    "page", ["<b><div>" * 20_000, "<p><table>" + "<b><div>" * 20_000, "x<!--" * 50_000, "<a " * 50_000, "</" * 50_000, "<![CDATA[" * 50_000, "word " * 400_000]
)
def test_odd_pages_take_linear_time(page):
    """Pages made up to be slow: with a cost that grows with the square of the length each would take minutes."""
    started = time.process_time()
    html_text.rendered(page)
    assert time.process_time() - started < 15


def test_text_of_layout_tables_grows_with_the_page():
    long = "word " * 10_000
    page = f"<table><tr><td>{long}<td>side" + "<tr><td>a<td>b" * 4000 + "<tr><td>longer<td>b</table>"
    text = html_text.rendered(page)
    assert len(text) < 2 * len(page)
    assert text.split() == [*long.split(), "side", *["a", "b"] * 4000, "longer", "b"]
    assert text.splitlines()[1] == "a       b"


def test_wide_and_tall_cells_take_room_in_proportion():
    page = "<table><tr>" + "<td rowspan=65534 colspan=1000>" + "w" * 60 + "<td rowspan=9999>b" * 200 + "<tr><td>a" * 20_000 + "<tr><td colspan=99999999999>c</table>"
    text = html_text.rendered(page)
    assert len(text) < 20 * len(page)
    assert text.split() == ["w" * 60, *"b" * 200, *"a" * 20_000, "c"]


def test_column(spark):
    rows = spark.createDataFrame([(1, "<p>a"), (2, None), (2, None)], "page_id long, html string")
    assert [r[0] for r in rows.select(html_text.visible_text(rows["html"])).collect()] == ["a", None, None]
