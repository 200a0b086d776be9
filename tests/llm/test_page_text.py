"""Text of pages with rich or broken markup. All pages are made up."""

import time

import pytest

from contrail.llm.page_text import extract_plain_text, extract_text, parsed, plain_text, visible_text

COLUMNS = "page_id bigint, url string, html string, text string, ids int"


@pytest.mark.parametrize("html, text", [
    ("<ul><li>a<li>b</ul><table><tr><td><p>c<p>d<td>e</table>", "a\nb\nc\nd\te"),
    ("<head><title>T</title>hello", "hello"),
    ("<head><title>T</title><b>bold</b> text", "bold text"),
    ("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b></div>", "yes"),
    ("<div style='display:none'>no<b style='visibility: visible'>no</b></div>x", "x"),
    ("<p hidden>no<p style='display:none; display:block'>yes", "yes"),
    ("<select><option>A<option>B</select><svg><text>s</text></svg> <math><mi>m</mi></math>", "A\nB\ns m"),
    ("<table><tr><td>a<td><td>c<tr><td> <td></table>", "a\t\tc"),
    ("<pre>a  b\n\n  c</pre>x \n y<br>z", "a  b\nc\nx y\nz"),
    ("<table><tr><td><table><tr><td>i<td>j</table><td>k</table>", "i\tj\tk"),
    ("<img alt='no'><script>no</script><noscript>yes</noscript> É &amp; é", "yes É & é"),
    ("a<span style='display:block'>b</span>c", "a\nb\nc"), ("", ""), ("</b></td>", ""),
])
def test_plain_text(html, text):
    assert plain_text(parsed(html)) == text


def test_cells_keep_their_lines_in_columns():
    assert visible_text("<table><tr><td><p>one<p>two<td>x<tr><td>three<td>y</table>") == "one    x\ntwo\nthree  y"


def test_stray_end_tags_cost_nothing():
    page = "<table><td><i><table><td>" + "<b>" * 50_000 + "</i>" * 150_000 + "text"
    start = time.time()
    assert visible_text(page) == plain_text(parsed(page)) == "text"
    assert time.time() - start < 30


def test_tables_of_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a", "x", 1), (1, "u", "<p>a", "x", 1), (None, None, None, None, None), (2, None, "", None, None)], COLUMNS)
    assert sorted((r.page_id or 0, r.text) for r in extract_plain_text(pages).where("text IS NOT NULL").collect()) == [(1, "a"), (1, "a"), (2, "")]
    assert extract_plain_text(pages).where("text IS NULL").count() == 1
    empty = spark.createDataFrame([], COLUMNS)
    assert extract_plain_text(empty).collect() == extract_text(empty).collect() == []
