import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.llm.html_text import extract_text, page_text, page_texts


@pytest.mark.parametrize(("html", "text"), [
    ("<p>one<p>two <b>bold</b>\n text", "one\n\ntwo bold text"),
    ("<ul><li>a<li>b<ol><li>c</ol></ul>end", "- a\n- b\n  1. c\n\nend"),
    ("<table><tr><td>a<td>bb<tr><td>long<td>c</table>", "a     bb\nlong  c"),
    ("a<br>b<div>c</div>d", "a\nb\nc\nd"),
    ("<style>.x, #y{display:none}</style><i class='w x'>no</i><i id=y>no</i><i hidden>no</i>yes", "yes"),
    ("<div style='visibility:hidden'>no <p style='visibility:visible'>yes <i>too</i></p> no</div>end", "yes too\n\nend"),
    ("<div style='display:none'>no <p style='display:block;visibility:visible'>no</p></div>end", "end"),
    ("<div style='display: none'>no<p>no</div><script>'</p>'</script>1 &lt; 2 &amp; 3 < 4", "1 < 2 & 3 < 4"),
    ("<pre>a\n  b</pre>c", "a\n  b\n\nc"),
    ("<h1>T</h1><p>x<!-- <p>no -->y</p></b>z", "T\n\nxy\n\nz"),
    ("<td>loose</td><li>item", "loose\n- item"), ("", ""), (None, ""), ("<", "<"), ("<a title='>'>x</a>", "x"),
    ("<table><tr><td colspan=2>both<td>c<tr><td>one<td>two<td>three</table>", "both      c\none  two  three"),
    ("<ol start=5><li>a<li>b</ol>", "5. a\n6. b"), ("a<p class=x\" >b</p> c", "a\n\nb\n\nc"), ("x<!-- <b>never closed", "x"), ("<b>x</b><!-- open", "x"),
])
def test_layout(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize(("css", "seen"), [
    ("@media print {.x {display:none}}", True), ("@media screen {.x {display:none}}", False),
    ("@media (max-width: 600px) {.x {display:none}} p {color:red}", True), ("@media only screen and (min-width:40em) {.x{display:none}}", False),
    ("@media (400px <= width <= 700px) {.x{display:none}}", True), ("@media not print {.x{display:none}}", False),
    ("@media print, screen {b{margin:0} .x{display:none}}", False), ("@media print {b{margin:0}} .x{display:none}", False),
    (".x{display:none} .x{display:block}", True), (".x{display:block} .x{display:none}", False),
    (".x{display:none!important} .x{display:block}", False), (".x{display:none} #y{display:block}", True),
    ("#y{visibility:hidden} .x{visibility:visible}", False), ("/* .x{display:none} */ .x{backface-visibility:hidden}", True),
    (".x{display:none} @media print{.x{display:block}}", False), ("@supports (display:grid){.x{display:none}}", False),
])
def test_style_rules_hold_as_on_a_screen(css, seen):
    assert page_text(f"<style>{css}</style><i class=x id=y>text</i>") == "text" * seen
    assert page_text(f"<style media=print>{css}</style><i class=x id=y>text</i>") == "text"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("<p> </p> <table> <tr> <td> </table> <ul> <li> </ul> <pre> <br> <div> </div> a b &lt; < > \" ' <dl> <dd>".split()), max_size=30))
def test_no_markup_breaks_it_and_all_letters_stay(parts):
    html = " ".join(parts)
    expected = re.sub("[^ab]", "", re.sub("<[a-z/]+>", "", html))
    if not set("\"'") & set(html) and not re.search("< [^<]*>", html):
        assert re.sub("[^ab]", "", page_text(unescape(html))) == expected
    page_text(html)


@pytest.mark.parametrize("part", ["<a", "<a ", "<a \"", "<p '\" >", "<!", "<!--", "</", "<div>", "<p><b>", "</b>", "<li><ul>", "<td>", "<table>", "<b><table><td><div></b>", "<dd><dl>",
                                  "<title>", "< ", "<style>", "<td colspan=999>x"])
def test_long_pages_of_broken_markup_take_seconds(part):
    html = part * (300_000 // len(part))
    for page in (html, html + ">", "<b>" + html + "\">"):
        started = time.process_time()
        text = page_text(page)
        assert time.process_time() - started < 20 and len(text) < 10 * len(page)


def test_a_long_cell_does_not_widen_all_rows():
    page = "<table><tr><td>" + "long " * 10_000 + "<td>a" + "<tr><td>x<td>b" * 1000 + "</table>"
    assert len(page_text(page)) < 2 * len(page) and page_text(page).endswith("\nx  b")


def test_odd_rows(spark):
    rows = [(1, "<p>x"), (1, "<p>x"), (2, None), (None, "<b>" * 5000 + "deep"), (3, "<p>" + "w " * 100_000)]
    pages = spark.createDataFrame([(i, h, "t") for i, h in rows], "page_id bigint, html string, text string")
    got = {(r.page_id, len(r.text)) for r in extract_text(pages).collect()}
    assert got == {(1, 1), (2, 0), (None, 4), (3, 199_999)}
    assert extract_text(pages.limit(0)).count() == 0


def test_pages_keep_their_paragraphs(spark, tables_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{tables_dir}/pages.parquet").collect()}
    rows = page_texts(spark, tables_dir).collect()
    assert len(rows) == len(pages)
    for r in rows[:100]:
        for paragraph in re.findall("<p>([^<]+)</p>", pages[r.page_id]):
            assert " ".join(unescape(paragraph).split()) in r.text
        assert "track(" not in r.text
