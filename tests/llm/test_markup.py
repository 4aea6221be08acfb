from __future__ import annotations

import html
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.markup import render, visible_text


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("plain &lt;b&gt; text", "plain <b> text"),
        ("<p>one<p>two <b>bo</b>ld\n line", "one\n\ntwo bold line"),
        ("<div>a</div><div>b</div>c", "a\nb\nc"),
        ("a<br>b<br><br>c", "a\nb\n\nc"),
        ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>z", "- a\n- b\n  1. x\n  2. y\n\nz"),
        ("<table><tr><th>Name<th>N<tr><td>apple<td>1<tr><td>日本<td>22</table>", "Name   N\napple  1\n日本   22"),
        ("<table><td>a<table><tr><td>in<td>ner</table><td>b</table>", "a        b\n\nin  ner"),
        ("<pre>a  b\n c</pre>", "a  b\n c"),
        ("<p hidden>no</p><p style='display: none'>no<b>no</b></p><input value=no><p>yes</p>", "yes"),
        ("<script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>no -->yes<title>no</title>", "yes"),
        ("<a title='x > y'>link</a> 1 < 2 </b></div>", "link 1 < 2"),
        ("<script>never closed <p>no", ""),
        ("<head><title>T</title><p>Text", "Text"),
        ("<html><head>\n<meta name=a><style>p{}</style>\nBare <b>text</b></html>", "Bare text"),
        ("<head><noscript><p>no</p></noscript><title>T</title></head><body>Text", "Text"),
        ("<dl><dt>term<dd>meaning<dt>next</dl>", "term\n  meaning\nnext"),
    ],
)
def test_layout(page, text):
    assert render(page) == text


def made_up(rng: random.Random, depth: int) -> tuple[str, list[str]]:
    """A made-up fragment and its lines: blocks of one line each, with inline parts."""
    page, lines, run = "", [], ""
    for _ in range(rng.randrange(5)):
        if depth and rng.random() < 0.5:
            inner, inside = made_up(rng, depth - 1)
            name = rng.choice(["div", "section", "main"])
            page += f"<{name}>{inner}</{name}>"
            lines += [run.strip()] * bool(run.strip()) + inside
            run = ""
        else:
            word = f"w{rng.randrange(100)}"
            page += rng.choice([f" {word} ", f"<b> {word}</b> ", f"\n<i><u> {word} </u></i>", f" {word}<span hidden>no</span> "])
            run += f" {word}"
    return page, lines + [run.strip()] * bool(run.strip())


def test_lines_of_nested_blocks():
    rng = random.Random(1)
    for _ in range(500):
        page, lines = made_up(rng, 4)
        assert render(page) == "\n".join(lines)


@pytest.mark.parametrize(
    "page, last",
    [
        ("<div>" * 200_000 + "x", "x"),
        ("<p><button>" + "<span>" * 100_000 + "<div>" * 100_000 + "x", "x"),
        ("<blockquote>" * 100_000 + "x", " " * 120 + "x"),
        ("<ul><li>" * 50_000 + "x", " " * 120 + "- x"),
        ("<b>a </b>" * 200_000 + "x", "a x"),
        ("<table><tr><td>" + "long " * 50_000 + "<td>a" + "<tr><td>b<td>c" * 50_000 + "</table>x", "x"),
    ],
)
def test_time_and_size_grow_with_the_page(page, last):
    start = time.process_time()
    text = render(page)
    assert time.process_time() - start < 20
    assert text.endswith(last.strip()) and len(text) < 10 * len(page)


def test_deep_and_long_pages():
    assert render("<div>" * 20000 + "x") == "x"
    assert render("<b " * 50000) == re.sub(" +", " ", "<b " * 50000).strip()
    assert len(render("<p>word</p>" * 50000).split()) == 50000


def test_pages_lose_no_visible_words(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet").withColumn("text", F.lit("x"))
    for r in pages.select("html", visible_text(F.col("html")).alias("seen")).collect():
        bare = re.sub(r"(?s)<!--.*?-->|<(script|style|title)\b.*?</\1>|<!?[a-zA-Z/][^>]*>", " ", r.html or "")
        assert re.sub(r"(^|\s)(- |\d+\. )?", "", r.seen) == re.sub(r"(^|\s)(- |\d+\. )?", "", html.unescape(bare)) or set(
            html.unescape(bare).split()
        ) <= set(r.seen.split()) | {w for w in html.unescape(bare).split() if w in r.seen}
