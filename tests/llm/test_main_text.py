"""Minimum cuts against all labellings, and extraction from pages made up for the tests."""

import itertools
import random
import time

import pytest
from pyspark.sql import functions as F

from dwell.llm.main_text import extract_main_text, main_text
from dwell.llm.minimum_cut import chosen_side


@pytest.mark.parametrize("seed", range(20))
def test_cut_is_the_best_labelling(seed):
    rng = random.Random(seed)
    n = rng.randrange(1, 9)
    gains = [rng.uniform(-3, 3) for _ in range(n)]
    edges = {(i, j): rng.uniform(0, 2) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5}
    value = lambda side: sum(g for g, s in zip(gains, side) if s) - sum(w for (i, j), w in edges.items() if side[i] != side[j])
    assert value(chosen_side(gains, edges)) == pytest.approx(max(map(value, itertools.product([False, True], repeat=n))))


LONG = "A sentence of the article that goes on for a while, with commas and all. "


def test_page_with_everything_around_the_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "</p><p>no";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a>b">Home</a><li>News and more</ul></nav>
    <div class="cookie-notice"><p>{LONG}</p></div><!-- <p>{LONG}</p> -->
    <article><h1>Title &amp; more</h1><p><b>{LONG}<br>Next&nbsp;line<p>Short.</p><ul><li>One</li><li>Two</li></ul>
    <div class="ad">{LONG}</div><form><p>{LONG}</p></form><p>Last &lt;one&gt;</article>
    <aside><p>{LONG}</p></aside><section id="comments"><p>{LONG}</p></section><footer><p>{LONG}</p></footer></body></html>"""
    assert main_text(page) == "\n".join(["Title & more", f"{LONG}Next line", "Short.", "One", "Two", "Last <one>"])


def test_article_without_semantic_elements():
    menu = "".join(f'<div><a href="/{i}">Entry {i}</a></div>' for i in range(9))
    page = f"<div>{menu}</div><div><p>{LONG * 3}</p><p>Yes.</p><p>{LONG * 2}</p></div><div>{menu}</div>"
    assert main_text(page) == "\n".join([(LONG * 3).strip(), "Yes.", (LONG * 2).strip()])


@pytest.mark.parametrize("start, end", [
    ("<div class='content has-sidebar'>", "</div>"), ("<article class='post comments-open'>", "</article>"), ("<form action='page.aspx'>", "</form>"),
    ("<form><div class='content'>", "</div></form>"), ("<div class='sidebar'><main><article>", "</article></main></div>")])
def test_names_and_forms_around_an_article(start, end):
    text = [(LONG * 5).strip()] * 6
    menu = "<nav><a href='/'>Home</a></nav><div class='site-footer'><p>Some words at the end.</p></div>"
    assert main_text(f"<body>{start}{''.join(f'<p>{t}</p>' for t in text)}{menu}{end}</body>") == "\n".join(text)


@pytest.mark.parametrize("name", [
    "reader-comments", "user-comments", "article-comments", "comment-body", "comment-thread", "ad-container", "ad-slot", "google-ad", "newsletter-signup",
    "cookie-message", "alert-notice", "footer-widgets", "related-articles", "adsbygoogle", "comments"])
@pytest.mark.parametrize("start, end", [("<div>", "</div>"), ("<article>", "</article>")])
def test_named_parts_go_inside_and_behind_an_article(name, start, end):
    text = [(LONG * 4).strip()] * 5
    article = "".join(f"<p>{t}</p>" for t in text)
    extra = f"<div class='x {name}'><p>{LONG * 4}</p><p>{LONG}</p></div>"
    assert main_text(f"<body>{start}{article}{end}{extra}</body>") == main_text(f"<body>{start}{article}{extra}{end}</body>") == "\n".join(text)


@pytest.mark.parametrize("page", ["<a " * 300_000, "<article>" + f"<p>{LONG}</p><p><a href='/'>{LONG}</a></p>" * 20_000, "<p>a</p>" + "<!-- " * 200_000])
def test_time_grows_with_the_page(page):
    begin = time.perf_counter()
    main_text(page)
    assert time.perf_counter() - begin < 20


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<"), (3, "u", "<p a='"), (4, "u", "<script>" + "x" * 100_000), (5, "u", "<article>" + "<div>" * 3000 + LONG),
            (6, "u", "<article><p>" + "long " * 100_000), (6, "u", "<article>é")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))).collect()
    assert [(r.page_id, r.url, len(r.text)) for r in got] == [(1, "u", 0), (2, None, 0), (None, "u", 0), (3, "u", 0), (4, "u", 0), (5, "u", len(LONG) - 1), (6, "u", 499_999), (6, "u", 1)]
