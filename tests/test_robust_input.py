"""Links and pages as careless authors write them (all made up): none may end a job or lose text."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from presswork.functions.html import parse_html, select, text_of
from presswork.functions.urls import join_url
from presswork.operators import listing
from presswork.operators.images import rewrite_image_links

BASE = "http://a.test/b/c/d?q"


@pytest.mark.parametrize(
    ("link", "want"),
    [
        ("g", "http://a.test/b/c/g"),
        ("./g/", "http://a.test/b/c/g/"),
        ("/g", "http://a.test/g"),
        ("//h.test/x", "http://h.test/x"),
        ("?y", "http://a.test/b/c/d?y"),
        ("#s", "http://a.test/b/c/d?q#s"),
        ("", "http://a.test/b/c/d?q"),
        ("..", "http://a.test/b/"),
        ("../../../g", "http://a.test/g"),
        ("g;x=1/../y", "http://a.test/b/c/y"),
        ("x.htm?", "http://a.test/b/c/x.htm?"),
        ("x.htm#", "http://a.test/b/c/x.htm#"),
        ("a\tb", "http://a.test/b/c/a\tb"),
        ("//[x", "http://[x"),
    ],
)
def test_links_resolve_by_the_standard_and_never_raise(link, want):
    assert join_url(BASE, link) == want


def test_broken_markup_keeps_its_text():
    assert [text_of(n) for n in select(parse_html("<p>a < b c</p>"), "//p/text()")] == ["a < b c"]
    assert text_of(select(parse_html("<![foo bar]><p>x</p>"), "//p")[0]) == "x"
    assert text_of(select(parse_html("<a href=/x/>text</a>"), "//a")[0]) == "text"


def test_thousands_of_unclosed_tags_take_no_time():
    root, start = parse_html("<p>x" * 4000), time.process_time()
    assert len(select(root, "//p//text()")) == 4000
    assert time.process_time() - start < 2


def test_only_the_src_of_an_image_is_rewritten(spark):
    link = "http://a.test/i/x.png"
    html = [f'<img data-src="{link}" src="{link}">', f"<img src={link}>", f'<img alt="a > b" src=\'{link}\'/>', f'<img alt="src={link}">{link}']
    rows = spark.createDataFrame([(i, h, [link]) for i, h in enumerate(html)], "seq long, content string, img array<string>")
    got = rewrite_image_links(rows).orderBy("seq").collect()
    new = got[0].image
    assert new and new != link
    assert [r.content for r in got] == [f'<img data-src="{link}" src="{new}">', f"<img src={new}>", f'<img alt="a > b" src=\'{new}\'/>', html[3]]


def test_a_walk_without_a_limit_reaches_the_last_of_many_pages(spark):
    n = 1500
    pages = spark.range(n).select(F.concat(F.lit("p"), "id").alias("url"))
    links = spark.range(n - 1).select(F.concat(F.lit("p"), "id").alias("url"), F.concat(F.lit("p"), F.col("id") + 1).alias("next_url"))
    seeds = spark.createDataFrame([(1, "s", "t", "p0")], "section_no int, source string, block_type string, start_url string")
    walked = listing.walk_pagination(seeds, pages, links, max_depth=None)
    assert walked.agg(F.max("depth")).first()[0] == n - 1
