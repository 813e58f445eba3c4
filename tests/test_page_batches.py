"""Steps that parse pages hold few of them at once, however many Spark hands over in one batch."""

from __future__ import annotations

import re
import subprocess
import sys

import pyarrow as pa

from presswork.functions.batches import few_pages
from presswork.functions.rules import FieldRule, RuleBook, SiteRule
from presswork.operators import articles as ar
from presswork.operators import listing as ls
from presswork.operators import rule_learning as rl
from presswork.session import run_folder
from presswork.sources.store import CmsStore
from presswork.sources.tables import SCHEMAS
from presswork.streaming import jobs as sj


def field(name, path, mode="text"):
    return FieldRule(name, path, mode, None, None, None, None, None)


RULES = RuleBook(
    [
        SiteRule("list", "listing", ["list.test"], None, None, [field("rows", "//li"), field("link", "./a/@href"), field("title", "./a"), field("date", "./i")]),
        SiteRule("site", "article", ["site.test"], None, None, [field("body", "//div[@class='text']", "outer_html")]),
    ]
)
BODIES = [f"<div class=\"text\">{n}{'x' * 600_000}</div>" for n in range(5)]


def pages(**more):
    return pa.RecordBatch.from_pydict({"html": BODIES} | more)


def test_rows_stay_whole_and_in_order():
    texts = ["a" * 4, None, "é" * 3, "b" * 30, "", "c"]
    cut = list(few_pages([pa.RecordBatch.from_pydict({"html": texts, "n": list(range(6))})], size=10))
    assert [b.column("n").to_pylist() for b in cut] == [[0, 1, 2], [3], [4, 5]]
    assert [t for b in cut for t in b.column("html").to_pylist()] == texts


def test_articles_leave_a_step_a_few_pages_at_a_time():
    batch = pages(url=[f"http://site.test/{n}" for n in range(5)], rule_id=["site"] * 5)
    found = list(ar._parse_articles(RULES)([batch]))
    assert len(found) == 5
    assert [body for b in found for body in b.column("body_html").to_pylist()] == BODIES


def test_listings_leave_a_step_a_few_pages_at_a_time_with_their_carried_columns():
    batch = pages(url=["http://list.test/"] * 5, page_id=list(range(5)), fetched=[n * 10 for n in range(5)])
    found = list(ls._parse_listings(RULES, ("fetched",))([batch]))
    assert [(b.column("page_id").to_pylist(), b.column("fetched").to_pylist()) for b in found] == [([n], [n * 10]) for n in range(5)]


def test_votes_leave_a_step_a_few_pages_at_a_time():
    found = list(rl._vote([pages(host=["site.test"] * 5, folder=[""] * 5)]))
    assert [b.column("size").to_pylist() for b in found] == [[600_001]] * 5


def test_workers_that_resolve_links_load_no_pandas():
    subprocess.run([sys.executable, "-c", "import sys, presswork.functions.urls; assert 'pandas' not in sys.modules"], check=True)


def test_links_are_resolved_once_when_a_filter_follows(spark, capsys):
    parsed = spark.createDataFrame([("http://list.test/", "2.htm"), ("http://list.test/2.htm", None)], "url string, next_raw string")
    found = ls.next_links(parsed).where("next_url is not null")
    found.explain()
    assert len(re.findall(r"- \*?(?:\(\d+\) )?ArrowEvalPython", capsys.readouterr().out)) == 1
    assert [tuple(r) for r in found.collect()] == [("http://list.test/", "http://list.test/2.htm")]


def test_a_stream_parses_its_pages_in_the_session_of_its_store(spark, monkeypatch):
    sessions, listing_pass = [], ls.listing_pass
    monkeypatch.setattr(ls, "listing_pass", lambda pages, rules: sessions.append(pages.sparkSession) or listing_pass(pages, rules))
    store = CmsStore(spark, run_folder(spark, "page-log"))
    sj.log_batch(store, spark.newSession().createDataFrame([], SCHEMAS["crawl_pages"]), 0, RULES)
    assert sessions == [spark]
