"""The pending report against set arithmetic over the outputs of the discovery jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from presswork.functions.rules import RuleBook
from presswork.functions.urls import authority
from presswork.plans import discovery_jobs as dj
from presswork.plans import ingest_jobs as ij
from presswork.sources.tables import Tables


def bare(url: str) -> str:
    return url.split("#", 1)[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pending_links_and_pages(spark, small_dir, folder):
    data = os.path.join(os.path.dirname(small_dir), folder)
    got = ij.ingest_pending(spark, data).collect()
    t = Tables(spark, data)
    rules = RuleBook.load(t.site_rules)
    snaps = dj.latest_page_snapshots(spark, data)
    fetched = {r["url"] for r in snaps.collect()}

    new_links = {r["link"] for r in ij.discover_new_links(spark, data).collect()}
    expected_links = {u for u in new_links if u not in fetched and bare(u) not in fetched}
    assert {r["url"] for r in got if r["kind"] == "link"} == expected_links
    assert all(r["ref"] is not None and r["waited_s"] >= 0 for r in got if r["kind"] == "link")

    auth = authority(F.col("url"))
    articles = {
        r["url"]
        for r in snaps.where(auth.isNull() | ~auth.isin(rules.listing_hosts()))
        .where(rules.route(F.col("url"), auth).isNotNull())
        .collect()
    }
    numbered = dj.Crawl(spark, data).numbered
    entry_links = {r["link"] for r in numbered.where(F.col("link").isNotNull()).collect()}
    linked = entry_links | {bare(u) for u in entry_links}
    seen = {r["url"] for r in t.seen_urls.where(F.col("kind") == "article").collect()}
    assert {r["url"] for r in got if r["kind"] == "page"} == articles - linked - seen
