"""Every article link of a made-up crawl gets one outcome."""

from __future__ import annotations

from pyspark.sql import functions as F

import made_up as mu
from presswork.operators import listing as ls
from presswork.plans import trace_jobs as tj
from presswork.plans.discovery_jobs import Crawl
from presswork.sources.tables import SCHEMAS, Tables

B = mu.BASE


def channels(spark, number):
    return spark.createDataFrame([("campus_news", number, "news")], SCHEMAS["channels"])


def test_outcomes_of_a_made_up_crawl(spark, small_dir, tmp_path):
    c = Crawl(spark, mu.write_tables(str(tmp_path), small_dir), max_depth=None)
    got = {r.link_key: (r.link, r.n_entries, r.outcome) for r in tj.trace_links(c, c.t.seen_urls, channels(spark, 7)).collect()}
    query = f"{B}/img/http0.htm?"
    assert got == {
        f"{B}/info/1.htm": (f"{B}/info/1.htm", 4, "ready"),
        f"{B}/a/info/2.htm": (f"{B}/a/info/2.htm#top", 2, "ready"),
        "http://www.rumor-check.test/x/3.htm": ("http://www.rumor-check.test/x/3.htm", 2, "no_page"),
        "http://offsite.example.test/p.htm": ("http://offsite.example.test/p.htm", 2, "offsite"),
        query + "a=1&b=2": (query + "b=2&a=1", 2, "no_page"),
        f"{B}/a/info/9.htm": (f"{B}/a/info/9.htm", 2, "ready"),
        f"{B}/b/info/5.htm": (f"{B}/b/info/5.htm", 1, "no_page"),
        f"{B}/b/info/6.htm": (f"{B}/b/info/6.htm", 1, "seen"),
        f"{B}/b/info/7.htm?a=1&b=2": (f"{B}/b/info/7.htm?a=1&b=2", 1, "cut"),
    }
    without = {r.link_key: r.outcome for r in tj.trace_links(c, c.t.seen_urls, channels(spark, 0)).collect()}
    assert {key for key, outcome in without.items() if outcome == "no_channel"} == {key for key, row in got.items() if row[2] == "ready"}


def test_outcomes_count_every_entry_once(spark, small_dir):
    t = Tables(spark, small_dir)
    c = Crawl(spark, small_dir, max_depth=None)
    traced = tj.trace_links(c, t.seen_urls, t.channels).cache()
    entries = c.numbered.where(F.col("link").isNotNull())
    assert traced.agg(F.sum("n_entries")).first()[0] == entries.count()
    assert traced.count() == traced.select("link_key").distinct().count() == ls.dedupe_links(entries).count()
    assert traced.where("outcome is null").count() == 0
