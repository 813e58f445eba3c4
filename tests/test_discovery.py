"""Discovery and extraction jobs on a small made-up crawl, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from presswork.plans import discovery_jobs as dj
from presswork.plans import image_jobs as ij

import made_up as mu

B = mu.BASE
TZ8 = dt.timezone(dt.timedelta(hours=8))


def epoch(*parts: int) -> int:
    return int(dt.datetime(*parts, tzinfo=TZ8).timestamp())


@pytest.fixture(scope="module")
def crawl_dir(tmp_path_factory, small_dir):
    return mu.write_tables(str(tmp_path_factory.mktemp("made-up-crawl")), small_dir)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_listing_entries_are_raw_and_in_page_order(spark, crawl_dir):
    got = rows(dj.extract_listing_entries(spark, crawl_dir), "url", "pos", "href", "title", "date_text")
    a1 = [r for r in got if r[0] == mu.A1]
    assert a1 == [
        (mu.A1, 1, "../info/1.htm", "First & one", "2024-01-14"),
        (mu.A1, 2, "/a/info/2.htm#top", "Second", " 2024-1-2 "),
        (mu.A1, 3, "  http://www.rumor-check.test/x/3.htm  ", "Third", "2024-2-30"),
        (mu.A1, 4, None, "No link", "2024-01-01"),
    ]
    assert {r[0] for r in got} == {mu.A1, mu.A2, mu.A3, mu.B1, mu.B2, mu.B3}
    assert len(got) == 4 + 3 + 1 + 3


def test_next_links_end_at_javascript_and_resolve(spark, crawl_dir):
    got = dict(rows(dj.extract_next_links(spark, crawl_dir), "url", "next_url"))
    assert got[mu.A1] == mu.A2
    assert got[mu.A2] == mu.A3
    assert got[mu.A3] is None
    assert got[mu.B3] == mu.B2
    # Article pages on the listing host are listing pages with no next link.
    assert got[f"{B}/info/1.htm"] is None
    assert mu.C1 not in got


def test_walk_follows_chains_stops_at_cycles_and_repeats_shared_starts(spark, crawl_dir):
    got = rows(dj.walk_pagination(spark, crawl_dir), "section_no", "block_type", "url", "depth")
    assert got == [
        (1, "alpha", mu.A1, 0),
        (1, "alpha", mu.A2, 1),
        (1, "alpha", mu.A3, 2),
        (2, "beta", mu.B1, 0),
        (2, "beta", mu.B2, 1),
        (2, "beta", mu.B3, 2),
        (4, "alpha-again", mu.A1, 0),
        (4, "alpha-again", mu.A2, 1),
        (4, "alpha-again", mu.A3, 2),
    ]
    shallow = rows(dj.walk_pagination(spark, crawl_dir, max_depth=1), "section_no", "url", "depth")
    assert max(r[2] for r in shallow) == 1 and len(shallow) == 6


def test_resolve_links(spark, crawl_dir):
    got = {(r[0], r[1]): r[2] for r in rows(dj.resolve_links(spark, crawl_dir), "url", "pos", "link")}
    assert got[(mu.A1, 1)] == f"{B}/info/1.htm"
    assert got[(mu.A1, 2)] == f"{B}/a/info/2.htm#top"
    assert got[(mu.A1, 3)] == "http://www.rumor-check.test/x/3.htm"
    assert got[(mu.A1, 4)] is None
    assert got[(mu.A2, 3)] == f"{B}/img/http0.htm?b=2&a=1"
    assert got[(mu.A3, 1)] == f"{B}/a/info/9.htm"


def test_number_entries_counts_every_entry_once_per_seed(spark, crawl_dir):
    got = rows(dj.number_entries(spark, crawl_dir), "section_no", "depth", "pos", "index")
    assert [r[3] for r in got] == list(range(1, 20))
    assert got[0] == (1, 0, 1, 1) and got[7] == (1, 2, 1, 8) and got[8] == (2, 0, 1, 9) and got[11] == (4, 0, 1, 12)


def test_filter_unseen_is_per_source_and_exact(spark, crawl_dir):
    got = rows(dj.filter_unseen_links(spark, crawl_dir), "section_no", "depth", "pos", "link")
    links = [r[3] for r in got]
    assert f"{B}/b/info/6.htm" not in links
    assert f"{B}/a/info/9.htm" in links  # seen only under another source
    assert None not in links
    assert len(got) == 16


def test_incremental_cutoff_keeps_the_whole_cut_page(spark, crawl_dir):
    got = rows(dj.incremental_cutoff(spark, crawl_dir), "section_no", "depth", "pos", "seen")
    assert [r for r in got if r[0] == 2] == [(2, 0, 1, False), (2, 1, 1, True)]
    assert len([r for r in got if r[0] == 1]) == 8
    everything = dj.incremental_cutoff(spark, crawl_dir, enabled=False)
    assert everything.count() == 19


def test_dedupe_links_by_equivalence_key(spark, crawl_dir):
    got = {r[0]: r[1:] for r in rows(dj.dedupe_links(spark, crawl_dir), "link_key", "link", "index", "n_entries")}
    assert got[f"{B}/info/1.htm"] == (f"{B}/info/1.htm", 1, 4)
    assert got[f"{B}/a/info/2.htm"] == (f"{B}/a/info/2.htm#top", 2, 2)
    assert got[f"{B}/img/http0.htm?a=1&b=2"] == (f"{B}/img/http0.htm?b=2&a=1", 7, 2)
    assert got[f"{B}/b/info/7.htm?a=1&b=2"] == (f"{B}/b/info/7.htm?a=1&b=2", 11, 1)
    assert len(got) == 9


def test_allowed_hosts_and_routing(spark, crawl_dir):
    allowed = {(r[0], r[1]): r[2:] for r in rows(dj.filter_allowed_hosts(spark, crawl_dir), "url", "pos", "host", "allowed")}
    assert allowed[(mu.A2, 2)] == ("offsite.example.test", False)
    assert allowed[(mu.A1, 3)] == ("www.rumor-check.test", True)
    assert sum(1 for v in allowed.values() if not v[1]) == 1 and len(allowed) == 10
    routed = {(r[0], r[1]): r[2] for r in rows(dj.route_links(spark, crawl_dir), "url", "pos", "rule_id")}
    assert routed[(mu.A1, 1)] == "R02"
    assert routed[(mu.A1, 3)] == "R16"
    assert routed[(mu.A2, 2)] is None
    assert len(routed) == 10


def test_listing_dates(spark, crawl_dir):
    got = {(r[0], r[1]): r[2] for r in rows(dj.normalize_listing_dates(spark, crawl_dir), "url", "pos", "create_time")}
    assert got[(mu.A1, 1)] == epoch(2024, 1, 14)
    assert got[(mu.A1, 2)] == epoch(2024, 1, 2)
    assert got[(mu.A1, 3)] is None
    assert got[(mu.A2, 3)] == epoch(2024, 1, 8, 10, 20, 30)


def test_article_fields(spark, crawl_dir):
    got = {r[0]: r[1:] for r in rows(dj.extract_article_fields(spark, crawl_dir), "url", "rule_id", "date_text", "author", "body_html", "images")}
    one = got[f"{B}/info/1.htm"]
    assert one[:3] == ("R02", "2024-01-14", "Desk One")
    assert one[3].startswith('<div class="content-main"><p>Hello</p>') and one[3].endswith("</div>")
    assert one[4] == ["/up/a.png", "/up/a.png", "pic/b.png", "http://offsite.example.test/c.png"]
    assert got[f"{B}/a/info/2.htm"][:3] == ("R02", "2024-1-2 8:05:09", "Two")
    nine = got[f"{B}/a/info/9.htm"]
    assert nine[1] == "2024-2-30" and nine[2] == "" and nine[3] == '<div class="content-main"><p>Nine</div>'
    assert set(got) == set(mu.ARTICLES)  # the listing pages of the same host are no articles


def test_attach_listing_context_matches_exact_urls_and_falls_back_to_listing_dates(spark, crawl_dir):
    got = rows(dj.attach_listing_context(spark, crawl_dir), "url", "article_url", "title", "block_type", "index", "create_time")
    assert got == [
        (f"{B}/a/info/9.htm", f"{B}/a/info/9.htm", "Ninth", "alpha", 8, epoch(2024, 1, 1)),
        (f"{B}/info/1.htm", f"{B}/info/1.htm", "First & one", "alpha", 1, epoch(2024, 1, 14)),
    ]


def test_prepare_cms_records_defaults(spark, crawl_dir):
    recs = {r["url"]: r for r in dj.prepare_cms_records(spark, crawl_dir, run_time=123).collect()}
    one = recs[f"{B}/info/1.htm"]
    assert (one["tags"], one["publishtime"], one["model_id"], one["status"], one["power"], one["style"]) == (
        "alpha", 123, 1, "normal", "all", 2
    )
    assert recs[f"{B}/a/info/9.htm"]["style"] == 0 and recs[f"{B}/a/info/9.htm"]["author"] == ""


def test_image_manifest_resolves_filters_hosts_and_seen(spark, crawl_dir):
    got = rows(ij.image_manifest(spark, crawl_dir), "article_url", "image_url")
    assert got == [(f"{B}/info/1.htm", f"{B}/info/pic/b.png")]


def test_new_link_stream_emits_each_link_once_across_a_restart(spark, crawl_dir, tmp_path):
    from presswork.functions.rules import RuleBook
    from presswork.sources.tables import SCHEMAS, Tables
    from presswork.streaming import jobs as sj

    t = Tables(spark, crawl_dir)
    landing = tmp_path / "landing"
    t0 = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)
    early = t.crawl_pages.where(F.col("fetched_at") < F.lit(t0 + dt.timedelta(hours=1)))
    late = t.crawl_pages.where(F.col("fetched_at") >= F.lit(t0 + dt.timedelta(hours=1)))
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")

    def run_once():
        stream = spark.readStream.schema(SCHEMAS["crawl_pages"]).parquet(str(landing))
        q = sj.start_new_links(stream, t.crawl_sections, RuleBook.load(t.site_rules), t.seen_urls, sink, checkpoint, True)
        q.awaitTermination()

    early.coalesce(1).write.mode("append").parquet(str(landing))
    run_once()
    late.coalesce(1).write.mode("append").parquet(str(landing))
    run_once()

    emitted = [tuple(r) for r in spark.read.parquet(sink).select("source", "link").collect()]
    assert len(emitted) == len(set(emitted))
    got = {r["link"]: r["first_seen"] for r in sj.read_new_links(spark, sink).collect()}
    assert set(got) == {
        f"{B}/old.htm",
        f"{B}/info/1.htm",
        f"{B}/a/info/2.htm#top",
        "http://www.rumor-check.test/x/3.htm",
        f"{B}/b/info/5.htm",
    }
    assert got[f"{B}/old.htm"] < got[f"{B}/info/1.htm"]
