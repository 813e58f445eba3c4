"""Reports, exports and checks against values worked out by hand, on a small made-up crawl and made-up rules."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from pathlib import Path

import pytest

import made_up as mu
from presswork.operators import reports as rp
from presswork.plans import discovery_jobs as dj
from presswork.plans import image_jobs as ij
from presswork.plans import merge_jobs as mj
from presswork.sources.tables import SCHEMAS, Tables

B = mu.BASE


@pytest.fixture(scope="module")
def crawl_dir(tmp_path_factory, small_dir):
    return mu.write_tables(str(tmp_path_factory.mktemp("job-values")), small_dir)


def test_candidates_stand_beside_the_value_they_reduce_to(spark, crawl_dir):
    got = {r.url: r for r in dj.clean_extracted_fields(spark, crawl_dir).collect()}
    one = got[f"{B}/info/1.htm"]
    assert one.date_candidates == one.author_candidates == ["发布时间：2024-01-14", "作者：  Desk One "]
    assert (one.date_text, one.author, one.n_images, one.rule_id) == ("2024-01-14", "Desk One", 4, "R02")


def test_hooks_see_only_their_column(spark, small_dir):
    plain = {r.seq: r for r in mj.apply_field_hooks(spark, small_dir, {}).collect()}
    hooked = {r.seq: r for r in mj.apply_field_hooks(spark, small_dir, {"source": lambda c: c.substr(1, 2), "absent": lambda c: c}).collect()}
    assert hooked.keys() == plain.keys()
    assert all(row.asDict() == plain[seq].asDict() | {"source": plain[seq].source[:2]} for seq, row in hooked.items())


def test_every_defect_of_a_rule_table_is_listed(spark):
    def field(name, **values):
        return dict.fromkeys(["path", "mode", "combine", "pick", "pattern", "constant", "when_url_contains"]) | {"name": name} | values

    listing = [field(n) for n in ("rows", "link", "next")]
    rules = [
        ("A1", "article", ["x.test", "x.test"], None, "yyyy-M-d", [field("body", pattern="(")]),
        ("A2", "article", ["x.test", "y.test"], None, "yyyy/M/d", [field("body"), field("author", mode="constant")]),
        ("A3", "article", None, None, "yyyy-M-d", []),
        ("A4", "article", [], "y.test/a", "yyyy-M-d H:m", [field("body", pattern="a(.)")]),
        ("L1", "listing", ["x.test"], None, "yyyy-M-d", listing),
    ]
    got = rp.validate_site_rules(spark.createDataFrame(rules, SCHEMAS["site_rules"])).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(
        [
            ("A1", None, "host_in_two_rules"),
            ("A2", None, "host_in_two_rules"),
            ("A3", None, "no_route"),
            ("A2", None, "bad_format"),
            ("A3", "body", "missing_field"),
            ("L1", "title", "missing_field"),
            ("A1", "body", "bad_pattern"),
            ("A2", "author", "no_constant"),
        ],
        key=str,
    )


def test_links_without_a_mirror_copy_are_reported(spark):
    def record(seq, img):
        return dict.fromkeys(SCHEMAS["feed_records"].names) | {"seq": seq, "article_url": "http://h.test/a/1.htm", "img": img}

    feed = spark.createDataFrame([record(1, ["p.png", "p.png", "gone.png", "/dir/", None]), record(2, None), record(3, ["empty.png"])], SCHEMAS["feed_records"])
    blobs = spark.createDataFrame([(1, "http://h.test/a/p.png", "", dt.datetime(2024, 1, 1), b"P"), (2, "http://h.test/a/empty.png", "", dt.datetime(2024, 1, 1), b"")], SCHEMAS["image_blobs"])
    assert sorted(tuple(r) for r in ij.unstored_images(feed, blobs).collect()) == [
        (1, "http://h.test/a/gone.png", "not_stored"),
        (1, "http://h.test/dir/", "no_key"),
        (3, "http://h.test/a/empty.png", "not_stored"),
    ]


def test_coverage_counts_pages_and_missing_dates_per_rule(spark, crawl_dir, tmp_path):
    # the made-up articles stand on the listing host, so they are served from another host of their rule here
    folder = str(tmp_path)
    t = Tables(spark, crawl_dir)
    for name in ("crawl_sections", "site_rules"):
        getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
    host = next(h for r in t.site_rules.where("rule_id = 'R02'").collect() for h in r.hosts if not B.endswith(h))
    page = mu.article_html("发布时间：2024-01-14", "作者：x", "<p>x</p>")
    rows = [(i, url, url, dt.datetime(2024, 1, 1), 200, html) for i, (url, html) in enumerate([(f"http://{host}/1", page), (f"http://{host}/2", page.replace("发布时间", "")), ("http://unknown.test/", page)])]
    spark.createDataFrame(rows, SCHEMAS["crawl_pages"]).write.parquet(f"{folder}/crawl_pages.parquet")
    assert {r.rule_id: (r.n_pages, r.n_no_date) for r in dj.rule_coverage(spark, folder).collect()} == {"R02": (2, 1), None: (1, 1)}


def test_changes_count_links_that_no_earlier_fetch_showed(spark, crawl_dir):
    got = sorted(dj.listing_snapshot_changes(spark, crawl_dir).collect(), key=lambda r: (r.url, r.fetched_at))
    assert [(r.url, r.n_entries, r.n_new) for r in got] == [(mu.A1, 1, 1), (mu.A1, 4, 3), (mu.B1, 1, 1), (mu.B1, 1, 0)]
