"""Article history and rule dry runs on made-up pages."""

from __future__ import annotations

import datetime as dt

import made_up as mu
from presswork.functions.rules import RuleBook
from presswork.operators import articles as ar
from presswork.operators import rule_changes as rc
from presswork.operators import versions as vs
from presswork.plans import discovery_jobs as dj
from presswork.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2024, 3, 1)
FETCHES = "url string, page_id long, fetched_at timestamp, date_text string, author string, body_html string, images array<string>"


def at(hour: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hour)


def test_versions_are_runs_of_equal_content(spark):
    rows = [
        ("a", 9, at(1), None, "x", "one", []),
        ("a", 2, at(2), None, "x", "one", []),
        ("a", 3, at(2), "", "x", "two", ["i"]),  # same time: the higher id comes later
        ("a", 5, at(4), None, "x", "one", []),  # content that returns
        ("a", 6, at(5), None, None, "one", []),
        ("b", 7, at(0), None, None, None, ["a,b"]),
        ("b", 8, at(9), None, None, None, ["a", "b"]),
        ("c", 10, at(3), "d", "x", "one", []),
    ]
    got = vs.article_versions(spark.createDataFrame(rows[::-1], FETCHES)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("a", 1, 9, at(1), at(2), 2, []),
        ("a", 2, 3, at(2), at(4), 1, ["date_text", "body_html", "images"]),
        ("a", 3, 5, at(4), at(5), 1, ["date_text", "body_html", "images"]),
        ("a", 4, 6, at(5), None, 1, ["author"]),
        ("b", 1, 7, at(0), at(9), 1, []),
        ("b", 2, 8, at(9), None, 1, ["images"]),
        ("c", 1, 10, at(3), None, 1, []),
    ]
    assert vs.article_versions(spark.createDataFrame([], FETCHES)).count() == 0


def test_current_versions_show_the_current_articles(spark, small_dir):
    versions = dj.article_versions(spark, small_dir).cache()
    current = {r.url for r in versions.where("valid_to is null").collect()}
    articles = {r.url for r in dj.extract_article_fields(spark, small_dir).select("url").collect()}
    listings = {r.url for r in dj.extract_listing_entries(spark, small_dir).select("url").distinct().collect()}
    assert articles <= current <= articles | listings  # a listing fetched while it was empty can't be told from an article
    assert versions.where("version_no > 1 and size(changed) = 0").count() == 0


def test_dry_run_lists_what_a_rule_change_gains_and_loses(spark, small_dir):
    site_rules = read_table(spark, small_dir, "site_rules")
    old = RuleBook.load(site_rules)
    plain = mu.article_html("发布时间：2024-01-14", "作者：A", "<p>x</p>")
    pages = {
        "same": plain,
        "loose": plain.replace('class="content-main"', 'class="wide content-main"'),
        "list.htm": mu.PAGES[mu.A1],
    }
    table = spark.createDataFrame([(f"{mu.BASE}/{name}", html) for name, html in pages.items()] + [("http://nowhere.test/", plain)], "url string, html string")
    got = {r.url.removeprefix(f"{mu.BASE}/"): tuple(r)[1:] for r in rc.compare_rules(table, old, RuleBook.load(rc.match_class_parts(site_rules))).collect()}
    assert got == {"same": ("R02", "R02", [], [], []), "loose": ("R02", "R02", ["body_html"], [], ["body_html"])}

    without = RuleBook.load(site_rules.where("rule_id <> 'R02'"))
    lost = {r.url.removeprefix(f"{mu.BASE}/"): tuple(r)[1:] for r in rc.compare_rules(table, old, without).collect()}
    fields = ["date_text", "author", "body_html"]
    assert lost["same"] == ("R02", None, fields, fields, []) and lost["loose"] == ("R02", None, fields[:2], fields[:2], [])
    moved = site_rules.where("rule_id = 'R02'").collect()[0].asDict() | {"hosts": ["nowhere.test"]}
    gained = rc.compare_rules(table, without, RuleBook.load(spark.createDataFrame([moved], SCHEMAS["site_rules"]))).collect()
    assert [tuple(r) for r in gained] == [("http://nowhere.test/", None, "R02", fields, [], fields)]


def test_dry_run_agrees_with_two_whole_extractions(spark, small_dir):
    c = dj.Crawl(spark, small_dir)
    new = RuleBook.load(rc.match_class_parts(c.t.site_rules))
    before, after = ({r.url: r for r in ar.article_pass(ar.routed_pages(c.snapshots, book), book).collect()} for book in (c.rules, new))
    got = {r.url: r for r in dj.dry_run_rule_change(spark, small_dir).collect()}
    assert set(got) == set(before) | set(after)
    for url, row in got.items():
        a, b = ({f: (r[f] or None) if f == "images" else r[f] for f in ar.ARTICLE_FIELDS} if r else dict.fromkeys(ar.ARTICLE_FIELDS) for r in (before.get(url), after.get(url)))
        assert row.changed == [f for f in ar.ARTICLE_FIELDS if a[f] != b[f]]
        assert row.lost == [f for f in row.changed if b[f] is None] and row.gained == [f for f in row.changed if a[f] is None]
