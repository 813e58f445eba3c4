"""First load, sweep, replay and later edits of a small made-up crawl, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import made_up as mu
from presswork.operators.images import DEFAULT_BASE_URL
from presswork.plans import crawl_jobs as cj
from presswork.session import run_folder
from presswork.sources.store import CmsStore

B = mu.BASE
T0 = dt.datetime(2024, 3, 10, tzinfo=mu.UTC)
ONE, NINE = f"{B}/info/1.htm", f"{B}/a/info/9.htm"
OLD_BODY = '<div class="content-main"><p>As first written</p></div>'


def epoch(day: int) -> int:
    return int(dt.datetime(2024, 1, day, tzinfo=dt.timezone(dt.timedelta(hours=8))).timestamp())


@pytest.fixture(scope="module")
def crawl_dir(tmp_path_factory, small_dir):
    folder = mu.write_tables(str(tmp_path_factory.mktemp("whole-crawl")), small_dir)

    def write(name, table):
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))

    pages = pq.read_table(os.path.join(folder, "crawl_pages.parquet"))
    first = mu.article_html("发布时间：2024-01-14", "作者：Desk One", "<p>As first written</p>")
    early = [{"page_id": 900, "url": ONE, "final_url": ONE, "fetched_at": T0 - dt.timedelta(days=2), "http_status": 200, "html": first}]
    # the listing as it was before anything else had been written
    early += [{"page_id": 901, "url": mu.A1, "final_url": mu.A1, "fetched_at": T0 - dt.timedelta(days=2), "http_status": 200, "html": mu.listing_html([("../info/1.htm", "First & one", "2024-01-14")], None)}]
    write("crawl_pages", pa.concat_tables([pages, pa.Table.from_pylist(early, pages.schema)]))
    write("channels", pa.table({"source": ["campus_news"], "channel_id": pa.array([7], pa.int32()), "channel_name": ["news"]}))
    write("image_blobs", pa.table({"blob_id": pa.array([1], pa.int64()), "image_url": [f"{B}/up/a.png"], "article_url": [ONE], "fetched_at": pa.array([T0], pa.timestamp("us", tz="UTC")), "content": pa.array([b"A"], pa.binary())}))
    write("crawl_runs", pa.table({"run_id": pa.array([20, 10], pa.int64()), "started_at": pa.array([T0 - dt.timedelta(days=1), T0 - dt.timedelta(days=3)], pa.timestamp("us", tz="UTC"))}))
    for name in ("cms_archives", "cms_bodies", "tag_postings", "cms_tags"):
        write(name, pq.read_table(os.path.join(small_dir, f"{name}.parquet")))
    return folder


def test_a_first_load_writes_the_last_entry_first(spark, crawl_dir):
    got = sorted(cj.backfill_crawl(spark, crawl_dir, run_time=1).collect())
    assert [tuple(r)[:5] for r in got] == [
        (1, NINE, "Ninth", "alpha", epoch(1)),
        (2, ONE, "First & one", "alpha", epoch(14)),
    ]
    mirror = f"{DEFAULT_BASE_URL}weappnews/a.png"
    assert got[1].image == mirror and got[1].content.count(f'src="{mirror}"') == 2
    assert (got[0].image, got[0].author, got[0].style, got[1].author, got[1].style) == ("", "", 0, "Desk One", 2)


def test_a_first_load_runs_hooks_and_keeps_images(spark, crawl_dir):
    hooked = cj.backfill_crawl(spark, crawl_dir, run_time=1, hooks={"title": lambda c: c.substr(1, 2)})
    assert sorted(r.title for r in hooked.collect()) == ["Fi", "Ni"]


def test_a_sweep_adds_each_missing_article_once(spark, crawl_dir):
    root = run_folder(spark, "sweep")
    got = cj.sweep_missed_articles(spark, crawl_dir, run_time=1, root=root).collect()
    assert sorted((r.url, r["index"], r.archive_outcome, r.body_outcome, r.missed) for r in got) == [(NINE, 8, "inserted", "inserted", False), (ONE, 1, "inserted", "inserted", False)]
    store = CmsStore(spark, root)
    sizes = [store.read(t).count() for t in ("archives", "bodies", "tag_postings", "seen")]
    assert cj.sweep_missed_articles(spark, crawl_dir, run_time=1, root=root).count() == 0
    assert [store.read(t).count() for t in ("archives", "bodies", "tag_postings", "seen")] == sizes


def test_a_replay_tells_which_run_published_what_and_goes_on_where_it_stopped(spark, crawl_dir):
    root = run_folder(spark, "replay")
    got = sorted(cj.replay_crawl_runs(spark, crawl_dir, run_time=1, root=root).collect())
    assert [tuple(r)[:4] for r in got] == [(1, 10, ONE, "First & one")]  # its stored link cuts the section off at the first page
    assert got[0].body_run_id == 10 and got[0].content == OLD_BODY
    assert CmsStore(spark, root).committed() == [0, 1]
    assert sorted(cj.replay_crawl_runs(spark, crawl_dir, run_time=1, root=root).collect()) == got


def test_later_edits_replace_bodies_under_the_same_id(spark, crawl_dir):
    root = run_folder(spark, "edits")
    (edit,) = cj.update_edited_articles(spark, crawl_dir, root).collect()
    assert (edit.id, edit.url, edit.author, edit.style) == (2, ONE, "Desk One", 2)
    assert "Hello" in edit.content and edit.updatetime > T0.timestamp()
    store = CmsStore(spark, root)
    bodies = {r.id: (r.content, r.updatetime) for r in store.current_bodies().collect()}
    assert bodies[2] == (edit.content, edit.updatetime) and bodies[1][1] is None
    assert {r.id: r.content for r in store.read("bodies").collect()}[2] == OLD_BODY
    assert cj.update_edited_articles(spark, crawl_dir, root).count() == 0
