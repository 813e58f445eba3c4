"""Images mirrored from two streams: made-up pages and bytes in any order, cut and restarted anywhere."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import made_up as mu
from presswork.functions.rules import RuleBook
from presswork.session import run_folder
from presswork.sources.store import CmsStore
from presswork.sources.tables import SCHEMAS, read_table
from presswork.streaming import images as si

B = mu.BASE
T0 = dt.datetime(2024, 3, 1)


def at(hour: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hour)


def page(page_id: int, name: str, hour: int, images: list[str], status: int = 200):
    html = mu.article_html("", "", "".join(f'<img src="{i}">' for i in images))
    return (page_id, f"{B}/info/{name}", f"{B}/info/{name}", at(hour), status, html)


PAGES = [
    page(1, "1.htm", 5, ["/up/a.png", "/up/a.png", "x?f=jpeg", "/dir/"]),
    page(2, "2.htm", 2, ["/up/a.png", "y?f=jpeg", "never.png"]),
    page(3, "1.htm", 9, ["late.png"]),
    page(4, "3.htm", 1, ["lost.png"], status=404),
]
BLOBS = [
    (1, f"{B}/up/a.png", "elsewhere", at(7), b"A later"),
    (2, f"{B}/up/a.png", "elsewhere", at(3), b"A first"),
    (3, f"{B}/info/x?f=jpeg", "", at(4), b"X"),
    (4, f"{B}/info/y?f=jpeg", "", at(4), b"Y"),
    (5, f"{B}/dir/", "", at(4), b"no key"),
    (6, f"{B}/info/late.png", "", at(4), b""),
    (7, f"{B}/info/late.png", "", at(20), b"L"),
    (8, f"{B}/unwanted.png", "", at(4), b"U"),
]
EXPECTED = {
    f"{B}/up/a.png": ("weappnews/a.png", at(2), at(3)),
    f"{B}/info/x?f=jpeg": ("weappnews/jpeg", at(5), at(4)),
    f"{B}/info/y?f=jpeg": ("weappnews/jpeg", at(2), at(4)),
    f"{B}/info/never.png": ("weappnews/never.png", at(2), None),
    f"{B}/info/late.png": ("weappnews/late.png", at(9), at(20)),
    f"{B}/dir/": (None, at(5), at(4)),
}


@pytest.mark.parametrize(
    "steps",
    [[(PAGES, BLOBS)], [([], BLOBS[:7]), (PAGES[2:], []), ([], BLOBS[7:]), (PAGES[:2], [])], [(PAGES, []), ([], BLOBS[6:]), ([], BLOBS[:6] + BLOBS[:1])]],
    ids=["at once", "bytes first", "articles first"],
)
def test_each_image_is_stored_once_whatever_arrives_first(spark, small_dir, steps):
    root = run_folder(spark, "image stream")  # a folder whose name is changed in file addresses
    rules = RuleBook.load(read_table(spark, small_dir, "site_rules"))
    store = CmsStore(spark, f"{root}/store")
    folders = {name: f"{root}/{name}" for name in ("crawl_pages", "image_blobs")}
    for folder in folders.values():
        os.makedirs(folder.removeprefix("file:"))
    for step in steps:
        for (name, folder), rows in zip(folders.items(), step, strict=True):
            if rows:
                spark.createDataFrame(rows, SCHEMAS[name]).repartition(2).write.mode("append").parquet(folder)
        streams = [spark.readStream.schema(SCHEMAS[name]).parquet(folder) for name, folder in folders.items()]
        si.start_image_mirror(*streams, rules, store, "campus_news", f"{root}/checkpoint", available_now=True).awaitTermination()
    assert store.committed() == list(range(len(steps)))
    assert {r.image_url: (r.object_key, r.wanted_at, r.arrived_at) for r in si.read_image_arrivals(store).collect()} == EXPECTED
    assets = sorted((r.object_key, bytes(r.content)) for r in store.read("assets").collect())
    assert [key for key, _ in assets] == ["weappnews/a.png", "weappnews/jpeg", "weappnews/late.png"]
    assert assets[0][1] in (b"A first", b"A later") and assets[2][1] == b"L"
    stored = [url for url, (key, _, arrived) in EXPECTED.items() if key and arrived]
    assert sorted(r.url for r in store.read("seen").collect()) == sorted(stored)
    assert [(r.url, r.reason) for r in store.read("rejects").collect()] == [(f"{B}/dir/", "no_key")]
