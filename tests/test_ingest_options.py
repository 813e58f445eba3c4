"""A first load of a made-up crawl: write order, field hooks, covers, and image bytes that arrive a run later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import made_up
from presswork.plans import ingest_jobs as ij
from presswork.plans.discovery_jobs import Crawl
from presswork.session import run_folder
from presswork.sources.store import CmsStore
from presswork.sources.tables import SCHEMAS


def test_first_load_and_late_images(spark, tmp_path, small_dir):
    crawl = Crawl(spark, made_up.write_tables(str(tmp_path / "crawl"), small_dir), max_depth=None)
    store = CmsStore(spark, run_folder(spark, "first-load"))
    channels = spark.createDataFrame([("campus_news", 46, "news")], SCHEMAS["channels"])
    no_images = spark.createDataFrame([], SCHEMAS["image_blobs"])
    ij.ingest_batch(store, 0, crawl, channels, no_images, 1, backfill=True, hooks={"title": F.upper})

    archives = store.read("archives").orderBy("id").collect()
    # The last entry found is written first.
    assert [(a["id"], a["title"]) for a in archives] == [(1, "NINTH"), (2, "SECOND"), (3, "FIRST & ONE")]
    assert [a["image"] for a in archives] == ["", "", "http://cdn.mirror.test/weappnews/a.png"]
    assert store.read("assets").count() == 0

    url = f"{made_up.BASE}/up/a.png"
    late = [(1, url, f"{made_up.BASE}/info/1.htm", dt.datetime(2024, 3, 11), bytearray(b"made up"))]
    images = spark.createDataFrame(late, SCHEMAS["image_blobs"])
    for batch in (1, 2):
        ij.ingest_batch(store, batch, crawl, channels, images, 2)
        assert [(a["image_url"], bytes(a["content"])) for a in store.read("assets").collect()] == [(url, b"made up")]
    seen = store.read("seen").where("kind = 'image'").collect()
    assert [(s["source"], s["url"]) for s in seen] == [("campus_news", url)]
    assert store.read("archives").count() == 3
