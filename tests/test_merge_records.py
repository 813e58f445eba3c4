"""The merge on hand-written records, from empty state: ids, bodies, tag postings and odd rows."""

from __future__ import annotations

from presswork.operators import merge as mg
from presswork.plans import merge_jobs as mj
from presswork.session import run_folder
from presswork.sources.store import CmsStore
from presswork.sources.tables import SCHEMAS

RUN_TIME = 1_700_000_000
LONG_TITLE = "t" * 250

# The first record has the usual sample values of such a feed; the others are made up for the test.
RECORDS = [
    # seq, source, article_url, title, tags, createtime, power, author, content, img
    (1, "campus", "http://article.url", "title", "yqfk", 1234567890, "all", "author", "content", ["http://img.url"]),
    (2, "campus", "http://other.url", "title", "yqfk", 1234567890, "student", None, "later body", []),
    (3, "campus", "http://empty.url", "no body yet", "a,a,", 1234567891, None, "x", "", None),
    (4, "campus", "http://long.url", LONG_TITLE, " b", 1234567892, "teacher", "y", "long body", []),
    (5, "campus", "http://long2.url", LONG_TITLE + "zzz", " b", 1234567892, "teacher", "z", "second body", []),
    (6, "nowhere", "http://lost.url", "lost", "yqfk", 1234567893, "all", "", "c", []),
    (7, "campus", "http://empty.url", "no body yet", "a,a,", 1234567891, None, "x", "now a body", None),
]


def feed(spark, records):
    rows = [r + (None,) for r in records]
    return spark.createDataFrame(rows, SCHEMAS["feed_records"])


def channels(spark):
    return spark.createDataFrame([("campus", 46, "news"), ("nowhere", 0, "broken")], SCHEMAS["channels"])


def test_one_record_into_empty_state(spark):
    store = CmsStore(spark, run_folder(spark, "one-record"))
    assert mj.merge_batch(store, 0, feed(spark, RECORDS[:1]), channels(spark), RUN_TIME)
    assert [tuple(r) for r in mj.store_result(store).collect()] == [(1, 46, "title", "yqfk", 1234567890, "all", True)]
    assert [tuple(r) for r in store.read("bodies").collect()] == [(1, "content", "author", 2)]
    tags = mg.tag_index(store.read("tag_postings"), store.read("tags")).collect()
    assert [(r["tag_id"], r["name"], list(r["archives"]), r["nums"]) for r in tags] == [(1, "yqfk", [1], 1)]
    archive = store.read("archives").collect()[0]
    assert (archive["model_id"], archive["status"], archive["publishtime"]) == (1, "normal", RUN_TIME)
    assert archive["image"] == "http://cdn.mirror.test/weappnews/img.url"
    assert not mj.merge_batch(store, 0, feed(spark, RECORDS[:1]), channels(spark), RUN_TIME)
    assert mj.merge_batch(store, 1, feed(spark, RECORDS[:1]), channels(spark), RUN_TIME)
    assert store.read("archives").count() == 1 and store.read("bodies").count() == 1
    assert store.read("tag_postings").count() == 1


def test_odd_records(spark):
    store = CmsStore(spark, run_folder(spark, "odd-records"))
    mj.merge_batch(store, 0, feed(spark, RECORDS), channels(spark), RUN_TIME)
    result = {r["id"]: tuple(r) for r in mj.store_result(store).collect()}
    # seq 2 shares seq 1's key under another access level: one archive, widened to 'all'.
    assert result[1] == (1, 46, "title", "yqfk", 1234567890, "all", True)
    # The body of 'no body yet' comes from seq 7, not from seq 3, which created the archive.
    assert result[2][2:] == ("no body yet", "a,a,", 1234567891, "all", True)
    # Titles are cut to 200 characters before keying, so seq 4 and 5 are one archive.
    assert result[3][2] == "t" * 200 and result[3][5] == "teacher"
    assert len(result) == 3
    bodies = {r["id"]: r["content"] for r in store.read("bodies").collect()}
    assert bodies == {1: "content", 2: "now a body", 3: "long body"}
    tags = {r["name"]: list(r["archives"]) for r in mg.tag_index(store.read("tag_postings"), store.read("tags")).collect()}
    assert tags == {"yqfk": [1], "a": [2, 2], "": [2], " b": [3]}
    rejects = [(r["url"], r["reason"]) for r in store.read("rejects").collect()]
    assert rejects == [("http://lost.url", "no_channel")]
    seen = sorted(r["url"] for r in store.read("seen").collect())
    assert seen == ["http://article.url", "http://empty.url", "http://long.url"]
