"""Image keys, the body rewrite and the asset store, on made-up records."""

from __future__ import annotations

from pyspark.sql import functions as F

from presswork.operators import images as im

M = im.DEFAULT_BASE_URL + "weappnews/"


def keys(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "image_url string")
    return {r[0]: r[1] for r in df.select("image_url", im.object_key(F.col("image_url"))).collect()}


def test_object_keys(spark):
    got = keys(spark, ["/up/a.png", "http://h/x/640?wx_fmt=jpeg", "http://h/get?id=QUJD=", "http://h/dir/", "a==", "plain"])
    assert got == {
        "/up/a.png": "weappnews/a.png",
        "http://h/x/640?wx_fmt=jpeg": "weappnews/jpeg",
        "http://h/get?id=QUJD=": "weappnews/QUJD",
        "http://h/dir/": None,
        "a==": None,
        "plain": "weappnews/plain",
    }


def rewrite(spark, content, img):
    df = spark.createDataFrame([(1, content, img)], "seq long, content string, img array<string>")
    row = im.rewrite_image_links(df).collect()[0]
    return row["content"], row["image"]


def test_rewrite_replaces_whole_src_values_only(spark):
    content = (
        '<p>see http://h/a/x.png</p><img src="http://h/a/x.png"><img alt="" src=\'http://h/a/x.png\'>'
        '<img src="http://h/a/x.png?v=2"><a href="http://h/a/x.png">x</a>'
    )
    out, cover = rewrite(spark, content, ["http://h/a/x.png", "http://h/a/x.png"])
    assert out == (
        f'<p>see http://h/a/x.png</p><img src="{M}x.png"><img alt="" src=\'{M}x.png\'>'
        '<img src="http://h/a/x.png?v=2"><a href="http://h/a/x.png">x</a>'
    )
    assert cover == M + "x.png"


def test_rewrite_matches_the_escaped_spelling_and_skips_links_without_key(spark):
    content = '<img src="http://h/dir/"><img src="http://h/get?a=1&amp;b=2">'
    out, cover = rewrite(spark, content, ["http://h/dir/", "http://h/get?a=1&b=2"])
    assert out == f'<img src="http://h/dir/"><img src="{M}2">'
    assert cover == M + "2"


def test_rewrite_without_images_keeps_content_and_empty_cover(spark):
    assert rewrite(spark, "<p>$1 \\ text</p>", []) == ("<p>$1 \\ text</p>", "")
    assert rewrite(spark, "<p>x</p>", None) == ("<p>x</p>", "")


def test_store_keeps_lowest_url_then_never_overwrites(spark):
    cands = spark.createDataFrame(
        [("weappnews/jpeg", "http://b/1?wx_fmt=jpeg", b"B"), ("weappnews/jpeg", "http://a/2?wx_fmt=jpeg", b"A"), ("weappnews/c.png", "http://c/c.png", b"C")],
        "object_key string, image_url string, content binary",
    )
    empty = spark.createDataFrame([], "object_key string, image_url string, content binary")
    first = sorted(tuple(r) for r in im.new_assets(cands, empty).collect())
    assert first == [("weappnews/c.png", "http://c/c.png", bytearray(b"C")), ("weappnews/jpeg", "http://a/2?wx_fmt=jpeg", bytearray(b"A"))]
    stored = spark.createDataFrame([("weappnews/jpeg", "http://z/9?wx_fmt=jpeg", b"Z")], "object_key string, image_url string, content binary")
    assert [r[0] for r in im.new_assets(cands, stored).collect()] == ["weappnews/c.png"]


def test_rewrite_of_an_unquoted_address_with_many_slashes_ends_at_once(spark):
    # made-up tag: an unquoted value with an equals sign after every slash, which could be read in many ways
    tag = "<img data-u=" + "b/c=" * 5000
    out, _ = rewrite(spark, tag + "> " + tag + " src=http://h/a/x.png>", ["http://h/a/x.png"])
    assert out == tag + "> " + tag + f" src={M}x.png>"
