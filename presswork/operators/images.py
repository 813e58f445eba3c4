"""Image assets: object keys, byte pairing, one blob per key, link rewriting.

Images are fetched once per absolute URL and mirrored under an object key
derived from the URL's last path piece. Several URLs can map to one key
(every ``...?wx_fmt=jpeg`` link ends in ``jpeg``); the key naming is kept
as it is, collisions are reported, and the store keeps exactly one blob per
key: the stored one, else the candidate with the lowest ``image_url``.

Everything here is built-in expressions, joins and partial aggregates.
Fetches are chosen by their ids alone; the bytes of the chosen ones are
looked up by ``blob_id`` last, so no bytes gather under a common key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.functions.urls import resolve

KEY_PREFIX = "weappnews/"
DEFAULT_BASE_URL = "http://cdn.mirror.test/"


def key_piece(url: Column) -> Column:
    """The name piece of an image URL, or null.

    Take the text after the last '/', split it on '=', and use the last
    piece, or the one before it when the last is empty.
    """
    pieces = F.split(F.substring_index(url, "/", -1), "=", -1)
    n = F.size(pieces)
    last = F.get(pieces, n - 1)
    before = F.get(pieces, n - 2)
    piece = F.when(last != "", last).otherwise(F.nullif(before, F.lit("")))
    return F.when(url.isNotNull(), piece)


def object_key(url: Column, prefix: str = KEY_PREFIX) -> Column:
    """``prefix`` plus the URL's name piece; null when the piece is empty or missing."""
    return F.concat(F.lit(prefix), key_piece(url))


def mirror_url(key: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    return F.concat(F.lit(base_url), key)


def non_empty(content: Column) -> Column:
    return content.isNotNull() & (F.length(content) > 0)


def assign_asset_keys(image_urls: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """``(image_url, object_key, mirror_url)`` per distinct image URL."""
    urls = image_urls.select("image_url").where(F.col("image_url").isNotNull()).distinct()
    key = object_key(F.col("image_url"))
    return urls.select("image_url", key.alias("object_key"), mirror_url(key, base_url).alias("mirror_url"))


def asset_key_collisions(image_urls: DataFrame) -> DataFrame:
    """Keys reached by two or more distinct image URLs, with those URLs in code-point order.

    URLs are made distinct per key before they are listed, so a link
    fetched for many articles appears once.
    """
    keyed = (
        image_urls.select("image_url")
        .where(F.col("image_url").isNotNull())
        .distinct()
        .select("image_url", object_key(F.col("image_url")).alias("object_key"))
        .where(F.col("object_key").isNotNull())
    )
    return (
        keyed.groupBy("object_key")
        .agg(F.count(F.lit(1)).alias("n_urls"), F.array_sort(F.collect_list("image_url")).alias("urls"))
        .where(F.col("n_urls") >= 2)
    )


def latest_fetches(blobs: DataFrame, by: list[str]) -> DataFrame:
    """Per group of ``by``: the ``blob_id`` of its latest non-empty fetch.

    Latest is the highest ``fetched_at``, ties to the highest ``blob_id``.
    Groups whose every fetch is empty are left out.
    """
    latest = F.max(F.struct("fetched_at", "blob_id"))["blob_id"]
    return blobs.where(non_empty(F.col("content"))).groupBy(*by).agg(latest.alias("blob_id"))


def with_bytes(chosen: DataFrame, blobs: DataFrame) -> DataFrame:
    """``chosen`` fetches with their ``content``.

    AQE broadcasts the chosen ids when it measures them small, and the bytes
    are then read where they lie.
    """
    return chosen.join(blobs.select("blob_id", "content"), "blob_id").drop("blob_id")


def pair_image_bytes(blobs: DataFrame) -> DataFrame:
    """One row per ``(article_url, image_url)`` with its latest non-empty bytes and a status.

    ``status`` is ``'ok'`` when bytes were found, else ``'empty'``.
    """
    pairs = blobs.select("article_url", "image_url").distinct()
    found = with_bytes(latest_fetches(blobs, ["article_url", "image_url"]), blobs)
    return pairs.join(found, ["article_url", "image_url"], "left").select(
        "article_url",
        "image_url",
        "content",
        F.when(F.col("content").isNotNull(), F.lit("ok")).otherwise(F.lit("empty")).alias("status"),
    )


def asset_candidates(blobs: DataFrame) -> DataFrame:
    """``(object_key, image_url, blob_id)``: one candidate per image URL with bytes and a key."""
    latest = latest_fetches(blobs, ["image_url"])
    return latest.select(object_key(F.col("image_url")).alias("object_key"), "image_url", "blob_id").where(
        F.col("object_key").isNotNull()
    )


def new_assets(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Assets to add: per key not yet stored, the candidate with the lowest ``image_url``, without its bytes."""
    others = [c for c in candidates.columns if c not in ("object_key", "image_url")]
    first = candidates.groupBy("object_key").agg(F.min(F.struct("image_url", *others)).alias("_a"))
    return first.join(stored.select("object_key"), "object_key", "left_anti").select("object_key", "_a.*")


def image_links(records: DataFrame, base_col: str, images_col: str) -> DataFrame:
    """One row per distinct ``(row key, raw link)`` of an image array, with the link resolved."""
    raw = records.select("*", F.explode(images_col).alias("raw_link")).where(F.col("raw_link").isNotNull())
    return raw.withColumn("link", resolve(F.col(base_col), F.col("raw_link")))


def _quote(text: Column) -> Column:
    """A Java regex matching ``text`` literally."""
    return F.concat(F.lit("\\Q"), F.replace(text, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def _replacement(text: Column) -> Column:
    """``text`` escaped for use as a regex replacement (``\\`` and ``$`` are literal)."""
    return F.regexp_replace(text, r"([\\$])", r"\\$1")


def _html_spelling(link: Column) -> Column:
    return F.replace(link, F.lit("&"), F.lit("&amp;"))


# An img tag up to the value of its src: whole attributes are stepped over, quoted or not. Every part takes all it can
# and gives nothing back, so there is one way to read a tag, however it is written.
IMG_TO_SRC = r"""((?i:<img)(?:[\s/]++[^\s=>/"']++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?+)*?[\s/]++(?i:src)\s*+=\s*+)"""


def cover_image(links: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Mirror URL of the first link that has an object key, else ``''``."""
    keyed = F.filter(F.coalesce(links, F.array().cast("array<string>")), lambda l: object_key(l).isNotNull())
    return F.coalesce(mirror_url(object_key(F.get(keyed, 0)), base_url), F.lit(""))


def rewrite_image_links(records: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Point every ``<img src>`` that equals a link of ``img`` at its mirror, and pick the cover.

    Each distinct link is replaced only as a whole ``src`` attribute value,
    written raw or with ``&`` escaped as ``&amp;``, so a link that is part of
    another link or appears in text is left alone. Links without a key stay.
    ``image`` is the mirror URL of the first link with a key, else ``''``.
    Runs as one JVM-side fold per row.
    """
    links = F.coalesce(F.col("img"), F.array().cast("array<string>"))
    keyed = F.filter(F.array_distinct(links), lambda l: object_key(l).isNotNull())

    def swap(acc: Column, link: Column) -> Column:
        spelled = F.concat(_quote(link), F.lit("|"), _quote(_html_spelling(link)))
        pattern = F.concat(F.lit(IMG_TO_SRC + "(?:([\"'])(?:"), spelled, F.lit(")\\2|(?:"), spelled, F.lit(r")(?=[\s>]))"))
        target = F.concat(F.lit("$1$2"), _replacement(mirror_url(object_key(link), base_url)), F.lit("$2"))
        return F.regexp_replace(acc, pattern, target)

    content = F.aggregate(keyed, F.col("content"), swap)
    return records.select("*").withColumn("content", content).withColumn("image", cover_image(links, base_url))
