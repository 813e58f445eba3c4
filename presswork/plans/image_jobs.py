"""Image jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``mirror_batch`` is the whole image step of a run: it skips images already
seen, pairs the rest with their bytes, stores one blob per new object key
and commits assets, seen image URLs and rejects together into a
``CmsStore``, so a rerun of the same input adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import feed as fd
from presswork.operators import images as im
from presswork.operators import listing as ls
from presswork.plans.discovery_jobs import Crawl
from presswork.session import cut_lineage, run_folder
from presswork.sources.sinks import write_rejects
from presswork.sources.store import CmsStore
from presswork.sources.tables import Tables


def assign_asset_keys(spark: SparkSession, data_dir: str, base_url: str = im.DEFAULT_BASE_URL) -> DataFrame:
    return im.assign_asset_keys(Tables(spark, data_dir).image_blobs, base_url)


def asset_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.asset_key_collisions(Tables(spark, data_dir).image_blobs)


def pair_image_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image pairs with their latest bytes; pairs with none are also written to rejects."""
    pairs = cut_lineage(im.pair_image_bytes(Tables(spark, data_dir).image_blobs))
    empty = pairs.where(F.col("status") == "empty").select(
        F.col("image_url").alias("url"), F.lit("empty_image").alias("reason"), F.col("article_url").alias("ref")
    )
    write_rejects(spark, empty, "image")
    return pairs


def image_rejects(blobs: DataFrame) -> DataFrame:
    """``(url, reason, ref)``: pairs with no bytes (``empty_image``) and URLs with no key (``no_key``)."""
    pairs = im.pair_image_bytes(blobs)
    empty = pairs.where(F.col("status") == "empty").select(
        F.col("image_url").alias("url"), F.lit("empty_image").alias("reason"), F.col("article_url").alias("ref")
    )
    no_key = (
        blobs.select("image_url")
        .distinct()
        .where(im.object_key(F.col("image_url")).isNull())
        .select(F.col("image_url").alias("url"), F.lit("no_key").alias("reason"), F.lit(None).cast("string").alias("ref"))
    )
    return empty.unionByName(no_key)


def crawl_source(t: Tables) -> str:
    """The source name the crawl's seen rows are kept under (the first section's, from configuration)."""
    row = t.crawl_sections.orderBy("section_no").select("source").first()
    return row["source"] if row else "default"


def mirror_deltas(store: CmsStore, blobs: DataFrame) -> dict[str, DataFrame]:
    """The assets, seen image URLs (still without ``source``) and rejects one batch of fetched images adds to ``store``.

    Image URLs already seen (kind ``image``, any source) are skipped. Every
    candidate URL is marked seen: its bytes were stored, or its key already
    held a blob, whether from an earlier batch or from a lower URL of this one.
    """
    seen_images = store.read("seen").where(F.col("kind") == "image").select(F.col("url").alias("image_url"))
    stored_rejects = store.read("rejects").where(F.col("stage") == "image")
    todo = blobs.join(seen_images.distinct(), "image_url", "left_anti")
    candidates = cut_lineage(im.asset_candidates(todo))
    stored = store.read("assets")
    fresh = im.with_bytes(im.new_assets(candidates, stored), todo)
    seen_delta = candidates.select(F.lit("image").alias("kind"), F.col("image_url").alias("url"))
    rejects = image_rejects(todo).select(F.col("url"), F.lit("image").alias("stage"), "reason", "ref")
    # Images without bytes or a key are never marked seen, so each run meets them again.
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("url", "reason", "ref")]
    rejects = rejects.alias("r").join(stored_rejects.alias("s"), same, "left_anti")
    return {"assets": fresh, "seen": seen_delta, "rejects": rejects}


def mirror_batch(store: CmsStore, batch_id: int, blobs: DataFrame, source: str) -> bool:
    """Mirror one batch of fetched images into ``store``; False when the batch was already committed."""
    if batch_id in store.committed():
        return False
    deltas = mirror_deltas(store, blobs)
    deltas["seen"] = deltas["seen"].withColumn("source", F.lit(source))
    return store.commit(batch_id, deltas)


def store_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one blob per object key into an empty asset store and return the stored assets."""
    t = Tables(spark, data_dir)
    store = CmsStore(spark, run_folder(spark, "assets"))
    candidates = cut_lineage(im.asset_candidates(t.image_blobs))
    store.commit(0, {"assets": im.with_bytes(im.new_assets(candidates, store.read("assets")), t.image_blobs)})
    return store.read("assets")


def mirror_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assets stored by one mirroring run over the image table, given the seen set."""
    t = Tables(spark, data_dir)
    store = CmsStore(spark, run_folder(spark, "image_store"), {"seen": t.seen_urls})
    mirror_batch(store, 0, t.image_blobs, crawl_source(t))
    return store.read("assets")


def image_manifest(spark: SparkSession, data_dir: str, source: str = "campus_news") -> DataFrame:
    """Image links of current article pages still to fetch: resolved, on allowed hosts, not seen for ``source``."""
    c = Crawl(spark, data_dir)
    refs = im.image_links(c.articles.select("url", "images"), "url", "images")
    checked = ls.allowed_hosts(refs.where(F.col("link").isNotNull()), c.rules).where(F.col("allowed"))
    seen = c.t.seen_urls.where((F.col("kind") == "image") & (F.col("source") == source)).select(F.col("url").alias("link")).distinct()
    return (
        checked.join(seen, "link", "left_anti")
        .select(F.col("url").alias("article_url"), F.col("link").alias("image_url"))
        .distinct()
    )


def rewrite_image_links(spark: SparkSession, data_dir: str, base_url: str = im.DEFAULT_BASE_URL) -> DataFrame:
    feed = fd.distinct_feed(Tables(spark, data_dir).feed_records).where(F.col("content").isNotNull())
    return im.rewrite_image_links(feed.select("seq", "content", "img"), base_url).select("seq", "content", "image")


def unstored_images(feed: DataFrame, blobs: DataFrame) -> DataFrame:
    """``(seq, link, reason)`` for record image links whose mirror copy cannot exist."""
    links = im.image_links(
        fd.distinct_feed(feed).select("seq", "article_url", "img"), "article_url", "img"
    ).where(F.col("link").isNotNull())
    links = links.select("seq", "link").distinct()
    fetched = blobs.where(im.non_empty(F.col("content"))).select(F.col("image_url").alias("link")).distinct()
    flagged = links.join(fetched.withColumn("_stored", F.lit(True)), "link", "left")
    reason = F.when(im.object_key(F.col("link")).isNull(), F.lit("no_key")).when(
        F.col("_stored").isNull(), F.lit("not_stored")
    )
    return flagged.select("seq", "link", reason.alias("reason")).where(F.col("reason").isNotNull())


def unstored_image_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record image links pointing at mirror copies that were never stored; also written to rejects."""
    t = Tables(spark, data_dir)
    report = cut_lineage(unstored_images(t.feed_records, t.image_blobs))
    write_rejects(spark, report.select(F.col("link").alias("url"), "reason", F.col("seq").alias("ref")), "image")
    return report
