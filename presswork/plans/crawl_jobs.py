"""Whole crawls into the CMS tables: a first load, a sweep for missed articles, a replay run by run, later edits.

All of them shape the same records: every extracted article joined to the
listing entry that found it, its image links pointing at their mirrors. They
differ in which pages and entries count, and in the state they start from.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.urls import link_key
from presswork.operators import articles as ar
from presswork.operators import images as im
from presswork.operators import listing as ls
from presswork.operators import pages as pg
from presswork.plans.discovery_jobs import Crawl
from presswork.plans.ingest_jobs import record_deltas
from presswork.plans.merge_jobs import _base_state
from presswork.session import cut_lineage, run_folder
from presswork.sources.store import CmsStore
from presswork.sources.tables import SCHEMAS, read_table

Hooks = dict[str, Callable[[Column], Column]]


def listed_records(c: Crawl, entries: DataFrame, hooks: Hooks | None = None) -> DataFrame:
    """Merge candidates from the current pages that ``entries`` link to by exact URL, written out.

    ``seq`` is the discovery index of an article's first entry. Articles on
    hosts that aren't allowed are left out. ``hooks`` change columns last.
    """
    linked = c.snapshot_ids.join(entries.select(F.col("link").alias("url")).distinct(), "url", "left_semi")
    attached = ar.attach_listing(c.articles_of(linked), c.snapshot_ids, ar.listing_dates(entries, c.rules), c.rules)
    allowed = ls.allowed_hosts(attached.withColumn("link", F.col("url")), c.rules).where("allowed")
    records = allowed.select(
        F.col("index").alias("seq"),
        "url",
        "link",
        "source",
        "article_url",
        "title",
        F.col("block_type").alias("tags"),
        F.col("create_time").alias("createtime"),
        F.lit("all").alias("power"),
        F.coalesce("author", F.lit("")).alias("author"),
        F.col("body_html").alias("content"),
        F.col("images").alias("img"),
        F.current_timestamp().alias("received_at"),
    )
    return cut_lineage(ar.apply_field_hooks(im.rewrite_image_links(records).drop("image"), hooks))


def no_images(c: Crawl) -> DataFrame:
    return c.spark.createDataFrame([], SCHEMAS["image_blobs"])


def loaded_archives(store: CmsStore) -> DataFrame:
    """Every archive of a crawl's own store with the page that created it and the body it has."""
    created = store.read("origins").where("part = 'archives'").select("id", "article_url")
    archives = store.read("archives").select("id", "title", "tags", "createtime", "image")
    return archives.join(created, "id").join(store.read("bodies"), "id", "left").select("id", "article_url", "title", "tags", "createtime", "image", "content", "author", "style")


def backfill_crawl(spark: SparkSession, data_dir: str, run_time: int | None = None, hooks: Hooks | None = None) -> DataFrame:
    """First load of a crawl into empty tables, committed as one batch; the last entry found is written first."""
    c = Crawl(spark, data_dir, max_depth=None)
    store = CmsStore(spark, run_folder(spark, "crawl_backfill"))
    records = listed_records(c, c.numbered, hooks)
    store.commit(0, record_deltas(store, c, records, c.t.channels, c.t.image_blobs, int(run_time or time.time()), backfill=True))
    return loaded_archives(store)


def sweep_missed_articles(spark: SparkSession, data_dir: str, run_time: int | None = None, root: str | None = None) -> DataFrame:
    """Store every listed article that isn't stored yet, however deep its listing lies.

    ``missed`` marks articles that incremental runs never reach, because all
    their entries lie below the page where a section is cut off. ``root`` is
    the store to go on with, by default a new one over the stored tables.
    """
    c = Crawl(spark, data_dir, max_depth=None)
    store = CmsStore(spark, root or run_folder(spark, "crawl_sweep"), _base_state(c.t))
    seen = store.read("seen")
    records = listed_records(c, c.numbered)
    stored = seen.where("kind = 'article'").select("source", "url").distinct()
    for name in ("url", "article_url"):
        records = records.join(stored.withColumnRenamed("url", name), ["source", name], "left_anti")
    records = cut_lineage(records)
    deltas = record_deltas(store, c, records, c.t.channels, no_images(c), int(run_time or time.time()))
    outcomes = cut_lineage(deltas["_outcomes"])
    store.commit(max(store.committed(), default=-1) + 1, deltas)

    flags = ls.cutoff_flags(c.numbered.where(F.col("link").isNotNull()), seen)
    reached = flags.groupBy(link_key(F.col("link")).alias("link_key")).agg(F.max("kept").alias("reached"))
    found = records.select("seq", "url", link_key(F.col("url")).alias("link_key")).join(outcomes, "seq").join(reached, "link_key")
    return found.select("url", F.col("seq").alias("index"), "id", "archive_outcome", "body_outcome", (~F.col("reached")).alias("missed"))


class _CrawlUntil(Crawl):
    """A crawl over the fetches made before a point in time; None takes all."""

    def __init__(self, spark: SparkSession, data_dir: str, end):
        super().__init__(spark, data_dir, max_depth=None)
        self.end = end

    @property
    def pages(self) -> DataFrame:
        return self.t.crawl_pages if self.end is None else self.t.crawl_pages.where(F.col("fetched_at") < F.lit(self.end))


def replay_crawl_runs(spark: SparkSession, data_dir: str, run_time: int | None = None, root: str | None = None) -> DataFrame:
    """Build the CMS tables run by run, each run knowing what earlier ones stored.

    Every run is one batch of the store at ``root``, so a replay that was
    stopped goes on after the last finished run. URLs count as stored when
    they are equivalent (``link_key``) to one that is.
    """
    store = CmsStore(spark, root or run_folder(spark, "crawl_replay"))
    runs = read_table(spark, data_dir, "crawl_runs").orderBy("started_at", "run_id").collect()  # one row per crawl ever started
    for number, run in enumerate(runs):
        if number in store.committed():
            continue
        c = _CrawlUntil(spark, data_dir, runs[number + 1]["started_at"] if number + 1 < len(runs) else None)
        seen = cut_lineage(store.read("seen").where("kind = 'article'").select("source", "kind", link_key(F.col("url")).alias("url")).distinct())
        keyed = c.numbered.withColumn("exact", F.col("link")).withColumn("link", link_key(F.col("link")))
        kept = ls.incremental_cutoff(keyed, seen).withColumn("link", F.col("exact")).drop("exact", "seen")
        records = listed_records(c, kept)
        for name in ("url", "article_url"):
            known = seen.select("source", F.col("url").alias("known"))
            records = records.withColumn("known", link_key(F.col(name))).join(known, ["source", "known"], "left_anti").drop("known")
        store.commit(number, record_deltas(store, c, cut_lineage(records), c.t.channels, no_images(c), int(run_time or time.time())))

    numbers = spark.createDataFrame([(k, r["run_id"]) for k, r in enumerate(runs)], "batch long, run_id long")
    origins = store.batches_of("origins").join(numbers, "batch")
    created = origins.where("part = 'archives'").select("id", "run_id", "article_url")
    bodies = origins.where("part = 'bodies'").select("id", F.col("run_id").alias("body_run_id")).join(store.read("bodies").select("id", "content"), "id")
    archives = store.read("archives").select("id", "title", "tags", "createtime").join(created, "id").join(bodies, "id", "left")
    return archives.select("id", "run_id", "article_url", "title", "tags", "createtime", "body_run_id", "content")


class _FirstFetches(Crawl):
    """A crawl that takes every article page as it was first fetched, and listings as they are now."""

    @cached_property
    def snapshot_ids(self) -> DataFrame:
        now = pg.snapshot_ids(self.pages)
        first = self.pages.where(pg.usable()).groupBy("url").agg(F.min(F.struct("fetched_at", "page_id", "final_url")).alias("f")).select("url", "f.*")
        listings = ls.listing_pages(now, self.rules).join(ls.entries(self.current_listings).select("url").distinct(), "url", "left_semi")
        kept = now.join(listings.select("url"), "url", "left_semi").select("url", "page_id", "final_url", "fetched_at")
        return cut_lineage(first.join(listings.select("url"), "url", "left_anti").select(*kept.columns).unionByName(kept))

    @cached_property
    def current_listings(self) -> DataFrame:
        return Crawl(self.spark, self.t.data_dir, self.max_depth).listings


def update_edited_articles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring stored bodies up to date with later fetches of the pages they came from.

    The store at ``root`` is loaded first if it is empty, from each article's
    first fetch. Edits are committed as one batch; ids, titles, tags, dates,
    postings and seen URLs stay, and a page without a body edits nothing.
    """
    store = CmsStore(spark, root or run_folder(spark, "crawl_edits"))
    if not store.committed():
        first = _FirstFetches(spark, data_dir, max_depth=None)
        store.commit(0, record_deltas(store, first, listed_records(first, first.numbered), first.t.channels, no_images(first), int(time.time()), backfill=True))
    c = Crawl(spark, data_dir)
    origins = store.read("origins").where("part = 'bodies'").select("id", "url")
    fresh = c.articles_of(c.snapshot_ids.join(origins.select("url").distinct(), "url", "left_semi"))
    shaped = fresh.select("url", F.coalesce("author", F.lit("")).alias("author"), F.col("body_html").alias("content"), F.col("images").alias("img"))
    times = c.snapshot_ids.select("url", F.col("fetched_at").cast("long").alias("updatetime"))
    style = F.when(F.size("img") > 0, 2).otherwise(0)
    now = im.rewrite_image_links(shaped).select("url", "content", "author", style.alias("style")).where("content <> ''").join(times, "url")
    old = store.current_bodies().select("id", *[F.col(f).alias(f"old_{f}") for f in ("content", "author", "style")])
    differs = F.lit(False)
    for name in ("content", "author", "style"):
        differs |= ~F.col(name).eqNullSafe(F.col(f"old_{name}"))
    edited = cut_lineage(origins.join(now, "url").join(old, "id").where(differs).select("id", "url", "content", "author", "style", "updatetime"))
    store.commit(max(store.committed()) + 1, {"edits": edited})
    return edited
