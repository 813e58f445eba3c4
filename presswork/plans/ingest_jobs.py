"""Whole runs: discovery of new article links, and the incremental ingest into the CMS tables.

Discovery walks every section from its seed, numbers the entries, cuts
each section at the first listing page holding an already-stored link,
drops stored links, keeps allowed hosts, keeps the first of equivalent
links and routes each to its site rule. Seen links are removed *before*
article extraction, the one costly Python step, because Catalyst cannot
push a filter through it.

The ingest extracts only the newly discovered pages, attaches their listing
context, rewrites image links to their mirrors, shapes CMS records and
merges them, together with the mirrored images, into a ``CmsStore`` as one
committed batch: archives, bodies, tag postings, tag names, seen URLs,
assets and rejects become visible together or not at all.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.dates import parse_epoch
from presswork.functions.urls import authority, link_key
from presswork.operators import articles as ar
from presswork.operators import images as im
from presswork.operators import listing as ls
from presswork.operators import pages as pg
from presswork.plans.discovery_jobs import Crawl
from presswork.plans.image_jobs import mirror_deltas
from presswork.plans.merge_jobs import _base_state, merge_deltas, store_result
from presswork.session import cut_lineage, run_folder
from presswork.sources.sinks import reject_rows
from presswork.sources.store import CmsStore


def first_of_equivalent(links: DataFrame) -> DataFrame:
    """Keep, per equivalent link (fragment and parameter order ignored), the lowest-index entry."""
    keyed = links.withColumn("link_key", link_key(F.col("link")))
    cols = [c for c in keyed.columns if c != "link_key"]
    return (
        keyed.groupBy("link_key")
        .agg(F.min_by(F.struct(*cols), "index").alias("_first"))
        .select("link_key", "_first.*")
    )


def discover(
    c: Crawl, seen: DataFrame, cutoff: bool = True, cutoff_seen: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """New article links of a crawl, and the discovery rejects.

    Sections are cut at the first page holding a link of ``cutoff_seen``
    (by default ``seen``); links in ``seen`` are then dropped.

    Returns ``(links, rejects)``. ``links`` holds one row per new article
    link: ``section_no, source, block_type, depth, pos, index, title,
    date_text, create_time, link, link_key, host, rule_id``. ``rejects`` are
    ``(url, reason, ref)`` with reasons ``offsite`` and ``no_rule``.
    """
    numbered = ar.listing_dates(c.numbered, c.rules).where(F.col("link").isNotNull())
    cut = ls.incremental_cutoff(numbered, seen if cutoff_seen is None else cutoff_seen, cutoff).drop("seen")
    kept = ls.filter_unseen(cut, seen)
    checked = ls.allowed_hosts(kept, c.rules)
    offsite = checked.where(~F.col("allowed")).select(
        F.col("link").alias("url"), F.lit("offsite").alias("reason"), F.col("url").alias("ref")
    )
    unique = first_of_equivalent(checked.where(F.col("allowed")).drop("allowed"))
    routed = ls.route_links(unique, c.rules)
    unrouted = routed.where(F.col("rule_id").isNull()).select(
        F.col("link").alias("url"), F.lit("no_rule").alias("reason"), F.col("url").alias("ref")
    )
    links = routed.where(F.col("rule_id").isNotNull()).select(
        "section_no",
        "source",
        "block_type",
        "depth",
        "pos",
        "index",
        "title",
        "date_text",
        "create_time",
        "link",
        "link_key",
        "host",
        "rule_id",
    )
    return links, offsite.unionByName(unrouted)


def discover_new_links(spark: SparkSession, data_dir: str, cutoff: bool = True) -> DataFrame:
    """The whole discovery run over one data folder; rejects are written beside it."""
    c = Crawl(spark, data_dir, max_depth=None)
    links, rejects = discover(c, c.t.seen_urls, cutoff)
    links = cut_lineage(links)
    reject_rows(rejects, "discovery").write.parquet(run_folder(spark, "rejects"))
    return links


def page_of_link(links: DataFrame, snapshot_ids: DataFrame) -> DataFrame:
    """``(index, url)``: the fetched page of each new link, for links that have one.

    A link's page is the snapshot of the link itself, else of the link
    without its fragment: a browser or fetcher never sends the fragment, so
    a page log may hold ``/a.htm`` for the entry ``/a.htm#top``. Both
    candidates are joined in one pass and the exact one is preferred.
    """
    bare = F.substring_index(F.col("link"), "#", 1)
    keys = links.select("index", "link", F.explode(F.array_distinct(F.array(F.col("link"), bare))).alias("url"))
    found = keys.join(snapshot_ids.select("url"), "url")
    return found.groupBy("index").agg(F.min_by("url", F.col("url") != F.col("link")).alias("url"))


def crawled_records(c: Crawl, links: DataFrame) -> DataFrame:
    """Extract the pages of newly discovered links and shape them as merge candidates.

    Only snapshots of the new links are read whole and parsed: their ids are
    found first, without HTML, and the HTML is looked up for those alone.
    Each record carries the
    write order ``seq`` = discovery index, the seed's source and section tag,
    the page date (else the listing date), and a body whose image links
    point at their mirrors.
    """
    pages_of = page_of_link(links, c.snapshot_ids)
    wanted = c.snapshot_ids.join(pages_of.select("url").distinct(), "url", "left_semi")
    pages = c.snapshots_of(wanted)
    parsed = ar.article_pass(ar.routed_pages(pages, c.rules), c.rules)
    entries = links.join(pages_of, "index").select(
        "url", "link", "index", "title", "block_type", "source", F.col("create_time").alias("listing_time")
    )
    fmt = c.rules.time_format_of(F.col("rule_id"))
    page_time = parse_epoch(F.col("date_text"), fmt)
    finals = c.snapshot_ids.select("url", F.col("final_url").alias("article_url"))
    attached = (
        parsed.join(entries, "url")
        .join(finals, "url")
        .withColumn("create_time", F.coalesce(page_time, F.col("listing_time")))
    )
    records = attached.select(
        F.col("index").alias("seq"),
        "url",
        "link",
        "source",
        "article_url",
        "title",
        F.col("block_type").alias("tags"),
        F.col("create_time").alias("createtime"),
        F.lit("all").alias("power"),
        F.coalesce(F.col("author"), F.lit("")).alias("author"),
        F.col("body_html").alias("content"),
        F.col("images").alias("img"),
        F.current_timestamp().alias("received_at"),
    )
    return im.rewrite_image_links(records).drop("image")


def ingest_batch(
    store: CmsStore,
    batch_id: int,
    c: Crawl,
    channels: DataFrame,
    blobs: DataFrame,
    run_time: int,
    cutoff: bool = True,
    cutoff_seen: DataFrame | None = None,
    backfill: bool = False,
    hooks: dict[str, Callable[[Column], Column]] | None = None,
) -> bool:
    """One incremental run of a crawl into ``store``, committed as batch ``batch_id``.

    The seen set is read from the store at the start of the run.
    ``backfill`` writes the last entry found first, as suits a first load,
    where the newest articles are found first and should get the highest ids.
    ``hooks`` change columns of the records before they are merged. Returns
    False when the batch was already committed.
    """
    if batch_id in store.committed():
        return False
    deltas, _, _ = ingest_deltas(store, c, channels, blobs, run_time, cutoff, cutoff_seen, backfill, hooks)
    return store.commit(batch_id, deltas)


def ingest_deltas(
    store: CmsStore,
    c: Crawl,
    channels: DataFrame,
    blobs: DataFrame,
    run_time: int,
    cutoff: bool = True,
    cutoff_seen: DataFrame | None = None,
    backfill: bool = False,
    hooks: dict[str, Callable[[Column], Column]] | None = None,
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """What one incremental run adds to ``store``, not yet committed.

    Returns ``(deltas, links, records)``: a delta per store table, the new
    article links the run discovered, and the merge candidates it extracted
    from their pages (both already materialised).
    """
    seen = store.read("seen")
    links, discovery_rejects = discover(c, seen, cutoff, cutoff_seen)
    links = cut_lineage(links)
    records = cut_lineage(ar.apply_field_hooks(crawled_records(c, links), hooks))
    deltas = record_deltas(store, c, records, channels, blobs, run_time, backfill)
    deltas["rejects"] = deltas["rejects"].unionByName(reject_rows(discovery_rejects, "discovery"))
    return deltas, links, records


def record_deltas(
    store: CmsStore, c: Crawl, records: DataFrame, channels: DataFrame, blobs: DataFrame, run_time: int, backfill: bool = False
) -> dict[str, DataFrame]:
    """What extracted ``records`` add to ``store``: merged tables, seen URLs, origins, images and rejects.

    ``records`` are shaped as by ``crawled_records`` and already written out.
    """
    merged = merge_deltas(store, records, channels, run_time, backfill)
    fresh = merged["_new_bodies"]
    requested = records.select("url", "link", "article_url", "source").join(
        fresh.select("article_url").distinct(), "article_url", "left_semi"
    )
    # Both the entry's link and the page's URL are marked, so a later run
    # drops either form of the link.
    seen_requested = requested.select(
        "source", F.lit("article").alias("kind"), F.explode(F.array_distinct(F.array("url", "link"))).alias("url")
    )
    refs = im.image_links(records.select("source", "url", "img"), "url", "img").where(F.col("link").isNotNull())
    allowed = ls.allowed_hosts(refs, c.rules).where(F.col("allowed"))
    image_links = cut_lineage(allowed.select("source", F.col("link").alias("image_url")).distinct())
    # Bytes may arrive after their article, so links of earlier runs are looked up again.
    wanted = store.read("image_links").unionByName(image_links)
    images = mirror_deltas(store, blobs.join(wanted, "image_url", "left_semi"))
    seen_images = images["seen"].join(wanted.select("source", F.col("image_url").alias("url")), "url")
    deltas = dict(merged)
    deltas["seen"] = merged["seen"].unionByName(seen_requested).unionByName(seen_images).distinct()
    deltas["assets"] = images["assets"]
    deltas["image_links"] = image_links
    deltas["rejects"] = merged["rejects"].unionByName(images["rejects"])
    origins = [merged[f"_new_{part}"].select("id", "seq", F.lit(part).alias("part")) for part in ("archives", "bodies")]
    deltas["origins"] = origins[0].unionByName(origins[1]).join(records.select("seq", "url", "article_url"), "seq")
    return deltas


def ingest_articles_batch(
    spark: SparkSession,
    data_dir: str,
    run_time: int | None = None,
    cutoff: bool = True,
    backfill: bool = False,
    hooks: dict[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """The whole incremental run over one data folder, on top of its stored CMS state.

    Returns every archive after the run with ``has_body``. See
    ``ingest_batch`` for the options.
    """
    c = Crawl(spark, data_dir, max_depth=None)
    run_time = int(time.time()) if run_time is None else run_time
    store = CmsStore(spark, run_folder(spark, "cms_ingest"), _base_state(c.t))
    ingest_batch(store, 0, c, c.t.channels, c.t.image_blobs, run_time, cutoff, backfill=backfill, hooks=hooks)
    return store_result(store)


def _count(df: DataFrame, step_no: int, step: str, where=None) -> DataFrame:
    rows = df if where is None else df.where(where)
    return rows.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(step_no).alias("step_no"), F.lit(step).alias("step"), F.col("n").cast("long").alias("n")
    )


def ingest_run_summary(spark: SparkSession, data_dir: str, run_time: int | None = None) -> DataFrame:
    """Counts of one incremental run, step by step: ``(step_no, step, n)``.

    Runs the ingest of ``ingest_articles_batch`` and reports how many fetches
    and snapshots it read, listing pages it walked, entries it found, cut at
    stored links and dropped as already stored, new links, articles
    extracted, archives inserted or widened, bodies, tag postings, tags and
    seen URLs added, assets stored, and rejects per stage and reason. Every
    count is a global aggregate over a table of the run, so the report costs
    one small job per count and never gathers rows on the Spark driver.
    """
    c = Crawl(spark, data_dir, max_depth=None)
    run_time = int(time.time()) if run_time is None else run_time
    store = CmsStore(spark, run_folder(spark, "cms_ingest"), _base_state(c.t))
    seen = store.read("seen")
    deltas, links, records = ingest_deltas(store, c, c.t.channels, c.t.image_blobs, run_time)
    store.commit(0, deltas)

    entries = ar.listing_dates(c.numbered, c.rules).where(F.col("link").isNotNull())
    cut = ls.incremental_cutoff(entries, seen)
    kept = ls.filter_unseen(cut, seen)
    archives = store.read_batch("archives", 0).join(c.t.cms_archives.select("id", F.lit(True).alias("_old")), "id", "left")
    seen_added = store.read_batch("seen", 0)
    counts = [
        _count(c.pages, 1, "fetches read"),
        _count(c.pages, 2, "usable fetches", pg.usable()),
        _count(c.snapshot_ids, 3, "current pages"),
        _count(c.walked, 4, "listing pages walked"),
        _count(c.numbered, 5, "entries found"),
        _count(entries, 6, "entries with a link"),
        _count(cut, 7, "entries kept by the cut-off"),
        _count(kept, 8, "entries not yet stored"),
        _count(links, 9, "new article links"),
        _count(records, 10, "articles extracted"),
        _count(archives, 11, "archives inserted", F.col("_old").isNull()),
        _count(archives, 12, "archives widened", F.col("_old").isNotNull()),
        _count(store.read_batch("bodies", 0), 13, "bodies inserted"),
        _count(store.read_batch("tag_postings", 0), 14, "tag postings added"),
        _count(store.read_batch("tags", 0), 15, "tags created"),
        _count(seen_added, 16, "article URLs marked seen", F.col("kind") == "article"),
        _count(seen_added, 17, "image URLs marked seen", F.col("kind") == "image"),
        _count(store.read_batch("assets", 0), 18, "assets stored"),
    ]
    rejects = (
        store.read_batch("rejects", 0)
        .groupBy("stage", "reason")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .select(
            F.lit(19).alias("step_no"),
            F.concat_ws(" ", F.lit("rejected"), F.col("stage"), F.coalesce(F.col("reason"), F.lit("unknown"))).alias(
                "step"
            ),
            "n",
        )
    )
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out.unionByName(rejects)


def ingest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an incremental run is still waiting for: ``(kind, url, ref, tag, fetched_at, waited_s)``.

    * ``kind = 'link'``: a new article link (unseen, allowed, routed, first
      of its equivalents) whose page (as in ``page_of_link``) has no usable
      fetch yet, the queue a fetcher works from; ``ref`` is the listing page showing it and
      ``fetched_at`` that listing's snapshot time.
    * ``kind = 'page'``: a current article page (routed, not on a listing
      host) that no entry of a walked listing page links to (exactly or
      but for a fragment) and whose URL is not stored as seen; ``ref`` is null and
      ``fetched_at`` is the page's snapshot time.

    ``waited_s`` counts seconds from ``fetched_at`` to the latest fetch of
    the crawl, the one value read back to the Spark driver.
    """
    c = Crawl(spark, data_dir, max_depth=None)
    seen = c.t.seen_urls
    links, _ = discover(c, seen)
    snaps = c.snapshot_ids
    as_of = c.pages.agg(F.max("fetched_at").alias("m")).first()["m"]
    waited = (F.lit(as_of).cast("timestamp").cast("long") - F.col("fetched_at").cast("long")).alias("waited_s")

    listing_of_entry = c.numbered.select("index", F.col("url").alias("ref"))
    listing_times = snaps.select(F.col("url").alias("ref"), "fetched_at")
    waiting_links = (
        links.join(page_of_link(links, snaps), "index", "left_anti")
        .join(listing_of_entry, "index")
        .join(listing_times, "ref")
        .select(
            F.lit("link").alias("kind"),
            F.col("link").alias("url"),
            "ref",
            F.col("block_type").alias("tag"),
            "fetched_at",
            waited,
        )
    )

    auth = authority(F.col("url"))
    articles = ar.routed_pages(snaps.where(auth.isNull() | ~auth.isin(c.rules.listing_hosts())), c.rules)
    entry_links = c.numbered.where(F.col("link").isNotNull())
    linked = entry_links.select(
        F.explode(F.array_distinct(F.array(F.col("link"), F.substring_index(F.col("link"), "#", 1)))).alias("url")
    ).distinct()
    stored = seen.where(F.col("kind") == "article").select("url").distinct()
    waiting_pages = (
        articles.join(linked, "url", "left_anti")
        .join(stored, "url", "left_anti")
        .select(
            F.lit("page").alias("kind"),
            "url",
            F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("string").alias("tag"),
            "fetched_at",
            waited,
        )
    )
    return waiting_links.unionByName(waiting_pages)
