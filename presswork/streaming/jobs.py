"""Streaming jobs: new links from repeated listing snapshots, the feed merge, and page ingest.

* ``start_new_links`` keeps, per ``(source, link)``, the earliest fetch that
  showed an unseen link. It is a streaming aggregation whose state survives
  a restart. A link is emitted in the micro-batch that first showed it, and
  again only if a late fetch shows it earlier than before; re-polls of a
  start page emit nothing. Each batch's rows are written under its batch
  id, so a replayed batch overwrites itself instead of adding rows.
* ``start_feed_merge`` merges each micro-batch of feed records into a
  ``CmsStore`` with ``foreachBatch``; the store's batch markers make the
  commit of all tables atomic and a replay a no-op.
* ``start_page_ingest`` lands each micro-batch of fetched pages inside the
  store, parses that batch's listing pages once, and runs the incremental
  ingest, so an article page and the listing that finds it may arrive in any
  order. Three tables carry what later batches need: one row per URL for its
  current fetch, the parsed listing of each current listing page, and the
  pages that still wait, for a listing that links to them or for a body to be
  stored. A batch reads these and its own pages, never all that came before. The
  incremental cut-off uses the seen set as it stood when the stream began,
  so a crawl spread over many batches does not cut itself short.
"""

from __future__ import annotations

import time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from presswork.functions.rules import RuleBook
from presswork.operators import articles as ar
from presswork.operators import listing as ls
from presswork.operators import pages as pg
from presswork.plans.discovery_jobs import Crawl
from presswork.plans.ingest_jobs import ingest_batch
from presswork.plans.merge_jobs import merge_batch
from presswork.sources.store import CmsStore, list_names
from presswork.sources.tables import SCHEMAS

NEW_LINK_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
    ]
)


def listing_links(pages: DataFrame, sections: DataFrame, rules: RuleBook) -> DataFrame:
    """``(source, link, fetched_at)`` for every entry link of every usable fetch of a start page.

    Start URLs come from the section configuration and are applied as a
    semi-join before any page is parsed.
    """
    start_urls = sections.select(F.col("start_url").alias("url")).distinct()
    fetches = pages.where(pg.usable()).join(start_urls, "url", "left_semi")
    parsed = ls.listing_pass(fetches, rules, carry=("fetched_at",))
    rows = ls.resolve_links(
        parsed.select("url", "fetched_at", F.explode("entries").alias("e")).select("url", "fetched_at", "e.href")
    )
    sources = sections.select(F.col("start_url").alias("url"), "source").distinct()
    return rows.where(F.col("link").isNotNull()).join(sources, "url").select("source", "link", "fetched_at")


def new_links(pages: DataFrame, sections: DataFrame, rules: RuleBook, seen: DataFrame) -> DataFrame:
    """Earliest fetch showing each unseen ``(source, link)``: a streaming-ready aggregate.

    Besides ``first_seen`` it keeps when that earliest sighting arrived
    (``_set_at``) and when the key last arrived (``_touched_at``), both as
    the micro-batch timestamp, which a replayed batch reuses. A key whose
    ``_set_at`` equals its ``_touched_at`` changed in the current batch.
    """
    known = seen.where(F.col("kind") == "article").select("source", F.col("url").alias("link")).distinct()
    links = (
        listing_links(pages, sections, rules)
        .join(known, ["source", "link"], "left_anti")
        .withColumn("_arrived", F.current_timestamp())
    )
    return links.groupBy("source", "link").agg(
        F.min("fetched_at").alias("first_seen"),
        F.min_by("_arrived", F.struct("fetched_at", "_arrived")).alias("_set_at"),
        F.max("_arrived").alias("_touched_at"),
    )


def changed_in_batch(updates: DataFrame) -> DataFrame:
    """Rows of an update-mode batch of ``new_links`` whose earliest sighting changed in that batch."""
    return updates.where(F.col("_set_at") == F.col("_touched_at")).select("source", "link", "first_seen")


def read_new_links(spark: SparkSession, sink: str) -> DataFrame:
    """The emitted links so far: the earliest ``first_seen`` per ``(source, link)`` over all batches."""
    if not list_names(spark, sink):
        return spark.createDataFrame([], NEW_LINK_SCHEMA)
    rows = spark.read.schema(NEW_LINK_SCHEMA).parquet(sink)
    return rows.groupBy("source", "link").agg(F.min("first_seen").alias("first_seen"))


def start_new_links(
    page_stream: DataFrame,
    sections: DataFrame,
    rules: RuleBook,
    seen: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the new-link stream; rows land under ``sink/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changed_in_batch(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = (
        new_links(page_stream, sections, rules, seen)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_feed_merge(
    feed_stream: DataFrame,
    channels: DataFrame,
    store: CmsStore,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start merging feed micro-batches into ``store``; each batch id commits once."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(store, int(batch_id), batch, channels, int(time.time()))

    writer = feed_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


PAGE_LOG_SCHEMA = T.StructType(SCHEMAS["crawl_pages"].fields + [T.StructField("usable", T.BooleanType())])


class _LoggedCrawl(Crawl):
    """A crawl over the logs a page stream keeps in its store, not over a data folder's table.

    Snapshots come from the stream's per-URL snapshot state (no HTML is
    read for them), listing pages from its parsed listings of those
    snapshots, each fetch parsed once in the batch that brought it, and
    articles from the pages that still wait.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, pages: DataFrame, listings: DataFrame, state: DataFrame
    ):
        super().__init__(spark, data_dir, max_depth=None)
        self._pages = pages
        self._listings = listings
        self._state = state

    @property
    def pages(self) -> DataFrame:
        return self._pages

    @cached_property
    def snapshot_ids(self) -> DataFrame:
        return self._state.where(F.col("page_id").isNotNull())


    @cached_property
    def listings(self) -> DataFrame:
        return self._listings


def _batches(spark: SparkSession, store: CmsStore, name: str) -> list[int]:
    root = f"{store.root}/{name}"
    return sorted(int(n.split("=", 1)[1]) for n in list_names(spark, root) if n.startswith("batch="))


def _logged(
    spark: SparkSession, store: CmsStore, name: str, schema: T.StructType, upto: int, after: int | None = None
) -> DataFrame:
    """Rows a page stream logged under ``name`` in committed batches and in batch ``upto`` itself.

    With ``after``, only batches with a higher id are read.
    """
    root = f"{store.root}/{name}"
    done = set(store.committed())
    keep = [
        b
        for b in _batches(spark, store, name)
        if (b in done or b == upto) and b <= upto and (after is None or b > after)
    ]
    if not keep:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/batch={b}" for b in sorted(keep)])


def listing_log(spark: SparkSession, store: CmsStore, upto: int, after: int | None = None) -> DataFrame:
    """Parsed listing fetches of committed batches and of batch ``upto`` itself (only after ``after``)."""
    return _logged(spark, store, "_listings", ls.LISTING_OUT, upto, after)


def update_listing_state(spark: SparkSession, store: CmsStore, batch_id: int, state: DataFrame) -> DataFrame:
    """Write and return the parsed listings of the current snapshots as of batch ``batch_id``.

    The listings kept by the latest committed batch before it, together with
    those parsed since, are narrowed to the pages that are snapshots in
    ``state``. Every earlier fetch of a start page drops out once a later
    one replaces it, so a micro-batch reads one parsed listing per page.
    """
    done = set(store.committed())
    earlier = [b for b in _batches(spark, store, "_current_listings") if b in done and b < batch_id]
    after = earlier[-1] if earlier else None
    parsed = listing_log(spark, store, batch_id, after)
    if after is not None:
        kept = spark.read.schema(ls.LISTING_OUT).parquet(f"{store.root}/_current_listings/batch={after}")
        parsed = kept.unionByName(parsed)
    current = state.where(F.col("page_id").isNotNull()).select("page_id")
    folder = f"{store.root}/_current_listings/batch={batch_id}"
    parsed.join(current, "page_id", "left_semi").write.mode("overwrite").parquet(folder)
    return spark.read.schema(ls.LISTING_OUT).parquet(folder)


def update_waiting_pages(
    spark: SparkSession, store: CmsStore, batch_id: int, state: DataFrame, rules: RuleBook, sources: DataFrame
) -> DataFrame:
    """Write and return the pages that an article may still be stored from, as of batch ``batch_id``.

    These are the pages that came since the latest committed batch, and of
    those that it kept the ones whose URL some source (``sources``) has not
    stored yet. Only current fetches (``state``) with an article rule count.
    """
    done = set(store.committed())
    earlier = [b for b in _batches(spark, store, "_waiting") if b in done and b < batch_id]
    after = earlier[-1] if earlier else None
    pages = _logged(spark, store, "_pages", PAGE_LOG_SCHEMA, batch_id, after)
    if after is not None:
        kept = spark.read.schema(PAGE_LOG_SCHEMA).parquet(f"{store.root}/_waiting/batch={after}")
        seen = store.read("seen").where(F.col("kind") == "article").join(sources, "source", "left_semi")
        stored = seen.groupBy("url").agg(F.count_distinct("source").alias("n")).where(F.col("n") == sources.distinct().count())
        pages = kept.join(stored, "url", "left_anti").unionByName(pages)
    current = ar.routed_pages(state.where(F.col("page_id").isNotNull()), rules)
    folder = f"{store.root}/_waiting/batch={batch_id}"
    pages.join(current.select("page_id"), "page_id", "left_semi").select(*PAGE_LOG_SCHEMA.names).write.mode("overwrite").parquet(folder)
    return spark.read.schema(PAGE_LOG_SCHEMA).parquet(folder)


SNAPSHOT_STATE_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("final_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("n_fetches", T.LongType()),
    ]
)


def update_snapshot_state(spark: SparkSession, store: CmsStore, batch_id: int) -> DataFrame:
    """Write and return the per-URL snapshot state as of batch ``batch_id``.

    The state of the latest committed batch before it is merged with the
    page metadata logged since, normally this batch's alone. A URL re-fetched
    thousands of times stays one row, so a micro-batch reads the state and
    its own pages instead of every fetch the stream has logged. Without an
    earlier state, the whole log is read once.
    """
    done = set(store.committed())
    earlier = [b for b in _batches(spark, store, "_snapshots") if b in done and b < batch_id]
    prior, after = None, None
    if earlier:
        after = earlier[-1]
        prior = spark.read.schema(SNAPSHOT_STATE_SCHEMA).parquet(f"{store.root}/_snapshots/batch={after}")
    fetches = _logged(spark, store, "_pages", PAGE_LOG_SCHEMA, batch_id, after)
    folder = f"{store.root}/_snapshots/batch={batch_id}"
    pg.snapshot_state(fetches, F.col("usable"), prior).write.mode("overwrite").parquet(folder)
    return spark.read.schema(SNAPSHOT_STATE_SCHEMA).parquet(folder)


def log_batch(store: CmsStore, batch: DataFrame, batch_id: int, rules: RuleBook) -> None:
    """Log one micro-batch of fetched pages: the pages with their flag, then their parsed listings.

    Only this batch's listing fetches are parsed; a later batch reads the
    parsed rows instead of parsing the page again. They are parsed in the
    store's session: Spark gives each run of a stream a session of its own,
    whose Python workers would stay beside those of the later steps.
    """
    pages_dir = f"{store.root}/_pages/batch={batch_id}"
    batch.select(*[F.col(f.name) for f in SCHEMAS["crawl_pages"].fields], pg.usable().alias("usable")).write.mode(
        "overwrite"
    ).parquet(pages_dir)
    landed = store.spark.read.schema(PAGE_LOG_SCHEMA).parquet(pages_dir).where(F.col("usable"))
    parsed = ls.listing_pass(ls.listing_pages(landed, rules), rules)
    parsed.write.mode("overwrite").parquet(f"{store.root}/_listings/batch={batch_id}")


def start_page_ingest(
    page_stream: DataFrame,
    data_dir: str,
    store: CmsStore,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start ingesting fetched pages into ``store`` as they land.

    ``data_dir`` supplies the configuration and other inputs (sections,
    rules, channels, image bytes); the pages come from the stream. ``store``
    belongs to this stream: its batch ids are the stream's.
    """
    spark = page_stream.sparkSession
    # The seen set before the stream's first batch, also after a restart: the
    # store's batches are this stream's batch ids, so that is its base state.
    start_seen = store.read("seen", upto=-1)

    config = Crawl(spark, data_dir)
    rules, sources = config.rules, config.t.crawl_sections.select("source")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        bid = int(batch_id)
        if bid in store.committed():
            return
        log_batch(store, batch, bid, rules)
        state = update_snapshot_state(spark, store, bid)
        listings = update_listing_state(spark, store, bid, state)
        waiting = update_waiting_pages(spark, store, bid, state, rules, sources)
        crawl = _LoggedCrawl(spark, data_dir, waiting, listings, state)
        ingest_batch(
            store, int(batch_id), crawl, crawl.t.channels, crawl.t.image_blobs, int(time.time()), cutoff_seen=start_seen
        )

    writer = page_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


__all__ = [
    "changed_in_batch",
    "listing_links",
    "new_links",
    "read_new_links",
    "start_feed_merge",
    "start_new_links",
    "start_page_ingest",
    "update_listing_state",
    "update_snapshot_state",
    "update_waiting_pages",
]
