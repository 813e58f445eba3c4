"""Where an incremental run leaves every article link that the listings show, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.dates import parse_epoch
from presswork.functions.urls import link_key
from presswork.operators import articles as ar
from presswork.operators import feed as fd
from presswork.operators import listing as ls
from presswork.plans.discovery_jobs import Crawl
from presswork.sources.sinks import write_rejects


def article_records(c: Crawl, entries: DataFrame) -> DataFrame:
    """``link_key`` and what decides about the record of its article, one row per article that has been fetched.

    Of several pages with one key, the one whose exact URL an entry shows
    first counts, else that of the lowest URL. Texts are reduced to whether
    there is any.
    """
    has_body = F.coalesce(F.col("body_html") != "", F.lit(False))
    pages = c.articles.select("url", "rule_id", "date_text", has_body.alias("has_body"))
    finals = c.snapshot_ids.select("url", F.col("final_url").alias("article_url"))
    found = pages.join(finals, "url").join(ar.first_entries(entries), "url", "left")
    page_time = parse_epoch(F.col("date_text"), c.rules.time_format_of(F.col("rule_id")))
    record = F.struct(F.col("index").isNull().alias("unlisted"), "index", "url", "article_url", "title", "source", "listing_time", page_time.alias("page_time"), "has_body")
    return found.groupBy(link_key(F.col("url")).alias("link_key")).agg(F.min(record).alias("r"))


def trace_links(c: Crawl, seen: DataFrame, channels: DataFrame) -> DataFrame:
    """``link_key, link, n_entries, outcome``: one row per article link, equivalent links together.

    The outcome is the first that applies: ``cut`` (all its entries lie below
    a section's cut-off), ``seen`` (those left are stored), ``offsite``,
    ``no_rule``, ``no_page`` (no article was fetched), a reason of
    ``feed.reject_reason``, ``no_body``, else ``ready``.
    """
    entries = ar.listing_dates(c.numbered.where(F.col("link").isNotNull()), c.rules)
    flags = ls.cutoff_flags(entries, seen).withColumn("link_key", link_key(F.col("link")))
    first = F.struct("index", "link", "title", "source", "create_time")
    groups = flags.groupBy("link_key").agg(
        F.min(first).alias("first"), F.count("*").alias("n_entries"), F.max("kept").alias("kept"), F.max(F.col("kept") & ~F.col("seen")).alias("fresh")
    )
    routed = ls.route_links(ls.allowed_hosts(groups.withColumn("link", F.col("first.link")), c.rules), c.rules)
    known = routed.join(article_records(c, entries), "link_key", "left")
    unlisted = F.col("r.unlisted")
    records = known.select(
        "link_key",
        "link",
        "n_entries",
        "kept",
        "fresh",
        "allowed",
        "rule_id",
        "r",
        F.col("r.article_url").alias("article_url"),
        F.when(unlisted, F.col("first.title")).otherwise(F.col("r.title")).alias("title"),
        F.when(unlisted, F.col("first.source")).otherwise(F.col("r.source")).alias("source"),
        F.coalesce("r.page_time", F.when(unlisted, F.col("first.create_time")).otherwise(F.col("r.listing_time"))).alias("createtime"),
    )
    outcome = (
        F.when(~F.col("kept"), "cut")
        .when(~F.col("fresh"), "seen")
        .when(~F.col("allowed"), "offsite")
        .when(F.col("rule_id").isNull(), "no_rule")
        .when(F.col("r").isNull(), "no_page")
        .when(fd.reject_reason().isNotNull(), fd.reject_reason())
        .when(~F.col("r.has_body"), "no_body")
        .otherwise("ready")
    )
    return fd.with_channel(records, channels).select("link_key", "link", "n_entries", outcome.alias("outcome"))


def trace_article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of every article link of a crawl; entries without a link go to rejects."""
    c = Crawl(spark, data_dir, max_depth=None)
    bare = c.numbered.where(F.col("link").isNull()).select(F.col("href").alias("url"), F.lit("no_link").alias("reason"), F.col("url").alias("ref"))
    write_rejects(spark, bare, "discovery")
    return trace_links(c, c.t.seen_urls, c.t.channels)
