"""Fetched pages: usable fetches, current snapshots and fetch reports.

A fetch is usable when its status is 200 and its HTML is non-empty. A URL's
snapshot (its current page) is its usable fetch with the latest
``fetched_at``, ties going to the highest ``page_id``. Snapshots are chosen
with ``max_by`` over a key struct, a partial aggregate: the HTML never enters
the shuffle, only ``(url, fetched_at, page_id)`` does, and the page body is
joined back once per URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable() -> Column:
    return (F.col("http_status") == 200) & F.col("html").isNotNull() & (F.col("html") != "")


def snapshot_state(pages: DataFrame, ok: Column | None = None, prior: DataFrame | None = None) -> DataFrame:
    """``(url, page_id, final_url, fetched_at, n_fetches)`` of every fetched URL.

    ``page_id``, ``final_url`` and ``fetched_at`` are those of the URL's
    latest usable fetch, and null when it has none. ``ok`` marks usable
    fetches; by default it is computed from the status and the HTML. A page
    log that stores the flag passes it in, so no HTML is read. ``prior`` is
    an earlier state of the same shape: the result then equals the state of
    the earlier fetches and ``pages`` together, so a stream can keep one row
    per URL instead of rescanning every fetch it has logged.
    """
    flagged = pages.select(
        "url",
        "page_id",
        "final_url",
        "fetched_at",
        (usable() if ok is None else ok).alias("_ok"),
        F.lit(1).cast("long").alias("_n"),
    )
    if prior is not None:
        flagged = flagged.unionByName(
            prior.select(
                "url",
                "page_id",
                "final_url",
                "fetched_at",
                F.col("page_id").isNotNull().alias("_ok"),
                F.col("n_fetches").cast("long").alias("_n"),
            )
        )
    latest = F.struct("fetched_at", "page_id", "final_url")
    agg = flagged.groupBy("url").agg(
        F.max_by(latest, F.when(F.col("_ok"), F.struct("fetched_at", "page_id"))).alias("_s"),
        F.sum("_n").alias("n_fetches"),
    )
    return agg.select(
        "url",
        F.col("_s.page_id").alias("page_id"),
        F.col("_s.final_url").alias("final_url"),
        F.col("_s.fetched_at").alias("fetched_at"),
        "n_fetches",
    )


def snapshot_ids(pages: DataFrame, ok: Column | None = None) -> DataFrame:
    """``(url, page_id, final_url, fetched_at, n_fetches)`` of every URL with a usable fetch."""
    return snapshot_state(pages, ok).where(F.col("page_id").isNotNull())


def snapshots(pages: DataFrame) -> DataFrame:
    """Current page per URL, with its HTML: ``(url, page_id, final_url, fetched_at, html)``."""
    ids = snapshot_ids(pages).select("page_id")
    return pages.join(ids, "page_id", "left_semi").select("url", "page_id", "final_url", "fetched_at", "html")


def validate_crawl_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fetches into ``(usable, quarantine)``; quarantine rows carry one reason."""
    reason = F.when(F.col("http_status") != 200, F.lit("http_error")).when(
        F.col("html").isNull() | (F.col("html") == ""), F.lit("empty")
    )
    tagged = pages.withColumn("reason", reason)
    bad = tagged.where(F.col("reason").isNotNull()).select("page_id", "url", "http_status", "reason")
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return good, bad


def page_refetch_history(pages: DataFrame) -> DataFrame:
    """How often each URL was fetched, how many fetches failed and how many versions it had.

    Versions are compared by an xxhash64 and an MD5 digest of the HTML (192
    bits together), so the page text itself never crosses the shuffle.
    """
    ok = usable()
    version = F.when(ok, F.concat_ws(":", F.xxhash64("html").cast("string"), F.md5("html")))
    return pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(ok, 1)).alias("n_usable"),
        F.count(F.when(~ok | ok.isNull(), 1)).alias("n_failed"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.count_distinct(version).alias("n_versions"),
    )


def redirected_pages(pages: DataFrame) -> DataFrame:
    """Snapshots whose final URL differs from the requested one."""
    return snapshot_ids(pages).where(F.col("final_url") != F.col("url")).select("url", "final_url", "page_id")
