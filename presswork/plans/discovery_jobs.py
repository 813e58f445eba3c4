"""Page, discovery and extraction jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``Crawl`` builds the shared steps of one data folder lazily and reuses
them: snapshots, the listing pass, the walk and the numbered entries. Jobs
that must leave side tables (quarantine, rejects) write them under the
session's output root.
"""

from __future__ import annotations

import time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import articles as ar
from presswork.operators import listing as ls
from presswork.operators import pages as pg
from presswork.operators import rule_changes as rc
from presswork.operators import rule_learning as rl
from presswork.operators import versions as vs
from presswork.functions.rules import RuleBook
from presswork.functions.urls import authority, link_key
from presswork.session import cut_lineage, run_folder
from presswork.sources import archives as wa
from presswork.sources.sinks import reject_rows, write_rejects
from presswork.sources.tables import Tables


class Crawl:
    """The shared, lazily built steps of a crawl over one data folder.

    ``max_depth`` limits how many next links are followed from a section's
    start; None follows them to their end.
    """

    def __init__(self, spark: SparkSession, data_dir: str, max_depth: int | None = 1000):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.max_depth = max_depth

    @cached_property
    def rules(self) -> RuleBook:
        return RuleBook.load(self.t.site_rules)

    @property
    def pages(self) -> DataFrame:
        """The fetched pages of the crawl."""
        return self.t.crawl_pages

    @cached_property
    def snapshot_ids(self) -> DataFrame:
        return pg.snapshot_ids(self.pages)

    def snapshots_of(self, ids: DataFrame) -> DataFrame:
        """Current pages with their HTML, for the snapshot rows in ``ids`` (a subset of ``snapshot_ids``).

        The HTML is fetched by ``page_id`` only after ``ids`` is narrowed to
        the pages a step needs, so that side of the join is small: AQE
        broadcasts it when it measures it small, and the page bodies are then
        read where they lie, never shuffled.
        """
        return self.pages.join(ids.select("page_id"), "page_id", "left_semi").select(
            "url", "page_id", "final_url", "fetched_at", "html"
        )

    @cached_property
    def snapshots(self) -> DataFrame:
        """Every current page with its HTML."""
        return self.snapshots_of(self.snapshot_ids)

    @cached_property
    def listings(self) -> DataFrame:
        """Listing pass over listing snapshots, materialised once per crawl.

        The host filter applies to both sides of the HTML lookup: to the ids,
        so only listing pages are looked up, and to the scan of pages.
        """
        ids = ls.listing_pages(self.snapshot_ids, self.rules)
        pages = ls.listing_pages(self.snapshots_of(ids), self.rules)
        return cut_lineage(ls.listing_pass(pages, self.rules))

    @cached_property
    def entries(self) -> DataFrame:
        return ls.entries(self.listings)

    @cached_property
    def resolved(self) -> DataFrame:
        return ls.resolve_links(self.entries)

    @cached_property
    def next_links(self) -> DataFrame:
        return ls.next_links(self.listings)

    @cached_property
    def walked(self) -> DataFrame:
        return cut_lineage(
            ls.walk_pagination(self.t.crawl_sections, self.snapshot_ids.select("url"), self.next_links, self.max_depth)
        )

    @cached_property
    def numbered(self) -> DataFrame:
        """Walked entries with index and resolved link, written once for all that read them."""
        return cut_lineage(ls.resolve_links(ls.number_entries(self.walked, self.entries)))

    @property
    def articles(self) -> DataFrame:
        """The extracted article of every current page; not written out, so nothing is kept that a job doesn't use."""
        return self.articles_of(self.snapshot_ids)

    @cached_property
    def linked_articles(self) -> DataFrame:
        """The extracted articles that some entry links to, by exact URL; no other page is parsed."""
        linked = self.numbered.select(F.col("link").alias("url")).distinct()
        return self.articles_of(self.snapshot_ids.join(linked, "url", "left_semi"))

    def articles_of(self, ids: DataFrame) -> DataFrame:
        """The extracted articles of some current pages, given as in ``snapshots_of``."""
        routed = ar.routed_pages(ids, self.rules)
        return ar.article_pass(ar.routed_pages(self.snapshots_of(routed), self.rules), self.rules)


def import_page_archives(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pages of delivered archives, one per chain of redirects.

    Writes ``crawl_pages`` and ``image_blobs`` tables that the other jobs read,
    and the damaged records as ``rejects``, into ``root``, by default a new folder.
    """
    root = root or run_folder(spark, "imported_archives")
    responses = cut_lineage(wa.archive_responses(Tables(spark, data_dir).page_archives))
    pages = cut_lineage(wa.archived_pages(responses))
    wa.as_crawl_pages(pages).write.parquet(f"{root}/crawl_pages.parquet")
    wa.archived_images(responses).write.parquet(f"{root}/image_blobs.parquet")
    damaged = responses.where("problem is not null").select(F.col("archive_id").alias("url"), F.col("problem").alias("reason"), F.col("offset").alias("ref"))
    reject_rows(damaged, "archive").write.parquet(f"{root}/rejects.parquet")
    return pages


def latest_page_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Crawl(spark, data_dir).snapshot_ids


def validate_crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable fetches with a reason; also written to a quarantine table."""
    _, bad = pg.validate_crawl_pages(Tables(spark, data_dir).crawl_pages)
    folder = run_folder(spark, "quarantine")
    bad.write.parquet(folder)
    return spark.read.parquet(folder)


def page_refetch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.page_refetch_history(Tables(spark, data_dir).crawl_pages)


def redirected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.redirected_pages(Tables(spark, data_dir).crawl_pages)


def seed_section_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Crawl(spark, data_dir)
    snaps = c.snapshot_ids.select(F.col("url").alias("start_url"), "page_id")
    return c.t.crawl_sections.join(snaps, "start_url").select(
        "section_no", "source", "block_type", "start_url", "page_id"
    )


def extract_listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Crawl(spark, data_dir).entries.select("url", "pos", "href", "title", "date_text")


def extract_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Crawl(spark, data_dir).next_links


def walk_pagination(spark: SparkSession, data_dir: str, max_depth: int = 1000) -> DataFrame:
    return Crawl(spark, data_dir, max_depth).walked.select("section_no", "source", "block_type", "url", "depth")


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Crawl(spark, data_dir).resolved.select("url", "pos", "href", "link")


def number_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Crawl(spark, data_dir).numbered.select("section_no", "depth", "pos", "url", "href", "index")


def normalize_listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Crawl(spark, data_dir)
    return ar.listing_dates(c.entries, c.rules).select("url", "pos", "date_text", "create_time")


def filter_allowed_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry links with their host and whether it is allowed; offsite links go to rejects."""
    c = Crawl(spark, data_dir)
    checked = cut_lineage(
        ls.allowed_hosts(c.resolved.where(F.col("link").isNotNull()), c.rules).select(
            "url", "pos", "link", "host", "allowed"
        )
    )
    offsite = checked.where(~F.col("allowed")).select(
        F.col("link").alias("url"), F.lit("offsite").alias("reason"), F.col("url").alias("ref")
    )
    write_rejects(spark, offsite, "discovery")
    return checked


def route_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article rule of every entry link; unrouted links go to rejects."""
    c = Crawl(spark, data_dir)
    routed = cut_lineage(
        ls.route_links(c.resolved.where(F.col("link").isNotNull()), c.rules).select("url", "pos", "link", "rule_id")
    )
    unrouted = routed.where(F.col("rule_id").isNull()).select(
        F.col("link").alias("url"), F.lit("no_rule").alias("reason"), F.col("url").alias("ref")
    )
    write_rejects(spark, unrouted, "discovery")
    return routed


def filter_unseen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Crawl(spark, data_dir)
    with_link = c.numbered.where(F.col("link").isNotNull())
    return ls.filter_unseen(with_link, c.t.seen_urls).select("section_no", "depth", "pos", "link", "index")


def dedupe_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.dedupe_links(Crawl(spark, data_dir).numbered)


def incremental_cutoff(spark: SparkSession, data_dir: str, enabled: bool = True) -> DataFrame:
    c = Crawl(spark, data_dir)
    return ls.incremental_cutoff(c.numbered, c.t.seen_urls, enabled).select(
        "section_no", "depth", "pos", "link", "index", "seen"
    )


def listing_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Crawl(spark, data_dir)
    starts = c.t.crawl_sections.select(F.col("start_url").alias("url")).distinct()
    fetches = c.t.crawl_pages.where(pg.usable()).join(starts, "url", "left_semi")
    parsed = cut_lineage(ls.listing_pass(fetches, c.rules))
    return ls.snapshot_changes(parsed, fetches)


def extract_article_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return ar.extract_article_fields(Crawl(spark, data_dir).articles)


def article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every article page that any fetch showed, not only the current one."""
    c = Crawl(spark, data_dir)
    fetches = ar.routed_pages(c.pages.where(pg.usable()), c.rules)
    return vs.article_versions(ar.article_pass(fetches, c.rules, carry=("page_id", "fetched_at")))


def dry_run_rule_change(spark: SparkSession, data_dir: str, candidate: DataFrame | None = None) -> DataFrame:
    """What extraction from the current pages would gain or lose with the rule table ``candidate``.

    By default that is the stored rules with looser class tests, as in
    ``rule_changes.match_class_parts``. The stored rules are only read.
    """
    c = Crawl(spark, data_dir)
    new = RuleBook.load(rc.match_class_parts(c.t.site_rules) if candidate is None else candidate)
    return rc.compare_rules(c.snapshots, c.rules, new)


def learn_site_rules(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Learn an article rule for every site that the listings link to, and extract its articles' bodies with it.

    Writes the rules as a ``site_rules`` table, with the stored listing rules,
    and the hosts without one as ``hosts_without_rule`` into ``root``, by default a new folder. The stored article
    rules are not used.
    """
    root = root or run_folder(spark, "learned_rules")
    c = Crawl(spark, data_dir)
    linked = c.resolved.select(link_key(F.col("link")).alias("key")).distinct()
    articles = cut_lineage(c.snapshot_ids.withColumn("key", link_key(F.col("url"))).join(linked, "key", "left_semi"))
    rules = cut_lineage(rl.learn_site_rules(c.snapshots_of(articles)))
    table = f"{root}/site_rules.parquet"
    rules.unionByName(c.t.site_rules.where("kind = 'listing'")).write.parquet(table)
    hosts = articles.select(authority(F.col("url")).alias("host")).distinct()
    hosts.join(rules.select(F.explode("hosts").alias("host")), "host", "left_anti").write.parquet(f"{root}/hosts_without_rule.parquet")
    learned = RuleBook.load(spark.read.schema(c.t.site_rules.schema).parquet(table))
    found = ar.article_pass(ar.routed_pages(c.snapshots_of(articles), learned), learned)
    return articles.select("url").join(found.select("url", "rule_id", "body_html"), "url", "left")


def clean_extracted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return ar.clean_extracted_fields(Crawl(spark, data_dir).articles)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current article pages per rule (null for pages no rule covers), and how many lack a date."""
    c = Crawl(spark, data_dir)
    auth = authority(F.col("url"))
    pages = c.snapshot_ids.where(auth.isNull() | ~auth.isin(c.rules.listing_hosts())).select("url")
    routed = pages.withColumn("rule_id", c.rules.route(F.col("url"), auth))
    dates = c.articles.select("url", "date_text")
    return (
        routed.join(dates, "url", "left")
        .groupBy("rule_id")
        .agg(
            F.count(F.lit(1)).alias("n_pages"),
            F.count(F.when(F.col("date_text").isNull(), 1)).alias("n_no_date"),
        )
    )


def attach_listing_context(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Crawl(spark, data_dir)
    numbered = ar.listing_dates(c.numbered, c.rules)
    attached = ar.attach_listing(c.linked_articles, c.snapshot_ids, numbered, c.rules)
    return attached.select("url", "article_url", "title", "block_type", "index", "create_time")


def prepare_cms_records(spark: SparkSession, data_dir: str, run_time: int | None = None) -> DataFrame:
    c = Crawl(spark, data_dir)
    run_time = int(time.time()) if run_time is None else run_time
    numbered = ar.listing_dates(c.numbered, c.rules)
    attached = ar.attach_listing(c.linked_articles, c.snapshot_ids, numbered, c.rules)
    return ar.prepare_records(attached, run_time)
