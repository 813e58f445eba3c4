"""Feed and merge jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables (see ``presswork.sources.tables``).
Jobs that must leave side tables (rejects, stored state) write them under
the session's output root and return DataFrames read back from what they
wrote, so the caller's action does not recompute the merge.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import feed as fd
from presswork.operators import merge as mg
from presswork.session import cut_lineage, run_folder
from presswork.sources.seen import SeenSet
from presswork.sources.store import CmsStore
from presswork.sources.tables import Tables


def _candidates(t: Tables, distinct: bool = True) -> DataFrame:
    return fd.merge_candidates(t.feed_records, t.channels, distinct=distinct)


def assign_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel of every feed record; misconfigured sources are written as errors and left out."""
    t = Tables(spark, data_dir)
    rows, errors = fd.assign_channel(t.feed_records, t.channels)
    errors.write.mode("overwrite").parquet(run_folder(spark, "channel_errors"))
    return rows


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records that cannot be merged, one reason each; written to rejects with stage 'merge'."""
    t = Tables(spark, data_dir)
    _, rejects = fd.split_rejects(t.feed_records, t.channels)
    folder = run_folder(spark, "rejects")
    rejects.select(
        F.col("article_url").alias("url"),
        F.lit("merge").alias("stage"),
        "reason",
        F.col("seq").cast("string").alias("ref"),
    ).write.parquet(folder)
    return rejects


def channel_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return fd.channel_config_check(t.feed_records, t.channels)


def order_writes(spark: SparkSession, data_dir: str, backfill: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    return mg.order_writes(_candidates(t), backfill)


def _plan(spark: SparkSession, data_dir: str, backfill: bool = False) -> tuple[Tables, mg.MergePlan]:
    t = Tables(spark, data_dir)
    plan = mg.plan_merge(_candidates(t, distinct=False), t.cms_archives, t.cms_bodies, backfill)
    return t, plan


def new_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir)[1].new_archives().select(*mg.K, "seq", "article_url")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir)[1].new_archives().select("seq", "id")


def widen_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir)[1].widened()


def new_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir)[1].new_bodies().select("id", "seq", "content", "author", "article_url")


def update_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    t, plan = _plan(spark, data_dir)
    bodies = cut_lineage(plan.new_bodies())
    postings, new_tags = mg.merge_tag_postings(t.tag_postings, t.cms_tags, bodies)
    all_postings = t.tag_postings.unionByName(postings)
    return mg.tag_index(all_postings, t.cms_tags.unionByName(new_tags))


def record_seen(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the URLs of newly stored bodies to the seen set at ``root``, and return the whole set.

    By default ``root`` is a new folder, which first takes the stored URLs.
    """
    t, plan = _plan(spark, data_dir)
    seen = SeenSet(spark, root or run_folder(spark, "seen"))
    seen.add(t.seen_urls)
    seen.add(mg.seen_from_bodies(plan.new_bodies()))
    return seen.read()


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir)[1].outcomes()


def hot_feed_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, data_dir)
    return fd.hot_feed_keys(t.feed_records, k)


def merge_deltas(
    store: CmsStore,
    feed: DataFrame,
    channels: DataFrame,
    run_time: int,
    backfill: bool = False,
) -> dict[str, DataFrame]:
    """What one batch of feed records adds to ``store``: a delta per table, not yet committed.

    The stored state (archives, bodies, postings, tags) is read afresh from
    the store, so each batch sees the result of the ones before it. Extra
    columns of ``feed`` are ignored. Besides the tables' deltas there are
    ``_new_archives``, ``_new_bodies`` and ``_outcomes`` as in ``MergePlan``,
    which a store doesn't keep.
    """
    archives = store.read("archives")
    bodies = store.read("bodies")
    postings = store.read("tag_postings")
    tags = store.read("tags")
    _, rejects = fd.split_rejects(feed, channels)
    plan = mg.plan_merge(fd.merge_candidates(feed, channels, distinct=False), archives, bodies, backfill)
    plan = mg.MergePlan(keys=cut_lineage(plan.keys), candidates=plan.candidates)
    fresh = cut_lineage(plan.new_bodies())
    new_posts, new_tags = mg.merge_tag_postings(postings, tags, fresh)
    return {
        "archives": mg.changed_archives(archives, plan, run_time),
        "bodies": mg.bodies_to_store(fresh),
        "tag_postings": new_posts,
        "tags": new_tags,
        "seen": mg.seen_from_bodies(fresh),
        "rejects": rejects.select(
            F.col("article_url").alias("url"),
            F.lit("merge").alias("stage"),
            "reason",
            F.col("seq").cast("string").alias("ref"),
        ),
        "_new_bodies": fresh,
        "_new_archives": plan.new_archives(),
        "_outcomes": plan.outcomes(),
    }


def merge_batch(
    store: CmsStore,
    batch_id: int,
    feed: DataFrame,
    channels: DataFrame,
    run_time: int,
    backfill: bool = False,
) -> bool:
    """Merge one batch of feed records into ``store`` and commit every table together.

    Returns False when the batch was already committed.
    """
    if batch_id in store.committed():
        return False
    return store.commit(batch_id, merge_deltas(store, feed, channels, run_time, backfill))


def store_result(store: CmsStore) -> DataFrame:
    """``(id, channel_id, title, tags, createtime, power, has_body)`` per stored archive."""
    archives = store.read("archives")
    with_body = store.read("bodies").select("id").distinct().withColumn("has_body", F.lit(True))
    return archives.join(with_body, "id", "left").select(
        "id",
        "channel_id",
        "title",
        "tags",
        "createtime",
        "power",
        F.coalesce(F.col("has_body"), F.lit(False)).alias("has_body"),
    )


def _base_state(t: Tables) -> dict[str, DataFrame]:
    return {
        "archives": t.cms_archives,
        "bodies": t.cms_bodies,
        "tag_postings": t.tag_postings,
        "tags": t.cms_tags,
        "seen": t.seen_urls,
    }


def merge_feed_records(spark: SparkSession, data_dir: str, run_time: int | None = None) -> DataFrame:
    """Merge the whole feed into the stored CMS tables as one committed batch.

    Returns every archive after the merge with ``has_body`` and ``is_new``.
    """
    t = Tables(spark, data_dir)
    run_time = int(time.time()) if run_time is None else run_time
    store = CmsStore(spark, run_folder(spark, "cms_store"), _base_state(t))
    merge_batch(store, 0, t.feed_records, t.channels, run_time)
    stored_ids = t.cms_archives.select("id", F.lit(False).alias("is_new"))
    return (
        store_result(store)
        .join(stored_ids, "id", "left")
        .withColumn("is_new", F.coalesce(F.col("is_new"), F.lit(True)))
    )


def backfill_feed_records(spark: SparkSession, data_dir: str, run_time: int | None = None) -> DataFrame:
    """First load: merge the whole feed into empty tables, highest seq first."""
    t = Tables(spark, data_dir)
    run_time = int(time.time()) if run_time is None else run_time
    store = CmsStore(spark, run_folder(spark, "cms_backfill"), {})
    merge_batch(store, 0, t.feed_records, t.channels, run_time, backfill=True)
    return store_result(store)


def default_hooks() -> dict:
    """Example field hooks: strip Unicode white space from the author, cut titles to the stored length."""
    return {
        "author": lambda c: F.regexp_replace(c, r"(?U)^\s+|\s+$", ""),
        "title": lambda c: F.substring(c, 1, fd.TITLE_LIMIT),
    }


def apply_field_hooks(spark: SparkSession, data_dir: str, hooks: dict | None = None) -> DataFrame:
    """Feed records shaped as CMS records, then passed through user hooks column by column.

    With no ``hooks`` the example hooks of ``default_hooks`` run; hooks for
    columns a record lacks are ignored.
    """
    from presswork.operators.articles import apply_field_hooks as run_hooks

    t = Tables(spark, data_dir)
    records = fd.distinct_feed(t.feed_records).select(
        "seq",
        "source",
        "article_url",
        "title",
        "tags",
        "createtime",
        F.coalesce(F.col("power"), F.lit("all")).alias("power"),
        F.coalesce(F.col("author"), F.lit("")).alias("author"),
        "content",
    )
    return run_hooks(records, default_hooks() if hooks is None else hooks)
