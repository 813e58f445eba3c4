"""Feed records: channel lookup, reject reasons and merge candidates.

A feed row becomes a merge candidate once it has a URL, a usable channel,
a title and a date. Identical re-deliveries share one ``seq`` and count
once. Candidates carry the natural key ``(channel_id, title, tags,
createtime)`` with the title cut to 200 characters before keying, so a
long title is looked up exactly as it is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.operators.images import cover_image

NATURAL_KEY = ["channel_id", "title", "tags", "createtime"]
TITLE_LIMIT = 200

# Unicode white space, as Java regular expressions see it with (?U).
_BLANK = r"(?U)^\s*$"


def distinct_feed(feed: DataFrame) -> DataFrame:
    """One row per ``seq``: re-delivered rows are identical copies of one record."""
    return feed.dropDuplicates(["seq"])


def with_channel(feed: DataFrame, channels: DataFrame) -> DataFrame:
    """Attach ``channel_id`` by exact, case-sensitive source; null when the source has no row."""
    return feed.join(channels.select("source", "channel_id"), "source", "left")


def reject_reason() -> Column:
    """The first reason a channel-tagged feed row cannot be merged, else null.

    Empty content is not a reason: an archive may be created before its body
    is known, and a later record may supply the body.
    """
    url = F.col("article_url")
    title = F.col("title")
    return (
        F.when(url.isNull() | (url == ""), F.lit("no_url"))
        .when(F.coalesce(F.col("channel_id"), F.lit(0)) <= 0, F.lit("no_channel"))
        .when(title.isNull() | title.rlike(_BLANK), F.lit("no_title"))
        .when(F.col("createtime").isNull(), F.lit("no_date"))
    )


def assign_channel(feed: DataFrame, channels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give each distinct feed row its channel.

    Returns ``(rows, errors)``: rows ``(seq, source, channel_id)`` of sources
    with a positive channel, and one error row per misconfigured source
    ``(source, channel_id, problem)``.
    """
    tagged = with_channel(distinct_feed(feed), channels)
    ok = F.coalesce(F.col("channel_id"), F.lit(0)) > 0
    rows = tagged.where(ok).select("seq", "source", "channel_id")
    errors = channel_config_check(feed, channels).where(F.col("problem").isNotNull())
    return rows, errors


def channel_config_check(feed: DataFrame, channels: DataFrame) -> DataFrame:
    """One row per feed source: record count, its channel and what is wrong with it."""
    counts = feed.groupBy("source").agg(F.count(F.lit(1)).alias("n_records"))
    out = with_channel(counts, channels)
    problem = (
        F.when(F.col("channel_id").isNull(), F.lit("missing"))
        .when(F.col("channel_id") <= 0, F.lit("zero"))
    )
    return out.select("source", "n_records", "channel_id", problem.alias("problem"))


def split_rejects(feed: DataFrame, channels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct feed rows into ``(valid, rejects)``.

    ``valid`` keeps every feed column plus ``channel_id``; ``rejects`` is
    ``(seq, article_url, reason)`` with one reason per row.
    """
    tagged = with_channel(distinct_feed(feed), channels).withColumn("_reason", reject_reason())
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejects = tagged.where(F.col("_reason").isNotNull()).select(
        "seq", "article_url", F.col("_reason").alias("reason")
    )
    return valid, rejects


def to_candidates(valid: DataFrame) -> DataFrame:
    """Shape valid rows as merge candidates: title cut before keying, null power read as 'all', cover ``image`` picked."""
    return valid.select(
        "seq",
        "source",
        "article_url",
        "channel_id",
        F.substring("title", 1, TITLE_LIMIT).alias("title"),
        "tags",
        "createtime",
        F.coalesce(F.col("power"), F.lit("all")).alias("power"),
        "author",
        "content",
        "img",
        cover_image(F.col("img")).alias("image"),
    )


def merge_candidates(feed: DataFrame, channels: DataFrame, distinct: bool = True) -> DataFrame:
    """Candidates of a feed batch.

    With ``distinct=False`` re-delivered copies are kept: every per-key
    aggregate of the merge takes a minimum over ``seq``, which copies cannot
    change, so the merge skips the shuffle that removing them would cost.
    """
    source = distinct_feed(feed) if distinct else feed
    tagged = with_channel(source, channels)
    return to_candidates(tagged.where(reject_reason().isNull()))


def hot_feed_keys(feed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` natural keys re-posted from the most distinct URLs.

    Keys are ``(source, title cut to 200, tags, createtime)`` over distinct
    rows with a title and a date; ties go to the key first seen (lowest seq).
    Counting is a partial aggregate, so one key holding a third of the feed
    is combined map-side before the shuffle.
    """
    rows = distinct_feed(feed).where(F.col("title").isNotNull() & F.col("createtime").isNotNull())
    keyed = rows.select(
        "source",
        F.substring("title", 1, TITLE_LIMIT).alias("title"),
        "tags",
        "createtime",
        "article_url",
        "seq",
    )
    per_key = keyed.groupBy("source", "title", "tags", "createtime").agg(
        F.count_distinct("article_url").alias("n_urls"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("seq").alias("first_seq"),
    )
    return (
        per_key.orderBy(F.col("n_urls").desc(), F.col("first_seq").asc())
        .limit(k)
        .select("source", "title", "tags", "createtime", "n_urls", "n_records")
    )
