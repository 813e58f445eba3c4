"""Keyed merge of candidates into the stored archive, body and tag tables.

The row-at-a-time write path of a CMS (look up the key, insert or widen the
access level, insert the body if absent, post the tags) reduces to these
set rules per natural key:

1. The archive is the stored one (lowest id if several rows share the key),
   else one made from the first candidate in write order.
2. ``power`` is the value shared by the stored row and every candidate, or
   ``'all'`` when any two differ; ``'all'`` never narrows.
3. The body is the stored one, else the first candidate in write order with
   non-empty content, which may be a different candidate from rule 1.
4. Only a new body posts tags and marks its URL seen.

Write order is ``seq`` in normal runs and ``-seq`` in backfill runs.
Everything per key is a partial aggregate: candidates are combined map-side
per ``(key, power)`` and then per key, so a key re-posted from thousands of
URLs costs one row per map task in the shuffle. Candidates are never
joined to the stored tables row by row; only one summary row per key is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.lists import ordered_lists
from presswork.functions.numbering import number_rows
from presswork.operators.feed import NATURAL_KEY

K = NATURAL_KEY


def write_order(candidates: DataFrame, backfill: bool = False) -> DataFrame:
    """Add ``write_order``: ``seq`` normally, ``-seq`` in backfill runs (highest seq first)."""
    wo = -F.col("seq") if backfill else F.col("seq")
    return candidates.withColumn("write_order", wo.cast("long"))


def order_writes(candidates: DataFrame, backfill: bool = False) -> DataFrame:
    """``(seq, write_order, rank)``: each candidate's 1-based place in write order."""
    ordered = write_order(candidates.select("seq").dropDuplicates(["seq"]), backfill)
    return number_rows(ordered, ["write_order"], "rank").select("seq", "write_order", "rank")


def stored_keys(archives: DataFrame, bodies: DataFrame) -> DataFrame:
    """One row per stored natural key: its lowest id, that row's power and whether it has a body."""
    per_key = archives.groupBy(*K).agg(
        F.min("id").alias("stored_id"), F.min_by("power", "id").alias("stored_power")
    )
    has_body = bodies.select(F.col("id").alias("stored_id"), F.lit(True).alias("stored_has_body")).dropDuplicates(
        ["stored_id"]
    )
    return per_key.join(has_body, "stored_id", "left").withColumn(
        "stored_has_body", F.coalesce(F.col("stored_has_body"), F.lit(False))
    )


def summarize_keys(candidates: DataFrame) -> DataFrame:
    """One row per candidate key with what the merge rules need.

    Columns: the key; ``first_order`` (write order of the first candidate);
    ``body_order`` (that of the first with content, or null); ``powers``
    (array of ``(first write_order, power)`` per distinct power, ascending).
    Needs ``write_order`` and ``has_content`` columns. Only keys and numbers
    are grouped; everything else of a chosen candidate is looked up by its
    write order.
    """
    per_power = candidates.groupBy(*K, "power").agg(
        F.min("write_order").alias("p_order"),
        F.min(F.when(F.col("has_content"), F.col("write_order"))).alias("b_order"),
    )
    return per_power.groupBy(*K).agg(
        F.min("p_order").alias("first_order"),
        F.min("b_order").alias("body_order"),
        F.sort_array(F.collect_list(F.struct("p_order", "power"))).alias("powers"),
    )


@dataclass
class MergePlan:
    """The merge of one batch of candidates, as DataFrames over the same key summary."""

    keys: DataFrame  # one row per touched key, with stored and new ids and final power
    candidates: DataFrame  # the batch's candidates, with write_order

    def chosen(self, keys: DataFrame, order: str, *columns: str) -> DataFrame:
        """``keys`` with ``seq`` and ``columns`` of the candidate that each one's ``order`` column points to.

        A re-delivered candidate is there several times with one write order;
        the copies are dropped after the join, in its partitioning.
        """
        rows = self.candidates.select("write_order", "seq", *columns)
        return keys.withColumnRenamed(order, "write_order").join(rows, "write_order").dropDuplicates(["write_order", "id"])

    def new_archives(self) -> DataFrame:
        """Keys that get a new archive, with what their first candidate gives it."""
        new = self.keys.where(F.col("stored_id").isNull()).select(*K, "id", "power", "first_order")
        return self.chosen(new, "first_order", "article_url", "image")

    def widened(self) -> DataFrame:
        return self.keys.select(*K, F.col("stored_power").alias("old_power"), "power")

    def new_bodies(self) -> DataFrame:
        """Bodies for ids that have none: the first candidate with content."""
        bare = self.keys.where(~F.col("stored_has_body") & F.col("body_order").isNotNull()).select("id", "tags", "body_order")
        found = self.chosen(bare, "body_order", "content", "author", "article_url", "source", "img")
        return found.withColumn("author", F.coalesce("author", F.lit("")))

    def outcomes(self) -> DataFrame:
        """One audit row per candidate: ``(seq, id, archive_outcome, body_outcome)``.

        A candidate's outcome depends only on its key's summary: the access
        level in force before it is the first level, turned ``'all'`` if any
        earlier candidate (in write order) had another level.
        """
        keys = self.keys.select(
            *K,
            "id",
            "stored_id",
            "stored_has_body",
            "first_order",
            "body_order",
            "p0",
            "differ_order",
        )
        rows = self.candidates.select(*K, "seq", "write_order", "power", "has_content")
        c = rows.dropDuplicates(["seq"]).join(keys, K)
        wo = F.col("write_order")
        current = F.when(F.col("differ_order") < wo, F.lit("all")).otherwise(F.col("p0"))
        archive = (
            F.when(F.col("stored_id").isNull() & (wo == F.col("first_order")), F.lit("inserted"))
            .when(F.col("power") == current, F.lit("duplicate"))
            .otherwise(F.lit("access_differs"))
        )
        body = (
            F.when(~F.col("has_content"), F.lit("empty"))
            .when(F.col("stored_has_body") | (F.col("body_order") < wo), F.lit("exists"))
            .otherwise(F.lit("inserted"))
        )
        return c.select("seq", "id", archive.alias("archive_outcome"), body.alias("body_outcome"))


def plan_merge(
    candidates: DataFrame,
    archives: DataFrame,
    bodies: DataFrame,
    backfill: bool = False,
) -> MergePlan:
    """Summarise a batch per key against the stored state and number its new archives.

    New keys get ids after the highest stored id, in write order of their
    creating candidate, without gaps.
    """
    has_content = F.coalesce(F.col("content") != "", F.lit(False))
    cands = write_order(candidates, backfill).withColumn("has_content", has_content)
    summary = summarize_keys(cands)
    stored = stored_keys(archives.join(summary.select(*K), K, "left_semi"), bodies)
    keys = summary.join(stored, K, "left").withColumn(
        "stored_has_body", F.coalesce(F.col("stored_has_body"), F.lit(False))
    )
    p0 = F.coalesce(F.col("stored_power"), F.col("powers")[0]["power"])
    keys = keys.withColumn("p0", p0).withColumn(
        "differ_order",
        F.array_min(
            F.transform(F.filter("powers", lambda p: p["power"] != F.col("p0")), lambda p: p["p_order"])
        ),
    )
    keys = keys.withColumn(
        "power", F.when(F.col("differ_order").isNotNull(), F.lit("all")).otherwise(F.col("p0"))
    ).drop("powers")
    max_id = archives.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    new = number_rows(keys.where(F.col("stored_id").isNull()), ["first_order"], "id", start=max_id + F.lit(1))
    old = keys.where(F.col("stored_id").isNotNull()).withColumn("id", F.col("stored_id"))
    return MergePlan(keys=old.unionByName(new), candidates=cands)


def new_postings(new_bodies: DataFrame) -> DataFrame:
    """One posting per piece of each new body's tags, split on ',' without trimming.

    Columns ``(name, archive_id, write_order, pos)``; empty and repeated
    pieces each post.
    """
    return new_bodies.select(
        F.col("id").alias("archive_id"),
        "write_order",
        F.posexplode(F.split("tags", ",", -1)).alias("pos", "name"),
    )


def merge_tag_postings(
    stored_postings: DataFrame, tags: DataFrame, new_bodies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append new postings to the tag index, kept as rows.

    Returns ``(postings, new_tags)``. ``postings`` are the new rows
    ``(tag_id, archive_id, write_seq, pos)``, with ``write_seq`` after every
    stored one and in the order of the bodies' write order. ``new_tags`` are
    ``(tag_id, name)`` for names not yet in the dictionary, numbered after
    the highest tag_id in order of their first new posting.
    """
    posts = new_postings(new_bodies)
    base_seq = stored_postings.select(F.coalesce(F.max("write_seq"), F.lit(0)).cast("long")).scalar()
    min_order = new_bodies.select(F.min("write_order")).scalar()
    posts = posts.withColumn("write_seq", base_seq + (F.col("write_order") - min_order) + F.lit(1))
    known = posts.join(tags, "name", "inner")
    unknown_names = (
        posts.join(tags, "name", "left_anti")
        .groupBy("name")
        .agg(F.min(F.struct("write_seq", "pos")).alias("_first"))
    )
    max_tag = tags.select(F.coalesce(F.max("tag_id"), F.lit(0)).cast("long")).scalar()
    new_tags = number_rows(
        unknown_names.select("name", F.col("_first.write_seq").alias("_s"), F.col("_first.pos").alias("_p")),
        ["_s", "_p"],
        "tag_id",
        start=max_tag + F.lit(1),
    ).select("tag_id", "name")
    postings = known.unionByName(posts.join(new_tags, "name", "inner")).select(
        "tag_id", "archive_id", "write_seq", "pos"
    )
    return postings, new_tags


def tag_index(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per tag with postings: ``(tag_id, name, archives, nums)``.

    ``archives`` lists archive ids by ``(write_seq, pos)``, repeats kept. The
    list is built only here, on output; the index itself stays as rows, since
    a tag's list grows with the whole archive.
    """
    ordered = ordered_lists(postings, ["tag_id"], ["write_seq", "pos"], "archive_id", "archives", "nums")
    return ordered.join(tags, "tag_id").select("tag_id", "name", "archives", "nums")


def changed_archives(archives: DataFrame, plan: MergePlan, run_time: int) -> DataFrame:
    """The archive rows that a merge adds or changes: new ones, and stored ones whose power widens.

    New archives take the cover image of the candidate that creates them,
    model_id 1, status 'normal', publishtime ``run_time`` and the defaults of
    a prepared record.
    """
    widened = plan.keys.where(F.col("stored_id").isNotNull() & ~F.col("stored_power").eqNullSafe(F.col("power")))
    widened = widened.select("id", F.col("power").alias("_new_power"))
    old = archives.join(widened, "id").withColumn("power", F.col("_new_power")).drop("_new_power")
    new = plan.new_archives().select(
        "id",
        "channel_id",
        F.lit(1).alias("model_id"),
        "title",
        F.lit("").alias("flag"),
        "image",
        F.lit("").alias("keywords"),
        F.lit("").alias("description"),
        "tags",
        F.lit(0).alias("weigh"),
        F.lit(0).alias("views"),
        F.lit(0).alias("comments"),
        F.lit(0).alias("likes"),
        F.lit(0).alias("dislikes"),
        F.lit("").alias("diyname"),
        "createtime",
        F.lit(run_time).cast("long").alias("publishtime"),
        F.lit("normal").alias("status"),
        "power",
    )
    return old.unionByName(new)


def bodies_to_store(new_bodies: DataFrame) -> DataFrame:
    """New body rows in the stored shape; style 2 when the record has an image, else 0."""
    style = F.when(F.coalesce(F.size("img"), F.lit(0)) > 0, F.lit(2)).otherwise(F.lit(0))
    return new_bodies.select("id", "content", "author", style.alias("style"))


def seen_from_bodies(new_bodies: DataFrame) -> DataFrame:
    """Seen rows for article URLs whose body was just stored."""
    return new_bodies.select("source", F.lit("article").alias("kind"), F.col("article_url").alias("url"))
