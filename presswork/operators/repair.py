"""Repair of a stored CMS state: one archive per natural key, bodies that have one, a tag index that fits.

Archives are grouped by key with partial aggregates, so a key that thousands
of them share costs one row per task. Bodies are moved by id only; their
text is read once, when the repaired table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.lists import ordered_lists
from presswork.functions.numbering import number_rows
from presswork.operators.feed import NATURAL_KEY
from presswork.session import cut_lineage


def fold_archives(archives: DataFrame) -> DataFrame:
    """``id, survivor, power`` of every archive: the lowest id of its natural key, and the access level they share, else ``all``."""
    key = F.struct(*NATURAL_KEY)  # a struct, so that keys with a null part join as well
    per_key = archives.groupBy(key.alias("key")).agg(F.min("id").alias("survivor"), F.min("power").alias("low"), F.max("power").alias("high"))
    power = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise("all")
    return archives.select("id", key.alias("key")).join(per_key, "key").select("id", "survivor", power.alias("power"))


def wanted_postings(survivors: DataFrame, bodies: DataFrame) -> DataFrame:
    """``archive_id, pos, name``: one per piece of the tags of each archive with a body, split on ',' as they stand."""
    tagged = survivors.select("id", "tags").join(bodies.select("id"), "id", "left_semi")
    return tagged.select(F.col("id").alias("archive_id"), F.posexplode(F.split("tags", ",", -1)).alias("pos", "name"))


def repair_tag_index(postings: DataFrame, tags: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(postings, new_tags)`` so that each wanted posting is there once.

    Correct postings keep their place in their tag's list; added ones follow
    all others, in the order of archives. If tags share a name, the lowest id
    gains the posting. Unknown names get new ids in that same order.
    """
    named = postings.join(tags, "tag_id").join(wanted, ["archive_id", "pos", "name"])
    correct = cut_lineage(named.groupBy("archive_id", "pos").agg(F.min(F.struct("write_seq", "tag_id")).alias("p")).select("p.tag_id", "archive_id", "p.write_seq", "pos"))
    last = correct.agg(F.coalesce(F.max("write_seq"), F.lit(0))).first()[0]
    added = number_rows(wanted.join(correct, ["archive_id", "pos"], "left_anti"), ["archive_id", "pos"], "write_seq", start=last + 1)
    names = tags.groupBy("name").agg(F.min("tag_id").alias("tag_id"))
    unknown = added.join(names, "name", "left_anti").groupBy("name").agg(F.min("write_seq").alias("first"))
    last_tag = tags.agg(F.coalesce(F.max("tag_id"), F.lit(0))).first()[0]
    new_tags = cut_lineage(number_rows(unknown, ["first"], "tag_id", start=last_tag + 1).select("tag_id", "name"))
    placed = added.join(names.unionByName(new_tags), "name").select("tag_id", "archive_id", "write_seq", "pos")
    return correct.unionByName(placed), new_tags


def repair_state(state: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The repaired state, and what became of each surviving archive.

    ``state`` holds ``archives``, ``bodies``, ``tag_postings`` and ``tags``. The
    result holds them repaired, and the removed rows of the first three as
    ``removed_archives`` and so on. Archives that share a natural key become
    the one with the lowest id; its body is that of the lowest id with
    content. A repaired state stays as it is when repaired again.

    The report has ``id, merged_ids, power, body_id, n_postings``.
    """
    archives, bodies, postings, tags = (state[t] for t in ("archives", "bodies", "tag_postings", "tags"))
    folded = cut_lineage(fold_archives(archives))
    kept = folded.where("id = survivor").select("id", "power")
    survivors = archives.drop("power").join(kept, "id").select(*archives.columns)

    filled = bodies.where(F.coalesce(F.col("content") != "", F.lit(False))).select("id")
    chosen = cut_lineage(folded.join(filled, "id").groupBy("survivor").agg(F.min("id").alias("id")))
    moved = bodies.join(chosen, "id")
    new_bodies = moved.withColumn("id", F.col("survivor")).select(*bodies.columns)

    wanted = cut_lineage(wanted_postings(survivors, chosen.select(F.col("survivor").alias("id"))))
    new_postings, new_tags = repair_tag_index(postings, tags, wanted)
    new_postings = cut_lineage(new_postings)
    repaired = {
        "archives": survivors,
        "bodies": new_bodies,
        "tag_postings": new_postings,
        "tags": tags.unionByName(new_tags),
        "removed_archives": archives.join(kept, "id", "left_anti"),
        "removed_bodies": bodies.join(chosen, "id", "left_anti"),
        "removed_tag_postings": postings.join(new_postings, postings.columns, "left_anti"),
    }
    others = ordered_lists(folded.where("id <> survivor").select("survivor", "id"), ["survivor"], ["id"], "id", "merged_ids")
    counts = wanted.groupBy(F.col("archive_id").alias("id")).agg(F.count("*").alias("n_postings"))
    report = kept.join(others.withColumnRenamed("survivor", "id"), "id", "left").join(chosen.select(F.col("id").alias("body_id"), F.col("survivor").alias("id")), "id", "left").join(counts, "id", "left")
    none = F.array().cast("array<bigint>")
    return repaired, report.select("id", F.coalesce("merged_ids", none).alias("merged_ids"), "power", "body_id", F.coalesce("n_postings", F.lit(0)).alias("n_postings"))
