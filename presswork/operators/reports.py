"""Reports over the stored CMS state and checks of the configuration.

The stored state is archives, bodies and the tag index kept as posting rows.
These reports find what a later run may repair (archives still waiting for
a body), what no run should leave (orphan bodies, keys stored twice, an
index that disagrees with its archives), and summaries per tag and day.
All are joins and partial aggregates keyed by archive id, natural key or
tag; a tag's list of ids is built only on output, from distinct ids.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

from presswork.functions.dates import DEFAULT_ZONE, KNOWN_FORMATS
from presswork.functions.lists import ordered_lists
from presswork.operators.feed import NATURAL_KEY
from presswork.session import ensure_python_path

# Fields a listing rule needs to walk and read a listing.
LISTING_FIELDS = ["rows", "link", "title", "next"]
# Fields an article rule needs.
ARTICLE_FIELDS = ["body"]


def tag_pieces(tags: Column) -> Column:
    """A tags text split on ',' exactly as stored: no trimming, empty pieces kept."""
    return F.split(tags, ",", -1)


def local_day(epoch_seconds: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar date of an epoch second in ``zone``, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit(zone), F.timestamp_seconds(epoch_seconds)))


def archives_without_body(archives: DataFrame, bodies: DataFrame) -> DataFrame:
    return archives.join(bodies.select("id"), "id", "left_anti").select(
        "id", "channel_id", "title", "tags", "createtime"
    )


def orphan_bodies(archives: DataFrame, bodies: DataFrame) -> DataFrame:
    return bodies.join(archives.select("id"), "id", "left_anti").select(
        "id", F.char_length("content").cast("long").alias("n_chars")
    )


def duplicate_stored_keys(archives: DataFrame) -> DataFrame:
    """Natural keys held by two or more archive rows, with their ids ascending."""
    return (
        archives.groupBy(*NATURAL_KEY)
        .agg(F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def section_article_counts(postings: DataFrame, tags: DataFrame, archives: DataFrame) -> DataFrame:
    """Per tag name with postings: how many distinct stored archives it lists, and which."""
    named = postings.select("tag_id", "archive_id").distinct().join(tags.select("tag_id", "name"), "tag_id")
    stored = archives.select(F.col("id").alias("archive_id"), F.lit(True).alias("_stored"))
    pairs = named.join(stored, "archive_id", "left").select(
        "name", F.when(F.col("_stored"), F.col("archive_id")).alias("archive_id")
    ).distinct()
    # A tag whose postings all point at missing archives still has a row, with no ids.
    names = pairs.select("name").distinct()
    lists = ordered_lists(
        pairs.where(F.col("archive_id").isNotNull()), ["name"], ["archive_id"], "archive_id", "article_ids", "n_articles"
    )
    return names.join(lists, "name", "left").select(
        "name",
        F.coalesce(F.col("n_articles"), F.lit(0)).cast("long").alias("n_articles"),
        F.coalesce(F.col("article_ids"), F.array().cast("array<bigint>")).alias("article_ids"),
    )


def expected_postings(archives: DataFrame, bodies: DataFrame, tags: DataFrame) -> DataFrame:
    """``(archive_id, pos, name, tag_id)`` that archives with a body should have in the index."""
    with_body = archives.join(bodies.select("id").distinct(), "id", "left_semi")
    pieces = with_body.select(F.col("id").alias("archive_id"), F.posexplode(tag_pieces(F.col("tags"))).alias("pos", "name"))
    return pieces.join(tags.select("name", "tag_id"), "name", "left")


def tag_index_consistency(archives: DataFrame, bodies: DataFrame, postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Postings the archives call for but the index lacks (``missing``), and the reverse (``unexpected``).

    A posting at an expected ``(archive_id, pos)`` counts only when its tag is
    the expected one; a wrong tag there is reported as ``unexpected`` with the
    posted name.
    """
    expected = expected_postings(archives, bodies, tags).select(
        "archive_id", "pos", F.col("name").alias("e_name"), F.col("tag_id").alias("e_tag")
    )
    posted = (
        postings.select("archive_id", "pos", "tag_id")
        .distinct()
        .join(tags.select("tag_id", "name"), "tag_id", "left")
        .select("archive_id", "pos", F.col("tag_id").alias("p_tag"), F.col("name").alias("p_name"))
    )
    both = expected.join(posted, ["archive_id", "pos"], "full_outer")
    agree = F.col("e_tag").isNotNull() & (F.col("e_tag") == F.col("p_tag"))
    problem = (
        F.when(agree, F.lit(None))
        .when(F.col("p_tag").isNull(), F.lit("missing"))
        .otherwise(F.lit("unexpected"))
    )
    name = F.when(F.col("p_tag").isNull(), F.col("e_name")).otherwise(F.col("p_name"))
    return both.select("archive_id", "pos", name.alias("name"), problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def daily_tag_counts(archives: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct archives per (tag piece, local day of ``createtime``)."""
    pieces = archives.select(
        "id", F.explode(F.array_distinct(tag_pieces(F.col("tags")))).alias("tag"), local_day(F.col("createtime"), zone).alias("day")
    )
    return pieces.groupBy("tag", "day").agg(F.count_distinct("id").alias("n_archives"))


@pandas_udf(BooleanType())
def _valid_pattern(patterns: pd.Series) -> pd.Series:
    def ok(p):
        if p is None:
            return True
        try:
            re.compile(p)
            return True
        except re.error:
            return False

    return patterns.map(ok).astype(bool)


def validate_site_rules(site_rules: DataFrame) -> DataFrame:
    """Every defect of the rule table as ``(rule_id, field, problem)``; no rows when it is sound.

    Patterns are checked with the regular expression engine that applies
    them during extraction.
    """
    ensure_python_path(site_rules.sparkSession)
    rules = site_rules.select("rule_id", "kind", "hosts", "url_contains", "time_format", "fields")
    none = F.lit(None).cast("string")
    hosts = rules.where(F.col("kind") == "article").select("rule_id", F.explode(F.array_distinct("hosts")).alias("host"))
    shared = hosts.groupBy("host").agg(F.count_distinct("rule_id").alias("_n")).where(F.col("_n") >= 2)
    host_in_two = (
        hosts.join(shared, "host", "left_semi")
        .select("rule_id", none.alias("field"), F.lit("host_in_two_rules").alias("problem"))
        .distinct()
    )
    no_route = rules.where(
        (F.col("kind") == "article")
        & (F.coalesce(F.size("hosts"), F.lit(0)) <= 0)
        & F.col("url_contains").isNull()
    ).select("rule_id", none.alias("field"), F.lit("no_route").alias("problem"))
    bad_format = rules.where(
        F.col("time_format").isNull() | ~F.col("time_format").isin(*KNOWN_FORMATS)
    ).select("rule_id", none.alias("field"), F.lit("bad_format").alias("problem"))
    names = F.transform(F.coalesce(F.col("fields"), F.array()), lambda f: f["name"])
    needed = (
        F.when(F.col("kind") == "listing", F.array(*[F.lit(n) for n in LISTING_FIELDS]))
        .when(F.col("kind") == "article", F.array(*[F.lit(n) for n in ARTICLE_FIELDS]))
        .otherwise(F.array().cast("array<string>"))
    )
    missing = rules.select("rule_id", F.explode(F.array_except(needed, names)).alias("field")).select(
        "rule_id", "field", F.lit("missing_field").alias("problem")
    )
    fields = rules.select("rule_id", F.explode("fields").alias("f"))
    bad_pattern = fields.where(~_valid_pattern(F.col("f.pattern"))).select(
        "rule_id", F.col("f.name").alias("field"), F.lit("bad_pattern").alias("problem")
    )
    no_constant = fields.where((F.col("f.mode") == "constant") & F.col("f.constant").isNull()).select(
        "rule_id", F.col("f.name").alias("field"), F.lit("no_constant").alias("problem")
    )
    return (
        host_in_two.unionByName(no_route)
        .unionByName(bad_format)
        .unionByName(missing)
        .unionByName(bad_pattern)
        .unionByName(no_constant)
    )
