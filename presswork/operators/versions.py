"""The history of each article page: runs of fetches that show the same article.

A start page or a hot article may be fetched millions of times, so no URL's
fetches are ever gathered. All fetches are numbered once in the order of URL
and time, on many tasks; a fetch then meets the one before it by number.
Only digests of the fields take part, never the pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.numbering import number_rows
from presswork.operators.articles import ARTICLE_FIELDS
from presswork.session import cut_lineage


def article_versions(fetches: DataFrame) -> DataFrame:
    """One row per version of each article: ``url, version_no, page_id, valid_from, valid_to, n_fetches, changed``.

    ``fetches`` are ``url, page_id, fetched_at`` and the ``ARTICLE_FIELDS``. A
    version is an unbroken run of fetches in which all fields stay equal
    (null equals null), so content that returns is a new version. ``changed``
    names the fields that differ from the version before. The current
    version has no ``valid_to``.
    """
    texts = {f: F.to_json(f) if f == "images" else F.col(f) for f in ARTICLE_FIELDS}
    digests = F.struct(*[F.md5(text).alias(f) for f, text in texts.items()])
    fetched = number_rows(fetches.select("url", "page_id", "fetched_at", digests.alias("now")), ["url", "fetched_at", "page_id"], "n")
    before = fetched.select((F.col("n") + 1).alias("n"), F.col("url").alias("url_before"), F.col("now").alias("before"))
    differs = F.filter(F.array(*[F.when(~F.col(f"now.{f}").eqNullSafe(F.col(f"before.{f}")), f) for f in ARTICLE_FIELDS]), lambda f: f.isNotNull())
    first = ~F.col("url").eqNullSafe(F.col("url_before"))
    compared = fetched.join(before, "n", "left").withColumn("changed", F.when(first, F.array().cast("array<string>")).otherwise(differs))
    begins = compared.where(first | (F.size("changed") > 0)).select("url", "page_id", "fetched_at", "n", "changed")
    versions = cut_lineage(number_rows(begins, ["n"], "v"))

    # version numbers and ends follow from the running numbers of versions and fetches
    after = versions.select((F.col("v") - 1).alias("v"), F.col("url").alias("url_after"), F.col("fetched_at").alias("next_from"), F.col("n").alias("next_n"))
    firsts = versions.groupBy("url").agg(F.min("v").alias("first_v"))
    lasts = fetched.groupBy("url").agg((F.max("n") + 1).alias("end_n"))
    goes_on = F.col("url_after").eqNullSafe(F.col("url"))
    return versions.join(after, "v", "left").join(firsts.join(lasts, "url"), "url").select(
        "url",
        (F.col("v") - F.col("first_v") + 1).cast("int").alias("version_no"),
        "page_id",
        F.col("fetched_at").alias("valid_from"),
        F.when(goes_on, F.col("next_from")).alias("valid_to"),
        (F.when(goes_on, F.col("next_n")).otherwise(F.col("end_n")) - F.col("n")).alias("n_fetches"),
        "changed",
    )
