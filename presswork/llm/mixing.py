"""Mixing sources to target weights.

Every document has a fixed place between 0 and 2**60, a hash of its id and
text. A source gives all its documents as often as its target holds them
whole, and once more those whose place lies under its limit. Limits come
from histograms: words are summed by source and hash bucket, and only the
bucket that the limit falls into is split again, so no document is sorted.
A larger target takes all that a smaller one takes, and reruns agree.

Only Spark expressions are used. Sources may be null, which is a source of
its own; null texts have no words. Rows that are equal in id and text share
a place and are taken together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions.numbering import number_rows
from presswork.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
PLACE_BITS, BUCKET_BITS = 60, 12


def place() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - PLACE_BITS)


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, place`` of every document (``doc_id, text, source``); its size is its number of words."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), place().alias("place"))


def source_targets(sizes: DataFrame, share: float = 1.5, weights: Sequence[int] = (5, 2, 1), most: int = 2) -> DataFrame:
    """``source, source_size, target``: how many words the mixture takes from each source.

    All targets together are ``share`` of all words. Sources in code-point
    order, null last, have the ``weights``, which repeat. A target stops at
    ``most`` times its source's size, and what that leaves over goes to the
    other sources by weight. Each round of this adds up two numbers.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights)).cast("int"))
    ranked = number_rows(sources, [F.col("source").isNull(), F.col("source")], "rank", start=0)
    ranked = cut_lineage(ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("most")))
    budget = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    a_weight, n_full = 0.0, -1
    while True:
        full = F.col("most") <= F.lit(a_weight) * F.col("weight")
        sums = ranked.agg(F.count_if(full), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if sums[0] == n_full or not sums[2]:
            return ranked.select("source", "source_size", F.when(full, F.col("most")).otherwise(F.lit(a_weight) * F.col("weight")).cast("double").alias("target"))
        n_full, a_weight = sums[0], (budget - (sums[1] or 0)) / sums[2]


def source_limits(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``times``, how often a source gives all its documents, and ``under``, the place below which it gives one more.

    What a source gives is off its target by half its document at the limit at most.
    """
    times = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("times", times).withColumn("rest", F.col("target") - F.col("times") * F.col("source_size"))
    limits, open_ = None, targets.where("rest > 0").select("source", "rest")
    for bits in range(PLACE_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        buckets = sizes.groupBy("source", F.shiftright("place", bits).alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        reached = by_source(buckets.withColumn("upto", upto), open_).where("upto >= rest")
        rest = F.col("rest") - F.col("upto") + F.col("words")
        found = reached.groupBy("source").agg(F.min_by(F.struct("bucket", rest.alias("rest"), "words", "n"), "bucket").alias("b"))
        limits = cut_lineage(found.select("source", "b.*"))
        if (limits.agg(F.max("n")).first()[0] or 0) < 2:
            break
        open_ = limits.select("source", "rest")
        sizes = by_source(sizes, limits.select("source", "bucket")).where(F.shiftright("place", bits) == F.col("bucket")).drop("bucket")
    taken = F.when(F.col("rest") * 2 >= F.col("words"), 1).otherwise(0)
    under = limits.select("source", F.shiftleft(F.col("bucket") + taken, bits).alias("under"))
    return by_source(targets.drop("rest"), under, "left").withColumn("under", F.coalesce("under", F.lit(0)))


def by_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, null included; Spark broadcasts ``sources`` only if they are small, and splits a hot source otherwise."""
    other = sources.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def copies() -> Column:
    """How often the mixture takes a document, given its place and its source's limits."""
    return (F.col("times") + F.when(F.col("place") < F.col("under"), 1).otherwise(0)).cast("int")


def document_copies(docs: DataFrame, share: float = 1.5, weights: Sequence[int] = (5, 2, 1), most: int = 2) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` of every document; see ``source_targets`` for the parameters."""
    sizes = cut_lineage(document_sizes(docs))
    limits = source_limits(sizes, source_targets(sizes, share, weights, most))
    return by_source(sizes, limits).select("doc_id", "source", "size", "source_size", "target", copies().alias("copies"))


def mix_documents(docs: DataFrame, share: float = 1.5, weights: Sequence[int] = (5, 2, 1), most: int = 2) -> DataFrame:
    """The mixture itself: the rows of ``docs`` with all their columns, each as often as it is taken."""
    sizes = cut_lineage(document_sizes(docs))
    limits = source_limits(sizes, source_targets(sizes, share, weights, most))
    rows = by_source(docs.select("source", place().alias("place"), F.struct("*").alias("row")), limits)
    return rows.select(F.explode(F.array_repeat("row", copies())).alias("row")).select("row.*")
