"""The corpus pipeline: from raw documents to documents that are ready to train on.

``STAGES`` lists its stages in order. Each is a function of ``(spark, docs,
data_dir)``; all but the last return the columns of ``docs``. ``run`` applies
them one after another, each over the written result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm import byte_bpe, decontamination, jobs, near_dedup, quality, substring_dedup
from presswork.session import cut_lineage


def packed(docs: DataFrame) -> DataFrame:
    """Documents with all but their id and text in ``row``, so that no name clashes with one that an operator adds."""
    return docs.select("doc_id", "text", F.struct(F.lit(0), *others(docs)).alias("row"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Packed documents with the columns of ``docs`` again."""
    return rows.select(*[F.col("row")[c].alias(c) if c in others(docs) else c for c in docs.columns])


def others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_id", "text")]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose chance of good quality, learned from the labels, is under 0.3."""
    machine = quality.train(docs, jobs.table(spark, data_dir, "labels"))
    return unpacked(quality.add_quality(packed(docs), machine).where(F.col("score") >= jobs.GOOD_QUALITY), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that appear earlier in the corpus; drop documents of which nothing is left."""
    cut = substring_dedup.remove_repeats(packed(docs)).where("n_removed = 0 or n_removed < n_words")
    kept = unpacked(cut, docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = decontamination.add_contained_items(packed(docs), jobs.table(spark, data_dir, "benchmark"))
    return unpacked(found.where(F.size("contained") == 0), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text."""
    _, _, encode_and_decode = byte_bpe.codec(spark, jobs.tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", "text", encode_and_decode(F.col("text")).alias("tokens")).select("doc_id", "text", "tokens.*")
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), exact.alias("decodes"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = jobs.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
