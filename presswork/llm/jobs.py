"""The operators applied to a folder of tables; each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm import byte_bpe, class_lm, collocations, decontamination, embedding_dedup, language_id, mixing, near_dedup, prefix_trie, quality, substring_dedup, token_counts

TOKEN_LIMIT = 2048
GOOD_QUALITY = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by a checksum of its id; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)) == fold


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a 2,048-token context."""
    count = token_counts.token_counter(spark, tokenizer_path("word_bpe_49k.json"))
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count(F.col("text")).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as byte-level BPE tokens, decode them again, and give digests of both."""
    _, _, encode_and_decode = byte_bpe.codec(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    docs = table(spark, data_dir, "documents").select("doc_id", encode_and_decode(F.col("text")).alias("tokens")).select("doc_id", "tokens.*")
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the four folds in five that have labels and aren't held out."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    filters = language_id.learn(docs.where(~held_out))
    return language_id.add_language(docs.select("doc_id", held_out.alias("held_out"), "text"), filters).drop("text")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that every document is of good quality, learned from labels outside the held-out fold."""
    docs, held_out = table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 5, 0)
    machine = quality.train(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = quality.add_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), machine).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of it that the document holds."""
    found = decontamination.add_contained_items(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("contained").alias("item")).select("doc_id", "item.*")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many were cut as repeats of earlier passages, and a digest of the rest."""
    cut = substring_dedup.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one kept."""
    return near_dedup.group_documents(table(spark, data_dir, "documents").select("doc_id", "text")).drop("version")


def link_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near-duplicates and component of every embedding."""
    return embedding_dedup.link_embeddings(table(spark, data_dir, "embeddings"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a class-based model of the six folds in seven that aren't held out."""
    return class_lm.score_documents(table(spark, data_dir, "documents").select("doc_id", "text", in_fold(F.col("doc_id"), 7, 2).alias("held_out")))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of conversations, each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie.conversation_trie(turns, conversations)
    digests = nodes.join(prefix_trie.end_digests(ends), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    return digests.withColumnRenamed("saved_bytes", "saved_tokens").withColumn("depth", F.col("depth").cast("long")).drop("node")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mixture of half as much text again takes, with sources weighted 5, 2 and 1 in turn."""
    copies = mixing.document_copies(table(spark, data_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language among phrases of two to four words that occur 30 times."""
    return collocations.collocations(collocations.frequent_phrases(table(spark, data_dir, "documents")))
