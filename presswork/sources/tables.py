"""Explicit schemas of every input table, and readers that never infer.

Reading with a declared schema keeps a job's column types stable whatever
the files hold, and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FIELD_RULE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("combine", T.StringType()),
        T.StructField("pick", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("constant", T.StringType()),
        T.StructField("when_url_contains", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "crawl_sections": T.StructType(
        [
            T.StructField("source", T.StringType()),
            T.StructField("block_type", T.StringType()),
            T.StructField("start_url", T.StringType()),
            T.StructField("section_no", T.IntegerType()),
        ]
    ),
    "site_rules": T.StructType(
        [
            T.StructField("rule_id", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("hosts", T.ArrayType(T.StringType())),
            T.StructField("url_contains", T.StringType()),
            T.StructField("time_format", T.StringType()),
            T.StructField("fields", T.ArrayType(FIELD_RULE)),
        ]
    ),
    "channels": T.StructType(
        [
            T.StructField("source", T.StringType()),
            T.StructField("channel_id", T.IntegerType()),
            T.StructField("channel_name", T.StringType()),
        ]
    ),
    "cms_tags": T.StructType(
        [T.StructField("tag_id", T.LongType()), T.StructField("name", T.StringType())]
    ),
    "crawl_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("url", T.StringType()),
            T.StructField("final_url", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("html", T.StringType()),
        ]
    ),
    "image_blobs": T.StructType(
        [
            T.StructField("blob_id", T.LongType()),
            T.StructField("image_url", T.StringType()),
            T.StructField("article_url", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
    "page_archives": T.StructType(
        [
            T.StructField("archive_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
    "crawl_runs": T.StructType(
        [T.StructField("run_id", T.LongType()), T.StructField("started_at", T.TimestampType())]
    ),
    "seen_urls": T.StructType(
        [
            T.StructField("source", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("url", T.StringType()),
        ]
    ),
    "cms_archives": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("channel_id", T.IntegerType()),
            T.StructField("model_id", T.IntegerType()),
            T.StructField("title", T.StringType()),
            T.StructField("flag", T.StringType()),
            T.StructField("image", T.StringType()),
            T.StructField("keywords", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("tags", T.StringType()),
            T.StructField("weigh", T.IntegerType()),
            T.StructField("views", T.IntegerType()),
            T.StructField("comments", T.IntegerType()),
            T.StructField("likes", T.IntegerType()),
            T.StructField("dislikes", T.IntegerType()),
            T.StructField("diyname", T.StringType()),
            T.StructField("createtime", T.LongType()),
            T.StructField("publishtime", T.LongType()),
            T.StructField("status", T.StringType()),
            T.StructField("power", T.StringType()),
        ]
    ),
    "cms_bodies": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("content", T.StringType()),
            T.StructField("author", T.StringType()),
            T.StructField("style", T.IntegerType()),
        ]
    ),
    "tag_postings": T.StructType(
        [
            T.StructField("tag_id", T.LongType()),
            T.StructField("archive_id", T.LongType()),
            T.StructField("write_seq", T.LongType()),
            T.StructField("pos", T.IntegerType()),
        ]
    ),
    "feed_records": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("source", T.StringType()),
            T.StructField("article_url", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("tags", T.StringType()),
            T.StructField("createtime", T.LongType()),
            T.StructField("power", T.StringType()),
            T.StructField("author", T.StringType()),
            T.StructField("content", T.StringType()),
            T.StructField("img", T.ArrayType(T.StringType())),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
}

ARCHIVE_COLUMNS = [f.name for f in SCHEMAS["cms_archives"].fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder.

    ``Tables(spark, path).crawl_pages`` reads ``crawl_pages`` with its
    schema; a DataFrame is built once per name and reused.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
