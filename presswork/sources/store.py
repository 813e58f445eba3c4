"""A batch-committed store for the CMS tables, on plain Parquet.

Parquet has no multi-table transaction, so each batch writes its deltas
under ``<root>/<table>/batch=<id>/`` and then an empty marker file
``<root>/_commits/<id>``. Readers take only batches with a marker, so a
batch that dies half-way is invisible, and re-running it overwrites its own
folders. One listing of the markers tells which batches count. A batch id that already has a marker is skipped, which makes a
replayed micro-batch a no-op.

``bodies``, ``tag_postings``, ``tags``, ``seen``, ``rejects``, the mirrored
image ``assets``, the ``image_links`` of ingested articles, the
``image_arrivals`` of an image stream and the ``origins`` and ``edits`` of
articles only grow and are read as base plus deltas. ``archives`` rows can change (a widened
access level), so a delta row replaces the row of the same id from an
earlier batch when read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.sources.tables import SCHEMAS

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("ref", T.StringType()),
    ]
)

ASSET_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

#: Image links of ingested articles, whose bytes may be fetched only later.
IMAGE_LINK_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("image_url", T.StringType())])

#: When an article first showed an image and when its bytes first came, as known after a batch.
IMAGE_ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("image_url", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("wanted_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

#: The crawled page that each archive and each body came from (``part`` is ``archives`` or ``bodies``).
ORIGIN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("part", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("article_url", T.StringType()),
    ]
)

#: Later versions of stored bodies; the latest one counts.
EDIT_SCHEMA = T.StructType(SCHEMAS["cms_bodies"].fields + [T.StructField("updatetime", T.LongType())])

STORE_SCHEMAS: dict[str, T.StructType] = {
    "archives": SCHEMAS["cms_archives"],
    "bodies": SCHEMAS["cms_bodies"],
    "tag_postings": SCHEMAS["tag_postings"],
    "tags": SCHEMAS["cms_tags"],
    "seen": SCHEMAS["seen_urls"],
    "rejects": REJECT_SCHEMA,
    "assets": ASSET_SCHEMA,
    "image_links": IMAGE_LINK_SCHEMA,
    "image_arrivals": IMAGE_ARRIVAL_SCHEMA,
    "origins": ORIGIN_SCHEMA,
    "edits": EDIT_SCHEMA,
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty when it does not exist."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def put_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, in one step."""
    fs, marker = _fs(spark, path)
    fs.create(marker, True).close()


class CmsStore:
    """Archives, bodies, tag postings, tag names, seen URLs, rejects and image assets at ``root``.

    ``base`` maps table names to the state before the first batch (for
    example the tables of an existing CMS); missing tables start empty.
    After every ``fold_every`` batches, what they hold is written once more
    as one, so a long stream doesn't read more and more small files.
    """

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None, fold_every: int = 50):
        self.fold_every = fold_every
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base or {}

    def committed(self) -> list[int]:
        return sorted(int(name) for name in list_names(self.spark, f"{self.root}/_commits") if name.isdigit())

    def _base(self, table: str) -> DataFrame:
        schema = STORE_SCHEMAS[table]
        if table in self.base:
            return self.base[table].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return self.spark.createDataFrame([], schema)

    def _deltas(self, table: str, batches: list[int]) -> DataFrame | None:
        if not batches:
            return None
        schema = T.StructType(STORE_SCHEMAS[table].fields + [T.StructField("batch", T.LongType())])
        folder, parts = f"{self.root}/_folded/{table}", []
        done = self.committed()
        folds = [int(n) for n in list_names(self.spark, folder) if n.isdigit()]
        last = max((f for f in folds if set(batches).issuperset(b for b in done if b <= f)), default=None)
        if last is not None:
            parts.append(self.spark.read.schema(schema).parquet(f"{folder}/rows-{last}"))
            batches = [b for b in batches if b > last]
        written = set(list_names(self.spark, f"{self.root}/{table}")) if batches else set()
        paths = [f"{self.root}/{table}/batch={b}" for b in batches if f"batch={b}" in written]
        if paths:
            parts.append(self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def fold(self) -> None:
        """Write what all batches so far hold of each table as one part; later reads take that instead of them.

        Image bytes stay where they are. The batches' own files are kept.
        """
        done = self.committed()
        for table in STORE_SCHEMAS:
            rows = self._deltas(table, done)
            if rows is None or table == "assets":
                continue
            if table == "archives":
                rows = rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), "batch").alias("_row")).select("_row.*")
            folder = f"{self.root}/_folded/{table}"
            if str(done[-1]) not in list_names(self.spark, folder):
                rows.write.mode("overwrite").parquet(f"{folder}/rows-{done[-1]}")
                put_marker(self.spark, f"{folder}/{done[-1]}")

    def read(self, table: str, upto: int | None = None) -> DataFrame:
        """The table as of the last committed batch (or of batch ``upto``)."""
        batches = [b for b in self.committed() if upto is None or b <= upto]
        base = self._base(table)
        deltas = self._deltas(table, batches)
        if deltas is None:
            return base
        if table != "archives":
            return base.unionByName(deltas.drop("batch"))
        # Only rows changed by a batch are grouped; the base keeps every row no
        # batch touched. The changed ids are few next to the base, so the
        # anti-join is broadcast whenever AQE measures them small, and the
        # base is then read without a shuffle.
        cols = [f.name for f in STORE_SCHEMAS["archives"].fields]
        changed = deltas.groupBy("id").agg(F.max_by(F.struct(*cols), "batch").alias("_row")).select("_row.*")
        return base.join(changed.select("id"), "id", "left_anti").unionByName(changed)

    def current_bodies(self) -> DataFrame:
        """All bodies with their ``updatetime`` (null if never edited), each in its latest version."""
        edits = self.read("edits")
        latest = edits.groupBy("id").agg(F.max("updatetime").alias("updatetime"))
        edited = edits.join(latest, ["id", "updatetime"]).select(*EDIT_SCHEMA.names)
        untouched = self.read("bodies").join(latest, "id", "left_anti")
        return untouched.withColumn("updatetime", F.lit(None).cast("long")).unionByName(edited)

    def batches_of(self, table: str) -> DataFrame:
        """The rows that batches wrote to ``table``, each with its ``batch``."""
        deltas = self._deltas(table, self.committed())
        schema = T.StructType(STORE_SCHEMAS[table].fields + [T.StructField("batch", T.LongType())])
        return self.spark.createDataFrame([], schema) if deltas is None else deltas

    def read_batch(self, table: str, batch_id: int) -> DataFrame:
        """What committed batch ``batch_id`` wrote to ``table`` (empty if it is not committed)."""
        deltas = self._deltas(table, [batch_id] if batch_id in self.committed() else [])
        if deltas is None:
            return self.spark.createDataFrame([], STORE_SCHEMAS[table])
        return deltas.drop("batch")

    def commit(self, batch_id: int, deltas: dict[str, DataFrame]) -> bool:
        """Write the given tables' deltas for ``batch_id``, then its marker.

        Returns False, writing nothing, when the batch is already committed.
        """
        if batch_id in self.committed():
            return False
        for table, schema in STORE_SCHEMAS.items():
            df = deltas.get(table)
            if df is None:
                if f"batch={batch_id}" not in list_names(self.spark, f"{self.root}/{table}"):
                    continue
                df = self.spark.createDataFrame([], schema)  # an attempt that died had written rows
            out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            out.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch_id}")
        put_marker(self.spark, f"{self.root}/_commits/{batch_id}")
        if len(self.committed()) % self.fold_every == 0:
            self.fold()
        return True
