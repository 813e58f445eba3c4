"""Images mirrored as they arrive, before or after the articles that show them.

Fetched pages and fetched image bytes are two streams. Both are reduced to
rows per image URL and meet in one streaming aggregation, whose state knows
for every URL when an article first wanted it, when its bytes first arrived
and which fetch they came with. Minima don't depend on the order of
arrival, so neither batch cuts nor restarts change them, and there is no
watermark: bytes may come at any time.

The state holds no bytes. Once an image is wanted and has arrived, its bytes
are read from the one file that they came in, and stored with the seen URLs
and rejects in one commit of a ``CmsStore``.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from presswork.functions.rules import RuleBook
from presswork.functions.urls import resolve
from presswork.operators import articles as ar
from presswork.operators import images as im
from presswork.operators import pages as pg
from presswork.session import cut_lineage
from presswork.sources.store import CmsStore
from presswork.sources.tables import SCHEMAS


def wanted_images(pages: DataFrame, rules: RuleBook) -> DataFrame:
    """``image_url, wanted_at`` for every image link of every usable fetch of an article page."""
    routed = ar.routed_pages(pages.where(pg.usable()), rules)
    links = ar.article_pass(routed, rules, carry=("fetched_at",)).select("url", "fetched_at", F.explode("images").alias("link"))
    found = links.select(resolve(F.col("url"), F.col("link")).alias("image_url"), F.col("fetched_at").alias("wanted_at"))
    return found.where(F.col("image_url").isNotNull())


def image_arrivals(pages: DataFrame, blobs: DataFrame, rules: RuleBook) -> DataFrame:
    """``image_url, wanted_at, arrived_at, blob_id, file`` of every image that is wanted or has arrived.

    ``file`` is where the bytes lie; ``blobs`` must be read from files. Works
    on tables and on streams alike.
    """
    none = {"wanted_at": F.lit(None).cast("timestamp"), "fetch": F.lit(None).cast("struct<arrived_at: timestamp, blob_id: bigint, file: string>")}
    fetch = F.struct(F.col("fetched_at").alias("arrived_at"), "blob_id", F.col("_metadata.file_path").alias("file"))
    arrived = blobs.where(im.non_empty(F.col("content"))).select("image_url", none["wanted_at"].alias("wanted_at"), fetch.alias("fetch"))
    wanted = wanted_images(pages, rules).withColumn("fetch", none["fetch"])
    per_url = wanted.unionByName(arrived).groupBy("image_url").agg(F.min("wanted_at").alias("wanted_at"), F.min("fetch").alias("fetch"))
    return per_url.select("image_url", "wanted_at", "fetch.*")


def _arrival_deltas(store: CmsStore, changed: DataFrame, source: str) -> dict[str, DataFrame]:
    """What the images that changed in one batch add to ``store``."""
    spark = store.spark
    wanted = cut_lineage(changed.where(F.col("wanted_at").isNotNull()).withColumn("object_key", im.object_key(F.col("image_url"))))
    known = store.read("seen").where(F.col("kind") == "image").select(F.col("url").alias("image_url"))
    ready = wanted.where(F.col("arrived_at").isNotNull() & F.col("object_key").isNotNull()).join(known, "image_url", "left_anti")
    chosen = cut_lineage(im.new_assets(ready.select("object_key", "image_url", "blob_id", "file"), store.read("assets")))
    # one name per file that holds bytes to be stored now, never per image
    files = [unquote(r["file"]) for r in chosen.select("file").distinct().collect()]
    reader = spark.read.schema(SCHEMAS["image_blobs"])
    blobs = reader.parquet(*files) if files else spark.createDataFrame([], SCHEMAS["image_blobs"])
    keyless = wanted.where(F.col("object_key").isNull()).select(F.col("image_url").alias("url"), F.lit("image").alias("stage"), F.lit("no_key").alias("reason"), F.lit(None).alias("ref"))
    told = store.read("rejects").where(F.col("reason") == "no_key").select("url")
    return {
        "assets": im.with_bytes(chosen.drop("file"), blobs.dropDuplicates(["blob_id"]) if files else blobs),
        "seen": ready.select(F.lit(source).alias("source"), F.lit("image").alias("kind"), F.col("image_url").alias("url")),
        "rejects": keyless.join(told, "url", "left_anti"),
        "image_arrivals": wanted,
    }


def read_image_arrivals(store: CmsStore) -> DataFrame:
    """``image_url, object_key, wanted_at, arrived_at`` of every wanted image so far; ``arrived_at`` is null while it is missing."""
    return store.read("image_arrivals").groupBy("image_url", "object_key").agg(F.min("wanted_at").alias("wanted_at"), F.min("arrived_at").alias("arrived_at"))


def start_image_mirror(
    page_stream: DataFrame,
    blob_stream: DataFrame,
    rules: RuleBook,
    store: CmsStore,
    source: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start storing each article's images once both have arrived.

    ``store`` belongs to this stream: its batch ids are the stream's, so a
    batch that is run again after a restart adds nothing. ``source`` is the
    name that seen image URLs are kept under.
    """

    def mirror(batch: DataFrame, batch_id: int) -> None:
        if int(batch_id) not in store.committed():
            store.commit(int(batch_id), _arrival_deltas(store, batch, source))

    writer = image_arrivals(page_stream, blob_stream, rules).writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(mirror)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
