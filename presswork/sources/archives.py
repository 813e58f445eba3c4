"""Fetched pages from WARC archives, the files that crawlers deliver.

An archive holds one gzip member per record, so it falls apart into members
without being unpacked: one task cuts a file, and all tasks unpack and decode
its records, however large one file is. Redirects are followed by joins over
the few records that redirect; page texts stay where they were decoded.
"""

from __future__ import annotations

import datetime as dt
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.functions.urls import join_url
from presswork.session import cut_lineage, ensure_python_path
from presswork.sources.tables import SCHEMAS

GZIP_START = b"\x1f\x8b\x08"
RECORD_OUT = (
    "archive_id bigint, offset bigint, url string, location string, fetched_at timestamp, http_status int, media_type string, html string, content binary, problem string"
)
META_CHARSET = re.compile(rb"""<meta[^>]*?charset\s*=\s*["']?\s*([A-Za-z0-9_:.\-]+)""", re.IGNORECASE)


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """``archive_id, name, content`` of all archive files at ``path``."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.pmod(F.xxhash64("path"), F.lit(1 << 32)).alias("archive_id"), F.substring_index("path", "/", -1).alias("name"), "content")


def member_starts(content: bytes) -> list[int]:
    """Where the records of an archive begin: at gzip members that unpack to a WARC header."""
    starts, at = [], content.find(GZIP_START)
    while at >= 0:
        try:
            is_record = zlib.decompressobj(31).decompress(content[at : at + 512], 5) == b"WARC/"
        except zlib.error:
            is_record = False
        if is_record:
            starts.append(at)
        at = content.find(GZIP_START, at + 1)
    return starts


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, content in zip(batch.column("archive_id").to_pylist(), batch.column("content"), strict=True):
            data = content.as_py() or b""
            starts = member_starts(data)
            if data and (not starts or starts[0]):
                starts.insert(0, 0)  # what no record can be read from is rejected later
            for first in range(0, len(starts), 1000):
                some = starts[first : first + 1001]
                stops = [*some[1:], len(data)] if len(some) < 1001 else some[1:]
                some = some[: len(stops)]
                members = [data[a:b] for a, b in zip(some, stops, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([archive] * len(some), pa.int64()), pa.array(some, pa.int64()), pa.array(members, pa.binary())], names=["archive_id", "offset", "member"])


def _headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers by lower-case name, and what follows them."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def _without_chunks(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def page_text(body: bytes, charset: str | None) -> str:
    """A page's text by the charset of its HTTP header, else of its own ``meta`` tag, else as UTF-8."""
    found = META_CHARSET.search(body)
    for name in (charset, found and found.group(1).decode("ascii"), "utf-8"):
        name = "gbk" if name and name.lower() == "gb2312" else name
        try:
            if name:
                return body.decode(name, "replace")
        except LookupError:
            continue
    return ""


def read_record(member: bytes) -> dict | None:
    """The response that one record holds, or None for records of other kinds; raises ValueError if it is damaged."""
    unpack = zlib.decompressobj(31)
    try:
        record = unpack.decompress(member)
    except zlib.error as error:
        raise ValueError("no gzip member") from error
    _, warc, block = _headers(record)
    if not unpack.eof or len(block) < int(warc["content-length"]):
        raise ValueError("cut off")
    if warc["warc-type"].lower() != "response":
        return None
    status, http, body = _headers(block[: int(warc["content-length"])])
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = _without_chunks(body)
    if http.get("content-encoding", "").lower() in ("gzip", "x-gzip") and body:
        body = zlib.decompress(body, 31)
    media_type, _, parameters = http.get("content-type", "").partition(";")
    media_type = media_type.strip().lower()
    charset = re.search(r"""charset\s*=\s*["']?([^"';\s]+)""", parameters, re.IGNORECASE)
    code, url = int(status.split()[1]), warc["warc-target-uri"].strip("<>")
    return {
        "url": url,
        "location": join_url(url, http["location"]) if 300 <= code < 400 and http.get("location") else None,
        "fetched_at": dt.datetime.fromisoformat(warc["warc-date"].replace("Z", "+00:00")),
        "http_status": code,
        "media_type": media_type,
        "html": page_text(body, charset and charset.group(1)) if media_type == "text/html" else None,
        "content": body if media_type.startswith("image/") else None,
    }


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.timestamp("us", tz="UTC"), pa.int32(), pa.string(), pa.string(), pa.binary(), pa.string()]
    schema = pa.schema(list(zip([c.split()[0] for c in RECORD_OUT.split(", ")], kinds, strict=True)))
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            try:
                found = read_record(row["member"])
            except (ValueError, KeyError, IndexError, zlib.error) as error:
                found = {"problem": f"damaged record: {error}"}
            if found is not None:
                rows.append({"archive_id": row["archive_id"], "offset": row["offset"]} | found)
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def archive_responses(archives: DataFrame) -> DataFrame:
    """Every response record of the archives (``archive_id, content``), decoded; damaged records have a ``problem`` and nothing else."""
    ensure_python_path(archives.sparkSession)
    members = archives.select("archive_id", "content").mapInArrow(_cut, "archive_id bigint, offset bigint, member binary")
    return members.repartition("archive_id", "offset").mapInArrow(_read, RECORD_OUT)


def redirect_ends(responses: DataFrame) -> DataFrame:
    """``archive_id, offset, next, end`` of every redirect whose target follows in its file.

    ``next`` is the first later response of exactly the target URL, ``end``
    the last one of the chain. Each round doubles the steps that are followed.
    """
    shown = responses.select("archive_id", F.col("url").alias("at"), "offset", F.col("offset").alias("response"), F.lit(None).cast("bigint").alias("redirect"))
    wanted = responses.where("location is not null").select("archive_id", F.col("location").alias("at"), "offset", F.lit(None).cast("bigint").alias("response"), F.col("offset").alias("redirect"))
    later = Window.partitionBy("archive_id", "at").orderBy(F.desc("offset"), F.asc_nulls_first("response")).rowsBetween(Window.unboundedPreceding, -1)
    found = shown.unionByName(wanted).withColumn("next", F.last("response", ignorenulls=True).over(later))
    # a response to its own redirect stands at the same place and comes after it here, so it doesn't count
    chains = cut_lineage(found.where("redirect is not null and next is not null").select("archive_id", F.col("redirect").alias("offset"), "next", F.col("next").alias("end")))
    while True:
        step = chains.select("archive_id", F.col("offset").alias("end"), F.col("end").alias("further"))
        grown = cut_lineage(chains.join(step, ["archive_id", "end"], "left"))
        if grown.where("further is not null").isEmpty():
            return chains
        chains = grown.select("archive_id", "offset", "next", F.coalesce("further", "end").alias("end"))


def archived_pages(responses: DataFrame) -> DataFrame:
    """``archive_id, offset, url, final_url, fetched_at, http_status, html`` of every chain of responses that ends at a page.

    A response without redirects is a chain of its own. ``responses`` are
    those of ``archive_responses``, already written out.
    """
    good = responses.where("problem is null")
    chains = redirect_ends(good.select("archive_id", "offset", "url", "location"))
    reached = chains.select("archive_id", F.col("next").alias("offset")).distinct()
    last = ["archive_id", F.col("url").alias("final_url"), "fetched_at", "http_status", "html"]
    pages = good.where("media_type = 'text/html'")
    alone = pages.join(reached, ["archive_id", "offset"], "left_anti").join(chains.select("archive_id", "offset"), ["archive_id", "offset"], "left_anti")
    starts = chains.join(reached, ["archive_id", "offset"], "left_anti").join(good.select("archive_id", "offset", "url"), ["archive_id", "offset"])
    moved = pages.select(*last, F.col("offset").alias("end")).join(starts.select("archive_id", "offset", "end", "url"), ["archive_id", "end"])
    columns = ["archive_id", "offset", "url", "final_url", "fetched_at", "http_status", "html"]
    return alone.select(*last, "offset", "url").select(*columns).unionByName(moved.select(*columns))


def as_crawl_pages(pages: DataFrame) -> DataFrame:
    """``archived_pages`` shaped as fetched pages; ids are unique for archive ids below 2**32."""
    page_id = F.shiftleft(F.col("archive_id"), 31) + F.col("offset")
    return pages.withColumn("page_id", page_id).select(*SCHEMAS["crawl_pages"].names)


def archived_images(responses: DataFrame) -> DataFrame:
    """Image responses shaped as fetched images; archives don't tell which article showed them."""
    blob_id = F.shiftleft(F.col("archive_id"), 31) + F.col("offset")
    images = responses.where("media_type like 'image/%'")
    return images.select(blob_id.alias("blob_id"), F.col("url").alias("image_url"), F.lit("").alias("article_url"), "fetched_at", "content")
