"""Removal of word sequences that appear earlier in the corpus.

Every window of 20 consecutive words gets a Rabin-Karp hash. Hashes are
dealt to buckets, where Spark brings equal ones together; all but the
earliest occurrence are repeats. Repeated windows of a document merge into
the longest possible intervals, which are cut from its text.

A window travels as a few bytes: tasks pack the windows of one bucket into
one row. Of those that repeat within a task's own batch only the first keeps
its hash, so a passage that many documents share is compared once per batch.
The others are dealt by document, so they don't meet in the passage's bucket.
Repeats then travel to the group of their document, packed the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.words import hash_words, mix, small_batches, text_bytes, windows

#: Bytes of text whose windows share a bucket; a bucket is sorted in the memory of one task.
BUCKET_BYTES = 6 << 20
#: Bytes of text whose windows a task packs at a time, which takes about thirty times their memory.
BATCH_BYTES = 3 << 20
#: Bytes of a text's hash that tell apart documents with one id.
VERSION_BYTES = 6
PACKED = "bucket int, hashes binary, steps binary, starts binary, ids binary, versions binary"
PACKED_SCHEMA = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("hashes", "steps", "starts", "ids", "versions"))])
#: The words to cut from a document: from each of ``begins`` up to the one before the same place of ``ends``.
INTERVALS = "id long, version long, begins array<int>, ends array<int>"


class Windows(NamedTuple):
    """Windows of words: the row of each window's document, and its first word there. ``ids`` and ``versions`` are those of the rows."""

    ids: np.ndarray
    versions: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    def places(self) -> np.ndarray:
        """Numbers in the order of document and first word."""
        return _ranks(self.ids, self.versions)[self.rows] << 32 | self.starts


def _pack(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of numbers, all first bytes first, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def _repeats(hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which windows have the same hash as one in an earlier place."""
    order = np.lexsort((place, hashes))
    h, p = hashes[order], place[order]
    head = np.ones(len(h), bool)
    head[1:] = h[1:] != h[:-1]
    out = np.zeros(len(h), bool)
    if len(h):
        out[order] = p > p[np.flatnonzero(head)[np.cumsum(head) - 1]]
    return out


def _ranks(ids: np.ndarray, versions: np.ndarray) -> np.ndarray:
    """Order of documents by id, then version; equal documents share a rank."""
    order = np.lexsort((versions, ids))
    new = np.ones(len(order), np.int64)
    new[1:] = (np.diff(ids[order]) != 0) | (np.diff(versions[order]) != 0)
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new) - 1
    return out


def _document_keys(found: Windows, groups: int) -> np.ndarray:
    """Group of each window's document."""
    return (mix(found.ids.view(np.uint64) ^ found.versions.view(np.uint64)) % np.uint64(groups))[found.rows]


def _pack_windows(found: Windows, keys: np.ndarray, count: int, hashes: np.ndarray | None = None) -> list[dict]:
    """One row of PACKED for each of ``count`` keys that has windows; those without hashes are known repeats."""
    order = np.argsort(keys, kind="stable")
    ends = np.searchsorted(keys[order], np.arange(count + 1))
    out = []
    for k in np.flatnonzero(np.diff(ends)):
        own = order[ends[k] : ends[k + 1]]
        used, local = np.unique(found.rows[own], return_inverse=True)
        packed = {"steps": _pack(np.diff(local, prepend=0), 4), "starts": _pack(found.starts[own], 4)}
        packed |= {"ids": _pack(np.diff(found.ids[used], prepend=0), 8), "versions": _pack(found.versions[used], VERSION_BYTES)}
        out.append({"bucket": int(k), "hashes": None if hashes is None else _pack(hashes[own] >> np.uint64(8), 7)} | packed)
    return out


def _unpack_windows(parts: list[dict]) -> Windows:
    ids = np.concatenate([np.cumsum(_unpack(p["ids"], 8)).view(np.int64) for p in parts])
    versions = np.concatenate([_unpack(p["versions"], VERSION_BYTES).view(np.int64) for p in parts])
    shift = np.cumsum([0, *(len(p["ids"]) // 8 for p in parts)])
    rows = np.concatenate([np.cumsum(_unpack(p["steps"], 4).astype(np.int64)) + s for p, s in zip(parts, shift, strict=False)])
    return Windows(ids, versions, rows, np.concatenate([_unpack(p["starts"], 4).astype(np.int64) for p in parts]))


def _read_windows(batch: pa.RecordBatch, size: int) -> tuple[Windows, np.ndarray]:
    """All windows of a batch of texts, with their hashes."""
    ids, versions = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "version"))
    words = hash_words(batch.column("text"))
    at, hashes = windows(words, size)
    rows = np.searchsorted(words.bounds, at, side="right") - 1
    return Windows(ids, versions, rows, at - words.bounds[rows]), hashes


def _deal(buckets: int, size: int):
    """Pack the windows of texts by bucket."""

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, hashes = _read_windows(batch, size)
        again = _repeats(hashes, found.places())
        out = []
        for own in (~again, again):
            part, own_hashes = found._replace(rows=found.rows[own], starts=found.starts[own]), hashes[own]
            keys = _document_keys(part, buckets) if own is again else (own_hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
            out += _pack_windows(part, keys, buckets, None if own is again else own_hashes)
        return pa.RecordBatch.from_pylist(out, PACKED_SCHEMA)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(pack, small_batches(batches, most=BATCH_BYTES))

    return deal


def _meet(groups: int):
    """Find the repeats among all windows of a bucket, and pack them by group of documents."""

    def meet(bucket: pa.Table) -> pa.Table:
        parts = sorted(bucket.to_pylist(), key=lambda p: p["hashes"] is None)
        found = _unpack_windows(parts)
        hashes = np.concatenate([_unpack(p["hashes"] or b"", 7) for p in parts])
        again = np.ones(len(found.rows), bool)
        again[: len(hashes)] = _repeats(hashes, found.places()[: len(hashes)])
        found = found._replace(rows=found.rows[again], starts=found.starts[again])
        return pa.Table.from_pylist(_pack_windows(found, _document_keys(found, groups), groups), PACKED_SCHEMA)

    return meet


def _merge(size: int):
    """Merge repeated windows that overlap or touch into intervals, one row per document."""

    def merge(group: pa.Table) -> pa.Table:
        found = _unpack_windows(group.to_pylist())
        places = found.places()
        order = np.argsort(places)
        rows, starts, documents = found.rows[order], found.starts[order], places[order] >> 32
        other = np.diff(documents, prepend=-1) != 0
        begins = np.flatnonzero(other | (np.diff(starts, prepend=0) > size))
        ends = np.append(begins[1:], len(starts)) - 1
        firsts = np.flatnonzero(other)
        bounds = pa.array(np.append(np.searchsorted(begins, firsts), len(begins)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(v.astype(np.int32))) for v in (starts[begins], starts[ends] + size)]
        return pa.table([pa.array(found.ids[rows[firsts]]), pa.array(found.versions[rows[firsts]]), *lists], names=["id", "version", "begins", "ends"])

    return merge


def _cut(text: bytes, first: np.ndarray, begins: np.ndarray, ends: np.ndarray, stop: int) -> bytes:
    """Text without the words of the intervals; ``first`` has where each word starts, ``stop`` where the last one ends."""
    kept, at = [], 0
    for a, b in zip(begins, ends, strict=True):
        kept.append(text[at : first[a]])
        at = first[b] if b < len(first) else stop
    return b"".join([*kept, text[at:]])


def remove_repeats(documents: DataFrame, size: int = 20) -> DataFrame:
    """Cut every word covered by a window of ``size`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or in the same one
    at an earlier word. A null id comes first. Rows that repeat an id and a
    text are one document, and each keeps what it keeps; rows with one id and
    several texts are ordered by a hash of the text. Changes ``text`` and adds
    ``n_words`` (words before the cut) and ``n_removed``, in place of columns
    of these names; a null text stays null with no words. Two different windows are taken for equal with a
    chance of 1 in 2**61 or less.
    """
    others = [F.col(c) for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    keyed = documents.select(F.struct(F.lit(0), *others).alias("row"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_id"), F.shiftrightunsigned(F.xxhash64("text"), 64 - 8 * VERSION_BYTES).alias("_version"))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    dealt = keyed.select(F.col("_id").alias("id"), F.col("_version").alias("version"), "text").mapInArrow(_deal(buckets, size), PACKED)
    found = dealt.groupBy("bucket").applyInArrow(_meet(buckets), PACKED).groupBy("bucket").applyInArrow(_merge(size), INTERVALS)
    found = found.select(F.col("id").alias("_id"), F.col("version").alias("_version"), F.struct("begins", "ends").alias("_repeats"))

    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        out = []
        for batch in small_batches(iter([pa.RecordBatch.from_arrays([texts, repeats], names=["text", "repeats"])]), most=1 << 20):
            words, (data, ends) = hash_words(batch.column(0)), text_bytes(batch.column(0))
            for i, found in enumerate(batch.column(1)):
                own, text, removed = slice(words.bounds[i], words.bounds[i + 1]), batch.column(0)[i].as_py(), 0
                if found.is_valid:
                    intervals = [found[c].values.to_numpy() for c in ("begins", "ends")]
                    text = _cut(data[ends[i] : ends[i + 1]].tobytes(), words.starts[own] - ends[i], *intervals, words.stops[own][-1] - ends[i]).decode()
                    removed = int((intervals[1] - intervals[0]).sum())
                out.append({"text": text, "n_words": own.stop - own.start, "n_removed": removed})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    # Not called deterministic, or Spark would cut each text twice when a filter on the new columns follows, in two workers per task.
    once = cut.asNondeterministic()
    joined = keyed.join(found, ["_id", "_version"], "left").withColumn("_cut", once(F.col("text"), F.col("_repeats")))
    kept = [F.col("_cut" if c == "text" else "row")[c].alias(c) for c in documents.columns if c not in ("n_words", "n_removed")]
    return joined.select(*kept, "_cut.n_words", "_cut.n_removed")
