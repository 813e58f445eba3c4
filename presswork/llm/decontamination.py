"""Benchmark decontamination: short test items found inside documents of any length.

An item counts as contained when a document holds most of its five-word
shingles. A MinHash of a whole document can't show that, since a short item
hardly changes it. So only the items are sketched: items are partitioned by
size, and an item's sketch is its smallest shingle hashes, so many for its
size that a document which contains the item must hold at least one of
them. Documents with such a hash are verified by counting the exact
shingles.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.words import PUNCTUATION, Words, hash_words, mix, small_batches, windows

SHINGLE = 5
#: Bytes of item texts that are searched for in one pass; more items take more passes.
PASS_BYTES = 32 << 20
FILTER_BITS = 22


class Items(NamedTuple):
    """Items of one pass: their ids, numbers of distinct shingles, shingles with the items that hold them, and hash filters."""

    ids: list[int]
    sizes: list[int]
    shingles: dict[bytes, list[int]]
    sketches: np.ndarray
    sketch_filter: np.ndarray
    shingle_filter: np.ndarray


def shingle_words(texts: pa.Array) -> Words:
    """Words in lower case, cut at every ASCII character that is neither letter nor digit."""
    return hash_words(texts, PUNCTUATION, lower=True)


def _shingle(words: Words, at: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[at : at + SHINGLE], words.stops[at : at + SHINGLE], strict=True))


def _filter(hashes: np.ndarray) -> np.ndarray:
    flags = np.zeros(1 << FILTER_BITS, bool)
    flags[hashes >> np.uint64(64 - FILTER_BITS)] = True
    return flags


def sketch_items(ids: list[int], texts: pa.Array, threshold: float) -> Items:
    """Shingles and size-dependent sketches of items. Items of fewer than five words have none."""
    words = shingle_words(texts)
    at, hashes = windows(words, SHINGLE)
    bounds = np.searchsorted(at, words.bounds)
    shingles, sizes, sketches = defaultdict(list), [], []
    for item in range(len(ids)):
        own = slice(bounds[item], bounds[item + 1])
        distinct = {_shingle(words, k) for k in at[own]}
        sizes.append(len(distinct))
        for s in distinct:
            shingles[s].append(item)
        partition_top = 1 << len(distinct).bit_length()  # sizes from half of this up to it
        missing = int((1 - threshold) * partition_top + 1e-9)  # shingles that a match may lack
        sketches.append(np.unique(mix(hashes[own], 1))[: missing + 1])
    every = np.unique(np.concatenate([*sketches, np.zeros(0, np.uint64)]))
    return Items(ids, sizes, dict(shingles), every, _filter(every), _filter(mix(hashes, 1)))


def contained_items(items: Items, texts: pa.Array, threshold: float) -> list[list[dict]]:
    """For each text, the items it contains with the share of their shingles it holds."""
    words = shingle_words(texts)
    at, hashes = windows(words, SHINGLE)
    order, top = mix(hashes, 1), np.uint64(64 - FILTER_BITS)
    near = np.flatnonzero(items.sketch_filter[order >> top])
    near = near[np.isin(order[near], items.sketches)]
    bounds, out = np.searchsorted(at, words.bounds), [[] for _ in range(len(texts))]
    for row in np.unique(np.searchsorted(bounds, near, side="right") - 1):
        own = slice(bounds[row], bounds[row + 1])
        found: dict[int, int] = defaultdict(int)
        for s in {_shingle(words, k) for k in at[own][items.shingle_filter[order[own] >> top]]}:
            for item in items.shingles.get(s, ()):
                found[item] += 1
        out[row] = [{"item_id": items.ids[i], "containment": n / items.sizes[i]} for i, n in sorted(found.items()) if n >= threshold * items.sizes[i] - 1e-9]
    return out


def add_contained_items(documents: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Add ``contained``: an array of ``(item_id, containment)`` for the items each text contains.

    ``items`` holds ``item_id`` and ``text``. Null texts contain nothing and
    are contained nowhere, like items of fewer than five words. Repeated
    items are reported once per row. Documents are never shuffled: the items
    go to them, in passes of bounded size.
    """
    spark = documents.sparkSession
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // PASS_BYTES
    columns = []
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").toPandas()
        shared = spark.sparkContext.broadcast(sketch_items(rows.item_id.tolist(), pa.array(rows.text.tolist(), pa.string()), threshold))
        columns.append(_search(shared, threshold)(F.col("text")))
    return documents.withColumn("contained", F.concat(*columns))


def _search(shared, threshold: float):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))

    @F.arrow_udf("array<struct<item_id: long, containment: double>>")
    def search(texts: pa.Array) -> pa.Array:
        parts = small_batches(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), most=1 << 20)
        return pa.array([row for b in parts for row in contained_items(shared.value, b.column(0), threshold)], kind)

    return search
