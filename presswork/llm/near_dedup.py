"""Near-duplicate documents by weighted MinHash.

A text is a set of five-word shingles, each weighted by how often it occurs
in the text (TF) and how few documents hold it (IDF). Improved consistent
weighted sampling draws one shingle at a time, such that two texts draw the
same with a probability equal to their weighted Jaccard similarity. Texts
that agree in a band of draws, or in two neighbouring bands, share a bucket.
Linked texts form groups.

All texts that share a bucket are compared exactly, in two steps. First each
is compared with the bucket's first and last text, which joins most groups.
Buckets of two bands help here, as they hold few texts that are not
near-duplicates. Buckets whose texts are then still in several groups are
compared in full, in tiles: a task takes two tiles of a bucket and returns
only which of their texts are connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.components import connected_components
from presswork.llm.words import PUNCTUATION, hash_words, mix, range_hashes, small_batches, windows
from presswork.session import cut_lineage

SHINGLE, BANDS, DRAWS_PER_BAND = 5, 10, 2
#: Counters per row of the table of document frequencies; it has the same relative error for a corpus of any size.
CELLS, CELL_ROWS = 1 << 16, 2
#: Added to a shingle's share of documents. It keeps weights within a factor of two, so that what a large group of copies shares still counts.
SMOOTHING = 1.0
#: Texts and bytes of text in a tile of a large bucket; a task compares two tiles.
TILE, TILE_BYTES = 1024, 4 << 20


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 32-bit shingle hashes of each row, repeats included, and the rows' bounds.

    A text of one to four words is one shingle.
    """
    words = hash_words(texts, PUNCTUATION, lower=True)
    at, hashes = windows(words, SHINGLE)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = range_hashes(words.hashes, words.bounds[short], words.bounds[short + 1]) if len(short) else np.zeros(0, np.uint64)
    rows = np.concatenate([np.searchsorted(words.bounds, at, side="right") - 1, short]).astype(np.uint64)
    keys = np.sort(rows << np.uint64(32) | np.concatenate([hashes, whole]) >> np.uint64(32))
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(keys >> np.uint64(32), np.arange(len(counts) + 1))


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row, how often each occurs, and the rows' bounds."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][bounds[:-1] < len(values)]] = True
    at = np.flatnonzero(new)
    return values[at], np.diff(np.append(at, len(values))), np.searchsorted(at, bounds)


def _cells(values: np.ndarray, row: int) -> np.ndarray:
    return (mix(values.astype(np.uint64), row + 11) >> np.uint64(32)).astype(np.int64) % CELLS


def document_shares(texts: DataFrame) -> np.ndarray:
    """Table from which the share of documents that hold a shingle is read; counts every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((CELL_ROWS, CELLS), np.int64)
        n = 0
        for batch in small_batches(batches, most=1 << 18):
            n += batch.num_rows
            values, _, _ = distinct(*shingles(batch.column("text")))
            for row in range(CELL_ROWS):
                table[row] += np.bincount(_cells(values, row), minlength=CELLS)
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(cells, -1)), pa.array(np.append(table.ravel()[cells], n))], names=["cell", "n"])

    sums = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table, total = np.zeros(CELL_ROWS * CELLS), sums.n[sums.cell < 0].sum()
    known = sums[sums.cell >= 0]
    table[known.cell] = known.n / max(total, 1)
    return table.reshape(CELL_ROWS, CELLS).astype(np.float32)


def weights(shares: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Smoothed IDF of shingles."""
    share = np.min([shares[row][_cells(values, row)] for row in range(CELL_ROWS)], axis=0)
    return np.log1p(1 / (SMOOTHING + share))


@lru_cache(maxsize=1)
def _gamma() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution."""
    x = np.concatenate([np.geomspace(1e-6, 0.1, 20_000), np.linspace(0.1, 40, 200_000)[1:]])
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - np.exp(-x) * (1 + x), x).astype(np.float32)


def band_keys(shares: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Keys of each text's buckets: one per band, then one per two neighbouring bands; 0 for texts without words."""
    values, times, bounds = distinct(*shingles(texts))
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, BANDS), np.uint64)
    if not len(full):
        return np.hstack([out, out])
    log_weight = np.log(times * weights(shares, values)).astype(np.float32)
    first, size = bounds[full], np.diff(bounds)[full]
    gamma, low = _gamma(), np.uint64(0xFFFF)
    log_gamma = np.log(gamma)
    for draw in range(BANDS * DRAWS_PER_BAND):
        bits = mix(values.astype(np.uint64), draw + 101)
        r = gamma[bits & low]
        shift = ((bits >> np.uint64(32)) & low).astype(np.float32) / 65536
        step = np.floor(log_weight / r + shift)
        rank = log_gamma[(bits >> np.uint64(16)) & low] - r * (step - shift + 1)
        best = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, first), size))
        best = best[np.searchsorted(best, first)]
        drawn = mix(values[best].astype(np.uint64) << np.uint64(16) ^ (step[best].astype(np.int64) & 0xFFFF).astype(np.uint64), draw)
        band = draw // DRAWS_PER_BAND
        out[full, band] = mix(out[full, band] * np.uint64(3) + drawn, band + 1)
    both = np.where(out > 0, mix(out * np.uint64(3) + np.roll(out, 1, axis=1)), np.uint64(0))
    return np.hstack([out, both])


def similarity(shares: np.ndarray, a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted shingle lists."""
    (x, m), (y, n) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = float((weights(shares, both) * np.minimum(m[i], n[j])).sum())
    total = float((weights(shares, x) * m).sum() + (weights(shares, y) * n).sum()) - common
    return common / total if total else 0.0


def common_weights(shares: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight that each two rows of sorted shingles have in common, and the weight of each row.

    Shingles of many rows are summed by a matrix product, those of few rows pair by pair.
    """
    n = len(bounds) - 1
    rows, at = np.repeat(np.arange(n), np.diff(bounds)), np.arange(len(values))
    new = np.append(True, (values[1:] != values[:-1]) | (rows[1:] != rows[:-1]))[: len(values)]
    keys = values.astype(np.uint64) << np.uint64(32) | (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)  # a repeat counts as another shingle
    order = np.argsort(keys, kind="stable")  # rows still ascend within a key
    keys, rows = keys[order], rows[order]
    weight = weights(shares, (keys >> np.uint64(32)).astype(np.uint32)).astype(np.float64)
    whole = np.bincount(rows, weight, n)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    uses = np.diff(np.append(first, len(keys)))
    common = np.zeros((n, n))
    few = (uses > 1) & (uses * 16 <= n)
    start, left = first[few], uses[few]
    a = np.repeat(start, left - 1) + np.arange((left - 1).sum()) - np.repeat(np.cumsum(left - 1) - (left - 1), left - 1)
    stop, step = np.repeat(start + left, left - 1), 1
    while len(a):
        np.add.at(common, (rows[a], rows[a + step]), weight[a])
        step += 1
        more = a + step < stop
        a, stop = a[more], stop[more]
    common += common.T
    many = np.flatnonzero((uses > 1) & ~few)
    for k in range(0, len(many), 2048):
        part = many[k : k + 2048]
        held = np.zeros((n, len(part)))
        for column, i in enumerate(part):
            held[rows[first[i] : first[i] + uses[i]], column] = 1
        common += (held * weight[first[part]]) @ held.T
    return common, whole


def connected_texts(shares: np.ndarray, lists: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each shingle list the smallest index that a chain of similar lists connects it with."""
    common, whole = common_weights(shares, np.concatenate(lists), np.cumsum([0, *map(len, lists)]))
    linked = common >= threshold * (whole[:, None] + whole - common)
    np.fill_diagonal(linked, True)
    root = np.arange(len(lists))
    while True:
        least = np.where(linked, root, len(root)).min(axis=1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``version, component``: the group of each text that has near-duplicates.

    ``version`` is the ``xxhash64`` of a text, ``component`` the smallest
    version of its group. Equal texts share a version and are compared once.
    Texts without words belong to no group.
    """
    texts = documents.where("text is not null").select(F.xxhash64("text").alias("version"), "text")
    shared = documents.sparkSession.sparkContext.broadcast(document_shares(texts))

    @F.arrow_udf("array<long>")
    def keys(text: pa.Array) -> pa.Array:
        parts = small_batches(iter([pa.RecordBatch.from_arrays([text], names=["text"])]), most=1 << 18)
        rows = np.concatenate([band_keys(shared.value, b.column(0)) for b in parts] or [np.zeros((0, 2 * BANDS), np.uint64)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * 2 * BANDS), pa.array(rows.view(np.int64).ravel()))

    @F.arrow_udf("binary")
    def shingle_list(text: pa.Array) -> pa.Array:
        out = []
        for b in small_batches(iter([pa.RecordBatch.from_arrays([text], names=["text"])]), most=1 << 18):
            values, bounds = shingles(b.column(0))
            out += [values[i:j].tobytes() for i, j in zip(bounds, bounds[1:], strict=False)]
        return pa.array(out, pa.binary())

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a, b, strict=True)
        return pa.array([similarity(shared.value, *(np.frombuffer(x.as_py(), np.uint32) for x in p)) >= threshold for p in pairs], pa.bool_())

    def connect(tiles: pa.Table) -> pa.Table:
        """A link from each text to the first one that it is connected with."""
        versions = tiles.column("version").to_numpy()
        root = connected_texts(shared.value, [np.frombuffer(x.as_py(), np.uint32) for x in tiles.column("list")], threshold)
        found = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": versions[found], "b": versions[root[found]]})

    bands = texts.select("version", F.octet_length("text").alias("size"), F.posexplode(keys(F.col("text"))).alias("band", "key")).where("key != 0").distinct()
    bands = cut_lineage(bands)
    order = F.struct(F.xxhash64("version", "band").alias("order"), "version")
    buckets = bands.groupBy("band", "key").agg(F.min(order)["version"].alias("first"), F.max(order)["version"].alias("last")).where("first != last")
    pairs = bands.join(buckets, ["band", "key"]).select("version", F.explode(F.array("first", "last")).alias("other")).where("version != other")
    pairs = cut_lineage(pairs.select(F.least("version", "other").alias("a"), F.greatest("version", "other").alias("b")).distinct())
    ends = pairs.select(F.explode(F.array("a", "b")).alias("version")).distinct()
    # The versions to compare grow with the corpus, so they are never broadcast.
    lists = cut_lineage(texts.join(ends.hint("merge"), "version", "left_semi").dropDuplicates(["version"]).select("version", shingle_list(F.col("text")).alias("list")))
    for end in ("a", "b"):
        pairs = pairs.join(lists.select(F.col("version").alias(end), F.col("list").alias(f"list_{end}")), end)
    groups = connected_components(pairs.where(similar(F.col("list_a"), F.col("list_b"))).select("a", "b")).withColumnRenamed("node", "version")
    tiles = cut_lineage(_open_tiles(bands, groups))
    if tiles.isEmpty():
        return groups
    links = tiles.join(lists, "version").groupBy("band", "key", "one", "two").applyInArrow(connect, "a long, b long")
    return connected_components(links.union(groups.select("version", "component"))).withColumnRenamed("node", "version")


def _open_tiles(bands: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts of the buckets that ``groups`` leaves in several parts, once for each pair of tiles (``one``, ``two``) to compare.

    A bucket of two bands is part of a bucket of one. In buckets of up to
    three texts, the first and last have met all others. Of buckets with the
    same texts one is enough.
    """
    members = bands.where(F.col("band") < BANDS).join(groups, "version", "left").withColumn("component", F.coalesce("component", "version"))
    buckets = members.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"), F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor(F.xxhash64("version")).alias("x"), F.bit_xor(F.xxhash64("version", F.lit(1))).alias("y")
    )
    buckets = buckets.where("n > 3 and low != high").groupBy("n", "x", "y").agg(F.min(F.struct("band", "key", "bytes")).alias("bucket"))
    count = (1 + F.greatest(F.floor((F.col("n") - 1) / TILE), F.floor(F.col("bucket.bytes") / TILE_BYTES))).cast("int")
    dealt = bands.join(buckets.select("bucket.band", "bucket.key", count.alias("count")), ["band", "key"])
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("version", F.lit(2)), F.col("count")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
    return dealt.where("tile != other or count = 1").select("band", "key", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"), "version")


def group_documents(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``version``, ``group_id`` (smallest ``doc_id`` of its group) and ``kept``.

    Exact copies are near-duplicates too. One ``doc_id`` of each group is
    kept; rows that repeat a kept id and text are all marked. Texts without words
    (null, empty, only punctuation) stand alone and are kept.
    """
    groups = near_duplicates(documents, threshold).withColumnRenamed("component", "_component")
    rows = documents.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce(F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), F.lit(False)).alias("_words"))
    rows = cut_lineage(rows.join(groups, "version", "left").withColumn("_component", F.coalesce("_component", "version")))
    first = rows.where("_words").groupBy("_component").agg(F.min(F.struct("doc_id", "version")).alias("_first"))
    rows = rows.join(first, "_component", "left")
    kept = ~F.col("_words") | F.struct("doc_id", "version").eqNullSafe(F.col("_first"))
    return rows.select("doc_id", "version", F.when(F.col("_words"), F.col("_first.doc_id")).otherwise(F.col("doc_id")).alias("group_id"), kept.alias("kept"))


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one document of each group, and every text without words; repeated rows of a kept document go too."""
    kept = group_documents(documents, threshold).where("kept").select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    keyed = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("_key"))
    joined = keyed.join(kept, (F.col("_key") == F.col("_version")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return joined.dropDuplicates(["_key", "doc_id"]).select("row.*")
