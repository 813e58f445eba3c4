"""Language identification by n-gram filters that hold all languages at once.

One Bloom filter per language says which byte n-grams belong to it. The
filters are stored bit-sliced: each slot has one bit per language, in as many
64-bit masks as that takes, so the masks of an n-gram's slots, combined by AND, give every
language that contains it. A text's language is the one that holds most of
its n-grams, after taking off those expected to match by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.words import byte_class, mix, small_batches, text_bytes

UNKNOWN = "und"
SLOTS, PROBES = 1 << 21, 3
_LETTERS = byte_class(bytes(range(97, 123)) + bytes(range(128, 256)))


class Filters(NamedTuple):
    """Languages, most frequent first, and the masks of all slots, one row per 64 languages."""

    languages: list[str]
    masks: np.ndarray


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Runs of four bytes in lower case, as numbers, and the bounds of each row.

    What isn't a letter counts as a space; runs with two spaces side by side
    are left out.
    """
    data, rows = text_bytes(pc.utf8_lower(texts))
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)
    letter = _LETTERS[data]
    d = np.where(letter, data, 32).astype(np.uint32)
    grams = d[:-3] | d[1:-2] << 8 | d[2:-1] << 16 | d[3:] << 24
    pair = letter[:-1] | letter[1:]
    good = pair[:-2] & pair[1:-1] & pair[2:]
    for k in (1, 2, 3):
        cut = rows[1:-1] - k
        good[cut[(cut >= 0) & (cut < len(good))]] = False
    at = np.flatnonzero(good)
    return grams[at], np.searchsorted(at, rows)


def _slots(grams: np.ndarray, probe: int) -> np.ndarray:
    return mix(grams.astype(np.uint64), probe + 1) % np.uint64(SLOTS)


def learn(documents: DataFrame, sample_size: int = 6000, share: float = 0.5) -> Filters:
    """Build the filters from at most ``sample_size`` documents with a ``lang``, picked by a hash of their id.

    An n-gram belongs to each language in which it makes up at least
    ``share`` of its highest rate in any language.
    """
    known = documents.where("lang is not null and text is not null")
    picked = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most=1 << 20):
            grams, bounds = ngrams(batch.column("text"))
            names, codes = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            both, n = np.unique(np.repeat(codes, np.diff(bounds)).astype(np.uint64) << np.uint64(32) | grams, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[(both >> np.uint64(32)).astype(int)], pa.string()), pa.array((both & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n.astype(np.int64))],
                names=["lang", "gram", "n"],
            )

    rows = known.select("doc_id", "text", "lang").join(F.broadcast(picked), "doc_id").select("text", "lang")
    table = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 1").toPandas()
    totals = table.groupby("lang").n.sum().sort_values(ascending=False, kind="stable")
    languages = list(totals.index)
    rate = table.n / table.lang.map(totals).astype(float)
    table = table[rate >= share * rate.groupby(table.gram).transform("max")]
    masks, bits = np.zeros((1 + len(languages) // 64, SLOTS), np.uint64), table.lang.map({x: i for i, x in enumerate(languages)}).to_numpy(np.uint64)
    for probe in range(PROBES):
        np.bitwise_or.at(masks, (bits // np.uint64(64), _slots(table.gram.to_numpy(np.uint64), probe)), np.uint64(1) << bits % np.uint64(64))
    return Filters(languages, masks)


def identify(filters: Filters, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text; see ``add_language``."""
    grams, bounds = ngrams(texts)
    slots = [_slots(grams, probe) for probe in range(PROBES)]
    n = np.maximum(np.diff(bounds), 1)
    shares = np.zeros((len(n), max(1, len(filters.languages))))
    for k in range(len(filters.languages)):
        masks, bit = filters.masks[k // 64], np.uint64(1) << np.uint64(k % 64)
        if k % 64 == 0:
            found = np.bitwise_and.reduce([masks[s] for s in slots])
        hits = np.concatenate([[0], np.cumsum((found & bit) > 0)])
        chance = np.mean((masks & bit) > 0) ** PROBES
        shares[:, k] = np.clip(((hits[bounds[1:]] - hits[bounds[:-1]]) / n - chance) / (1 - chance), 0, 1)
    best = shares.argmax(axis=1)
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False) & bool(filters.languages)
    names = np.where(letters, np.array(filters.languages or [UNKNOWN], dtype=object)[best], UNKNOWN)
    return names, np.where(letters, shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-9), 0.0)


def add_language(documents: DataFrame, filters: Filters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each text.

    The score is the language's part, 0 to 1, of all corrected n-gram shares.
    Null texts and texts without a letter are ``und`` with score 0. Texts
    whose n-grams are in no language get the most frequent one, with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [identify(shared.value, b.column(0)) for b in small_batches(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), most=1 << 20)]
        names, scores = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else ([], [])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    return documents.withColumn("_language", predict(F.col("text"))).select("*", "_language.*").drop("_language")
