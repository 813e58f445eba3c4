"""Phrase collocations: word sequences that occur together more often than their parts explain.

Prefix polynomials give every n-gram of a batch of texts its fingerprints in
a few NumPy operations. A shuffle adds up the counts of each fingerprint and
keeps a pointer to one document that holds the n-gram. Only for n-grams that
are frequent enough is that document read again: the n-gram is found in its
text, checked by a second fingerprint, and written out as words.

Pairs are counted only where both words are frequent, longer n-grams only
where all their pairs are. A Bloom filter of at most 16 MB tells so. On a
corpus with more frequent n-grams than it can hold, more rare n-grams are
counted and dropped later; results stay the same.

All counts are per language, null being ``und``. Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.llm.words import byte_class, hash_words, mix, range_hashes, row_of, small_batches
from presswork.session import cut_lineage, ensure_python_path

#: What ends a piece of text; no phrase goes across.
ENDS = byte_class(b".,;:!?\n\v\f\r")
BLANKS = byte_class(b" \t")
LONGEST = 4
FILTER_BITS = 27
#: Parts that a language's phrases are ranked in before its best ones meet.
RANK_PARTS = 64


class Grams(NamedTuple):
    """N-grams of a batch: fingerprints, first word and number of words of each; ``words`` are those of the batch."""

    prints: np.ndarray
    checks: np.ndarray
    at: np.ndarray
    size: np.ndarray
    words: tuple


def count_grams(texts: pa.Array, langs: np.ndarray, sizes: list[int], known: np.ndarray | None = None) -> Grams:
    """All n-grams of the given sizes; an n-gram of no words stands for every word of a language.

    ``langs`` holds a number for each text's language. With ``known``, a
    Bloom filter of shorter n-grams, only those made up of such n-grams count.
    """
    words = hash_words(texts, ENDS | BLANKS, lower=True)
    n = len(words.hashes)
    row = row_of(words, np.arange(n))
    piece = np.concatenate([[0], np.cumsum(ENDS[words.data])])[words.starts] + row
    lang = langs[row]
    other = mix(words.hashes, 1)

    def prints(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        if not size:
            return mix(lang[at], 2), mix(lang[at], 3)
        return mix(range_hashes(words.hashes, at, at + size) ^ lang[at], size), mix(range_hashes(other, at, at + size) ^ lang[at], size)

    def inside(size: int) -> np.ndarray:
        last = max(0, n - max(size, 1) + 1)
        return np.flatnonzero(piece[:last] == piece[n - last :])

    if known is not None:
        shorter = min(sizes) - 1
        at = inside(shorter)
        found = np.zeros(n + LONGEST, bool)
        found[at] = has_prints(known, prints(at, shorter)[0])
    out = []
    for size in sizes:
        at = inside(size)
        if known is not None:
            for k in range(size - shorter + 1):
                at = at[found[at + k]]
        out.append((*prints(at, size), at, np.full(len(at), size, np.int8)))
    return Grams(*(np.concatenate(part) for part in zip(*out, strict=True)), words)


def filter_places(prints: np.ndarray) -> list[np.ndarray]:
    """Bits of the Bloom filter that stand for fingerprints."""
    return [prints & np.uint64((1 << FILTER_BITS) - 1), prints >> np.uint64(64 - FILTER_BITS)]


def has_prints(known: np.ndarray, prints: np.ndarray) -> np.ndarray:
    found = np.ones(len(prints), bool)
    for place in filter_places(prints):
        found &= (known[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0
    return found


def bloom_filter(frequent: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``print``: 2**FILTER_BITS bits, whatever the number of rows."""
    mask = (1 << FILTER_BITS) - 1
    places = frequent.select(F.explode(F.array(F.col("print").bitwiseAND(mask), F.shiftrightunsigned("print", 64 - FILTER_BITS))).alias("place"))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    known = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    known[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return known


def frequent_grams(docs: DataFrame, sizes: list[int], least: int, shorter: DataFrame | None = None) -> DataFrame:
    """``print, check, n, place`` of all n-grams that occur ``least`` times: fingerprints, count, and the place of a document with it."""
    known = None if shorter is None else docs.sparkSession.sparkContext.broadcast(bloom_filter(shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            langs, places = (batch.column(c).to_numpy().view(np.uint64) for c in ("lang_hash", "place"))
            grams = count_grams(batch.column("text"), langs, sizes, known and known.value)
            order = np.lexsort((grams.checks, grams.prints))
            prints, checks = grams.prints[order], grams.checks[order]
            new = np.ones(len(order), bool)
            new[1:] = (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])
            first = np.flatnonzero(new)
            place = places[row_of(grams.words, grams.at[order[first]])]
            columns = [prints[first].view(np.int64), checks[first].view(np.int64), np.diff(first, append=len(order)), place.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["print", "check", "n", "place"])

    counted = docs.select("text", "lang_hash", "place").mapInArrow(count, "print long, check long, n long, place long")
    return cut_lineage(counted.groupBy("print", "check").agg(F.sum("n").alias("n"), F.min("place").alias("place")).where(F.col("n") >= least))


def _find_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the wanted n-grams of each text, found by their fingerprints."""
    for batch in small_batches(batches):
        wanted = batch.column("wanted")
        row = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
        prints, checks, n = (wanted.flatten().field(c).to_numpy() for c in ("print", "check", "n"))
        grams = count_grams(batch.column("text"), batch.column("lang_hash").to_numpy().view(np.uint64), list(range(LONGEST + 1)))
        order = np.argsort(grams.prints)
        found = np.searchsorted(grams.prints, prints.view(np.uint64), sorter=order)
        while len(other := np.flatnonzero(grams.checks[order[found]] != checks.view(np.uint64))):
            found[other] += 1  # another n-gram with the same first fingerprint
        at, size = grams.at[order[found]], grams.size[order[found]]
        starts, stops, data = grams.words.starts, grams.words.stops, grams.words.data.tobytes()
        phrases = [b" ".join(data[starts[k] : stops[k]] for k in range(a, a + s)).decode() for a, s in zip(at, size, strict=True)]
        columns = [batch.column("lang").take(pa.array(row)), pa.array(phrases, pa.string()), pa.array(size.astype(np.int32)), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "n"])


def frequent_phrases(docs: DataFrame, least: int = 30) -> DataFrame:
    """``lang, phrase, words, n``: all phrases of up to four words that occur ``least`` times in a language (``doc_id, text, lang``).

    The phrase of no words counts all words of the language.
    """
    ensure_python_path(docs.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), F.xxhash64("doc_id", "text", lang).alias("place"))
    singles = frequent_grams(docs, [0, 1], least)
    pairs = frequent_grams(docs, [2], least, singles)
    longer = frequent_grams(docs, [3, 4], least, pairs)
    wanted = singles.unionByName(pairs).unionByName(longer).groupBy("place").agg(F.collect_list(F.struct("print", "check", "n")).alias("wanted"))
    found = docs.join(wanted, "place").select("text", "lang", "lang_hash", "wanted").mapInArrow(_find_phrases, "lang string, phrase string, words int, n long")
    return cut_lineage(found.distinct())


def cohesion(a: Column, parts: Column) -> Column:
    """Two million times ``a / parts``, rounded down; decimals hold products of any two counts."""
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * a.cast("decimal(19,0)"), parts.cast("decimal(20,0)"))


def collocations(phrases: DataFrame, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` best collocations of each language among ``frequent_phrases``.

    Returns ``lang, rank, phrase, a, l, r, n, score``. A phrase that occurs
    ``a`` times is cut in two where its parts, with ``l`` and ``r``
    occurrences, explain it best; ``score`` is the share of ``a`` in their
    mean, in millionths. A phrase goes if some longer frequent phrase that
    contains it occurs at least ``covered`` percent as often. Equal scores
    rank by ``a``, then by phrase.
    """
    rows = phrases.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def part(start: Column, size: Column) -> Column:
        return F.array_join(F.slice("w", start, size), " ")

    cuts = rows.select("lang", "phrase", "a", "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    cuts = cuts.withColumn("score", cohesion(F.col("a"), F.col("l") + F.col("r")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    starts = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    inner = rows.where("words > 2").select("lang", "a", "w", "words", starts.alias("start"))
    inner = inner.select("lang", "a", "w", "start", F.explode(F.sequence(F.lit(2), F.least(F.col("words") - 1, F.col("words") - F.col("start") + 1))).alias("size"))
    longer = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longest"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longest").isNull() | (F.col("longest") * 100 < F.col("a") * covered))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANK_PARTS))).orderBy(*best)
    few = alone.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= most)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    words = phrases.where("words = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
