"""Class-based n-gram language model (Brown et al.) and text scores under it.

The most frequent words are put into classes by exchange clustering: each
word moves to the class that makes the text's class pairs likeliest, until
few moves are left. Every other word of the training texts then joins the
class that fits best between its neighbours' classes. The end of a text has
a class of its own. A text's probability is the product, over its tokens, of
the chance of a class after the one before it and the chance of the word
within its class.

The words don't fit in one place. Tasks deal the distinct words of each batch
of texts to buckets, with counts of their neighbours' classes. There a word's
count and class are found, and go back to the batches that use it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.words import hash_words, small_batches
from presswork.session import cut_lineage

#: Frequent words that start the classes, how often one must occur at least, and their classes.
FREQUENT_WORDS, LEAST_COUNT, CLASSES = 500, 10, 32
#: Bytes of text whose rare words share a bucket, which one task sorts in memory.
BUCKET_BYTES = 24 << 20


class Model(NamedTuple):
    """Frequent words (sorted hashes) with counts, classes of their ids, and log10 chances of class after class.

    Ids follow the frequent words; then come any other word and the end of a text.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    follows: np.ndarray


def token_ids(frequent: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id of every token with an end after each text, bounds of the texts, and hashes of the words (0 for ends)."""
    words = hash_words(texts, lower=True)
    ends = words.bounds[1:]
    hashes = np.insert(words.hashes, ends, 0)
    bounds = words.bounds + np.arange(len(words.bounds))
    place = np.searchsorted(frequent, hashes)
    ids = np.where(np.append(frequent, 0)[place] == hashes, place, len(frequent))
    ids[bounds[1:] - 1] = len(frequent) + 1
    return ids, bounds, hashes


def frequent_words(texts: DataFrame, most: int = FREQUENT_WORDS) -> np.ndarray:
    """Hashes of the ``most`` most frequent words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, n = np.unique(hash_words(batch.column("text"), lower=True).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["word", "n"])

    top = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where(f"n >= {LEAST_COUNT}").orderBy(F.desc("n"), "word").limit(most)
    return np.sort(top.toPandas().word.to_numpy(np.int64).view(np.uint64))


def pair_counts(texts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each token id follows each other one, over all texts; a text starts after an end."""
    shared, size = texts.sparkSession.sparkContext.broadcast(frequent), len(frequent) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in small_batches(batches):
            ids, _, _ = token_ids(shared.value, batch.column("text"))
            before = np.insert(ids[:-1], 0, size - 1) if len(ids) else ids
            total += np.bincount(before * size + ids, minlength=size * size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["pair", "n"])

    rows = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size)
    out[rows.pair] = rows.n
    return out.reshape(size, size)


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 8) -> np.ndarray:
    """Class of each token id; the last two ids keep classes of their own.

    Starts with words dealt to classes by frequency and moves one word at a
    time to the class with the highest likelihood of the class pairs.
    """
    words = len(pairs) - 2
    size = min(classes, max(words, 1)) + 2
    order = np.argsort(-pairs.sum(axis=0)[:words], kind="stable")
    own = np.empty(len(pairs), np.int64)
    own[order] = np.arange(words) % (size - 2)
    own[-2:] = size - 2, size - 1

    def log_sum(x: np.ndarray, axis=None) -> np.ndarray:
        return (x * np.log(np.maximum(x, 1))).sum(axis=axis)

    def likelihood(table: np.ndarray) -> np.ndarray:
        """Of class pair tables in the last two dimensions, less what no move changes."""
        return log_sum(table, (-2, -1)) - log_sum(table.sum(axis=-1), -1) - log_sum(table.sum(axis=-2), -1)

    member = np.eye(size)
    for _ in range(rounds):
        moved = 0
        for word in order:
            one = member[own]
            after, before, self_pairs = pairs[word] @ one, pairs[:, word] @ one, pairs[word, word]
            home = member[own[word]]
            after, before = after - self_pairs * home, before - self_pairs * home  # pairs with other words
            table = one.T @ pairs @ one
            table -= np.outer(home, after) + np.outer(before, home) + self_pairs * np.outer(home, home)
            spots = member[: size - 2]
            tried = table + spots[:, :, None] * after + before[:, None] * spots[:, None, :] + self_pairs * spots[:, :, None] * spots[:, None, :]
            best = int(likelihood(tried).argmax())
            moved += best != own[word]
            own[word] = best
        if moved * 100 <= words:
            break
    return own


def log_chances(table: np.ndarray) -> np.ndarray:
    """Smoothed log10 chances of each class after each other one, from their counts."""
    overall = (table.sum(axis=0) + 0.5) / (table.sum() + 0.5 * len(table))
    return np.log10((table + 5 * overall) / (table.sum(axis=1, keepdims=True) + 5))


def fit(texts: DataFrame) -> Model:
    """Learn the classes of frequent words, and their order, from all rows of ``text``."""
    frequent = frequent_words(texts)
    pairs = pair_counts(texts, frequent)
    classes = exchange_clusters(pairs)
    member = np.eye(classes.max() + 1)[classes]
    return Model(frequent, pairs.sum(axis=0), classes, log_chances(member.T @ pairs @ member))


def best_classes(model: Model, words: np.ndarray, sides: np.ndarray, times: np.ndarray, count: int) -> np.ndarray:
    """Likeliest class of each of ``count`` words, given how many ``times`` a class stands on a side of it.

    ``sides`` holds classes before the word, and classes after it plus the number of classes.
    """
    size = len(model.follows)
    chances = np.vstack([model.follows, model.follows.T])
    in_class = np.log10(np.maximum(np.bincount(model.classes, model.counts, size), 1))
    best, own = np.full(count, -np.inf), np.zeros(count, np.uint8)
    for k in range(size - 2):
        fit = np.bincount(words, times * (chances[sides, k] - np.where(sides < size, in_class[k], 0)), count)
        own[fit > best] = k
        best = np.maximum(best, fit)
    return own


_PARTS = ["ids", "held", "lengths", "tokens", "hashes", "uses", "sides", "times"]
_DEALT = pa.schema([("batch", pa.int64()), ("bucket", pa.int32()), *((c, pa.binary()) for c in _PARTS)])
#: A text's tokens, those seen in training, sums of log10 counts (with and without one added) and of 1 / count, and each token's class.
_CLASSED = "id long, held boolean, n_tokens long, n_known long, base double, words double, types double, classes binary"
#: Added to the class of a word that occurs once in training.
_ONCE = 128


def _deal(shared, buckets: int):
    """Number the words of each batch of texts, and deal them to buckets with the classes beside them in training."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = shared.value
        other, size = len(m.words), len(m.follows)
        for number, batch in enumerate(small_batches(batches)):
            key = TaskContext.get().partitionId() << 32 | number
            ids, bounds, hashes = token_ids(m.words, batch.column("text"))
            doc, held = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "held"))
            kinds = m.classes[ids]
            at = np.flatnonzero(ids == other)
            words, place = np.unique(hashes[at], return_inverse=True)
            tokens = ids.astype(np.int32)
            tokens[at] = other + 2 + place
            out = [{"batch": key, "bucket": -1, "ids": doc.tobytes(), "held": held.astype(np.uint8).tobytes(), "lengths": np.diff(bounds).astype(np.int64).tobytes(), "tokens": tokens.tobytes()}]
            trained = ~np.repeat(held.astype(bool), np.diff(bounds))[at]
            at, place = at[trained], place[trained]
            before = np.where(at > 0, kinds[at - 1], size - 1)
            beside, times = np.unique(np.concatenate([place * 2 * size + before, place * 2 * size + size + kinds[at + 1]]), return_counts=True)
            ends = np.searchsorted(beside, np.arange(len(words) + 1) * 2 * size)
            bucket = ((words >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                a, b = cuts[k], cuts[k + 1]
                span = slice(ends[a], ends[b])
                part = {"hashes": words[a:b], "uses": np.diff(ends[a : b + 1]).astype(np.int32), "sides": (beside[span] % (2 * size)).astype(np.uint8), "times": times[span].astype(np.int32)}
                out.append({"batch": key, "bucket": int(k)} | {c: v.tobytes() for c, v in part.items()})
            yield pa.RecordBatch.from_pylist(out, _DEALT)

    return deal


def _joined(parts: list[dict], column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(p[column], kind) for p in parts)])


def _meet(shared):
    """Count the words of a bucket, find their classes, and answer each batch in the order of its words."""

    def meet(bucket: pa.Table) -> pa.Table:
        parts = bucket.to_pylist()
        words, place = np.unique(_joined(parts, "hashes", np.uint64), return_inverse=True)
        sides, times = _joined(parts, "sides", np.uint8), _joined(parts, "times", np.int32)
        used = np.repeat(place, _joined(parts, "uses", np.int32))
        counts = np.bincount(used, np.where(sides < len(shared.value.follows), times, 0), len(words)).astype(np.int64)
        classes = best_classes(shared.value, used, sides, times, len(words))
        out, at = [], 0
        for p in parts:
            own = place[at : at + len(p["hashes"]) // 8]
            at += len(own)
            out.append({"batch": p["batch"], "bucket": p["bucket"], "sides": classes[own].tobytes(), "times": counts[own].tobytes()})
        return pa.Table.from_pylist(out, _DEALT)

    return meet


def _classify(shared):
    """Sums over the words of each text of a batch, and the classes of its tokens."""

    def classify(batch: pa.Table) -> pa.Table:
        m: Model = shared.value
        texts, *answers = sorted(batch.to_pylist(), key=lambda p: p["bucket"])
        tokens, lengths = np.frombuffer(texts["tokens"], np.int32), np.frombuffer(texts["lengths"], np.int64)
        counts = np.concatenate([m.counts.astype(np.int64), _joined(answers, "times", np.int64)])
        classes = np.concatenate([m.classes.astype(np.uint8), _joined(answers, "sides", np.uint8)])
        classes[(counts == 0) & (np.arange(len(counts)) != len(m.words) + 1)] = len(m.follows) - 2
        classes += np.where(counts == 1, _ONCE, 0).astype(np.uint8)
        bounds = np.append(0, np.cumsum(lengths))
        sums = [np.add.reduceat(v[tokens], bounds[:-1]) for v in (counts > 0, np.log10(counts + 1), np.log10(np.maximum(counts, 1)), 1 / np.maximum(counts, 1))]
        kinds = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(classes[tokens])])
        held = np.frombuffer(texts["held"], np.uint8).astype(bool)
        columns = [np.frombuffer(texts["ids"], np.int64), held, lengths, sums[0].astype(np.int64), *sums[1:], kinds]
        return pa.table(columns, names=["id", "held", "n_tokens", "n_known", "base", "words", "types", "classes"])

    return classify


def _read_classes(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of each token, the class before it, whether its word occurs once in training, and where texts start."""
    parts = [np.frombuffer(x.as_py(), np.uint8) for x in column]
    marked = np.concatenate([np.zeros(0, np.uint8), *parts])
    kinds = (marked % _ONCE).astype(np.int64)
    return kinds, np.append(size - 1, kinds)[:-1], marked >= _ONCE, np.cumsum([0, *map(len, parts)])[:-1]


def class_counts(classed: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows each other one in training, and the words of each class that occur once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * (size + 1), np.int64)
        for batch in batches:
            kinds, before, once, _ = _read_classes(batch.column("classes"), size)
            total += np.bincount(np.concatenate([before * size + kinds, size * size + kinds[once]]), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["pair", "n"])

    rows = classed.where("not held").select("classes").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * (size + 1))
    out[rows.pair] = rows.n
    return out[: size * size].reshape(size, size), out[size * size :]


def score_documents(documents: DataFrame) -> DataFrame:
    """Score every text under a model learned from the rows where ``held_out`` is false.

    Takes ``doc_id, text, held_out``. Returns one row per document with
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under single-word
    counts with one added to each) and ``score`` (under the class model). A
    word not seen in training belongs to the class with most words seen once,
    and has the chance that a word of that class is new: the share of those
    seen once. Null texts are empty: one end.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"), F.col("held_out").alias("held"))
    model = fit(texts.where("not held"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    null_id = F.lit(-(1 << 63))
    shared, size = spark.sparkContext.broadcast(model), len(model.follows)
    schema = "batch long, bucket int, " + ", ".join(f"{c} binary" for c in _PARTS)
    # Written once, so that a batch keeps its number and its texts.
    dealt = cut_lineage(texts.withColumn("id", F.coalesce("id", null_id)).mapInArrow(_deal(shared, 1 + total // BUCKET_BYTES), schema))
    answers = dealt.where("bucket >= 0").groupBy("bucket").applyInArrow(_meet(shared), schema)
    classed = cut_lineage(dealt.where("bucket < 0").union(answers).groupBy("batch").applyInArrow(_classify(shared), _CLASSED))

    table, once = class_counts(classed, size)
    sums = classed.where("not held").agg(F.sum("n_tokens").alias("n"), F.sum("types").alias("types")).first()
    n, v = sums.n or 0, round(sums.types or 0)
    in_class, home, unseen = table.sum(axis=0), int(once[: size - 2].argmax()), size - 2
    new = (once[home] + 1) / (in_class[home] + 2)
    follows, word = log_chances(np.delete(np.delete(table, unseen, 0), unseen, 1)), -np.log10(np.maximum(in_class, 1))
    place = np.append(np.arange(unseen), [home, unseen])
    follows = follows[np.ix_(place, place)]
    word[home] += np.log10(1 - new)
    word[unseen] = np.log10(new)

    @F.arrow_udf("double")
    def class_score(classes: pa.Array) -> pa.Array:
        kinds, before, _, starts = _read_classes(classes, size)
        return pa.array(np.add.reduceat(follows[before, kinds] + word[kinds], starts) if len(starts) else np.zeros(0))

    return classed.select(
        F.when(F.col("id") != null_id, F.col("id")).alias("doc_id"),
        F.col("held").alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(n)).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (F.col("words") + class_score(F.col("classes"))).alias("score"),
    )
