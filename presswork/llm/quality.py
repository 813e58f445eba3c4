"""Text quality as a factorisation machine sees it.

A text's features are its hashed words and its structure: shares of
capitals, digits and marks, word and line lengths, repetition, size. Every
pair of features interacts through short vectors. The sum over all pairs
is half the square of the vectors' sum less the sum of their squares, so a
text is scored in time linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.words import WHITE_SPACE, byte_class, hash_words, small_batches

WORD_FEATURES, BINS, RANK = 1 << 16, 16, 8
CAPITALS, DIGITS, LINE_ENDS = byte_class(bytes(range(65, 91))), byte_class(b"0123456789"), byte_class(b"\n")
MARKS = byte_class(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
STATISTICS = 8
FEATURES = WORD_FEATURES + STATISTICS * BINS


class Machine(NamedTuple):
    """Weights: one bias, one number per feature, one short vector per feature."""

    bias: float
    linear: np.ndarray
    vectors: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word features of all rows one after another, the rows' bounds in them, and each row's structure features."""
    words = hash_words(texts, WHITE_SPACE)
    counts = np.diff(words.bounds)
    ends = np.concatenate([[0], np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts.cast(pa.large_binary())])])
    size = np.maximum(np.diff(ends), 1)

    def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    n = np.maximum(counts, 1)
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    lines = per_row(LINE_ENDS[words.data], ends) + 1
    shares = [
        per_row(CAPITALS[words.data], ends) / size * 2,
        per_row(DIGITS[words.data], ends) / size * 4,
        per_row(MARKS[words.data], ends) / size * 4,
        per_row(words.stops - words.starts, words.bounds) / n / 24,
        per_row(again, words.bounds) / n * 2,
        np.log2(n / lines + 1) / 10,
        np.log2(size) / 20,
        per_row(words.stops - words.starts == 1, words.bounds) / n * 2,
    ]
    bins = [WORD_FEATURES + k * BINS + np.minimum(np.ceil(s * (BINS - 1)), BINS - 1).astype(np.int32) for k, s in enumerate(shares)]
    return (words.hashes % np.uint64(WORD_FEATURES)).astype(np.int32), words.bounds, np.stack(bins, axis=1)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row's stretch of values; empty stretches give 0."""
    counts = np.diff(bounds)
    out = np.zeros((len(counts), *values.shape[1:]), np.float32)
    if counts.any():
        out[counts > 0] = np.add.reduceat(values, bounds[:-1][counts > 0], axis=0)
    return out


def raw_scores(machine: Machine, words: np.ndarray, bounds: np.ndarray, structure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of good quality per row, and the rows' sums of vectors.

    A row's words share a weight of 1, its structure features weigh 1 each.
    """
    weight = (1 / np.maximum(np.diff(bounds), 1)).astype(np.float32)
    v = machine.vectors[words]
    s = machine.vectors[structure]
    total = _sums(v, bounds) * weight[:, None] + s.sum(axis=1)
    squares = _sums((v * v).sum(axis=1), bounds) * weight**2 + (s * s).sum(axis=(1, 2))
    linear = _sums(machine.linear[words], bounds) * weight + machine.linear[structure].sum(axis=1)
    return machine.bias + linear + ((total * total).sum(axis=1) - squares) / 2, total


def fit(rows: pd.DataFrame, epochs: int = 12, step: float = 0.02, seed: int = 3) -> Machine:
    """Learn from rows with ``words``, ``structure`` and ``label`` by Adam on the log loss.

    Without rows of both labels, every text gets the same score: the share of
    label 1 (0.5 without rows), kept within 0.01 and 0.99.
    """
    share = float(np.clip(rows.label.mean(), 0.01, 0.99)) if len(rows) else 0.5
    rng = np.random.default_rng(seed)
    weights = {"linear": np.zeros(FEATURES, np.float32), "vectors": np.zeros((FEATURES, RANK), np.float32)}
    bias = float(np.log(share / (1 - share)))
    if rows.label.nunique() < 2:
        return Machine(bias, **weights)
    weights["vectors"] = rng.normal(0, 0.05, (FEATURES, RANK)).astype(np.float32)
    first = {k: np.zeros_like(w) for k, w in weights.items()}
    second = {k: np.zeros_like(w) for k, w in weights.items()}
    structure, labels, t = np.stack(rows.structure), rows.label.to_numpy(np.float32), 0
    texts = list(rows.words)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 256):
            pick, t = order[at : at + 256], t + 1
            bounds = np.concatenate([[0], np.cumsum([len(texts[i]) for i in pick])])
            words, s = np.concatenate([texts[i] for i in pick]).astype(np.int32), structure[pick]
            raw, total = raw_scores(Machine(bias, **weights), words, bounds, s)
            error = ((1 / (1 + np.exp(-raw)) - labels[pick]) / len(pick)).astype(np.float32)
            bias -= step * float(error.sum())
            counts = np.diff(bounds)
            x = np.concatenate([np.repeat(1 / np.maximum(counts, 1), counts), np.ones(s.size)]).astype(np.float32)
            row = np.concatenate([np.repeat(np.arange(len(pick)), counts), np.repeat(np.arange(len(pick)), s.shape[1])])
            used, place = np.unique(np.concatenate([words, s.ravel()]), return_inverse=True)
            pull = error[row] * x
            slopes = {"linear": np.bincount(place, pull, len(used))}
            own = np.bincount(place, pull * x, len(used))
            slopes["vectors"] = np.stack([np.bincount(place, pull * total[row, k], len(used)) for k in range(RANK)], axis=1) - own[:, None] * weights["vectors"][used]
            for k, g in slopes.items():
                g = (g + 1e-5 * weights[k][used]).astype(np.float32)
                first[k][used] = 0.9 * first[k][used] + 0.1 * g
                second[k][used] = 0.99 * second[k][used] + 0.01 * g * g
                weights[k][used] -= step * (first[k][used] / (1 - 0.9**t)) / (np.sqrt(second[k][used] / (1 - 0.99**t)) + 1e-6)
    return Machine(bias, **weights)


def train(documents: DataFrame, labels: DataFrame, sample_size: int = 8000) -> Machine:
    """Fit the machine on at most ``sample_size`` labelled documents, picked by a hash of their id.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1; null rows are left
    out; of repeated ids, the smallest label counts). Only the picked
    documents' features reach the driver.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, bounds, structure = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(words)),
                    pa.array(list(structure), pa.list_(pa.int32())),
                    batch.column("label").cast(pa.int32()),
                ],
                names=["words", "structure", "label"],
            )

    rows = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
    return fit(rows.mapInArrow(extract, "words array<int>, structure array<int>, label int").toPandas())


def add_quality(documents: DataFrame, machine: Machine, column: str = "score") -> DataFrame:
    """Add the chance, 0 to 1, that each text is of good quality. Null and empty texts are scored by their size."""
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for batch in small_batches(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), most=1 << 20):
            raw, _ = raw_scores(shared.value, *features(batch.column(0)))
            out.append(1 / (1 + np.exp(-raw.astype(np.float64))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return documents.withColumn(column, score(F.col("text")))
