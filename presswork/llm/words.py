"""Words of Arrow string columns as 64-bit hashes, computed with NumPy for a whole batch at once.

Every function works inside a task, on one batch of rows. Hashes are
polynomial (Rabin-Karp): the hash of any range of bytes or words comes
from two prefix sums, so all words and all windows of words cost a few
vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # any odd number: it has an inverse modulo 2**64
SLICE = 1 << 14


def byte_class(members: bytes) -> np.ndarray:
    """Lookup table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: White space: space and the control characters tab to carriage return.
WHITE_SPACE = byte_class(b" \t\n\v\f\r")
#: Everything in ASCII that is neither a letter nor a digit.
PUNCTUATION = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a batch: ``bounds[d]:bounds[d + 1]`` are those of row ``d``; ``starts`` and ``stops`` are byte positions in ``data``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that each bit of the result depends on all bits."""
    x = values ^ np.uint64((seed * 0xD6E8FEB86659FD93) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(count, BASE, np.uint64), np.full(count, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def range_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Hash of ``values[start:stop]`` for ranges whose starts and stops both ascend.

    ``table`` maps small values to the 64-bit numbers that are hashed. Works
    through slices of the values, so temporary arrays stay small.
    """
    out, k = np.empty(len(starts), np.uint64), 0
    while k < len(starts):
        base = starts[k]
        m = int(np.searchsorted(starts, base + SLICE))
        part = values[base : stops[m - 1]]
        part = part if table is None else table[part]
        up, down = _powers(1 << max(15, int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        a = starts[k:m] - base
        out[k:m] = (sums[stops[k:m] - base] - sums[a]) * down[a]
        k = m
    return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null rows are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Words between separator bytes, with their hashes; ``lower`` folds A to Z first."""
    data, rows = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = rows[(rows > 0) & (rows < len(data))]  # words end where their row ends
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(range_hashes(data, starts, stops, _BYTE_VALUES), np.searchsorted(starts, rows), starts, stops, data)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``size`` consecutive words of one row."""
    counts = np.diff(words.bounds)
    left = np.repeat(words.bounds[1:], counts) - np.arange(len(words.hashes))
    at = np.flatnonzero(left >= size)
    return at, range_hashes(words.hashes, at, at + size)


def row_of(words: Words, at: np.ndarray) -> np.ndarray:
    """Row that each word position belongs to."""
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[at]


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of text, or one row."""
    for batch in batches:
        _, ends = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
