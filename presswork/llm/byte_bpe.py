"""Byte-level BPE encoding and decoding by a table of prefixes.

For every prefix of a byte string there is exactly one token that can end
its encoding. ``PrefixTable`` stores that token per prefix; it follows
from the tokens stored for shorter prefixes. So bytes can be appended
without encoding the start again, and after an edit only the prefixes near
it are worked out again.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: How texts are cut before byte pairs are merged: the pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES, KEPT_PREFIXES, KEPT_NEIGHBOURS, KEPT_LENGTH = 100_000, 200_000, 1 << 17, 64


class Vocabulary:
    """Tokens of a rank file, and which tokens may stand side by side."""

    def __init__(self, rank_file: bytes):
        rows = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = pa.array(map({rank: token for token, rank in self.ranks.items()}.get, range(max(self.ranks.values()) + 1)), pa.large_binary())
        self.longest = max(map(len, self.ranks))
        self.parts = lru_cache(maxsize=None)(self._parts)
        self.adjacent = lru_cache(maxsize=KEPT_NEIGHBOURS)(self._adjacent)

    def _parts(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge, the last one, makes this token."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _adjacent(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens' bytes together encode as just these two tokens.

        Takes back the merges inside both tokens, latest first. Before each,
        the two parts that met at the border must not have been an earlier
        merge themselves; of equal merges, the leftmost comes first.
        """
        ranks, before = self.ranks, len(self.ranks)
        while ranks.get(left + right, before) >= before:
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or len(left) > 1 and ranks[left] > ranks[right]:
                before, left = ranks[left], self.parts(left)[1]
            else:
                before, right = ranks[right] + 1, self.parts(right)[0]
        return False


class PrefixTable:
    """The encoding of a growing or edited byte string. ``last[i]`` is the last token of the first ``i`` bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [b""]
        self.append(data)

    def _extend(self, end: int) -> None:
        """Store the last token of the first ``end`` bytes."""
        data, last, ranks, adjacent = self.data, self.last, self.vocabulary.ranks, self.vocabulary.adjacent
        for start in range(end - 1, max(-1, end - 1 - self.vocabulary.longest), -1):
            token = data[start:end]
            if token in ranks and (start == 0 or adjacent(last[start], token)):
                last.append(token)
                return
        raise ValueError(f"no token of the vocabulary can end at byte {end}")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; nothing stored changes."""
        end, self.data = len(self.data), self.data + more
        for i in range(end + 1, len(self.data) + 1):
            self._extend(i)

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of ``data[start:stop]``; returns how many prefixes were worked out again.

        A prefix's token depends on at most ``longest`` bytes and stored
        tokens before it, so once that many in a row equal the old ones, all
        later ones do.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[: start + 1]
        same = 0
        for i in range(start + 1, len(self.data) + 1):
            self._extend(i)
            same = same + 1 if i - shift > stop and self.last[i] == old[i - shift] else 0
            if same >= self.vocabulary.longest:
                self.last += old[i - shift + 1 :]
                return i - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """Token ids of the whole string, read from its end to its start."""
        out, end = [], len(self.data)
        while end:
            out.append(self.vocabulary.ranks[self.last[end]])
            end -= len(self.last[end])
        return out[::-1]


class PieceIds(dict):
    """Ids of each piece of text as little-endian 32-bit numbers.

    All pieces share one store of prefixes, ``last``, which holds every
    shorter prefix of each prefix in it. So a new piece is worked out only
    from where it departs from those before; that store is emptied when full.
    Pieces not met while ``KEPT_PIECES`` others were are forgotten, so that
    a worker that encodes for long, or then does other work, holds little.
    Very long pieces get a table of their own and aren't kept.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.older: dict[str, bytes] = {}
        self.last = {b"": b""}

    def _ids(self, data: bytes) -> list[int]:
        ranks, adjacent, last, end = self.vocabulary.ranks, self.vocabulary.adjacent, self.last, len(data)
        while data[:end] not in last:
            end -= 1
        for stop in range(end + 1, len(data) + 1):
            for start in range(stop - 1, -1, -1):
                token = data[start:stop]
                if token in ranks and (start == 0 or adjacent(last[data[:start]], token)):
                    last[data[:stop]] = token
                    break
        out, end = [], len(data)
        while end:
            token = last[data[:end]]
            out.append(ranks[token])
            end -= len(token)
        return out[::-1]

    def _packed(self, data: bytes) -> bytes:
        whole = self.vocabulary.ranks.get(data)
        if whole is not None:
            ids = [whole]
        elif len(data) > KEPT_LENGTH:
            ids = PrefixTable(self.vocabulary, data).ids()
        else:
            if len(self.last) >= KEPT_PREFIXES:
                self.last = {b"": b""}
            ids = self._ids(data)
        return array("i", ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            data = piece.encode()
            packed = self._packed(data)
            if len(data) > KEPT_LENGTH:
                return packed
        if len(self) >= KEPT_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.pattern.findall(text or "")))


_WORKER: dict[str, PieceIds] = {}


def codec(spark: SparkSession, rank_file: str):
    """Three column functions: text to token ids, token ids to bytes, and text to both.

    The third gives a struct of ``ids`` and ``decoded``, made from these ids;
    it saves sending them to the decoder. Null texts encode as no tokens, null
    ids decode as no bytes. No special tokens are made or read. The rank file,
    as large as the vocabulary, is broadcast.
    """
    with open(rank_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def pieces() -> PieceIds:
        if rank_file not in _WORKER:
            _WORKER[rank_file] = PieceIds(Vocabulary(shared.value))
        return _WORKER[rank_file]

    def to_ids(texts: pa.Array) -> pa.Array:
        rows = [pieces().encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))

    def to_bytes(ids: pa.Array) -> pa.Array:
        _, ends, data = pieces().vocabulary.tokens.take(ids.flatten()).buffers()
        rows = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        bounds = np.frombuffer(ends, np.int64)[rows] if len(ends) else rows
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), data]).cast(pa.binary())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return to_ids(texts)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return to_bytes(ids)

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = to_ids(texts)
        return pa.StructArray.from_arrays([ids, to_bytes(ids)], ["ids", "decoded"])

    return encode, decode, encode_and_decode
