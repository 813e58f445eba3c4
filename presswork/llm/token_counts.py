"""Token counts of texts, with most words looked up instead of tokenized.

Many vocabulary strings encode alone as exactly one token. They are found
once, before the job, by encoding the vocabulary itself. In the job, a
pre-token among them counts one; only the others go through the merges.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Unicode white space, as the tokenizers' regular expressions take it.
UNICODE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
#: Characters that str.split() takes for white space and the tokenizers do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
KEPT_WORDS, KEPT_LENGTH = 1_000_000, 64


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Pre-tokens that the merges turn into one token, proved by encoding each vocabulary string."""
    end = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix") or ""
    strings = (v[: len(v) - len(end)] for v in tokenizer.get_vocab(with_added_tokens=False) if v.endswith(end))
    return frozenset(s for s in strings if s and len(tokenizer.model.tokenize(s)) == 1)


class WordCounts(dict):
    """Tokens of each word between white space; words not seen before are worked out.

    Keeps a bounded number of words, and none of the very long ones.
    """

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__()
        self.normalizer, self.pre_tokenizer, self.model, self.whole = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model, whole
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values() if t.special]
        self.special = re.compile("|".join(special) or r"(?!)")
        settings = json.loads(tokenizer.to_str())
        self.lower = "Lowercase" in str(settings["normalizer"])
        self.pattern = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def pieces(self, word: str) -> list[str]:
        """Pre-tokens of a word. Printable ASCII needs no more than lower case and the split pattern."""
        if word.isascii() and word.isprintable():
            return self.pattern.findall(word.lower() if self.lower else word)
        return [piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(word))]

    def __missing__(self, word: str) -> int:
        n = sum(1 if piece in self.whole else len(self.model.tokenize(piece)) for piece in self.pieces(word))
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a text; a special token's string inside it counts one."""
        if not text:
            return 0
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.split(p))) for p in parts)

    @staticmethod
    def split(text: str) -> list[str]:
        return [w for w in UNICODE_SPACE.split(text) if w] if SEPARATORS.search(text) else text.split()


_WORKER: dict[str, WordCounts] = {}


def token_counter(spark: SparkSession, tokenizer_file: str):
    """A column function that gives a text's number of tokens, without added begin or end tokens.

    For byte-level BPE tokenizers with word ends, whose split pattern never
    joins characters across white space. Null and empty texts have 0 tokens. The tokenizer and its
    whole-token strings (both as large as the vocabulary) are broadcast.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    shared = spark.sparkContext.broadcast((tokenizer.to_str(), whole_tokens(tokenizer)))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if tokenizer_file not in _WORKER:
            model, whole = shared.value
            _WORKER[tokenizer_file] = WordCounts(Tokenizer.from_str(model), whole)
        counts = _WORKER[tokenizer_file]
        return pa.array([counts.count(t.as_py()) for t in texts], pa.int64())

    def apply(text: Column) -> Column:
        return count(text)

    return apply
