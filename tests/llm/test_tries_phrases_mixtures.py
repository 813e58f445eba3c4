"""Conversation tries, collocations and mixtures against plain re-computations on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from presswork.llm import collocations, jobs, mixing

TURNS = "conv_id long, turn long, role string, text string, node string"
DOCS = "doc_id long, text string, lang string, source string, n long, size long, row string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        convs, below = members[node], children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = (len(convs) - 1) * (len(node[-1][1].encode()) if node else 0) + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out[min(convs), len(node)] = (parent, len(convs), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return out


def test_trie_equals_a_plain_one(spark):
    # made-up turns: long shared starts, one conversation that half of all repeat, ids on both sides of a list's end
    pick, rows = random.Random(3), []
    conversations = {}
    for conv in [*range(60), *range(65500, 65560), 2**40]:
        turns = [("user", "hi"), ("bot", "é?")] if conv % 2 else [(pick.choice("ab"), pick.choice(["", "x", "日本"])) for _ in range(pick.randint(1, 5))]
        conversations[conv] = turns
        rows += [(conv, 10 * k, role, text, "kept") for k, (role, text) in enumerate(turns)]
    conversations[7000] = []
    conversations[7001] = [("", ""), ("", ""), ("user", "z" * 70000)]
    rows += [(7001, 1, "user", "z" * 70000, "kept"), (7001, None, None, None, "kept"), (7001, None, None, None, "kept"), (None, 1, "user", "lost", "kept")]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 7000]] + [(None,)], "conv_id long")
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in jobs.conversation_trie(table, ids).collect()}
    assert got == plain_trie(conversations)
    assert jobs.conversation_trie(table.limit(0)).count() == 0


def plain_collocations(rows, least, most):
    """Collocations by counting tuples of words."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        ranked = []
        for phrase, a in frequent.items():
            longer = (b for q, b in frequent.items() if len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(len(q))))
            if any(100 * b >= 80 * a for b in longer):
                continue
            score, k = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return out


def test_collocations_equal_counted_ones(spark):
    pick = random.Random(8)
    words = ["a", "B", "ça", "\x1cx", "New", "york", "İ", "日本", "tick\ttock", "end.", "so,", "x\ny"]
    texts = [" ".join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(80)]
    texts += [None, "", " ", "...", "new york city " * 9000, *["the same line twice"] * 7, "w" * 50000]
    rows = [(i if i % 9 else None, t, [None, "en", "fr", "und"][i % 4], "s", 1, 1, "r") for i, t in enumerate(texts)]
    rows += rows[:5]
    phrases = collocations.frequent_phrases(spark.createDataFrame(rows, DOCS), least=5)
    assert sorted(map(tuple, collocations.collocations(phrases, most=40).collect())) == sorted(plain_collocations(rows, 5, 40))
    assert collocations.collocations(collocations.frequent_phrases(spark.createDataFrame([], DOCS))).count() == 0


def test_cohesion_is_exact_beyond_64_bits(spark):
    a, parts = 9 * 10**18 + 7, 2**63 - 1
    row = spark.range(1).select(collocations.cohesion(F.lit(a), F.lit(parts)).alias("s")).first()
    assert row.s == 2_000_000 * a // parts


@pytest.fixture(scope="module")
def mixed(spark):
    """Made-up documents: one source holds most of them, one is null, one has no words, one few; ids and whole rows repeat."""
    pick = random.Random(5)
    rows = [(i, "word " * pick.randint(0, 40), "xx", ["big"] * 6 + ["a", "b", "z", None], 1, 1, "r") for i in range(3000)]
    rows = [(i, text, lang, pick.choice(sources), n, size, row) for i, text, lang, sources, n, size, row in rows]
    rows += [(None, None, "xx", "silent", 1, 1, "r"), (None, " \n", "xx", "silent", 1, 1, "r"), (9001, "one two", "xx", "few", 1, 1, "r"), *[(9002, "x", "xx", "few", 1, 1, "r")] * 2]
    return spark.createDataFrame(rows, DOCS).cache()


def test_mixture_meets_its_targets(mixed):
    got = mixing.document_copies(mixed).toPandas()
    assert len(got) == mixed.count() and got.copies.between(0, 2).all()
    got["taken"] = got["size"] * got.copies
    sums = got.fillna({"source": "~"}).groupby("source").agg({"size": "sum", "taken": "sum", "target": "first", "source_size": "first"})
    assert (sums["size"] == sums.source_size).all()
    assert ((sums.taken - sums.target).abs() <= 20.5).all()  # half of the longest document
    assert sums.target.sum() == pytest.approx(1.5 * sums["size"].sum())
    assert (sums.target <= 2 * sums["size"]).all()
    # sources by code point, null last: a 5, b 2, big 1, few 5, silent 2, z 1, null 5; a, b, few and null reach twice their size
    free = sums.target / [5, 2, 1, 5, 2, 1, 5]
    below = sums.target < 2 * sums["size"]
    assert below.any() and free[below].nunique() == 1 and (free[~below] <= free[below].iloc[0]).all()


def test_larger_mixtures_take_all_that_smaller_ones_take(mixed):
    small, large, again = ({(r.doc_id, r.source, r.size): r.copies for r in mixing.document_copies(mixed, share=s).collect()} for s in (0.4, 0.9, 0.4))
    assert small == again
    assert all(small[d] <= large[d] for d in small)


def test_mixture_repeats_whole_rows(mixed):
    copies = mixing.document_copies(mixed).agg(F.sum("copies")).first()[0]
    rows = mixing.mix_documents(mixed)
    assert rows.count() == copies and rows.columns == mixed.columns
    assert mixing.mix_documents(mixed.limit(0)).count() == 0
