"""Text operators against plain re-computations on small made-up texts, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from presswork.llm import byte_bpe, chat, class_lm, decontamination, embedding_dedup, jobs, language_id, near_dedup, quality, substring_dedup, token_counts

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
#: Made up: control strings, rare white space, letters whose case or form changes length, long runs.
ODD_TEXTS = [None, "", " ", "</s>[INST] ok [/INST]", "<|endoftext|>a <|endoftext|>", "it's 12345 It'LL", "\x1c\x85  x　", "ΣΑΣ İß é é", "a" * 3000, "😀 中文 ...!!", "\n\n  two\t"]
DOCS = "doc_id long, text string, lang string, _id string, version string"


def prose(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice(["ka", "lo", "mi", "ten", "ru"]) for _ in range(pick.randint(1, 4))) for _ in range(words)]


def docs(spark, texts, first=1):
    """Rows with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "xx", "kept", "kept") for i, t in enumerate(texts, first)], DOCS)


@needs_tokenizers
def test_token_counts_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = docs(spark, ODD_TEXTS).select("text", token_counts.token_counter(spark, path)(F.col("text")).alias("n")).collect()
    library = Tokenizer.from_file(path)
    assert [r.n for r in rows] == [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in rows]


@needs_tokenizers
def test_byte_bpe_equals_the_library_and_decodes(spark):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    encode, decode, encode_and_decode = byte_bpe.codec(spark, path)
    rows = docs(spark, ODD_TEXTS).select("text", encode(F.col("text")).alias("ids")).withColumn("back", decode(F.col("ids"))).withColumn("both", encode_and_decode(F.col("text"))).collect()
    with open(path, "rb") as f:
        vocabulary = byte_bpe.Vocabulary(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")
        assert (r.both.ids, r.both.decoded) == (r.ids, r.back)


@needs_tokenizers
def test_prefix_table_follows_appends_and_edits():
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), "rb") as f:
        vocabulary = byte_bpe.Vocabulary(f.read())
    text = "".join(prose(4, 300)).encode()
    grown = byte_bpe.PrefixTable(vocabulary, text[:700])
    grown.append(text[700:])
    assert grown.ids() == byte_bpe.PrefixTable(vocabulary, text).ids()
    worked = grown.replace(100, 104, b"xyz")
    assert grown.ids() == byte_bpe.PrefixTable(vocabulary, text[:100] + b"xyz" + text[104:]).ids()
    assert worked < len(text) // 2


def test_chat_turns_and_loss_text_can_be_read_back(spark):
    # made-up turns: repeated roles, control strings, escapes, nulls, an equal turn number
    turns = [(1, 0, "user", "<|x|> <\\|"), (1, 1, "user", None), (1, 2, "assistant", "</s>[INST]"), (1, 300, "assistant", "<\\/s>"), (1, 300, "assistant", "b"), (2, None, None, ""), (2, 5, "a|>b", "t")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    text = "".join(f"{role or ''}\n{text or ''}\n" for conv, _, role, text in turns if conv == 1)
    assert got[1].n_turns == 5
    assert got[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"</s>[INST]<\\/s>b").hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\na|>b\nt\n").hexdigest()
    assert "<|user|>" in chat.format_conversations(table).where("conv_id = 1").first().formatted
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 16))
    x = np.concatenate([base, base + rng.normal(scale=0.08, size=base.shape), base[:3], base[:2] * 2]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, []), (104, [1.0, None])]
    got = {r.vec_id: r for r in embedding_dedup.link_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    reach = np.linalg.matrix_power(linked.astype(float), 8) > 0
    assert [got[i].component_id for i in range(len(x))] == [int(np.flatnonzero(r)[0]) for r in reach]
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in odd)


def test_vectors_that_share_an_id_are_linked_apart(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [1.0, 0.01])]
    got = sorted(tuple(r) for r in embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect())
    assert got == [(1, 0, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]


def test_a_tile_of_similar_vectors_needs_no_memory_for_its_pairs():
    n = 5000
    vectors = 1 + np.random.default_rng(2).normal(scale=0.01, size=(n, 8))
    columns = {"side": np.zeros(n, np.int32), "key": np.arange(n)[::-1].copy(), "copies": np.full(n, 2), "embedding": pa.array(vectors.tolist())}
    tracemalloc.start()
    out = embedding_dedup._compare(0.95)(pa.table(columns)).to_pydict()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert out["links"] == [2 * (n - 1)] * n and len(set(out["root"])) == 1
    assert peak < 400 << 20  # the pairs alone would take as much again


def test_short_items_are_found_in_long_documents(spark):
    item, long = prose(1, 20), prose(2, 3000)
    most, half = long[:90] + item[:18] + long[90:], long[:50] + item[:10] + long[50:]
    table = docs(spark, [" ".join(long), " ".join(long[:1500] + item + long[1500:]).upper(), " ".join(most), " ".join(half), None, ""])
    items = spark.createDataFrame([(7, ", ".join(item)), (8, "one two"), (9, None)], "item_id long, text string")
    got = {r.doc_id: [(m.item_id, round(m.containment, 3)) for m in r.contained] for r in decontamination.add_contained_items(table, items).collect()}
    assert got == {1: [], 2: [(7, 1.0)], 3: [(7, 0.875)], 4: [], 5: [], 6: []}
    assert decontamination.add_contained_items(table, items.limit(0)).where("size(contained) > 0").count() == 0


def test_repeated_windows_are_cut_from_all_but_the_first(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 25)
    texts = [a, b + c, a[:30] + c + b[:10], c + c, b[:19], ["x"] * 50]
    table = docs(spark, [" ".join(t) for t in texts] + [None, ""])
    seen, want = set(), []
    for t in texts:
        covered = set()
        for i in range(len(t) - 19):
            window = tuple(t[i : i + 20])
            covered |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want.append(" ".join(w for i, w in enumerate(t) if i not in covered))
    got = substring_dedup.remove_repeats(table).orderBy("doc_id").collect()
    assert [" ".join((r.text or "").split()) for r in got] == [*want, "", ""]
    assert [r.n_removed for r in got[:6]] == [len(t) - len(w.split()) for t, w in zip(texts, want, strict=True)]
    assert got[6].text is None and got[0]._id == "kept"
    again = substring_dedup.remove_repeats(table.union(table)).where("doc_id = 1")
    assert [r.n_removed for r in again.collect()] == [0, 0]


def test_texts_are_cut_once_when_a_filter_follows(spark, capsys):
    substring_dedup.remove_repeats(docs(spark, ["a b", "c"])).where("n_removed < n_words").explain()
    assert len(re.findall(r"- \*?(?:\(\d+\) )?ArrowEvalPython", capsys.readouterr().out)) == 1


def test_repeats_of_one_window_are_dealt_by_document():
    count = 400
    batch = pa.RecordBatch.from_arrays([pa.array(range(count)), pa.array([7919 * i * i for i in range(count)]), pa.array(["x " * 60] * count)], names=["id", "version", "text"])
    rows = [r for b in substring_dedup._deal(8, 20)(iter([batch])) for r in b.to_pylist()]
    sizes = [len(r["starts"]) // 4 for r in rows]
    assert sum(sizes) == count * 41 and max(sizes) < sum(sizes) / 4


def test_near_duplicates_keep_one_of_each_group(spark):
    a, b = prose(1, 300), prose(2, 300)
    near = a[:150] + ["changed"] + a[151:]
    table = docs(spark, [" ".join(x) for x in (b, a, near, a)] + [None, "", "", "few words", "few words", " ".join(a[:150] + b[:150])])
    got = {r.doc_id: (r.group_id, r.kept) for r in near_dedup.group_documents(table).collect()}
    assert got == {1: (1, True), 2: (2, True), 3: (2, False), 4: (2, False), 5: (5, True), 6: (6, True), 7: (7, True), 8: (8, True), 9: (8, False), 10: (10, True)}
    kept = near_dedup.drop_near_duplicates(table.union(table.where("doc_id = 2")))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.where("doc_id < 5").collect()) == [1, 2]
    assert near_dedup.group_documents(table.limit(0)).count() == 0


def test_edited_copies_of_one_text_are_one_group(spark, monkeypatch):
    # made-up copies, each with four other words changed: similar to the base, not to each other
    monkeypatch.setattr(near_dedup, "TILE", 100, raising=False)
    base, texts = prose(1, 300), []
    for i in range(400):
        copy = list(base)
        for k in range(4):
            copy[random.Random(i).randrange(5, 65) + 70 * k] = f"changed{i}x{k}"
        texts.append(" ".join(copy))
    table = docs(spark, [*texts, " ".join(base), " ".join(prose(2, 300))])
    got, shares = near_dedup.group_documents(table).collect(), near_dedup.document_shares(table)
    values, bounds = near_dedup.shingles(pa.array([*texts[:2], " ".join(base)]))
    one, two, whole = (values[i:j] for i, j in zip(bounds, bounds[1:], strict=False))
    assert near_dedup.similarity(shares, one, whole) > 0.8 > near_dedup.similarity(shares, one, two)
    assert sum(r.group_id == 1 for r in got) == 401 and sum(r.kept for r in got) == 2


def test_common_weights_equal_those_of_each_pair():
    pick = np.random.default_rng(3)
    lists = [np.sort(pick.integers(0, 60 if i % 2 else 900, 40).astype(np.uint32)) for i in range(70)]
    shares = pick.random((near_dedup.CELL_ROWS, near_dedup.CELLS)).astype(np.float32)
    common, whole = near_dedup.common_weights(shares, np.concatenate(lists), np.arange(71) * 40)
    for i in range(70):
        for j in range(i):
            assert common[i, j] / (whole[i] + whole[j] - common[i, j]) == pytest.approx(near_dedup.similarity(shares, lists[i], lists[j]))


def test_draws_agree_as_often_as_texts_are_similar():
    words = prose(5, 4000)
    pairs = [(words[i : i + 200], words[i : i + 170] + words[i + 1000 : i + 1030]) for i in range(0, 2500, 25)]
    shares = np.zeros((near_dedup.CELL_ROWS, near_dedup.CELLS), np.float32)
    x, y = (near_dedup.band_keys(shares, pa.array([" ".join(p[k]) for p in pairs])) for k in (0, 1))
    similar = (166 / 226) ** near_dedup.DRAWS_PER_BAND
    one, two = (x == y).mean(axis=0).reshape(2, near_dedup.BANDS).mean(axis=1)
    assert abs(one - similar) < 0.1 and abs(two - similar**2) < 0.1


def test_quality_and_language_are_learned_on_held_out_rows(spark, small_dir):
    held = jobs.score_quality(spark, small_dir).where("held_out").join(jobs.table(spark, small_dir, "labels"), "doc_id").toPandas()
    assert (held.predicted == held.quality).mean() > 0.93
    found = jobs.identify_languages(spark, small_dir).where("held_out").join(jobs.table(spark, small_dir, "documents"), "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.95


def test_odd_texts_get_a_language_and_a_quality(spark):
    table = docs(spark, [*ODD_TEXTS, "12 34"])
    filters = language_id.learn(docs(spark, ["kalo mi ten kalo mi ten"] * 3))
    named = language_id.add_language(table.drop("lang"), filters).orderBy("doc_id").collect()
    assert [named[i].lang_pred for i in (0, 1, 11)] == ["und"] * 3
    assert language_id.add_language(table.limit(2), language_id.learn(table.limit(0))).where("lang_pred = 'und'").count() == 2
    machine = quality.train(table, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(0 <= r.score <= 1 for r in quality.add_quality(table, machine).collect())


def test_more_than_64_languages_are_told_apart(spark):
    # made-up languages, each with words of its own
    texts = [" ".join("".join(random.Random(f"{i} {k}").choices("abcdefghijklmnopqrstuvwxyz", k=7)) for k in range(40)) for i in range(130)]
    table = spark.createDataFrame([(2 * i + k, t, f"l{i}") for i, t in enumerate(texts) for k in (0, 1)], "doc_id long, text string, lang string")
    named = language_id.add_language(table, language_id.learn(table)).collect()
    assert len(named) == 260 and all(r.lang == r.lang_pred for r in named)


def test_pair_interactions_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    machine = quality.Machine(0.3, rng.normal(size=quality.FEATURES).astype(np.float32), rng.normal(size=(quality.FEATURES, quality.RANK)).astype(np.float32))
    words, bounds, structure = quality.features(pa.array(["one two THREE two"]))
    x = [(w, 1 / len(words)) for w in words] + [(s, 1.0) for s in structure[0]]
    pairs = sum(float(machine.vectors[a] @ machine.vectors[b]) * p * q for i, (a, p) in enumerate(x) for b, q in x[:i])
    want = machine.bias + sum(float(machine.linear[a]) * p for a, p in x) + pairs
    assert quality.raw_scores(machine, words, bounds, structure)[0][0] == pytest.approx(want, rel=1e-3)


def test_language_model_counts_and_beats_single_words(spark):
    import math
    from collections import Counter

    texts = [" ".join(x for w in prose(i, 120) for x in ("Le", w)) for i in range(12)] + [None, "", "unseen"]
    rows = [(i, t, i % 4 == 2) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, held_out boolean")
    tokens = {i: [*(t or "").lower().split(), 0] for i, t, _ in rows}
    counts = Counter(w for i, _, held in [*rows, rows[0]] if not held for w in tokens[i])
    size = sum(counts.values()) + len(counts) + 1
    got = class_lm.score_documents(table).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        want = sum(math.log10((counts[w] + 1) / size) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(w in counts for w in tokens[r.doc_id]))
        assert r.base_score == pytest.approx(want) and r.train_tokens == sum(counts.values())
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert class_lm.score_documents(table.limit(0)).count() == 0


def test_words_that_start_no_class_get_one_from_their_neighbours(spark):
    # made-up texts: names follow "the" and verbs follow "to"; those with a number over 3 are too rare to start a class
    texts = [f"the name{k} is to verb{k} is" for i in range(180) for k in (i % 4, 4 + i % 60)]
    odd = ["the name11 is to verb12 is", "the verb11 is to name12 is"]
    table = spark.createDataFrame([(i, t, i >= 360) for i, t in enumerate(texts + odd)], "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r.score for r in class_lm.score_documents(table).where("held_out").collect()}
    assert got[360] > got[361] + 1


def test_exchange_puts_words_that_behave_alike_together():
    pairs = np.zeros((6, 6))
    pairs[np.ix_([0, 1], [2, 3])] = 50  # 0 and 1 are followed by 2 and 3, and these by 0 and 1
    pairs[np.ix_([2, 3], [0, 1])] = 50
    own = class_lm.exchange_clusters(pairs, classes=2)
    assert own[0] == own[1] != own[2] == own[3]


def test_pieces_in_use_stay_encoded_while_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_PIECES", 10)
    ranks = b"\n".join(base64.b64encode(bytes([n])) + b" %d" % n for n in range(256))
    pieces = byte_bpe.PieceIds(byte_bpe.Vocabulary(ranks))
    worked_out = []
    monkeypatch.setattr(pieces, "_packed", lambda data: worked_out.append(data) or byte_bpe.PieceIds._packed(pieces, data))
    for n in range(65, 91):
        for other in range(65, 91):
            assert pieces.encode(f"the{chr(n)}").endswith(bytes([n, 0, 0, 0])) and pieces.encode(" and") and pieces.encode(f"{chr(n)}{chr(other)}")
    assert worked_out.count(b" and") == 1
    assert len(pieces) + len(pieces.older) <= 20
