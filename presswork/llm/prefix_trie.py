"""A trie of conversations: what many of them share from their first turn on, stored once.

Identical conversations collapse into one weighted sequence first. A
sequence that is no proper prefix of another is a leaf. Every prefix of the
remaining sequences then adds up their weights, so a conversation that
occurs a million times costs one row from there on.

Prefixes are told apart by 128-bit fingerprints, which are running sums
over a conversation's turns. Texts cross no shuffle.

Null roles and texts are empty. Turns follow by number, null first; turns of
equal number follow in an order that depends only on their role and text.
Rows without a conversation id are left out. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.session import cut_lineage

#: A fingerprint's four sums of 32-bit numbers; a conversation may have 2**31 turns before one overflows.
PARTS = ["f0", "f1", "f2", "f3"]
#: Ids of one node that are joined before they meet: all those that agree but for their last 16 bits.
LIST_BITS = 16


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, n_bytes, total_bytes`` for every turn: the fingerprint of the prefix that it ends, and text bytes of it and of that prefix."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.where("conv_id is not null").select("conv_id", "turn", F.octet_length(text).cast("long").alias("n_bytes"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = digests.withColumn("depth", F.row_number().over(order))
    mixed = [F.xxhash64("depth", "a", "b"), F.xxhash64("b", "depth", "a")]
    halves = [half for m in mixed for half in (m.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(m, 32))]
    # the depth orders these sums too, so Spark sorts each conversation only once more
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    sums = placed.select("conv_id", "depth", "n_bytes", *[h.alias(p) for h, p in zip(halves, PARTS, strict=True)])
    node = F.struct(*[F.sum(p).over(so_far).alias(p) for p in PARTS])
    return sums.select("conv_id", "depth", node.alias("node"), "n_bytes", F.sum("n_bytes").over(so_far).alias("total_bytes"))


def root() -> Column:
    """The fingerprint of no turns."""
    return F.struct(*[F.lit(0).cast("long").alias(p) for p in PARTS])


def conversation_ends(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, node, total_bytes`` of every whole conversation; those without turns end at the root."""
    last = prefixes.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ended = prefixes.join(last, ["conv_id", "depth"]).select("conv_id", "depth", "node", "total_bytes")
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(last, "conv_id", "left_anti")
    return ended.unionByName(silent.select("conv_id", F.lit(0).alias("depth"), root().alias("node"), F.lit(0).cast("long").alias("total_bytes")))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and where each conversation ends.

    ``turns`` are ``conv_id, turn, role, text``; ``conversations`` names
    conversations (``conv_id``) that may have no turns. A node stands for
    the turns from the start to ``depth`` that its members share::

        node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes

    ``conv_id`` is the smallest member, with ``depth`` it names the node.
    ``n_leaves`` counts the nodes without children in the node's subtree, and
    ``saved_bytes`` the text bytes that storing each node of it once saves.
    Ends are ``node, conv_id``. Without conversations there is no node.
    """
    prefixes = cut_lineage(turn_prefixes(turns))
    ends = cut_lineage(conversation_ends(prefixes, turns if conversations is None else conversations))
    sequences = cut_lineage(ends.groupBy("node", "depth", "total_bytes").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id")))

    # every prefix of each different sequence, the root included
    own = sequences.select("conv_id", F.col("node").alias("end"), F.col("depth").alias("length"), F.col("total_bytes").alias("all_bytes"), "weight")
    whole = prefixes.join(own, "conv_id").select("*", (F.col("total_bytes") - F.col("n_bytes")).alias("before"))
    empty = own.select("*", F.lit(0).alias("depth"), root().alias("node"), F.lit(0).cast("long").alias("before"))
    columns = ["node", "depth", "conv_id", "length", "weight", "before", "all_bytes"]
    steps = cut_lineage(whole.select(*columns).unionByName(empty.select(*columns)))

    proper = steps.where("depth < length").select("node").distinct()
    leaves = sequences.join(proper, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # A node's texts are stored with its smallest member. Along a sequence, that is another one up to some depth, and itself from there on.
    owners = steps.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.min("before").alias("before"))
    stored = owners.groupBy("conv_id").agg(F.min("before").alias("stored_from"))
    known = own.select("conv_id").join(leaves, "conv_id", "left").join(stored, "conv_id", "left")
    here = steps.join(known, "conv_id")
    said = F.col("weight") * (F.col("all_bytes") - F.col("before"))
    kept = F.col("all_bytes") - F.greatest("before", F.coalesce("stored_from", "all_bytes"))
    nodes = cut_lineage(
        here.groupBy("node", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).cast("long").alias("n_leaves"), F.sum(said - kept).alias("saved_bytes")
        )
    )

    # a node's parent is one turn up on the path of its smallest member
    up = steps.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    below = nodes.select("conv_id", "depth").join(up, ["conv_id", "depth"])
    children = below.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tops = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parents = below.join(tops, "parent").select("conv_id", "depth", "parent_conv_id")
    trie = nodes.join(parents, ["conv_id", "depth"], "left").join(children, "node", "left")
    return trie.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_bytes"), ends.select("node", "conv_id")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id lists, which follow one another; holds one list at a time."""
    node, digest, out = None, None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["node"] != node:
                if digest:
                    out.append((node, digest.hexdigest()))
                node, digest = row["node"], hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row["ids"].encode())
        yield _digests(out)
        out = []
    if digest:
        yield _digests([(node, digest.hexdigest())])


def _digests(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
    node = pa.struct([pa.field(p, pa.int64()) for p in PARTS])
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], node), pa.array([d for _, d in rows], pa.string())], names=["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids of the conversations that end at a node, ascending and joined by commas."""
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    lists = ends.groupBy("node", F.shiftright("conv_id", LIST_BITS).alias("part")).agg(ids.alias("ids"))
    in_order = lists.repartition("node").sortWithinPartitions("node", "part")
    schema = f"node struct<{', '.join(f'{p}: bigint' for p in PARTS)}>, ends_sha256 string"
    return in_order.select("node", "ids").mapInArrow(_hash_lists, schema)
