"""Near-duplicate embeddings by exact cosine similarity, found through 8-bit products.

Vectors are scaled to length 1 and rounded to 8 bits. The length of each
vector's rounding error bounds how far any of its products can be off, so
one matrix product of small integers settles almost all pairs of a tile;
only pairs whose bound reaches the threshold are computed again in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.components import connected_components
from presswork.session import cut_lineage

#: Vectors of a tile; a task compares two tiles. Products are taken in blocks of BLOCK by BLOCK.
TILE, BLOCK = 16_384, 2_048


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values (held as float32, in which their products are exact), scale, and length of the rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None])
    return small.astype(np.float32), scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of all pairs of rows with cosine of at least ``threshold``, some at a time."""
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    (p, s, e), (q, t, f) = quantise(a), quantise(b)
    for i in range(0, len(a), BLOCK):
        for j in range(0, len(b), BLOCK):
            m, n = slice(i, i + BLOCK), slice(j, j + BLOCK)
            product = p[m] @ q[n].T
            worst = threshold - e[m].max() - (1 + e[m].max()) * f[n].max() - 1e-9
            x, y = np.nonzero(product >= worst / (s[m].max() * t[n].max()) * (1 - 1e-6))
            near = product[x, y] * s[m][x] * t[n][y] >= threshold - e[m][x] - (1 + e[m][x]) * f[n][y] - 1e-9
            x, y = x[near] + i, y[near] + j
            for k in range(0, len(x), 1 << 18):
                u, v = x[k : k + (1 << 18)], y[k : k + (1 << 18)]
                same = np.einsum("ij,ij->i", a[u], b[v]) >= threshold
                yield u[same], v[same]


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index connected with each of ``size`` points by links within a task."""
    root = np.arange(size)
    while True:
        old = root.copy()
        np.minimum.at(root, a, old[b])
        np.minimum.at(root, b, old[a])
        root = root[root]
        if (root == old).all():
            return root


def _compare(threshold: float):
    def compare(pair: pa.Table) -> pa.Table:
        """Links of two tiles: for each vector the number of linked ones, and one vector it is connected with."""
        side, keys, copies = (pair.column(c).to_numpy() for c in ("side", "key", "copies"))
        vectors = np.stack(pair.column("embedding").to_numpy(zero_copy_only=False)).astype(np.float64)
        first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        alone = not len(second)
        second = first if alone else second
        links, root = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for a, b in similar_pairs(vectors[first], vectors[second], threshold):
            a, b = (first[a[a < b]], second[b[a < b]]) if alone else (first[a], second[b])
            links += (np.bincount(a, copies[b], len(keys)) + np.bincount(b, copies[a], len(keys))).astype(np.int64)
            root = _roots(len(keys), root[a], root[b])[root]
        used = np.flatnonzero(links)
        return pa.table({"key": keys[used], "links": links[used], "root": keys[root[used]]})

    return compare


def link_embeddings(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Add to each ``vec_id``: ``n_links``, ``component_id`` and ``kept``.

    Links join all pairs of vectors whose cosine, in double precision, is at
    least ``threshold``. ``component_id`` is the smallest id reachable by
    links and ``kept`` marks it. Vectors that are null, empty, zero or hold
    null, infinite or NaN components link with nothing, and vectors of
    different lengths don't link. Equal vectors are compared once. Vectors
    that share an id stay separate vectors, each with a row of its own.
    """
    value = F.col("embedding")
    sound = F.coalesce(F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(sound, F.xxhash64(value)).alias("key"), value)
    classes = cut_lineage(
        rows.where("key is not null and vec_id is not null").groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding"))
    )
    tiles = {r.width: 1 + (r.n - 1) // TILE for r in classes.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n")).collect()}
    count = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in tiles.items() for x in kv]), F.size("embedding")), F.lit(1)) if tiles else F.lit(1)
    tile = F.pmod(F.xxhash64("key", F.lit(1)), count).cast("int")
    dealt = classes.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), (count - 1).cast("int"))))
    dealt = dealt.select(
        F.size("embedding").alias("width"), F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), (F.col("tile") > F.col("other")).cast("int").alias("side"), "key", "copies", "embedding"
    )
    linked = cut_lineage(dealt.groupBy("width", "a", "b").applyInArrow(_compare(threshold), "key long, links long, root long"))
    components = connected_components(linked.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "key")
    out = classes.select("key", "first_id", "copies").join(linked.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").join(components, "key", "left")
    smallest = out.where("component is not null").groupBy("component").agg(F.min("first_id").alias("smallest"))
    out = rows.drop("embedding").join(out.join(smallest, "component", "left"), "key", "left")
    component = F.coalesce("smallest", "first_id", "vec_id")
    return out.select("vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
