"""Near duplicates among embeddings: all pairs of vectors with a high cosine.

Vectors are dealt into groups of bounded size and each pair of groups is one piece of work. Vectors are
rounded to 8-bit integers, whose products a matrix multiplication gives exactly. How far rounding
can move a product is known for each pair from the two vectors' own rounding errors, so only pairs that
the bounds leave open are worked out in full precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.common import connected, stored

ROWS_AT_ONCE = 512
PAIRS_AT_ONCE = 1 << 16
ROUNDING = 1e-9  # more than double precision can lose in a product of unit vectors


def similar_vectors(vectors: DataFrame, min_cosine: float = 0.9, group_vectors: int = 4096) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``): its links and group.

    Returns ``vec_id``, ``n_links`` (other vectors with a cosine of at least ``min_cosine``),
    ``component_id`` (the smallest id reachable over links, its own included) and ``kept`` (the two ids are
    equal). Vectors that are null, zero, or hold a null or non-finite component link with nothing, as do rows
    without an id; vectors of different length don't link either. Equal vectors are compared once and
    counted as often as they occur. Rows that repeat an id with another vector share a group and their links.
    """
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    different = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")))

    groups = max(1, -(-different.count() // group_vectors))
    dealt = different.withColumn("own", F.pmod(F.xxhash64("vector"), F.lit(groups)).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    pairs = dealt.groupBy(F.size("vector").alias("length"), F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def link(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return _links(part, min_cosine, int(key[1]), int(key[2]))

    found = stored(pairs.applyInPandas(link, "node long, root long, links long"))
    roots = connected(found.select("node", "root"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = different.join(counts, F.col("first") == F.col("node"), "left").drop("node")
    known = known.join(roots, F.col("first") == F.col("node"), "left").select(
        F.col("vector").alias("known"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "first").alias("component_id"),
    )
    return rows.join(known, F.col("vector") == F.col("known"), "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


class _Rounded:
    """Unit vectors, the same as whole numbers up to 127 times ``step``, and the length of each one's rounding error."""

    def __init__(self, part: pd.DataFrame):
        vectors = np.array(part["vector"].tolist(), dtype=np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.step = np.abs(self.unit).max(axis=1) / 127
        self.whole = np.rint(self.unit / self.step[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.unit - self.whole * self.step[:, None], axis=1) + ROUNDING
        self.node, self.copies = part["first"].to_numpy(np.int64), part["copies"].to_numpy(np.int64)


def _links(part: pd.DataFrame, min_cosine: float, a: int, b: int) -> pd.DataFrame:
    """Compare group ``a`` with group ``b``: the links of each node, and roots that connect the nodes as their links do."""
    one, other = part[part["own"] == a], part[part["own"] == b]
    if one.empty or other.empty:
        return pd.DataFrame({"node": [], "root": [], "links": []}, dtype="int64")
    left = _Rounded(one)
    right = left if a == b else _Rounded(other)
    # Sums of products of whole numbers are exact in single precision below 2^24.
    exact = np.float32 if left.whole.shape[1] * 127**2 < 1 << 24 else np.float64
    turned = right.whole.T.astype(exact)
    left_links, right_links = np.zeros(len(left.node), dtype=np.int64), np.zeros(len(right.node), dtype=np.int64)
    found = []
    for at in range(0, len(left.node), ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        cosine = (left.whole[rows].astype(exact) @ turned) * left.step[rows, None] * right.step
        bound = left.error[rows, None] + (1 + left.error[rows, None]) * right.error
        linked = cosine - bound >= min_cosine
        i, j = np.nonzero((cosine + bound >= min_cosine) & ~linked)
        for k in range(0, len(i), PAIRS_AT_ONCE):
            one, other = i[k : k + PAIRS_AT_ONCE], j[k : k + PAIRS_AT_ONCE]
            linked[one, other] = np.einsum("ij,ij->i", left.unit[at + one], right.unit[other]) >= min_cosine
        if a == b:
            own = np.arange(len(linked))
            linked[own, at + own] = False
        left_links[rows] += linked @ right.copies
        if a != b:
            right_links += left.copies[rows] @ linked
        found += _spanning(linked, left.node[rows], right.node)
    found += [(left.node, left.node, left_links), (right.node, right.node, right_links)]
    result = pd.DataFrame({name: np.concatenate(column) for name, column in zip(("node", "root", "links"), zip(*found, strict=True), strict=True)})
    return result[(result["node"] != result["root"]) | (result["links"] > 0)]


def _spanning(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each linked node with the smallest node that it reaches within the tile."""
    i, j = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(i):
        return []
    linked, low_left, low_right = linked[np.ix_(i, j)], left[i], right[j]
    none = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(low_right, np.where(linked, low_left[:, None], none).min(axis=0))
        new_left = np.minimum(low_left, np.where(linked, new_right, none).min(axis=1))
        if (new_left == low_left).all() and (new_right == low_right).all():
            return [(left[i], low_left, np.zeros(len(i), dtype=np.int64)), (right[j], low_right, np.zeros(len(j), dtype=np.int64))]
        low_left, low_right = new_left, new_right
