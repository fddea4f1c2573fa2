"""Hard negatives: rows of another label that score nearly as high with an anchor as its own kind does.

Anchors and candidates are dealt into blocks of bounded size, and each pair of blocks is one piece of work: a tile
of inner products between whole numbers, worked out exactly by Strassen's recursive multiplication. A tile keeps
short heaps of its best rows for each anchor; heaps of several tiles merge into the heap of all their rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.common import stored

LEAF = 32  # sides at which plain multiplication is as fast
LONGEST = float(1 << 55)  # squared length up to which 100 times any score fits 64 bits


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for 64-bit integers, with seven products of half the size instead of eight.

    Odd sides are filled up with zeros. Sums may wrap on the way; the result is exact if it fits 64 bits.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    result = np.zeros((2 * i, 2 * j), dtype=np.int64)
    c11, c12, c21, c22 = result[:i, :j], result[:i, j:], result[i:, :j], result[i:, j:]
    part = product(a11 + a22, b11 + b22)
    c11 += part
    c22 += part
    part = product(a21 + a22, b11)
    c21 += part
    c22 -= part
    part = product(a11, b12 - b22)
    c12 += part
    c22 += part
    part = product(a22, b21 - b11)
    c11 += part
    c21 += part
    part = product(a11 + a12, b22)
    c11 -= part
    c12 += part
    c22 += product(a21 - a11, b11 + b12)
    c11 += product(a12 - a22, b21 + b22)
    return result[:rows, :columns]


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_rows: int = 4096,
) -> DataFrame:
    """Negatives for the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) for which ``anchor`` holds.

    Components are multiplied by ``scale`` and rounded down; a row's score is its inner product with the anchor, and
    of equal scores the smaller ``vec_id`` comes first. An anchor's positives are its best ``positives`` rows of
    the same label. For each of them follow the best ``negatives`` rows of other labels whose score lies between
    the two percentages of the positive's score in ``window``, both included.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows take no part without an id, a label or a vector, with a null or non-finite
    component, or if they are too long for exact products. Vectors of different length aren't compared. Of rows
    that repeat an id, the one with the smallest label, then vector, counts. Other columns are ignored.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label"), F.col("embedding").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    anchors = rows.where("anchor")
    blocks = max(1, -(-anchors.count() // block_rows)), max(1, -(-rows.count() // block_rows))

    def in_tiles(anchors: DataFrame, work: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        """``work`` on each block of anchors with each block of all rows."""
        key = [F.size("vector").alias("length"), "a", "b"]
        left = _dealt(anchors, "a", blocks[0], "b", blocks[1]).groupBy(*key)
        return left.cogroup(_dealt(rows, "b", blocks[1], "a", blocks[0]).groupBy(*key)).applyInPandas(work, schema)

    def near(part: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        for own, ids, labels, scores in _scored(part, others, scale):
            chosen = _best(scores, np.flatnonzero((labels == own.label) & (ids != own.id)), positives)
            found.append(_heap([own.id], ids[chosen], scores[chosen]))
        return pd.DataFrame(np.concatenate(found or [np.empty((0, 3), dtype=np.int64)]))

    def hard(part: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        for own, ids, labels, scores in _scored(part, others, scale):
            other = np.flatnonzero(labels != own.label)
            for positive, score in zip(own.positives, own.scores, strict=True):
                inside = (window[0] * score <= 100 * scores[other]) & (100 * scores[other] <= window[1] * score)
                chosen = _best(scores, other[inside], negatives)
                found.append(_heap([own.id, positive, score], ids[chosen], scores[chosen]))
        return pd.DataFrame(np.concatenate(found or [np.empty((0, 5), dtype=np.int64)]))

    heaps = in_tiles(anchors, near, "anchor_id long, id long, score long")
    merged = _merged(heaps, ["anchor_id"], positives).groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("best"))
    with_positives = anchors.join(merged, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", F.col("best.id").alias("positives"), F.col("best.score").alias("scores")
    )
    heaps = in_tiles(stored(with_positives), hard, "anchor_id long, positive_id long, positive_score long, id long, score long")
    return _merged(heaps, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
    """Each row in its own block, once for every block of the other side."""
    return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<long>")))


def _merged(heaps: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The best ``size`` rows of all heaps with the same keys, numbered by ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return heaps.withColumn("rank", rank).where(F.col("rank") <= size)


def _whole(part: pd.DataFrame, scale: int) -> tuple[pd.DataFrame, np.ndarray]:
    """Rows in order of their ids, and their vectors as whole numbers; without those that are too long."""
    part = part.sort_values("id", ignore_index=True)
    scaled = np.floor(scale * np.array(part["vector"].tolist(), dtype=np.float64).reshape(len(part), -1))
    with np.errstate(over="ignore"):
        short = (scaled**2).sum(axis=1) <= LONGEST
    return part[short], scaled[short].astype(np.int64)


def _scored(part: pd.DataFrame, others: pd.DataFrame, scale: int) -> Iterator[tuple]:
    """Each anchor with the ids, labels and scores of the other rows."""
    if part.empty or others.empty:
        return
    (part, left), (others, right) = _whole(part, scale), _whole(others, scale)
    ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
    for at in range(0, len(part), 512):
        yield from ((own, ids, labels, scores) for own, scores in zip(part[at : at + 512].itertuples(), product(left[at : at + 512], right.T), strict=True))


def _best(scores: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Of ``places``, which ascend, the ``size`` with the highest scores, highest first and earlier places first."""
    if len(places) > size:
        places = places[scores[places] >= np.partition(scores[places], -size)[-size]]
    return places[np.argsort(-scores[places], kind="stable")[:size]]


def _heap(key: list[int], ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.column_stack([np.tile(np.array(key, dtype=np.int64), (len(ids), 1)), ids, scores])
