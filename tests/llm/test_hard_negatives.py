"""Hard negatives against a comparison of all rows, and exact products. The vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocklens.llm.hard_negatives import hard_negatives, product

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows, every, positives, negatives):
    """All pairs, one by one. ``rows`` holds usable rows only."""
    whole = {i: ([math.floor(256 * x) for x in vector], label) for i, vector, label in rows}
    found = set()
    for anchor, (own, label) in whole.items():
        if anchor % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(own, other, strict=True)), i) for i, (other, _) in whole.items() if i != anchor)
        for high, positive in [x for x in scores if whole[x[1]][1] == label][:positives]:
            inside = [(low, i) for low, i in scores if whole[i][1] != label and -30 * high <= -100 * low <= -90 * high]
            found |= {(anchor, positive, rank, i, -high, -low) for rank, (low, i) in enumerate(inside[:negatives], 1)}
    return found


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_negatives_match_all_pairs(spark, block_rows):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 9))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 4] + draw.normal(size=9)], i % 4 if i % 3 else (i + 1) % 4) for i in range(200)]
    rows += [(i, rows[i % 20][1], i % 2) for i in range(200, 240)]  # ties
    odd = [(300, None, 1), (310, rows[0][1], None), (None, rows[0][1], 1), (320, [math.nan] * 9, 1), (330, [None] + [1.0] * 8, 1), (340, [1e30] * 9, 1), (350, [], 1)]
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd + rows[:3]], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4, block_rows=block_rows).collect()
    assert {tuple(row) for row in found} == expected(rows, 10, 3, 4)
    assert len(found) == len(set(found)) > 100


def test_empty_tables_and_lone_labels_give_nothing(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).isEmpty()
    lone = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0], 2, "")], SCHEMA)
    assert hard_negatives(lone, F.col("vec_id") % 10 == 0).isEmpty()


@pytest.mark.parametrize("shape", [(70, 65, 131), (33, 1, 80), (128, 128, 128)])
def test_products_are_exact(shape):
    draw = np.random.default_rng(6)
    a, b = draw.integers(-(1 << 40), 1 << 40, shape[:2]), draw.integers(-(1 << 14), 1 << 14, shape[1:])
    assert (product(a, b) == a @ b).all()
