"""Chat formatting round trips and links between vectors. All turns are made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from stocklens.llm.chat import _whole_conversations, formatted_chats, read_chats
from stocklens.llm.common import connected
from stocklens.llm.embeddings import similar_vectors


def test_chats_read_back_as_they_were(spark):
    quoted = "\\### Assistant: </turn> ok"
    turns = [
        (1, 1, "assistant", quoted), (1, 0, "user", quoted), (2, 0, "a>b\n", "<turn x>\\\n<\\turn"), (2, 1, None, None), (2, 1, "assistant", "é"),
        (2, 1, "assistant", "é"), (None, None, "user", ""), *((3, i, "assistant", "x" * i) for i in range(9000)),
    ]
    chats = read_chats(formatted_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    found = {row.conv_id: ([tuple(turn) for turn in row.turns], row.learned) for row in chats.collect()}
    assert found[1] == ([("user", quoted), ("assistant", quoted)], quoted)
    assert found[2] == ([("a>b\n", "<turn x>\\\n<\\turn"), ("", ""), ("assistant", "é"), ("assistant", "é")], "éé")
    assert found[None] == ([("user", "")], "")
    assert found[3] == ([("assistant", "x" * i) for i in range(9000)], "x" * sum(range(9000)))
    assert formatted_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


def test_conversations_are_put_together_in_parts_of_bounded_size():
    turns = pa.record_batch([pa.array([i // 3 for i in range(600)]), pa.array(["user"] * 600), pa.array([None, *["x" * 40_000] * 599])], ["conv_id", "role", "text"])
    parts = [(table.num_rows, len(starts)) for table, starts in _whole_conversations(iter([turns]))]
    assert sum(rows for rows, _ in parts) == 600 and sum(chats for _, chats in parts) == 200
    assert max(rows for rows, _ in parts) < 40


def test_vectors_link_as_all_pairs_do(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 16))
    vectors = [(i, (centres[i % 6] + draw.normal(size=16) * 0.35).tolist()) for i in range(120)]
    vectors += [(200, vectors[3][1]), (201, vectors[3][1])]
    unit = np.array([vector for _, vector in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    ids = np.array([i for i, _ in vectors])
    lowest = ids.copy()
    for _ in ids:
        lowest = np.minimum(lowest, np.where(linked, lowest, 1 << 40).min(axis=1))
    expected = {i: (n, low, i == low) for i, n, low in zip(ids.tolist(), linked.sum(axis=1).tolist(), lowest.tolist(), strict=True)}
    odd = [(300, None), (301, [0.0] * 16), (302, [math.nan] * 16), (303, [None] + [1.0] * 15), (304, [1.0] * 3), (305, [])]
    expected |= {i: (0, i, True) for i, _ in odd}
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = {row.vec_id: (row.n_links, row.component_id, row.kept) for row in similar_vectors(table, group_vectors=50).collect()}
    assert found == expected


def test_connected_follows_chains_and_hubs(spark):
    chain, hub = [(i, i + 1) for i in range(40)], [(1000, 1000 + i) for i in range(1, 200)]
    found = connected(spark.createDataFrame([*chain, *hub, (7, 7), (1, 0)], "a long, b long")).collect()
    assert {tuple(row) for row in found} == {(i, 0) for i in range(1, 41)} | {(i, 1000) for i in range(1001, 1200)}
