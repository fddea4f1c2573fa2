"""Token counts under a unigram model, without encoding any text twice.

A word's best segmentation is found from left to right: the best score up to a character follows
from the best scores before it. Words that begin alike share those scores. The different words of
a batch are therefore walked in sorted order, which is the depth-first order of their trie: going to the
next word keeps the scores of the common prefix and works out only the rest. Each word's token
count is kept at its end, and a text's count is the sum over its words.
"""

from __future__ import annotations

import math
import os.path
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

ROWS_AT_ONCE = 2000
WORD_START = "▁"


def piece_scores(model_file: str) -> dict[str, float]:
    """Pieces of a published vocabulary with log-probabilities by Zipf's law over its order.

    The file is ordered by how early a piece was merged and holds no probabilities of its own.
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


def word_token_counts(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """Tokens in the best segmentation of each different word.

    The highest sum of scores wins, among equal sums the fewest tokens. A character that is no piece
    counts one token per byte, each worse than any piece.
    """
    longest = max(map(len, scores), default=1)
    byte_score = min(scores.values(), default=0.0) - 1
    counts, before = {}, ""
    best = [(0.0, 0)]  # by length of the prefix: score, and minus the number of tokens
    for word in sorted(set(words)):
        marked = WORD_START + word
        shared = len(os.path.commonprefix((before, marked)))
        del best[shared + 1 :]
        for end in range(shared + 1, len(marked) + 1):
            raw = len(marked[end - 1].encode())
            score, tokens = best[end - 1]
            top = (score + raw * byte_score, tokens - raw)
            for start in range(max(0, end - longest), end):
                if (own := scores.get(marked[start:end])) is not None:
                    score, tokens = best[start]
                    top = max(top, (score + own, tokens - 1))
            best.append(top)
        counts[word], before = -best[-1][1], marked
    return counts


def token_counts(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each row's whole text; null and empty texts have 0 of both.

    Words are runs of characters other than white space. No row depends on another, so nothing is
    shuffled. The driver reads ``model_file``.
    """
    scores = docs.sparkSession.sparkContext.broadcast(piece_scores(model_file))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for at in range(0, len(batch), ROWS_AT_ONCE):
                texts = [value or "" for value in batch.iloc[at : at + ROWS_AT_ONCE]]
                different: set[str] = set()
                for value in texts:
                    different.update(value.split())
                counts = word_token_counts(different, scores.value)
                for value in texts:
                    words = value.split()
                    found.append((len(words), sum(map(counts.__getitem__, words))))
            yield pd.DataFrame(found, columns=["n_words", "n_tokens"], dtype="int64")

    counted = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), count(F.col(f"`{text}`")).alias("counts"))
    return counted.select("doc_id", "counts.n_words", "counts.n_tokens")
