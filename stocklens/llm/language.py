"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a window; each filter's highest response is kept
and a softmax over the languages follows. The network is trained in numpy on a bounded sample of
labelled text. A text is judged by all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
WINDOWS_AT_ONCE = 256
UNKNOWN = "und"


class ByteNetwork:
    """``filters[width]`` has a weight for each place, byte and filter."""

    def __init__(self, languages: list[str], seed: int = 0):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {width: draw.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS}
        self.output = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64, seed: int = 0) -> None:
        """Adam on the cross-entropy. Only the place where a filter responds most has a gradient."""
        draw = np.random.default_rng(seed)
        weights = [*self.filters.values(), self.output, self.bias]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                x, rows, step = windows[chosen], np.arange(len(chosen))[:, None], step + 1
                places, tops = [], []
                for width, table in self.filters.items():
                    response = sum(table[k][x[:, k : x.shape[1] - width + 1 + k]] for k in range(width))
                    places.append(response.argmax(axis=1))
                    tops.append(response.max(axis=1))
                top = np.concatenate(tops, axis=1)
                hidden = np.maximum(top, 0)
                error = _softmax(hidden @ self.output + self.bias)
                error[rows[:, 0], labels[chosen]] -= 1
                error /= len(chosen)
                back = np.split(error @ self.output.T * (top > 0), len(WIDTHS), axis=1)
                gradients = []
                for (width, table), place, part in zip(self.filters.items(), places, back, strict=True):
                    gradient = np.zeros_like(table)
                    for k in range(width):
                        np.add.at(gradient[k], (x[rows, place + k], np.arange(FILTERS)[None, :]), part)
                    gradients.append(gradient)
                gradients += [hidden.T @ error, error.sum(axis=0)]
                for w, g, m, s in zip(weights, gradients, mean, square, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The filters by pairs of bytes: what the first two bytes add, and what the next two add."""
        two, three, four = (self.filters[width] for width in WIDTHS)
        first = np.concatenate([f[0][:, None] + f[1][None, :] for f in (two, three, four)], axis=2)
        after = np.concatenate([np.repeat(three[2][:, None], 256, axis=1), four[2][:, None] + four[3][None, :]], axis=2)
        return first.reshape(1 << 16, -1), after.reshape(1 << 16, -1)

    def probabilities(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """A row for each window; the sums of ``train``, looked up by pairs of bytes."""
        first, after = tables
        pairs = windows[:, :-1].astype(np.int64) * 256 + windows[:, 1:]
        response = first.take(pairs[:, :-2], axis=0)
        response[:, :, FILTERS:] += after.take(pairs[:, 2:], axis=0)
        return _softmax(np.maximum(response.max(axis=1), 0) @ self.output + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _windows(text: bytes) -> np.ndarray:
    """The whole text in windows, the last one filled up with zero bytes."""
    count = -(-len(text) // WINDOW_BYTES)
    return np.frombuffer(text.ljust(count * WINDOW_BYTES, b"\0"), dtype=np.uint8).reshape(count, WINDOW_BYTES)


def trained_network(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 600, windows_per_text: int = 3) -> ByteNetwork | None:
    """Fit a network to rows that have a text and a language; None if there are none.

    The sample is bounded: at most ``texts_per_language`` different texts of each language, the first by a hash
    of the text, and of each text ``windows_per_text`` windows from anywhere in it. Copies of a text count once.
    """
    rows = labelled.select(F.col(f"`{text}`").cast("binary").alias("body"), F.col(f"`{lang}`").cast("string").alias("lang"))
    rows = rows.where("lang is not null and length(body) > 0").withColumn("draw", F.xxhash64("body"))
    sizes = rows.select("lang", "draw").distinct().groupBy("lang").count()
    share = F.least(F.lit(1.0), F.lit(3.0 * texts_per_language) / F.col("count"))
    drawn = rows.join(F.broadcast(sizes), "lang").where(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000)
    span = F.greatest(F.length("body") - WINDOW_BYTES, F.lit(0)) + 1
    starts = F.sequence(F.lit(1), F.lit(windows_per_text))
    cut = F.transform(starts, lambda i: F.substring("body", (F.pmod(F.xxhash64("draw", i), span) + 1).cast("int"), F.lit(WINDOW_BYTES)))
    drawn = drawn.select("lang", "draw", cut.alias("windows")).groupBy("lang", "draw").agg(F.min("windows").alias("windows"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = drawn.withColumn("place", first).where(F.col("place") <= texts_per_language).select("lang", "windows").collect()
    if not sample:
        return None
    languages = sorted({row.lang for row in sample})
    pieces = [(languages.index(row.lang), bytes(window)) for row in sample for window in row.windows]
    short = [(label, window[: len(window) // 6]) for label, window in pieces[::3] if len(window) >= 60]  # as short texts are
    windows = np.concatenate([_windows(window) for _, window in pieces + short])
    network = ByteNetwork(languages)
    network.train(windows, np.array([label for label, _ in pieces + short]))
    return network


def languages(docs: DataFrame, network: ByteNetwork | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``' rows as ``doc_id``, ``lang_pred`` and ``score``, the mean probability over the text's windows.

    Texts without any letter, null and empty ones too, are ``und`` with score 0; so is everything if there
    was no labelled text to learn from.
    """
    return docs.select(F.col(f"`{doc_id}`").alias("doc_id"), language_of(network)(F.col(f"`{text}`")).alias("found")).select(
        "doc_id", "found.lang_pred", "found.score"
    )


def language_of(network: ByteNetwork | None):
    """A function from a text column to a struct of ``lang_pred`` and ``score``."""

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = network.tables()
        for batch in batches:
            yield pd.DataFrame([_judged(network, tables, text) for text in batch], columns=["lang_pred", "score"])

    # Else a filter on the result would have every text judged a second time, by further Python workers.
    judge = judge.asNondeterministic()

    def column(text):
        unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        if network is None:
            return unknown
        return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), judge(text)).otherwise(unknown)

    return column


def _judged(network: ByteNetwork, tables: tuple[np.ndarray, np.ndarray], text: str | None) -> tuple[str, float]:
    body = (text or "").encode()
    if not body:
        return UNKNOWN, 0.0
    windows, total = _windows(body), np.zeros(len(network.languages))
    for at in range(0, len(windows), WINDOWS_AT_ONCE):
        found = network.probabilities(windows[at : at + WINDOWS_AT_ONCE], tables)
        weights = np.full(len(found), float(WINDOW_BYTES))
        if at + len(found) == len(windows):
            weights[-1] = len(body) - (len(windows) - 1) * WINDOW_BYTES
        total += weights @ found
    best = int(total.argmax())
    return network.languages[best], float(min(1.0, total[best] / len(body)))
