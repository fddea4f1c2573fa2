"""Ranked search: the best documents for each query by the words they share.

Every task holds some of the documents as lists, one for each word, sorted by how much the word adds to a document's
score. For a query it reads its words' lists side by side from the top and keeps an interval for each document: the
lower end is what was read of it, the upper end adds what each list without it could still hold. Documents whose upper
end can't reach the best ones are out. Reading goes on until every document that is left has its final score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.common import stored

QUERY_BYTES = 1 << 24  # of query text in one pass over the documents
POSTINGS_AT_ONCE = 1 << 21
DOCUMENTS_AT_ONCE = 1 << 15
FIRST_READ = 256
# Words are runs of ASCII letters, digits and anything beyond ASCII; ASCII letters are lower-cased.
WORD_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()

POSTINGS = "doc_id long, length long, words array<int>, counts array<int>"


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def ranked_search(docs: DataFrame, queries: DataFrame, best: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``best`` documents for each query, from the columns ``item_id`` and ``text`` of ``queries``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, without documents of score 0; of equal scores the
    smaller ``doc_id`` comes first. A word adds the more, the rarer it is among documents and the more often it occurs
    in this one for its length (BM25 in whole numbers). Rows of ``queries`` with the same id are one query with the words
    of all; a word counts once. Rows of ``docs`` without words or without an id aren't part of the collection, and rows that
    repeat an id are documents of their own. Null texts have no words. Other columns are ignored.

    Queries are taken in blocks of bounded size, and each block reads all documents.
    """
    queries = queries.select("item_id", F.col("text").cast("binary").alias("text"))
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text")).where("doc_id is not null")
    blocks = 1 + (queries.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0) // QUERY_BYTES
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (_searched(docs, queries.where(block == i), best) for i in range(blocks)))


def _searched(docs: DataFrame, queries: DataFrame, best: int) -> DataFrame:
    spark = docs.sparkSession
    asked: dict = {}
    for row in queries.collect():
        asked.setdefault(row.item_id, set()).update(words(row.text))
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*asked.values())))}
    known = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = known.value.get
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if found := words(text):
                    counts = Counter(map(get, found))
                    counts.pop(None, None)
                    rows.append((doc, len(found), list(counts), list(counts.values())))
            types = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], ["doc_id", "length", "words", "counts"])

    postings = stored(docs.mapInArrow(count, POSTINGS))
    total, length = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for word, holding in postings.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weights[word] = math.floor(1000 * math.log((2 * total + 2) / (2 * holding + 1)))
    weights = spark.sparkContext.broadcast(weights)
    terms = spark.sparkContext.broadcast([np.array([vocabulary[word] for word in found], dtype=np.int64) for found in asked.values()])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.empty(0, dtype=np.int64)
        heaps = [(empty, empty)] * len(terms.value)
        for part in _parts(batches):
            lists = _Lists(part, weights.value, total, length)
            for i, (query, (scores, ids)) in enumerate(zip(terms.value, heaps, strict=True)):
                floor = int(scores[-1]) if len(scores) == best else 1
                more, places = lists.best(query, best, floor)
                scores, ids = np.concatenate([scores, more]), np.concatenate([ids, lists.ids[places]])
                order = np.lexsort((ids, -scores))[:best]
                heaps[i] = scores[order], ids[order]
        query = np.repeat(np.arange(len(heaps)), [len(ids) for _, ids in heaps])
        scores, ids = (np.concatenate([empty, *column]) for column in zip(*heaps, strict=True)) if heaps else (empty, empty)
        yield pa.record_batch([pa.array(query), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    found = postings.mapInArrow(search, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= best)
    schema = queries.select(F.lit(0).cast("long").alias("query"), "item_id").schema
    names = spark.createDataFrame(list(enumerate(asked)), schema)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in parts of bounded size."""
    held, rows, postings = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        postings += len(batch.column(2).flatten())
        if rows >= DOCUMENTS_AT_ONCE or postings >= POSTINGS_AT_ONCE:
            yield pa.Table.from_batches(held)
            held, rows, postings = [], 0, 0
    if rows:
        yield pa.Table.from_batches(held)


class _Lists:
    """For each word the documents that hold it, by place in ``ids``, and what it adds to each, most first."""

    def __init__(self, part: pa.Table, weights: np.ndarray, total: int, length: int):
        part = part.combine_chunks()
        self.ids = part["doc_id"].to_numpy()
        held = part["words"].combine_chunks()
        word, count = held.flatten().to_numpy(), part["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        place = np.repeat(np.arange(len(self.ids)), held.value_lengths().to_numpy())
        spread = 50 + 50 * part["length"].to_numpy() * total // length
        added = weights[word] * (1_000_000_000 * count // (1000 * count + 20 * spread[place]))
        order = np.lexsort((-added, word))
        self.place, self.added = place[order], added[order]
        self.starts = np.searchsorted(word[order], np.arange(len(weights) + 1))

    def best(self, query: np.ndarray, size: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Final scores and places of all documents that may be among the ``size`` best with ``floor`` or more."""
        lists = [slice(self.starts[word], self.starts[word + 1]) for word in query if self.starts[word] < self.starts[word + 1]]
        lower, seen = np.zeros(len(self.ids), dtype=np.int64), np.zeros((len(lists), len(self.ids)), dtype=bool)
        read, upto = 0, FIRST_READ
        while True:
            next_best = np.zeros(len(lists), dtype=np.int64)
            for i, whole in enumerate(lists):
                chunk = slice(whole.start + read, min(whole.start + upto, whole.stop))
                lower[self.place[chunk]] += self.added[chunk]
                seen[i, self.place[chunk]] = True
                if whole.start + upto < whole.stop:
                    next_best[i] = self.added[chunk.stop]
            upper = lower + next_best @ ~seen
            if size < len(lower):
                floor = max(floor, int(np.partition(lower, -size)[-size]))
            left = np.flatnonzero(upper >= floor)
            if (lower[left] == upper[left]).all():
                return lower[left], left
            read, upto = upto, 4 * upto
