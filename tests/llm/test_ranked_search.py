"""Ranked search against SQL that works out every score. The small tables are made up."""

from __future__ import annotations

import importlib.resources
import os

import duckdb
import pandas as pd
import pytest

from stocklens.llm import ranked_search as search
from stocklens.llm.jobs import benchmark_matches

SQL = importlib.resources.files("stocklens.llm").joinpath("ranked_search.sql").read_text()
DOCS = "doc_id long, text string, score string"
ITEMS = "item_id long, text string, rank int"


def by_sql(documents, benchmark):
    connection = duckdb.connect()
    connection.register("documents", documents)
    connection.register("benchmark", benchmark)
    return set(connection.execute(SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_stored_tables_match_sql(spark, data_dir, folder):
    found = benchmark_matches(spark, os.path.join(data_dir, folder)).collect()
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{folder}/{name}.parquet'")
    assert {tuple(row) for row in found} == set(connection.execute(SQL).fetchall())
    assert len(found) == len(set(found)) > 0


def test_small_parts_and_odd_rows_match_sql(spark, monkeypatch):
    docs = [(i, " ".join(f"w{i * k % 17}" for k in range(i % 9)), "") for i in range(400)]
    docs += [(400, "é Éa_A-b" * 30000, ""), (401, None, ""), (402, "", ""), (403, "...", ""), (404, "w1 w2", ""), (405, "w1 w2", "")]
    items = [(1, "w1 W2, w3", 0), (1, "w1 W2, w3", 0), (2, "éa B", 0), (3, None, 0), (4, "", 0), (5, "unheard", 0), (6, "w0 " * 999, 0), (None, "w5", 0)]
    monkeypatch.setattr(search, "FIRST_READ", 4)
    expected = by_sql(pd.DataFrame(docs, columns=["doc_id", "text", "s"]), pd.DataFrame(items, columns=["item_id", "text", "r"]).astype({"item_id": "Int64"}))
    items = spark.createDataFrame(items, ITEMS)
    assert {tuple(row) for row in search.ranked_search(spark.createDataFrame(docs, DOCS), items).collect()} == expected
    monkeypatch.setattr(search, "QUERY_BYTES", 50)
    assert {tuple(row) for row in search.ranked_search(spark.createDataFrame(docs, DOCS), items).collect()} == expected


def test_words_keep_everything_beyond_ascii():
    assert search.words("Ab_c É9".encode()) == [b"ab", b"c", "É9".encode()]


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a", "")], DOCS)
    assert search.ranked_search(none, spark.createDataFrame([(1, "a", 0)], ITEMS)).isEmpty()
    assert search.ranked_search(some, spark.createDataFrame([], ITEMS)).isEmpty()
