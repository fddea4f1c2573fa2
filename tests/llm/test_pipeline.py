"""The chain of stages: restarts, and odd rows in single stages. All texts are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_a_stopped_run_goes_on_after_its_last_whole_stage(spark, tmp_path, monkeypatch):
    spark.range(3).withColumnRenamed("id", "doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    calls = []

    def add(spark, docs, folder):
        calls.append("add")
        return docs.withColumn("doc_id", F.col("doc_id") + 10)

    def fail_once(spark, docs, folder):
        calls.append("fail")
        return docs.withColumn("doc_id", F.raise_error(F.lit("stopped")).cast("long")) if calls.count("fail") == 1 else docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("add", add), ("fail", fail_once)])
    work = str(tmp_path / "work")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), work)
    for _ in range(2):
        assert sorted(row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path), work).collect()) == [10, 11, 12]
    assert calls == ["add", "fail", "fail"]


def test_stages_take_odd_rows(spark):
    line = "one two three four five six seven eight nine ten"
    rows = [(1, None, "en", None, None), (2, "", None, "a", 0), (3, f"{line}\nother", "en", "a", 60), (4, line, "en", "a", 50), (5, f"own words\n{line} more", "en", "b", 70)]
    docs = spark.createDataFrame(rows, SCHEMA)
    cleaned = corpus_pipeline.no_repeated_lines(spark, docs, "")
    assert cleaned.columns == docs.columns
    assert {row.doc_id: (row.text, row.n_chars) for row in cleaned.collect()} == {1: (None, None), 2: ("", 0), 3: (f"{line}\nother", 54), 4: ("", 0), 5: ("own words", 9)}
    assert {row.doc_id for row in corpus_pipeline.no_near_duplicates(spark, docs.union(docs.where("doc_id = 4")), "").collect()} >= {1, 3, 4}
    assert corpus_pipeline.mixed_sources(spark, docs, "").columns == docs.columns
    empty = docs.limit(0)
    for stage in (corpus_pipeline.known_language, corpus_pipeline.no_repeated_lines, corpus_pipeline.no_near_duplicates, corpus_pipeline.mixed_sources):
        assert stage(spark, empty, "").isEmpty()


def test_the_language_of_a_text_is_judged_once(spark):
    rows = spark.createDataFrame([(1, "one text", "en", "a", 8), (2, "ein Text", "de", "a", 8)], SCHEMA)
    plan = corpus_pipeline.known_language(spark, rows, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
