"""Streaming jobs equal their batch counterparts after out-of-order arrival, repeats and a restart."""

from __future__ import annotations

import os
from datetime import timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stocklens.operators.captures import latest_captures
from stocklens.plans import jobs
from stocklens.schemas import CAPTURES, CODE_SHEET
from stocklens.sources.tables import read_table
from stocklens.streaming import source
from stocklens.streaming.hourly import read_hourly_table, refresh_hourly_health
from stocklens.streaming.latest import read_latest_table, refresh_latest_captures
from stocklens.streaming.refresh import read_report, read_store, refresh_report
from stocklens.streaming.source import capture_stream


def _land(folder: str, landing: str, parts: range, n_parts: int) -> None:
    """Write the captures in arrival order, split into ``n_parts`` files; land ``parts`` of them."""
    caps = pq.read_table(os.path.join(folder, "captures.parquet"))
    caps = caps.sort_by([("ingested_at", "ascending"), ("capture_id", "ascending")])
    for i in parts:
        chunk = caps.take(pa.array(range(i, caps.num_rows, n_parts)))
        pq.write_table(chunk, os.path.join(landing, f"captures-{i:03d}.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def landing(tmp_path):
    path = tmp_path / "landing"
    path.mkdir()
    return str(path)


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_latest_captures_stream_equals_batch(spark, data_dir, landing, tmp_path, copy):
    folder = os.path.join(data_dir, copy)
    state = str(tmp_path / "state")
    _land(folder, landing, range(0, 3), 6)
    refresh_latest_captures(spark, capture_stream(spark, landing, max_files_per_trigger=1), state)
    _land(folder, landing, range(3, 6), 6)
    table = refresh_latest_captures(spark, capture_stream(spark, landing, max_files_per_trigger=2), state)
    want = latest_captures(read_table(spark, folder, "captures"))
    assert _rows(read_latest_table(spark, table)) == _rows(want.select(*read_latest_table(spark, table).columns))


@pytest.mark.parametrize("horizon", [None, "3650 days"])
def test_hourly_stream_counts_late_rows_once(spark, data_dir, landing, tmp_path, horizon):
    # A horizon wider than any gap between copies must give the same exact counts.
    folder = os.path.join(data_dir, "odd")
    state = str(tmp_path / "state")
    _land(folder, landing, range(0, 4), 8)
    refresh_hourly_health(spark, capture_stream(spark, landing, max_files_per_trigger=1), state, horizon)
    _land(folder, landing, range(4, 8), 8)
    table = refresh_hourly_health(spark, capture_stream(spark, landing, max_files_per_trigger=3), state, horizon)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    want = con.execute(f"""
        WITH c AS (SELECT DISTINCT capture_id, kind, status, fetched_at
                   FROM read_parquet('{folder}/captures.parquet'))
        SELECT date_trunc('hour', fetched_at) AS window_start, kind, count(*),
               count(*) FILTER (WHERE status = 200), count(*) FILTER (WHERE status IS NULL OR status <> 200)
        FROM c GROUP BY ALL""").fetchall()
    want = sorted(((w.astimezone(timezone.utc).replace(tzinfo=None), k, a, b, c) for w, k, a, b, c in want), key=repr)
    got = sorted(((r.window_start, r.kind, r.n_attempts, r.n_ok, r.n_failed)
                  for r in read_hourly_table(spark, table).collect()), key=repr)
    assert got == want


def test_report_refresh_stream_equals_batch_report(spark, data_dir, landing, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    state = str(tmp_path / "state")
    sheet = read_table(spark, folder, "code_sheet")
    _land(folder, landing, range(0, 2), 5)
    refresh_report(spark, capture_stream(spark, landing, max_files_per_trigger=1), sheet, state)
    _land(folder, landing, range(2, 5), 5)
    table = refresh_report(spark, capture_stream(spark, landing, max_files_per_trigger=2), sheet, state)
    want = jobs.product_report(spark, folder)
    got = read_report(spark, table).select(*want.columns)
    assert _rows(got) == _rows(want)


def test_capture_files_keep_declared_schema(spark, landing, data_dir):
    _land(os.path.join(data_dir, "sf0.001"), landing, range(0, 1), 1)
    assert capture_stream(spark, landing).schema == CAPTURES


def test_streams_over_an_empty_source_give_empty_tables(spark, landing, tmp_path):
    latest = refresh_latest_captures(spark, capture_stream(spark, landing), str(tmp_path / "latest"))
    hourly = refresh_hourly_health(spark, capture_stream(spark, landing), str(tmp_path / "hourly"))
    assert read_latest_table(spark, latest).count() == 0
    assert read_hourly_table(spark, hourly).columns == ["window_start", "kind", "n_attempts", "n_ok", "n_failed"]
    assert read_hourly_table(spark, hourly).count() == 0
    sheet = spark.createDataFrame([(1, "stock_codes_1.xlsx", 2, "100.00.001")], CODE_SHEET)
    report = read_report(spark, refresh_report(spark, capture_stream(spark, landing), sheet, str(tmp_path / "report")))
    assert report.count() == 0 and "outcome" in report.columns and "stock_code" in report.columns


def test_refresh_reads_only_the_runs_it_was_asked_for(spark, tmp_path):
    store = str(tmp_path / "store")
    facts = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "capture_id string, run_id long")
    facts.write.partitionBy("run_id").parquet(f"{store}/batch_id=0/write_id=x")
    read = read_store(spark, store, facts.schema, spark.createDataFrame([(2,)], "run_id long"))
    assert [tuple(row) for row in read.select("capture_id", "run_id").collect()] == [("b", 2)]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "run_id" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_batches_merge_into_snapshots(spark, data_dir, landing, tmp_path, monkeypatch):
    monkeypatch.setattr(source, "MERGE_EVERY", 2)
    folder = os.path.join(data_dir, "sf0.001")
    for start in (0, 3, 5):  # three batches, two, and one that stays beside the snapshot
        _land(folder, landing, range(start, min(start + 3, 6) if start != 3 else 5), 6)
        stream = capture_stream(spark, landing, max_files_per_trigger=1)
        latest = refresh_latest_captures(spark, stream, str(tmp_path / "latest"))
        hourly = refresh_hourly_health(spark, stream, str(tmp_path / "hourly"))
    for table in (latest, hourly):
        left = source.read_batches(spark, table).where("write_id is not null").select("batch_id").distinct()
        assert [row.batch_id for row in left.collect()] == [5]
    want = latest_captures(read_table(spark, folder, "captures"))
    assert _rows(read_latest_table(spark, latest)) == _rows(want.select(*read_latest_table(spark, latest).columns))
    counted = read_hourly_table(spark, hourly).agg({"n_attempts": "sum"}).first()[0]
    assert counted == read_table(spark, folder, "captures").select("capture_id").distinct().count()


def test_a_half_written_report_version_is_ignored(spark, data_dir, landing, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    _land(folder, landing, range(0, 1), 1)
    table = refresh_report(spark, capture_stream(spark, landing), read_table(spark, folder, "code_sheet"), str(tmp_path / "state"))
    whole = _rows(read_report(spark, table))
    spark.read.parquet(table).limit(1).drop("version").write.partitionBy("run_id").parquet(f"{table}/version=999999999999-x")
    assert whole and _rows(read_report(spark, table)) == whole
