"""Requests a run still needs, and stock over time, against hand-written answers on made-up rows."""

from __future__ import annotations

from datetime import datetime

from stocklens.operators.codes import component_requests, resume_requests
from stocklens.operators.history import component_stock_history, stock_runout


def day(n):
    return datetime(2026, 1, n)


def test_components_are_requested_once_per_run(spark):
    edges = spark.createDataFrame([(1, "a", "x"), (1, "b", "x"), (1, "b", "x"), (1, "b", "y"), (2, "a", "x")],
                                  "run_id long, parent_sku string, component_sku string")
    rows = component_requests(edges, base="https://shop").collect()
    assert {(r.run_id, r.key, r.n_bundles) for r in rows} == {(1, "x", 2), (1, "y", 1), (2, "x", 1)}
    assert len(rows) == 3 and {r.url for r in rows if r.key == "y"} == {
        "https://shop/pds?SKU=y&ProductQuantity=20000&SynchronizationAjaxToken=1"}


def test_only_pages_without_a_good_capture_are_requested_again(spark):
    requests = spark.createDataFrame([("detail", key, key) for key in "abc"], "kind string, key string, url string")
    captures = spark.createDataFrame([(1, "detail", "a", 500), (2, "detail", "a", 200), (3, "detail", "b", None),
                                      (3, "detail", "b", None), (4, "search", "c", 200)],
                                     "capture_id long, kind string, key string, status int")
    assert {(r.key, r.n_attempts) for r in resume_requests(requests, captures).collect()} == {("b", 1), ("c", 0)}


def test_stock_runout_counts_falls_only(spark):
    rows = [(i, run, sku, day(run), amount, bundle) for i, (run, sku, amount, bundle) in enumerate([
        (1, "a", 10, False), (2, "a", 4, False), (3, "a", None, False), (4, "a", 20, False), (5, "a", 14, False),
        (1, "up", 1, False), (2, "up", 5, False), (1, "set", 9, True), (2, "set", 1, True), (1, "once", 3, False)])]
    resolved = spark.createDataFrame(rows, "capture_id long, run_id long, sku string, fetched_at timestamp, stock_amount long, is_bundle boolean")
    [row] = stock_runout(resolved).collect()
    assert (row.sku, row.stock_amount, row.daily_use) == ("a", 14, 3.0) and abs(row.days_left - 14 / 3) < 1e-9


def test_component_history_takes_the_newest_capture(spark):
    stock = spark.createDataFrame([(1, 1, "x", day(1), 5), (2, 1, "x", day(2), None), (3, 2, "x", day(3), 7)],
                                  "capture_id long, run_id long, sku string, fetched_at timestamp, stock long")
    limits = spark.createDataFrame([(2, "a", "x"), (2, "a", "x"), (2, "b", "x")], "run_id long, sku string, component_sku string")
    rows = component_stock_history(stock, limits).collect()
    assert {(r.run_id, r.stock, r.n_limited) for r in rows} == {(1, None, 0), (2, 7, 2)}
