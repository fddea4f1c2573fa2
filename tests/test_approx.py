"""Approximate jobs against exact answers: distinct keys within 5%, quantiles within rank bounds."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from stocklens.plans import jobs


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_approx_distinct_keys_within_five_percent(spark, data_dir, copy):
    folder = os.path.join(data_dir, copy)
    exact = dict(((r, k), n) for r, k, n in duckdb.sql(
        f"SELECT run_id, kind, count(DISTINCT key) FROM read_parquet('{folder}/captures.parquet') GROUP BY ALL"
    ).fetchall())
    got = {(r.run_id, r.kind): r.approx_keys for r in jobs.approx_distinct_keys(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_approx_price_quantiles_within_rank_bounds(spark, data_dir, copy):
    folder = os.path.join(data_dir, copy)
    prices = {}
    for r in jobs.price_history(spark, folder).filter("sale_price IS NOT NULL").collect():
        prices.setdefault(r.run_id, []).append(float(r.sale_price))
    got = {r.run_id: r for r in jobs.approx_price_quantiles(spark, folder).collect()}
    assert set(got) == set(prices)
    for run, values in prices.items():
        values.sort()
        n = len(values)
        assert got[run].n == n
        slack = math.ceil(0.01 * n)
        for q, value in ((0.5, got[run].p50), (0.9, got[run].p90)):
            target = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert value in allowed
