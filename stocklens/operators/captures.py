"""Capture-level reductions: copies removed, the attempt that counts, the newest capture.

All of them are grouped aggregates with map-side partial aggregation, so a page key that is
fetched very often (a component shared by many bundles) is reduced inside each task before
any shuffle, and no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPTURE_META = ["capture_id", "run_id", "kind", "key", "url", "attempt", "status", "error",
                "fetched_at", "ingested_at"]


def distinct_captures(captures: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Captures with repeated deliveries (same capture_id) counted once.

    Rows that share a capture_id are identical copies, so removing copies is a ``distinct``
    over the chosen columns: a hash aggregate whose map side already drops the copies inside
    each task. Only ``columns`` (by default every column but the body) are carried through
    the exchange.
    """
    cols = columns or CAPTURE_META
    if "capture_id" not in cols:
        cols = ["capture_id", *cols]
    return captures.select(*cols).distinct()


def chosen_attempts(captures: DataFrame, max_attempts: int = 3,
                    with_fetched_at: bool = False) -> DataFrame:
    """For each (run_id, kind, key), the attempt whose response counts.

    The first status-200 attempt within ``max_attempts`` (ties: earliest fetched_at, then
    smallest capture_id) if there is one, else the last failed attempt (ties: latest
    fetched_at, then largest capture_id).

    Columns: run_id, kind, key, capture_id, attempt, status, ok, n_attempts, and the chosen
    capture's fetched_at when ``with_fetched_at`` is set.
    """
    rows = distinct_captures(
        captures.filter(F.col("attempt") <= max_attempts),
        ["capture_id", "run_id", "kind", "key", "attempt", "status", "fetched_at"])
    ok = F.col("status") == 200
    first_ok = F.min(F.when(ok, F.struct("attempt", "fetched_at", "capture_id", "status")))
    last_try = F.max(F.struct("attempt", "fetched_at", "capture_id", "status"))
    grouped = rows.groupBy("run_id", "kind", "key").agg(
        first_ok.alias("first_ok"), last_try.alias("last_try"),
        F.count(F.lit(1)).alias("n_attempts"))
    pick = F.coalesce(F.col("first_ok"), F.col("last_try"))
    return grouped.select(
        "run_id", "kind", "key",
        pick.getField("capture_id").alias("capture_id"),
        pick.getField("attempt").alias("attempt"),
        pick.getField("status").alias("status"),
        F.col("first_ok").isNotNull().alias("ok"),
        "n_attempts",
        *([pick.getField("fetched_at").alias("fetched_at")] if with_fetched_at else []))


def latest_captures(captures: DataFrame) -> DataFrame:
    """Per (kind, key): the newest capture, and the newest status-200 capture.

    Newest means latest fetched_at, ties by largest capture_id; arrival time plays no part.
    Taking a maximum is idempotent, so repeated deliveries need no separate removal.

    Columns: kind, key, capture_id, run_id, status, fetched_at, last_ok_capture_id, last_ok_at.
    """
    newest = F.max(F.struct("fetched_at", "capture_id", "run_id", "status"))
    newest_ok = F.max(F.when(F.col("status") == 200, F.struct("fetched_at", "capture_id")))
    grouped = captures.groupBy("kind", "key").agg(newest.alias("n"), newest_ok.alias("o"))
    return grouped.select(
        "kind", "key",
        F.col("n.capture_id").alias("capture_id"),
        F.col("n.run_id").alias("run_id"),
        F.col("n.status").alias("status"),
        F.col("n.fetched_at").alias("fetched_at"),
        F.col("o.capture_id").alias("last_ok_capture_id"),
        F.col("o.fetched_at").alias("last_ok_at"))


def newest_per(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple, with its ``payload``.

    Expressed as ``max(struct(order..., payload...))`` so that it aggregates partially.
    """
    pick = F.max(F.struct(*order, *payload)).alias("_pick")
    grouped = df.groupBy(*keys).agg(pick)
    return grouped.select(*keys, *[F.col("_pick").getField(c).alias(c) for c in order + payload
                                   if c not in keys])
