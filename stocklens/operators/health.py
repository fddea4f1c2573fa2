"""Fetch health and data quality of the capture history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions import normalize_sku
from stocklens.operators.captures import distinct_captures
from stocklens.operators.extract import component_stock, search_existence, search_min_qty
from stocklens.operators.stock import stock_columns
from stocklens.profile import DEFAULT_PROFILE, SiteProfile

KINDS = ("detail", "search", "component")


def fetch_health(captures: DataFrame) -> DataFrame:
    """Per run and page kind: attempts that succeeded, got an HTTP error or failed in transport.

    Columns: run_id, kind, n_attempts, n_ok, n_http_error, n_transport_error.
    """
    rows = distinct_captures(captures, ["capture_id", "run_id", "kind", "status"])
    return rows.groupBy("run_id", "kind").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == 200).alias("n_ok"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("n_http_error"),
        F.count_if(F.col("status").isNull()).alias("n_transport_error"))


def retry_outcomes(chosen: DataFrame) -> DataFrame:
    """Per run, product pages that succeeded at the first, second or third attempt, or never.

    ``chosen`` is the output of :func:`stocklens.operators.captures.chosen_attempts`.
    Columns: run_id, ok_first, ok_second, ok_third, failed.
    """
    detail = chosen.filter(F.col("kind") == "detail")
    return detail.groupBy("run_id").agg(
        F.count_if(F.col("ok") & (F.col("attempt") == 1)).alias("ok_first"),
        F.count_if(F.col("ok") & (F.col("attempt") == 2)).alias("ok_second"),
        F.count_if(F.col("ok") & (F.col("attempt") == 3)).alias("ok_third"),
        F.count_if(~F.col("ok")).alias("failed"))


def late_captures(captures: DataFrame, threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    """Captures that reached the table more than ``threshold`` after they were fetched.

    Columns: capture_id, run_id, kind, key, fetched_at, ingested_at, delay_seconds.
    """
    rows = distinct_captures(captures, ["capture_id", "run_id", "kind", "key", "fetched_at", "ingested_at"])
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("fetched_at")
    late = rows.filter(delay_us > F.lit(int(threshold / timedelta(microseconds=1))))
    return late.select("capture_id", "run_id", "kind", "key", "fetched_at", "ingested_at",
                       F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))


def duplicate_deliveries(captures: DataFrame) -> DataFrame:
    """Capture ids delivered more than once. Columns: capture_id, n_copies."""
    counted = captures.groupBy("capture_id").agg(F.count(F.lit(1)).alias("n_copies"))
    return counted.filter(F.col("n_copies") >= 2)


def run_code_coverage(code_sheet: DataFrame, captures: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, the share of distinct input codes whose product page it requested at all.

    Columns: run_id, n_codes, n_fetched, share.
    """
    codes = code_sheet.filter(F.col("stock_code").isNotNull()).select("stock_code").distinct()
    n_codes = codes.select(F.count(F.lit(1))).scalar()
    fetched_keys = captures.filter(F.col("kind") == "detail").select("run_id", F.col("key").alias("sku")).distinct()
    fetched = codes.withColumn("sku", normalize_sku("stock_code")).join(fetched_keys, "sku").groupBy(
        "run_id").agg(F.count(F.lit(1)).alias("n_fetched"))
    per_run = runs.select("run_id").join(fetched, "run_id", "left").withColumn("n_codes", n_codes)
    return per_run.select(
        "run_id", F.col("n_codes").cast("bigint").alias("n_codes"),
        F.coalesce(F.col("n_fetched"), F.lit(0)).cast("bigint").alias("n_fetched"),
        F.when(F.col("n_codes") > 0, F.coalesce(F.col("n_fetched"), F.lit(0)) / F.col("n_codes")).alias("share"))


def capture_coverage(captures: DataFrame) -> DataFrame:
    """Each page key's capture history: first and last fetch, runs, attempts and successes.

    Columns: kind, key, first_fetch, last_fetch, n_runs, n_attempts, n_ok.
    """
    rows = distinct_captures(captures, ["capture_id", "run_id", "kind", "key", "status", "fetched_at"])
    return rows.groupBy("kind", "key").agg(
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"),
        F.count_distinct("run_id").alias("n_runs"), F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == 200).alias("n_ok"))


def approx_distinct_keys(captures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run and page kind, an estimate of distinct keys (HyperLogLog++, ``rsd`` error).

    Repeated rows do not change a distinct count, so no removal of copies is needed, and the
    sketch merges partially inside each task.
    Columns: run_id, kind, approx_keys.
    """
    return captures.groupBy("run_id", "kind").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys"))


def approx_price_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per run, the median and 90th percentile of sale prices (approximate, rank-bounded).

    Columns: run_id, n, p50, p90.
    """
    priced = history.filter(F.col("sale_price").isNotNull()).withColumn("p", F.col("sale_price").cast("double"))
    q = F.percentile_approx("p", [0.5, 0.9], accuracy)
    grouped = priced.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return grouped.select("run_id", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"))


def capture_rule() -> Column:
    """The first capture schema rule a row breaks, null when it breaks none.

    Rules in order: kind not a known page kind (``bad_kind``); attempt missing or below 1
    (``bad_attempt``); status and error both missing or both present (``bad_status``); a 200
    without a body (``empty_body``); arrival before fetch (``bad_time``).
    """
    return (F.when(F.col("kind").isNull() | ~F.col("kind").isin(*KINDS), F.lit("bad_kind"))
            .when(F.col("attempt").isNull() | (F.col("attempt") < 1), F.lit("bad_attempt"))
            .when(F.col("status").isNull() == F.col("error").isNull(), F.lit("bad_status"))
            .when((F.col("status") == 200) & F.col("body").isNull(), F.lit("empty_body"))
            .when(F.col("ingested_at") < F.col("fetched_at"), F.lit("bad_time")))


def capture_problems(captures: DataFrame) -> DataFrame:
    """Distinct captures, every column kept, with ``reason``: the first rule broken or null.

    Repeated deliveries are identical rows, so one shuffle by capture_id removes them; this
    is the table that a clean copy of the captures is written from.
    """
    return captures.dropDuplicates(["capture_id"]).withColumn("reason", capture_rule())


def capture_validation(captures: DataFrame) -> DataFrame:
    """Captures that break a schema rule, with the reason. Columns: capture_id, run_id, reason.

    The rule is evaluated on each delivered row (copies are identical, so they agree) and only
    failing rows' ids are de-duplicated, so page bodies never enter a shuffle.
    """
    failing = captures.select("capture_id", "run_id", capture_rule().alias("reason"))
    return failing.filter(F.col("reason").isNotNull()).distinct()


def component_usage(edges: DataFrame) -> DataFrame:
    """How many bundles list each component. Columns: component_sku, n_bundles, n_edges."""
    return edges.groupBy("component_sku").agg(
        F.count_distinct("parent_sku").alias("n_bundles"), F.count(F.lit(1)).alias("n_edges"))


def component_fetch_waste(captures: DataFrame) -> DataFrame:
    """Per run, component fetches that repeated a key already fetched in the run.

    Counting per (run, key) first keeps a hot component to one row per task before the
    shuffle. Columns: run_id, n_fetches, n_keys, n_repeated, top_key, top_count.
    """
    rows = distinct_captures(captures.filter(F.col("kind") == "component"), ["capture_id", "run_id", "key"])
    per_key = rows.groupBy("run_id", "key").agg(F.count(F.lit(1)).alias("n"))
    # The most fetched key: largest count, ties to the smallest key, as the minimum of (-n, key).
    per_run = per_key.groupBy("run_id").agg(
        F.sum("n").alias("n_fetches"), F.count(F.lit(1)).alias("n_keys"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("key").alias("key"))).alias("t"))
    return per_run.select(
        "run_id", F.col("n_fetches").cast("bigint").alias("n_fetches"), F.col("n_keys").cast("bigint").alias("n_keys"),
        (F.col("n_fetches") - F.col("n_keys")).cast("bigint").alias("n_repeated"),
        F.col("t.key").alias("top_key"), (-F.col("t.neg_n")).cast("bigint").alias("top_count"))


def stock_status_vocabulary(resolved: DataFrame) -> DataFrame:
    """Distinct stock status texts with how many captures and SKUs show each.

    Columns: stock_status, n_captures, n_skus.
    """
    return resolved.groupBy("stock_status").agg(
        F.count(F.lit(1)).alias("n_captures"), F.count_distinct("sku").alias("n_skus"))


def search_failure_streaks(code_sheet: DataFrame, chosen: DataFrame) -> DataFrame:
    """Input codes whose search page failed in each of their most recent runs.

    ``chosen`` is the output of :func:`stocklens.operators.captures.chosen_attempts` with fetch
    times. A code's runs are those with a chosen search attempt for it, ordered by that
    attempt's fetch time, then run id; its streak is the number of runs after its last
    successful search (all of them if it never succeeded). Codes with a streak of at least
    one give a row. The window holds one code's runs, so it is bounded by the run count.
    Columns: stock_code, n_failed_runs, last_failed_run, last_ok_run.
    """
    codes = code_sheet.filter(F.col("stock_code").isNotNull()).select("stock_code").distinct()
    searched = chosen.filter(F.col("kind") == "search").select(
        F.col("key").alias("stock_code"), "run_id", "fetched_at", "ok")
    rows = codes.join(searched, "stock_code")
    order = F.struct("fetched_at", "run_id")
    last_ok = F.max(F.when(F.col("ok"), order)).over(Window.partitionBy("stock_code"))
    marked = rows.select("*", last_ok.alias("last_ok"))
    after = marked.filter(~F.col("ok") & (F.col("last_ok").isNull() | (order > F.col("last_ok"))))
    streaks = after.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_failed_runs"),
        F.max(order).getField("run_id").alias("last_failed_run"),
        F.first("last_ok").getField("run_id").alias("last_ok_run"))
    return streaks.select("stock_code", "n_failed_runs", "last_failed_run", "last_ok_run")


def page_layout_drift(captures: DataFrame, details: DataFrame, searches: DataFrame, components: DataFrame,
                      profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """How often the page elements behind the report were found in each run, beside the run before.

    A share that falls from one run to the next tells that the supplier changed its pages. Elements: ``prices``
    (three on a product page), ``stock`` (a status on a single product's page), ``components`` (on a bundle's page),
    ``min_qty`` (on the search page of a code that exists) and ``component_stock`` (an amount on a component page).
    Columns: run_id, element, n_pages, n_found, share, previous_share.
    """
    def element(name: str, counts: Column, found: Column) -> Column:
        return F.when(counts, F.struct(F.lit(name).alias("element"), F.coalesce(found, F.lit(False)).alias("found")))

    bundle = F.coalesce(F.col("page.is_bundle"), F.lit(False))
    on_details = details.select("run_id", F.explode(F.array_compact(F.array(
        element("prices", F.lit(True), F.size("page.prices") >= 3),
        element("stock", ~bundle, stock_columns(profile)[0] != profile.no_stock_info),
        element("components", bundle, F.exists("page.bom_cells", lambda cell: cell["link"].isNotNull()))))).alias("e"))
    exists = search_existence(searches, profile).filter("exists").select("capture_id")
    on_searches = search_min_qty(searches).join(exists, "capture_id").select(
        "run_id", element("min_qty", F.lit(True), F.col("min_qty_text").isNotNull()).alias("e"))
    on_components = component_stock(components.filter(F.col("status") == 200), profile).select(
        "run_id", element("component_stock", F.lit(True), F.col("stock") > 0).alias("e"))
    pages = on_details.unionByName(on_searches).unionByName(on_components)
    counts = pages.groupBy("run_id", F.col("e.element").alias("element")).agg(
        F.count("*").alias("n_pages"), F.count_if("e.found").alias("n_found"))
    started = captures.groupBy("run_id").agg(F.min("fetched_at").alias("started"))
    shares = counts.join(started, "run_id").withColumn("share", F.col("n_found") / F.col("n_pages"))
    before = F.lag("share").over(Window.partitionBy("element").orderBy("started", "run_id"))
    return shares.select("run_id", "element", "n_pages", "n_found", "share", before.alias("previous_share"))
