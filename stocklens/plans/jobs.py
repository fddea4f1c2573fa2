"""One job per result: ``job(spark, folder) -> DataFrame`` over the tables stored in ``folder``.

Each job reads whole tables and returns a lazy DataFrame; nothing is collected. Parameters
that a job needs (a run, a brand, a reference time) default to values derived from the data
by Spark, as scalar subqueries, so the jobs run unchanged on any copy of the tables.
"""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators import captures as cap
from stocklens.operators import catalog as cat
from stocklens.operators import codes
from stocklens.operators import extract as ex
from stocklens.operators import health
from stocklens.operators import history
from stocklens.operators import replenish
from stocklens.operators import report as rep
from stocklens.operators import runs
from stocklens.operators import stock
from stocklens.operators.html import Field, extract_fields
from stocklens.operators.pages import parsed_pages, spread_for_parsing
from stocklens.plans.inputs import Inputs
from stocklens.session import state_path
from stocklens.sources.sinks import export_report, new_batch_id, read_report_export, write_checked, write_code_sheet
from stocklens.sources.workbook import read_code_workbooks
from stocklens.streaming.hourly import read_hourly_table, refresh_hourly_health
from stocklens.streaming.latest import read_latest_table, refresh_latest_captures
from stocklens.streaming.refresh import read_report, refresh_report
from stocklens.streaming.source import capture_stream

DEFAULT_TTL = timedelta(days=7)
DEFAULT_MARGIN = timedelta(days=1)


# --- captures -------------------------------------------------------------------------------

CHOSEN_COLUMNS = ["run_id", "kind", "key", "capture_id", "attempt", "status", "ok", "n_attempts"]


def chosen_attempts(spark: SparkSession, folder: str, max_attempts: int = 3) -> DataFrame:
    """The attempt that counts for each page fetched in a run."""
    i = Inputs(spark, folder)
    chosen = i.chosen if max_attempts == 3 else cap.chosen_attempts(i.captures, max_attempts)
    return chosen.select(*CHOSEN_COLUMNS)


def latest_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The newest capture and newest successful capture per page kind and key."""
    return cap.latest_captures(Inputs(spark, folder).captures)


# --- extraction -----------------------------------------------------------------------------

def detail_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Net, sale and retail prices of every successful product page."""
    prices = ex.detail_prices(Inputs(spark, folder).details)
    return prices.select("capture_id", "run_id", "sku", "net_price", "sale_price", "retail_price", "n_spans")


def stock_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stock table rows of every successful product page."""
    return ex.stock_rows(Inputs(spark, folder).details)


def search_min_qty(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum order quantity of every successful search page."""
    return ex.search_min_qty(Inputs(spark, folder).searches)


def search_existence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the supplier carries the code of every successful search page."""
    return ex.search_existence(Inputs(spark, folder).searches)


def bundle_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Bundle or single product, for every successful product page."""
    return ex.bundle_flags(Inputs(spark, folder).details)


def bom_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Bills of materials listed on successful product pages."""
    return ex.bom_edges(Inputs(spark, folder).details)


def component_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock of each captured component page: a number, zero or unknown."""
    return ex.component_stock(Inputs(spark, folder).components)


def extract_fields_job(spark: SparkSession, folder: str, fields: tuple[Field, ...] | None = None,
                       kind: str = "detail") -> DataFrame:
    """Configured fields of successful captured pages of one kind, one row per capture.

    By default the product page title, the displayed product code and the number of price
    spans are extracted: a field set other than the one the report uses.
    """
    spec = fields or (
        Field("title", "text", "h1.product-title"),
        Field("code_line", "text", "p.sku"),
        Field("price_spans", "count", "span.price"),
        Field("related_codes", "texts", "ul.related a"),
        Field("has_stock_table", "exists", "table.productDataTable"),
    )
    rows = Inputs(spark, folder).captures.filter((F.col("kind") == kind) & (F.col("status") == 200))
    rows = rows.select("capture_id", "run_id", "key", "body")
    parsed = extract_fields(spread_for_parsing(rows), spec, out_col="fields").dropDuplicates(["capture_id"])
    return parsed.select("capture_id", "run_id", "key", "fields.*")


# --- stock ----------------------------------------------------------------------------------

def resolved_stock(spark: SparkSession, folder: str) -> DataFrame:
    """One stock status and amount per successful product page."""
    return stock.resolved_stock(Inputs(spark, folder).details).drop("fetched_at")


def component_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """BOM edges with their component's stock in the same run."""
    i = Inputs(spark, folder)
    return stock.component_lookup(i.details, i.components).select(
        "capture_id", "pos", "component_sku", "component_capture_id", "stock")


def bundle_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock of each captured bundle from its components."""
    i = Inputs(spark, folder)
    return stock.bundle_stock(i.details, i.components)


def bundle_overstatement(spark: SparkSession, folder: str) -> DataFrame:
    """Bundles whose reported stock rests on only some of their components."""
    i = Inputs(spark, folder)
    return stock.bundle_overstatement(stock.bundle_stock(i.details, i.components))


def bundle_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """The component that limits each bundle's stock."""
    i = Inputs(spark, folder)
    return stock.bundle_bottlenecks(i.details, i.components)


def bundle_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """How many complete bundles the component stock suffices for."""
    i = Inputs(spark, folder)
    return stock.bundle_capacity(i.details, i.components)


def current_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Each SKU's stock from its newest successful product page."""
    i = Inputs(spark, folder)
    return stock.current_stock_from_facts(i.details, i.detail_facts)


def component_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How many bundles list each component."""
    return health.component_usage(ex.bom_edges(Inputs(spark, folder).details))


def stock_status_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier's stock status texts and how often each occurs."""
    return health.stock_status_vocabulary(stock.resolved_stock(Inputs(spark, folder).details))


# --- code sheet -----------------------------------------------------------------------------

def code_sheet_intake(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered input codes of a report run."""
    return Inputs(spark, folder).intake


def code_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier SKU of each input code."""
    return codes.code_keys(Inputs(spark, folder).code_sheet)


def fetch_requests(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The distinct product and search page requests for all input codes."""
    return codes.fetch_requests(Inputs(spark, folder).code_sheet, base=base)


def component_requests(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Each run's component page requests, every component once."""
    return codes.component_requests(ex.bom_edges(Inputs(spark, folder).details.filter("page.is_bundle")), base=base)


def resume_requests(spark: SparkSession, folder: str, run_id: int | None = None, base: str | None = None) -> DataFrame:
    """The page requests that a run (by default the one started last) still needs."""
    i = Inputs(spark, folder)
    run = F.lit(run_id) if run_id is not None else i.report_runs.select(
        F.max_by("run_id", F.struct("started_at", "run_id"))).scalar()
    captures = i.captures.filter(F.col("run_id") == run)
    # Other runs' pages and other kinds of pages play no part, so they aren't parsed.
    bundles = parsed_pages(captures, "detail", i.profile).filter("page.is_bundle")
    components = codes.component_requests(ex.bom_edges(bundles), base=base).select("kind", "key", "url")
    requests = codes.fetch_requests(i.code_sheet, base=base).unionByName(components)
    return codes.resume_requests(requests, captures)


def due_for_refresh(spark: SparkSession, folder: str, as_of: datetime | Column | None = None,
                    ttl: timedelta = DEFAULT_TTL, margin: timedelta = DEFAULT_MARGIN) -> DataFrame:
    """Input codes whose product page is missing or older than ``ttl - margin`` at ``as_of``.

    ``as_of`` defaults to the newest fetch time in the captures.
    """
    i = Inputs(spark, folder)
    when = as_of if as_of is not None else i.captures.select(F.max("fetched_at")).scalar()
    return codes.due_for_refresh(i.code_sheet, i.captures, when, ttl, margin)


def sheet_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Input codes listed more than once."""
    return codes.sheet_duplicates(Inputs(spark, folder).code_sheet)


def code_format_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Code sheet rows whose code is missing or malformed, with the reason.

    Every sheet row is written once to the checked table ``<out_dir>/code_sheet_checked``
    (by default below the session's checkpoint folder): well-formed rows to its clean
    partition, rejected rows with their reason to its quarantine partition, one batch per
    call. The rejected rows are returned, by the same rules.
    """
    sheet = Inputs(spark, folder).code_sheet
    table = os.path.join(_out_dir(spark, "quality", folder, out_dir), "code_sheet_checked")
    write_checked(codes.checked_codes(sheet), table)
    return codes.code_format_audit(sheet)


def code_sheet_repair(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Input codes brought into the form that the supplier's search expects.

    Writes the repaired sheet, in input order, to ``<out_dir>/repaired`` (by default below the session's checkpoint
    folder) and the rows that can't be repaired to ``<out_dir>/rejected``, each call to new folders.
    """
    rows = codes.repaired_codes(Inputs(spark, folder).code_sheet)
    out, batch = _out_dir(spark, "code_sheet_repair", folder, out_dir), f"batch={new_batch_id()}"
    repaired = rows.filter(F.col("code").isNotNull()).select("row_id", "source_file", "row_no", F.col("code").alias("stock_code"))
    repaired.orderBy(*codes.INPUT_ORDER).write.parquet(os.path.join(out, "repaired", batch))
    rows.filter(F.col("code").isNull()).drop("code", "result").write.parquet(os.path.join(out, "rejected", batch))
    return rows.select("row_id", "stock_code", "code", "result")


def sheet_catalog_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Codes only in the code sheet or only in the shop catalog."""
    i = Inputs(spark, folder)
    return codes.sheet_catalog_reconciliation(i.code_sheet, cat.catalog_codes(i.catalog_pages))


# --- report ---------------------------------------------------------------------------------

def code_pages(spark: SparkSession, folder: str, run_id: int | Column | None = None) -> DataFrame:
    """Every input row with its counting product and search pages in one run.

    ``run_id`` defaults to the run that made the newest capture.
    """
    i = Inputs(spark, folder)
    run = run_id if run_id is not None else i.latest_run_id()
    pages = rep.code_pages(i.intake, i.captures, run, chosen=i.chosen)
    return pages.select("input_pos", "stock_code", "detail_capture_id", "detail_ok",
                        "search_capture_id", "search_ok")


def code_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the codes the supplier lists and those it does not carry."""
    i = Inputs(spark, folder)
    return rep.code_listing(i.code_sheet, i.captures, i.searches, chosen=i.chosen).drop("search_fetched_at")


def unlisted_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Codes not carried at the latest run that searched them successfully."""
    i = Inputs(spark, folder)
    return rep.unlisted_latest(rep.code_listing(i.code_sheet, i.captures, i.searches, chosen=i.chosen))


def min_order_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and code, the cost of a minimum order."""
    i = Inputs(spark, folder)
    values = rep.min_order_values(i.code_sheet, i.captures, i.details, i.searches, chosen=i.chosen)
    return values.drop("fetched_at")


def min_order_value_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of each code's minimum order value between consecutive runs, and their cause."""
    i = Inputs(spark, folder)
    return rep.min_order_value_changes(
        rep.min_order_values(i.code_sheet, i.captures, i.details, i.searches, chosen=i.chosen))


def _report(i: Inputs, run_id=None) -> DataFrame:
    return rep.product_report(i.intake, i.captures, i.details, i.searches, i.components, run_id,
                              chosen=i.chosen, facts=i.detail_facts)


REPORT_COLUMNS = ["run_id", "input_pos", "stock_code", "retail_price", "net_price", "sale_price",
                  "stock_status", "stock_amount", "min_qty", "min_order_value", "outcome",
                  "is_bundle", "unknown_components", "detail_capture_id", "search_capture_id"]


def product_report(spark: SparkSession, folder: str, run_id: int | Column | None = None) -> DataFrame:
    """The typed product report for every run (each run's requested input codes).

    With ``run_id`` it covers every input code for that run, marking those not requested.
    """
    return _report(Inputs(spark, folder), run_id).select(*REPORT_COLUMNS)


def product_report_compat(spark: SparkSession, folder: str, run_id: int | Column | None = None) -> DataFrame:
    """The product report in the original eight-column form."""
    return rep.product_report_compat(_report(Inputs(spark, folder), run_id))


def product_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of every input code of every run."""
    return rep.product_outcomes(_report(Inputs(spark, folder)))


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows per run and outcome."""
    return rep.outcome_counts(_report(Inputs(spark, folder)))


def single_product_lookup(spark: SparkSession, folder: str, stock_code: str | None = None) -> DataFrame:
    """Look up one code (or, by default, every input code) at its newest run."""
    i = Inputs(spark, folder)
    wanted = i.intake.select("stock_code")
    if stock_code is not None:
        wanted = wanted.filter(F.col("stock_code") == stock_code)
    return rep.single_product_lookup(wanted, i.captures, i.details, i.searches, i.components,
                                     chosen=i.chosen, facts=i.detail_facts)


def report_run_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in each input code's report row from run to run."""
    i = Inputs(spark, folder)
    fetched = i.chosen.filter(F.col("kind") == "detail").select("capture_id", "fetched_at")
    return history.report_run_diff(_report(i), fetched)


# --- history --------------------------------------------------------------------------------

def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each SKU's prices in every run that captured it."""
    return history.price_history(ex.detail_prices(Inputs(spark, folder).details))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of a SKU's sale price between consecutive runs."""
    return history.price_changes(history.price_history(ex.detail_prices(Inputs(spark, folder).details)))


def stockouts(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs whose stock fell from positive to zero between consecutive runs."""
    return history.stockouts(stock.resolved_stock(Inputs(spark, folder).details))


def stock_runout(spark: SparkSession, folder: str) -> DataFrame:
    """Days until each product's supplier stock runs out at its recent use."""
    return history.stock_runout(stock.resolved_stock(Inputs(spark, folder).details, with_bundle_flag=True))


def component_stock_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each component's stock per run and the number of bundles it limited."""
    i = Inputs(spark, folder)
    return history.component_stock_history(ex.component_stock(i.components), stock.bundle_bottlenecks(i.details, i.components))


def restocks(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs whose stock came back from zero to positive between consecutive runs."""
    return history.restocks(stock.resolved_stock(Inputs(spark, folder).details))


def brand_stock_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop brand, its listed codes in stock, out of stock or unknown at the supplier now."""
    i = Inputs(spark, folder)
    return history.brand_stock_summary(i.catalog_pages, stock.current_stock_from_facts(i.details, i.detail_facts))


def price_order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Product pages whose prices are out of the usual order."""
    return history.price_order_anomalies(ex.detail_prices(Inputs(spark, folder).details))


def shop_supplier_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's catalog price against the supplier's newest sale price."""
    i = Inputs(spark, folder)
    return history.shop_supplier_price_gap(i.catalog_pages, ex.detail_prices(i.details))


def shop_stock_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stock corrections for the shop: listed codes whose stock differs from the supplier's now."""
    i = Inputs(spark, folder)
    return replenish.shop_stock_feed(i.catalog_pages, stock.current_stock_from_facts(i.details, i.detail_facts))


def restock_order(spark: SparkSession, folder: str, target: int = replenish.DEFAULT_TARGET) -> DataFrame:
    """The order to the supplier that refills products of which the shop holds fewer than ``target``."""
    i = Inputs(spark, folder)
    current = stock.current_stock_from_facts(i.details, i.detail_facts)
    return replenish.restock_order(i.catalog_pages, current, ex.detail_prices(i.details), i.searches, target)


def shop_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each shop product and the time it was valid."""
    return history.shop_product_history(Inputs(spark, folder).catalog_pages)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of sale prices per run."""
    return health.approx_price_quantiles(history.price_history(ex.detail_prices(Inputs(spark, folder).details)))


# --- health ---------------------------------------------------------------------------------

def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch attempts per run and kind by success, HTTP error and transport error."""
    return health.fetch_health(Inputs(spark, folder).captures)


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Product pages per run by the attempt that succeeded."""
    return health.retry_outcomes(Inputs(spark, folder).chosen)


def search_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Input codes whose search failed in every one of their most recent runs."""
    i = Inputs(spark, folder)
    return health.search_failure_streaks(i.code_sheet, i.chosen)


def late_captures(spark: SparkSession, folder: str, threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    """Captures that arrived more than ``threshold`` after they were fetched."""
    return health.late_captures(Inputs(spark, folder).captures, threshold)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Capture rows delivered more than once."""
    return health.duplicate_deliveries(Inputs(spark, folder).captures)


def run_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of input codes whose product page each run requested."""
    i = Inputs(spark, folder)
    return health.run_code_coverage(i.code_sheet, i.captures, i.report_runs)


def capture_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Capture history per page kind and key."""
    return health.capture_coverage(Inputs(spark, folder).captures)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct keys fetched per run and kind."""
    return health.approx_distinct_keys(Inputs(spark, folder).captures)


def capture_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Capture rows that break the capture rules, with the reason.

    The distinct captures are written once to the checked table
    ``<out_dir>/captures_checked`` (by default below the session's checkpoint folder): valid
    captures to its clean partition, which later jobs can read instead of the raw table, and
    the others with their reason to its quarantine partition, one batch per call. The
    quarantined captures are returned as (capture_id, run_id, reason), by the same rules
    evaluated on the small columns only, so the bodies are read once, by the write.
    """
    captures = Inputs(spark, folder).captures
    table = os.path.join(_out_dir(spark, "quality", folder, out_dir), "captures_checked")
    write_checked(health.capture_problems(captures), table)
    return health.capture_validation(captures)


def page_layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Share of pages per run on which each element that the report needs was found."""
    i = Inputs(spark, folder)
    return health.page_layout_drift(i.captures, i.details, i.searches, i.components)


def component_fetch_waste(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated component fetches per run."""
    return health.component_fetch_waste(Inputs(spark, folder).captures)


# --- catalog --------------------------------------------------------------------------------

def page_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Pages planned per catalog scan from its size header."""
    return cat.page_plan(Inputs(spark, folder).catalog_pages)


def catalog_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Every SKU-bearing item of successful catalog responses."""
    return cat.catalog_skus(Inputs(spark, folder).catalog_pages)


def catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    """SKU items per brand and page, per brand and overall."""
    return cat.catalog_counts(Inputs(spark, folder).catalog_pages)


def catalog_failed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Failed catalog page requests and whether they were recovered."""
    return cat.catalog_failed_pages(Inputs(spark, folder).catalog_pages)


def catalog_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against received catalog size per brand."""
    return cat.catalog_count_mismatch(Inputs(spark, folder).catalog_pages)


def _export_brand(pages: DataFrame) -> Column:
    """The brand with the most successful catalog responses (ties: the smallest id)."""
    per_brand = pages.filter(F.col("status") == 200).groupBy("brand_id").agg(F.count(F.lit(1)).alias("n"))
    return per_brand.select(F.max_by("brand_id", F.struct("n", -F.col("brand_id")))).scalar()


def catalog_export(spark: SparkSession, folder: str, brand_id: int | Column | None = None) -> DataFrame:
    """The SKU list of one brand in page order.

    ``brand_id`` defaults to the brand with the most successful catalog responses (ties: the
    smallest id), the brand whose scan the export is usually run for. The result is what
    :func:`catalog_export_sheet` writes as the brand's code workbook.
    """
    pages = Inputs(spark, folder).catalog_pages
    return cat.catalog_export(pages, brand_id if brand_id is not None else _export_brand(pages))


# --- runs -----------------------------------------------------------------------------------

def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per report run: products, elapsed minutes and product page outcomes."""
    i = Inputs(spark, folder)
    return runs.run_summary(i.report_runs, i.captures)


def run_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The outbox of notices for every report run."""
    i = Inputs(spark, folder)
    return runs.run_notices(i.report_runs, i.recipients)


# --- streams --------------------------------------------------------------------------------
# Each streaming job reads the capture files of ``folder`` as a stream, applies what has
# arrived to its table (kept below ``state_dir`` or the session's checkpoint folder), and
# returns the table's current contents. Calling it again resumes from its checkpoint.

def _captures_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return capture_stream(spark, folder, file_glob="captures*.parquet", max_files_per_trigger=max_files_per_trigger)


def latest_captures_stream(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """The newest capture per page kind and key, kept current over the capture stream."""
    table = refresh_latest_captures(spark, _captures_stream(spark, folder), state_dir, source=folder)
    return read_latest_table(spark, table)


def hourly_fetch_health_stream(spark: SparkSession, folder: str, state_dir: str | None = None,
                               copy_horizon: str | None = None) -> DataFrame:
    """Attempts, successes and failures per fetch hour and kind, kept current over the stream.

    ``copy_horizon`` (such as ``"2 hours"``) bounds the de-duplication state when repeated
    deliveries are known to arrive within that time of each other; by default every
    capture_id is remembered, so counts stay exact whenever a copy arrives.
    """
    table = refresh_hourly_health(spark, _captures_stream(spark, folder), state_dir, copy_horizon,
                                  source=folder)
    return read_hourly_table(spark, table)


def report_refresh_stream(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """The product report, kept current as captures arrive."""
    i = Inputs(spark, folder)
    table = refresh_report(spark, _captures_stream(spark, folder), i.code_sheet, state_dir, i.profile,
                           source=folder)
    return read_report(spark, table).select(*REPORT_COLUMNS)


# --- files ----------------------------------------------------------------------------------

# Version of the layout of the files the jobs write; a new layout writes to new folders, so
# files written in an older layout are never read as part of a newer one.
OUTPUT_LAYOUT = "o2"


def _out_dir(spark: SparkSession, job: str, folder: str, out_dir: str | None) -> str:
    """``out_dir``, or a folder for the job and its source below the session's checkpoint folder."""
    tag = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return out_dir or state_path(spark, "exports", f"{job}-{OUTPUT_LAYOUT}-{tag}")


def report_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every run's compatible report as a dated file set and return the current export.

    Files go to ``out_dir`` (by default below the session's checkpoint folder) as a new
    export; the result takes each date from its newest export, so exporting a date again
    replaces that date only, and nothing earlier is deleted.
    """
    i = Inputs(spark, folder)
    out = _out_dir(spark, "report_export", folder, out_dir)
    export_report(rep.product_report_compat(_report(i)), i.report_runs, out)
    return read_report_export(spark, out)


def catalog_export_sheet(spark: SparkSession, folder: str, out_dir: str | None = None,
                         brand_id: int | None = None) -> DataFrame:
    """Export one brand's SKUs as the code workbook ``stock_codes_<brand>.xlsx``.

    The sheet has one ``stockCode`` column in page order and goes to a new export folder
    below ``out_dir`` (by default below the session's checkpoint folder); the newest export
    holding it is the current sheet. Nothing is written when the catalog lists no SKU, so
    the previous sheet stays current. Returns the exported rows (page, position, sku).
    """
    pages = Inputs(spark, folder).catalog_pages
    if brand_id is None:
        brand_id = _export_brand(pages).alias("b")
        brand_id = pages.sparkSession.range(1).select(brand_id).first()[0]
    exported = cat.catalog_export(pages, brand_id)
    write_code_sheet(exported, _out_dir(spark, "catalog_export", folder, out_dir), f"stock_codes_{brand_id}")
    return exported


def code_sheet_from_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """The input codes of a run read straight from its code workbooks, in input order."""
    return codes.code_sheet_intake(read_code_workbooks(spark, path))
