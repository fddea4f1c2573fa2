"""Stock resolution: one status and amount per product page, bundles from their components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions import clean_text, normalize_sku
from stocklens.operators.captures import newest_per
from stocklens.operators.extract import bom_edges, bundle_flags, component_stock, stock_row_array
from stocklens.operators.joins import spread_lookup_join
from stocklens.profile import DEFAULT_PROFILE, SiteProfile


def stock_columns(profile: SiteProfile = DEFAULT_PROFILE) -> tuple[Column, Column]:
    """(stock_status, stock_amount) of a parsed product page, as expressions.

    The first rule that applies wins, over the kept rows in document order:
    1. the first row whose lower-cased flag contains the in-stock phrase (negations included):
       status is the phrase, amount is that row's quantity even when unknown;
    2. the first row with a quantity: its lower-cased flag and quantity;
    3. any rows: the last row's lower-cased flag, no amount;
    4. no rows: the page banner text (case kept), else the no-information status.
    Quantities are never summed. These are array expressions, so nothing is shuffled.
    """
    rows = stock_row_array()
    phrase = profile.in_stock_phrase
    first_in = F.get(F.filter(rows, lambda r: F.lower(r.getField("flag_text")).contains(phrase)), 0)
    first_qty = F.get(F.filter(rows, lambda r: r.getField("qty").isNotNull()), 0)
    last = F.try_element_at(rows, F.lit(-1))
    banner = F.coalesce(clean_text(F.col("page.banner")), F.lit(profile.no_stock_info))
    status = (F.when(first_in.isNotNull(), F.lit(phrase))
              .when(first_qty.isNotNull(), F.lower(first_qty.getField("flag_text")))
              .when(last.isNotNull(), F.lower(last.getField("flag_text")))
              .otherwise(banner))
    amount = (F.when(first_in.isNotNull(), first_in.getField("qty"))
              .when(first_qty.isNotNull(), first_qty.getField("qty")))
    return status.alias("stock_status"), amount.cast("bigint").alias("stock_amount")


def resolved_stock(details: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                   with_bundle_flag: bool = False) -> DataFrame:
    """One stock status and amount per product page, by the rules of :func:`stock_columns`.

    Columns: capture_id, run_id, sku, fetched_at, stock_status, stock_amount, and is_bundle
    when ``with_bundle_flag`` is set.
    """
    extra = [F.coalesce(F.col("page.is_bundle"), F.lit(False)).alias("is_bundle")] if with_bundle_flag else []
    return details.select("capture_id", "run_id", F.col("key").alias("sku"), "fetched_at",
                          *stock_columns(profile), *extra)


def latest_component_stock(components: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per (run_id, component key) the stock of its newest component capture in that run.

    Columns: run_id, sku, fetched_at, capture_id, stock.
    """
    stocks = component_stock(components, profile)
    return newest_per(stocks, ["run_id", "sku"], ["fetched_at", "capture_id"], ["stock"])


def component_lookup(details: DataFrame, components: DataFrame,
                     profile: SiteProfile = DEFAULT_PROFILE, buckets: int = 8) -> DataFrame:
    """Each BOM edge with the stock of that component from the same run's component pages.

    Columns: capture_id, run_id, parent_sku, pos, component_sku, component_capture_id, stock.
    """
    edges = bom_edges(details)
    latest = latest_component_stock(components, profile).select(
        F.col("run_id").alias("c_run_id"), F.col("sku").alias("c_sku"),
        F.col("capture_id").alias("component_capture_id"), "stock")
    joined = spread_lookup_join(edges, latest, ["run_id", "component_sku"], ["c_run_id", "c_sku"],
                                spread_by=["capture_id", "pos"], buckets=buckets)
    return joined.select("capture_id", "run_id", "parent_sku", "pos", "component_sku",
                         "component_capture_id", "stock")


def bundle_stock(details: DataFrame, components: DataFrame,
                 profile: SiteProfile = DEFAULT_PROFILE, buckets: int = 8) -> DataFrame:
    """Stock of each bundle page: the smallest known stock among its components in that run.

    Unknown components are ignored (so a failed lookup can overstate stock) and zeros count;
    null when no component stock is known or the bundle lists none. Units per bundle and
    nested bundles are not considered, and the bundle's own stock rows are not used.

    Columns: capture_id, run_id, sku, n_components, n_unknown, stock, stock_status.
    """
    bundles = bundle_flags(details).filter("is_bundle").drop("is_bundle")
    per_bundle = component_lookup(details, components, profile, buckets).groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("n_components"),
        F.count_if(F.col("stock").isNull()).alias("n_unknown"),
        F.min("stock").alias("stock"))
    joined = bundles.join(per_bundle, "capture_id", "left")
    return joined.select(
        "capture_id", "run_id", "sku",
        F.coalesce("n_components", F.lit(0)).cast("bigint").alias("n_components"),
        F.coalesce("n_unknown", F.lit(0)).cast("bigint").alias("n_unknown"),
        F.col("stock").cast("bigint").alias("stock"),
        F.lit(profile.bundle_status).alias("stock_status"))


def bundle_bottlenecks(details: DataFrame, components: DataFrame,
                       profile: SiteProfile = DEFAULT_PROFILE, buckets: int = 8) -> DataFrame:
    """The component whose known stock limits each bundle (smallest stock, ties smallest pos).

    Columns: capture_id, run_id, sku, component_sku, pos, stock.
    """
    lookups = component_lookup(details, components, profile, buckets).filter(F.col("stock").isNotNull())
    pick = F.min(F.struct("stock", "pos", "component_sku", "run_id", "parent_sku")).alias("b")
    grouped = lookups.groupBy("capture_id").agg(pick)
    return grouped.select("capture_id", F.col("b.run_id").alias("run_id"),
                          F.col("b.parent_sku").alias("sku"), F.col("b.component_sku").alias("component_sku"),
                          F.col("b.pos").alias("pos"), F.col("b.stock").alias("stock"))


def bundle_capacity(details: DataFrame, components: DataFrame,
                    profile: SiteProfile = DEFAULT_PROFILE, buckets: int = 8) -> DataFrame:
    """How many complete bundles the component stock suffices for, for each captured bundle page.

    A bundle page states the units of a component as in ``3 x 941.30.011``; one if it states none
    or zero. Units of a component that the page lists several times add up. Components of unknown
    stock don't limit the capacity, and ``n_unknown`` counts them. The component that sets it is
    ``component_sku``, of several the one listed first. Bundles without known components have no capacity.
    Columns: capture_id, run_id, sku, capacity, component_sku, n_unknown.
    """
    bundles = bundle_flags(details).filter("is_bundle").drop("is_bundle")
    cells = details.filter("page.is_bundle").select(
        "capture_id", "run_id", F.posexplode("page.bom_cells").alias("pos", "cell")).filter("cell.link is not null")
    stated = F.regexp_extract(F.regexp_replace("cell.text", r"(?U)\s", ""), "^([0-9]+)[xX]", 1).try_cast("bigint")
    needs = cells.groupBy("capture_id", "run_id", normalize_sku(clean_text(F.col("cell.link"))).alias("component_sku")).agg(
        F.sum(F.when(stated > 0, stated).otherwise(1)).alias("units"), F.min("pos").alias("pos"))
    latest = latest_component_stock(components, profile).select(
        F.col("run_id").alias("c_run_id"), F.col("sku").alias("c_sku"), "stock")
    known = spread_lookup_join(needs, latest, ["run_id", "component_sku"], ["c_run_id", "c_sku"],
                               spread_by=["capture_id"], buckets=buckets)
    limit = F.struct(F.expr("stock div units").alias("capacity"), "pos", "component_sku")
    limits = known.groupBy("capture_id").agg(
        F.min(F.when(F.col("stock").isNotNull(), limit)).alias("limit"), F.count_if(F.col("stock").isNull()).alias("n_unknown"))
    return bundles.join(limits, "capture_id", "left").select(
        "capture_id", "run_id", "sku", "limit.capacity", "limit.component_sku",
        F.coalesce("n_unknown", F.lit(0)).cast("bigint").alias("n_unknown"))


def current_stock(details: DataFrame, components: DataFrame,
                  profile: SiteProfile = DEFAULT_PROFILE, buckets: int = 8) -> DataFrame:
    """Each SKU's stock from its newest successful product page; bundles from their components.

    Columns: sku, capture_id, fetched_at, is_bundle, stock_status, stock_amount.
    """
    resolved = resolved_stock(details, profile, with_bundle_flag=True)
    newest = newest_per(resolved, ["sku"], ["fetched_at", "capture_id"],
                        ["is_bundle", "stock_status", "stock_amount"])
    bundles = bundle_stock(details, components, profile, buckets).select(
        "capture_id", F.col("stock_status").alias("b_status"), F.col("stock").alias("b_stock"))
    joined = newest.join(bundles, "capture_id", "left")
    return joined.select(
        "sku", "capture_id", "fetched_at", "is_bundle",
        F.when(F.col("is_bundle"), F.col("b_status")).otherwise(F.col("stock_status")).alias("stock_status"),
        F.when(F.col("is_bundle"), F.col("b_stock")).otherwise(F.col("stock_amount")).alias("stock_amount"))


def current_stock_from_facts(details: DataFrame, facts: DataFrame) -> DataFrame:
    """:func:`current_stock` from per-page facts already resolved (bundles included).

    ``facts`` holds one row per product capture with is_bundle, stock_status and
    stock_amount, as :func:`stocklens.operators.report.detail_facts` gives them; only the
    newest capture per SKU is then chosen and joined to its facts.
    Columns: sku, capture_id, fetched_at, is_bundle, stock_status, stock_amount.
    """
    pages = details.select("capture_id", F.col("key").alias("sku"), "fetched_at")
    newest = newest_per(pages, ["sku"], ["fetched_at", "capture_id"], [])
    joined = newest.join(facts.select("capture_id", "is_bundle", "stock_status", "stock_amount"), "capture_id")
    return joined.select("sku", "capture_id", "fetched_at", "is_bundle", "stock_status", "stock_amount")


def bundle_overstatement(bundles: DataFrame) -> DataFrame:
    """Bundles whose reported stock ignores components of unknown stock.

    ``bundles`` is the output of :func:`bundle_stock`. A bundle's stock is the smallest
    *known* component stock, so when some components are unknown (a failed or missing
    component page) the reported stock may be higher than what can be assembled. One row per
    such bundle capture that still reports a stock, with the share of components known.
    Columns: capture_id, run_id, sku, n_components, n_unknown, stock, known_share.
    """
    risky = bundles.filter((F.col("n_unknown") > 0) & F.col("stock").isNotNull())
    return risky.select("capture_id", "run_id", "sku", "n_components", "n_unknown", "stock",
                        ((F.col("n_components") - F.col("n_unknown")) / F.col("n_components")).alias("known_share"))
