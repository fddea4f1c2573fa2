"""From parsed page fields to typed columns: prices, stock rows, quantities, BOM edges.

Inputs are pages of one kind, as :func:`stocklens.operators.pages.parsed_pages` or
:func:`stocklens.operators.pages.pages_of_kind` give them. Everything here is a native Spark
expression over the extracted struct; there is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions import clean_text, normalize_sku, parse_digits, parse_price, parse_signed_int
from stocklens.profile import DEFAULT_PROFILE, SiteProfile


def price_spans(details: DataFrame) -> Column:
    return F.col("page.prices")


def detail_prices(details: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Net, sale and retail prices of each product page: the first, second and third price span.

    A missing span gives null and extra spans are ignored; ``n_spans`` counts all spans.
    Columns: capture_id, run_id, sku, fetched_at, net_price, sale_price, retail_price, n_spans.
    """
    spans = price_spans(details)
    tok = profile.currency_token
    return details.select(
        "capture_id", "run_id", F.col("key").alias("sku"), "fetched_at",
        parse_price(F.get(spans, 0), tok).alias("net_price"),
        parse_price(F.get(spans, 1), tok).alias("sale_price"),
        parse_price(F.get(spans, 2), tok).alias("retail_price"),
        F.coalesce(F.size(spans), F.lit(0)).cast("int").alias("n_spans"))


def stock_row_array() -> Column:
    """The kept stock rows of a page as ``array<struct<qty_text, flag_text, qty>>``.

    A candidate row is kept only when it has both a quantity cell and an availability flag.
    """
    kept = F.filter(F.col("page.stock_rows"),
                    lambda r: r.getField("qty").isNotNull() & r.getField("flag").isNotNull())
    return F.transform(kept, lambda r: F.struct(
        clean_text(r.getField("qty")).alias("qty_text"),
        clean_text(r.getField("flag")).alias("flag_text"),
        parse_digits(r.getField("qty")).alias("qty")))


def stock_rows(details: DataFrame) -> DataFrame:
    """One row per kept stock-table row of each product page, in document order.

    Columns: capture_id, sku, pos, qty_text, flag_text, qty.
    """
    exploded = details.select("capture_id", F.col("key").alias("sku"),
                              F.posexplode(stock_row_array()).alias("pos", "r"))
    return exploded.select("capture_id", "sku", F.col("pos").cast("int").alias("pos"),
                           "r.qty_text", "r.flag_text", "r.qty")


def search_min_qty(searches: DataFrame) -> DataFrame:
    """The minimum order quantity shown on each search page.

    Columns: capture_id, run_id, stock_code, min_qty_text, min_qty.
    """
    text = clean_text(F.col("page.min_qty"))
    return searches.select("capture_id", "run_id", F.col("key").alias("stock_code"),
                           text.alias("min_qty_text"), parse_signed_int(text).alias("min_qty"))


def search_existence(searches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Whether the supplier carries the searched code.

    False only when the first headline contains the code followed by the failed-search phrase.
    Columns: capture_id, run_id, stock_code, exists.
    """
    phrase = F.concat(F.col("key"), F.lit(profile.not_found_suffix))
    missing = F.coalesce(F.col("page.headline").contains(phrase), F.lit(False))
    return searches.select("capture_id", "run_id", F.col("key").alias("stock_code"),
                           (~missing).alias("exists"))


def bundle_flags(details: DataFrame) -> DataFrame:
    """Whether each product page is a bundle (it carries the bill-of-materials row).

    Columns: capture_id, run_id, sku, is_bundle.
    """
    return details.select("capture_id", "run_id", F.col("key").alias("sku"),
                          F.coalesce(F.col("page.is_bundle"), F.lit(False)).alias("is_bundle"))


def bom_edges(details: DataFrame) -> DataFrame:
    """The components listed on each product page, in order; a cell without a link gives none.

    ``pos`` is the cell's index among all BOM cells of the page.
    Columns: capture_id, run_id, parent_sku, pos, component_sku.
    """
    cells = details.select("capture_id", "run_id", F.col("key").alias("parent_sku"),
                           F.posexplode(F.col("page.bom_cells")).alias("pos", "cell"))
    return cells.filter(F.col("cell.link").isNotNull()).select(
        "capture_id", "run_id", "parent_sku", F.col("pos").cast("int").alias("pos"),
        normalize_sku(clean_text(F.col("cell.link"))).alias("component_sku"))


def component_stock(components: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Stock of a bundle component from its component page: a number, zero or unknown.

    Unknown (null) when the fetch failed or the page shows the green in-stock flag without a
    plain quantity; zero whenever the green in-stock flag is absent.
    Columns: capture_id, run_id, sku, fetched_at, stock.
    """
    green = F.lower(clean_text(F.col("page.green_flag")))
    in_stock = F.coalesce(green.contains(profile.in_stock_phrase), F.lit(False))
    stock = (F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit(None))
             .when(in_stock, parse_digits(F.col("page.qty")))
             .otherwise(F.lit(0)))
    return components.select("capture_id", "run_id", F.col("key").alias("sku"), "fetched_at",
                             stock.cast("bigint").alias("stock"))
