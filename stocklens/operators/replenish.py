"""Keeping the shop's stock in step with the supplier's, and ordering what runs low."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions import clean_text, normalize_sku
from stocklens.operators.captures import newest_per
from stocklens.operators.catalog import is_json_number, is_json_string, items_of, text_value
from stocklens.operators.report import search_facts
from stocklens.profile import DEFAULT_PROFILE, SiteProfile

DEFAULT_TARGET = 10


def shop_stock(catalog_pages: DataFrame, by: str = "code") -> DataFrame:
    """What the shop holds of each listed product, from its newest catalog response.

    Items need a string ``sku``, non-empty once trimmed. ``by`` is ``code`` (as listed) or ``sku`` (codes that
    differ only in dots are one product). Ties go to the larger response_id, then the earlier array position.
    A stock that is missing or not a number is null. Columns: ``by``, shop_stock.
    """
    ok = catalog_pages.filter(F.col("status") == 200)
    items = ok.select("response_id", "fetched_at", F.posexplode(items_of("body")).alias("position", "item"))
    item = F.col("item")
    listed = items.filter(is_json_string(item, "sku")).select(
        clean_text(text_value(item, "sku")).alias("code"), "fetched_at", "response_id", (-F.col("position")).alias("neg_position"),
        F.when(is_json_number(item, "stockAmount"), F.try_variant_get(item, "$.stockAmount", "double")).alias("shop_stock"))
    listed = listed.filter(F.col("code") != "").withColumn("sku", normalize_sku("code"))
    return newest_per(listed, [by], ["fetched_at", "response_id", "neg_position"], ["shop_stock"]).select(by, "shop_stock")


def shop_stock_feed(catalog_pages: DataFrame, current: DataFrame) -> DataFrame:
    """Corrections for the shop: each listed code whose stock there isn't what the supplier has now.

    ``current`` is the output of :func:`stocklens.operators.stock.current_stock`. An unknown supplier stock corrects
    nothing, since unknown isn't zero; an unknown shop stock is always corrected. Once the shop has taken over
    every ``new_stock``, the feed is empty. Columns: code, shop_stock, new_stock, stock_status, fetched_at.
    """
    supplier = current.filter(F.col("stock_amount").isNotNull()).select(
        "sku", F.col("stock_amount").alias("new_stock"), "stock_status", "fetched_at")
    both = shop_stock(catalog_pages).withColumn("sku", normalize_sku("code")).join(supplier, "sku")
    changed = both.filter(~F.col("shop_stock").eqNullSafe(F.col("new_stock").cast("double")))
    return changed.select("code", "shop_stock", "new_stock", "stock_status", "fetched_at")


def restock_order(catalog_pages: DataFrame, current: DataFrame, prices: DataFrame, searches: DataFrame,
                  target: int = DEFAULT_TARGET, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The order that refills every product of which the shop holds fewer than ``target``.

    ``current`` and ``prices`` are the outputs of :func:`stocklens.operators.stock.current_stock` and
    :func:`stocklens.operators.extract.detail_prices`; a product's newest search page tells its minimum order
    quantity and whether the supplier carries it. The quantity fills up to ``target``, but is at least that minimum
    and at most what the supplier has. Products with any of these values unknown are left out.
    Columns: sku, shop_stock, min_qty, quantity, sale_price, cost.
    """
    low = shop_stock(catalog_pages, by="sku").filter(F.col("shop_stock") < target)
    priced = current.select("sku", "capture_id", "stock_amount").join(prices.select("capture_id", "sale_price"), "capture_id")
    newest = newest_per(searches.withColumn("sku", normalize_sku("key")), ["sku"], ["fetched_at", "capture_id"], [])
    carried = search_facts(searches, profile).filter(F.col("exists") & (F.col("min_qty") >= 1))
    terms = newest.select("sku", "capture_id").join(carried, "capture_id").select("sku", "min_qty")
    rows = low.join(priced.drop("capture_id"), "sku").join(terms, "sku").filter(F.col("stock_amount") >= F.col("min_qty"))
    # A shop stock so far below zero that the difference overflows asks for all there is.
    wanted = F.coalesce(F.try_subtract(F.lit(target).cast("bigint"), F.floor("shop_stock")), F.col("stock_amount"))
    rows = rows.withColumn("quantity", F.least(F.greatest(wanted, F.col("min_qty")), F.col("stock_amount")))
    ordered = rows.withColumn("cost", F.try_multiply(F.col("quantity").cast("decimal(19,0)"), F.col("sale_price")))
    return ordered.filter(F.col("cost").isNotNull()).select(
        "sku", "shop_stock", "min_qty", "quantity", "sale_price", F.col("cost").cast("decimal(38,2)").alias("cost"))
