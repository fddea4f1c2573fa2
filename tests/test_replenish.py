"""Stock corrections and restock orders against hand-written answers, on made-up catalog responses and supplier pages."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from stocklens.operators import replenish
from stocklens.operators.pages import parsed_pages
from stocklens.schemas import CATALOG_PAGES
from tests.builders import capture, captures_df, search_page

CURRENT = "sku string, capture_id long, fetched_at timestamp, is_bundle boolean, stock_status string, stock_amount long"


def catalog(spark, *responses):
    rows = [(i, 1, 1, status, "1", body if isinstance(body, str) else json.dumps(body), datetime(2026, 1, day))
            for i, (day, status, body) in enumerate(responses, 1)]
    return spark.createDataFrame(rows, CATALOG_PAGES)


def current(spark, amounts):
    rows = [(sku, i, datetime(2026, 2, 1), False, "status", amount) for i, (sku, amount) in enumerate(amounts.items(), 1)]
    return spark.createDataFrame(rows, CURRENT)


def item(sku, stock=None):
    return {"sku": sku} if stock is None else {"sku": sku, "stockAmount": stock}


def test_feed_holds_only_what_differs(spark):
    pages = catalog(
        spark,
        (1, 200, [item("1.1", 9), item("2", 5), item("3", 5), item("4", 5)]),
        (2, 200, [item(" 1.1 ", 4), item("1.1", 7), item("11", 7)]),  # the earlier of two in one response counts
        (2, 500, [item("2", 1)]),  # a failed response
        (1, 200, [item("5"), item("6", "8"), item("7", 1), item("", 1), item(8, 1), {"stockAmount": 1}, None]),
        (3, 200, "[{] broken"),
    )
    supplier = current(spark, {"11": 7, "2": 5, "3": 0, "4": None, "5": 0, "6": 8, "8": 3, "9": 3, "": 3})
    found = {(r.code, r.shop_stock, r.new_stock) for r in replenish.shop_stock_feed(pages, supplier).collect()}
    assert found == {("1.1", 4.0, 7), ("3", 5.0, 0), ("5", None, 0), ("6", None, 8)}


def test_feed_is_empty_once_the_shop_took_it_over(spark):
    supplier = current(spark, {"11": 7, "2": 0})
    before = catalog(spark, (1, 200, [item("1.1", 9), item("2")]))
    feed = replenish.shop_stock_feed(before, supplier).collect()
    assert len(feed) == 2
    after = catalog(spark, (1, 200, [item("1.1", 9), item("2")]), (2, 200, [item(r.code, r.new_stock) for r in feed]))
    assert replenish.shop_stock_feed(after, supplier).isEmpty()


def test_order_fills_up_within_what_can_be_bought(spark):
    stocks = {"1": 2.5, "2": 9, "3": -3, "4": 10, "5": 0, "6": 0, "7": 0, "8": 0, "9": 0, "10": -1e300, "11": 0}
    pages = catalog(spark, (1, 200, [item(sku, stock) for sku, stock in stocks.items()] + [item("12")]),
                    (2, 200, [item("1.1", 8)]))  # the same product as 11, and newer
    amounts = {str(n): 100 for n in range(1, 13)} | {"3": 12, "5": 4, "6": None}
    prices = [(i, None if i == 7 else Decimal("1.25")) for i in range(1, 13)]
    minimum = dict.fromkeys(amounts, "1") | {"2": "6", "5": "5", "8": "0"}
    searches = [capture(i, "search", sku, search_page(qty)) for i, (sku, qty) in enumerate(minimum.items(), 1)]
    searches += [capture(90, "search", "9", search_page("1", headline="9 için aramanız başarısız oldu."), fetched=60),
                 capture(91, "search", "1.1", search_page("3"), fetched=60)]
    found = replenish.restock_order(
        pages, current(spark, amounts), spark.createDataFrame(prices, "capture_id long, sale_price decimal(18,2)"),
        parsed_pages(captures_df(spark, searches), "search"))
    assert found.schema["cost"].dataType.simpleString() == "decimal(38,2)"
    assert {r.sku: (r.min_qty, r.quantity, r.cost) for r in found.collect()} == {
        "1": (1, 8, Decimal("10.00")),  # 7.5 missing
        "2": (6, 6, Decimal("7.50")),  # the minimum
        "3": (1, 12, Decimal("15.00")),  # all that the supplier has
        "10": (1, 100, Decimal("125.00")),
        "11": (3, 3, Decimal("3.75")),
    }
