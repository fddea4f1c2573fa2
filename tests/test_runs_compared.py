"""What changes from run to run, bundle capacity and two-round fetching, against hand-written answers on made-up rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from stocklens.operators import health, history, stock
from stocklens.operators.codes import repaired_codes
from stocklens.operators.pages import parsed_pages
from stocklens.schemas import CATALOG_PAGES, CODE_SHEET
from stocklens.sources.fetch import Response, fetch_in_rounds, fetch_pages, page_outcomes
from tests.builders import GREEN, capture, captures_df, component_page, detail_page, search_page, stock_row


def day(n):
    return datetime(2026, 1, n)


def test_products_get_a_version_for_each_change(spark):
    def item(price, **more):
        return '{"id": 1, "sku": "a", "price1": %s, "status": 1}' % price

    bodies = [(1, 1, f"[{item(5)}]"), (2, 2, f"[{item(5)}, {item(9)}]"), (3, 3, f"[{item(6)}]"), (4, 4, f"[{item(5)}]"), (5, 4, f"[{item(7)}]"),
              (6, 5, f"[{item(5)}]"), (7, 6, '[{"id": 2}, {"id": "1"}, {"id": 1.5}]'), (8, 7, '[{"id": 2, "name": 3, "price1": "4"}]')]
    pages = spark.createDataFrame([(i, 1, 1, 200, "1", body, day(d)) for i, d, body in bodies], CATALOG_PAGES)
    found = {(r.product_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.sku, r.name, r.price) for r in history.shop_product_history(pages).collect()}
    assert found == {(1, 1, 3, "a", None, 5.0), (1, 3, 4, "a", None, 6.0), (1, 4, 5, "a", None, 7.0), (1, 5, None, "a", None, 5.0), (2, 6, None, None, None, None)}


def test_report_rows_are_compared_with_the_run_before(spark):
    def row(code, run, page, outcome, price, amount=None):
        return code, run, page, outcome, "status", amount, None, price and Decimal(price), None, None

    report = spark.createDataFrame(
        [row("a", 1, 11, "ok", "1234.50", 3), row("a", 1, 11, "ok", "1234.50", 3), row("a", 2, 12, "ok", "1234.50", None), row("a", 3, 10, "not_found", None),
         row("b", 1, 14, "ok", "2.00"), row("b", 2, 15, "bad_min_qty", "2.10")],
        "stock_code string, run_id long, detail_capture_id long, outcome string, stock_status string, stock_amount long, "
        "net_price decimal(18,2), sale_price decimal(18,2), retail_price decimal(18,2), min_order_value decimal(38,2)")  # fmt: skip
    fetched = spark.createDataFrame([(i, day(i)) for i in range(10, 16)], "capture_id long, fetched_at timestamp")
    found = {tuple(r) for r in history.report_run_diff(report, fetched).collect()}
    assert found == {  # run 3 of code a was fetched first
        ("a", 1, "outcome", 3, "not_found", "ok"), ("a", 1, "stock_status", 3, None, "status"), ("a", 1, "stock_amount", 3, None, "3"),
        ("a", 1, "sale_price", 3, None, "1234.50"), ("a", 2, "stock_amount", 1, "3", None),
        ("b", 2, "outcome", 1, "ok", "bad_min_qty"), ("b", 2, "sale_price", 1, "2.00", "2.10")}


def component(i, sku, qty, **more):
    return capture(i, "component", sku, component_page([stock_row(qty, "Stokta mevcut", GREEN)]), **more)


def bundle(*cells):
    """``detail_page`` says ``2 x`` before each component; here each cell has its own text."""
    page = detail_page(components=[link for _, link in cells])
    for text, _ in cells:
        page = page.replace("2 x <a", f"{text}<a", 1)
    return page


def test_capacity_divides_stock_by_stated_units(spark):
    rows = [
        capture(1, "detail", "set", bundle(("3 x ", "1.1"), (" 2\u00a0X ", "2.2"), ("", "3.3"), ("1 x ", "1.1"))),
        capture(2, "detail", "unknown", bundle(("0 x ", "4.4"), ("", "4.4"))), capture(3, "detail", "none", detail_page(components=[])),
        capture(4, "detail", "single", detail_page()), capture(5, "detail", "tie", bundle(("", "2.2"), ("x ", "5.5"))),
        component(11, "11", 9), component(12, "22", 5), component(13, "33", 100), component(14, "44", "-"), component(15, "55", 5), component(16, "22", 1, run_id=2),
    ]
    captures = captures_df(spark, rows + rows[:1])
    details, components = parsed_pages(captures, "detail"), parsed_pages(captures, "component", successful_only=False)
    found = {(r.sku, r.capacity, r.component_sku, r.n_unknown) for r in stock.bundle_capacity(details, components).collect()}
    assert found == {("set", 2, "11", 0), ("unknown", None, None, 1), ("none", None, None, 0), ("tie", 5, "22", 0)}
    stocks = {r.sku: r.stock for r in stock.bundle_stock(details, components).collect()}
    assert all(capacity is None or capacity <= stocks[sku] for sku, capacity, _, _ in found)


def test_repaired_codes_stay_as_they_are(spark):
    typed = ["94130011", "94130011.0", " 941.30.011", "941．30．011", "９４１.30.011\u00a0", "941.30.011", "941.30011", "9413001", "", "x", None]
    sheet = spark.createDataFrame([(i, "a", i, code) for i, code in enumerate(typed)], CODE_SHEET)
    found = {r.row_id: (r.code, r.result) for r in repaired_codes(sheet).collect()}
    good = "941.30.011"
    assert found == {i: (good, "kept" if i == 5 else "repaired") if i < 6 else (None, "rejected") for i in range(10)}
    assert repaired_codes(spark.createDataFrame([(1, "a", 1, good)], CODE_SHEET)).first().result == "kept"


def test_layout_drift_compares_shares_with_the_run_before(spark):
    rows = [
        capture(1, "detail", "a", detail_page(rows=[stock_row(1, "x")]), run_id=2), capture(2, "detail", "b", detail_page(prices=("1 TL",)), run_id=2),
        capture(3, "detail", "a", detail_page(prices=()), run_id=1, fetched=9), capture(4, "detail", "s", detail_page(components=["1.1"]), run_id=1, fetched=9),
        capture(5, "search", "a", search_page(min_qty=None), run_id=1, fetched=9), capture(6, "search", "b", search_page(None, "b için aramanız başarısız oldu."), run_id=1),
        component(7, "11", 4, run_id=1, fetched=9), capture(8, "component", "22", None, status=500, run_id=1, fetched=9),
    ]
    rows[5] = (*rows[5][:9], rows[2][9], rows[2][10])
    captures = captures_df(spark, rows + rows)
    pages = [parsed_pages(captures, kind) for kind in ("detail", "search", "component")]
    found = {tuple(r) for r in health.page_layout_drift(captures, *pages).collect()}
    assert found == {(2, "prices", 2, 1, 0.5, None), (2, "stock", 2, 1, 0.5, None), (1, "prices", 2, 1, 0.5, 0.5), (1, "stock", 1, 0, 0.0, 0.5),
                     (1, "components", 1, 1, 1.0, None), (1, "min_qty", 1, 0, 0.0, None), (1, "component_stock", 1, 1, 1.0, None)}


def test_components_are_fetched_once_after_all_bundles(spark, tmp_path):
    """Each request leaves a file; the made-up site fails first attempts at page b and never shows page c."""
    asked = tmp_path / "asked"
    asked.mkdir()
    shared = detail_page(components=["7.7", "8.8"])

    def site():
        def answer(kind, url, request):
            n = len(list(asked.glob(f"{kind}-{request['key']}-*")))
            (asked / f"{kind}-{request['key']}-{n}").touch(exist_ok=False)
            if kind == "detail" and (request["key"] == "c" or request["key"] == "b" and n == 0):
                raise ConnectionError("made up for the test")
            return Response(200, shared if kind == "detail" else search_page())

        return answer

    def fetch(requests, attempts):
        return fetch_pages(requests, site, run_id=5, partitions=3, max_attempts=attempts, sleep=lambda seconds: None)

    sheet = spark.createDataFrame([(i, "f", i, code) for i, code in enumerate(["a", "b", ".b", "c", "a", None])], CODE_SHEET)
    fetched = fetch_in_rounds(sheet, fetch, str(tmp_path / "captures"))
    found = {(r.kind, r.key, r.round, r.attempts, r.status) for r in page_outcomes(fetched).collect()}
    assert found == {("detail", "a", 1, 1, 200), ("detail", "b", 1, 2, 200), ("detail", "c", 1, 3, None), ("search", "a", 1, 1, 200),
                     ("search", "b", 1, 1, 200), ("search", ".b", 1, 1, 200), ("component", "77", 2, 1, 200), ("component", "88", 2, 1, 200)}
    assert len(list(asked.iterdir())) == fetched.count() == 11
