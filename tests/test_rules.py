"""Each branch of the stock, bundle, existence, retry and outcome rules, on made-up pages."""

from decimal import Decimal

import pytest

from stocklens.operators import captures as cap
from stocklens.operators import catalog as cat
from stocklens.operators import extract as ex
from stocklens.operators import stock
from stocklens.operators.codes import code_sheet_intake
from stocklens.operators.pages import parsed_pages
from stocklens.operators.report import product_report, product_report_compat
from stocklens.schemas import CATALOG_PAGES, CODE_SHEET
from tests.builders import GREEN, T0, capture, captures_df, component_page, detail_page, search_page, stock_row

M = "Stokta mevcut"

STOCK_CASES = [
    ([stock_row(12, M, GREEN)], None, 12, "stokta mevcut"),
    ([stock_row(50, "a"), stock_row(7, M, GREEN), stock_row(9, M, GREEN)], None, 7, "stokta mevcut"),
    ([stock_row(50, "a"), stock_row("-", M, GREEN)], None, None, "stokta mevcut"),
    ([stock_row("-", "a"), stock_row(5, "B"), stock_row(9, "c")], None, 5, "b"),
    ([stock_row("-", "a"), stock_row("-", "B")], None, None, "b"),
    ([stock_row(0, "a"), stock_row(4, "b")], None, 0, "a"),
    ([stock_row(3, "Stokta mevcut değil")], None, 3, "stokta mevcut"),
    ([stock_row(4, "")], None, 4, ""),
    ([], "Yakinda Stokta", None, "Yakinda Stokta"),
    ([], None, None, "Stok bilgisi bulunamadi"),
    ([stock_row(None, M), stock_row(8, None, flag_element=False)], " Sipariş üzerine\n", None, "Sipariş üzerine"),
    ([stock_row(" 1.000 ", "x"), stock_row("10+", "y")], None, None, "y"),
]


def test_resolved_stock_rules(spark):
    rows = [capture(i + 1, "detail", f"sku{i}", detail_page(rows=r, banner=b)) for i, (r, b, _, _) in enumerate(STOCK_CASES)]
    details = parsed_pages(captures_df(spark, rows), "detail")
    got = {r.capture_id: (r.stock_amount, r.stock_status) for r in stock.resolved_stock(details).collect()}
    assert got == {i + 1: (amount, status) for i, (_, _, amount, status) in enumerate(STOCK_CASES)}


def test_stock_rows_keep_only_complete_rows(spark):
    page = detail_page(rows=[stock_row("007", " Stokta mevcut "), stock_row(None, M), stock_row(3, None, flag_element=False),
                             stock_row("-", "")])
    details = parsed_pages(captures_df(spark, [capture(1, "detail", "k", page)]), "detail")
    got = [(r.pos, r.qty_text, r.flag_text, r.qty) for r in ex.stock_rows(details).orderBy("pos").collect()]
    assert got == [(0, "007", "Stokta mevcut", 7), (1, "-", "", None)]


PRICE_CASES = [
    ((), (None, None, None, 0)),
    (("1.000,00 TL",), (Decimal("1000.00"), None, None, 1)),
    (("1,00 TL", "2,00 TL"), (Decimal("1.00"), Decimal("2.00"), None, 2)),
    (("1,00", "2,00", "3,00", "4,00"), (Decimal("1.00"), Decimal("2.00"), Decimal("3.00"), 4)),
    (("Fiyat sorunuz", " 17,49&nbsp;TL ", "12.5"), (None, Decimal("17.49"), Decimal("125.00"), 3)),
]


def test_detail_prices(spark):
    rows = [capture(i + 1, "detail", "k", detail_page(prices=p)) for i, (p, _) in enumerate(PRICE_CASES)]
    details = parsed_pages(captures_df(spark, rows), "detail")
    got = {r.capture_id: (r.net_price, r.sale_price, r.retail_price, r.n_spans) for r in ex.detail_prices(details).collect()}
    assert got == {i + 1: want for i, (_, want) in enumerate(PRICE_CASES)}


COMPONENT_CASES = [
    (component_page([stock_row(8, M, GREEN)]), 200, 8),
    (component_page([stock_row("-", M, GREEN)]), 200, None),
    (component_page([stock_row(8, M, "color:#E67E22")]), 200, 0),
    (component_page([]), 200, 0),
    (None, 503, None),
    (None, None, None),
    (component_page([stock_row(50, "a"), stock_row(7, M, GREEN)]), 200, 50),
]


def test_component_stock(spark):
    rows = [capture(i + 1, "component", "c", body, status=s) for i, (body, s, _) in enumerate(COMPONENT_CASES)]
    comps = parsed_pages(captures_df(spark, rows), "component", successful_only=False)
    got = {r.capture_id: r.stock for r in ex.component_stock(comps).collect()}
    assert got == {i + 1: want for i, (_, _, want) in enumerate(COMPONENT_CASES)}


def test_bundle_stock_and_edges(spark):
    # Bundle 1: components with stock 8 and 3; bundle 2: 8 and 0; bundle 3: 8 and unknown;
    # bundle 4: only unknown; bundle 5: no components listed; bundle 6: a cell without a link.
    comps = {"c8": component_page([stock_row(8, M, GREEN)]), "c3": component_page([stock_row(3, M, GREEN)]),
             "c0": component_page([stock_row(5, "x")]), "cu": component_page([stock_row("-", M, GREEN)])}
    bundles = {1: ["c8", "c3"], 2: ["c8", "c0"], 3: ["c8", "cu"], 4: ["cu"], 5: [], 6: [None, "c.3"]}
    rows = [capture(b, "detail", f"b{b}", detail_page(components=c)) for b, c in bundles.items()]
    rows += [capture(100 + i, "component", k, body) for i, (k, body) in enumerate(comps.items())]
    rows.append(capture(200, "component", "c3", component_page([stock_row(1, M, GREEN)]), run_id=2))
    caps = captures_df(spark, rows)
    details, components = parsed_pages(caps, "detail"), parsed_pages(caps, "component", successful_only=False)
    got = {r.capture_id: (r.n_components, r.n_unknown, r.stock, r.stock_status)
           for r in stock.bundle_stock(details, components).collect()}
    assert got == {1: (2, 0, 3, "set urun"), 2: (2, 0, 0, "set urun"), 3: (2, 1, 8, "set urun"),
                   4: (1, 1, None, "set urun"), 5: (0, 0, None, "set urun"), 6: (1, 0, 3, "set urun")}
    edges = {(r.capture_id, r.pos): r.component_sku for r in ex.bom_edges(details).filter("capture_id = 6").collect()}
    assert edges == {(6, 1): "c3"}
    necks = {r.capture_id: (r.component_sku, r.stock) for r in stock.bundle_bottlenecks(details, components).collect()}
    assert necks[1] == ("c3", 3) and necks[3] == ("c8", 8) and 4 not in necks and 5 not in necks


def test_hot_component_spread_gives_same_lookup(spark):
    comps = [capture(1000 + i, "component", "hot", component_page([stock_row(i, M, GREEN)]), fetched=i) for i in range(30)]
    details = [capture(i, "detail", f"b{i}", detail_page(components=["hot", f"x{i}"])) for i in range(1, 40)]
    caps = captures_df(spark, comps + details)
    d, c = parsed_pages(caps, "detail"), parsed_pages(caps, "component", successful_only=False)
    plain = sorted(map(tuple, stock.component_lookup(d, c, buckets=1).collect()))
    spread = sorted(map(tuple, stock.component_lookup(d, c, buckets=16).collect()))
    assert plain == spread
    assert {r[-1] for r in plain if r[4] == "hot"} == {29}


EXISTENCE_CASES = [
    ("941.30.011", "941.30.011 için aramanız başarısız oldu.", False),
    ("941.30.011", "102.00.000 için aramanız başarısız oldu.", True),
    ("941.30.011", None, True),
    ("941.30.011 ", "941.30.011 için aramanız başarısız oldu.", True),
]


def test_search_existence(spark):
    rows = [capture(i + 1, "search", code, search_page(headline=h)) for i, (code, h, _) in enumerate(EXISTENCE_CASES)]
    second = ('<html><body><p class="headlineStyle4">Sonuçlar</p>'
              '<p class="headlineStyle4">941.30.011 için aramanız başarısız oldu.</p></body></html>')
    rows.append(capture(99, "search", "941.30.011", second))
    searches = parsed_pages(captures_df(spark, rows), "search")
    got = {r.capture_id: r.exists for r in ex.search_existence(searches).collect()}
    assert got == {**{i + 1: want for i, (_, _, want) in enumerate(EXISTENCE_CASES)}, 99: True}


def test_chosen_attempts(spark):
    rows = [capture(1, "detail", "a", status=503, attempt=1), capture(2, "detail", "a", detail_page(), attempt=2, fetched=1),
            capture(3, "detail", "b", status=503, attempt=1), capture(4, "detail", "b", status=503, attempt=2, fetched=1),
            capture(5, "detail", "b", status=503, attempt=3, fetched=2), capture(6, "detail", "b", detail_page(), attempt=4, fetched=3),
            capture(7, "detail", "c", status=None, attempt=1)]
    rows.append(rows[1])
    got = {r.key: (r.capture_id, r.attempt, r.ok, r.n_attempts) for r in cap.chosen_attempts(captures_df(spark, rows)).collect()}
    assert got == {"a": (2, 2, True, 2), "b": (5, 3, False, 3), "c": (7, 1, False, 1)}


def _sheet(spark, codes):
    return spark.createDataFrame([(i + 1, "stock_codes_1.xlsx", i + 2, c) for i, c in enumerate(codes)], CODE_SHEET)


def test_product_report_outcomes(spark):
    # Codes: ok, min qty 0, min qty +3, min qty 2.5, no min qty, one price span, not found,
    # search failed, fetch failed, and a repeated ok code.
    codes = ["100.00.001", "100.00.002", "100.00.003", "100.00.004", "100.00.005", "100.00.006",
             "100.00.007", "100.00.008", "100.00.009", "100.00.001"]
    rows, cid = [], 0

    def add(*a, **k):
        nonlocal cid
        cid += 1
        rows.append(capture(cid, *a, fetched=cid, **k))

    searches = {"100.00.001": search_page(" 2 "), "100.00.002": search_page("0"), "100.00.003": search_page("+3"),
                "100.00.004": search_page("2.5"), "100.00.005": search_page(None),
                "100.00.006": search_page("1"),
                "100.00.007": search_page(None, "100.00.007 için aramanız başarısız oldu.")}
    for code in codes[:8]:
        sku = code.replace(".", "")
        prices = ("1,00 TL",) if code == "100.00.006" else ("1.000,00 TL", "1.234,50 TL", "1.500,00 TL")
        add("detail", sku, detail_page(prices=prices, rows=[stock_row(12, M, GREEN)]))
        if code == "100.00.008":
            add("search", code, status=500)
        else:
            add("search", code, searches[code])
    for attempt in (1, 2, 3):
        add("detail", "10000009", status=503, attempt=attempt)
    caps = captures_df(spark, rows)
    intake = code_sheet_intake(_sheet(spark, codes))
    report = product_report(intake, caps, parsed_pages(caps, "detail"), parsed_pages(caps, "search"),
                            parsed_pages(caps, "component", successful_only=False))
    got = {r.input_pos: (r.outcome, r.min_order_value) for r in report.collect()}
    assert got == {1: ("ok", Decimal("2469.00")), 2: ("ok", Decimal("0.00")), 3: ("ok", Decimal("3703.50")),
                   4: ("bad_min_qty", None), 5: ("bad_min_qty", None), 6: ("bad_price", None),
                   7: ("not_found", None), 8: ("search_failed", None), 9: ("fetch_failed", None),
                   10: ("ok", Decimal("2469.00"))}
    compat = {r.input_pos: tuple(r)[2:] for r in product_report_compat(report).collect()}
    assert compat[1] == ("100.00.001", "1.500,00", "1.000,00", "1.234,50", "stokta mevcut", 12, "2", 2469.0)
    assert compat[6] == ("100.00.006", None, None, None, "HATA", None, None, None)
    assert compat[7][4] == "HATA"


def test_page_plan_and_catalog_items(spark):
    body = '[{"sku":"1"},{"sku":null},{},{"sku":"1"},5]'
    rows = [(1, 7, 1, 200, "0", body, T0), (2, 7, 1, 200, "1", body, T0), (3, 7, 1, 200, "100", body, T0),
            (4, 7, 1, 200, "101", body, T0), (5, 7, 1, 200, "abc", body, T0), (6, 7, 1, 200, None, body, T0),
            (7, 7, 1, 500, "300", '{"error": "x"}', T0), (8, 7, 1, 200, " 250 ", body, T0)]
    pages = spark.createDataFrame(rows, CATALOG_PAGES)
    plan = {r.response_id: r.n_pages for r in cat.page_plan(pages).collect()}
    assert plan == {1: 0, 2: 1, 3: 1, 4: 2, 5: 0, 6: 0, 7: 0, 8: 3}
    skus = cat.catalog_skus(pages.filter("response_id = 1")).orderBy("position").collect()
    assert [(r.position, r.sku) for r in skus] == [(0, "1"), (1, None), (3, "1")]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    rows = [capture(i, "detail", f"k{i % 7}", detail_page(rows=[stock_row(i % 5, M if i % 3 else "x", GREEN)]),
                    attempt=1 + i % 3, fetched=i, run_id=1 + i % 2) for i in range(1, 60)]
    caps = captures_df(spark, rows).repartition(partitions)
    base = sorted(map(tuple, cap.chosen_attempts(captures_df(spark, rows).coalesce(1)).collect()))
    assert sorted(map(tuple, cap.chosen_attempts(caps).collect())) == base
    resolved = sorted(map(tuple, stock.resolved_stock(parsed_pages(caps, "detail")).collect()))
    assert len(resolved) == 59


def test_current_stock_from_facts_equals_direct_form(spark):
    from stocklens.operators.report import detail_facts
    rows = [capture(1, "detail", "b1", detail_page(components=["200.00.001", "200.00.002"]), fetched=1),
            capture(2, "detail", "b1", detail_page(components=["200.00.001"]), fetched=5),
            capture(3, "detail", "s1", detail_page(rows=[stock_row(4, M, GREEN)]), fetched=2),
            capture(4, "detail", "s1", detail_page(rows=[stock_row(0, "Tükendi")]), fetched=2),
            capture(5, "component", "20000001", component_page([stock_row(7, M, GREEN)]), fetched=3),
            capture(6, "component", "20000002", None, status=None, fetched=3)]
    caps = captures_df(spark, rows)
    details, comps = parsed_pages(caps, "detail"), parsed_pages(caps, "component", successful_only=False)
    direct = sorted(map(tuple, stock.current_stock(details, comps).collect()))
    shared = sorted(map(tuple, stock.current_stock_from_facts(details, detail_facts(details, comps)).collect()))
    assert direct == shared and len(direct) == 2
