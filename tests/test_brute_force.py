"""The product report and page-level jobs against a plain Python loop over the stored captures.

The loop follows a per-product flow: for each run and each input code it picks the attempts,
reads the pages and applies the rules one product at a time. It shares only the HTML reader
with the library, which has its own tests.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from stocklens.operators.html import extract_values
from stocklens.operators.pages import component_fields, detail_fields, search_fields
from stocklens.plans import jobs

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in range(0x1C, 0x20))


def trim(s):
    return None if s is None else s.strip(WS)


def digits(s):
    t = trim(s)
    return int(t) if t is not None and re.fullmatch(r"[0-9]+", t) else None


def signed(s):
    t = trim(s)
    return int(t) if t is not None and re.fullmatch(r"[+-]?[0-9]+", t) else None


def price(s):
    if s is None:
        return None
    t = trim(s.replace("TL", "")).replace(".", "").replace(",", ".")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def resolve(page):
    rows = [(trim(r["qty"]), trim(r["flag"])) for r in page["stock_rows"] if r["qty"] is not None and r["flag"] is not None]
    for qty, flag in rows:
        if "stokta mevcut" in flag.lower():
            return "stokta mevcut", digits(qty)
    for qty, flag in rows:
        if digits(qty) is not None:
            return flag.lower(), digits(qty)
    if rows:
        return rows[-1][1].lower(), None
    banner = trim(page["banner"])
    return (banner if banner is not None else "Stok bilgisi bulunamadi"), None


def component_value(status, page):
    if status != 200:
        return None
    green = page["green_flag"]
    if green is not None and "stokta mevcut" in trim(green).lower():
        return digits(page["qty"])
    return 0


def choose(attempts):
    ok = [a for a in attempts if a["status"] == 200]
    if ok:
        return min(ok, key=lambda a: (a["attempt"], a["fetched_at"], a["capture_id"])), True
    return max(attempts, key=lambda a: (a["attempt"], a["fetched_at"], a["capture_id"])), False


def brute_report(folder):
    caps = pd.read_parquet(os.path.join(folder, "captures.parquet")).drop_duplicates("capture_id")
    caps = caps[caps["attempt"] <= 3]
    sheet = pd.read_parquet(os.path.join(folder, "code_sheet.parquet"))
    sheet = sheet[sheet["stock_code"].notna()].sort_values(["source_file", "row_no", "row_id"])
    by_key = defaultdict(list)
    for rec in caps.to_dict("records"):
        rec["status"] = None if pd.isna(rec["status"]) else int(rec["status"])
        by_key[(rec["run_id"], rec["kind"], rec["key"])].append(rec)
    parsed = {}

    def page(rec, fields):
        if rec["capture_id"] not in parsed:
            parsed[rec["capture_id"]] = extract_values((rec["body"] or "") if rec["status"] == 200 else None, fields)
        return parsed[rec["capture_id"]]

    out = {}
    runs = sorted(caps["run_id"].unique())
    for run in runs:
        for pos, code in enumerate(sheet["stock_code"], start=1):
            sku = code.replace(".", "")
            if (run, "detail", sku) not in by_key:
                continue
            detail, detail_ok = choose(by_key[(run, "detail", sku)])
            search_attempts = by_key.get((run, "search", code))
            search, search_ok = choose(search_attempts) if search_attempts else (None, False)
            if not detail_ok:
                out[(run, pos)] = ("fetch_failed", None, None, None, None)
                continue
            if not search_ok:
                out[(run, pos)] = ("search_failed", None, None, None, None)
                continue
            s = page(search, search_fields())
            headline = s["headline"]
            if headline is not None and f"{code} için aramanız başarısız oldu." in headline:
                out[(run, pos)] = ("not_found", None, None, None, None)
                continue
            d = page(detail, detail_fields())
            prices = d["prices"]
            sale = price(prices[1]) if len(prices) > 1 else None
            if d["is_bundle"]:
                known = []
                for cell in d["bom_cells"]:
                    if cell["link"] is None:
                        continue
                    comps = by_key.get((run, "component", trim(cell["link"]).replace(".", "")), [])
                    if comps:
                        newest = max(comps, key=lambda a: (a["fetched_at"], a["capture_id"]))
                        v = component_value(newest["status"], page(newest, component_fields()))
                        if v is not None:
                            known.append(v)
                status, amount = "set urun", (min(known) if known else None)
            else:
                status, amount = resolve(d)
            qty = signed(s["min_qty"])
            outcome = "bad_price" if sale is None else ("bad_min_qty" if qty is None else "ok")
            value = sale * qty if outcome == "ok" else None
            out[(run, pos)] = (outcome, status, amount, sale, value)
    return out


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_product_report_matches_per_product_loop(spark, data_dir, copy):
    folder = os.path.join(data_dir, copy)
    want = brute_report(folder)
    got = {}
    for r in jobs.product_report(spark, folder).collect():
        usable = r.outcome in ("ok", "bad_price", "bad_min_qty")
        got[(r.run_id, r.input_pos)] = (r.outcome, r.stock_status if usable else None,
                                        r.stock_amount if usable else None, r.sale_price if usable else None,
                                        r.min_order_value)
    assert got == want


def test_page_extraction_matches_loop(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    caps = pd.read_parquet(os.path.join(folder, "captures.parquet")).drop_duplicates("capture_id")
    details = caps[(caps["kind"] == "detail") & (caps["status"] == 200)]
    want = {}
    for rec in details.to_dict("records"):
        d = extract_values(rec["body"] or "", detail_fields())
        want[rec["capture_id"]] = resolve(d)
    got = {r.capture_id: (r.stock_status, r.stock_amount) for r in jobs.resolved_stock(spark, folder).collect()}
    assert got == want


def _steps(per_capture):
    """Per sku, the newest capture of each run, in (fetched_at, run_id) order, as consecutive pairs."""
    newest = {}
    for (sku, run, fetched, cid), value in per_capture.items():
        key = (sku, run)
        if key not in newest or (fetched, cid) > newest[key][0]:
            newest[key] = ((fetched, cid), value)
    by_sku = defaultdict(list)
    for (sku, run), ((fetched, _), value) in newest.items():
        by_sku[sku].append((fetched, run, value))
    for sku, seq in by_sku.items():
        seq.sort(key=lambda t: (t[0], t[1]))
        for prev, cur in zip(seq, seq[1:]):
            yield sku, prev, cur


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_history_jobs_match_loop(spark, data_dir, copy):
    folder = os.path.join(data_dir, copy)
    caps = pd.read_parquet(os.path.join(folder, "captures.parquet")).drop_duplicates("capture_id")
    details = caps[(caps["kind"] == "detail") & (caps["status"] == 200)]
    amounts, sales = {}, {}
    for rec in details.to_dict("records"):
        d = extract_values(rec["body"] or "", detail_fields())
        key = (rec["key"], rec["run_id"], pd.Timestamp(rec["fetched_at"]).to_pydatetime(), rec["capture_id"])
        amounts[key] = resolve(d)[1]
        sale = price(d["prices"][1]) if len(d["prices"]) > 1 else None
        if sale is not None:
            sales[key] = sale
    outs = {(sku, cur[1]): prev[2] for sku, prev, cur in _steps(amounts)
            if cur[2] == 0 and prev[2] is not None and prev[2] > 0}
    backs = {(sku, cur[1]): cur[2] for sku, prev, cur in _steps(amounts)
             if prev[2] == 0 and cur[2] is not None and cur[2] > 0}
    changes = {(sku, cur[1]): (prev[2], cur[2]) for sku, prev, cur in _steps(sales) if prev[2] != cur[2]}

    assert {(r.sku, r.run_id): r.previous_amount for r in jobs.stockouts(spark, folder).collect()} == outs
    assert {(r.sku, r.run_id): r.stock_amount for r in jobs.restocks(spark, folder).collect()} == backs
    got = {(r.sku, r.run_id): (r.old_sale_price, r.new_sale_price) for r in jobs.price_changes(spark, folder).collect()}
    assert got == changes


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_min_order_value_changes_match_loop(spark, data_dir, copy):
    folder = os.path.join(data_dir, copy)
    caps = pd.read_parquet(os.path.join(folder, "captures.parquet")).drop_duplicates("capture_id")
    caps = caps[caps["attempt"] <= 3]
    sheet = pd.read_parquet(os.path.join(folder, "code_sheet.parquet"))
    by_key = defaultdict(list)
    for rec in caps.to_dict("records"):
        rec["status"] = None if pd.isna(rec["status"]) else int(rec["status"])
        by_key[(rec["run_id"], rec["kind"], rec["key"])].append(rec)
    values = defaultdict(list)
    for code in sheet["stock_code"].dropna().unique():
        for run in sorted(caps["run_id"].unique()):
            d, s = by_key.get((run, "detail", code.replace(".", ""))), by_key.get((run, "search", code))
            if not d or not s:
                continue
            (detail, d_ok), (search, s_ok) = choose(d), choose(s)
            if not (d_ok and s_ok):
                continue
            prices = extract_values(detail["body"] or "", detail_fields())["prices"]
            sale = price(prices[1]) if len(prices) > 1 else None
            qty = signed(extract_values(search["body"] or "", search_fields())["min_qty"])
            if sale is not None and qty is not None:
                values[code].append((pd.Timestamp(detail["fetched_at"]), run, sale, qty, sale * qty))
    want = {}
    for code, seq in values.items():
        seq.sort(key=lambda t: (t[0], t[1]))
        for prev, cur in zip(seq, seq[1:]):
            if prev[4] != cur[4]:
                want[(code, cur[1])] = (prev[4], cur[4], prev[2] != cur[2], prev[3] != cur[3])
    got = {(r.stock_code, r.run_id): (r.old_value, r.new_value, r.price_changed, r.qty_changed)
           for r in jobs.min_order_value_changes(spark, folder).collect()}
    assert want and got == want


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_brand_stock_summary_matches_loop(spark, data_dir, copy):
    import json
    folder = os.path.join(data_dir, copy)
    amounts = {r.sku: r.stock_amount for r in jobs.current_stock(spark, folder).collect()}
    pages = pd.read_parquet(os.path.join(folder, "catalog_pages.parquet"))
    codes = defaultdict(set)
    for rec in pages[pages["status"] == 200].to_dict("records"):
        try:
            items = json.loads(rec["body"])
        except ValueError:
            continue
        for item in items if isinstance(items, list) else []:
            if isinstance(item, dict) and isinstance(item.get("sku"), str) and trim(item["sku"]):
                codes[rec["brand_id"]].add(trim(item["sku"]))
    want = {}
    for brand, cs in codes.items():
        found = [amounts.get(c.replace(".", "")) for c in cs]
        want[brand] = (len(cs), sum(1 for a in found if a is not None and a > 0),
                       sum(1 for a in found if a == 0), sum(1 for a in found if a is None))
    got = {r.brand_id: (r.n_codes, r.n_in_stock, r.n_out_of_stock, r.n_unknown)
           for r in jobs.brand_stock_summary(spark, folder).collect()}
    assert got == want


def test_page_jobs_match_loop(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    caps = pd.read_parquet(os.path.join(folder, "captures.parquet")).drop_duplicates("capture_id")
    caps["status"] = caps["status"].map(lambda s: None if pd.isna(s) else int(s))
    recs = caps.to_dict("records")
    details = {r["capture_id"]: (r, extract_values(r["body"] or "", detail_fields()))
               for r in recs if r["kind"] == "detail" and r["status"] == 200}
    searches = {r["capture_id"]: (r, extract_values(r["body"] or "", search_fields()))
                for r in recs if r["kind"] == "search" and r["status"] == 200}
    components = [r for r in recs if r["kind"] == "component"]

    want_prices = {cid: tuple(price(p["prices"][i]) if len(p["prices"]) > i else None for i in range(3))
                   + (len(p["prices"]),) for cid, (r, p) in details.items()}
    got = {r.capture_id: (r.net_price, r.sale_price, r.retail_price, r.n_spans)
           for r in jobs.detail_prices(spark, folder).collect()}
    assert got == want_prices

    want_rows = {}
    for cid, (r, p) in details.items():
        kept = [x for x in p["stock_rows"] if x["qty"] is not None and x["flag"] is not None]
        for pos, x in enumerate(kept):
            want_rows[(cid, pos)] = (trim(x["qty"]), trim(x["flag"]), digits(x["qty"]))
    got = {(r.capture_id, r.pos): (r.qty_text, r.flag_text, r.qty) for r in jobs.stock_rows(spark, folder).collect()}
    assert got == want_rows

    want_search = {cid: (trim(p["min_qty"]), signed(p["min_qty"]),
                         not (p["headline"] is not None and f"{r['key']} için aramanız başarısız oldu." in p["headline"]))
                   for cid, (r, p) in searches.items()}
    qty = {r.capture_id: (r.min_qty_text, r.min_qty) for r in jobs.search_min_qty(spark, folder).collect()}
    exists = {r.capture_id: r.exists for r in jobs.search_existence(spark, folder).collect()}
    assert {cid: (*qty[cid], exists[cid]) for cid in qty} == want_search and set(exists) == set(qty)

    assert {r.capture_id: r.is_bundle for r in jobs.bundle_flags(spark, folder).collect()} == {
        cid: bool(p["is_bundle"]) for cid, (r, p) in details.items()}
    want_edges = {(cid, pos): trim(c["link"]).replace(".", "") for cid, (r, p) in details.items()
                  for pos, c in enumerate(p["bom_cells"]) if c["link"] is not None}
    assert {(r.capture_id, r.pos): r.component_sku for r in jobs.bom_edges(spark, folder).collect()} == want_edges

    comp_stock = {r["capture_id"]: component_value(r["status"], extract_values(
        (r["body"] or "") if r["status"] == 200 else None, component_fields())) for r in components}
    assert {r.capture_id: r.stock for r in jobs.component_stock(spark, folder).collect()} == comp_stock

    newest_comp = {}
    for r in components:
        k = (r["run_id"], r["key"])
        if k not in newest_comp or (r["fetched_at"], r["capture_id"]) > newest_comp[k][0]:
            newest_comp[k] = ((r["fetched_at"], r["capture_id"]), comp_stock[r["capture_id"]])
    want_bundles = {}
    for cid, (r, p) in details.items():
        if not p["is_bundle"]:
            continue
        values = [newest_comp.get((r["run_id"], sku), (None, None))[1]
                  for (c, _), sku in want_edges.items() if c == cid]
        known = [v for v in values if v is not None]
        want_bundles[cid] = (len(values), len(values) - len(known), min(known) if known else None)
    got = {r.capture_id: (r.n_components, r.n_unknown, r.stock) for r in jobs.bundle_stock(spark, folder).collect()}
    assert got == want_bundles

    newest = {}
    for cid, (r, p) in details.items():
        if r["key"] not in newest or (r["fetched_at"], cid) > newest[r["key"]][0]:
            newest[r["key"]] = ((r["fetched_at"], cid), cid, p)
    want_current = {}
    for sku, (_, cid, p) in newest.items():
        if p["is_bundle"]:
            want_current[sku] = (cid, True, "set urun", want_bundles[cid][2])
        else:
            want_current[sku] = (cid, False, *resolve(p))
    got = {r.sku: (r.capture_id, r.is_bundle, r.stock_status, r.stock_amount)
           for r in jobs.current_stock(spark, folder).collect()}
    assert got == want_current


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_search_failure_streaks_match_loop(spark, data_dir, copy):
    folder = os.path.join(data_dir, copy)
    caps = pd.read_parquet(os.path.join(folder, "captures.parquet")).drop_duplicates("capture_id")
    caps = caps[(caps["attempt"] <= 3) & (caps["kind"] == "search")]
    codes = set(pd.read_parquet(os.path.join(folder, "code_sheet.parquet"))["stock_code"].dropna())
    by_key = defaultdict(list)
    for rec in caps.to_dict("records"):
        rec["status"] = None if pd.isna(rec["status"]) else int(rec["status"])
        by_key[(rec["key"], rec["run_id"])].append(rec)
    runs = defaultdict(list)
    for (code, run), attempts in by_key.items():
        if code in codes:
            chosen, ok = choose(attempts)
            runs[code].append((pd.Timestamp(chosen["fetched_at"]), run, ok))
    want = {}
    for code, seq in runs.items():
        seq.sort(key=lambda t: (t[0], t[1]))
        oks = [i for i, t in enumerate(seq) if t[2]]
        tail = seq[oks[-1] + 1:] if oks else seq
        if tail:
            want[code] = (len(tail), tail[-1][1], seq[oks[-1]][1] if oks else None)
    got = {r.stock_code: (r.n_failed_runs, r.last_failed_run, r.last_ok_run)
           for r in jobs.search_failure_streaks(spark, folder).collect()}
    assert want and got == want


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_shop_supplier_price_gap_matches_loop(spark, data_dir, copy):
    import json
    folder = os.path.join(data_dir, copy)
    pages = pd.read_parquet(os.path.join(folder, "catalog_pages.parquet"))
    shop = {}
    for rec in pages[pages["status"] == 200].to_dict("records"):
        try:
            items = json.loads(rec["body"])
        except ValueError:
            continue
        for pos, item in enumerate(items if isinstance(items, list) else []):
            if not isinstance(item, dict) or not isinstance(item.get("sku"), str):
                continue
            price1 = item.get("price1")
            if isinstance(price1, bool) or not isinstance(price1, (int, float)):
                continue
            code = trim(item["sku"])
            rank = (pd.Timestamp(rec["fetched_at"]), rec["response_id"], -pos)
            if code and (code not in shop or rank > shop[code][0]):
                shop[code] = (rank, float(price1))
    caps = pd.read_parquet(os.path.join(folder, "captures.parquet")).drop_duplicates("capture_id")
    newest = {}
    for rec in caps[(caps["kind"] == "detail") & (caps["status"] == 200)].to_dict("records"):
        rank = (pd.Timestamp(rec["fetched_at"]), rec["capture_id"])
        if rec["key"] not in newest or rank > newest[rec["key"]][0]:
            prices = extract_values(rec["body"] or "", detail_fields())["prices"]
            newest[rec["key"]] = (rank, price(prices[1]) if len(prices) > 1 else None)
    want = {}
    for code, (_, shop_price) in shop.items():
        sale = newest.get(code.replace(".", ""), (None, None))[1]
        if sale is not None:
            want[code] = (round(shop_price, 6), sale, round(shop_price - float(sale), 6))
    got = {r.code: (round(r.shop_price, 6), r.sale_price, round(r.gap, 6))
           for r in jobs.shop_supplier_price_gap(spark, folder).collect()}
    assert want and got == want


def test_bundle_overstatement_matches_bundle_stock(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    bundles = jobs.bundle_stock(spark, folder).collect()
    want = {b.capture_id: (b.n_unknown, b.stock, (b.n_components - b.n_unknown) / b.n_components)
            for b in bundles if b.n_unknown > 0 and b.stock is not None}
    got = {r.capture_id: (r.n_unknown, r.stock, r.known_share) for r in jobs.bundle_overstatement(spark, folder).collect()}
    assert want and got == want
