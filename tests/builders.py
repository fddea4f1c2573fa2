"""Small made-up supplier pages and capture rows for tests.

Every page here is invented for the tests; the markup follows the shape the jobs read.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stocklens.schemas import CAPTURES

GREEN = "color:#339C76"
T0 = datetime(2026, 1, 1, 8, 0, 0)


def stock_row(qty, flag, style="color:#E67E22", flag_element=True) -> str:
    qty_cell = "" if qty is None else f'<td class="qty-available">{qty}</td>'
    if flag is None and not flag_element:
        flag_cell = '<td class="requestedPackageStatus"></td>'
    else:
        flag_cell = (f'<td class="requestedPackageStatus"><span class="availability-flag" style="{style}">'
                     f'{flag or ""}</span></td>')
    return f'<tr class="values-tr">{qty_cell}{flag_cell}</tr>'


def detail_page(prices=("1.000,00 TL", "1.234,50 TL", "1.500,00 TL"), rows=(), banner=None,
                components=None) -> str:
    spans = "".join(f'<span class="price">{p}</span>' for p in prices)
    table = "<table>" + "".join(rows) + "</table>"
    banner_html = ("" if banner is None else
                   f'<div id="productAvailabilityInformation"><span class="availability-flag">{banner}</span></div>')
    bom = ""
    if components is not None:
        cells = "".join(
            f'<tr><td class="productDataTableQty">2 x <a class="product-sku-title">{c}</a></td></tr>'
            if c is not None else '<tr><td class="productDataTableQty">no link</td></tr>'
            for c in components)
        bom = (f'<table><tr id="productBomArticlesInformation"><td><table class="BomArticlesTable">{cells}'
               f'</table></td></tr></table>')
    return f"<html><body><div>{spans}</div>{table}{banner_html}{bom}</body></html>"


def search_page(min_qty=" 2 ", headline=None) -> str:
    inp = "" if min_qty is None else f'<input data-testid="PDSQuantity" type="text" value="{min_qty}">'
    head = "" if headline is None else f'<p class="headlineStyle4">{headline}</p>'
    return f"<html><body>{head}<div class='result'>{inp}</div></body></html>"


def component_page(rows=(), extra="") -> str:
    return f"<html><body><table>{''.join(rows)}</table>{extra}</body></html>"


def capture(capture_id, kind, key, body=None, status=200, attempt=1, run_id=1, fetched=0,
            error=None, delay_s=5, url=None) -> tuple:
    fetched_at = T0 + timedelta(seconds=fetched)
    if status is None and error is None:
        error = "ConnectionError: made up for the test"
    return (capture_id, run_id, kind, key, url or f"https://shop.example.com/{kind}/{key}", attempt,
            status, error, body, fetched_at, fetched_at + timedelta(seconds=delay_s))


def captures_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), CAPTURES)
