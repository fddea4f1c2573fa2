"""Properties over generated inputs: price texts round-trip, and the two forms of stock
resolution (array expressions per page, a window over exploded rows) agree.

Each generated example is evaluated by one Spark job over all of its rows, so the examples
stay few and their rows many.
"""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from stocklens.functions import parse_price
from stocklens.operators import stock
from stocklens.operators.extract import stock_rows
from stocklens.operators.pages import parsed_pages
from tests.builders import GREEN, capture, captures_df, detail_page, stock_row

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

SPACES = st.sampled_from(["", " ", " ", "\n", "\t "])


def turkish(value: Decimal) -> str:
    """``1234.5`` as ``1.234,50``: dots group thousands, a comma marks the cents."""
    sign = "-" if value < 0 else ""
    whole, cents = f"{abs(value):.2f}".split(".")
    groups = []
    while len(whole) > 3:
        whole, groups = whole[:-3], [whole[-3:], *groups]
    return sign + ".".join([whole, *groups]) + "," + cents


@SETTINGS
@given(st.lists(st.tuples(st.decimals(min_value=-10**12, max_value=10**12, places=2, allow_nan=False),
                          SPACES, SPACES, st.booleans()), min_size=1, max_size=40))
def test_price_texts_round_trip(spark, cases):
    texts = [lead + turkish(v) + (" TL" if tl else "") + trail for v, lead, trail, tl in cases]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", parse_price(F.col("t")).alias("p")).collect()}
    assert got == {i: v for i, (v, *_) in enumerate(cases)}


QTY = st.one_of(st.none(), st.integers(0, 500).map(str), st.sampled_from(["-", "1.000", "10+", " 7 ", ""]))
FLAG = st.one_of(st.none(), st.sampled_from(["Stokta mevcut", "STOKTA MEVCUT değil", "Tükendi", "", "Sipariş üzerine"]))
ROWS = st.lists(st.tuples(QTY, FLAG, st.booleans()), max_size=5)


def long_form_stock(details, phrase="stokta mevcut", default="Stok bilgisi bulunamadi"):
    """Stock resolution as a ranking over exploded rows: in-stock rows first, then rows with a
    quantity, then the last row; pages without rows fall back to the banner."""
    rows = stock_rows(details)
    tier = (F.when(F.lower("flag_text").contains(phrase), 0)
            .when(F.col("qty").isNotNull(), 1).otherwise(2))
    signed_pos = F.when(tier == 2, -F.col("pos")).otherwise(F.col("pos"))
    ranked = rows.withColumn("tier", tier).withColumn(
        "rank", F.row_number().over(Window.partitionBy("capture_id").orderBy("tier", signed_pos)))
    best = ranked.filter("rank = 1").select(
        "capture_id",
        F.when(F.col("tier") == 0, F.lit(phrase)).otherwise(F.lower("flag_text")).alias("status"),
        F.when(F.col("tier") < 2, F.col("qty")).alias("amount"))
    banner = F.regexp_replace(F.regexp_replace("page.banner", r"(?U)^\s+", ""), r"(?U)\s+$", "")
    pages = details.select("capture_id", F.coalesce(banner, F.lit(default)).alias("banner"))
    joined = pages.join(best, "capture_id", "left")
    return joined.select("capture_id", F.coalesce("status", "banner").alias("stock_status"),
                         F.col("amount").cast("bigint").alias("stock_amount"))


@SETTINGS
@given(st.lists(st.tuples(ROWS, st.one_of(st.none(), st.sampled_from(["Yakinda", " Gelecek "]))),
                min_size=1, max_size=30))
def test_stock_resolution_forms_agree(spark, pages):
    rows = []
    for i, (table, banner) in enumerate(pages):
        cells = [stock_row(q, f, GREEN if f == "Stokta mevcut" else "color:#E67E22", flag_element=has_flag)
                 for q, f, has_flag in table]
        rows.append(capture(i + 1, "detail", f"sku{i}", detail_page(rows=cells, banner=banner)))
    details = parsed_pages(captures_df(spark, rows), "detail")
    array_form = {r.capture_id: (r.stock_status, r.stock_amount) for r in stock.resolved_stock(details).collect()}
    window_form = {r.capture_id: (r.stock_status, r.stock_amount) for r in long_form_stock(details).collect()}
    assert array_form == window_form
    assert len(array_form) == len(pages)
