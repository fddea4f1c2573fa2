from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stocklens.functions import clean_text, normalize_sku, parse_digits, parse_price, parse_signed_int


def evaluate(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


PRICES = [
    ("1.234,56", Decimal("1234.56")),
    ("12.5", Decimal("125.00")),
    ("-1,5", Decimal("-1.50")),
    ("1.234,50 TL", Decimal("1234.50")),
    (" 17,49 TL ", Decimal("17.49")),
    ("1,005", Decimal("1.01")),
    ("1,2,3", None),
    ("1d", None),
    ("1e3", None),
    ("nan", None),
    ("Fiyat sorunuz", None),
    ("", None),
    (None, None),
]


def test_parse_price(spark):
    got = evaluate(spark, parse_price, [v for v, _ in PRICES])
    assert got == [want for _, want in PRICES]


def test_parse_price_as_double(spark):
    got = evaluate(spark, lambda c: parse_price(c, as_double=True), ["1.234,56", "1,005", "abc"])
    assert got == [1234.56, 1.005, None]


def test_parse_digits(spark):
    values = ["12", "007", " 4\n", "1.000", "10+", "-3", "", "-", None, "٣"]
    assert evaluate(spark, parse_digits, values) == [12, 7, 4, None, None, None, None, None, None, None]


def test_parse_signed_int(spark):
    values = [" 2 ", "+3", "0", "-4", "2,5", "2.5", "", None]
    assert evaluate(spark, parse_signed_int, values) == [2, 3, 0, -4, None, None, None, None]


def test_clean_text_removes_unicode_space(spark):
    values = ["  a b\n", "\t　x ", "", None]
    assert evaluate(spark, clean_text, values) == ["a b", "x", "", None]


@pytest.mark.parametrize("code,sku", [("941.30.011", "94130011"), ("102.11.964 ", "10211964 "),
                                      ("102．11.964", "102．11964"), ("", "")])
def test_normalize_sku(spark, code, sku):
    assert evaluate(spark, normalize_sku, [code]) == [sku]
