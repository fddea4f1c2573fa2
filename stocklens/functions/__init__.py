"""Scalar ``Column`` functions used by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from stocklens.functions.text import (
    clean_text,
    is_in_stock,
    normalize_sku,
    parse_digits,
    parse_header_count,
    parse_price,
    parse_signed_int,
    price_text,
    strip_currency,
)

__all__ = [
    "clean_text",
    "is_in_stock",
    "normalize_sku",
    "parse_digits",
    "parse_header_count",
    "parse_price",
    "parse_signed_int",
    "price_text",
    "strip_currency",
]
