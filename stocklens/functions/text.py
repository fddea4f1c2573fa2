"""Text cleaning and number parsing for supplier codes, prices and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocklens.profile import DEFAULT_PROFILE

# Spark's trim() only removes ASCII spaces; pages and sheets carry no-break spaces and newlines.
_LEADING_SPACE = r"(?U)^\s+"
_TRAILING_SPACE = r"(?U)\s+$"
_SIGNED_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_DIGITS = r"^[0-9]+$"
_SIGNED_INT = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Remove leading and trailing Unicode white space (no-break spaces and newlines included)."""
    return F.regexp_replace(F.regexp_replace(_col(c), _LEADING_SPACE, ""), _TRAILING_SPACE, "")


def normalize_sku(c) -> Column:
    """Turn a dotted stock code into the supplier SKU by removing every ASCII full stop.

    Nothing else changes: ``941.30.011`` gives ``94130011`` and a padded code stays padded.
    """
    return F.replace(_col(c), F.lit("."), F.lit(""))


def strip_currency(c, token: str = DEFAULT_PROFILE.currency_token) -> Column:
    """Remove every currency token from a price text, then trim it."""
    return clean_text(F.replace(_col(c), F.lit(token), F.lit("")))


def price_text(c, token: str = DEFAULT_PROFILE.currency_token) -> Column:
    """A price as the report's text form: currency removed and trimmed, locale separators kept."""
    return strip_currency(c, token)


def parse_price(c, token: str = DEFAULT_PROFILE.currency_token,
                as_double: bool = False) -> Column:
    """Parse a Turkish-formatted price such as ``1.234,50 TL`` into decimal(18,2).

    Thousands dots are dropped and the decimal comma becomes a point, so ``12.5`` means 125.
    Only an optional minus, ASCII digits and an optional fraction are accepted; anything else
    (text prices, exponents, several commas) gives null. Values are rounded half up to cents.
    ``as_double`` casts the cleaned text straight to double, as the compatible report does.
    """
    cleaned = F.replace(F.replace(strip_currency(c, token), F.lit("."), F.lit("")),
                        F.lit(","), F.lit("."))
    ok = cleaned.rlike(_SIGNED_DECIMAL)
    if as_double:
        return F.when(ok, cleaned.try_cast("double"))
    # decimal(38,18) holds the exact text; rounding to cents happens in one step.
    exact = cleaned.try_cast("decimal(38,18)")
    return F.when(ok, F.round(exact, 2).try_cast("decimal(18,2)"))


def parse_digits(c) -> Column:
    """A trimmed quantity as bigint when it is ASCII digits only; ``-``, ``1.000``, ``10+`` give null."""
    t = clean_text(c)
    return F.when(t.rlike(_DIGITS), t.try_cast("bigint"))


def parse_signed_int(c) -> Column:
    """A trimmed integer with an optional sign (``+3`` gives 3); ``2,5`` and empty give null."""
    t = clean_text(c)
    return F.when(t.rlike(_SIGNED_INT), t.try_cast("bigint"))


def parse_header_count(c) -> Column:
    """An item-count header read as an integer: optional sign, ASCII digits, white space around."""
    return parse_signed_int(c)


def is_in_stock(flag, phrase: str = DEFAULT_PROFILE.in_stock_phrase) -> Column:
    """True when the lower-cased availability text contains the in-stock phrase."""
    return F.lower(_col(flag)).contains(phrase)
