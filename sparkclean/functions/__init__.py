"""Column expressions shared by the operators. All are built-in Spark expressions."""

from sparkclean.functions.currency import USD_RATES, convert_to_usd, usd_rate
from sparkclean.functions.dates import DATE_STYLES, date_style_index, parse_date, valid_date_shape
from sparkclean.functions.missing import is_missing, missing_flags
from sparkclean.functions.phones import normalize_phone, valid_phone
from sparkclean.functions.prices import parse_price_strip, parse_price_strip_decimal, parse_price_token, strict_float
from sparkclean.functions.text import render_text

__all__ = [
    "DATE_STYLES",
    "USD_RATES",
    "convert_to_usd",
    "date_style_index",
    "is_missing",
    "missing_flags",
    "normalize_phone",
    "parse_date",
    "parse_price_strip",
    "parse_price_strip_decimal",
    "parse_price_token",
    "render_text",
    "strict_float",
    "usd_rate",
    "valid_date_shape",
    "valid_phone",
]
