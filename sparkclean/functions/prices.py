"""Price text to numbers.

``strip`` deletes every character but ASCII digits and dots and reads the rest,
so a currency symbol is discarded and a symbol holding a dot (``Rs.300``) shifts
the decimal point. ``token`` reads the first numeric token instead, and
``decimal_comma`` does so with decimal commas understood. ``strict``
accepts only a plain decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact sums of parsed prices use this decimal type.
PRICE_DECIMAL = "decimal(38,10)"


def _stripped(col: Column) -> tuple[Column, Column]:
    rest = F.regexp_replace(col, r"[^0-9.]", "")
    readable = rest.rlike(r"\A[0-9]*\.?[0-9]*\z") & rest.rlike("[0-9]")
    return rest, readable


def parse_price_strip(col: Column) -> Column:
    """Digits and dots only, read as a double; null for an empty rest, two dots or a lone dot."""
    rest, readable = _stripped(col)
    return F.when(readable, rest.cast("double"))


def parse_price_strip_decimal(col: Column) -> Column:
    """``parse_price_strip`` as an exact decimal, for sums."""
    rest, readable = _stripped(col)
    return F.when(readable, rest.try_cast(PRICE_DECIMAL))


def parse_price_token(col: Column) -> Column:
    """The first token of digits and commas with an optional decimal part; commas dropped."""
    token = F.regexp_extract(col, r"([0-9][0-9,]*(\.[0-9]+)?)", 1)
    return F.when(token != "", F.regexp_replace(token, ",", "").cast("double"))


def parse_price_decimal_comma(col: Column) -> Column:
    """Like ``parse_price_token``, but a last comma before one or two digits is the decimal mark.

    Looks at the first run of digits, dots and commas: '5,55' is 5.55 and
    '1.234,50' is 1234.5, while '1,234' stays 1234.0.
    """
    run = F.regexp_extract(col, r"[0-9]([0-9.,]*[0-9])?", 0)
    cents = F.regexp_extract(run, r",([0-9]{1,2})\z", 1)
    whole = F.regexp_replace(F.regexp_replace(run, r",[0-9]{1,2}\z", ""), "[.,]", "")
    return F.when(cents != "", F.concat(whole, F.lit("."), cents).try_cast("double")).otherwise(parse_price_token(col))


def strict_float(col: Column) -> Column:
    """A plain decimal number (optional sign, digits, optional dot and digits) inside blanks."""
    text = F.regexp_replace(col, r"\A\s+|\s+\z", "")
    return F.when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), text.cast("double"))
