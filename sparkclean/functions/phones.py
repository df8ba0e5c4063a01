"""Phone text: keep the last ten ASCII digits; check for exactly ten digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_phone(col: Column, digits: int = 10) -> Column:
    """Drop every character but 0-9, then keep the last ``digits``; null stays null."""
    return F.right(F.regexp_replace(col, "[^0-9]", ""), F.lit(digits))


def valid_phone(col: Column, digits: int = 10) -> Column:
    """True when ``col`` is null or exactly ``digits`` ASCII digits."""
    return col.isNull() | col.rlike(rf"\A[0-9]{{{digits}}}\z")
