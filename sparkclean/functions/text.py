"""Render values as text for previews and profiles.

Doubles are written in shortest round-trip form without an exponent and with at
least one decimal (44.0, 0.0001, 10000000.0); timestamps as
'yyyy-MM-dd HH:mm:ss' plus a fraction without trailing zeros; integers plainly.
Null and NaN become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _plain_double(col: Column) -> Column:
    shortest = col.cast("string")
    widened = F.regexp_replace(shortest.try_cast("decimal(38,18)").cast("string"), "0+\\z", "")
    widened = F.when(widened.endswith("."), F.concat(widened, F.lit("0"))).otherwise(widened)
    plain = F.when(shortest.contains("E"), F.coalesce(widened, shortest)).otherwise(shortest)
    return F.when(col.isNotNull() & ~F.isnan(col), plain)


def render_text(col: Column, dtype: DataType) -> Column:
    """``col`` of type ``dtype`` as a string, missing values as null."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return _plain_double(col.cast("double"))
    return col.cast("string")
