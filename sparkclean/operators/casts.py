"""Type casts that always yield the requested type and never throw on bad input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

from sparkclean.functions.missing import column_type
from sparkclean.functions.prices import parse_price_strip, strict_float

CAST_INT_SQL = """
SELECT id, CASE WHEN age IS NULL OR isnan(age) THEN 0 ELSE CAST(trunc(age) AS BIGINT) END AS age FROM accounts
"""

CAST_FLOAT_SQL = """
SELECT order_id, price,
       CASE WHEN regexp_full_match(trim(price, E' \\t\\n\\r\\f\\v'), '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST(trim(price, E' \\t\\n\\r\\f\\v') AS DOUBLE) END AS price_value
FROM purchases
"""

CAST_STRING_SQL = "SELECT order_id, CAST(quantity AS VARCHAR) AS quantity FROM purchases"


def cast_int(df: DataFrame, column: str, on_invalid: int = 0, price: bool = False) -> DataFrame:
    """``column`` as bigint, truncated toward zero; missing or unreadable values become ``on_invalid``.

    Text is read as an integer, or else as a decimal number and truncated;
    ``price=True`` reads it as price text first (digits and dots only).
    """
    dtype = column_type(df, column)
    col = F.col(column)
    if isinstance(dtype, IntegralType):
        value = col.cast("bigint")
    elif isinstance(dtype, (FloatType, DoubleType)):
        value = F.when(~F.isnan(col), col.try_cast("bigint"))
    elif isinstance(dtype, StringType):
        number = parse_price_strip(col) if price else col.try_cast("double")
        whole = col.try_cast("bigint") if not price else F.lit(None).cast("bigint")
        value = F.coalesce(whole, F.when(~F.isnan(number), number.try_cast("bigint")))
    else:
        value = col.try_cast("bigint")
    return df.withColumn(column, F.coalesce(value, F.lit(on_invalid).cast("bigint")))


def cast_float(df: DataFrame, column: str, target: str | None = None, price: bool = False) -> DataFrame:
    """``column`` as double. Text must be a plain decimal number (or price text when ``price``).

    Anything else gives null; NaN becomes null. The result goes to ``target``
    (``column`` itself by default).
    """
    dtype = column_type(df, column)
    col = F.col(column)
    if isinstance(dtype, StringType):
        value = parse_price_strip(col) if price else strict_float(col)
    else:
        value = col.try_cast("double")
    value = F.when(~F.isnan(value), value)
    return df.withColumn(target or column, value)


def cast_string(df: DataFrame, column: str) -> DataFrame:
    """``column`` as text; null stays null."""
    column_type(df, column)
    return df.withColumn(column, F.col(column).cast("string"))
