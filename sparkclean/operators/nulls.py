"""Missing values: fill with a constant or a per-column default, or drop rows.

A value is missing when it is null, or NaN in a float or double column; empty
and blank strings are values. Fills keep each column's type: a value that does
not fit the column fails before any data is read.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from sparkclean.functions.missing import column_type, is_missing, require_columns

# Defaults used when the people columns are filled without a value.
PEOPLE_DEFAULTS = {"age": 0.0, "salary": 0.0, "department": "Unknown", "city": "Unknown", "score": 0.0}

FILL_NULLS_SQL = """
SELECT id, name, age, salary, coalesce(department, 'Unassigned') AS department, city, score FROM people
"""

DROP_NULLS_COLUMN_SQL = "SELECT * FROM people WHERE age IS NOT NULL AND NOT isnan(age)"

DROP_NULLS_ANY_SQL = """
SELECT * FROM people
WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND NOT isnan(age)
  AND salary IS NOT NULL AND NOT isnan(salary) AND department IS NOT NULL AND city IS NOT NULL
  AND score IS NOT NULL AND NOT isnan(score)
"""

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def _check_fits(value: object, dtype: DataType, column: str) -> None:
    ok = False
    if isinstance(dtype, StringType):
        ok = isinstance(value, str)
    elif isinstance(dtype, IntegralType):
        ok = isinstance(value, int) and not isinstance(value, bool) and _LONG_MIN <= value <= _LONG_MAX
    elif isinstance(dtype, (FloatType, DoubleType)):
        ok = isinstance(value, (int, float)) and not isinstance(value, bool) and not (
            isinstance(value, float) and math.isnan(value)
        )
    elif isinstance(dtype, DecimalType):
        ok = isinstance(value, int) and not isinstance(value, bool)
    elif isinstance(dtype, BooleanType):
        ok = isinstance(value, bool)
    elif isinstance(dtype, DateType):
        ok = isinstance(value, _dt.date) and not isinstance(value, _dt.datetime)
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        ok = isinstance(value, _dt.datetime)
    if not ok:
        raise ValueError(f"value {value!r} does not fit column {column!r} of type {dtype.simpleString()}")


def _fill(df: DataFrame, column: str, value: object) -> Column:
    dtype = column_type(df, column)
    _check_fits(value, dtype, column)
    return F.when(is_missing(df, column), F.lit(value).cast(dtype)).otherwise(F.col(column))


def fill_nulls(df: DataFrame, column: str, value: object) -> DataFrame:
    """Replace the missing values of ``column`` with ``value``; other columns are untouched."""
    return df.withColumn(column, _fill(df, column, value))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Fill several columns at once, each with its own default, in one projection."""
    defaults = PEOPLE_DEFAULTS if defaults is None else defaults
    return df.withColumns({c: _fill(df, c, v) for c, v in defaults.items()})


def drop_nulls_column(df: DataFrame, column: str) -> DataFrame:
    """Drop the rows whose ``column`` is missing."""
    require_columns(df, [column])
    return df.filter(~is_missing(df, column))


def drop_nulls_any(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the rows with no missing value in ``columns`` (all columns by default)."""
    columns = df.columns if columns is None else list(columns)
    require_columns(df, columns)
    keep = F.lit(True)
    for c in columns:
        keep = keep & ~is_missing(df, c)
    return df.filter(keep)
