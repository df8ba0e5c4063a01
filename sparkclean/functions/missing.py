"""Missing values: null everywhere, and NaN as well in float and double columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _field_type(df: DataFrame, name: str) -> DataType:
    for field in df.schema.fields:
        if field.name == name:
            return field.dataType
    raise ValueError(f"unknown column {name!r}; columns are {df.columns}")


def is_missing(df: DataFrame, name: str) -> Column:
    """True where ``name`` is null, or NaN when the column is floating point."""
    dtype = _field_type(df, name)
    col = F.col(name)
    if isinstance(dtype, (FloatType, DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_flags(df: DataFrame, names: Iterable[str]) -> dict[str, Column]:
    """``is_missing`` for several columns, keyed by column name."""
    return {name: is_missing(df, name) for name in names}


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ValueError naming the first column of ``names`` that ``df`` lacks."""
    for name in names:
        _field_type(df, name)


def column_type(df: DataFrame, name: str) -> DataType:
    """The data type of ``name``; ValueError when the column does not exist."""
    return _field_type(df, name)
