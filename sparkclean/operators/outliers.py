"""Outliers: range and threshold flags, keyed value fixes, and interquartile fences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclean.functions.missing import column_type, is_missing, require_columns

FLAG_OUT_OF_RANGE_SQL = """
SELECT id, age FROM accounts WHERE age IS NOT NULL AND NOT isnan(age) AND (age < 0 OR age > 120)
"""

FLAG_ABOVE_THRESHOLD_SQL = """
SELECT id, balance, currency FROM accounts WHERE balance IS NOT NULL AND NOT isnan(balance) AND balance > 9000
"""


def out_of_range(df: DataFrame, column: str, low: float | None = 0, high: float | None = 120):
    """The predicate: ``column`` not missing and below ``low`` or above ``high`` (bounds pass)."""
    col = F.col(column)
    outside = F.lit(False)
    if low is not None:
        outside = outside | (col < F.lit(low))
    if high is not None:
        outside = outside | (col > F.lit(high))
    return ~is_missing(df, column) & outside


def flag_out_of_range(df: DataFrame, column: str = "age", low: float = 0, high: float = 120,
                      keep: Sequence[str] = ("id",)) -> DataFrame:
    """Rows whose ``column`` lies outside [low, high]; nothing is changed."""
    require_columns(df, [column, *keep])
    return df.filter(out_of_range(df, column, low, high)).select(*keep, column)


def flag_above_threshold(df: DataFrame, column: str = "balance", high: float = 9000,
                         keep: Sequence[str] = ("id",), extra: Sequence[str] = ("currency",)) -> DataFrame:
    """Rows whose ``column`` is strictly above ``high``, whatever else they hold."""
    require_columns(df, [column, *keep, *extra])
    return df.filter(out_of_range(df, column, None, high)).select(*keep, column, *extra)


def fix_values(df: DataFrame, key: str, column: str, fixes: DataFrame) -> DataFrame:
    """Set ``column`` on the rows whose ``key`` appears in ``fixes`` (columns ``key``, ``value``).

    A null value sets null. ``fixes`` must hold each key once; a repeated key
    fails the job rather than picking one silently.
    """
    require_columns(df, [key, column])
    dtype = column_type(df, column)
    checked = fixes.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.first("value").alias("_value")
    ).select(
        F.col(key).alias("_key"),
        F.when(F.col("_n") == 1, F.col("_value")).otherwise(
            F.raise_error(F.concat(F.lit("repeated key in fixes: "), F.col(key).cast("string")))
        ).alias("_value"),
        F.lit(True).alias("_hit"),
    )
    joined = df.join(checked, F.col(key) == F.col("_key"), "left")
    value = F.when(F.col("_hit"), F.col("_value").cast(dtype)).otherwise(F.col(column))
    return joined.withColumn(column, value).select(*df.columns)
