"""The patterns in which text columns are written, to find unexpected formats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMN_PATTERNS_SQL = """
WITH cells AS (
  SELECT 'people' AS table_name, 'name' AS column_name, name AS value FROM people
  UNION ALL SELECT 'people', 'department', department FROM people
  UNION ALL SELECT 'people', 'city', city FROM people
  UNION ALL SELECT 'contacts', 'name', name FROM contacts
  UNION ALL SELECT 'contacts', 'email', email FROM contacts
  UNION ALL SELECT 'contacts', 'join_date', join_date FROM contacts
  UNION ALL SELECT 'contacts', 'phone', phone FROM contacts
  UNION ALL SELECT 'accounts', 'name', name FROM accounts
  UNION ALL SELECT 'accounts', 'country', country FROM accounts
  UNION ALL SELECT 'accounts', 'currency', currency FROM accounts
  UNION ALL SELECT 'purchases', 'product', product FROM purchases
  UNION ALL SELECT 'purchases', 'price', price FROM purchases),
written AS (
  SELECT *, regexp_replace(translate(regexp_replace(value, '\\p{L}+', 'a', 'g'), '0123456789', '9999999999'),
                           '[^\\P{Nd}9]', '#', 'g') AS pattern
  FROM cells WHERE value IS NOT NULL)
SELECT table_name, column_name, pattern, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS row_share, min(value) AS example
FROM written GROUP BY table_name, column_name, pattern
"""


def pattern(value: Column) -> Column:
    """``value`` with each run of letters as 'a', each ASCII digit as '9' and each other decimal digit as '#'."""
    letters = F.regexp_replace(value, r"\p{L}+", "a")
    return F.regexp_replace(F.regexp_replace(letters, "[0-9]", "9"), r"[\p{Nd}&&[^0-9]]", "#")


def column_patterns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, pattern, row_count, row_share, example) for every text column, nulls left out.

    row_share is the pattern's share of the column's rows; example is its first value by code point.
    """
    counted = None
    for name, df in tables.items():
        texts = [c for c, kind in df.dtypes if kind == "string"]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts])
        part = df.select(F.lit(name).alias("table_name"), F.inline(cells)).filter("value IS NOT NULL")
        part = part.groupBy("table_name", "column_name", pattern(F.col("value")).alias("pattern"))
        part = part.agg(F.count(F.lit(1)).alias("row_count"), F.min("value").alias("example"))
        counted = part if counted is None else counted.unionByName(part)
    totals = counted.groupBy("table_name", "column_name").agg(F.sum("row_count").alias("_total"))
    return counted.join(totals, ["table_name", "column_name"]).select(
        "table_name", "column_name", "pattern", "row_count", (F.col("row_count") / F.col("_total")).alias("row_share"), "example"
    )
