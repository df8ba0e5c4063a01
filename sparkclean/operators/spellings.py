"""Different spellings of one value, such as 'US', ' us' and 'U.S.', and the one to write them all as."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORY_COLUMNS: dict[str, tuple[str, ...]] = {
    "people": ("department", "city"),
    "accounts": ("country", "currency"),
    "purchases": ("product",),
}

UNIFY_SPELLINGS_SQL = """
WITH cells AS (
  SELECT 'people' AS table_name, 'department' AS column_name, department AS spelling FROM people
  UNION ALL SELECT 'people', 'city', city FROM people
  UNION ALL SELECT 'accounts', 'country', country FROM accounts
  UNION ALL SELECT 'accounts', 'currency', currency FROM accounts
  UNION ALL SELECT 'purchases', 'product', product FROM purchases),
counted AS (
  SELECT table_name, column_name, spelling, count(*) AS row_count,
         regexp_replace(lower(spelling), '[^\\p{L}\\p{Nd}]', '', 'g') AS form
  FROM cells WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT table_name, column_name, spelling, row_count,
       CASE WHEN form = '' THEN spelling
            ELSE first_value(spelling) OVER (PARTITION BY table_name, column_name, form
                                             ORDER BY row_count DESC, spelling) END AS canonical
FROM counted
"""


def spelling_form(value: Column) -> Column:
    """What all spellings of one value share: its lower-cased letters and decimal digits."""
    return F.regexp_replace(F.lower(value), r"[^\p{L}\p{Nd}]", "")


def count_values(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]], name: str) -> DataFrame:
    """(table_name, column_name, ``name``, row_count) for every distinct value of ``columns`` that is not null."""
    counted = None
    for table, names in columns.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(name)) for c in names])
        part = tables[table].select(F.lit(table).alias("table_name"), F.inline(cells)).filter(F.col(name).isNotNull())
        part = part.groupBy("table_name", "column_name", name).agg(F.count(F.lit(1)).alias("row_count"))
        counted = part if counted is None else counted.unionByName(part)
    return counted


def find_spellings(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """(table_name, column_name, spelling, row_count, canonical) for every distinct value of ``columns``.

    The spelling with the most rows is canonical, then the first by code point. A value without
    letters and digits is its own canonical spelling. Nulls are left out.
    """
    counted = count_values(tables, columns, "spelling")
    form = spelling_form(F.col("spelling"))
    group = F.when(form != "", form).otherwise(F.concat(F.lit("="), F.col("spelling")))
    counted = counted.withColumn("form", group)
    keys = ["table_name", "column_name", "form"]
    best = counted.groupBy(*keys).agg(F.min(F.struct(-F.col("row_count"), F.col("spelling").alias("canonical"))).alias("b"))
    return counted.join(best, keys).select("table_name", "column_name", "spelling", "row_count", "b.canonical")


def rewrite_spellings(df: DataFrame, table: str, columns: Sequence[str], spellings: DataFrame) -> DataFrame:
    """``df`` with every value of ``columns`` in its canonical spelling."""
    order = df.columns
    for name in columns:
        changed = spellings.filter(
            (F.col("table_name") == table) & (F.col("column_name") == name) & (F.col("spelling") != F.col("canonical"))
        ).select(F.col("spelling").alias(name), F.col("canonical").alias("_canonical"))
        df = df.join(changed, name, "left").withColumn(name, F.coalesce("_canonical", name)).drop("_canonical")
    return df.select(*order)
