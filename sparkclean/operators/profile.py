"""Profiling: missing counts, distinct counts, first values, type summaries, previews.

Every profile is one global aggregate over the table (partial aggregation on
each task, a single small merge), plus, where first values are asked for, a
top-n by key (``TakeOrderedAndProject``: each task keeps its own n rows). The
two are combined with a scalar subquery, never with a join of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkclean.functions.dates import DATE_STYLES, clean_date_text, date_parse_sql, date_style_index, valid_date_shape
from sparkclean.functions.missing import column_type, is_missing, require_columns
from sparkclean.functions.phones import valid_phone
from sparkclean.functions.text import render_text

NULL_COUNTS_SQL = """
SELECT column_name, missing_count, row_count FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS missing_count, count(*) AS row_count FROM people
  UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL), count(*) FROM people
  UNION ALL SELECT 'age', count(*) FILTER (WHERE age IS NULL OR isnan(age)), count(*) FROM people
  UNION ALL SELECT 'salary', count(*) FILTER (WHERE salary IS NULL OR isnan(salary)), count(*) FROM people
  UNION ALL SELECT 'department', count(*) FILTER (WHERE department IS NULL), count(*) FROM people
  UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL), count(*) FROM people
  UNION ALL SELECT 'score', count(*) FILTER (WHERE score IS NULL OR isnan(score)), count(*) FROM people
)
"""

QUALITY_SUMMARY_SQL = """
SELECT count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT name, email, join_date, phone, score FROM contacts))
         AS exact_duplicates,
       count(*) FILTER (WHERE join_date IS NOT NULL
                        AND NOT regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS bad_dates,
       count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{10}')) AS bad_phones
FROM contacts
"""

NULL_PATTERN_COUNTS_SQL = """
WITH flags AS (
  SELECT concat_ws(',',
           CASE WHEN age IS NULL OR isnan(age) THEN 'age' END,
           CASE WHEN salary IS NULL OR isnan(salary) THEN 'salary' END,
           CASE WHEN department IS NULL THEN 'department' END,
           CASE WHEN city IS NULL THEN 'city' END,
           CASE WHEN score IS NULL OR isnan(score) THEN 'score' END) AS pattern,
         (CASE WHEN age IS NULL OR isnan(age) THEN 1 ELSE 0 END
          + CASE WHEN salary IS NULL OR isnan(salary) THEN 1 ELSE 0 END
          + CASE WHEN department IS NULL THEN 1 ELSE 0 END
          + CASE WHEN city IS NULL THEN 1 ELSE 0 END
          + CASE WHEN score IS NULL OR isnan(score) THEN 1 ELSE 0 END) AS n
  FROM people)
SELECT pattern, count(*) AS row_count, CAST(sum(n) AS BIGINT) AS missing_cells FROM flags GROUP BY pattern
"""

COLUMN_NULLS_SQL = """
SELECT 'department' AS column_name,
       (SELECT count(*) FROM people WHERE department IS NULL) AS missing_count,
       (SELECT count(*) FROM people) AS row_count,
       (SELECT coalesce(list(department ORDER BY id), []) FROM
          (SELECT id, department FROM people WHERE department IS NOT NULL ORDER BY id LIMIT 5)) AS first_values
"""

COLUMN_CARDINALITY_SQL = """
SELECT 'email' AS column_name,
       (SELECT count(DISTINCT email) FROM contacts) AS distinct_count,
       (SELECT coalesce(list(email ORDER BY id), []) FROM
          (SELECT id, email FROM contacts ORDER BY id LIMIT 8)) AS first_values
"""

DATE_STYLE_BREAKDOWN_SQL = f"""
SELECT CASE WHEN join_date IS NULL THEN 'null'
            ELSE coalesce({"[" + ", ".join(f"'{s}'" for s in DATE_STYLES) + "]"}[_style + 1], 'unparsed') END AS style,
       count(*) AS row_count, count(*) / (SELECT count(*) FROM contacts) AS share
FROM ({date_parse_sql("contacts", "join_date")}) GROUP BY 1
"""

PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS row_no,
       coalesce(CAST(id AS VARCHAR), '') AS id,
       coalesce(CAST(name AS VARCHAR), '') AS name,
       coalesce(CASE WHEN isnan(age) THEN NULL ELSE CAST(age AS VARCHAR) END, '') AS age,
       coalesce(CASE WHEN isnan(salary) THEN NULL ELSE CAST(salary AS VARCHAR) END, '') AS salary,
       coalesce(CAST(department AS VARCHAR), '') AS department,
       coalesce(CAST(city AS VARCHAR), '') AS city,
       coalesce(CASE WHEN isnan(score) THEN NULL ELSE CAST(score AS VARCHAR) END, '') AS score
FROM (SELECT * FROM people ORDER BY id LIMIT 5)
"""

COLUMN_PROFILE_SQL = """
WITH top AS (SELECT * FROM accounts ORDER BY id LIMIT 8)
SELECT 'id' AS column_name, 'bigint' AS data_type,
       (SELECT count(*) FILTER (WHERE id IS NULL) FROM accounts) AS missing_count,
       (SELECT list(CAST(id AS VARCHAR) ORDER BY id) FROM top) AS first_values
UNION ALL
SELECT 'name' AS column_name, 'string' AS data_type,
       (SELECT count(*) FILTER (WHERE name IS NULL) FROM accounts) AS missing_count,
       (SELECT list(CAST(name AS VARCHAR) ORDER BY id) FROM top) AS first_values
UNION ALL
SELECT 'age' AS column_name, 'double' AS data_type,
       (SELECT count(*) FILTER (WHERE age IS NULL OR isnan(age)) FROM accounts) AS missing_count,
       (SELECT list(CASE WHEN isnan(age) THEN NULL ELSE CAST(age AS VARCHAR) END ORDER BY id) FROM top) AS first_values
UNION ALL
SELECT 'country' AS column_name, 'string' AS data_type,
       (SELECT count(*) FILTER (WHERE country IS NULL) FROM accounts) AS missing_count,
       (SELECT list(CAST(country AS VARCHAR) ORDER BY id) FROM top) AS first_values
UNION ALL
SELECT 'currency' AS column_name, 'string' AS data_type,
       (SELECT count(*) FILTER (WHERE currency IS NULL) FROM accounts) AS missing_count,
       (SELECT list(CAST(currency AS VARCHAR) ORDER BY id) FROM top) AS first_values
UNION ALL
SELECT 'balance' AS column_name, 'double' AS data_type,
       (SELECT count(*) FILTER (WHERE balance IS NULL OR isnan(balance)) FROM accounts) AS missing_count,
       (SELECT list(CASE WHEN isnan(balance) THEN NULL ELSE CAST(balance AS VARCHAR) END ORDER BY id) FROM top) AS first_values
UNION ALL
SELECT 'updated_at' AS column_name, 'timestamp_ntz' AS data_type,
       (SELECT count(*) FILTER (WHERE updated_at IS NULL) FROM accounts) AS missing_count,
       (SELECT list(CAST(updated_at AS VARCHAR) ORDER BY id) FROM top) AS first_values
"""

TABLE_PROFILE_SQL = """
SELECT * FROM (
  SELECT 'accounts' AS table_name, 'id' AS column_name, 'bigint' AS data_type, count(*) AS row_count,
         count(*) FILTER (WHERE id IS NULL) AS missing_count FROM accounts
  UNION ALL SELECT 'accounts', 'name', 'string', count(*), count(*) FILTER (WHERE name IS NULL) FROM accounts
  UNION ALL SELECT 'accounts', 'age', 'double', count(*), count(*) FILTER (WHERE age IS NULL OR isnan(age)) FROM accounts
  UNION ALL SELECT 'accounts', 'country', 'string', count(*), count(*) FILTER (WHERE country IS NULL) FROM accounts
  UNION ALL SELECT 'accounts', 'currency', 'string', count(*), count(*) FILTER (WHERE currency IS NULL) FROM accounts
  UNION ALL SELECT 'accounts', 'balance', 'double', count(*),
                   count(*) FILTER (WHERE balance IS NULL OR isnan(balance)) FROM accounts
  UNION ALL SELECT 'accounts', 'updated_at', 'timestamp_ntz', count(*),
                   count(*) FILTER (WHERE updated_at IS NULL) FROM accounts
  UNION ALL SELECT 'purchases', 'order_id', 'bigint', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'customer_id', 'bigint', count(*),
                   count(*) FILTER (WHERE customer_id IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'product', 'string', count(*), count(*) FILTER (WHERE product IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'price', 'string', count(*), count(*) FILTER (WHERE price IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'quantity', 'bigint', count(*), count(*) FILTER (WHERE quantity IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'ordered_at', 'timestamp_ntz', count(*),
                   count(*) FILTER (WHERE ordered_at IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'received_at', 'timestamp_ntz', count(*),
                   count(*) FILTER (WHERE received_at IS NULL) FROM purchases
)
"""


def _first_values(df: DataFrame, order_by: str, values: dict[str, Column], n: int) -> DataFrame:
    """One row: for each name in ``values``, its values in the first ``n`` rows by ``order_by``.

    Null values stay in the lists as null elements.
    """
    top = df.select(F.col(order_by).alias("_order"), *[v.alias(k) for k, v in values.items()])
    top = top.orderBy(F.col("_order").asc_nulls_last()).limit(n)
    return top.agg(
        *[
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("_order"), F.col(k).alias("v")))), lambda s: s["v"]
            ).alias(k)
            for k in values
        ]
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``missing_count`` (null, NaN too in doubles), ``row_count``."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(df, c)).alias(c) for c in df.columns],
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_count")) for c in df.columns]
    )
    return counts.select(F.inline(rows), F.col("_rows").alias("row_count"))


def column_nulls(df: DataFrame, column: str, order_by: str = "id", n: int = 5) -> DataFrame:
    """Missing count, row count and the first ``n`` non-missing values (as text) by ``order_by``."""
    require_columns(df, [column, order_by])
    missing = is_missing(df, column)
    text = render_text(F.col(column), column_type(df, column))
    firsts = _first_values(df.filter(~missing), order_by, {"first_values": text}, n)
    counts = df.agg(F.count_if(missing).alias("missing_count"), F.count(F.lit(1)).alias("row_count"))
    return counts.select(
        F.lit(column).alias("column_name"), "missing_count", "row_count", firsts.scalar().alias("first_values")
    )


def column_cardinality(df: DataFrame, column: str, order_by: str = "id", n: int = 8) -> DataFrame:
    """Exact distinct count of non-null values, and the first ``n`` values (nulls kept) by ``order_by``."""
    require_columns(df, [column, order_by])
    text = render_text(F.col(column), column_type(df, column))
    firsts = _first_values(df, order_by, {"first_values": text}, n)
    counts = df.agg(F.count_distinct(F.col(column)).alias("distinct_count"))
    return counts.select(
        F.lit(column).alias("column_name"), "distinct_count", firsts.scalar().alias("first_values")
    )


def column_profile(df: DataFrame, order_by: str = "id", n: int = 8) -> DataFrame:
    """Per column: simple type name, missing count and the first ``n`` values as text."""
    require_columns(df, [order_by])
    fields = df.schema.fields
    texts = {f.name: render_text(F.col(f.name), f.dataType) for f in fields}
    firsts = _first_values(df, order_by, texts, n)
    packed = firsts.select(F.struct(*[F.col(f.name) for f in fields]).alias("s")).scalar()
    counts = df.agg(*[F.count_if(is_missing(df, f.name)).alias(f.name) for f in fields])
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f.name).alias("missing_count"),
                packed[f.name].alias("first_values"),
            )
            for f in fields
        ]
    )
    return counts.select(F.inline(rows))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): simple type name, row count and missing count."""
    out = None
    for table_name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(is_missing(df, c)).alias(c) for c in df.columns]
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f.name).alias("missing_count"),
                )
                for f in df.schema.fields
            ]
        )
        part = counts.select(F.inline(rows), "_rows").select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "data_type",
            F.col("_rows").alias("row_count"),
            "missing_count",
        )
        out = part if out is None else out.unionByName(part)
    return out


def preview(df: DataFrame, order_by: str = "id", n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by``, every value as text, missing values as ''."""
    require_columns(df, [order_by])
    top = df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
    texts = [F.coalesce(render_text(F.col(f.name), f.dataType), F.lit("")).alias(f.name) for f in df.schema.fields]
    # The window spans only the n rows kept by the limit.
    row_no = F.row_number().over(Window.orderBy(F.col(order_by).asc_nulls_last()))
    return top.select(row_no.cast("int").alias("row_no"), *texts)


def quality_summary(df: DataFrame, ignore: Sequence[str] = ("id", "received_at"),
                    date_col: str = "join_date", phone_col: str = "phone") -> DataFrame:
    """Rows, exact duplicates (ignoring ``ignore``), badly shaped dates and phones."""
    content = [c for c in df.columns if c not in ignore]
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*content))).alias("exact_duplicates"),
        F.count_if(~valid_date_shape(F.col(date_col))).alias("bad_dates"),
        F.count_if(~valid_phone(F.col(phone_col))).alias("bad_phones"),
    )


def null_pattern_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per combination of missing ``columns`` (comma-joined in the given order, '' for none)."""
    flags = [is_missing(df, c) for c in columns]
    pattern = F.concat_ws(",", *[F.when(flag, F.lit(c)) for c, flag in zip(columns, flags)])
    width = sum((F.when(flag, 1).otherwise(0) for flag in flags), F.lit(0))
    return (
        df.select(pattern.alias("pattern"), width.alias("_n"))
        .groupBy("pattern")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("_n").cast("bigint").alias("missing_cells"))
    )


def date_style_breakdown(df: DataFrame, column: str = "join_date") -> DataFrame:
    """Rows per date style that reads ``column`` ('unparsed' when none, 'null' for null), with shares."""
    styles = F.array(*[F.lit(s) for s in DATE_STYLES])
    staged = df.select(F.col(column), clean_date_text(F.col(column)).alias("_date_text"))
    idx = date_style_index(F.col("_date_text"), cleaned=True)
    style = F.when(F.col(column).isNull(), F.lit("null")).otherwise(
        F.coalesce(F.try_element_at(styles, idx + 1), F.lit("unparsed"))
    )
    counts = staged.groupBy(style.alias("style")).agg(F.count(F.lit(1)).alias("row_count"))
    # At most eleven grouped rows reach this window.
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select("style", "row_count", (F.col("row_count") / total).alias("share"))
