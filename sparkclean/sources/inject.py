"""Defect injectors: build test tables with known defects from clean tables.

Every defect is keyed on row values (``k mod m``), never on random numbers, so
the output does not depend on partitioning and the planted counts can be
predicted exactly. Each injector is a single projection (or a filter and a
union), so it runs as one map-only stage over its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every m-th row (k mod m = 0) loses its value in this column.
NULL_EVERY = {"age": 5, "salary": 4, "department": 6, "city": 7, "score": 8}

# join_date styles by k mod 10, as Spark datetime patterns; the last one no reader accepts.
DATE_FORMATS = [
    "yyyy-MM-dd",
    "dd-MM-yyyy",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "MMM dd yyyy",
    "MMMM dd yyyy",
    "dd MMM yyyy",
    "dd MMMM yyyy",
    "yyyyMMdd",
    "yyyy/MM/dd",
]

# Currency codes by c_nationkey mod 5; JPY has no known rate.
CURRENCY_BY_NATION = ["USD", "INR", "EUR", "GBP", "JPY"]

# Price prefixes by k mod 4.
PRICE_PREFIXES = ["$", "", "€", "Rs."]

# Planted ages by k mod 50.
AGE_OUTLIERS = {1: 999.0, 3: -5.0, 7: 150.0}


INJECT_NULLS_SQL = """
SELECT c_custkey AS id, c_name AS name,
       CASE WHEN c_custkey % 5 <> 0 THEN CAST(20 + c_custkey % 50 AS DOUBLE) END AS age,
       CASE WHEN c_custkey % 4 <> 0 THEN c_acctbal END AS salary,
       CASE WHEN c_custkey % 6 <> 0 THEN c_mktsegment END AS department,
       CASE WHEN c_custkey % 7 <> 0 THEN 'City_' || CAST(c_nationkey AS VARCHAR) END AS city,
       CASE WHEN c_custkey % 8 <> 0 THEN CAST(c_custkey % 100 AS DOUBLE) / 100 END AS score
FROM customer
"""

INJECT_VIOLATIONS_SQL = """
SELECT c_custkey AS id, c_name AS name,
       CASE c_custkey % 50 WHEN 1 THEN 999.0 WHEN 3 THEN -5.0 WHEN 7 THEN 150.0
            ELSE CAST(20 + c_custkey % 50 AS DOUBLE) END AS age,
       ['USD', 'INR', 'EUR', 'GBP', 'JPY'][c_nationkey % 5 + 1] AS currency,
       c_acctbal AS balance
FROM customer
"""

INJECT_DUPLICATES_SQL = """
WITH base AS (SELECT o_orderkey AS id, 'User_' || CAST(o_orderkey AS VARCHAR) AS name,
                     'user' || CAST(o_orderkey AS VARCHAR) || '@example.com' AS email, o_totalprice AS score
              FROM orders)
SELECT * FROM base
UNION ALL SELECT id + 1000000000, name, email, score FROM base WHERE id % 20 = 0
UNION ALL SELECT id + 2000000000, name, upper(email), score FROM base WHERE id % 20 = 1
"""


INJECT_FORMATS_SQL = """
SELECT o_orderkey AS id,
       CASE o_orderkey % 10
         WHEN 0 THEN strftime(o_orderdate, '%Y-%m-%d') WHEN 1 THEN strftime(o_orderdate, '%d-%m-%Y')
         WHEN 2 THEN strftime(o_orderdate, '%m/%d/%Y') WHEN 3 THEN strftime(o_orderdate, '%d/%m/%Y')
         WHEN 4 THEN strftime(o_orderdate, '%b %d %Y') WHEN 5 THEN strftime(o_orderdate, '%B %d %Y')
         WHEN 6 THEN strftime(o_orderdate, '%d %b %Y') WHEN 7 THEN strftime(o_orderdate, '%d %B %Y')
         WHEN 8 THEN strftime(o_orderdate, '%Y%m%d') ELSE strftime(o_orderdate, '%Y/%m/%d') END AS join_date,
       CASE o_orderkey % 4
         WHEN 0 THEN p WHEN 1 THEN '+91-' || p[1:5] || '-' || p[6:10]
         WHEN 2 THEN p[1:5] || ' ' || p[6:10] ELSE '(' || p[1:3] || ') ' || p[4:6] || '-' || p[7:10] END AS phone
FROM (SELECT *, CAST(9000000000 + o_orderkey AS VARCHAR) AS p FROM orders)
"""

INJECT_ORPHANS_SQL = """
SELECT o_orderkey AS order_id,
       CASE WHEN o_orderkey % 5 = 0 THEN o_custkey + 1000000000 ELSE o_custkey END AS customer_id,
       ['$', '', '€', 'Rs.'][o_orderkey % 4 + 1] || CAST(CAST(o_totalprice AS DECIMAL(20,2)) AS VARCHAR) AS price,
       1 + o_orderkey % 9 AS quantity
FROM orders
"""


def _blank_every(value: Column, key: Column, every: int) -> Column:
    return F.when(F.pmod(key, F.lit(every)) != 0, value)


def inject_nulls(customer: DataFrame, every: dict[str, int] | None = None) -> DataFrame:
    """A people-shaped table from ``customer`` with nulls on every m-th key per column."""
    every = NULL_EVERY if every is None else every
    k = F.col("c_custkey")
    values = {
        "age": (F.lit(20) + F.pmod(k, F.lit(50))).cast("double"),
        "salary": F.col("c_acctbal"),
        "department": F.col("c_mktsegment"),
        "city": F.concat(F.lit("City_"), F.col("c_nationkey").cast("string")),
        "score": (F.pmod(k, F.lit(100)) / F.lit(100)).cast("double"),
    }
    cols = [k.alias("id"), F.col("c_name").alias("name")]
    for name, value in values.items():
        cols.append((_blank_every(value, k, every[name]) if name in every else value).alias(name))
    return customer.select(*cols)


def inject_duplicates(
    base: DataFrame,
    key: str = "id",
    exact_every: tuple[int, int] = (20, 0),
    exact_offset: int = 1_000_000_000,
    upper_every: tuple[int, int] = (20, 1),
    upper_offset: int = 2_000_000_000,
    upper_column: str = "email",
) -> DataFrame:
    """Append exact copies and copies with ``upper_column`` upper-cased, under new ids.

    Rows with ``key mod m = r`` for ``exact_every = (m, r)`` are copied as they are
    under ``key + exact_offset``; rows matching ``upper_every`` are copied with the
    column upper-cased under ``key + upper_offset``.
    """
    k = F.col(key)
    exact = base.filter(F.pmod(k, F.lit(exact_every[0])) == exact_every[1]).withColumn(
        key, k + F.lit(exact_offset)
    )
    upper = base.filter(F.pmod(k, F.lit(upper_every[0])) == upper_every[1]).withColumns(
        {key: k + F.lit(upper_offset), upper_column: F.upper(F.col(upper_column))}
    )
    return base.unionByName(exact).unionByName(upper)


def contacts_base(orders: DataFrame) -> DataFrame:
    """One contact per order: id, name User_k, email userk@example.com, score o_totalprice."""
    k = F.col("o_orderkey")
    return orders.select(
        k.alias("id"),
        F.concat(F.lit("User_"), k.cast("string")).alias("name"),
        F.concat(F.lit("user"), k.cast("string"), F.lit("@example.com")).alias("email"),
        F.col("o_totalprice").alias("score"),
    )


def _rotate(key: Column, options: list[Column]) -> Column:
    """Option ``key mod len(options)``; null for a null key."""
    slot = F.pmod(key, F.lit(len(options)))
    expr = F
    for i, option in enumerate(options):
        expr = expr.when(slot == i, option)
    return expr


def styled_dates(key: Column, day: Column, formats: list[str] | None = None) -> Column:
    """``day`` written in style ``key mod len(formats)``."""
    formats = DATE_FORMATS if formats is None else formats
    return _rotate(key, [F.date_format(day, f) for f in formats])


def styled_phones(key: Column, digits: Column) -> Column:
    """Ten ``digits`` in style ``key mod 4``: bare, +91-ddddd-ddddd, ddddd ddddd, (ddd) ddd-dddd."""
    def part(start: int, length: int) -> Column:
        return F.substring(digits, start, length)

    return _rotate(
        key,
        [
            digits,
            F.concat(F.lit("+91-"), part(1, 5), F.lit("-"), part(6, 5)),
            F.concat(part(1, 5), F.lit(" "), part(6, 5)),
            F.concat(F.lit("("), part(1, 3), F.lit(") "), part(4, 3), F.lit("-"), part(7, 4)),
        ],
    )


def inject_formats(orders: DataFrame) -> DataFrame:
    """Order dates and phone numbers written in rotating text styles, one row per order."""
    k = F.col("o_orderkey")
    digits = (F.lit(9_000_000_000) + k).cast("string")
    return orders.select(
        k.alias("id"),
        styled_dates(k, F.to_date(F.col("o_orderdate"))).alias("join_date"),
        styled_phones(k, digits).alias("phone"),
    )


def inject_violations(customer: DataFrame) -> DataFrame:
    """An account-shaped table with planted age outliers and mixed currency codes."""
    k = F.col("c_custkey")
    slot = F.pmod(k, F.lit(50))
    age = (F.lit(20) + slot).cast("double")
    for remainder, value in AGE_OUTLIERS.items():
        age = F.when(slot == remainder, F.lit(value)).otherwise(age)
    currency = _rotate(F.col("c_nationkey").cast("bigint"), [F.lit(c) for c in CURRENCY_BY_NATION])
    return customer.select(
        k.alias("id"),
        F.col("c_name").alias("name"),
        age.alias("age"),
        currency.alias("currency"),
        F.col("c_acctbal").alias("balance"),
    )


def inject_orphans(orders: DataFrame, orphan_every: int = 5, orphan_offset: int = 1_000_000_000) -> DataFrame:
    """A purchase-shaped table with dangling customer references and prices as styled text."""
    k = F.col("o_orderkey")
    customer_id = F.when(
        F.pmod(k, F.lit(orphan_every)) == 0, F.col("o_custkey") + F.lit(orphan_offset)
    ).otherwise(F.col("o_custkey"))
    amount = F.col("o_totalprice").cast("decimal(20,2)").cast("string")
    price = F.concat(_rotate(k, [F.lit(p) for p in PRICE_PREFIXES]), amount)
    return orders.select(
        k.alias("order_id"),
        customer_id.alias("customer_id"),
        price.alias("price"),
        (F.lit(1) + F.pmod(k, F.lit(9))).alias("quantity"),
    )
