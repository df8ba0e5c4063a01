"""Approximate answers with bounded error: distinct counts, quantiles, heavy hitters.

- distinct counts: HyperLogLog++ (``approx_count_distinct``), mergeable per task
- quantiles: Greenwald-Khanna summaries (``percentile_approx``), merged per group
- heavy hitters: a sketch of frequent items (``approx_top_k``) names a bounded set of
  candidates, which are then counted exactly. No shuffle of the full column is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclean.functions.missing import is_missing
from sparkclean.session import work_root

HEAVY_EMAILS_SQL = """
SELECT lower(email) AS email, count(*) AS approx_count FROM contacts
WHERE email IS NOT NULL
GROUP BY 1 HAVING count(*) > 0.0075 * (SELECT count(*) FROM contacts)
"""

# Largest table of fences that is broadcast to every task; above it the join shuffles.
BROADCAST_ROWS = 100_000


def approx_column_cardinality(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """(column_name, approx_distinct) for each of ``columns``, in one pass."""
    counts = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in columns])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("approx_distinct")) for c in columns]
    )
    return counts.select(F.inline(rows))


def approx_daily_customers(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order day: exact distinct orders and estimated distinct customers."""
    orders = purchases.groupBy(F.to_date(F.col("ordered_at")).alias("order_date"), "order_id").agg(
        F.min("customer_id").alias("customer_id")
    )
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"),
    )


def approx_balance_quantiles(accounts: DataFrame, value: str = "balance", group: str = "currency",
                             accuracy: int = 10_000) -> DataFrame:
    """Per group: count of present values and approximate 25th, 50th and 75th percentiles.

    ``accuracy`` bounds the rank error at n / accuracy.
    """
    present = accounts.filter(~is_missing(accounts, value))
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return present.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        group, "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def iqr_balance_outliers(accounts: DataFrame, value: str = "balance", group: str = "currency",
                         k: float = 1.5) -> DataFrame:
    """Rows whose ``value`` lies outside p25 - k*IQR .. p75 + k*IQR of their group."""
    q = approx_balance_quantiles(accounts, value, group)
    iqr = F.col("p75") - F.col("p25")
    fences = q.select(
        F.col(group).alias("_g"),
        (F.col("p25") - F.lit(k) * iqr).alias("low_fence"),
        (F.col("p75") + F.lit(k) * iqr).alias("high_fence"),
    )
    present = accounts.filter(~is_missing(accounts, value))
    # One fence row per group value: broadcast when that count is small, else shuffle.
    work_root(accounts.sparkSession)
    fences = fences.checkpoint(eager=True)
    if fences.count() <= BROADCAST_ROWS:
        fences = F.broadcast(fences)
    joined = present.join(fences, F.col(group).eqNullSafe(F.col("_g")), "inner")
    outside = (F.col(value) < F.col("low_fence")) | (F.col(value) > F.col("high_fence"))
    return joined.filter(outside).select("id", group, value, "low_fence", "high_fence")


def heavy_hitters(values: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """(value, count) for values held by more than ``report_share`` of all rows, nulls left out.

    ``values`` has one column, ``value``. A sketch of frequent items names the candidates, twice
    as many as can reach the share and one for null; their counts are then exact.
    """
    k = 2 * math.ceil(1 / report_share) + 1
    sketch = F.expr(f"approx_top_k(value, {k}, {100 * k})")
    top = values.agg(sketch.alias("top"), F.count(F.lit(1)).alias("total"))
    candidates = top.select("total", F.inline("top")).select("total", F.col("item").alias("value"))
    counted = values.join(F.broadcast(candidates), "value").groupBy("value", "total").agg(F.count(F.lit(1)).alias("count"))
    return counted.filter(F.col("count") > F.lit(report_share) * F.col("total")).select("value", "count")


def heavy_emails(contacts: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """(email, approx_count): lower-cased emails held by a large share of contacts rows."""
    values = contacts.select(F.lower(F.col("email")).alias("value"))
    return heavy_hitters(values, report_share).select(
        F.col("value").alias("email"), F.col("count").alias("approx_count")
    )
