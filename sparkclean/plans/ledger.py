"""A purchase ledger in US dollars, made from text prices and the currencies of the orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclean.functions.currency import usd_rate
from sparkclean.functions.prices import parse_price_decimal_comma
from sparkclean.operators.dedup import dedup_on_key
from sparkclean.operators.integrity import flag_orphans
from sparkclean.plans.reports import product_key

PURCHASE_LEDGER_USD_SQL = """
WITH orders AS (
  SELECT *, regexp_extract(price, '[0-9]([0-9.,]*[0-9])?', 0) AS run FROM purchases p
  WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.customer_id)
  QUALIFY row_number() OVER (PARTITION BY order_id) = 1),
priced AS (
  SELECT *, CASE WHEN regexp_matches(run, ',[0-9]{1,2}$')
                 THEN regexp_replace(regexp_replace(run, ',[0-9]{1,2}$', ''), '[.,]', '', 'g')
                      || '.' || regexp_extract(run, ',([0-9]{1,2})$', 1)
                 ELSE nullif(replace(regexp_extract(price, '[0-9][0-9,]*(\\.[0-9]+)?', 0), ',', ''), '') END AS amount
  FROM orders)
SELECT p.order_id, customer_id, product, quantity, ordered_at, CAST(amount AS DOUBLE) AS price_amount, c.currency,
       r.rate IS NOT NULL AS known_rate,
       CAST(round(CAST(amount AS DECIMAL(24,8)) * CAST(coalesce(r.rate, 1.0) AS DECIMAL(10,6)), 2) AS DOUBLE)
         AS amount_usd
FROM priced p LEFT JOIN purchase_currencies c ON c.order_id = p.order_id
LEFT JOIN (VALUES ('USD', 1.0), ('INR', 0.012), ('EUR', 1.08), ('GBP', 1.27)) AS r(code, rate)
  ON c.currency = r.code
"""

LEDGER_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month_start,
       lower(regexp_replace(product, '^\\s+|\\s+$', '', 'g')) AS product_key, count(*) AS order_count,
       CAST(coalesce(sum(CAST(amount_usd AS DECIMAL(30,2))), 0) AS DOUBLE) AS sales_usd,
       count(*) FILTER (WHERE amount_usd IS NULL OR NOT known_rate) / count(*) AS unknown_share
FROM ({PURCHASE_LEDGER_USD_SQL}) GROUP BY 1, 2
"""


def _in_usd(amount: Column, rate: Column) -> Column:
    """``amount`` times ``rate`` to the cent, exact below 10^16; larger amounts have no cents to round."""
    exact = F.round(amount.try_cast("decimal(28,12)") * rate.cast("decimal(9,6)"), 2)
    return F.coalesce(exact.cast("double"), amount * rate.cast("double"))


def purchase_ledger(purchases: DataFrame, currencies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every order once, with its amount in US dollars and ``is_orphan`` where it has no account.

    Codes without a rate count as dollars and have ``known_rate`` false.
    """
    orders = flag_orphans(dedup_on_key(purchases, "order_id"), "customer_id", accounts, "id")
    rate = usd_rate(F.col("currency"))
    priced = orders.join(currencies.select("order_id", "currency"), "order_id", "left").withColumns({
        "price_amount": parse_price_decimal_comma(F.col("price")),
        "known_rate": rate.isNotNull(),
        "rate": F.coalesce(rate, F.lit(1).cast("decimal(10,6)")),
    })
    return priced.select(
        "order_id", "customer_id", "product", "quantity", "ordered_at", "price_amount", "currency", "known_rate",
        _in_usd(F.col("price_amount"), F.col("rate")).alias("amount_usd"), "is_orphan",
    )


def ledger_gaps(ledger: DataFrame) -> DataFrame:
    """One row: orders of the ledger, those with an unreadable price and those without a known rate."""
    return ledger.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("price_amount").isNull()).alias("unreadable_prices"),
        F.count_if(~F.col("known_rate")).alias("unknown_rates"),
    )


def ledger_by_month(ledger: DataFrame) -> DataFrame:
    """Per month of ordering and product code: orders, their sum in US dollars and the share without a price or rate.

    Sums are exact below 10^34 dollars; larger amounts are added as doubles.
    """
    cents = F.col("amount_usd").try_cast("decimal(36,2)")
    return ledger.groupBy(
        F.trunc(F.to_date("ordered_at"), "month").alias("month_start"), product_key(F.col("product")).alias("product_key")
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        (
            F.coalesce(F.sum(cents).cast("double"), F.lit(0.0))
            + F.coalesce(F.sum(F.when(cents.isNull(), F.col("amount_usd"))), F.lit(0.0))
        ).alias("sales_usd"),
        (F.count_if(F.col("amount_usd").isNull() | ~F.col("known_rate")) / F.count(F.lit(1))).alias("unknown_share"),
    )
