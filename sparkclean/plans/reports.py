"""Reports over the cleaning domain's tables.

Purchases are the largest table and one customer can hold a large share of
it, so every report first collapses re-delivered copies (one row per order),
then pre-aggregates by the report key before any join with accounts: a join
then sees one row per key instead of one per purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkclean.functions.currency import usd_rate
from sparkclean.functions.dates import date_parse_sql, valid_date_shape
from sparkclean.functions.missing import is_missing
from sparkclean.functions.phones import normalize_phone, valid_phone
from sparkclean.functions.prices import parse_price_strip, parse_price_strip_decimal, parse_price_token
from sparkclean.operators.dedup import dedup_on_key
from sparkclean.operators.fixes import split_fixes
from sparkclean.operators.integrity import flag_orphans
from sparkclean.operators.normalize import normalize_dates, normalize_phones
from sparkclean.operators.outliers import out_of_range

_STRIP_BLANKS = r"\A\s+|\s+\z"

CUSTOMER_ORDER_VALUE_SQL = """
WITH o AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at) = 1),
p AS (SELECT customer_id,
             CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]*\\.?[0-9]*')
                   AND regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]')
                  THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DECIMAL(38,10)) END AS amount
      FROM o WHERE customer_id IN (SELECT id FROM accounts))
SELECT customer_id, count(*) AS order_count, count(*) FILTER (WHERE amount IS NULL) AS unparsed_count,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS price_total
FROM p GROUP BY customer_id
"""

USD_BALANCE_BY_COUNTRY_SQL = """
SELECT country, count(*) AS account_count,
       CAST(sum(CASE WHEN balance IS NULL OR isnan(balance) THEN NULL
                     ELSE round(CAST(balance AS DECIMAL(30,2)) * CAST(coalesce(r.rate, 1.0) AS DECIMAL(10,6)), 2)
                END) AS DOUBLE) AS balance_usd_total,
       count(*) FILTER (WHERE r.rate IS NULL) AS unknown_rate_count
FROM accounts a
LEFT JOIN (VALUES ('USD', 1.0), ('INR', 0.012), ('EUR', 1.08), ('GBP', 1.27)) AS r(code, rate)
  ON a.currency = r.code
GROUP BY country
"""

OUTLIER_COUNTS_BY_COUNTRY_SQL = """
SELECT country, count(*) AS account_count,
       count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(age) AND (age < 0 OR age > 120)) AS age_outliers,
       count(*) FILTER (WHERE balance IS NOT NULL AND NOT isnan(balance) AND balance > 9000) AS balance_outliers,
       count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS missing_age
FROM accounts GROUP BY country
"""

ORPHAN_RATE_BY_MONTH_SQL = """
WITH o AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at) = 1)
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month_start, count(*) AS order_count,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM accounts)) AS orphan_count,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM accounts)) / count(*)
         AS orphan_share
FROM o GROUP BY 1
"""

PRODUCT_SALES_SQL = """
WITH o AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at) = 1)
SELECT lower(regexp_replace(product, '^\\s+|\\s+$', '', 'g')) AS product_key, count(*) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS quantity_total,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]*\\.?[0-9]*')
                              AND regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]')
                             THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DECIMAL(38,10)) END), 0)
            AS DOUBLE) AS price_total
FROM o GROUP BY 1
"""

LATE_PURCHASE_REPORT_SQL = """
WITH o AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at) = 1),
d AS (SELECT CAST(ordered_at AS DATE) AS order_date, epoch_us(received_at) - epoch_us(ordered_at) AS delay FROM o)
SELECT order_date, count(*) AS order_count, count(*) FILTER (WHERE delay > 86400000000) AS late_count,
       CAST(max(floor(delay / 1000000)) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY order_date
"""

DUPLICATE_PHONE_GROUPS_SQL = """
WITH n AS (SELECT id, lower(email) AS email, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone
           FROM contacts)
SELECT phone, count(DISTINCT id) AS contact_count, count(DISTINCT email) AS email_count, min(id) AS first_id
FROM n WHERE regexp_full_match(phone, '[0-9]{10}')
GROUP BY phone HAVING count(DISTINCT id) >= 2
"""

QUARANTINE_CONTACTS_SQL = f"""
WITH n AS (
  SELECT id, email, coalesce(strftime(_date, '%Y-%m-%d'), join_date) AS join_date,
         right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone
  FROM ({date_parse_sql("contacts", "join_date")})),
r AS (SELECT id, list_filter([
        CASE WHEN join_date IS NOT NULL AND NOT regexp_full_match(join_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN 'bad_date' END,
        CASE WHEN phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{{10}}') THEN 'bad_phone' END,
        CASE WHEN email IS NULL THEN 'no_email' END], lambda x: x IS NOT NULL) AS reasons
      FROM n)
SELECT id, reasons FROM r WHERE len(reasons) > 0
"""

QUARANTINE_PURCHASES_SQL = """
WITH o AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at) = 1),
r AS (SELECT order_id,
        list_filter([
          CASE WHEN NOT (regexp_full_match(regexp_replace(coalesce(price, ''), '[^0-9.]', '', 'g'), '[0-9]*\\.?[0-9]*')
                         AND regexp_matches(regexp_replace(coalesce(price, ''), '[^0-9.]', '', 'g'), '[0-9]'))
               THEN 'bad_price' END,
          CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' END,
          CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT id FROM accounts) THEN 'orphan' END],
          lambda x: x IS NOT NULL) AS reasons
      FROM o)
SELECT order_id, reasons FROM r WHERE len(reasons) > 0
"""


def _orders(purchases: DataFrame) -> DataFrame:
    return dedup_on_key(purchases, "order_id")


def _price_total() -> F.Column:
    """Sum of the readable prices, exact below 10^28; 0 if none."""
    exact, number = parse_price_strip_decimal(F.col("price")), parse_price_strip(F.col("price"))
    return (
        F.coalesce(F.sum(exact), F.lit(0)).cast("double")
        + F.coalesce(F.sum(F.when(exact.isNull(), number)), F.lit(0.0))
    ).alias("price_total")


def customer_order_value(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account with orders: distinct orders, unreadable prices and the sum of readable ones (exact below 10^28)."""
    orders = _orders(purchases.select("order_id", "customer_id", "price"))
    per_customer = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(parse_price_strip(F.col("price")).isNull()).alias("unparsed_count"),
            _price_total(),
        )
    )
    known = accounts.select(F.col("id").alias("_id"))
    return per_customer.join(known, F.col("customer_id") == F.col("_id"), "left_semi")


def usd_balance_by_country(accounts: DataFrame) -> DataFrame:
    """Per stored country: accounts, the exact sum of balances in US dollars, unknown-rate accounts."""
    rate = usd_rate(F.col("currency"))
    amount = F.when(~is_missing(accounts, "balance"), F.round(
        F.col("balance").cast("decimal(30,2)") * F.coalesce(rate, F.lit("1.0").cast("decimal(10,6)")), 2))
    return accounts.groupBy("country").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum(amount).cast("double").alias("balance_usd_total"),
        F.count_if(rate.isNull()).alias("unknown_rate_count"),
    )


def outlier_counts_by_country(accounts: DataFrame) -> DataFrame:
    """Per stored country: accounts, age and balance outliers, and missing ages."""
    return accounts.groupBy("country").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.count_if(out_of_range(accounts, "age", 0, 120)).alias("age_outliers"),
        F.count_if(out_of_range(accounts, "balance", None, 9000)).alias("balance_outliers"),
        F.count_if(is_missing(accounts, "age")).alias("missing_age"),
    )


def orphan_rate_by_month(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per month of ordering: distinct orders, those without an account, and their share."""
    orders = _orders(purchases.select("order_id", "customer_id", "ordered_at"))
    per_key = orders.groupBy(
        F.trunc(F.to_date(F.col("ordered_at")), "month").alias("month_start"), "customer_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    flagged = flag_orphans(per_key, "customer_id", accounts, "id", "_orphan")
    return flagged.groupBy("month_start").agg(
        F.sum("_n").cast("bigint").alias("order_count"),
        F.coalesce(F.sum(F.when(F.col("_orphan"), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_count"),
    ).withColumn("orphan_share", F.col("orphan_count") / F.col("order_count"))


def product_key(product: F.Column) -> F.Column:
    """A product code without surrounding blanks, in lower case."""
    return F.lower(F.regexp_replace(product, _STRIP_BLANKS, ""))


def product_sales(purchases: DataFrame) -> DataFrame:
    """Per product code (trimmed, lower-cased): distinct orders, units and the sum of readable prices."""
    orders = _orders(purchases.select("order_id", "product", "quantity", "price"))
    return orders.groupBy(product_key(F.col("product")).alias("product_key")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").cast("bigint").alias("quantity_total"),
        _price_total(),
    )


def late_purchase_report(purchases: DataFrame, late_hours: float = 24) -> DataFrame:
    """Per order day: distinct orders, those received more than ``late_hours`` late, the longest delay."""
    delay = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("received_at"))
    per_order = purchases.groupBy(F.to_date(F.col("ordered_at")).alias("order_date"), "order_id").agg(
        F.max(delay).alias("_delay")
    )
    threshold = int(late_hours * 3600 * 1_000_000)
    return per_order.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("_delay") > F.lit(threshold)).alias("late_count"),
        F.max(F.floor(F.col("_delay") / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
    )


def duplicate_phone_groups(contacts: DataFrame) -> DataFrame:
    """Normalized ten-digit phones held by at least two ids, with distinct ids and emails."""
    phones = contacts.select(
        "id", F.lower(F.col("email")).alias("_email"), normalize_phone(F.col("phone")).alias("phone")
    ).filter(F.col("phone").rlike(r"\A[0-9]{10}\z"))
    return (
        phones.groupBy("phone")
        .agg(
            F.count_distinct("id").alias("contact_count"),
            F.count_distinct("_email").alias("email_count"),
            F.min("id").alias("first_id"),
        )
        .filter(F.col("contact_count") >= 2)
    )


def _reasons(*pairs) -> F.Column:
    return F.filter(F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs]), lambda x: x.isNotNull())


def contact_quarantine(contacts: DataFrame) -> DataFrame:
    """Contacts with normalized dates and phones, ``reasons`` they still fail and ``is_held`` where there is one."""
    norm = normalize_phones(normalize_dates(contacts, "join_date", "_parsed"), "phone").drop("_parsed")
    reasons = _reasons(
        (~valid_date_shape(F.col("join_date")), "bad_date"),
        (~valid_phone(F.col("phone")), "bad_phone"),
        (F.col("email").isNull(), "no_email"),
    )
    return norm.withColumn("reasons", reasons).withColumn("is_held", F.size("reasons") > 0)


def purchase_quarantine(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every order once with ``price_amount``, the ``reasons`` it fails and ``is_held`` where there is one."""
    orders = _orders(purchases).withColumn("price_amount", parse_price_strip(F.col("price")))
    flagged = flag_orphans(orders, "customer_id", accounts, "id", "_orphan")
    reasons = _reasons(
        (F.col("price_amount").isNull(), "bad_price"),
        (F.col("quantity").isNull() | (F.col("quantity") < 1), "bad_quantity"),
        (F.col("_orphan"), "orphan"),
    )
    return flagged.withColumn("reasons", reasons).withColumn("is_held", F.size("reasons") > 0).drop("_orphan")


# Price text styles, tried in order; the first pattern matching the trimmed text names the style.
PRICE_STYLES = [
    ("plain", r"\A[0-9]+(\.[0-9]+)?\z"),
    ("symbol", r"\A[$€£¥][0-9][0-9,]*(\.[0-9]+)?\z"),
    ("negative", r"\A-[$€£¥]?[0-9][0-9,]*(\.[0-9]+)?\z"),
    ("code", r"\A[A-Za-z]+\.?\s?[0-9][0-9,]*(\.[0-9]+)?\z"),
    ("decimal_comma", r"\A[0-9]{1,3}(\.[0-9]{3})*,[0-9]{1,2}\z"),
    ("thousands", r"\A[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"),
    ("no_digits", r"\A[^0-9]+\z"),
]

PRICE_STYLE_BREAKDOWN_SQL = """
WITH t AS (
  SELECT price, regexp_replace(price, '^\\s+|\\s+$', '', 'g') AS p,
         CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]*\\.?[0-9]*')
               AND regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]')
              THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS strip_amount,
         CAST(nullif(replace(regexp_extract(price, '[0-9][0-9,]*(\\.[0-9]+)?', 0), ',', ''), '') AS DOUBLE)
           AS token_amount
  FROM purchases),
s AS (
  SELECT *, CASE
      WHEN price IS NULL THEN 'null'
      WHEN p = '' THEN 'blank'
      WHEN regexp_full_match(p, '[0-9]+(\\.[0-9]+)?') THEN 'plain'
      WHEN regexp_full_match(p, '[$€£¥][0-9][0-9,]*(\\.[0-9]+)?') THEN 'symbol'
      WHEN regexp_full_match(p, '-[$€£¥]?[0-9][0-9,]*(\\.[0-9]+)?') THEN 'negative'
      WHEN regexp_full_match(p, '[A-Za-z]+\\.?\\s?[0-9][0-9,]*(\\.[0-9]+)?') THEN 'code'
      WHEN regexp_full_match(p, '[0-9]{1,3}(\\.[0-9]{3})*,[0-9]{1,2}') THEN 'decimal_comma'
      WHEN regexp_full_match(p, '[0-9]{1,3}(,[0-9]{3})+(\\.[0-9]+)?') THEN 'thousands'
      WHEN regexp_full_match(p, '[^0-9]+') THEN 'no_digits'
      ELSE 'other' END AS style
  FROM t)
SELECT style, count(*) AS row_count, count(*) / (SELECT count(*) FROM purchases) AS share,
       count(*) FILTER (WHERE strip_amount IS NULL) AS strip_unreadable,
       count(*) FILTER (WHERE token_amount IS NULL) AS token_unreadable,
       count(*) FILTER (WHERE strip_amount IS NOT NULL AND token_amount IS NOT NULL
                        AND strip_amount <> token_amount) AS modes_disagree
FROM s GROUP BY style
"""

FIX_CONFLICTS_SQL = """
WITH valid AS (
  SELECT f.* FROM account_fixes f
  WHERE f.column_name IN ('age', 'balance') AND EXISTS (SELECT 1 FROM accounts a WHERE a.id = f.account_id)),
latest AS (
  SELECT account_id, column_name, count(*) AS fix_count, max(issued_at) AS latest_at FROM valid GROUP BY 1, 2)
SELECT l.account_id, l.column_name, l.fix_count, count(*) AS tied_at_latest,
       count(DISTINCT coalesce(CAST(v.new_value AS VARCHAR), 'null')) AS distinct_latest_values,
       max(v.fix_id) AS winning_fix_id
FROM latest l JOIN valid v
  ON v.account_id = l.account_id AND v.column_name = l.column_name AND v.issued_at = l.latest_at
GROUP BY l.account_id, l.column_name, l.fix_count
HAVING count(*) > 1
"""


def price_style_breakdown(purchases: DataFrame) -> DataFrame:
    """Purchases per written price style, with how often each parse mode fails or the two disagree.

    Styles: 'null', 'blank', then the first of PRICE_STYLES whose pattern matches the
    trimmed text, else 'other'. Every row counts, re-deliveries included. A style
    where strip and token modes disagree (such as a code with a dot, 'Rs.300') is
    one where the strip mode shifts the amount; a decimal comma ('5,55') is read
    a hundred times too large by both modes.
    """
    text = F.regexp_replace(F.col("price"), _STRIP_BLANKS, "")
    style = F.when(F.col("price").isNull(), F.lit("null")).when(text == "", F.lit("blank"))
    for name, pattern in PRICE_STYLES:
        style = style.when(text.rlike(pattern), F.lit(name))
    style = style.otherwise(F.lit("other"))
    strip = parse_price_strip(F.col("price"))
    token = parse_price_token(F.col("price"))
    counts = purchases.groupBy(style.alias("style")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(strip.isNull()).alias("strip_unreadable"),
        F.count_if(token.isNull()).alias("token_unreadable"),
        F.count_if(strip.isNotNull() & token.isNotNull() & (strip != token)).alias("modes_disagree"),
    )
    # At most nine grouped rows reach this window.
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select("style", "row_count", (F.col("row_count") / total).alias("share"),
                         "strip_unreadable", "token_unreadable", "modes_disagree")


def fix_conflicts(accounts: DataFrame, fixes: DataFrame) -> DataFrame:
    """Account cells whose latest valid fixes tie on issue time, for review.

    Per (account_id, column_name) with at least two valid fixes at the latest
    issued_at: all its valid fixes, how many tie at the latest time, how many
    distinct values those carry (null counted as a value), and the fix that
    wins the tie (the larger fix_id). One aggregate per cell, no row-level join
    beyond checking that the account exists.
    """
    valid, _ = split_fixes(accounts, fixes)
    latest = valid.groupBy("account_id", "column_name").agg(
        F.count(F.lit(1)).alias("fix_count"), F.max("issued_at").alias("_latest")
    )
    at_latest = valid.join(latest, ["account_id", "column_name"]).filter(F.col("issued_at") == F.col("_latest"))
    return (
        at_latest.groupBy("account_id", "column_name", "fix_count")
        .agg(
            F.count(F.lit(1)).alias("tied_at_latest"),
            F.count_distinct(F.coalesce(F.col("new_value").cast("string"), F.lit("null"))).alias(
                "distinct_latest_values"),
            F.max("fix_id").alias("winning_fix_id"),
        )
        .filter(F.col("tied_at_latest") > 1)
    )
