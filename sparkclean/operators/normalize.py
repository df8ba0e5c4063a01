"""Normalization and validation of text columns: dates, phones, case, prices, currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclean.functions.currency import convert_to_usd, usd_rate
from sparkclean.functions.dates import clean_date_text, date_parse_sql, date_style_index, parse_date, valid_date_shape
from sparkclean.functions.missing import require_columns
from sparkclean.functions.phones import normalize_phone, valid_phone
from sparkclean.functions.prices import parse_price_decimal_comma, parse_price_strip, parse_price_token

VALIDATE_DATES_SQL = """
SELECT id, join_date, join_date IS NULL OR regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS is_valid
FROM contacts
"""

VALIDATE_PHONES_SQL = """
SELECT id, phone, phone IS NULL OR regexp_full_match(phone, '[0-9]{10}') AS is_valid FROM contacts
"""

NORMALIZE_PHONES_SQL = """
SELECT id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone FROM contacts
"""

NORMALIZE_LOWER_SQL = "SELECT id, lower(email) AS email FROM contacts"

NORMALIZE_UPPER_SQL = "SELECT id, upper(country) AS country FROM accounts"

PARSE_PRICES_SQL = """
SELECT order_id, price,
       CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]*\\.?[0-9]*')
             AND regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]')
            THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS price_amount
FROM purchases
"""

PARSE_PRICES_TOKEN_SQL = """
SELECT order_id, price,
       CAST(nullif(replace(regexp_extract(price, '[0-9][0-9,]*(\\.[0-9]+)?', 0), ',', ''), '') AS DOUBLE)
         AS price_amount
FROM purchases
"""

DECIMAL_COMMA_PRICES_SQL = """
SELECT order_id, price,
       CAST(CASE WHEN regexp_matches(run, ',[0-9]{1,2}$')
                 THEN regexp_replace(regexp_replace(run, ',[0-9]{1,2}$', ''), '[.,]', '', 'g')
                      || '.' || regexp_extract(run, ',([0-9]{1,2})$', 1)
                 ELSE nullif(replace(regexp_extract(price, '[0-9][0-9,]*(\\.[0-9]+)?', 0), ',', ''), '') END
            AS DOUBLE) AS price_amount
FROM (SELECT *, regexp_extract(price, '[0-9]([0-9.,]*[0-9])?', 0) AS run FROM purchases)
"""

NORMALIZE_DATES_SQL = f"""
SELECT id, coalesce(strftime(_date, '%Y-%m-%d'), join_date) AS join_date, _date IS NOT NULL AS parsed
FROM ({date_parse_sql("contacts", "join_date")})
"""

CONVERT_CURRENCY_SQL = """
SELECT id, currency AS original_currency,
       CAST(coalesce(r.rate, 1.0) AS DOUBLE) AS rate,
       r.rate IS NOT NULL AS known_rate,
       CASE WHEN balance IS NULL OR isnan(balance) THEN NULL
            ELSE CAST(round(CAST(balance AS DECIMAL(30,2)) * CAST(coalesce(r.rate, 1.0) AS DECIMAL(10,6)), 2)
                      AS DOUBLE) END AS balance,
       'USD' AS currency
FROM accounts a
LEFT JOIN (VALUES ('USD', 1.0), ('INR', 0.012), ('EUR', 1.08), ('GBP', 1.27)) AS r(code, rate)
  ON a.currency = r.code
"""


def normalize_dates(df: DataFrame, column: str = "join_date", flag: str = "parsed") -> DataFrame:
    """Rewrite dates written in a known style as YYYY-MM-DD; others stay as they were.

    Adds boolean ``flag``: true where the text was read. Null stays null, unread.
    """
    require_columns(df, [column])
    staged = df.withColumn("_date_text", clean_date_text(F.col(column)))
    staged = staged.withColumn("_date", parse_date(F.col("_date_text"), cleaned=True))
    return staged.withColumns(
        {
            column: F.coalesce(F.date_format(F.col("_date"), "yyyy-MM-dd"), F.col(column)),
            flag: F.col("_date").isNotNull(),
        }
    ).drop("_date_text", "_date")


def date_styles(df: DataFrame, column: str = "join_date") -> DataFrame:
    """Adds ``date_style``: the index of the style that reads ``column``, null when none does."""
    require_columns(df, [column])
    staged = df.withColumn("_date_text", clean_date_text(F.col(column)))
    return staged.withColumn("date_style", date_style_index(F.col("_date_text"), cleaned=True)).drop("_date_text")


def normalize_phones(df: DataFrame, column: str = "phone", digits: int = 10) -> DataFrame:
    """Keep only ASCII digits, then the last ``digits`` of them."""
    require_columns(df, [column])
    return df.withColumn(column, normalize_phone(F.col(column), digits))


def normalize_lower(df: DataFrame, column: str) -> DataFrame:
    """Lower-case ``column`` (full Unicode); nothing is trimmed."""
    require_columns(df, [column])
    return df.withColumn(column, F.lower(F.col(column)))


def normalize_upper(df: DataFrame, column: str) -> DataFrame:
    """Upper-case ``column`` (full Unicode); nothing is trimmed."""
    require_columns(df, [column])
    return df.withColumn(column, F.upper(F.col(column)))


def validate_dates(df: DataFrame, column: str = "join_date", flag: str = "is_valid") -> DataFrame:
    """Adds ``flag``: true when ``column`` is null or shaped dddd-dd-dd (shape only)."""
    require_columns(df, [column])
    return df.withColumn(flag, valid_date_shape(F.col(column)))


def validate_phones(df: DataFrame, column: str = "phone", flag: str = "is_valid", digits: int = 10) -> DataFrame:
    """Adds ``flag``: true when ``column`` is null or exactly ``digits`` ASCII digits."""
    require_columns(df, [column])
    return df.withColumn(flag, valid_phone(F.col(column), digits))


def parse_prices(df: DataFrame, column: str = "price", mode: str = "strip", target: str = "price_amount") -> DataFrame:
    """Adds ``target``: the number in price text, by ``mode`` 'strip', 'token' or 'decimal_comma'."""
    require_columns(df, [column])
    if mode == "strip":
        value = parse_price_strip(F.col(column))
    elif mode == "token":
        value = parse_price_token(F.col(column))
    elif mode == "decimal_comma":
        value = parse_price_decimal_comma(F.col(column))
    else:
        raise ValueError(f"unknown price mode {mode!r}; use 'strip', 'token' or 'decimal_comma'")
    return df.withColumn(target, value)


def convert_currency(df: DataFrame, amount: str = "balance", currency: str = "currency",
                     rates: dict[str, str] | None = None, target: str = "USD") -> DataFrame:
    """Convert ``amount`` to US dollars and relabel ``currency``.

    Adds ``original_currency``, ``rate`` (as used, 1.0 for unknown codes) and
    ``known_rate``. The rate lookup is a literal map inside the projection, so
    no join or broadcast is needed.
    """
    require_columns(df, [amount, currency])
    rate = usd_rate(F.col(currency), rates)
    return df.withColumns(
        {
            "original_currency": F.col(currency),
            "rate": F.coalesce(rate, F.lit("1.0").cast("decimal(10,6)")).cast("double"),
            "known_rate": rate.isNotNull(),
            amount: convert_to_usd(F.col(amount), F.col(currency), rates),
            currency: F.lit(target),
        }
    )
