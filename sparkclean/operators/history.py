"""What changed: balance changes over an account's stored versions, and cells changed by a cleanup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from sparkclean.functions.currency import convert_to_usd
from sparkclean.functions.missing import column_type, is_missing

ACCOUNT_BALANCE_HISTORY_SQL = """
WITH v AS (
  SELECT version_id, account_id, updated_at, currency, CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance
  FROM account_versions),
l AS (
  SELECT *, lag(balance) OVER w AS previous_balance, lag(currency) OVER w AS previous_currency,
         row_number() OVER w AS n
  FROM v WINDOW w AS (PARTITION BY account_id ORDER BY updated_at, version_id)),
f AS (
  SELECT l.version_id, max(struct_pack(a := x.issued_at, b := x.fix_id,
                                       c := CASE WHEN isnan(x.new_value) THEN NULL ELSE x.new_value END)) AS fix
  FROM l JOIN account_fixes x
    ON x.account_id = l.account_id AND x.column_name = 'balance' AND x.issued_at <= l.updated_at
  GROUP BY l.version_id)
SELECT l.version_id, l.account_id, l.updated_at, previous_balance, balance, previous_currency, currency,
       CASE WHEN currency = 'USD' AND previous_currency IS DISTINCT FROM 'USD'
             AND balance IS NOT DISTINCT FROM
                 CAST(round(CAST(previous_balance AS DECIMAL(30,2)) * CAST(coalesce(r.rate, 1.0) AS DECIMAL(10,6)), 2)
                      AS DOUBLE) THEN 'conversion'
            WHEN currency IS NOT DISTINCT FROM previous_currency AND f.fix IS NOT NULL
             AND balance IS NOT DISTINCT FROM f.fix.c THEN 'fix'
            ELSE 'other' END AS cause
FROM l LEFT JOIN f ON f.version_id = l.version_id
LEFT JOIN (VALUES ('USD', 1.0), ('INR', 0.012), ('EUR', 1.08), ('GBP', 1.27)) AS r(code, rate)
  ON l.previous_currency = r.code
WHERE n > 1 AND (balance IS DISTINCT FROM previous_balance OR currency IS DISTINCT FROM previous_currency)
"""


def _number(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def balance_history(versions: DataFrame, fixes: DataFrame) -> DataFrame:
    """Every version of an account whose balance or currency differs from the version before, with its cause.

    Causes: 'conversion' to US dollars at the fixed rates, 'fix' where the balance is that of the
    latest fix issued by then, else 'other'.

    Versions and fixes of an account form one timeline. It is read a day at a time, so an
    account with very many versions is spread over tasks; what a day starts from comes
    from one row per account and earlier day.
    """
    timeline = versions.select(
        "account_id", F.col("updated_at").alias("at"), F.lit(1).alias("kind"), F.col("version_id").alias("no"),
        F.struct(_number(F.col("balance")).alias("balance"), "currency").alias("state"),
        F.lit(None).cast("struct<value:double>").alias("fix"),
    ).unionByName(
        fixes.filter(F.col("column_name") == "balance").select(
            "account_id", F.col("issued_at").alias("at"), F.lit(0).alias("kind"), F.col("fix_id").alias("no"),
            F.lit(None).cast("struct<balance:double,currency:string>").alias("state"),
            F.struct(_number(F.col("new_value")).alias("value")).alias("fix"),
        )
    ).withColumn("day", F.to_date("at"))

    in_day = Window.partitionBy("account_id", "day").orderBy("at", "kind", "no")
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    rows = timeline.select(
        "*",
        F.last("state", ignorenulls=True).over(before).alias("last_state"),
        F.last("fix", ignorenulls=True).over(before).alias("last_fix"),
    ).filter(F.col("kind") == 1)

    order = F.struct("at", "no")
    days = timeline.groupBy("account_id", "day").agg(
        F.max_by("state", F.when(F.col("kind") == 1, order)).alias("end_state"),
        F.max_by("fix", F.when(F.col("kind") == 0, order)).alias("end_fix"),
    )
    earlier = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select(
        "account_id", "day",
        F.last("end_state", ignorenulls=True).over(earlier).alias("start_state"),
        F.last("end_fix", ignorenulls=True).over(earlier).alias("start_fix"),
    )

    pairs = rows.join(starts, ["account_id", "day"]).select(
        F.col("no").alias("version_id"), "account_id", F.col("at").alias("updated_at"), "state.*",
        F.coalesce("last_state", "start_state").alias("previous"), F.coalesce("last_fix", "start_fix").alias("fix"),
    ).filter(F.col("previous").isNotNull())
    changes = pairs.select(
        "version_id", "account_id", "updated_at", F.col("previous.balance").alias("previous_balance"), "balance",
        F.col("previous.currency").alias("previous_currency"), "currency", "fix",
    )
    same_balance = F.col("balance").eqNullSafe(F.col("previous_balance"))
    same_currency = F.col("currency").eqNullSafe(F.col("previous_currency"))
    converted = F.col("balance").eqNullSafe(convert_to_usd(F.col("previous_balance"), F.col("previous_currency")))
    cause = (
        F.when(~same_currency & F.col("currency").eqNullSafe("USD") & converted, "conversion")
        .when(same_currency & F.col("fix").isNotNull() & F.col("balance").eqNullSafe(F.col("fix.value")), "fix")
        .otherwise("other")
    )
    return changes.filter(~(same_balance & same_currency)).withColumn("cause", cause).drop("fix")


def change_log(table_name: str, raw: DataFrame, cleaned: DataFrame, key: str = "id") -> DataFrame:
    """One row per text or number cell of ``raw`` that differs in ``cleaned``, and one per removed record.

    Both tables have one row per ``key`` and the same column names. Missing values are equal and
    become null. Text values are in ``old_text`` and ``new_text``, numbers in ``old_number`` and
    ``new_number``; a removed record names the key column and has no values.
    """
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")

    def entry(name: str, changed: Column, texts: tuple[Column, Column], numbers: tuple[Column, Column]) -> Column:
        return F.when(changed, F.struct(
            F.lit(name).alias("column_name"), texts[0].alias("old_text"), texts[1].alias("new_text"),
            numbers[0].alias("old_number"), numbers[1].alias("new_number"),
        ))

    kept = F.col("new").isNotNull()
    cells = [entry(key, ~kept, (text, text), (number, number))]
    for name in (c for c in raw.columns if c != key):
        old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
        if isinstance(column_type(raw, name), StringType):
            cells.append(entry(name, kept & ~old.eqNullSafe(new), (old, new), (number, number)))
        elif isinstance(column_type(raw, name), NumericType):
            old, new = old.cast("double"), new.cast("double")
            cells.append(entry(name, kept & ~old.eqNullSafe(new), (text, text), (old, new)))

    def record(df: DataFrame, name: str) -> DataFrame:
        values = [F.when(~is_missing(df, c), F.col(c)).alias(c) for c in raw.columns if c != key]
        return df.select(key, F.struct(*values).alias(name))

    pairs = record(raw, "old").join(record(cleaned, "new"), key, "left")
    return pairs.select(
        F.lit(table_name).alias("table_name"), key, F.inline(F.filter(F.array(*cells), lambda x: x.isNotNull()))
    )
