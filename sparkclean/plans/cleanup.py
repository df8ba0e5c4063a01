"""The three cleanup jobs, as lazy DataFrame plans plus their reports.

Each function builds the cleaned table without reading data; the job wrappers
in ``sparkclean.plans.jobs`` read the inputs with declared schemas, write the
results and record the scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclean.functions.currency import convert_to_usd
from sparkclean.functions.dates import date_parse_sql
from sparkclean.functions.prices import parse_price_strip
from sparkclean.operators.casts import cast_int
from sparkclean.operators.dedup import dedup_casefold
from sparkclean.operators.fixes import apply_fixes, split_fixes
from sparkclean.operators.integrity import remove_orphans
from sparkclean.operators.normalize import normalize_dates, normalize_phones
from sparkclean.operators.nulls import PEOPLE_DEFAULTS, fill_defaults

COMPLETENESS_CLEANUP_SQL = """
SELECT id, name,
       CASE WHEN age IS NULL OR isnan(age) THEN 0.0 ELSE age END AS age,
       CASE WHEN salary IS NULL OR isnan(salary) THEN 0.0 ELSE salary END AS salary,
       coalesce(department, 'Unknown') AS department,
       coalesce(city, 'Unknown') AS city,
       CASE WHEN score IS NULL OR isnan(score) THEN 0.0 ELSE score END AS score
FROM people
"""

INTEGRITY_CLEANUP_SQL = """
WITH valid AS (
  SELECT f.* FROM account_fixes f
  WHERE f.column_name IN ('age', 'balance') AND EXISTS (SELECT 1 FROM accounts a WHERE a.id = f.account_id)),
win AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY account_id, column_name ORDER BY issued_at DESC, fix_id DESC) = 1),
fixed AS (
  SELECT a.id, a.name,
         CASE WHEN wa.account_id IS NOT NULL THEN
                CASE WHEN wa.new_value IS NULL OR isnan(wa.new_value) THEN NULL
                     ELSE CAST(trunc(wa.new_value) AS BIGINT) END
              WHEN a.age IS NULL OR isnan(a.age) THEN 0 ELSE CAST(trunc(a.age) AS BIGINT) END AS age,
         a.country, a.currency,
         CASE WHEN wb.account_id IS NOT NULL THEN wb.new_value ELSE a.balance END AS balance,
         a.updated_at
  FROM accounts a
  LEFT JOIN win wa ON wa.account_id = a.id AND wa.column_name = 'age'
  LEFT JOIN win wb ON wb.account_id = a.id AND wb.column_name = 'balance')
SELECT f.id, f.name, f.age, f.country, 'USD' AS currency,
       CASE WHEN f.balance IS NULL OR isnan(f.balance) THEN NULL
            ELSE CAST(round(CAST(f.balance AS DECIMAL(30,2)) * CAST(coalesce(r.rate, 1.0) AS DECIMAL(10,6)), 2)
                      AS DOUBLE) END AS balance,
       f.updated_at
FROM fixed f
LEFT JOIN (VALUES ('USD', 1.0), ('INR', 0.012), ('EUR', 1.08), ('GBP', 1.27)) AS r(code, rate)
  ON f.currency = r.code
"""

INTEGRITY_SCORE_SQL = f"""
WITH clean AS ({INTEGRITY_CLEANUP_SQL}),
kept AS (SELECT * FROM purchases p WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.customer_id)),
b AS (
  SELECT (SELECT count(*) FROM accounts WHERE age IS NOT NULL AND NOT isnan(age) AND (age < 0 OR age > 120))
         + (SELECT count(*) FROM accounts WHERE balance IS NOT NULL AND NOT isnan(balance) AND balance > 9000)
           AS outliers,
         (SELECT count(*) FROM purchases p
           WHERE p.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.customer_id))
           AS orphans),
a AS (
  SELECT (SELECT count(*) FROM clean WHERE age IS NOT NULL AND (age < 0 OR age > 120))
         + (SELECT count(*) FROM clean WHERE balance IS NOT NULL AND NOT isnan(balance) AND balance > 9000)
           AS outliers,
         (SELECT count(*) FROM kept p
           WHERE p.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM clean c WHERE c.id = p.customer_id)) AS orphans,
         (SELECT count(*) FROM clean) AS n,
         (SELECT count(*) FROM clean WHERE currency = 'USD') AS usd,
         (SELECT typeof(age) FROM clean LIMIT 1) AS age_type),
s AS (
  SELECT (CASE WHEN a.age_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 0.5 ELSE 0.0 END) + 0.5
           AS type_score,
         CASE WHEN b.orphans = 0 THEN 1.0 ELSE greatest(0.0, 1 - a.orphans / b.orphans) END AS referential_score,
         CASE WHEN b.outliers = 0 THEN 1.0 ELSE greatest(0.0, 1 - a.outliers / b.outliers) END AS outlier_score,
         CASE WHEN a.n = 0 THEN 1.0 ELSE a.usd / a.n END AS currency_score
  FROM a, b)
SELECT *, round(0.25 * (type_score + referential_score + outlier_score + currency_score), 4) AS total_score FROM s
"""

CONSISTENCY_CLEANUP_SQL = f"""
WITH kept AS (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY id) = 1)
SELECT id, name, email, coalesce(strftime(_date, '%Y-%m-%d'), join_date) AS join_date,
       right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone, score, received_at
FROM ({date_parse_sql("kept", "join_date")})
"""

CONSISTENCY_CLEANUP_NOTE = """Exact dedup then case-insensitive dedup, both keeping the smallest id, equals
the case-insensitive dedup alone: every exact group shares one email, so it lies
inside one case-insensitive group, and the smallest id of that group is the
smallest id of one of its exact groups, which survives the first step."""


def completeness_cleanup(people: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Fill the missing values of the tracked people columns with their defaults."""
    return fill_defaults(people, PEOPLE_DEFAULTS if defaults is None else defaults)


def consistency_cleanup(contacts: DataFrame) -> DataFrame:
    """Remove exact and case-insensitive email duplicates, then normalize dates and phones.

    Planned as a single case-insensitive dedup (one shuffle), which gives the
    same rows as the two dedup steps in sequence; see CONSISTENCY_CLEANUP_NOTE.
    """
    deduped = dedup_casefold(contacts, "email", "id")
    return normalize_phones(normalize_dates(deduped, "join_date", "_parsed"), "phone").drop("_parsed")


def consistency_stage(contacts: DataFrame) -> DataFrame:
    """The cleaned contacts plus ``_parsed`` (whether the join date was read), for reports."""
    deduped = dedup_casefold(contacts, "email", "id")
    return normalize_phones(normalize_dates(deduped, "join_date", "_parsed"), "phone")


def consistency_input_counts(contacts: DataFrame) -> DataFrame:
    """One row over the raw contacts: ``consistency_counts`` plus the number of distinct ids."""
    from sparkclean.plans.quality import consistency_counts

    ids = contacts.agg(F.count_distinct("id")).scalar()
    return consistency_counts(contacts).withColumn("distinct_ids", ids)


def consistency_report(input_counts: DataFrame, staged: DataFrame) -> DataFrame:
    """One row: rows removed by the exact and by the case-insensitive dedup, dates parsed and failed.

    ``input_counts`` is ``consistency_input_counts`` of the raw table and
    ``staged`` is ``consistency_stage`` of it.
    """
    parsed = staged.agg(
        F.count_if(F.col("_parsed")).alias("dates_parsed"), F.count_if(~F.col("_parsed")).alias("dates_failed")
    )
    return input_counts.select(
        (F.col("distinct_ids") - F.col("row_count") + F.col("exact_duplicates")).alias("removed_exact"),
        (F.col("near_duplicates") - F.col("exact_duplicates")).alias("removed_casefold"),
        parsed.select(F.struct("*")).scalar().alias("p"),
    ).select("removed_exact", "removed_casefold", "p.dates_parsed", "p.dates_failed")


def integrity_cleanup(accounts: DataFrame, purchases: DataFrame,
                      fixes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cleaned accounts, cleaned purchases, ignored fixes).

    Accounts: age as a whole number (missing -> 0), latest valid fixes applied
    (age truncated, null sets null), balance converted to US dollars and the
    currency relabelled. Purchases: price parsed (strip mode), orphans removed.
    """
    whole_age = cast_int(accounts, "age")
    _, ignored = split_fixes(whole_age, fixes)
    fixed = apply_fixes(whole_age, fixes, whole=("age",))
    cleaned = fixed.withColumns(
        {"balance": convert_to_usd(F.col("balance"), F.col("currency")), "currency": F.lit("USD")}
    )
    parsed = purchases.withColumn("price", parse_price_strip(F.col("price")))
    kept = remove_orphans(parsed, "customer_id", accounts, "id")
    return cleaned, kept, ignored
