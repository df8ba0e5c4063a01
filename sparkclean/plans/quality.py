"""Issue counts and quality scores for the three cleaning scenarios.

- completeness (people): missing cells in the tracked columns
- consistency (contacts): duplicates and badly shaped dates and phones
- integrity (accounts, purchases): types, outliers, orphans and currencies

Each count is one global aggregate per table (partial aggregation on every
task); a score compares the counts of a cleaned table with those of the raw
one. Combining single-row results uses scalar subqueries, not joins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from sparkclean.functions.dates import valid_date_shape
from sparkclean.functions.missing import column_type, is_missing
from sparkclean.functions.phones import valid_phone
from sparkclean.operators.integrity import count_orphans
from sparkclean.operators.nulls import PEOPLE_DEFAULTS
from sparkclean.operators.outliers import out_of_range
from sparkclean.session import work_root

TRACKED = ("age", "salary", "department", "city", "score")
CONTACT_CONTENT = ("name", "email", "join_date", "phone", "score")
AGE_RANGE = (0, 120)
BALANCE_HIGH = 9000

NULL_BASELINE_SQL = """
SELECT * FROM (
  SELECT id, 'age' AS column_name, '0.0' AS default_value FROM people WHERE age IS NULL OR isnan(age)
  UNION ALL SELECT id, 'salary', '0.0' FROM people WHERE salary IS NULL OR isnan(salary)
  UNION ALL SELECT id, 'department', 'Unknown' FROM people WHERE department IS NULL
  UNION ALL SELECT id, 'city', 'Unknown' FROM people WHERE city IS NULL
  UNION ALL SELECT id, 'score', '0.0' FROM people WHERE score IS NULL OR isnan(score)
)
"""

CONSISTENCY_BASELINE_SQL = """
WITH c AS (
  SELECT count(*) AS row_count,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT name, email, join_date, phone, score FROM contacts))
           AS exact_duplicates,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT lower(email) FROM contacts)) AS near_duplicates,
         count(*) FILTER (WHERE join_date IS NOT NULL
                          AND NOT regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS bad_dates,
         count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{10}')) AS bad_phones
  FROM contacts)
SELECT row_count, exact_duplicates, near_duplicates, bad_dates, bad_phones,
       exact_duplicates + near_duplicates + bad_dates + bad_phones AS total_issues
FROM c
"""

INTEGRITY_BASELINE_SQL = """
SELECT true AS age_wrong_type, true AS price_wrong_type,
       (SELECT count(*) FROM accounts WHERE age IS NOT NULL AND NOT isnan(age) AND (age < 0 OR age > 120))
         AS age_outliers,
       (SELECT count(*) FROM accounts WHERE balance IS NOT NULL AND NOT isnan(balance) AND balance > 9000)
         AS balance_outliers,
       (SELECT count(*) FROM purchases p
         WHERE p.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.customer_id))
         AS orphans,
       (SELECT count(*) FROM accounts WHERE currency IS DISTINCT FROM 'USD') AS non_usd
"""

REMAINING_ISSUES_SQL = """
SELECT 'completeness' AS scenario,
       (SELECT count(*) FILTER (WHERE age IS NULL OR isnan(age)) + count(*) FILTER (WHERE salary IS NULL OR isnan(salary))
             + count(*) FILTER (WHERE department IS NULL) + count(*) FILTER (WHERE city IS NULL)
             + count(*) FILTER (WHERE score IS NULL OR isnan(score)) FROM people) AS issues_remaining
UNION ALL
SELECT 'consistency',
       (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT name, email, join_date, phone, score FROM contacts))
             + count(*) FILTER (WHERE join_date IS NOT NULL
                                AND NOT regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
             + count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{10}'))
        FROM contacts)
UNION ALL
SELECT 'integrity',
       (SELECT count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(age) AND (age < 0 OR age > 120))
             + count(*) FILTER (WHERE balance IS NOT NULL AND NOT isnan(balance) AND balance > 9000)
             + count(*) FILTER (WHERE currency IS DISTINCT FROM 'USD') FROM accounts)
     + (SELECT count(*) FROM purchases p
         WHERE p.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.customer_id))
"""

COMPLETENESS_SCORE_SQL = """
WITH after AS (SELECT * FROM people WHERE age IS NOT NULL AND NOT isnan(age)),
j AS (SELECT b.*, a.id AS a_id,
             a.age IS NULL OR isnan(a.age) AS a_age, a.salary IS NULL OR isnan(a.salary) AS a_salary,
             a.department IS NULL AS a_department, a.city IS NULL AS a_city,
             a.score IS NULL OR isnan(a.score) AS a_score
      FROM people b LEFT JOIN after a ON a.id = b.id),
c AS (
  SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS initially_missing,
         count(*) FILTER (WHERE (age IS NULL OR isnan(age)) AND a_id IS NOT NULL AND a_age) AS still_missing FROM j
  UNION ALL SELECT 'salary', count(*) FILTER (WHERE salary IS NULL OR isnan(salary)),
         count(*) FILTER (WHERE (salary IS NULL OR isnan(salary)) AND a_id IS NOT NULL AND a_salary) FROM j
  UNION ALL SELECT 'department', count(*) FILTER (WHERE department IS NULL),
         count(*) FILTER (WHERE department IS NULL AND a_id IS NOT NULL AND a_department) FROM j
  UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL),
         count(*) FILTER (WHERE city IS NULL AND a_id IS NOT NULL AND a_city) FROM j
  UNION ALL SELECT 'score', count(*) FILTER (WHERE score IS NULL OR isnan(score)),
         count(*) FILTER (WHERE (score IS NULL OR isnan(score)) AND a_id IS NOT NULL AND a_score) FROM j),
s AS (SELECT *, CASE WHEN initially_missing = 0 THEN NULL
                     ELSE 1 - still_missing / initially_missing END AS column_score FROM c)
SELECT column_name, initially_missing, still_missing, column_score,
       round(coalesce((SELECT avg(column_score) FROM s), 1.0), 4) AS total_score
FROM s
"""

CONSISTENCY_SCORE_SQL = """
WITH after AS (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY id) = 1),
b AS (SELECT (SELECT count(*) FROM contacts)
               - (SELECT count(*) FROM (SELECT DISTINCT name, email, join_date, phone, score FROM contacts))
             + (SELECT count(*) FROM contacts) - (SELECT count(*) FROM (SELECT DISTINCT lower(email) FROM contacts))
             AS dup),
a AS (SELECT count(*) AS n,
             count(*) - (SELECT count(*) FROM (SELECT DISTINCT name, email, join_date, phone, score FROM after))
             + count(*) - (SELECT count(*) FROM (SELECT DISTINCT lower(email) FROM after)) AS dup,
             count(*) FILTER (WHERE join_date IS NULL
                              OR regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS good_dates,
             count(*) FILTER (WHERE phone IS NULL OR regexp_full_match(phone, '[0-9]{10}')) AS good_phones
      FROM after),
s AS (SELECT CASE WHEN b.dup = 0 THEN 1.0 ELSE greatest(0.0, 1 - a.dup / b.dup) END AS dedup_score,
             CASE WHEN a.n = 0 THEN 1.0 ELSE a.good_dates / a.n END AS date_score,
             CASE WHEN a.n = 0 THEN 1.0 ELSE a.good_phones / a.n END AS phone_score
      FROM a, b)
SELECT dedup_score, date_score, phone_score,
       round(0.4 * dedup_score + 0.3 * date_score + 0.3 * phone_score, 4) AS total_score
FROM s
"""

TYPE_CONFORMANCE_SQL = """
WITH t AS (
  SELECT 'accounts' AS table_name, 'age' AS column_name, (SELECT typeof(age) FROM accounts LIMIT 1) AS t
  UNION ALL SELECT 'purchases', 'price', (SELECT typeof(price) FROM purchases LIMIT 1)),
c AS (
  SELECT table_name, column_name,
         CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(t) END AS actual_type,
         CASE WHEN column_name = 'age' THEN t IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT')
              ELSE t IN ('FLOAT', 'DOUBLE') END AS conforms
  FROM t)
SELECT *, (SELECT avg(CAST(conforms AS INTEGER)) FROM c) AS type_score FROM c
"""

ISSUE_SNAPSHOT_SQL = """
SELECT 'completeness' AS scenario, 'missing_age' AS rule,
       (SELECT count(*) FROM people WHERE age IS NULL OR isnan(age)) AS issue_count
UNION ALL SELECT 'completeness', 'missing_salary', (SELECT count(*) FROM people WHERE salary IS NULL OR isnan(salary))
UNION ALL SELECT 'completeness', 'missing_department', (SELECT count(*) FROM people WHERE department IS NULL)
UNION ALL SELECT 'completeness', 'missing_city', (SELECT count(*) FROM people WHERE city IS NULL)
UNION ALL SELECT 'completeness', 'missing_score', (SELECT count(*) FROM people WHERE score IS NULL OR isnan(score))
UNION ALL SELECT 'consistency', 'rows', (SELECT count(*) FROM contacts)
UNION ALL SELECT 'consistency', 'exact_duplicates',
  (SELECT count(*) FROM contacts) - (SELECT count(*) FROM (SELECT DISTINCT name, email, join_date, phone, score FROM contacts))
UNION ALL SELECT 'consistency', 'near_duplicates',
  (SELECT count(*) FROM contacts) - (SELECT count(*) FROM (SELECT DISTINCT lower(email) FROM contacts))
UNION ALL SELECT 'consistency', 'bad_dates',
  (SELECT count(*) FROM contacts WHERE join_date IS NOT NULL
     AND NOT regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
UNION ALL SELECT 'consistency', 'bad_phones',
  (SELECT count(*) FROM contacts WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{10}'))
UNION ALL SELECT 'integrity', 'age_wrong_type', 1
UNION ALL SELECT 'integrity', 'price_wrong_type', 1
UNION ALL SELECT 'integrity', 'age_outliers',
  (SELECT count(*) FROM accounts WHERE age IS NOT NULL AND NOT isnan(age) AND (age < 0 OR age > 120))
UNION ALL SELECT 'integrity', 'balance_outliers',
  (SELECT count(*) FROM accounts WHERE balance IS NOT NULL AND NOT isnan(balance) AND balance > 9000)
UNION ALL SELECT 'integrity', 'orphans',
  (SELECT count(*) FROM purchases p
    WHERE p.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.customer_id))
UNION ALL SELECT 'integrity', 'non_usd', (SELECT count(*) FROM accounts WHERE currency IS DISTINCT FROM 'USD')
"""


def _default_text(value: object) -> str:
    return str(float(value)) if isinstance(value, (int, float)) and not isinstance(value, bool) else str(value)


def null_baseline(people: DataFrame, key: str = "id", defaults: dict[str, object] | None = None) -> DataFrame:
    """(key, column_name, default_value) for every missing cell of the tracked columns."""
    defaults = PEOPLE_DEFAULTS if defaults is None else defaults
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                is_missing(people, c).alias("_missing"),
                F.lit(_default_text(v)).alias("default_value"),
            )
            for c, v in defaults.items()
        ]
    )
    return (
        people.select(key, F.inline(cells))
        .filter(F.col("_missing"))
        .select(key, "column_name", "default_value")
    )


def completeness_counts(people: DataFrame, columns: Sequence[str] = TRACKED) -> DataFrame:
    """One row: the missing count of each tracked column."""
    return people.agg(*[F.count_if(is_missing(people, c)).alias(c) for c in columns])


def consistency_counts(contacts: DataFrame, content: Sequence[str] = CONTACT_CONTENT,
                       match_col: str = "email") -> DataFrame:
    """One row: rows, exact and near duplicates, bad dates and phones, and valid-shape counts."""
    rows = F.count(F.lit(1))
    return contacts.agg(
        rows.alias("row_count"),
        (rows - F.count_distinct(F.struct(*[F.col(c) for c in content]))).alias("exact_duplicates"),
        (rows - F.count_distinct(F.struct(F.lower(F.col(match_col))))).alias("near_duplicates"),
        F.count_if(~valid_date_shape(F.col("join_date"))).alias("bad_dates"),
        F.count_if(~valid_phone(F.col("phone"))).alias("bad_phones"),
    )


def consistency_baseline(contacts: DataFrame) -> DataFrame:
    """One row of consistency issue counts and their total (near duplicates include exact ones)."""
    c = consistency_counts(contacts)
    total = F.col("exact_duplicates") + F.col("near_duplicates") + F.col("bad_dates") + F.col("bad_phones")
    return c.select("row_count", "exact_duplicates", "near_duplicates", "bad_dates", "bad_phones",
                    total.alias("total_issues"))


def wrong_types(accounts: DataFrame, purchases: DataFrame) -> tuple[bool, bool]:
    """(age is not an integer type, price is not a floating type), from the schemas alone."""
    age_ok = isinstance(column_type(accounts, "age"), IntegralType)
    price_ok = isinstance(column_type(purchases, "price"), FractionalType) and column_type(
        purchases, "price"
    ).typeName() in ("float", "double")
    return (not age_ok, not price_ok)


def account_issue_counts(accounts: DataFrame) -> DataFrame:
    """One row: age outliers, balance outliers, non-USD accounts and the account count."""
    return accounts.agg(
        F.count_if(out_of_range(accounts, "age", *AGE_RANGE)).alias("age_outliers"),
        F.count_if(out_of_range(accounts, "balance", None, BALANCE_HIGH)).alias("balance_outliers"),
        F.count_if(~F.col("currency").eqNullSafe(F.lit("USD"))).alias("non_usd"),
        F.count(F.lit(1)).alias("account_count"),
    )


def integrity_counts(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row: outlier counts, orphaned purchases, non-USD accounts and the account count."""
    orphans = count_orphans(purchases, "customer_id", accounts, "id").scalar()
    return account_issue_counts(accounts).withColumn("orphans", orphans)


def integrity_baseline(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row: wrong-type flags, outlier counts, orphaned purchases and non-USD accounts."""
    age_wrong, price_wrong = wrong_types(accounts, purchases)
    return integrity_counts(accounts, purchases).select(
        F.lit(age_wrong).alias("age_wrong_type"),
        F.lit(price_wrong).alias("price_wrong_type"),
        "age_outliers",
        "balance_outliers",
        "orphans",
        "non_usd",
    )


def remaining_issues(people: DataFrame, contacts: DataFrame, accounts: DataFrame,
                     purchases: DataFrame) -> DataFrame:
    """Three rows (scenario, issues_remaining); near duplicates and wrong types are not counted."""
    spark = people.sparkSession
    missing = completeness_counts(people).select(sum((F.col(c) for c in TRACKED), F.lit(0)).alias("n"))
    consistency = consistency_counts(contacts).select(
        (F.col("exact_duplicates") + F.col("bad_dates") + F.col("bad_phones")).alias("n")
    )
    integrity = integrity_baseline(accounts, purchases).select(
        (F.col("age_outliers") + F.col("balance_outliers") + F.col("orphans") + F.col("non_usd")).alias("n")
    )
    rows = F.array(
        F.struct(F.lit("completeness").alias("scenario"), missing.scalar().alias("issues_remaining")),
        F.struct(F.lit("consistency").alias("scenario"), consistency.scalar().alias("issues_remaining")),
        F.struct(F.lit("integrity").alias("scenario"), integrity.scalar().alias("issues_remaining")),
    )
    return spark.range(1).select(F.inline(rows))


def issue_snapshot(people: DataFrame, contacts: DataFrame, accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per (scenario, rule) with ``issue_count``: the starting point of a cleaning run."""
    spark = people.sparkSession
    comp = completeness_counts(people)
    cons = consistency_counts(contacts)
    integ = integrity_baseline(accounts, purchases).select(
        F.col("age_wrong_type").cast("bigint").alias("age_wrong_type"),
        F.col("price_wrong_type").cast("bigint").alias("price_wrong_type"),
        "age_outliers", "balance_outliers", "orphans", "non_usd",
    )
    comp_s = comp.select(F.struct(*TRACKED).alias("s")).scalar()
    cons_s = cons.select(F.struct("row_count", "exact_duplicates", "near_duplicates", "bad_dates",
                                  "bad_phones").alias("s")).scalar()
    integ_s = integ.select(F.struct(*integ.columns).alias("s")).scalar()

    def row(scenario: str, rule: str, value: Column) -> Column:
        return F.struct(F.lit(scenario).alias("scenario"), F.lit(rule).alias("rule"),
                        value.cast("bigint").alias("issue_count"))

    rows = (
        [row("completeness", f"missing_{c}", comp_s[c]) for c in TRACKED]
        + [row("consistency", "rows", cons_s["row_count"])]
        + [row("consistency", r, cons_s[r]) for r in ("exact_duplicates", "near_duplicates", "bad_dates",
                                                       "bad_phones")]
        + [row("integrity", r, integ_s[r]) for r in integ.columns]
    )
    return spark.range(1).select(F.inline(F.array(*rows)))


def _ratio_score(now: Column, before: Column) -> Column:
    """max(0, 1 - now / before); 1.0 when ``before`` is 0."""
    return F.when(before == 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.lit(1.0) - now / before))


def _share(good: Column, total: Column) -> Column:
    return F.when(total == 0, F.lit(1.0)).otherwise(good / total)


def missing_rows(before: DataFrame, key: str = "id", columns: Sequence[str] = TRACKED) -> DataFrame:
    """The rows of a table with a missing tracked value: key ``_k`` and one flag per column."""
    b_flags = {c: is_missing(before, c) for c in columns}
    any_missing = F.lit(False)
    for flag in b_flags.values():
        any_missing = any_missing | flag
    return before.filter(any_missing).select(F.col(key).alias("_k"), *[b_flags[c].alias(f"_b_{c}") for c in columns])


def completeness_score(before: DataFrame, after: DataFrame, key: str = "id",
                       columns: Sequence[str] = TRACKED, before_missing: DataFrame | None = None) -> DataFrame:
    """Per tracked column: initially missing cells, those still missing (by key), and scores.

    A row dropped from ``after`` counts as resolved. ``total_score`` is the mean
    of the defined column scores (1.0 if none is defined), rounded to 4 places.
    ``before_missing`` may pass ``missing_rows(before)`` computed once.
    """
    b = missing_rows(before, key, columns) if before_missing is None else before_missing
    a = missing_rows(after, key, columns).groupBy("_k").agg(
        *[F.max(f"_b_{c}").alias(f"_a_{c}") for c in columns]
    )
    j = b.join(a, "_k", "left")
    counts = j.agg(
        *[F.count_if(F.col(f"_b_{c}")).alias(f"_i_{c}") for c in columns],
        *[F.count_if(F.col(f"_b_{c}") & F.coalesce(F.col(f"_a_{c}"), F.lit(False))).alias(f"_s_{c}")
          for c in columns],
    )
    counts = before.sparkSession.range(1).select(counts.select(F.struct(*counts.columns)).scalar().alias("c"))
    scores = {c: F.when(F.col("c")[f"_i_{c}"] == 0, F.lit(None).cast("double")).otherwise(
        F.lit(1.0) - F.col("c")[f"_s_{c}"] / F.col("c")[f"_i_{c}"]) for c in columns}
    defined = F.filter(F.array(*scores.values()), lambda x: x.isNotNull())
    mean = F.when(F.size(defined) == 0, F.lit(1.0)).otherwise(
        F.aggregate(defined, F.lit(0.0), lambda acc, x: acc + x) / F.size(defined)
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("c")[f"_i_{c}"].alias("initially_missing"),
                F.col("c")[f"_s_{c}"].alias("still_missing"),
                scores[c].alias("column_score"),
            )
            for c in columns
        ]
    )
    return counts.select(F.inline(rows), F.round(mean, 4).alias("total_score"))


def consistency_score(before: DataFrame, after: DataFrame, before_counts: DataFrame | None = None,
                      after_counts: DataFrame | None = None) -> DataFrame:
    """One row: dedup, date and phone scores and their weighted total (0.4, 0.3, 0.3).

    ``before_counts`` and ``after_counts`` may pass the tables' ``consistency_counts`` computed once.
    """
    b = consistency_counts(before) if before_counts is None else before_counts
    before_dup = b.select((F.col("exact_duplicates") + F.col("near_duplicates")).alias("dup")).scalar()
    a = consistency_counts(after) if after_counts is None else after_counts
    rows = F.col("row_count")
    dedup = _ratio_score(F.col("exact_duplicates") + F.col("near_duplicates"), before_dup)
    date = _share(rows - F.col("bad_dates"), rows)
    phone = _share(rows - F.col("bad_phones"), rows)
    scored = a.select(dedup.alias("dedup_score"), date.alias("date_score"), phone.alias("phone_score"))
    total = 0.4 * F.col("dedup_score") + 0.3 * F.col("date_score") + 0.3 * F.col("phone_score")
    return scored.select("dedup_score", "date_score", "phone_score", F.round(total, 4).alias("total_score"))


def type_conformance(spark: SparkSession, accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Two rows: does accounts.age have an integer type, and purchases.price a floating one."""
    age_type = column_type(accounts, "age")
    price_type = column_type(purchases, "price")
    age_ok = isinstance(age_type, IntegralType)
    price_ok = price_type.typeName() in ("float", "double")
    score = (int(age_ok) + int(price_ok)) / 2
    rows = [
        ("accounts", "age", age_type.simpleString(), age_ok, score),
        ("purchases", "price", price_type.simpleString(), price_ok, score),
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, actual_type string, conforms boolean, type_score double"
    )


def integrity_score(before_accounts: DataFrame, before_purchases: DataFrame,
                    after_accounts: DataFrame, after_purchases: DataFrame,
                    before_counts: DataFrame | None = None, after_counts: DataFrame | None = None) -> DataFrame:
    """One row: type, referential, outlier and currency scores and their mean.

    ``before_counts`` and ``after_counts`` may pass the tables' ``integrity_counts`` computed once.
    """
    age_wrong, price_wrong = wrong_types(after_accounts, after_purchases)
    type_score = ((not age_wrong) + (not price_wrong)) / 2
    b = integrity_counts(before_accounts, before_purchases) if before_counts is None else before_counts
    b_s = b.select(F.struct("orphans", (F.col("age_outliers") + F.col("balance_outliers")).alias("outliers"))).scalar()
    a = integrity_counts(after_accounts, after_purchases) if after_counts is None else after_counts
    scored = a.select(
        F.lit(type_score).alias("type_score"),
        _ratio_score(F.col("orphans"), b_s["orphans"]).alias("referential_score"),
        _ratio_score(F.col("age_outliers") + F.col("balance_outliers"), b_s["outliers"]).alias("outlier_score"),
        _share(F.col("account_count") - F.col("non_usd"), F.col("account_count")).alias("currency_score"),
    )
    total = 0.25 * (F.col("type_score") + F.col("referential_score") + F.col("outlier_score")
                    + F.col("currency_score"))
    return scored.select("*", F.round(total, 4).alias("total_score"))


class Judge:
    """Remaining issues and score of cleaned tables against the raw ones.

    Each method returns (issues, total score) and counts the given tables once; the raw
    tables' own counts are taken when first needed and kept.
    """

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw, self._kept = raw, {}

    def _before(self, scenario: str, counts: Callable[[], DataFrame]) -> DataFrame:
        if scenario not in self._kept:
            self._kept[scenario] = _saved(counts())
        return self._kept[scenario]

    def completeness(self, people: DataFrame) -> tuple[int, float]:
        raw = self.raw["people"]
        missing = self._before("completeness", lambda: missing_rows(raw))
        score = completeness_score(raw, people, before_missing=missing).first().total_score
        return sum(completeness_counts(people).first()), score

    def consistency(self, contacts: DataFrame) -> tuple[int, float]:
        raw = self.raw["contacts"]
        before = self._before("consistency", lambda: consistency_counts(raw))
        after = before if contacts is raw else _saved(consistency_counts(contacts))
        c = after.first()
        score = consistency_score(raw, contacts, before, after).first().total_score
        return c.exact_duplicates + c.bad_dates + c.bad_phones, score

    def integrity(self, accounts: DataFrame, purchases: DataFrame) -> tuple[int, float]:
        raw = self.raw["accounts"], self.raw["purchases"]
        before = self._before("integrity", lambda: integrity_counts(*raw))
        untouched = accounts is raw[0] and purchases is raw[1]
        after = before if untouched else _saved(integrity_counts(accounts, purchases))
        c = after.first()
        score = integrity_score(*raw, accounts, purchases, before, after).first().total_score
        return c.age_outliers + c.balance_outliers + c.orphans + c.non_usd, score

    def table(self, name: str, now: Mapping[str, DataFrame]) -> tuple[int, float]:
        """The scenario that table ``name`` belongs to, judged on the tables in ``now``."""
        if name == "people":
            return self.completeness(now["people"])
        if name == "contacts":
            return self.consistency(now["contacts"])
        return self.integrity(now["accounts"], now["purchases"])


def _saved(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
