"""Runnable jobs: each takes (spark, base_dir) and returns its result as a DataFrame.

``base_dir`` holds one Parquet table per name (people.parquet, contacts.parquet,
...). Every table is read with its declared schema. Jobs that write tables put
them in a fresh run folder under the session's checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclean.functions.missing import is_missing
from sparkclean.functions.prices import parse_price_decimal_comma
from sparkclean.operators import casts, dedup, integrity, normalize, nulls, outliers, profile
from sparkclean.operators import fixes as fixes_ops
from sparkclean.operators import (
    dependencies,
    differences,
    drift,
    history,
    linking,
    oddities,
    patterns,
    predictions,
    separation,
    similarity,
    sketches,
    spellings,
    undo,
)
from sparkclean.operators.classify import duplicate_pair_classifier as _classify_pairs
from sparkclean.operators.classify import review_queue as _review_queue
from sparkclean.plans import cleanup, ledger, pipeline, planning, quality, reports
from sparkclean.session import new_run_dir, work_root
from sparkclean.sources import inject
from sparkclean.sources.ingest import ingest_contacts as _ingest_contacts
from sparkclean.sources.tables import read_table


def _consistency_terms(rel: str) -> str:
    return f"""SELECT count(*) AS n,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT name, email, join_date, phone, score FROM {rel})) AS exact,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT lower(email) FROM {rel})) AS near,
       count(*) FILTER (WHERE join_date IS NOT NULL
                        AND NOT regexp_full_match(join_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) AS bad_dates,
       count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{{10}}')) AS bad_phones
FROM {rel}"""


def _missing_terms(rel: str) -> str:
    return f"""SELECT count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS age,
       count(*) FILTER (WHERE salary IS NULL OR isnan(salary)) AS salary,
       count(*) FILTER (WHERE department IS NULL) AS department, count(*) FILTER (WHERE city IS NULL) AS city,
       count(*) FILTER (WHERE score IS NULL OR isnan(score)) AS score
FROM {rel}"""


QUALITY_SCORECARD_SQL = f"""
WITH
people_clean AS ({cleanup.COMPLETENESS_CLEANUP_SQL}),
contacts_clean AS ({cleanup.CONSISTENCY_CLEANUP_SQL}),
accounts_clean AS ({cleanup.INTEGRITY_CLEANUP_SQL}),
purchases_kept AS (SELECT * FROM purchases p WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.customer_id)),
mb AS ({_missing_terms("people")}),
still AS ({_missing_terms("(SELECT c.* FROM people b JOIN people_clean c ON c.id = b.id WHERE (b.age IS NULL OR isnan(b.age)) OR (b.salary IS NULL OR isnan(b.salary)) OR b.department IS NULL OR b.city IS NULL OR (b.score IS NULL OR isnan(b.score)))")}),
comp AS (
  SELECT mb.age + mb.salary + mb.department + mb.city + mb.score AS issues_before,
         (SELECT age + salary + department + city + score FROM ({_missing_terms("people_clean")})) AS issues_after,
         CASE WHEN mb.age + mb.salary + mb.department + mb.city + mb.score = 0 THEN 1.0 ELSE 0.0 END AS score_before,
         coalesce((SELECT avg(x) FROM (
           SELECT CASE WHEN mb.age = 0 THEN NULL ELSE 1 - still.age / mb.age END AS x
           UNION ALL SELECT CASE WHEN mb.salary = 0 THEN NULL ELSE 1 - still.salary / mb.salary END
           UNION ALL SELECT CASE WHEN mb.department = 0 THEN NULL ELSE 1 - still.department / mb.department END
           UNION ALL SELECT CASE WHEN mb.city = 0 THEN NULL ELSE 1 - still.city / mb.city END
           UNION ALL SELECT CASE WHEN mb.score = 0 THEN NULL ELSE 1 - still.score / mb.score END)), 1.0)
           AS score_after
  FROM mb, still),
cb AS ({_consistency_terms("contacts")}),
ca AS ({_consistency_terms("contacts_clean")}),
cons AS (
  SELECT cb.exact + cb.bad_dates + cb.bad_phones AS issues_before,
         ca.exact + ca.bad_dates + ca.bad_phones AS issues_after,
         0.4 * (CASE WHEN cb.exact + cb.near = 0 THEN 1.0 ELSE 0.0 END)
           + 0.3 * (CASE WHEN cb.n = 0 THEN 1.0 ELSE (cb.n - cb.bad_dates) / cb.n END)
           + 0.3 * (CASE WHEN cb.n = 0 THEN 1.0 ELSE (cb.n - cb.bad_phones) / cb.n END) AS score_before,
         0.4 * (CASE WHEN cb.exact + cb.near = 0 THEN 1.0
                     ELSE greatest(0.0, 1 - (ca.exact + ca.near) / (cb.exact + cb.near)) END)
           + 0.3 * (CASE WHEN ca.n = 0 THEN 1.0 ELSE (ca.n - ca.bad_dates) / ca.n END)
           + 0.3 * (CASE WHEN ca.n = 0 THEN 1.0 ELSE (ca.n - ca.bad_phones) / ca.n END) AS score_after
  FROM cb, ca),
ib AS (
  SELECT (SELECT count(*) FROM accounts WHERE age IS NOT NULL AND NOT isnan(age) AND (age < 0 OR age > 120)) AS age_out,
         (SELECT count(*) FROM accounts WHERE balance IS NOT NULL AND NOT isnan(balance) AND balance > 9000) AS bal_out,
         (SELECT count(*) FROM purchases p
           WHERE p.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.customer_id)) AS orphans,
         (SELECT count(*) FROM accounts WHERE currency IS DISTINCT FROM 'USD') AS non_usd,
         (SELECT count(*) FROM accounts) AS n,
         (CASE WHEN (SELECT typeof(age) FROM accounts LIMIT 1) IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT')
               THEN 0.5 ELSE 0.0 END)
         + (CASE WHEN (SELECT typeof(price) FROM purchases LIMIT 1) IN ('FLOAT', 'DOUBLE') THEN 0.5 ELSE 0.0 END)
           AS types),
ia AS (
  SELECT (SELECT count(*) FROM accounts_clean WHERE age IS NOT NULL AND (age < 0 OR age > 120)) AS age_out,
         (SELECT count(*) FROM accounts_clean WHERE balance IS NOT NULL AND NOT isnan(balance) AND balance > 9000)
           AS bal_out,
         (SELECT count(*) FROM purchases_kept p
           WHERE p.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts_clean c WHERE c.id = p.customer_id))
           AS orphans,
         (SELECT count(*) FROM accounts_clean WHERE currency IS DISTINCT FROM 'USD') AS non_usd,
         (SELECT count(*) FROM accounts_clean) AS n,
         (CASE WHEN (SELECT typeof(age) FROM accounts_clean LIMIT 1) IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT')
               THEN 0.5 ELSE 0.0 END) + 0.5 AS types),
integ AS (
  SELECT ib.age_out + ib.bal_out + ib.orphans + ib.non_usd AS issues_before,
         ia.age_out + ia.bal_out + ia.orphans + ia.non_usd AS issues_after,
         0.25 * (ib.types + (CASE WHEN ib.orphans = 0 THEN 1.0 ELSE 0.0 END)
                 + (CASE WHEN ib.age_out + ib.bal_out = 0 THEN 1.0 ELSE 0.0 END)
                 + (CASE WHEN ib.n = 0 THEN 1.0 ELSE (ib.n - ib.non_usd) / ib.n END)) AS score_before,
         0.25 * (ia.types + (CASE WHEN ib.orphans = 0 THEN 1.0 ELSE greatest(0.0, 1 - ia.orphans / ib.orphans) END)
                 + (CASE WHEN ib.age_out + ib.bal_out = 0 THEN 1.0
                         ELSE greatest(0.0, 1 - (ia.age_out + ia.bal_out) / (ib.age_out + ib.bal_out)) END)
                 + (CASE WHEN ia.n = 0 THEN 1.0 ELSE (ia.n - ia.non_usd) / ia.n END)) AS score_after
  FROM ib, ia)
SELECT 'completeness' AS scenario, issues_before, issues_after, round(score_before, 4) AS score_before,
       round(score_after, 4) AS score_after FROM comp
UNION ALL SELECT 'consistency', issues_before, issues_after, round(score_before, 4), round(score_after, 4) FROM cons
UNION ALL SELECT 'integrity', issues_before, issues_after, round(score_before, 4), round(score_after, 4) FROM integ
"""


def _read(spark: SparkSession, base_dir: str, *names: str):
    tables = [read_table(spark, base_dir, n) for n in names]
    return tables[0] if len(tables) == 1 else tables


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# Missing values


def fill_nulls(spark, base_dir):
    """People with missing departments set to 'Unassigned'."""
    return nulls.fill_nulls(_read(spark, base_dir, "people"), "department", "Unassigned")


def drop_nulls_column(spark, base_dir):
    """People rows whose age is present."""
    return nulls.drop_nulls_column(_read(spark, base_dir, "people"), "age")


def drop_nulls_any(spark, base_dir):
    """People rows with no missing value at all."""
    return nulls.drop_nulls_any(_read(spark, base_dir, "people"))


PREDICTED_COLUMNS = {
    "people": ("age", "salary", "department", "city", "score"),
    "accounts": ("age", "country", "currency", "balance"),
}


def predict_missing(spark, base_dir):
    """Missing cells of people and accounts with values predicted from the record's other columns; writes both tables filled."""
    out, cells = new_run_dir(spark, "predict_missing"), None
    for name, columns in PREDICTED_COLUMNS.items():
        predicted = _write(predictions.predict_missing(_read(spark, base_dir, name), columns), f"{out}/predicted/{name}")
        _write(predictions.filled(predicted, columns), f"{out}/{name}")
        part = predictions.filled_cells(predicted, columns).select(F.lit(name).alias("table_name"), "*")
        cells = part if cells is None else cells.unionByName(part)
    return cells


ODD_COLUMNS = ("age", "salary", "score")


def odd_people(spark, base_dir, share=0.01):
    """The people whose age, salary and score are least likely to belong together, with the value that fits worst."""
    out, people = new_run_dir(spark, "odd_people"), _read(spark, base_dir, "people")
    scored = _write(oddities.oddness(people, ODD_COLUMNS), f"{out}/scored")
    # Written first, so that Spark knows how few they are and need not shuffle all people.
    found = _write(oddities.oddest(scored, share), f"{out}/odd")
    return found.join(people.select("id", *ODD_COLUMNS), "id")


# Deduplication


def mark_duplicates(spark, base_dir):
    """Exact and case-insensitive email duplicate flags for every contacts row."""
    return dedup.mark_duplicates(_read(spark, base_dir, "contacts"))


def dedup_exact(spark, base_dir):
    """Contacts without rows that repeat another row's content under a larger id."""
    return dedup.dedup_exact(_read(spark, base_dir, "contacts"))


def dedup_casefold(spark, base_dir):
    """One contact per case-insensitive email, the smallest id kept."""
    return dedup.dedup_casefold(_read(spark, base_dir, "contacts"))


def dedup_purchases(spark, base_dir):
    """One purchases row per order_id."""
    return dedup.dedup_on_key(_read(spark, base_dir, "purchases"), "order_id")


# Normalization and validation


def normalize_dates(spark, base_dir):
    """Contacts' join dates rewritten as YYYY-MM-DD where a known style reads them."""
    return normalize.normalize_dates(_read(spark, base_dir, "contacts")).select("id", "join_date", "parsed")


def normalize_phones(spark, base_dir):
    """Contacts' phones reduced to their last ten ASCII digits."""
    return normalize.normalize_phones(_read(spark, base_dir, "contacts")).select("id", "phone")


def normalize_lower(spark, base_dir):
    """Contacts' emails lower-cased."""
    return normalize.normalize_lower(_read(spark, base_dir, "contacts"), "email").select("id", "email")


def normalize_upper(spark, base_dir):
    """Accounts' countries upper-cased."""
    return normalize.normalize_upper(_read(spark, base_dir, "accounts"), "country").select("id", "country")


def validate_dates(spark, base_dir):
    """Whether each join date already has the YYYY-MM-DD shape."""
    return normalize.validate_dates(_read(spark, base_dir, "contacts")).select("id", "join_date", "is_valid")


def validate_phones(spark, base_dir):
    """Whether each phone is exactly ten ASCII digits."""
    return normalize.validate_phones(_read(spark, base_dir, "contacts")).select("id", "phone", "is_valid")


def parse_prices(spark, base_dir):
    """Price text read by keeping digits and dots only."""
    return normalize.parse_prices(_read(spark, base_dir, "purchases"), mode="strip").select(
        "order_id", "price", "price_amount"
    )


def parse_prices_token(spark, base_dir):
    """Price text read from its first numeric token."""
    return normalize.parse_prices(_read(spark, base_dir, "purchases"), mode="token").select(
        "order_id", "price", "price_amount"
    )


def decimal_comma_prices(spark, base_dir):
    """Price text read with decimal commas understood."""
    return normalize.parse_prices(_read(spark, base_dir, "purchases"), mode="decimal_comma").select(
        "order_id", "price", "price_amount"
    )


def unify_spellings(spark, base_dir):
    """Spellings of each category value and the one it is written as; writes the three tables so."""
    columns = spellings.CATEGORY_COLUMNS
    tables = dict(zip(columns, _read(spark, base_dir, *columns), strict=True))
    out = new_run_dir(spark, "unify_spellings")
    found = _write(spellings.find_spellings(tables, columns), f"{out}/spellings")
    for name, table in tables.items():
        _write(spellings.rewrite_spellings(table, name, columns[name], found), f"{out}/{name}")
    return found


def dependency_violations(spark, base_dir):
    """Records of people and accounts that break a rule between columns; writes the rules with their share of such rows."""
    out, rules, broken = new_run_dir(spark, "dependency_violations"), [], None
    for name in ("people", "accounts"):
        df = _read(spark, base_dir, name)
        found = dependencies.find_rules(df)
        rules += [(name, ",".join(r.determinants), r.dependent, r.counted, r.lost / r.counted) for r in found]
        part = dependencies.rule_breaks(df, found).select(F.lit(name).alias("table_name"), "*")
        broken = part if broken is None else broken.unionByName(part)
    kind = "table_name string, determinants string, dependent string, counted_rows bigint, lost_share double"
    _write(spark.createDataFrame(rules, kind), f"{out}/rules")
    return broken


def convert_currency(spark, base_dir):
    """Account balances in US dollars at fixed rates."""
    converted = normalize.convert_currency(_read(spark, base_dir, "accounts"))
    return converted.select("id", "original_currency", "rate", "known_rate", "balance", "currency")


# Casts


def cast_int(spark, base_dir):
    """Account ages as whole numbers, missing ages as 0."""
    return casts.cast_int(_read(spark, base_dir, "accounts"), "age").select("id", "age")


def cast_float(spark, base_dir):
    """Purchase prices strictly cast to numbers; anything but a plain number gives null."""
    return casts.cast_float(_read(spark, base_dir, "purchases"), "price", target="price_value").select(
        "order_id", "price", "price_value"
    )


def cast_string(spark, base_dir):
    """Purchase quantities as text."""
    return casts.cast_string(_read(spark, base_dir, "purchases"), "quantity").select("order_id", "quantity")


# Referential integrity and outliers


def find_orphans(spark, base_dir):
    """Purchases whose customer is null or not an account."""
    purchases, accounts = _read(spark, base_dir, "purchases", "accounts")
    return integrity.find_orphans(purchases, "customer_id", accounts, "id").select("order_id", "customer_id")


def remove_orphans(spark, base_dir):
    """Purchases whose customer is an account."""
    purchases, accounts = _read(spark, base_dir, "purchases", "accounts")
    return integrity.remove_orphans(purchases, "customer_id", accounts, "id")


def flag_out_of_range(spark, base_dir):
    """Accounts whose age lies outside 0 to 120."""
    return outliers.flag_out_of_range(_read(spark, base_dir, "accounts"), "age", 0, 120)


def flag_above_threshold(spark, base_dir):
    """Accounts whose balance exceeds 9000."""
    return outliers.flag_above_threshold(_read(spark, base_dir, "accounts"), "balance", 9000)


# Profiles


def null_counts(spark, base_dir):
    """Missing values per people column."""
    return profile.null_counts(_read(spark, base_dir, "people"))


def column_nulls(spark, base_dir):
    """Missing count and first five present departments of people."""
    return profile.column_nulls(_read(spark, base_dir, "people"), "department", "id", 5)


def column_cardinality(spark, base_dir):
    """Distinct contacts emails and the first eight by id."""
    return profile.column_cardinality(_read(spark, base_dir, "contacts"), "email", "id", 8)


def quality_summary(spark, base_dir):
    """Contacts rows, exact duplicates, badly shaped dates and phones."""
    return profile.quality_summary(_read(spark, base_dir, "contacts"))


def column_profile(spark, base_dir):
    """Type, missing count and first eight values of every accounts column."""
    return profile.column_profile(_read(spark, base_dir, "accounts"), "id", 8)


def table_profile(spark, base_dir):
    """Rows, types and missing counts of accounts and purchases."""
    accounts, purchases = _read(spark, base_dir, "accounts", "purchases")
    return profile.table_profile({"accounts": accounts, "purchases": purchases})


def preview(spark, base_dir):
    """The first five people rows by id, as text."""
    return profile.preview(_read(spark, base_dir, "people"), "id", 5)


def null_pattern_counts(spark, base_dir):
    """People rows per combination of missing tracked columns."""
    return profile.null_pattern_counts(_read(spark, base_dir, "people"), quality.TRACKED)


def column_patterns(spark, base_dir):
    """The patterns in which each text column of the four tables is written."""
    names = ("people", "contacts", "accounts", "purchases")
    return patterns.column_patterns(dict(zip(names, _read(spark, base_dir, *names), strict=True)))


def date_style_breakdown(spark, base_dir):
    """Contacts per join-date style."""
    return profile.date_style_breakdown(_read(spark, base_dir, "contacts"), "join_date")


# Baselines and scores


def null_baseline(spark, base_dir):
    """Every missing tracked people cell with the default that would fill it."""
    return quality.null_baseline(_read(spark, base_dir, "people"))


def consistency_baseline(spark, base_dir):
    """Contacts consistency issue counts."""
    return quality.consistency_baseline(_read(spark, base_dir, "contacts"))


def integrity_baseline(spark, base_dir):
    """Accounts and purchases integrity issue counts."""
    accounts, purchases = _read(spark, base_dir, "accounts", "purchases")
    return quality.integrity_baseline(accounts, purchases)


def completeness_score(spark, base_dir):
    """Completeness of people after dropping rows without an age, against people."""
    people = _read(spark, base_dir, "people")
    return quality.completeness_score(people, nulls.drop_nulls_column(people, "age"))


def consistency_score(spark, base_dir):
    """Consistency of the case-insensitively deduplicated contacts, against contacts."""
    contacts = _read(spark, base_dir, "contacts")
    return quality.consistency_score(contacts, dedup.dedup_casefold(contacts))


def type_conformance(spark, base_dir):
    """Whether accounts.age is stored as an integer and purchases.price as a float."""
    accounts, purchases = _read(spark, base_dir, "accounts", "purchases")
    return quality.type_conformance(spark, accounts, purchases)


def remaining_issues(spark, base_dir):
    """Remaining known issues per scenario, on the tables as stored."""
    return quality.remaining_issues(*_read(spark, base_dir, "people", "contacts", "accounts", "purchases"))


def issue_snapshot(spark, base_dir):
    """Every known issue count per scenario and rule."""
    return quality.issue_snapshot(*_read(spark, base_dir, "people", "contacts", "accounts", "purchases"))


# Cleanup jobs


def completeness_cleanup(spark, base_dir):
    """Fill people's tracked columns with defaults; write the table and its completeness score."""
    people = _read(spark, base_dir, "people")
    out = new_run_dir(spark, "completeness_cleanup")
    written = _write(cleanup.completeness_cleanup(people), f"{out}/people")
    _write(quality.completeness_score(people, written), f"{out}/completeness_score")
    return written


def consistency_cleanup(spark, base_dir):
    """Deduplicate contacts and normalize dates and phones; write table, report and score."""
    contacts = _read(spark, base_dir, "contacts")
    out = new_run_dir(spark, "consistency_cleanup")
    work_root(spark)
    staged = cleanup.consistency_stage(contacts).checkpoint(eager=True)
    written = _write(staged.drop("_parsed"), f"{out}/contacts")
    counts = cleanup.consistency_input_counts(contacts).checkpoint(eager=True)
    _write(cleanup.consistency_report(counts, staged), f"{out}/report")
    _write(quality.consistency_score(contacts, written, before_counts=counts), f"{out}/consistency_score")
    return written


def _integrity_outputs(spark, base_dir):
    accounts, purchases, fixes = _read(spark, base_dir, "accounts", "purchases", "account_fixes")
    out = new_run_dir(spark, "integrity_cleanup")
    clean_accounts, clean_purchases, ignored = cleanup.integrity_cleanup(accounts, purchases, fixes)
    acc = _write(clean_accounts, f"{out}/accounts")
    pur = _write(clean_purchases, f"{out}/purchases")
    _write(ignored, f"{out}/ignored_fixes")
    _write(quality.integrity_score(accounts, purchases, acc, pur), f"{out}/integrity_score")
    return accounts, purchases, acc, pur


def integrity_cleanup(spark, base_dir):
    """Fix account types and values and convert to USD; parse prices, drop orphans; write both."""
    return _integrity_outputs(spark, base_dir)[2]


def integrity_score(spark, base_dir):
    """Integrity of the cleaned accounts and purchases against the raw ones."""
    accounts, purchases, acc, pur = _integrity_outputs(spark, base_dir)
    return quality.integrity_score(accounts, purchases, acc, pur)


def quality_scorecard(spark, base_dir):
    """Issues and scores of each scenario before and after its cleanup job.

    Each number is a single-row aggregate; the three result rows are assembled
    from those numbers.
    """
    names = ("people", "contacts", "accounts", "purchases")
    raw = dict(zip(names, _read(spark, base_dir, *names), strict=True))
    _, _, clean_accounts, clean_purchases = _integrity_outputs(spark, base_dir)
    clean = {
        "people": completeness_cleanup(spark, base_dir), "contacts": consistency_cleanup(spark, base_dir),
        "accounts": clean_accounts, "purchases": clean_purchases,
    }
    judge, rows = quality.Judge(raw), []
    for scenario, tables in pipeline.SCENARIO_TABLES.items():
        (before, score_before), (after, score_after) = (judge.table(tables[0], now) for now in (raw, clean))
        rows.append((scenario, before, after, float(score_before), float(score_after)))
    return spark.createDataFrame(
        rows, "scenario string, issues_before bigint, issues_after bigint, score_before double, score_after double"
    )


def cleaning_audit(spark, base_dir):
    """Rows, remaining issues and score after each scripted cleaning step of each scenario."""
    return pipeline.cleaning_audit(
        *_read(spark, base_dir, "people", "contacts", "accounts", "purchases", "account_fixes")
    )


def plan_cleaning(spark, base_dir):
    """For each scenario, a short list of the scripted steps that reaches the script's score."""
    names = ("people", "contacts", "accounts", "purchases", "account_fixes")
    return planning.plan_cleaning(dict(zip(names, _read(spark, base_dir, *names), strict=True)))


AUDITED_STEPS = [
    pipeline.Step("contacts", "apply_merge_requests", {"requests": "merge_requests"}),
    pipeline.Step("contacts", "dedup_casefold"),
    pipeline.Step("contacts", "normalize_lower", {"column": "email"}),
    pipeline.Step("contacts", "normalize_phones"),
    pipeline.Step("contacts", "normalize_lower", {"column": "nickname"}),
    pipeline.Step("people", "fill_nulls", {"column": "city", "value": "Unknown"}),
    pipeline.Step("people", "drop_nulls_any"),
]


def audit_steps(spark, base_dir, steps=AUDITED_STEPS):
    """What each of ``steps`` changed, with the issues left and the score after it; writes the tables."""
    names = ("people", "contacts", "accounts", "purchases", "merge_requests", "account_fixes")
    used = {s.table for s in steps} | {v for s in steps for v in s.args.values() if v in names}
    if used & {"accounts", "purchases"}:
        used |= {"accounts", "purchases"}
    tables = {name: _read(spark, base_dir, name) for name in names if name in used}
    return pipeline.audit_steps(tables, steps, new_run_dir(spark, "audit_steps"))[0]


def _cleaned_records(spark, base_dir):
    """The raw and the cleaned records of people, contacts and accounts; a repeated contact counts once."""
    people, contacts, accounts, purchases, fixes = _read(
        spark, base_dir, "people", "contacts", "accounts", "purchases", "account_fixes"
    )
    once = dedup.dedup_on_key(contacts, "id")
    return {
        "people": (people, cleanup.completeness_cleanup(people)),
        "contacts": (once, cleanup.consistency_cleanup(once)),
        "accounts": (accounts, cleanup.integrity_cleanup(accounts, purchases, fixes)[0]),
    }


def _change_log(records):
    logs = [history.change_log(name, raw, cleaned) for name, (raw, cleaned) in records.items()]
    return reduce(DataFrame.unionByName, logs)


def cleanup_change_log(spark, base_dir):
    """Every cell that the cleanup jobs change in people, contacts and accounts, and every record they remove."""
    return _write(_change_log(_cleaned_records(spark, base_dir)), f"{new_run_dir(spark, 'cleanup_change_log')}/changes")


RECORD_COLUMNS = (
    "name", "email", "join_date", "phone", "age", "salary", "department", "city", "country", "currency", "balance",
    "score", "received_at", "updated_at",
)


def undo_cleanup(spark, base_dir):
    """The cleaned people, contacts and accounts with the changes taken back that undo requests choose; writes each table.

    The cleanup runs once, to store the cleaned tables and their change log. Requests are
    then applied to what is stored.
    """
    out = new_run_dir(spark, "undo_cleanup")
    records = {
        name: (raw, _write(cleaned, f"{out}/cleaned/{name}")) for name, (raw, cleaned) in _cleaned_records(spark, base_dir).items()
    }
    log = _write(_change_log(records), f"{out}/changes")
    requests, rows = _read(spark, base_dir, "undo_requests"), None
    owners = {"people": "people_id", "contacts": "contact_id", "accounts": "account_id"}
    for name, (raw, cleaned) in records.items():
        others = [F.col(c).isNull() for c in owners.values()]
        own = requests.filter((F.col("table_name") == name) & (F.col(owners[name]).isNotNull() | reduce(Column.__and__, others)))
        own = own.select(F.col(owners[name]).alias("id"), "column_name")
        restored = undo.undo_changes(raw, cleaned, log.filter(F.col("table_name") == name), own)
        restored = _write(restored, f"{out}/{name}")
        values = [F.when(~is_missing(restored, c), F.col(c)).cast(restored.schema[c].dataType).alias(c) for c in restored.columns]
        part = restored.select(F.lit(name).alias("table_name"), *values)
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows.select("table_name", "id", *RECORD_COLUMNS)


STANDARD_STEPS = [
    pipeline.Step("people", "fill_defaults"),
    pipeline.Step("contacts", "dedup_exact"),
    pipeline.Step("contacts", "dedup_casefold"),
    pipeline.Step("contacts", "normalize_dates"),
    pipeline.Step("contacts", "normalize_phones"),
    pipeline.Step("accounts", "cast_int", {"column": "age"}),
    pipeline.Step("purchases", "parse_prices"),
    pipeline.Step("purchases", "remove_orphans", {"fk": "customer_id", "parent": "accounts", "pk": "id"}),
    pipeline.Step("accounts", "convert_currency"),
]


def apply_steps(spark, base_dir):
    """Run the standard step list over the four tables and write them; one row per written table."""
    tables = dict(zip(
        ("people", "contacts", "accounts", "purchases"),
        _read(spark, base_dir, "people", "contacts", "accounts", "purchases"),
    ))
    result = pipeline.write_steps(tables, STANDARD_STEPS, new_run_dir(spark, "apply_steps"))
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(df.schema.simpleString()).alias("schema")
        )
        for name, df in result.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Keyed edits and graphs


def apply_account_fixes(spark, base_dir):
    """Accounts with the latest valid fixes applied; writes the table and the rejected fixes."""
    accounts, fixes = _read(spark, base_dir, "accounts", "account_fixes")
    out = new_run_dir(spark, "apply_account_fixes")
    updated, rejected = fixes_ops.apply_account_fixes(accounts, fixes)
    _write(rejected, f"{out}/rejected_fixes")
    return _write(updated, f"{out}/accounts")


def apply_merge_requests(spark, base_dir):
    """Contacts without the records dropped by approved merges; writes table and rejections."""
    contacts, requests = _read(spark, base_dir, "contacts", "merge_requests")
    out = new_run_dir(spark, "apply_merge_requests")
    merged, rejected = fixes_ops.apply_merge_requests(contacts, requests)
    _write(rejected, f"{out}/rejected_requests")
    return _write(merged, f"{out}/contacts")


def golden_contacts(spark, base_dir):
    """Contacts after all approved merges, gaps filled from the merged records; writes the table."""
    work_root(spark)
    merged = fixes_ops.golden_contacts(*_read(spark, base_dir, "contacts", "merge_requests"))
    return _write(merged, f"{new_run_dir(spark, 'golden_contacts')}/contacts")


def account_balance_history(spark, base_dir):
    """Changes of each account's balance or currency, and whether a fix or a conversion explains them."""
    return history.balance_history(*_read(spark, base_dir, "account_versions", "account_fixes"))


def accounts_diff(spark, base_dir):
    """Accounts added, removed or changed between the accounts table and the latest account versions."""
    accounts, versions = _read(spark, base_dir, "accounts", "account_versions")
    columns = ("balance", "currency")
    latest = differences.latest_state(versions, "account_id", ("updated_at", "version_id"), columns)
    return differences.differences(accounts, latest.withColumnRenamed("account_id", "id"), columns)


def contact_clusters(spark, base_dir):
    """Clusters of contacts linked by shared email or approved merges."""
    return fixes_ops.contact_clusters(*_read(spark, base_dir, "contacts", "merge_requests"))


def separate_contact_clusters(spark, base_dir):
    """Clusters of linked contacts that never hold two records declared to be different people."""
    return separation.separate_clusters(*_read(spark, base_dir, "contacts", "merge_requests"))


def merge_chain_survivors(spark, base_dir):
    """Where each dropped contact's chain of approved merges ends."""
    return fixes_ops.merge_chain_survivors(*_read(spark, base_dir, "contacts", "merge_requests"))


# Ingest


def ingest_contacts(spark, base_dir):
    """Contacts loaded with their declared schema, bad rows set aside, copies dropped, by arrival date."""
    out = new_run_dir(spark, "ingest_contacts")
    table, _ = _ingest_contacts(spark, f"{base_dir.rstrip('/')}/contacts.parquet", f"{out}/contacts",
                                f"{out}/quarantine")
    return table


# Defect injection


def inject_nulls(spark, base_dir):
    """People-shaped test table with nulls on every m-th customer key."""
    return inject.inject_nulls(_read(spark, base_dir, "customer"))


def inject_duplicates(spark, base_dir):
    """Contact-shaped test table with exact and upper-cased copies appended."""
    return inject.inject_duplicates(inject.contacts_base(_read(spark, base_dir, "orders")))


def inject_formats(spark, base_dir):
    """Order dates and phone numbers written in rotating styles."""
    return inject.inject_formats(_read(spark, base_dir, "orders"))


def inject_violations(spark, base_dir):
    """Account-shaped test table with planted age outliers and mixed currencies."""
    return inject.inject_violations(_read(spark, base_dir, "customer"))


def inject_orphans(spark, base_dir):
    """Purchase-shaped test table with dangling customers and styled prices."""
    return inject.inject_orphans(_read(spark, base_dir, "orders"))


# Reports


def customer_order_value(spark, base_dir):
    """Orders, unreadable prices and readable price total per account."""
    return reports.customer_order_value(*_read(spark, base_dir, "purchases", "accounts"))


def purchase_ledger_usd(spark, base_dir):
    """Orders of known accounts with their amounts in US dollars; writes ledger, orphaned orders and gap counts."""
    out = new_run_dir(spark, "purchase_ledger_usd")
    staged = _write(
        ledger.purchase_ledger(*_read(spark, base_dir, "purchases", "purchase_currencies", "accounts")),
        f"{out}/all", partition_by="is_orphan",
    )
    rows = staged.filter(~F.col("is_orphan").cast("boolean")).drop("is_orphan")
    _write(ledger.ledger_gaps(rows), f"{out}/gaps")
    return rows


def ledger_by_month(spark, base_dir):
    """Sales in US dollars per month and product, with the share of orders whose price or rate is unknown."""
    return ledger.ledger_by_month(purchase_ledger_usd(spark, base_dir))


def usd_balance_by_country(spark, base_dir):
    """Account balances in US dollars per stored country."""
    return reports.usd_balance_by_country(_read(spark, base_dir, "accounts"))


def outlier_counts_by_country(spark, base_dir):
    """Age and balance outliers per stored country."""
    return reports.outlier_counts_by_country(_read(spark, base_dir, "accounts"))


def orphan_rate_by_month(spark, base_dir):
    """Orders without an account per month of ordering."""
    return reports.orphan_rate_by_month(*_read(spark, base_dir, "purchases", "accounts"))


def product_sales(spark, base_dir):
    """Orders, units and readable price total per product code."""
    return reports.product_sales(_read(spark, base_dir, "purchases"))


def late_purchase_report(spark, base_dir):
    """Late arrivals and the longest delay per order day."""
    return reports.late_purchase_report(_read(spark, base_dir, "purchases"), 24)


def price_style_breakdown(spark, base_dir):
    """Purchases per written price style, with parse failures and strip/token disagreements."""
    return reports.price_style_breakdown(_read(spark, base_dir, "purchases"))


def fix_conflicts(spark, base_dir):
    """Account cells whose latest valid fixes tie on issue time."""
    return reports.fix_conflicts(*_read(spark, base_dir, "accounts", "account_fixes"))


def duplicate_phone_groups(spark, base_dir):
    """Normalized phones shared by several contacts."""
    return reports.duplicate_phone_groups(_read(spark, base_dir, "contacts"))


def quarantine_contacts(spark, base_dir):
    """Contacts still failing validation after normalization, with reasons; writes passing and held rows."""
    marked = reports.contact_quarantine(_read(spark, base_dir, "contacts"))
    written = _write(marked, new_run_dir(spark, "quarantine_contacts"), partition_by="is_held")
    return written.filter(F.col("is_held").cast("boolean")).select("id", "reasons")


def quarantine_purchases(spark, base_dir):
    """Orders with an unreadable price, a bad quantity or no customer, with reasons; writes passing and held rows."""
    marked = reports.purchase_quarantine(*_read(spark, base_dir, "purchases", "accounts"))
    written = _write(marked, new_run_dir(spark, "quarantine_purchases"), partition_by="is_held")
    return written.filter(F.col("is_held").cast("boolean")).select("order_id", "reasons")


# Sketches, similarity and learning


def approx_column_cardinality(spark, base_dir):
    """Estimated distinct values of each contacts text column."""
    return sketches.approx_column_cardinality(_read(spark, base_dir, "contacts"),
                                              ["name", "email", "join_date", "phone"])


def approx_daily_customers(spark, base_dir):
    """Distinct orders and estimated distinct customers per order day."""
    return sketches.approx_daily_customers(_read(spark, base_dir, "purchases"))


def approx_balance_quantiles(spark, base_dir):
    """Approximate balance quartiles per currency."""
    return sketches.approx_balance_quantiles(_read(spark, base_dir, "accounts"))


def iqr_balance_outliers(spark, base_dir):
    """Accounts outside their currency's interquartile fences."""
    return sketches.iqr_balance_outliers(_read(spark, base_dir, "accounts"))


def heavy_emails(spark, base_dir):
    """Email addresses held by a large share of contacts."""
    return sketches.heavy_emails(_read(spark, base_dir, "contacts"))


def near_duplicate_names(spark, base_dir):
    """Pairs of contacts whose names are nearly the same."""
    return similarity.near_duplicate_names(_read(spark, base_dir, "contacts"))


def link_contacts(spark, base_dir):
    """Pairs of contact records that more likely than not name one person, found without reviewed pairs."""
    return linking.link_contacts(_read(spark, base_dir, "contacts"))


def purchase_drift(spark, base_dir):
    """Drift of each day's prices and quantities from the four weeks before; writes the day summaries it is computed from."""
    orders = dedup.dedup_on_key(_read(spark, base_dir, "purchases"), "order_id")
    measures = {"price": parse_price_decimal_comma(F.col("price")), "quantity": F.col("quantity")}
    summaries = drift.day_summaries(orders, F.to_date("ordered_at"), measures)
    return drift.drift(_write(summaries, f"{new_run_dir(spark, 'purchase_drift')}/days"))


def duplicate_pair_classifier(spark, base_dir):
    """Probability that each unreviewed or held-out merge request names one person."""
    return _classify_pairs(*_read(spark, base_dir, "merge_requests", "contacts"))


def merge_request_review_queue(spark, base_dir):
    """The 100 unreviewed merge requests most likely to name one person, with both records."""
    return _review_queue(*_read(spark, base_dir, "merge_requests", "contacts"), k=100)
