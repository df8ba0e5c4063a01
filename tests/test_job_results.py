"""Report and audit jobs over five small tables, with every expected row worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkclean.operators.sketches import iqr_balance_outliers
from sparkclean.plans import jobs
from sparkclean.sources.tables import SCHEMAS

NAN = float("nan")
JAN, FEB = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 3)

# Made up for these tests, defects included.
ROWS = {
    "people": [
        (1, "a", NAN, 10.0, None, "", 0.5),
        (2, "b", 30.0, None, "ops", None, NAN),
        (3, "c", 40.0, 1.0, "ops", "Rome", 1.0),
    ],
    "contacts": [
        (1, "Ann", "A@example.com", "2020-01-02", "5550000001", 1.0, JAN),
        (2, "Ann", "A@example.com", "2020-01-02", "5550000001", 1.0, FEB),
        (3, "Bob", "a@EXAMPLE.com", "02/30/2020", "+91 555-000-0001", 2.0, FEB),
        (4, "Cy", None, None, "n/a", None, FEB),
        (5, "Di", "d@example.com", "Jan 5 2021", None, NAN, FEB),
    ],
    "accounts": [
        (1, "a", 999.0, "US", "INR", 1000.0, JAN),
        (2, "b", NAN, "US", "USD", 9500.0, JAN),
        (3, "c", -5.0, " us", None, 10.0, JAN),
        (4, "d", 30.5, None, "usd", None, JAN),
    ],
    "purchases": [
        (10, 1, "Widget", "$1,234.50", 2, JAN, JAN + dt.timedelta(days=2, milliseconds=500)),
        (10, 1, "Widget", "$1,234.50", 2, JAN, JAN + dt.timedelta(days=2, milliseconds=500)),
        (11, 1, " widget ", "Rs.300", None, JAN, JAN + dt.timedelta(days=1)),
        (12, 9, "gadget", "n/a", 0, FEB, FEB + dt.timedelta(seconds=1)),
        (13, None, "gadget", None, 1, FEB, FEB),
    ],
    "account_fixes": [
        (1, 1, "age", 50.0, JAN),
        (2, 1, "age", 60.0, JAN),
        (3, 2, "balance", 100.0, JAN),
    ],
}

SCORECARD = {
    ("completeness", 5, 0, 0.0, 1.0),
    ("consistency", 5, 1, 0.36, 0.9),
    ("integrity", 8, 1, 0.0625, 0.9167),
}

AUDIT = {
    ("completeness", 0, 3, 5, 0.0), ("completeness", 1, 3, 4, 0.2), ("completeness", 2, 3, 3, 0.4),
    ("completeness", 3, 3, 2, 0.6), ("completeness", 4, 3, 1, 0.8), ("completeness", 5, 3, 0, 1.0),
    ("consistency", 0, 5, 5, 0.36), ("consistency", 1, 4, 4, 0.5667), ("consistency", 2, 3, 2, 0.8),
    ("consistency", 3, 3, 1, 0.9), ("consistency", 4, 3, 1, 0.9),
    ("integrity", 0, 9, 8, 0.0625), ("integrity", 1, 9, 8, 0.1875), ("integrity", 2, 9, 8, 0.3125),
    ("integrity", 3, 7, 6, 0.5625), ("integrity", 4, 7, 5, 0.6458), ("integrity", 5, 7, 4, 0.7292),
    ("integrity", 6, 7, 1, 0.9167),
}

ISSUES = {
    "missing_age": 1, "missing_salary": 1, "missing_department": 1, "missing_city": 1, "missing_score": 1,
    "rows": 5, "exact_duplicates": 1, "near_duplicates": 2, "bad_dates": 2, "bad_phones": 2,
    "age_wrong_type": 1, "price_wrong_type": 1, "age_outliers": 2, "balance_outliers": 1, "orphans": 2, "non_usd": 3,
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(("job", "want"), [
    (jobs.usd_balance_by_country, {("US", 2, 9512.0, 0), (" us", 1, 10.0, 1), (None, 1, None, 1)}),
    (jobs.outlier_counts_by_country, {("US", 2, 1, 1, 1), (" us", 1, 1, 0, 0), (None, 1, 0, 0, 0)}),
    (jobs.orphan_rate_by_month, {(dt.date(2024, 1, 1), 2, 0, 0.0), (dt.date(2024, 2, 1), 2, 2, 1.0)}),
    (jobs.product_sales, {("widget", 2, 2, 1234.8), ("gadget", 2, 1, 0.0)}),
    (jobs.late_purchase_report, {(JAN.date(), 2, 1, 172800), (FEB.date(), 2, 0, 1)}),
    (jobs.duplicate_phone_groups, {("5550000001", 3, 1, 1)}),
    (jobs.quarantine_contacts, {(3, ("bad_date",)), (4, ("bad_phone", "no_email"))}),
    (jobs.quarantine_purchases, {
        (11, ("bad_quantity",)), (12, ("bad_price", "bad_quantity", "orphan")), (13, ("bad_price", "orphan")),
    }),
    (jobs.customer_order_value, {(1, 2, 0, 1234.8)}),
    (jobs.null_baseline, {
        (1, "age", "0.0"), (1, "department", "Unknown"), (2, "salary", "0.0"), (2, "city", "Unknown"),
        (2, "score", "0.0"),
    }),
    (jobs.date_style_breakdown, {("y-m-d", 2, 0.4), ("Mon d y", 1, 0.2), ("unparsed", 1, 0.2), ("null", 1, 0.2)}),
    (jobs.price_style_breakdown, {
        ("symbol", 2, 0.4, 0, 0, 0), ("code", 1, 0.2, 0, 0, 1), ("no_digits", 1, 0.2, 1, 1, 0),
        ("null", 1, 0.2, 1, 1, 0),
    }),
    (jobs.fix_conflicts, {(1, "age", 2, 2, 2, 2)}),
    (jobs.quality_scorecard, SCORECARD),
], ids=lambda x: getattr(x, "__name__", ""))
def test_report_rows(spark, base, job, want):
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in job(spark, base).collect()]
    assert len(rows) == len(want)
    assert set(rows) == want


def test_issue_snapshot(spark, base):
    assert {r.rule: r.issue_count for r in jobs.issue_snapshot(spark, base).collect()} == ISSUES


def test_cleaning_audit(spark, base):
    rows = jobs.cleaning_audit(spark, base).drop("action").collect()
    assert len(rows) == len(AUDIT)
    assert {tuple(r) for r in rows} == AUDIT


def test_only_the_far_balance_is_an_outlier(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)
    balances = [float(n) for n in range(1, 21)] + [1000.0, NAN]
    accounts = spark.createDataFrame([(n, "USD", b) for n, b in enumerate(balances)], "id bigint, currency string, balance double")
    assert [(r.id, r.balance) for r in iqr_balance_outliers(accounts).collect()] == [(20, 1000.0)]
