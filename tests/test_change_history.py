"""Balance history, change logs, merged contacts, spellings, the dollar ledger and audited steps on small tables."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkclean.functions.prices import parse_price_decimal_comma
from sparkclean.operators.fixes import golden_contacts
from sparkclean.operators.history import balance_history, change_log
from sparkclean.operators.spellings import find_spellings, rewrite_spellings
from sparkclean.plans.ledger import ledger_gaps, purchase_ledger
from sparkclean.plans.pipeline import Step, audit_steps

NAN = float("nan")
CONTACT = "id bigint, name string, email string, join_date string, phone string, score double, received_at timestamp_ntz"
REQUEST = "request_id bigint, keep_id bigint, drop_id bigint, requested_at timestamp_ntz, verdict string"


def day(n, hour=0):
    return dt.datetime(2024, 1, n, hour)


def test_decimal_commas(spark):
    want = {
        "5,55": 5.55, "5,5": 5.5, "€1.234,50": 1234.5, "1,234,56": 1234.56, "1,234": 1234.0, "$1,234.50": 1234.5,
        "12.50": 12.5, "Rs.300": 300.0, "-5,00": 5.0, "7,": 7.0, "n/a": None, "": None, None: None,
    }
    df = spark.createDataFrame([(p,) for p in want], "price string")
    got = {r.price: r.amount for r in df.select("price", parse_price_decimal_comma(df.price).alias("amount")).collect()}
    assert got == want


def test_balance_changes_have_causes(spark):
    versions = spark.createDataFrame(
        [
            (1, 1, 100.0, "EUR", day(1)),
            (2, 1, 100.0, "EUR", day(1, 5)),
            (3, 1, 108.0, "USD", day(3)),
            (4, 1, 50.0, "USD", day(9)),
            (5, 1, NAN, "USD", day(9)),
            (6, 1, None, "USD", day(10)),
            (7, 1, 7.0, None, day(11)),
            (8, 2, 1.0, "USD", day(1)),
        ],
        "version_id bigint, account_id bigint, balance double, currency string, updated_at timestamp_ntz",
    )
    fixes = spark.createDataFrame(
        [
            (1, 1, "balance", 49.0, day(4)),
            (2, 1, "balance", 50.0, day(4)),
            (3, 1, "Balance", 51.0, day(5)),
            (4, 1, "balance", 52.0, day(9, 1)),
            (5, 1, "age", 53.0, day(5)),
        ],
        "fix_id bigint, account_id bigint, column_name string, new_value double, issued_at timestamp_ntz",
    )
    got = {r.version_id: (r.previous_balance, r.balance, r.cause) for r in balance_history(versions, fixes).collect()}
    assert got == {
        3: (100.0, 108.0, "conversion"), 4: (108.0, 50.0, "fix"), 5: (50.0, None, "other"), 7: (None, 7.0, "other"),
    }


def test_change_log_names_cells_and_removed_records(spark):
    schema = "id bigint, city string, age double"
    raw = spark.createDataFrame([(1, None, NAN), (2, "Rome", 44.0), (3, "Oslo", 5.0), (4, "Bonn", None)], schema)
    cleaned = spark.createDataFrame([(1, "Unknown", 0), (2, "Rome", 44), (4, "bonn", None)], "id bigint, city string, age bigint")
    got = {tuple(r) for r in change_log("people", raw, cleaned).collect()}
    assert got == {
        ("people", 1, "city", None, "Unknown", None, None),
        ("people", 1, "age", None, None, None, 0.0),
        ("people", 3, "id", None, None, None, None),
        ("people", 4, "city", "Bonn", "bonn", None, None),
    }


@pytest.fixture()
def contacts(spark):
    return spark.createDataFrame(
        [
            (1, "Ann", None, None, "", NAN, day(1)),
            (2, "ann", "A@example.com", None, "555", 2.0, day(2)),
            (2, "ann", "A@example.com", None, "555", 2.0, day(2)),
            (3, "Ann B", "b@example.com", "2020-01-01", None, 3.0, day(2)),
            (4, "Cy", None, None, None, None, day(4)),
            (5, "Di", None, None, None, None, day(4)),
        ],
        CONTACT,
    )


@pytest.fixture()
def requests(spark):
    pairs = [(1, 1, 2), (2, 2, 3), (3, 4, 5), (4, 5, 4), (5, 1, 99)]
    return spark.createDataFrame([(n, keep, drop, day(5), "approved") for n, keep, drop in pairs], REQUEST)


def test_survivors_take_missing_values_from_merged_records(spark, contacts, requests, scratch):
    spark.sparkContext.setCheckpointDir(scratch)
    got = {r.id: (r.email, r.join_date, r.phone, r.score, r.merged_count) for r in golden_contacts(contacts, requests).collect()}
    assert got == {
        1: ("b@example.com", "2020-01-01", "", 3.0, 2), 4: (None, None, None, None, 0), 5: (None, None, None, None, 0),
    }


def test_spellings_take_the_most_frequent_form(spark):
    values = ["US", "US", " us", "U.S.", "de", "DE", "", "  ", None]
    df = spark.createDataFrame([(n, v) for n, v in enumerate(values)], "id int, country string")
    found = find_spellings({"t": df}, {"t": ["country"]}).checkpoint()
    assert {r.spelling: (r.row_count, r.canonical) for r in found.collect()} == {
        "US": (2, "US"), " us": (1, "US"), "U.S.": (1, "US"), "de": (1, "DE"), "DE": (1, "DE"), "": (1, ""), "  ": (1, "  "),
    }
    rewritten = rewrite_spellings(df, "t", ["country"], found)
    assert [r.country for r in rewritten.orderBy("id").collect()] == ["US"] * 4 + ["DE", "DE", "", "  ", None]


def test_ledger_converts_exactly_and_marks_orphans(spark):
    purchases = spark.createDataFrame(
        [
            (1, 1, "p", "5,55", 2, day(1), day(1)),
            (1, 1, "p", "5,55", 2, day(1), day(1)),
            (2, 1, "p", "1.005", 2, day(1), day(1)),
            (3, 9, "p", "1", 1, day(1), day(1)),
            (4, None, "p", "1", 1, day(1), day(1)),
            (5, 1, "p", "n/a", None, day(1), day(1)),
        ],
        "order_id bigint, customer_id bigint, product string, price string, quantity bigint, "
        "ordered_at timestamp_ntz, received_at timestamp_ntz",
    )
    currencies = spark.createDataFrame([(1, "GBP"), (2, "usd")], "order_id bigint, currency string")
    accounts = spark.createDataFrame([(1,)], "id bigint")
    ledger = purchase_ledger(purchases, currencies, accounts)
    got = {r.order_id: (r.price_amount, r.known_rate, r.amount_usd, r.is_orphan) for r in ledger.collect()}
    assert got == {
        1: (5.55, True, 7.05, False), 2: (1.005, False, 1.01, False), 3: (1.0, False, 1.0, True),
        4: (1.0, False, 1.0, True), 5: (None, False, None, False),
    }
    assert tuple(ledger_gaps(ledger.filter("NOT is_orphan")).first()) == (3, 1, 2)


def test_audit_reports_each_step_and_goes_on_after_a_failure(spark, contacts, requests, scratch):
    steps = [
        Step("contacts", "apply_merge_requests", {"requests": "merge_requests"}),
        Step("contacts", "dedup_casefold"),
        Step("contacts", "normalize_lower", {"column": "nickname"}),
        Step("contacts", "normalize_upper", {"column": "name"}),
    ]
    report, tables = audit_steps({"contacts": contacts, "merge_requests": requests}, steps, f"{scratch}/audit")
    got = [(r.step_no, r.success, r.row_count, r.affected) for r in report.orderBy("step_no").collect()]
    assert got == [(1, True, 3, 3), (2, True, 1, 2), (3, False, 1, 0), (4, True, 1, 1)]
    assert [r.name for r in spark.read.parquet(f"{scratch}/audit/tables/contacts").collect()] == ["ANN"]
    assert tables["merge_requests"].count() == 5


def test_audit_counts_cells_of_fixes_and_conversions_and_survives_unusable_steps(spark, scratch):
    accounts = spark.createDataFrame(
        [(1, 999.0, "INR", 1000.0), (2, 30.0, "USD", 5.0), (3, None, "XXX", None)],
        "id bigint, age double, currency string, balance double",
    )
    purchases = spark.createDataFrame([(1, 1, "$2"), (2, 9, "3")], "order_id bigint, customer_id bigint, price string")
    fixes = spark.createDataFrame(
        [(1, 1, "age", 41.0, day(1)), (2, 2, "age", 30.0, day(1))],
        "fix_id bigint, account_id bigint, column_name string, new_value double, issued_at timestamp_ntz",
    )
    orphans = {"fk": "buyer", "parent": "accounts", "pk": "id"}
    steps = [
        Step("accounts", "apply_fixes", {"fixes": "account_fixes"}),
        Step("accounts", "convert_currency"),
        Step("purchases", "remove_orphans", orphans),
        Step("purchases", "remove_orphans", {**orphans, "fk": "customer_id", "pk": "key"}),
        Step("purchases", "remove_orphans", {**orphans, "fk": "customer_id", "parent": "buyers"}),
        Step("accounts", "convert_currency", {"amount": "credit"}),
        Step("accounts", "fill_nulls", {"column": "age", "value": "old"}),
        Step("accounts", "fill_nulls"),
        Step("accounts", "polish"),
        Step("buyers", "drop_nulls_any"),
        Step("purchases", "remove_orphans", {**orphans, "fk": "customer_id"}),
    ]
    tables = {"accounts": accounts, "purchases": purchases, "account_fixes": fixes}
    report, _ = audit_steps(tables, steps, f"{scratch}/audit")
    got = [(r.success, r.row_count, r.affected, r.issues_remaining) for r in report.orderBy("step_no").collect()]
    unusable = [(False, 2, 0, 1)] * 3 + [(False, 3, 0, 1)] * 4 + [(False, None, 0, None)]
    assert got == [(True, 3, 1, 3), (True, 3, 3, 1), *unusable, (True, 1, 1, 0)]
