"""Empty tables and all-null tables go through every profile, cleaner and score."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkclean.operators import dedup, integrity, normalize, nulls, profile
from sparkclean.plans import cleanup, quality

PEOPLE = "id bigint, name string, age double, salary double, department string, city string, score double"
CONTACTS = "id bigint, name string, email string, join_date string, phone string, score double, received_at timestamp_ntz"
ACCOUNTS = "id bigint, name string, age double, country string, currency string, balance double, updated_at timestamp_ntz"
PURCHASES = ("order_id bigint, customer_id bigint, product string, price string, quantity bigint, "
             "ordered_at timestamp_ntz, received_at timestamp_ntz")


@pytest.fixture(params=["empty", "all_null"])
def tables(request, spark):
    if request.param == "empty":
        rows = {"people": [], "contacts": [], "accounts": [], "purchases": []}
    else:
        t = dt.datetime(2024, 1, 1)
        rows = {
            "people": [(i, f"p{i}", None, None, None, None, None) for i in range(1, 4)],
            "contacts": [(i, f"c{i}", None, None, None, None, t) for i in range(1, 4)],
            "accounts": [(i, f"a{i}", None, None, None, None, t) for i in range(1, 4)],
            "purchases": [(i, None, "x", None, None, t, t) for i in range(1, 4)],
        }
    schemas = {"people": PEOPLE, "contacts": CONTACTS, "accounts": ACCOUNTS, "purchases": PURCHASES}
    return {n: spark.createDataFrame(rows[n], schemas[n]) for n in schemas}


def test_profiles(tables):
    people = tables["people"]
    n = people.count()
    counts = {r.column_name: r.missing_count for r in profile.null_counts(people).collect()}
    assert counts["age"] == n and counts["id"] == 0
    cn = profile.column_nulls(people, "department").first()
    assert (cn.missing_count, cn.row_count, cn.first_values) == (n, n, [])
    assert len(profile.column_profile(tables["accounts"]).collect()) == 7
    assert profile.preview(people).count() == n
    assert profile.quality_summary(tables["contacts"]).first().row_count == tables["contacts"].count()


def test_cleaners_and_scores(tables):
    people, contacts = tables["people"], tables["contacts"]
    filled = cleanup.completeness_cleanup(people)
    assert filled.count() == people.count()
    assert nulls.drop_nulls_any(people).count() == 0
    score = quality.completeness_score(people, filled).collect()
    assert {r.total_score for r in score} == {1.0}
    deduped = dedup.dedup_casefold(contacts)
    assert deduped.count() == min(1, contacts.count())
    assert quality.consistency_score(contacts, deduped).first().total_score <= 1.0
    assert normalize.normalize_dates(contacts).filter("parsed").count() == 0
    orphans = integrity.find_orphans(tables["purchases"], "customer_id", tables["accounts"], "id")
    assert orphans.count() == tables["purchases"].count()
    base = quality.integrity_baseline(tables["accounts"], tables["purchases"]).first()
    assert base.orphans == tables["purchases"].count()
    total = quality.integrity_score(tables["accounts"], tables["purchases"], tables["accounts"],
                                    tables["purchases"]).first().total_score
    assert 0.0 <= total <= 1.0
    assert {r.scenario for r in quality.remaining_issues(people, contacts, tables["accounts"],
                                                         tables["purchases"]).collect()} == {
        "completeness", "consistency", "integrity"}
