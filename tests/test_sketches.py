"""Approximate queries stay inside their stated error bounds; the classifier ranks held-out pairs well."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkclean.functions.missing import is_missing
from sparkclean.operators import classify, sketches
from sparkclean.sources.tables import read_table


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_approx_cardinality_within_five_percent(spark, sf001):
    contacts = read_table(spark, sf001, "contacts")
    cols = ["name", "email", "join_date", "phone"]
    got = {r.column_name: r.approx_distinct for r in sketches.approx_column_cardinality(contacts, cols).collect()}
    exact = contacts.agg(*[F.count_distinct(c).alias(c) for c in cols]).first()
    for c in cols:
        assert abs(got[c] - exact[c]) <= max(0.05 * exact[c], 5)


def test_approx_daily_customers(spark, sf001):
    purchases = read_table(spark, sf001, "purchases")
    got = {r.order_date: (r.order_count, r.approx_customers)
           for r in sketches.approx_daily_customers(purchases).collect()}
    exact = purchases.groupBy(F.to_date("ordered_at").alias("d")).agg(
        F.count_distinct("order_id").alias("o"), F.count_distinct("customer_id").alias("c")).collect()
    assert len(got) == len(exact)
    for r in exact:
        orders, approx = got[r.d]
        assert orders == r.o
        assert abs(approx - r.c) <= (0.05 * r.c if r.c >= 40 else 2)


def test_quantiles_within_rank_error(spark, sf001):
    accounts = read_table(spark, sf001, "accounts")
    q = {r.currency: r for r in sketches.approx_balance_quantiles(accounts).collect()}
    present = accounts.filter(~is_missing(accounts, "balance")).select("currency", "balance").collect()
    groups = {}
    for r in present:
        groups.setdefault(r.currency, []).append(r.balance)
    assert set(groups) == set(q)
    for cur, values in groups.items():
        values.sort()
        n = len(values)
        assert q[cur].n == n
        for frac, got in ((0.25, q[cur].p25), (0.5, q[cur].p50), (0.75, q[cur].p75)):
            exact_rank = next(i for i in range(1, n + 1) if i >= frac * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_emails_exact_counts(spark, sf001):
    contacts = read_table(spark, sf001, "contacts")
    got = {r.email: r.approx_count for r in sketches.heavy_emails(contacts).collect()}
    total = contacts.count()
    counts = contacts.groupBy(F.lower("email").alias("e")).count().filter(F.col("e").isNotNull()).collect()
    for r in counts:
        if r["count"] > 0.01 * total:
            assert got[r.e] == r["count"]
        if r["count"] < 0.005 * total:
            assert r.e not in got


def _auc(scored):
    pos = [p for p, y in scored if y == 1]
    neg = [p for p, y in scored if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg)), len(pos), len(neg)


def test_duplicate_pair_classifier_auc(spark, sf01):
    requests = read_table(spark, sf01, "merge_requests")
    contacts = read_table(spark, sf01, "contacts")
    scored = classify.duplicate_pair_classifier(requests, contacts)
    held = requests.filter(classify.is_holdout(F.col("request_id")) & F.col("verdict").isNotNull())
    rows = scored.join(held, "request_id").select(
        "p_approved", (F.col("verdict") == "approved").cast("int").alias("y")).collect()
    auc, n_pos, n_neg = _auc([(r.p_approved, r.y) for r in rows])
    assert n_pos >= 50 and n_neg >= 50
    assert auc >= 0.75
    assert all(0.0 <= r.p_approved <= 1.0 for r in scored.collect())


def test_review_queue_ranks_unreviewed_requests(spark, sf001):
    requests = read_table(spark, sf001, "merge_requests")
    contacts = read_table(spark, sf001, "contacts")
    queue = classify.review_queue(requests, contacts, k=10).collect()
    assert [r["rank"] for r in queue] == list(range(1, len(queue) + 1))
    assert len(queue) == min(10, classify.pair_features(requests, contacts).filter("verdict is null").count())
    probs = [r.p_approved for r in queue]
    assert probs == sorted(probs, reverse=True)
    unreviewed = {r.request_id for r in requests.filter("verdict is null").collect()}
    assert {r.request_id for r in queue} <= unreviewed
