"""The three small cleaning scenarios, step by step, with their expected issues and scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkclean.functions.currency import convert_to_usd
from sparkclean.functions.prices import parse_price_strip
from sparkclean.operators import casts, dedup, integrity, normalize, nulls, outliers
from sparkclean.plans import cleanup, quality

NAN = float("nan")


def test_completeness_scenario(spark):
    rows = []
    for i in range(30):
        rows.append((
            i + 1, f"Person_{i + 1}",
            NAN if i % 5 == 0 else 20.0 + i,
            NAN if i % 4 == 0 else 30000.0 + 500 * i,
            None if i % 6 == 0 else f"Dept_{i % 4}",
            None if i % 7 == 0 else f"City_{i % 5}",
            NAN if i % 8 == 0 else round(i / 30, 2),
        ))
    people = spark.createDataFrame(
        rows, "id bigint, name string, age double, salary double, department string, city string, score double")
    assert sorted(r.id for r in nulls.drop_nulls_any(people).collect()) == [2, 3, 4, 10, 12, 14, 18, 20, 23, 24, 27,
                                                                          28, 30]
    expected = [(28, 0.0), (22, 0.2), (14, 0.4), (9, 0.6), (4, 0.8), (0, 1.0)]
    current = people
    steps = [None, "age", "salary", "department", "city", "score"]
    for column, (issues, score) in zip(steps, expected):
        if column:
            current = nulls.fill_nulls(current, column, nulls.PEOPLE_DEFAULTS[column])
        counts = quality.completeness_counts(current).first()
        assert sum(counts) == issues
        assert quality.completeness_score(people, current).first().total_score == pytest.approx(score)
    dropped = nulls.drop_nulls_column(people, "age")
    assert quality.completeness_score(people, dropped).first().total_score == pytest.approx(0.38)


# join_date and phone of ids k and k + 10, from the consistency scenario.
DATES_AND_PHONES = [
    ("Jan 5 2024", "9876543210"), ("15/03/2023", "+91-98765-43210"), ("2022-07-20", "98765 43210"),
    ("December 1 2023", "(987) 654-3210"), ("04-11-2021", "9876-543210"), ("2023/08/30", "+919876543210"),
    ("20230115", "987-654-3210"), ("Feb 28 2022", "9876543210"), ("2024-01-01", "+91 98765 43210"),
    ("March 15 2023", "9876543210"),
]


def test_consistency_scenario(spark):
    rows = []
    for k in range(1, 21):
        d, p = DATES_AND_PHONES[(k - 1) % 10]
        rows.append((k, f"User_{k}", f"user{k}@example.com", d, p, float(k * 3 % 100)))
    base = {r[0]: r for r in rows}
    rows.append((21,) + base[1][1:])
    rows.append((22,) + base[1][1:])
    rows.append((23, base[2][1], base[2][2].upper()) + base[2][3:])
    raw = spark.createDataFrame(rows, "id bigint, name string, email string, join_date string, phone string, "
                                      "score double")
    expected = [(23, 36, 0.1565), (21, 32, 0.4629), (20, 30, 0.55), (20, 16, 0.76), (20, 2, 0.97)]
    steps = [
        None,
        lambda df: dedup.dedup_exact(df),
        lambda df: dedup.dedup_casefold(df),
        lambda df: normalize.normalize_dates(df, "join_date", "_p").drop("_p"),
        lambda df: normalize.normalize_phones(df),
    ]
    current = raw
    for fn, (n, issues, score) in zip(steps, expected):
        if fn:
            current = fn(current)
        c = quality.consistency_counts(current).first()
        assert c.row_count == n
        assert c.exact_duplicates + c.bad_dates + c.bad_phones == issues
        assert quality.consistency_score(raw, current).first().total_score == pytest.approx(score)
    parsed = normalize.normalize_dates(dedup.dedup_casefold(raw), "join_date", "ok")
    assert parsed.filter("ok").count() == 18
    assert {r.join_date for r in parsed.filter("not ok").collect()} == {"2023/08/30"}
    with_arrival = raw.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    staged = cleanup.consistency_stage(with_arrival)
    report = cleanup.consistency_report(cleanup.consistency_input_counts(with_arrival), staged).first()
    assert tuple(report) == (2, 1, 18, 2)
    assert sorted(r.id for r in cleanup.consistency_cleanup(with_arrival).collect()) == list(range(1, 21))


def test_integrity_scenario(spark):
    customers = spark.createDataFrame(
        [(1, 25.0, "IN", "INR", 1500.0), (2, 999.0, "US", "USD", 200.0), (3, 32.0, "US", "USD", 99999.0),
         (4, -5.0, "IN", "EUR", 50.0), (5, 45.0, "UK", "GBP", 320.0), (6, 28.0, "IN", "INR", 180.0),
         (7, 52.0, "US", "USD", 430.0), (8, 150.0, "UK", "GBP", 9999.0), (9, 38.0, "IN", "INR", 270.0),
         (10, 41.0, "US", "USD", 510.0)],
        "id bigint, age double, country string, currency string, balance double",
    ).withColumn("name", F.concat(F.lit("Customer_"), F.col("id").cast("string")))
    cust_ids = list(range(1, 11)) + [11, 12, 99, 88] + [3, 5, 7, 2, 1, 4]
    prices = {103: "150", 105: "Rs.300", 108: "€55.00"}
    orders = spark.createDataFrame(
        [(101 + i, c, f"Prod_{chr(65 + i % 10)}", prices.get(101 + i, f"${10 + i}.50"), 1 + i % 9)
         for i, c in enumerate(cust_ids)],
        "order_id bigint, customer_id bigint, product string, price string, quantity bigint",
    )

    def fix(df, column, pairs):
        fixes = spark.createDataFrame(pairs, "id bigint, value double")
        return outliers.fix_values(df, "id", column, fixes)

    steps = [
        (None, (15, 0.1)),
        (lambda a, o: (casts.cast_int(a, "age"), o), (15, 0.225)),
        (lambda a, o: (a, o.withColumn("price", parse_price_strip(F.col("price")))), (15, 0.35)),
        (lambda a, o: (a, integrity.remove_orphans(o, "customer_id", a, "id")), (11, 0.6)),
        (lambda a, o: (fix(a, "age", [(2, 30.0), (4, 25.0), (8, 50.0)]), o), (8, 0.75)),
        (lambda a, o: (fix(a, "balance", [(3, 500.0), (8, 400.0)]), o), (6, 0.85)),
        (lambda a, o: (a.withColumns({"balance": convert_to_usd(F.col("balance"), F.col("currency")),
                                      "currency": F.lit("USD")}), o), (0, 1.0)),
    ]
    acc, pur = customers, orders
    for fn, (issues, score) in steps:
        if fn:
            acc, pur = fn(acc, pur)
        b = quality.integrity_baseline(acc, pur).first()
        assert b.age_outliers + b.balance_outliers + b.orphans + b.non_usd == issues
        assert quality.integrity_score(customers, orders, acc, pur).first().total_score == pytest.approx(score)
    final = {r.id: (r.age, r.balance) for r in acc.collect()}
    assert final == {1: (25, 18.0), 2: (30, 200.0), 3: (32, 500.0), 4: (25, 54.0), 5: (45, 406.4), 6: (28, 2.16),
                     7: (52, 430.0), 8: (50, 508.0), 9: (38, 3.24), 10: (41, 510.0)}
    assert pur.count() == 16
