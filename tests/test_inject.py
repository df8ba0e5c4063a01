"""Planted defects are found exactly by the profiles and checks that look for them."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkclean.operators import integrity, normalize, outliers, profile
from sparkclean.plans import quality
from sparkclean.sources import inject
from sparkclean.sources.tables import read_table


def test_inject_nulls_counts(spark, sf001):
    customer = read_table(spark, sf001, "customer")
    people = inject.inject_nulls(customer)
    keys = [r.c_custkey for r in customer.select("c_custkey").collect()]
    counts = {r.column_name: r.missing_count for r in profile.null_counts(people).collect()}
    for column, every in inject.NULL_EVERY.items():
        assert counts[column] == sum(1 for k in keys if k % every == 0)
    assert people.filter(F.isnan("age") | F.isnan("salary") | F.isnan("score")).count() == 0
    assert sorted(map(tuple, people.collect())) == sorted(map(tuple, inject.inject_nulls(customer.repartition(5)).collect()))


def test_inject_duplicates_counts(spark, sf001):
    base = inject.contacts_base(read_table(spark, sf001, "orders"))
    keys = [r.id for r in base.select("id").collect()]
    dup = inject.inject_duplicates(base)
    exact = sum(1 for k in keys if k % 20 == 0)
    upper = sum(1 for k in keys if k % 20 == 1)
    contacts_like = dup.withColumns({"join_date": F.lit(None).cast("string"), "phone": F.lit(None).cast("string"),
                                     "received_at": F.lit(None).cast("timestamp_ntz")})
    counts = quality.consistency_counts(contacts_like).first()
    assert counts.exact_duplicates == exact
    assert counts.near_duplicates == exact + upper


def test_inject_formats_read_back(spark, sf001):
    orders = read_table(spark, sf001, "orders")
    formats = inject.inject_formats(orders)
    phones = normalize.normalize_phones(formats).join(orders.select(F.col("o_orderkey").alias("id")), "id")
    assert phones.filter(F.col("phone") != (F.lit(9_000_000_000) + F.col("id")).cast("string")).count() == 0
    dates = normalize.normalize_dates(formats).join(
        orders.select(F.col("o_orderkey").alias("id"), F.to_date("o_orderdate").alias("d")), "id")
    readable = dates.filter(F.pmod("id", F.lit(10)) != 9)
    assert readable.filter(~F.col("parsed")).count() == 0
    mismatched = readable.filter(F.col("join_date") != F.date_format("d", "yyyy-MM-dd"))
    # Slashes read month first, so a day-first date with both parts up to 12 reads swapped.
    assert mismatched.filter(F.pmod("id", F.lit(10)) != 3).count() == 0
    assert dates.filter((F.pmod("id", F.lit(10)) == 9) & F.col("parsed")).count() == 0


def test_inject_violations_and_orphans(spark, sf001):
    customer = read_table(spark, sf001, "customer")
    orders = read_table(spark, sf001, "orders")
    accounts = inject.inject_violations(customer)
    flagged = sorted(r.id for r in outliers.flag_out_of_range(accounts, "age", 0, 120).collect())
    keys = sorted(r.c_custkey for r in customer.select("c_custkey").collect())
    assert flagged == [k for k in keys if k % 50 in (1, 3, 7)]
    purchases = inject.inject_orphans(orders)
    lost = sorted(r.order_id for r in integrity.find_orphans(purchases, "customer_id", accounts, "id").collect())
    order_keys = sorted(r.o_orderkey for r in orders.select("o_orderkey").collect())
    assert lost == [k for k in order_keys if k % 5 == 0]
    parsed = normalize.parse_prices(purchases)
    unreadable = sorted(r.order_id for r in parsed.filter(F.col("price_amount").isNull()).collect())
    assert unreadable == [k for k in order_keys if k % 4 == 3]
