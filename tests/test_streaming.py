"""Streaming jobs: a stream stopped part way and restarted ends with the batch answer."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkclean.operators import dedup
from sparkclean.operators.fixes import apply_account_fixes
from sparkclean.sources.tables import read_table
from sparkclean.streaming import contacts as contact_streams
from sparkclean.streaming import fixes as fix_streams
from sparkclean.streaming import orphans as orphan_streams
from sparkclean.streaming import purchases as purchase_streams
from sparkclean.streaming.common import run_to_end


def _canon(rows):
    return sorted(
        (tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def _run_in_two_halves(df, order, incoming, start, parts=4):
    """Deliver ``df`` as ``parts`` files in arrival order: half, run and stop, the rest, restart."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))

    def deliver(numbers):
        for p in numbers:
            ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
                os.path.join(incoming, f"part-{p}"))

    deliver(range(1, parts // 2 + 1))
    run_to_end(start())
    deliver(range(parts // 2 + 1, parts + 1))
    run_to_end(start())


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return {n: read_table(spark, sf0001, n) for n in ("purchases", "accounts", "contacts", "account_fixes")}


def test_ingest_purchases_restart(spark, tables, scratch):
    incoming = os.path.join(scratch, "incoming")
    out = os.path.join(scratch, "out")

    def start():
        return purchase_streams.ingest_purchases_stream(
            spark, incoming + "/*", tables["accounts"], f"{out}/t", f"{out}/q", f"{out}/cp", max_files_per_trigger=1)

    _run_in_two_halves(tables["purchases"], ["received_at", "order_id"], incoming, start)
    got = spark.read.parquet(f"{out}/t")
    orders = dedup.dedup_on_key(tables["purchases"], "order_id")
    want = orders.join(tables["accounts"].select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    assert got.count() == want.count() == got.select("order_id").distinct().count()
    held = spark.read.parquet(f"{out}/q")
    assert held.count() + got.count() == orders.count()
    assert set(r.reason for r in held.collect()) <= {"null_customer", "unknown_customer"}


def test_hourly_and_monitor_restart(spark, tables, scratch):
    incoming = os.path.join(scratch, "incoming")
    out = os.path.join(scratch, "out")

    def start():
        return [
            purchase_streams.hourly_counts_stream(spark, incoming + "/*", f"{out}/hourly", f"{out}/cp1",
                                                  max_files_per_trigger=1),
            *purchase_streams.quality_monitor_stream(spark, incoming + "/*", tables["accounts"], f"{out}/monitor",
                                                     f"{out}/cp2", max_files_per_trigger=1),
        ]

    _run_in_two_halves(tables["purchases"], ["received_at", "order_id"], incoming, start)
    p = tables["purchases"]
    hourly = purchase_streams.hourly_counts(spark, f"{out}/hourly")
    orders = dedup.dedup_on_key(p, "order_id")
    want = orders.groupBy(F.window("ordered_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q")).select(
        F.col("window.start").alias("s"), "n", "q")
    assert _canon(hourly.select("window_start", "order_count", "quantity_total").collect()) == _canon(want.collect())
    monitor = purchase_streams.quality_monitor(spark, f"{out}/monitor")
    daily = p.groupBy(F.to_date("received_at").alias("d")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"))
    assert _canon(monitor.select("received_date", "row_count", "distinct_orders").collect()) == _canon(
        daily.collect())


def test_contact_dedup_restart(spark, tables, scratch):
    incoming = os.path.join(scratch, "incoming")
    out = os.path.join(scratch, "out")

    def start():
        return [contact_streams.contact_dedup_stream(spark, incoming + "/*", f"{out}/changes", f"{out}/cp",
                                                     max_files_per_trigger=1)]

    _run_in_two_halves(tables["contacts"], ["id"], incoming, start)
    got = contact_streams.deduplicated_contacts(spark, f"{out}/changes")
    c = tables["contacts"]
    best = c.groupBy(F.lower("email")).agg(F.min(F.struct("received_at", "id")).alias("b")).select("b.id")
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in best.collect())


def test_account_fix_upsert_restart(spark, tables, scratch):
    incoming = os.path.join(scratch, "incoming")
    out = os.path.join(scratch, "out")

    def start():
        return fix_streams.account_fix_stream(spark, incoming + "/*", tables["accounts"], f"{out}/changes",
                                              f"{out}/rejected", f"{out}/cp", max_files_per_trigger=1)

    _run_in_two_halves(tables["account_fixes"], ["fix_id"], incoming, start)
    for _ in range(2):
        got = fix_streams.store_accounts(spark, tables["accounts"], f"{out}/changes", f"{out}/accounts")
    want, rejected = apply_account_fixes(tables["accounts"], tables["account_fixes"])
    assert _canon(got.collect()) == _canon(want.collect())
    assert spark.read.parquet(f"{out}/rejected").count() == rejected.count()


def test_orders_are_released_whatever_arrives_first(spark, sf0001, tables, scratch):
    versions, orders = read_table(spark, sf0001, "account_versions"), tables["purchases"]
    first = versions.groupBy(F.col("account_id").alias("customer_id")).agg(F.min("updated_at").alias("known"))
    status = F.expr("CASE WHEN known IS NULL THEN 'orphan' WHEN known <= received_at THEN 'valid' ELSE 'released' END")
    want = dedup.dedup_on_key(orders, "order_id").join(first, "customer_id", "left").select("order_id", status)
    assert want.select(F.collect_set(want.columns[1])).first()[0].__len__() == 3
    for name, order in (("forward", "version_id"), ("backward", F.desc("version_id"))):
        path = os.path.join(scratch, name)

        def start(path=path):
            return orphan_streams.orphaned_orders_stream(spark, f"{path}/orders/*", f"{path}/versions/*", f"{path}/out", max_files_per_trigger=1)

        late = versions.orderBy(order).coalesce(1).withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(2)))
        late.filter("_part = 0").drop("_part").write.parquet(f"{path}/versions/1")
        orders.filter("order_id % 2 = 0").write.parquet(f"{path}/orders/1")
        run_to_end(start())
        orphan_streams.settle_orders(spark, f"{path}/out")
        orders.filter("order_id % 2 = 1 OR order_id < 100").write.parquet(f"{path}/orders/2")
        late.filter("_part = 1").drop("_part").write.parquet(f"{path}/versions/2")
        run_to_end(start())
        settled = orphan_streams.settle_orders(spark, f"{path}/out")
        assert _canon(settled.select("order_id", "status").collect()) == _canon(want.collect())
        assert settled.filter("is_held != (status = 'orphan')").count() == 0


def test_waiting_orders_take_no_memory(spark, sf0001, scratch):
    sources = (f"{sf0001}/{{{name}.parquet}}" for name in ("purchases", "account_versions"))
    queries = orphan_streams.orphaned_orders_stream(spark, *sources, f"{scratch}/out")
    run_to_end(queries)
    assert [p["stateOperators"] for q in queries for p in q.recentProgress if p["numInputRows"]] == [[], []]
