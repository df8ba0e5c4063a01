"""Joins whose child has one hot key are split by adaptive execution."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkclean.operators import integrity

SMALL_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def small_limits(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL_LIMITS}
    for key, value in SMALL_LIMITS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.mark.parametrize("join", [integrity.flag_orphans, integrity.remove_orphans, integrity.find_orphans])
def test_orphan_joins_split_a_hot_customer(spark, small_limits, join):
    orders = spark.range(0, 100_000, 1, 8).select(
        F.xxhash64("id").alias("order_id"), F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 5000).alias("customer"))
    accounts = spark.range(0, 4000).union(spark.range(0, 10))
    joined = join(orders, "customer", accounts, "id")
    rows = joined.collect()
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    if join is integrity.flag_orphans:
        assert len(rows) == 100_000
        assert all(r.is_orphan == (r.customer >= 4000) for r in rows)
