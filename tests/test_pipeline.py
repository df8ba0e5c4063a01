"""Ordered cleaning steps over named tables."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkclean.plans.pipeline import Step, apply_steps, write_steps

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture()
def tables(spark):
    accounts = spark.createDataFrame(
        [(1, "a", 999.0, "US", "INR", 1000.0, T0), (2, "b", None, "IN", "USD", 5.0, T0)],
        "id bigint, name string, age double, country string, currency string, balance double, "
        "updated_at timestamp_ntz")
    purchases = spark.createDataFrame(
        [(10, 1, "p", "$1,234.50", 1, T0, T0), (11, 3, "p", "Rs.300", 2, T0, T0), (12, None, "p", "n/a", 1, T0, T0)],
        "order_id bigint, customer_id bigint, product string, price string, quantity bigint, "
        "ordered_at timestamp_ntz, received_at timestamp_ntz")
    return {"accounts": accounts, "purchases": purchases}


def test_steps_chain_in_order(tables):
    steps = [
        Step("accounts", "cast_int", {"column": "age"}),
        Step("purchases", "parse_prices"),
        Step("purchases", "remove_orphans", {"fk": "customer_id", "parent": "accounts", "pk": "id"}),
        Step("accounts", "convert_currency"),
    ]
    out = apply_steps(tables, steps)
    acc = {r.id: (r.age, r.balance, r.currency) for r in out["accounts"].collect()}
    assert acc == {1: (999, 12.0, "USD"), 2: (0, 5.0, "USD")}
    assert [(r.order_id, r.price) for r in out["purchases"].collect()] == [(10, 1234.5)]
    assert tables["accounts"].schema["age"].dataType.simpleString() == "double"


def test_written_tables_hold_every_step(spark, tables, scratch):
    requests = spark.createDataFrame(
        [(1, 1, 2, T0, "approved"), (2, 2, 1, T0, "rejected")],
        "request_id bigint, keep_id bigint, drop_id bigint, requested_at timestamp_ntz, verdict string")
    steps = [
        Step("accounts", "apply_merge_requests", {"requests": "merge_requests"}),
        Step("accounts", "convert_currency"),
        Step("purchases", "parse_prices"),
    ]
    out = write_steps({**tables, "merge_requests": requests}, steps, f"{scratch}/steps")
    stored = spark.read.parquet(f"{scratch}/steps/accounts")
    assert [(r.id, r.balance, r.currency) for r in stored.collect()] == [(1, 12.0, "USD")]
    assert sorted((r.order_id, r.price) for r in out["purchases"].collect()) == [(10, 1234.5), (11, 0.3), (12, None)]
    assert out["merge_requests"].count() == 2


def test_unknown_table_or_operator_fails(tables):
    with pytest.raises(ValueError):
        apply_steps(tables, [Step("nope", "cast_int", {"column": "age"})])
    with pytest.raises(ValueError):
        apply_steps(tables, [Step("accounts", "nope")])
