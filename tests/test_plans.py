"""Physical plans: no Python evaluation in the core jobs, and scans read only the columns used."""

from __future__ import annotations

import contextlib
import io

import pytest

from sparkclean.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

CORE_JOBS = [
    "null_counts", "column_profile", "quality_summary", "mark_duplicates", "dedup_exact", "dedup_casefold",
    "normalize_dates", "normalize_phones", "parse_prices", "convert_currency", "cast_int", "find_orphans",
    "remove_orphans", "customer_order_value", "orphan_rate_by_month", "product_sales", "late_purchase_report",
    "consistency_baseline", "integrity_baseline", "completeness_score", "apply_account_fixes",
    "quarantine_purchases", "approx_daily_customers", "approx_balance_quantiles",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", CORE_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_prune_columns(spark, sf0001):
    plan = _plan(jobs.customer_order_value(spark, sf0001))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,price:string>" in plan
    assert "ReadSchema: struct<id:bigint>" in plan
    plan = _plan(jobs.flag_out_of_range(spark, sf0001))
    assert "ReadSchema: struct<id:bigint,age:double>" in plan
