"""Streaming jobs as (spark, base_dir) functions: run to the end of the input, return the result.

Each run gets its own folder (checkpoints, sinks) under the session's
checkpoint folder. The input table is read as a stream of its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkclean.session import new_run_dir
from sparkclean.sources.tables import read_table
from sparkclean.streaming import contacts, fixes, orphans, purchases
from sparkclean.streaming.common import file_glob, run_to_end


def ingest_purchases_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, deduplicated, non-orphan purchases with parsed prices, ingested as a stream."""
    out = new_run_dir(spark, "ingest_purchases_stream")
    accounts = read_table(spark, base_dir, "accounts")
    run_to_end(purchases.ingest_purchases_stream(
        spark, file_glob(base_dir, "purchases.parquet"), accounts, f"{out}/purchases", f"{out}/quarantine",
        f"{out}/checkpoint",
    ))
    return spark.read.parquet(f"{out}/purchases").select(*purchases.PURCHASE_COLUMNS)


def stream_purchase_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly distinct orders and units by order time, maintained by a stream."""
    out = new_run_dir(spark, "stream_purchase_hourly")
    run_to_end([purchases.hourly_counts_stream(spark, file_glob(base_dir, "purchases.parquet"), f"{out}/changes",
                                               f"{out}/checkpoint")])
    return purchases.hourly_counts(spark, f"{out}/changes")


def stream_quality_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-arrival-day purchase defect counts, maintained by a stream."""
    out = new_run_dir(spark, "stream_quality_monitor")
    accounts = read_table(spark, base_dir, "accounts")
    run_to_end(purchases.quality_monitor_stream(spark, file_glob(base_dir, "purchases.parquet"), accounts,
                                                f"{out}/changes", f"{out}/checkpoint"))
    return purchases.quality_monitor(spark, f"{out}/changes")


def stream_contact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-arriving contact per case-insensitive email, maintained by a stream."""
    out = new_run_dir(spark, "stream_contact_dedup")
    run_to_end([contacts.contact_dedup_stream(spark, file_glob(base_dir, "contacts.parquet"), f"{out}/changes",
                                              f"{out}/checkpoint")])
    return contacts.deduplicated_contacts(spark, f"{out}/changes")


def stream_account_fix_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts table kept current by a stream of fixes, as stored."""
    out = new_run_dir(spark, "stream_account_fix_upsert")
    accounts = read_table(spark, base_dir, "accounts")
    run_to_end(fixes.account_fix_stream(spark, file_glob(base_dir, "account_fixes.parquet"), accounts,
                                        f"{out}/changes", f"{out}/rejected", f"{out}/checkpoint"))
    return fixes.store_accounts(spark, accounts, f"{out}/changes", f"{out}/accounts")


def release_orphaned_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with its status: valid, released once its account became known, or orphan."""
    out = new_run_dir(spark, "release_orphaned_orders")
    sources = (file_glob(base_dir, f"{name}.parquet") for name in ("purchases", "account_versions"))
    run_to_end(orphans.orphaned_orders_stream(spark, *sources, out))
    return orphans.settle_orders(spark, out).select("order_id", "customer_id", "received_at", "status", "released_at")
