"""Streaming upsert of account fixes: the accounts table stays current as fixes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkclean.operators.fixes import FIX_COLUMNS, apply_fixes
from sparkclean.sources.snapshots import write_snapshot
from sparkclean.sources.tables import SCHEMAS
from sparkclean.streaming.common import (
    append_changes,
    append_to_files,
    latest,
    read_changes,
    read_stream,
    write_changes,
)

WINNER_SCHEMA = "account_id bigint, column_name string, w struct<issued_at:timestamp_ntz,fix_id:bigint,new_value:double>"


def account_fix_stream(spark: SparkSession, source: str, accounts: DataFrame, changes_path: str,
                       rejected_path: str, checkpoint_dir: str, available_now: bool = True,
                       processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the upsert: winning fix per (account, column) to a change log, rejected fixes to files.

    The winner is ``max(struct(issued_at, fix_id, new_value))``, so a fix that
    arrives after a later-issued one for the same cell never overrides it, and
    re-running a batch yields the same winner.
    """
    stream = read_stream(spark, source, SCHEMAS["account_fixes"], max_files_per_trigger)
    known = accounts.select(F.col("id").alias("_acc")).distinct().withColumn("_known", F.lit(True))
    marked = stream.join(known, F.col("account_id") == F.col("_acc"), "left").drop("_acc")
    reason = F.when(~F.col("column_name").isin(*FIX_COLUMNS), F.lit("unknown_column")).when(
        F.col("_known").isNull(), F.lit("unknown_account")
    )
    marked = marked.withColumn("reason", reason).drop("_known")
    winners = marked.filter(F.col("reason").isNull()).groupBy("account_id", "column_name").agg(
        F.max(F.struct("issued_at", "fix_id", "new_value")).alias("w")
    )
    rejected = marked.filter(F.col("reason").isNotNull())
    return [
        write_changes(winners, lambda b, i: append_changes(b, i, changes_path), f"{checkpoint_dir}/winners",
                      available_now, processing_time),
        append_to_files(rejected, rejected_path, f"{checkpoint_dir}/rejected", available_now, processing_time),
    ]


def current_accounts(spark: SparkSession, accounts: DataFrame, changes_path: str) -> DataFrame:
    """Accounts with every winning fix applied (a null fix sets null)."""
    winners = latest(read_changes(spark, changes_path, WINNER_SCHEMA), ["account_id", "column_name"]).select(
        "account_id", "column_name", F.col("w.issued_at").alias("issued_at"), F.col("w.fix_id").alias("fix_id"),
        F.col("w.new_value").alias("new_value"),
    )
    return apply_fixes(accounts, winners, FIX_COLUMNS)


def store_accounts(spark: SparkSession, accounts: DataFrame, changes_path: str, table_path: str) -> DataFrame:
    """Bring the accounts table stored at ``table_path`` up to date with the fixes seen so far.

    Run it whenever the stream has caught up. The table is a snapshot table: each
    run replaces its content, and the same fixes give the same table.
    """
    return spark.read.parquet(write_snapshot(current_accounts(spark, accounts, changes_path), table_path))
