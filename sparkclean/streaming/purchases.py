"""Streaming jobs over arriving purchases.

Re-delivered copies are removed with streaming ``dropDuplicates`` on order_id
(state kept per order id in the state store, spread over the shuffle
partitions); no watermark is set because no late row may be dropped. Accounts
are a static table joined to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkclean.functions.prices import parse_price_strip
from sparkclean.sources.tables import SCHEMAS
from sparkclean.streaming.common import (
    append_changes,
    append_to_files,
    latest,
    read_changes,
    read_stream,
    write_changes,
)

HOURLY_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, order_count bigint, quantity_total bigint"
DEFECT_SCHEMA = ("received_date date, row_count bigint, bad_price_count bigint, bad_quantity_count bigint, "
                 "orphan_count bigint")
ORDER_SCHEMA = "received_date date, distinct_orders bigint"

_STRIP_AMOUNT = """CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]*\\.?[0-9]*')
                 AND regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]')
                THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END"""

INGEST_PURCHASES_STREAM_SQL = f"""
WITH o AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at) = 1)
SELECT order_id, customer_id, product, price, {_STRIP_AMOUNT} AS price_amount, quantity, ordered_at, received_at
FROM o WHERE customer_id IN (SELECT id FROM accounts)
"""

STREAM_PURCHASE_HOURLY_SQL = """
WITH o AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at) = 1)
SELECT date_trunc('hour', ordered_at) AS window_start, date_trunc('hour', ordered_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS quantity_total
FROM o GROUP BY 1, 2
"""

STREAM_QUALITY_MONITOR_SQL = f"""
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       count(*) FILTER (WHERE ({_STRIP_AMOUNT}) IS NULL) AS bad_price_count,
       count(*) FILTER (WHERE quantity IS NULL OR quantity < 1) AS bad_quantity_count,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM accounts)) AS orphan_count
FROM purchases GROUP BY 1
"""

PURCHASE_COLUMNS = ["order_id", "customer_id", "product", "price", "price_amount", "quantity", "ordered_at",
                    "received_at"]


def _with_account_flag(stream: DataFrame, accounts: DataFrame) -> DataFrame:
    known = accounts.select(F.col("id").alias("_acc")).distinct().withColumn("_known", F.lit(True))
    return stream.join(known, F.col("customer_id") == F.col("_acc"), "left").drop("_acc")


def ingest_purchases_stream(spark: SparkSession, source: str, accounts: DataFrame, table_path: str,
                            quarantine_path: str, checkpoint_dir: str, available_now: bool = True,
                            processing_time: str | None = None,
                            max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the ingest: one query writes clean orders, one writes orphans with a reason.

    Both drop re-delivered copies and parse prices (strip mode); an order is an
    orphan when customer_id is null ('null_customer') or no account has it
    ('unknown_customer').
    """
    stream = read_stream(spark, source, SCHEMAS["purchases"], max_files_per_trigger)
    orders = stream.dropDuplicates(["order_id"]).withColumn("price_amount", parse_price_strip(F.col("price")))
    flagged = _with_account_flag(orders, accounts)
    reason = F.when(F.col("customer_id").isNull(), F.lit("null_customer")).when(
        F.col("_known").isNull(), F.lit("unknown_customer")
    )
    flagged = flagged.withColumn("reason", reason).drop("_known")
    clean = flagged.filter(F.col("reason").isNull()).select(*PURCHASE_COLUMNS)
    held = flagged.filter(F.col("reason").isNotNull()).select(*PURCHASE_COLUMNS, "reason")
    return [
        append_to_files(clean, table_path, f"{checkpoint_dir}/table", available_now, processing_time),
        append_to_files(held, quarantine_path, f"{checkpoint_dir}/quarantine", available_now, processing_time),
    ]


def hourly_counts_stream(spark: SparkSession, source: str, changes_path: str, checkpoint_dir: str,
                         available_now: bool = True, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start hourly order counts and units by ordered_at; late rows update their hour."""
    stream = read_stream(spark, source, SCHEMAS["purchases"], max_files_per_trigger)
    hours = stream.dropDuplicates(["order_id"]).groupBy(F.window(F.col("ordered_at"), "1 hour")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("quantity").alias("quantity_total")
    )
    rows = hours.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "order_count", "quantity_total",
    )
    return write_changes(rows, lambda b, i: append_changes(b, i, changes_path), checkpoint_dir,
                         available_now, processing_time)


def hourly_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    """The current hourly counts from the change log."""
    return latest(read_changes(spark, changes_path, HOURLY_SCHEMA), ["window_start"]).select(
        "window_start", "window_end", "order_count", "quantity_total"
    )


def quality_monitor_stream(spark: SparkSession, source: str, accounts: DataFrame, changes_path: str,
                           checkpoint_dir: str, available_now: bool = True, processing_time: str | None = None,
                           max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start per-arrival-day defect counts: one query counts rows and defects, one distinct orders.

    The counts of each day are in the queries' state; a batch appends the new counts of the
    days it touched to the change logs below ``changes_path``.
    """
    stream = read_stream(spark, source, SCHEMAS["purchases"], max_files_per_trigger)
    stream = stream.withColumn("received_date", F.to_date(F.col("received_at")))
    defects = _with_account_flag(stream, accounts).groupBy("received_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(parse_price_strip(F.col("price")).isNull()).alias("bad_price_count"),
        F.count_if(F.col("quantity").isNull() | (F.col("quantity") < 1)).alias("bad_quantity_count"),
        F.count_if(F.col("_known").isNull()).alias("orphan_count"),
    )
    orders = stream.select("received_date", "order_id").dropDuplicates().groupBy("received_date").agg(
        F.count(F.lit(1)).alias("distinct_orders")
    )
    return [
        write_changes(counts, lambda b, i, name=name: append_changes(b, i, f"{changes_path}/{name}"),
                      f"{checkpoint_dir}/{name}", available_now, processing_time)
        for name, counts in (("defects", defects), ("orders", orders))
    ]


def quality_monitor(spark: SparkSession, changes_path: str) -> DataFrame:
    """The current per-day counts from the change logs."""
    defects = latest(read_changes(spark, f"{changes_path}/defects", DEFECT_SCHEMA), ["received_date"])
    orders = latest(read_changes(spark, f"{changes_path}/orders", ORDER_SCHEMA), ["received_date"])
    same_day = defects["received_date"].eqNullSafe(orders["received_date"])
    return defects.join(orders, same_day).select(
        defects["received_date"], "row_count", "distinct_orders", "bad_price_count", "bad_quantity_count",
        "orphan_count",
    )
