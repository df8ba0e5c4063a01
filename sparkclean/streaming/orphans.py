"""Orders that wait for their account: held back while it is unknown, released when it arrives.

One query stores since when each account is known, the other stores the orders as they
come. Neither drops anything for being late, and neither keeps state: all orders and
accounts ever seen would not fit into memory. ``settle_orders`` drops the copies of
re-delivered orders and brings the orders table up to date with both. Its result depends only on what has arrived, so the order of
arrival does not matter, and both queries go on from their checkpoints after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkclean.sources.snapshots import write_snapshot
from sparkclean.sources.tables import SCHEMAS
from sparkclean.streaming.common import (
    append_changes,
    append_to_files,
    read_changes,
    read_stream,
    write_changes,
)

KNOWN_SCHEMA = "account_id bigint, known_at timestamp_ntz"

RELEASE_ORPHANED_ORDERS_SQL = """
WITH o AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id) = 1),
known AS (SELECT account_id, min(updated_at) AS known_at FROM account_versions GROUP BY account_id)
SELECT order_id, customer_id, received_at,
       CASE WHEN known_at IS NULL THEN 'orphan' WHEN known_at <= received_at THEN 'valid' ELSE 'released' END AS status,
       CASE WHEN known_at > received_at THEN known_at END AS released_at
FROM o LEFT JOIN known ON customer_id = account_id
"""


def _known(rows: DataFrame, column: str) -> DataFrame:
    """(account_id, known_at): the earliest ``column`` of each account."""
    return rows.groupBy("account_id").agg(F.min(column).alias("known_at"))


def orphaned_orders_stream(spark: SparkSession, orders_source: str, accounts_source: str, path: str, available_now: bool = True,
                           processing_time: str | None = None, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start both queries; arrived orders, known accounts and checkpoints go below ``path``."""
    versions = read_stream(spark, accounts_source, SCHEMAS["account_versions"], max_files_per_trigger)
    orders = read_stream(spark, orders_source, SCHEMAS["purchases"], max_files_per_trigger)
    return [
        write_changes(versions, lambda b, i: append_changes(_known(b, "updated_at"), i, f"{path}/known"),
                      f"{path}/checkpoint/known", available_now, processing_time),
        append_to_files(orders, f"{path}/arrived", f"{path}/checkpoint/arrived", available_now, processing_time),
    ]


def settle_orders(spark: SparkSession, path: str) -> DataFrame:
    """Replace the stored orders table by one in line with all that has arrived, and return it.

    status is 'valid' if the account was known when the order arrived, 'released' if it became
    known at ``released_at``, 'orphan' if it is still unknown. Orphans are kept in a partition
    of their own (``is_held``), which is the quarantine; the other one is the clean table.
    """
    known = _known(read_changes(spark, f"{path}/known", KNOWN_SCHEMA), "known_at")
    arrived = spark.read.schema(SCHEMAS["purchases"]).parquet(f"{path}/arrived")
    # The copy that arrived first, whatever order the files were read in.
    others = [c for c in arrived.columns if c not in ("order_id", "received_at")]
    orders = arrived.groupBy("order_id").agg(F.min(F.struct("received_at", *others)).alias("_first")).select("order_id", "_first.*")
    orders = orders.select(*arrived.columns)
    settled = orders.join(known, F.col("customer_id") == F.col("account_id"), "left")
    late = F.col("known_at") > F.col("received_at")
    status = F.when(F.col("known_at").isNull(), "orphan").when(late, "released").otherwise("valid")
    settled = settled.select(
        *orders.columns, status.alias("status"), F.when(late, F.col("known_at")).alias("released_at"),
        F.col("known_at").isNull().alias("is_held"),
    )
    return spark.read.parquet(write_snapshot(settled, f"{path}/orders", partition_by="is_held"))
