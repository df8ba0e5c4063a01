"""Streaming case-insensitive email dedup of arriving contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkclean.sources.tables import SCHEMAS
from sparkclean.streaming.common import append_changes, latest, read_changes, read_stream, write_changes

STREAM_CONTACT_DEDUP_SQL = """
SELECT id, name, email, join_date, phone, score, received_at FROM contacts
QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY received_at, id) = 1
"""

BEST_SCHEMA = (
    "match_key string, best struct<received_at:timestamp_ntz,id:bigint,name:string,email:string,"
    "join_date:string,phone:string,score:double>"
)

CONTACT_COLUMNS = ["id", "name", "email", "join_date", "phone", "score", "received_at"]


def contact_dedup_stream(spark: SparkSession, source: str, changes_path: str, checkpoint_dir: str,
                         available_now: bool = True, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the dedup: per lower-cased email keep the earliest arrival, ties to the smallest id.

    A streaming ``min(struct(received_at, id, ...))`` per address; every task
    pre-aggregates its rows, so one address holding many rows costs one state
    entry. All null emails form one group.
    """
    stream = read_stream(spark, source, SCHEMAS["contacts"], max_files_per_trigger)
    others = [c for c in CONTACT_COLUMNS if c not in ("received_at", "id")]
    best = stream.groupBy(F.lower(F.col("email")).alias("match_key")).agg(
        F.min(F.struct("received_at", "id", *others)).alias("best")
    )
    return write_changes(best, lambda b, i: append_changes(b, i, changes_path), checkpoint_dir,
                         available_now, processing_time)


def deduplicated_contacts(spark: SparkSession, changes_path: str) -> DataFrame:
    """The current first record per address."""
    current = latest(read_changes(spark, changes_path, BEST_SCHEMA), ["match_key"])
    return current.select(*[F.col("best")[c].alias(c) for c in CONTACT_COLUMNS])
