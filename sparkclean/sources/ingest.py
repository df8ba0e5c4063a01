"""Batch ingest of raw contact files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sparkclean.operators.dedup import dedup_on_key
from sparkclean.sources.snapshots import write_snapshot
from sparkclean.sources.tables import SCHEMAS, check_files


INGEST_CONTACTS_SQL = """
SELECT *, CAST(received_at AS DATE) AS received_date FROM contacts
WHERE id IS NOT NULL AND received_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1
"""


def ingest_contacts(spark: SparkSession, source: str, table_path: str,
                    quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Load contact files, set aside bad rows, drop re-sent copies, write by arrival date.

    The schema of every file is checked against the declared one (a missing or
    differently typed column in any of them fails the job before it writes).
    Rows without an id or an arrival time go to ``quarantine_path``. Re-sent
    copies (same id) collapse to one row, and the table is written to
    ``table_path`` partitioned by ``received_date``. Both are snapshot tables:
    a re-run to the same paths replaces their content, so no row is ever stored
    twice. Returns (table, quarantine) as read back from storage.
    """
    declared = SCHEMAS["contacts"]
    check_files(spark, source, declared)
    raw = spark.read.schema(declared).parquet(source)
    bad = F.col("id").isNull() | F.col("received_at").isNull()
    held = write_snapshot(raw.filter(bad), quarantine_path)
    good = dedup_on_key(raw.filter(~bad), "id").withColumn("received_date", F.to_date(F.col("received_at")))
    # Rebalancing by date lets adaptive execution size the write tasks: few files per
    # date, and a date holding much of the data is split over several tasks.
    stored = write_snapshot(good.hint("rebalance", "received_date"), table_path, "received_date")
    table_schema = StructType(declared.fields + [StructField("received_date", DateType())])
    return spark.read.schema(table_schema).parquet(stored), spark.read.schema(declared).parquet(held)
