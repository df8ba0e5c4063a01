"""Tables stored as snapshots: a new write replaces the table's content, and no old file is touched.

Each write goes to a folder of its own; its name is then added to a small list
of finished writes. The newest name on that list is the table, so a reader never
sees a half-written table and a write that failed leaves the last one in force.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LIST_SCHEMA = "snapshot string"


def write_snapshot(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Make ``df`` the content of the table at ``path``; returns the folder that holds it."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path}/data/{name}")
    finished = df.sparkSession.createDataFrame([(name,)], _LIST_SCHEMA)
    finished.coalesce(1).write.mode("append").parquet(f"{path}/finished")
    return f"{path}/data/{name}"


def current_snapshot(spark: SparkSession, path: str) -> str:
    """The folder that holds the current content of the table at ``path``."""
    names = spark.read.schema(_LIST_SCHEMA).parquet(f"{path}/finished")
    return f"{path}/data/{names.agg(F.max('snapshot')).first()[0]}"
