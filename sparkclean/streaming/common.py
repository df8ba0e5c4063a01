"""Stream sources, sinks and change logs shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_ID = "_batch_id"


def file_glob(base_dir: str, name: str) -> str:
    """A glob naming exactly ``name`` under ``base_dir`` (a file or a folder of files)."""
    return f"{base_dir.rstrip('/')}/{{{name}}}"


def read_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder or a glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def append_to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None, partition_by: str | None = None) -> StreamingQuery:
    """Append ``df``'s rows to Parquet files at ``path``, exactly once."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return _trigger(writer, available_now, processing_time).start(path)


def write_changes(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on each micro-batch of updated rows."""
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handler)
    return _trigger(writer, available_now, processing_time).start()


def append_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append a micro-batch of updated rows to the change log at ``path``, tagged with its batch id."""
    batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def read_changes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The change log at ``path``; empty with ``schema`` (plus the batch id) before any batch wrote."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, {BATCH_ID} bigint")


def latest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of a change log (rows of one batch for one key are identical)."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_ID]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def run_to_end(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger to process everything and stop."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
