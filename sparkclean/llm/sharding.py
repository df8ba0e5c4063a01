"""Shards of near-equal size by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie together. A
sample of these keys, drawn in proportion to size, gives quantile boundaries
that cut the order into many narrow ranges of about equal bytes. A range that
came out overfull, because one text is very frequent, is subdivided by doc_id.
Neighbouring ranges are then put together to shards by their exact sizes.

Only the boundaries and one row per range pass through the driver; both are
bounded by the number of shards. Null texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkclean.session import new_run_dir

SHARDS = 40
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 32
#: Bytes that a record needs beside its text.
RECORD_BYTES = 16


def text_size(text: Column) -> Column:
    """Bytes of a record: its UTF-8 text and a fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def text_key(text: Column) -> Column:
    """Where a record stands in the order that is cut into shards."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class Splitters:
    """Boundaries between ranges, and what became of each range."""

    bounds: np.ndarray
    ranges: pd.DataFrame
    parts: pd.DataFrame


def range_of(key: Column, bounds: np.ndarray) -> Column:
    """Number of the range that holds ``key``."""

    @F.pandas_udf("int")
    def found(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for k in keys:
            yield pd.Series(np.searchsorted(bounds, k.to_numpy(), side="right").astype(np.int32))

    return found(key)


def part_of(parts: Column) -> Column:
    """Which of ``parts`` subdivisions of its range a record belongs to."""
    return F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1).cast("long"))), parts)


def find_splitters(records: DataFrame, shards: int = SHARDS) -> Splitters:
    """Boundaries and ranges for ``records`` (doc_id, key, size)."""
    spark = records.sparkSession
    total = records.agg(F.sum("size")).first()[0] or 1
    wanted = shards * RANGES_PER_SHARD
    chance = F.col("size") * (wanted * SAMPLES_PER_RANGE / total)
    drawn = F.shiftrightunsigned(F.xxhash64(F.coalesce("doc_id", F.lit(-1).cast("long")), "key"), 11) / float(1 << 53)
    sample = np.array([r["key"] for r in records.filter(drawn < chance).select("key").collect()], dtype=np.int64)
    sample.sort()
    bounds = np.unique(sample[np.linspace(0, len(sample) - 1, wanted + 1).astype(int)[1:-1]]) if len(sample) else sample
    ranged = records.withColumn("range", range_of(F.col("key"), bounds))
    full = {r["range"]: r["b"] for r in ranged.groupBy("range").agg(F.sum("size").alias("b")).collect()}
    ranges = pd.DataFrame({"range": list(full), "parts": [max(1, int(b * wanted / total / 2 + 0.5)) for b in full.values()]})
    table = spark.createDataFrame(ranges.astype("int64"), "range int, parts long") if full else None
    if table is None:
        return Splitters(bounds, ranges, pd.DataFrame({"range": [], "part": [], "shard": [], "offset": []}))
    sums = (
        ranged.join(F.broadcast(table), "range")
        .groupBy("range", part_of(F.col("parts")).alias("part"))
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .toPandas()
        .sort_values(["range", "part"], ignore_index=True)
    )
    middle = sums["bytes"].cumsum() - sums["bytes"] / 2
    sums["shard"] = np.minimum(shards - 1, middle * shards // total).astype(int)
    sums["offset"] = sums.groupby("shard")["rows"].cumsum() - sums["rows"]
    return Splitters(bounds, ranges, sums[["range", "part", "shard", "offset"]])


def place(rows: DataFrame, splitters: Splitters) -> DataFrame:
    """``rows`` (with doc_id, key and size) with two more columns: ``shard``, and ``slot`` counting from 0 in each shard."""
    spark = rows.sparkSession
    ranges = spark.createDataFrame(splitters.ranges.astype("int64"), "_range int, _parts long")
    parts = spark.createDataFrame(splitters.parts.astype("int64"), "_of int, _piece long, shard int, _offset long")
    ranged = rows.withColumn("_r", range_of(F.col("key"), splitters.bounds))
    ranged = ranged.join(F.broadcast(ranges), F.col("_r") == F.col("_range")).withColumn("_part", part_of(F.col("_parts")))
    ranged = ranged.join(F.broadcast(parts), (F.col("_r") == F.col("_of")) & (F.col("_part") == F.col("_piece")))
    order = Window.partitionBy("_r", "_part").orderBy("key", "doc_id")
    slot = F.col("_offset") + F.row_number().over(order) - 1
    return ranged.withColumn("slot", slot).select(*rows.columns, "shard", "slot")


def shard_records(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "shards")
    text = F.col("text")
    docs.select(
        "doc_id", text_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), text_key(text).alias("key")
    ).write.parquet(path)
    records = spark.read.parquet(path)
    return place(records, find_splitters(records, shards)).drop("key")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot`` added (in place of columns so named)."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "shards")
    docs.select("doc_id", text_size(F.col("text")).alias("size"), text_key(F.col("text")).alias("key")).write.parquet(path)
    splitters = find_splitters(spark.read.parquet(path), shards)
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select("doc_id", F.struct(*own).alias("_row"), text_key(F.col("text")).alias("key"))
    return place(rows, splitters).select("_row.*", "shard", "slot")
