"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

``STAGES`` lists the steps in order. Each takes (spark, docs, base_dir) and
returns the documents it keeps; the last adds each document's shard and slot.
``run`` applies them to the documents table and saves the result of each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkclean.llm import decontaminate, mixing, rules, sharding, simhash
from sparkclean.llm.queries import table
from sparkclean.session import new_run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sharded training corpus made from the documents table below ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    path = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
