"""One function of (spark, base_dir) per operator, over the corpus tables below ``base_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclean.llm import (
    decontaminate,
    lexical,
    line_runs,
    mixing,
    nearest,
    private_data,
    ranking,
    rules,
    sharding,
    simhash,
    token_counts,
    whitening,
)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` below ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and decision for every document, learned from labelled pairs."""
    return ranking.score_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document; shards have near-equal bytes."""
    rows = sharding.shard_records(table(spark, base_dir, "documents"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return rules.judge(table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontaminate.leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_plan(table(spark, base_dir, "documents"))


def token_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document under the tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(table(spark, base_dir, "documents"), path)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines to delete from each document because a run of 50 words or more stands at an earlier place."""
    return line_runs.repeated_lines(table(spark, base_dir, "documents"))


def private_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return private_data.find_private_data(table(spark, base_dir, "documents"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the eight components of largest variance, each scaled to variance one."""
    return whitening.whiten(table(spark, base_dir, "embeddings"), components=8)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten embeddings nearest to every hundredth one."""
    vectors = table(spark, base_dir, "embeddings")
    return nearest.nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def benchmark_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that score highest for the words of each benchmark item."""
    return lexical.rank_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), k=50)
