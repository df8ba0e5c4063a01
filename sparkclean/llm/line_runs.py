"""Removes runs of lines that stand at an earlier place already, by hashes of whole runs.

A run is a series of lines with at least ``min_words`` words in total; blank
lines are passed over. Around every line the shortest run that starts there and
the shortest that ends there are looked at, and places are joined on the hash of
the run. Together the runs found cover a repeated passage of whole lines to both
its ends. A passage whose whole lines hold fewer words is not found.

The first place of a run stays: the smallest doc_id, and the first line in it.
A later copy that overlaps the first one in the same document stays too. Rows
that repeat a doc_id are taken as one document. Documents without a word or with
a null text have no lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkclean.llm.text import word_count
from sparkclean.session import new_run_dir

MIN_WORDS = 50


def text_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, hash, words) for every line with a word."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    rows = lines.select("doc_id", "line", F.xxhash64("text").alias("hash"), word_count(F.col("text")).alias("words"))
    return rows.filter(F.col("words") > 0).groupBy("doc_id", "line").agg(F.min("hash").alias("hash"), F.max("words").alias("words"))


def runs(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, first, last, fingerprint, run): the shortest runs from and up to each line."""
    doc = Window.partitionBy("doc_id").orderBy("line")
    end = F.sum("words").over(doc.rowsBetween(Window.unboundedPreceding, 0))
    placed = lines.withColumn("end", end).withColumn("start", F.col("end") - F.col("words"))
    onward = Window.partitionBy("doc_id").orderBy("start").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("doc_id").orderBy("end").rangeBetween(1 - min_words, 0)

    def around(window) -> DataFrame:
        return F.struct(
            F.min("line").over(window).alias("first"),
            F.max("line").over(window).alias("last"),
            F.sum("words").over(window).alias("words"),
            F.min("hash").over(window).alias("fingerprint"),
            F.xxhash64(F.array_sort(F.collect_list(F.struct("line", "hash")).over(window))["hash"]).alias("run"),
        )

    both = placed.select("doc_id", around(onward).alias("a"), around(back).alias("b"))
    found = both.select("doc_id", F.explode(F.array("a", "b")).alias("r")).select("doc_id", "r.*")
    return found.filter(F.col("words") >= min_words).drop("words")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, first, last, earlier_doc) for every run that stands at an earlier place."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "line_runs")
    runs(text_lines(docs), min_words).write.parquet(f"{path}/runs")
    table = spark.read.parquet(f"{path}/runs")
    places = table.groupBy("fingerprint", "run").agg(
        F.min(F.struct("doc_id", "first", "last")).alias("place"), F.count("*").alias("n")
    )
    places.filter(F.col("n") > 1).select("fingerprint", "run", "place").write.parquet(f"{path}/places")
    later = (F.col("doc_id") != F.col("place.doc_id")) | (F.col("first") > F.col("place.last"))
    joined = table.join(spark.read.parquet(f"{path}/places"), ["fingerprint", "run"]).filter(later)
    return joined.select("doc_id", "first", "last", F.col("place.doc_id").alias("earlier_doc"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, lines, earlier_docs): numbers of the lines to delete from each document that has any."""
    found = repeated_runs(docs, min_words)
    return (
        found.groupBy("doc_id")
        .agg(F.collect_set(F.struct("first", "last")).alias("runs"), F.array_sort(F.collect_set("earlier_doc")).alias("earlier_docs"))
        .select(
            "doc_id",
            F.array_sort(F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"]))))).alias("lines"),
            "earlier_docs",
        )
    )


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs deleted from ``text``; columns as they came."""
    gone = repeated_lines(docs, min_words).select(F.col("doc_id").alias("_doc"), F.col("lines").alias("_lines"))
    kept = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_lines", i))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(gone, F.col("doc_id") == F.col("_doc"), "left").withColumn("text", text).select(*docs.columns)
