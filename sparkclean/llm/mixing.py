"""Mixes sources to target weights by weighted sampling without replacement.

Every source has a budget of words. Whole passes over the source (epochs) come
first. What is left of the budget is filled in the order of exponential keys: a
document with random number u and quality weight w has key -ln(u) / w, so better
documents tend to come first and any prefix of the order is a weighted sample.
The plan counts the last document up to the word where the budget ends; the mixed
corpus has it whole or not at all, whichever is nearer to the budget.

The order is never sorted as a whole. Keys are counted into bins, the bin in
which a source's budget ends is found from the bins' sums, and only the
documents of that bin are sorted. The result is one cut per source, so applying
the mix needs no shuffle of texts. Random numbers are hashes of doc_id: reruns
give the same mix, and repeated rows are treated alike.

Null and empty texts have no words and are never taken. Null is a source of its own.
Repeated rows are taken alike, and columns may have any names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkclean.llm.rules import symbol_count
from sparkclean.llm.text import word_count
from sparkclean.session import new_run_dir

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_EPOCHS = 2.0
ROWS_PER_BIN = 5_000


def quality(text: Column, size: Column) -> Column:
    """Quality weight of a document: 1 for clean text, less the more markup and filler characters a word has."""
    return 1 / (1 + 5 * symbol_count(F.coalesce(text, F.lit(""))) / F.greatest(size, F.lit(1)))


def sized(docs: DataFrame) -> DataFrame:
    """(row, doc_id, source, _size, _key): each document, its words and its place in the order of its source."""
    u = (F.shiftrightunsigned(F.xxhash64(F.coalesce("doc_id", F.lit(-1).cast("long")), F.lit(9)), 11) + 1) / float(1 << 53)
    counted = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("_size"))
    return counted.withColumn("_key", -F.log(u) / quality(F.col("row.text"), F.col("_size")))


@dataclass(frozen=True)
class Budget:
    """What a source has and what the mix takes from it, in words."""

    size: int
    target: float

    @property
    def epochs(self) -> int:
        return int(self.target // self.size) if self.size else 0

    @property
    def rest(self) -> int:
        return round(self.target) - self.epochs * self.size if self.size else 0


def budgets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS
) -> dict[str | None, Budget]:
    """Targets per source: ``share`` of all words by weight, none above ``most`` times its source.

    ``weights`` repeat over the sources in code point order, null last. What a
    source cannot take goes to the others by their weights.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), list(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        for s in over or open_:
            target[s] = most * sizes[s] if over else unit * weight[s]
            left -= target[s]
        open_ = [s for s in open_ if s not in target]
    return {s: Budget(sizes[s], target[s]) for s in names}


def cuts(table: DataFrame, plan: dict[str | None, Budget]) -> DataFrame:
    """One row per source: its budget and the document (key, id, words of it) at which its last, partial pass ends."""
    spark = table.sparkSession
    goals = spark.createDataFrame(
        [(s, b.size, b.target, b.epochs, b.rest) for s, b in plan.items()],
        "_source string, source_size long, target double, _epochs long, _rest long",
    )
    bins = max(1, table.count() // ROWS_PER_BIN)
    placed = table.withColumn("_bin", F.floor((1 - F.exp(-F.col("_key"))) * bins))
    below = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("source", "_bin").agg(F.sum("_size").alias("_words"))
    sums = sums.withColumn("_before", F.coalesce(F.sum("_words").over(below), F.lit(0)))
    last = sums.join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("_source"))).filter(
        (F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_words") >= F.col("_rest"))
    )
    last = last.select("_source", F.col("_bin").alias("_last"), "_before", "_rest")
    order = Window.partitionBy("source", "_bin").orderBy("_key", "doc_id", "_size")
    inside = placed.join(
        F.broadcast(last), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bin") == F.col("_last"))
    ).withColumn("_start", F.col("_before") + F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"))
    edge = inside.filter(
        (F.col("_start") < F.col("_rest")) & (F.col("_start") + F.col("_size") >= F.col("_rest"))
    ).select(F.col("_source").alias("_of"), "_key", "doc_id", (F.col("_rest") - F.col("_start")).alias("_part"))
    edge = edge.select("_of", F.col("_key").alias("_cut"), F.col("doc_id").alias("_id"), "_part")
    return goals.join(edge, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of", "_rest")


def taken() -> Column:
    """Words the mix takes of a row that has its source's cut beside it."""
    at = (F.col("_key") == F.col("_cut")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    before = (F.col("_key") < F.col("_cut")) | ((F.col("_key") == F.col("_cut")) & (F.col("doc_id") < F.col("_id")))
    extra = F.when(at, F.col("_part")).when(before, F.col("_size")).otherwise(0)
    return F.col("_epochs") * F.col("_size") + extra


def _planned(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    spark = docs.sparkSession
    path = new_run_dir(spark, "mix")
    sized(docs).select("doc_id", "source", "_size", "_key").write.parquet(f"{path}/sizes")
    table = spark.read.parquet(f"{path}/sizes")
    sizes = {r["source"]: r["n"] for r in table.groupBy("source").agg(F.sum("_size").alias("n")).collect()}
    cuts(table, budgets(sizes)).write.parquet(f"{path}/cuts")
    return table, spark.read.parquet(f"{path}/cuts")


def mix_plan(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``."""
    table, plan = _planned(docs)
    return table.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", taken().alias("taken")
    )


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``.

    Texts stay whole: the document at which a source's budget ends is taken once
    more if at least half of its words are within the budget.
    """
    _, plan = _planned(docs)
    rows = sized(docs).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
    copies = F.round(taken() / F.greatest("_size", F.lit(1))).cast("int")
    rows = rows.withColumn("_copies", copies).filter(F.col("_copies") > 0)
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).select("row.*")
