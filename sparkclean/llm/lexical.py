"""Ranked lexical search: the documents that score highest for each of a set of short texts.

Each document is reduced to how often it holds the terms of the searched items.
Tasks gather such documents into trees: their terms, most frequent first, form
paths, and documents that share the first terms share a path. A node knows the
highest count of each term and the smallest length factor below it, which bounds
every score below it. The search for an item goes down the most promising branch
first and leaves out branches that cannot reach its best documents so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkclean.session import work_root

#: Different terms searched at once; more items are searched in further blocks.
BLOCK_TERMS = 50_000
#: Most counts (documents times terms) in one tree.
TREE_CELLS = 16_000_000
LEAF_DOCS = 128

#: Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TABLE = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def text_terms(text: str | None) -> list[bytes]:
    """The terms of ``text`` as UTF-8, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().translate(_TABLE).split()


def _item_terms(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, GAP), "")


def term_scores(tf: np.ndarray, length: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Score of each row of term counts; rises with every count and falls with the length factor."""
    return (weight * (1_000_000_000 * tf // (1000 * tf + 20 * length[:, None]))).sum(axis=1)


class Tree:
    """Documents in the order of their term paths, and the nodes over them.

    ``tf`` has a row per document and a column per term, most frequent term first. A node
    is a range of documents; ``children`` maps it to the nodes below it, and to none for a leaf.
    """

    def __init__(self, ids: np.ndarray, length: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], width: int):
        paths = [np.sort(t).tolist() for t in terms]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        self.ids, self.length = ids[order], length[order]
        self.tf = np.zeros((len(order), width), np.int32)
        for row, doc in enumerate(order):
            self.tf[row, terms[doc]] = counts[doc]
        self.start, self.end, self.children = [0], [len(order)], []
        depth, node = [0], 0
        while node < len(self.start):
            parts = self._split([paths[doc] for doc in order[self.start[node] : self.end[node]]], depth[node])
            self.children.append(np.arange(len(self.start), len(self.start) + len(parts)))
            for first, last, level in parts:
                self.start.append(self.start[node] + first)
                self.end.append(self.start[node] + last)
                depth.append(level)
            node += 1
        self.most = np.array([self.tf[a:b].max(axis=0) for a, b in zip(self.start, self.end, strict=True)])
        self.shortest = np.array([self.length[a:b].min() for a, b in zip(self.start, self.end, strict=True)])

    @staticmethod
    def _split(paths: list[list[int]], depth: int) -> list[tuple[int, int, int]]:
        """(first, last, depth) of the branches below a node; small neighbouring branches form one leaf."""
        if len(paths) <= LEAF_DOCS or paths[0] == paths[-1]:
            return []
        while len(paths[0]) > depth and paths[0][depth] == paths[-1][depth]:
            depth += 1
        steps = [p[depth] if len(p) > depth else -1 for p in paths]
        cuts = [0, *(i for i in range(1, len(steps)) if steps[i] != steps[i - 1]), len(steps)]
        parts: list[tuple[int, int, int]] = []
        for first, last in zip(cuts, cuts[1:], strict=False):
            if parts and last - parts[-1][0] <= LEAF_DOCS:
                parts[-1] = (parts[-1][0], last, depth)
            else:
                parts.append((first, last, depth + 1))
        return parts

    def search(self, terms: np.ndarray, weight: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the ``k`` best documents of this tree and those in ``best``."""
        scores, ids = best
        stack = [(np.iinfo(np.int64).max, 0)]
        while stack:
            bound, node = stack.pop()
            if bound <= 0 or (len(scores) == k and bound < scores[-1]):
                continue
            below = self.children[node]
            if len(below):
                bounds = term_scores(self.most[np.ix_(below, terms)].astype(np.int64), self.shortest[below], weight)
                stack += [(bounds[i], below[i]) for i in np.argsort(bounds, kind="stable")]
                continue
            rows = slice(self.start[node], self.end[node])
            new = term_scores(self.tf[rows, terms].astype(np.int64), self.length[rows], weight)
            good = new >= max(1, scores[-1] if len(scores) == k else 1)
            scores, ids = np.concatenate([scores, new[good]]), np.concatenate([ids, self.ids[rows][good]])
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
        return scores, ids


def _count_terms(number: dict[bytes, int]):
    """(doc_id, n, terms, counts) of each document: its length in terms and its counts of the numbered ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch.column("text"):
                found = text_terms(text.as_py())
                sizes.append(len(found))
                held = Counter(found)
                shared = held.keys() & number.keys()
                terms += [number[t] for t in shared]
                counts += [held[t] for t in shared]
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, t)) for x, t in ((terms, pa.int32()), (counts, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return run


def _best_documents(items: list[tuple[np.ndarray, np.ndarray]], place: np.ndarray, k: int):
    """(item, doc_id, score): the ``k`` best documents of a task for each item, given as (terms, weights).

    ``place`` turns a term's number into its place by falling frequency, by which trees and items go.
    """
    width = int(place.max()) + 1
    size = max(LEAF_DOCS, TREE_CELLS // width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        for batch in batches:
            for first in range(0, batch.num_rows, size):
                part = batch.slice(first, size)
                columns = [part.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "length", "terms", "counts")]
                tree = Tree(columns[0], columns[1], [place[t] for t in columns[2]], list(columns[3]), width)
                best = [tree.search(*item, k, found) for item, found in zip(items, best, strict=True)]
        item = np.repeat(np.arange(len(items)), [len(s) for s, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), *(pa.array(np.concatenate([b[i] for b in best]), pa.int64()) for i in (1, 0))],
            ["item", "doc_id", "score"],
        )

    return run


def _top(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest score above 0 for each item.

    ``docs`` has doc_id (long) and text, ``items`` item_id and text. Rare terms weigh more,
    and a term's further occurrences and those in long documents count less; all scores are
    whole numbers. Equal scores are ranked by doc_id.

    A null or empty text has no terms: such an item gets no rows. Repeated document rows
    count, and are ranked, each for itself; rows that repeat an item_id are one item with the
    terms of all. A document without a doc_id counts in the statistics but is not ranked; an
    item without an item_id is left out. Other columns are ignored.
    """
    spark = docs.sparkSession
    work_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.filter("item_id IS NOT NULL").groupBy("item_id")
    items = items.agg(F.array_distinct(F.flatten(F.collect_list(_item_terms(F.col("text"))))).alias("words")).filter(F.size("words") > 0)
    items = items.checkpoint()
    blocks = -(-(items.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_TERMS)
    schema = StructType([StructField("item_id", items.schema["item_id"].dataType), *StructType.fromDDL("rank int, doc_id long, score long").fields])
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if some:
            result = result.unionByName(_rank_block(docs, [(r.item_id, r.words) for r in some], k, schema))
    return result


def _rank_block(docs: DataFrame, items: list[tuple[object, list[str]]], k: int, schema: StructType) -> DataFrame:
    spark = docs.sparkSession
    number = {w.encode(): i for i, w in enumerate(sorted({w for _, words in items for w in words}))}
    counted = docs.mapInArrow(_count_terms(number), "doc_id long, n long, terms array<int>, counts array<int>").checkpoint()
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    if not total.docs:
        return spark.createDataFrame([], schema)
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * total.docs + 2) / (2 * F.col("df") + 1)))
    frequent = holders.select("term", "df", weight.alias("weight")).orderBy(F.desc("df"), "term").collect()
    place = np.full(len(number), -1)
    place[[r.term for r in frequent]] = np.arange(len(frequent))
    weights = np.array([r.weight for r in frequent], np.int64)
    searched = [place[[number[w.encode()] for w in words]] for _, words in items]
    searched = [(terms[terms >= 0], weights[terms[terms >= 0]]) for terms in searched]

    length = F.expr(f"50 + (50 * n * {total.docs}) div {total.terms}")
    restricted = counted.filter((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    restricted = restricted.select("doc_id", length.alias("length"), "terms", "counts")
    if not frequent:
        return spark.createDataFrame([], schema)
    found = restricted.mapInArrow(_best_documents(searched, place, k), "item int, doc_id long, score long")
    # First the best of some tasks, then of all, so that no task gets the rows of every other.
    best = _top(found.withColumn("part", F.spark_partition_id() % 64), k, "item", "part").drop("rank")
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], StructType([StructField("item", LongType()), schema["item_id"]]))
    return _top(best, k, "item").join(names, "item").select("item_id", "rank", "doc_id", "score")
