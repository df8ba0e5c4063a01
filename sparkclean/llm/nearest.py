"""Nearest neighbours of a set of query vectors by vantage-point trees.

Vectors are dealt into shards of bounded size and queries into blocks. For each
shard and block a task builds a tree: a node parts its points into the half
nearer to a vantage point and the half farther away. The triangle inequality
then tells which halves can hold a point nearer to a query than the ``k`` best found.

``reach`` sets how far the search looks: at 1 it skips only what cannot hold a
neighbour, so the result is exact; below 1 it takes the best distance found for
that much smaller, skips more and may miss neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

SHARD_ROWS = 4096
BLOCK_QUERIES = 2048
LEAF_ROWS = 128
#: Entries of the largest array of differences made at once.
_CELLS = 4_000_000


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``."""
    step = max(1, _CELLS // max(1, b.size))
    parts = [np.sqrt(((a[i : i + step, None] - b) ** 2).sum(axis=2)) for i in range(0, len(a), step)]
    return np.concatenate(parts) if parts else np.empty((0, len(b)))


class Tree:
    """A vantage-point tree over the rows of ``points``; ``rows`` says which of them a node holds."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows, self.vantage = rows, None
        if len(rows) > LEAF_ROWS:
            far = distances(points[rows[:1]], points[rows])[0].argmax()
            self.vantage = points[rows[far]]
            away = distances(self.vantage[None], points[rows])[0]
            order, half = away.argsort(kind="stable"), len(rows) // 2
            self.inner, self.outer = (Tree(points, rows[part]) for part in (order[:half], order[half:]))
            self.inner_end, self.outer_start = away[order[half - 1]], away[order[half]]


class Search:
    """The ``k`` nearest points of every query, by distance and then by id."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, reach: float):
        self.points, self.ids, self.queries, self.query_ids, self.k, self.reach = points, ids, queries, query_ids, k, reach
        self.bound = np.full(len(queries), np.inf)
        self.best = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), -1)
        self.compared = 0
        tree = Tree(points, np.argsort(ids, kind="stable"))
        self.first_bounds(tree, np.arange(len(queries)))
        self.visit(tree, np.arange(len(queries)))

    def candidates(self, node: Tree, active: np.ndarray) -> np.ndarray:
        """Distances of the active queries to a leaf's points; infinite to a query itself."""
        self.compared += len(active) * len(node.rows)
        away = distances(self.queries[active], self.points[node.rows])
        return np.where(self.query_ids[active, None] == self.ids[node.rows], np.inf, away)

    def first_bounds(self, node: Tree, active: np.ndarray) -> None:
        """Bound each query's search by the points of the leaf it falls into."""
        if not len(active):
            return
        if node.vantage is None:
            away = self.candidates(node, active)
            if away.shape[1] >= self.k:
                self.bound[active] = np.partition(away, self.k - 1, axis=1)[:, self.k - 1]
            return
        near = distances(self.queries[active], node.vantage[None])[:, 0] <= node.inner_end
        self.first_bounds(node.inner, active[near])
        self.first_bounds(node.outer, active[~near])

    def visit(self, node: Tree, active: np.ndarray) -> None:
        """Compare the active queries with all of the node's points that can be near enough."""
        if not len(active):
            return
        if node.vantage is None:
            away = np.concatenate([self.best[active], self.candidates(node, active)], axis=1)
            rows = np.concatenate([self.found[active], np.broadcast_to(node.rows, (len(active), len(node.rows)))], axis=1)
            order = np.lexsort((self.ids[rows], away), axis=1)[:, : self.k]
            self.best[active] = np.take_along_axis(away, order, axis=1)
            self.found[active] = np.take_along_axis(rows, order, axis=1)
            self.bound[active] = np.minimum(self.bound[active], self.best[active, -1])
            return
        away = distances(self.queries[active], node.vantage[None])[:, 0]
        # A little more than the bound, since distances are rounded.
        self.visit(node.inner, active[away - node.inner_end <= self.reach * self.bound[active] + 1e-9 * away])
        self.visit(node.outer, active[node.outer_start - away <= self.reach * self.bound[active] + 1e-9 * away])


def usable(vector: Column) -> Column:
    """Whether a vector has only finite entries and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, reach: float = 1.0, key: str = "vec_id",
            column: str = "embedding") -> DataFrame:
    """(query_id, rank, ``key``, score): the ``k`` rows of ``vectors`` nearest to each row of ``queries``.

    score is the Euclidean distance in double precision; equal ones are ranked by ``key``. A
    query's own row, known by its ``key``, is no candidate. With fewer candidates all are
    returned. Vectors that are null, empty or zero or hold null or non-finite entries, and
    rows without a ``key``, take no part; vectors of different lengths are not compared. Rows
    that repeat a ``key`` count once. Other columns are ignored.
    """
    def dealt(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        df = df.select(F.col(key).alias("id"), F.col(column).cast("array<double>").alias("v"))
        df = df.filter(F.col("id").isNotNull() & usable(F.col("v")))
        groups = -(-df.count() // size) or 1
        return df.select("id", "v", F.size("v").alias("width"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part")), groups

    points, shards = dealt(vectors, SHARD_ROWS)
    asked, blocks = dealt(queries, BLOCK_QUERIES)
    points = points.withColumnRenamed("part", "shard").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumnRenamed("part", "block").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left, right = left.drop_duplicates("id"), right.drop_duplicates("id")
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": right.id[:0], key: left.id[:0], "score": np.empty(0)})
        ids = left.id.to_numpy()
        done = Search(np.stack(left.v), ids, np.stack(right.v), right.id.to_numpy(), k, reach)
        query, rank = np.nonzero(np.isfinite(done.best))
        return pd.DataFrame({"query_id": right.id.to_numpy()[query], key: ids[done.found[query, rank]], "score": done.best[query, rank]})

    kind = points.schema["id"].dataType
    schema = StructType([StructField("query_id", kind), StructField(key, kind), StructField("score", DoubleType())])
    cell = ["width", "shard", "block"]
    found = points.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy("score", key)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", key, "score")
