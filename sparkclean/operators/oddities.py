"""Records whose values are each usual but odd in combination, found by isolation trees.

A tree cuts a small sample of records again and again, each time at a random value of a
random column, until every record stands alone. Odd records stand alone after few cuts.
Numbers are replaced by their rank in the column first, so that a value is not odd for
being large or small, only for not going with the others. A missing value counts as the
column's median.

Only a sample of fixed size reaches the driver, for the ranks and the trees; these then go to
the records, which are read in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclean.functions.missing import is_missing

TREES = 200
#: Records that each tree is grown on, and the number of cuts after which it stops.
TREE_ROWS, DEPTH = 256, 8
#: Most records that the ranks and the trees' own samples are taken from.
SAMPLE = 20_000
RANKS = 200


def usual_cuts(rows: int) -> float:
    """Cuts that it takes on average to single out one of ``rows`` records without any pattern."""
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else float(rows == 2)


@dataclass
class Tree:
    """Cuts of a full binary tree, level by level, and for each of its ends the number of cuts to a single record."""

    columns: np.ndarray
    values: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(cls, rows: np.ndarray, rng: np.random.Generator) -> Tree:
        """A tree over ``rows`` of ranks."""
        ends = 1 << DEPTH
        tree = cls(np.zeros(ends, dtype=np.int64), np.zeros(ends), np.zeros(ends))
        waiting = [(1, 0, rows)]
        while waiting:
            node, depth, rows = waiting.pop()
            varied = np.flatnonzero(np.ptp(rows, axis=0)) if len(rows) else []
            if depth == DEPTH or not len(varied):
                below = 1 << DEPTH - depth
                tree.cuts[node * below - ends :][:below] = depth + usual_cuts(len(rows))
                continue
            column = rng.choice(varied)
            value = rng.uniform(rows[:, column].min(), rows[:, column].max())
            tree.columns[node], tree.values[node] = column, value
            high = rows[:, column] > value
            waiting += [(2 * node, depth + 1, rows[~high]), (2 * node + 1, depth + 1, rows[high])]
        return tree

    def count(self, rows: np.ndarray) -> np.ndarray:
        """Cuts that single out each of ``rows``."""
        node, every = np.ones(len(rows), dtype=np.int64), np.arange(len(rows))
        for _ in range(DEPTH):
            node = 2 * node + (rows[every, self.columns[node]] > self.values[node])
        return self.cuts[node - (1 << DEPTH)]


@dataclass
class Forest:
    """Trees over the ranks of some columns, with the column values that the ranks are read from."""

    steps: list[np.ndarray]
    trees: list[Tree]
    rows: int

    def ranks(self, values: np.ndarray) -> np.ndarray:
        """Rank between 0 and 1 of each value in its column; one half for a missing one."""
        out = np.full(values.shape, 0.5)
        for i, steps in enumerate(self.steps):
            known = ~np.isnan(values[:, i])
            if len(steps):
                sides = [np.searchsorted(steps, values[known, i], side) for side in ("left", "right")]
                out[known, i] = sum(sides) / (2 * len(steps))
        return out

    def oddness(self, ranks: np.ndarray) -> np.ndarray:
        """Between 0 and 1; about one half for a record like most, more for one that is singled out early."""
        cuts = sum((tree.count(ranks) for tree in self.trees), np.zeros(len(ranks))) / max(len(self.trees), 1)
        return 2.0 ** (-cuts / max(usual_cuts(self.rows), 1.0))


def fit(df: DataFrame, columns: Sequence[str], key: str) -> Forest:
    """Trees grown on random samples of ``df``, in which missing values are null. Reruns give the same trees."""
    # A share somewhat above the wanted one, so that few records are sent only to be left out.
    share = int(1_200_000 * SAMPLE / max(df.count(), 1)) + 1
    drawn = df.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share).orderBy(F.xxhash64(key), key, *columns)
    values = np.array(drawn.select(*columns).limit(SAMPLE).collect(), dtype=float).reshape(-1, len(columns))
    known = [x[~np.isnan(x)] for x in values.T]
    forest = Forest([np.quantile(x, np.linspace(0, 1, RANKS + 1)) if len(x) else x for x in known], [], min(TREE_ROWS, len(values)))
    if len(values):
        rng = np.random.default_rng(0)
        ranks = forest.ranks(values)
        forest.trees = [Tree.grow(ranks[rng.permutation(len(ranks))[:TREE_ROWS]], rng) for _ in range(TREES)]
    return forest


def oddness(df: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """(key, oddness, misfit) for every record of ``df``, judged by its number ``columns``.

    ``misfit`` is the column that the record would gain most from having at its median: the
    value most likely to belong to another record. It is null where no column would help.
    """
    known = df.select(key, *[F.when(~is_missing(df, c), F.col(c)).cast("double").alias(c) for c in columns])
    forest = fit(known, columns, key)

    def judge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            ranks = forest.ranks(part[list(columns)].to_numpy(dtype=float))
            score, without = forest.oddness(ranks), []
            for i in range(len(columns)):
                plain = ranks.copy()
                plain[:, i] = 0.5
                without.append(forest.oddness(plain))
            best = np.argmin(without, axis=0)
            helps = np.min(without, axis=0) < score
            yield pd.DataFrame({key: part[key], "oddness": score, "misfit": np.where(helps, np.array(columns, dtype=object)[best], None)})

    kind = known.schema[key].dataType.simpleString()
    return known.mapInPandas(judge, f"`{key}` {kind}, oddness double, misfit string")


def oddest(scored: DataFrame, share: float) -> DataFrame:
    """The rows of ``scored`` that are among the ``share`` with the highest oddness, ties included."""
    least = scored.agg(F.percentile_approx("oddness", 1 - share, 10_000)).first()[0]
    return scored.filter(F.col("oddness") >= F.lit(least))
