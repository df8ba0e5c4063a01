"""Finds benchmark items, verbatim or paraphrased, inside documents by latent semantic retrieval.

1. Every document is reduced to the positions of those of its words that occur
   in the benchmark; document frequencies over all documents give each word its
   inverse document frequency as weight. No word is without weight, so an item
   that stands in most documents is found in all of them.
2. A randomised singular value decomposition of weighted passages, summed over
   tasks, gives a latent space. It is fitted on the passages of all documents
   together with the items, and has at least one dimension per item.
3. Every passage of every document is projected on the items' directions. It is a
   candidate for an item when that gives a quarter of the item's own length or
   more. Other words in the passage, however rare, do not count against it.
4. A candidate counts when the longest common subsequence of words covers most
   of the item's weight (squared, as in the projection, so frequent words hardly count). With less coverage it counts as a paraphrase only if the
   item's answer is there too: column ``answer`` if the benchmark has one, else
   the item's last sentence.

Passages are overlapping windows as long as the longest item they are compared
with. Items are compared in groups whose lengths differ by a factor of two at most,
so a passage fits each of them. They are read in blocks, so memory stays bounded
for benchmarks of any size. Null and empty texts hold no item; null and empty items
are found nowhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclean.llm.text import without_ids
from sparkclean.session import new_run_dir

BLOCK_ITEMS = 256
LEAST_WIDTH = 16
EXTRA_DIMENSIONS = 32
#: Weight of words that stand in nearly every document.
LEAST_WEIGHT = 0.1
#: Share of an item's weight, in its lightest words, that the search for candidates can do without.
LIGHT = 0.15
VERBATIM = 0.8
PARAPHRASE = 0.5

_WORD = re.compile(r"\w+")
_SENTENCES = re.compile(r"[.!?]+")


def tokens(text: str | None) -> list[str]:
    """Lower-cased words without punctuation."""
    return _WORD.findall((text or "").lower())


@dataclass
class Items:
    """A block of benchmark items as word numbers, with the numbers of their answers' words."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: dict[str, int]

    @property
    def width(self) -> int:
        return max(LEAST_WIDTH, *(len(w) for w in self.words))

    def by_length(self) -> list[Items]:
        """The items in groups; a group's longest has at most twice the words of its shortest, or ``LEAST_WIDTH``."""
        groups: list[list[int]] = []
        for n in sorted(range(len(self.ids)), key=lambda n: len(self.words[n])):
            if not groups or len(self.words[n]) > max(LEAST_WIDTH, 2 * len(self.words[groups[-1][0]])):
                groups.append([])
            groups[-1].append(n)
        pick = lambda values, group: [values[n] for n in group]
        return [Items(pick(self.ids, g), pick(self.words, g), pick(self.answers, g), self.vocabulary) for g in groups]


def read_items(rows: list) -> Items:
    """Number the words of benchmark rows (item_id, text, answer)."""
    vocabulary: dict[str, int] = {}
    number = lambda words: np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words], dtype=np.int32)
    texts = [number(tokens(r["text"])) for r in rows]
    last = lambda text: next((s for s in reversed(_SENTENCES.split(text)) if tokens(s)), "")
    answers = [number(tokens(last(r["text"]) if r["answer"] is None else r["answer"])) for r in rows]
    return Items([r["item_id"] for r in rows], texts, answers, vocabulary)


def known_words(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """(doc_id, ids, places): the words of each document that are in ``vocabulary``, and where they stand."""

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            ids, places = [], []
            for text in part["text"]:
                words = tokens(text)
                found = np.fromiter(map(vocabulary.get, words, repeat(-1)), dtype=np.int32, count=len(words))
                at = np.flatnonzero(found >= 0)
                ids.append(found[at])
                places.append(at.astype(np.int32))
            yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "places": places})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids array<int>, places array<int>")


@dataclass
class Passages:
    """The words of many documents side by side, cut into half passages of ``step`` words."""

    ids: np.ndarray
    places: np.ndarray
    ends: np.ndarray
    half: np.ndarray

    @classmethod
    def of(cls, part: pd.DataFrame, step: int, weights: np.ndarray) -> Passages:
        """All words of ``part`` that have a weight."""
        sizes = np.array([len(x) for x in part["ids"]], dtype=np.int64)
        ids = np.concatenate([*part["ids"], np.empty(0, np.int32)]).astype(np.int64)
        places = np.concatenate([*part["places"], np.empty(0, np.int32)]).astype(np.int64)
        last = np.array([x[-1] // step if len(x) else 0 for x in part["places"]], dtype=np.int64)
        first = np.concatenate([[0], np.cumsum(last + 2)[:-1]]) if len(last) else last
        half = np.repeat(first, sizes) + places // step
        weighty = weights[ids] > 0
        ends = np.concatenate([[0], np.cumsum(weighty)])[np.cumsum(sizes)]
        return cls(ids[weighty], places[weighty], ends, half[weighty])

    def project(self, basis: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Sums of ``basis`` rows over the words of the passages that start at the half passages ``wanted``."""
        needed = np.unique(np.concatenate([wanted, wanted + 1]))
        part = slice(*np.searchsorted(self.half, [needed[0], needed[-1] + 1]))
        mine = np.isin(self.half[part], needed)
        half, ids = self.half[part][mine], self.ids[part][mine]
        sums = np.zeros((len(needed), basis.shape[1]), dtype=np.float32)
        if len(ids):
            starts = np.flatnonzero(np.diff(half, prepend=-1))
            for lo in range(0, len(starts), 4096):
                cut = starts[lo : lo + 4097]
                end = cut[4096] if len(cut) > 4096 else len(ids)
                cut = cut[:4096]
                sums[np.searchsorted(needed, half[cut])] = np.add.reduceat(basis[ids[cut[0] : end]], cut - cut[0], axis=0)
        return sums[np.searchsorted(needed, wanted)] + sums[np.searchsorted(needed, wanted + 1)]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _summed(table: DataFrame, make, shape: tuple[int, int]) -> np.ndarray:
    """Sum over all batches of ``table`` of the matrices that ``make`` returns, added up row by row in tasks."""

    def partial(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, dtype=np.float32)
        for part in parts:
            total += make(part)
        yield pd.DataFrame({"row": np.arange(shape[0]), "cells": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "cells": [np.sum(np.stack(rows["cells"]), axis=0)]})

    kind = "row long, cells array<float>"
    total = np.zeros(shape, dtype=np.float32)
    for r in table.mapInPandas(partial, kind).groupBy("row").applyInPandas(add, kind).collect():
        total[r["row"]] = r["cells"]
    return total


def latent_space(table: DataFrame, items: np.ndarray, weights: np.ndarray, step: int) -> np.ndarray:
    """Basis (words x dimensions) of the randomised decomposition of all passages and the items.

    The first pass sums random combinations of passages, whose span together with
    the items holds the leading directions; the second finds them within that span.
    """
    size = 2 * EXTRA_DIMENSIONS
    words = len(weights)

    def rows(part: pd.DataFrame) -> tuple[Passages, np.ndarray]:
        p = Passages.of(part, step, weights)
        return p, np.unique(p.half)

    def combine(part: pd.DataFrame) -> np.ndarray:
        p, _ = rows(part)
        signs = np.random.default_rng(len(p.ids)).standard_normal((int(p.half.max(initial=0)) + 2, size), dtype=np.float32)
        out = np.zeros((words, size), dtype=np.float32)
        order = np.argsort(p.ids, kind="stable")
        for at in np.array_split(order, len(order) // 50_000 + 1) if len(order) else []:
            starts = np.flatnonzero(np.diff(p.ids[at], prepend=-1))
            out[p.ids[at[starts]]] += np.add.reduceat(signs[p.half[at]] + signs[p.half[at] + 1], starts, axis=0)
        return (out * weights[:, None]).T

    sketch = _summed(table, combine, (size, words))
    span = np.linalg.qr(np.concatenate([_unit(items), _unit(sketch)]).T)[0].astype(np.float32)
    weighted = span * weights[:, None]

    def gram(part: pd.DataFrame) -> np.ndarray:
        p, wanted = rows(part)
        total = np.zeros((span.shape[1],) * 2, dtype=np.float32)
        for lo in range(0, len(wanted), 8192):
            x = _unit(p.project(weighted, wanted[lo : lo + 8192]))
            total += x.T @ x
        return total

    inside = _summed(table, gram, (span.shape[1],) * 2)
    own = _unit(items) @ span
    inside = inside / max(np.trace(inside), 1e-9) + own.T @ own
    return span @ np.linalg.eigh(inside)[1][:, ::-1][:, : len(items) + EXTRA_DIMENSIONS].astype(np.float32)


def common_weight(item: np.ndarray, passage: np.ndarray, weights: np.ndarray) -> float:
    """Weight of the heaviest common subsequence of two word sequences."""
    best = np.zeros(len(passage) + 1)
    for word in item:
        step = best.copy()
        step[1:] = np.maximum(best[1:], np.where(passage == word, best[:-1] + weights[word], 0))
        best = np.maximum.accumulate(step)
    return float(best[-1])


def search_weights(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``weights`` without the lightest words, as far as no item (row of ``matrix``) loses more than ``LIGHT`` of its weight."""
    shares = matrix.T * weights[:, None]
    left = LIGHT * shares.sum(axis=0)
    kept = weights.copy()
    for word in np.argsort(weights, kind="stable"):
        if (shares[word] <= left)[shares[word] > 0].all():
            left -= shares[word]
            kept[word] = 0
    return kept


def _search(table: DataFrame, items: Items, weights: np.ndarray, searched: np.ndarray, basis: np.ndarray) -> DataFrame:
    width = items.width
    step = -(-width // 2)
    value = weights**2
    full = [value[w].sum() for w in items.words]
    mass_of = searched**2
    least = PARAPHRASE / 2 * min(mass_of[w].sum() for w in items.words)
    weighted = basis * searched[:, None]
    targets = np.stack([weighted[w].sum(axis=0) for w in items.words])
    enough = PARAPHRASE / 2 * np.linalg.norm(targets, axis=1)
    targets = _unit(targets).T
    kind = table.schema["doc_id"].dataType.simpleString()

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            p, found = Passages.of(part, step, searched), {}
            mass = np.bincount(p.half, mass_of[p.ids], minlength=int(p.half.max(initial=0)) + 2)
            wanted = np.flatnonzero(mass[:-1] + mass[1:] >= least)
            for lo in range(0, len(wanted), 8192):
                some = wanted[lo : lo + 8192]
                passages = p.project(weighted, some)
                shared = passages @ targets
                cosine = shared / np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
                for x, item in zip(*np.nonzero(shared >= enough), strict=True):
                    at = np.searchsorted(p.half, some[x])
                    doc = int(np.searchsorted(p.ends, at, side="right"))
                    start = p.places[at] // step * step
                    lo_at, hi_at = np.searchsorted(part["places"].iloc[doc], [start - width, start + 2 * step + width])
                    near = part["ids"].iloc[doc][lo_at:hi_at]
                    words = items.words[item]
                    if value[words[np.isin(words, near)]].sum() < PARAPHRASE * full[item]:
                        continue
                    cover = common_weight(words, near, value) / full[item]
                    if cover < VERBATIM:
                        answer = items.answers[item]
                        told = common_weight(answer, near, value) / max(value[answer].sum(), 1e-9)
                        if cover < PARAPHRASE or told < VERBATIM:
                            continue
                    old = found.get((doc, item), (0.0, 0.0))
                    found[doc, item] = max(old, (cover, float(cosine[x, item])))
            yield pd.DataFrame(
                {
                    "doc_id": [part["doc_id"].iloc[d] for d, _ in found],
                    "item": [i for _, i in found],
                    "overlap": [c for c, _ in found.values()],
                    "cosine": [c for _, c in found.values()],
                }
            )

    return table.mapInPandas(search, f"doc_id {kind}, item int, overlap double, cosine double")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, overlap, cosine) for every benchmark item found in a document.

    ``overlap`` is the share of the item's weight that the document repeats in order.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "leaks")
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).filter(F.col("text").rlike(r"(?U)\w")).distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    items = items.select("*", F.ntile(blocks).over(_by_length()).alias("block"))
    items.write.parquet(f"{path}/items")
    found = []
    for block in range(1, blocks + 1):
        rows = spark.read.parquet(f"{path}/items").filter(F.col("block") == block).collect()
        if rows:
            found.append(_block_leaks(docs, read_items(rows), f"{path}/{block}"))
    empty = docs.select("doc_id").limit(0).crossJoin(benchmark.select("item_id").limit(0))
    none = empty.select("doc_id", "item_id", F.lit(0.0).alias("overlap"), F.lit(0.0).alias("cosine"))
    return reduce(DataFrame.unionByName, found) if found else none


def _by_length():
    from pyspark.sql import Window

    return Window.orderBy(F.length("text"), "item_id")


def _block_leaks(docs: DataFrame, items: Items, path: str) -> DataFrame:
    spark = docs.sparkSession
    known_words(docs, items.vocabulary).write.parquet(f"{path}/words")
    table = spark.read.parquet(f"{path}/words")
    total = table.count()
    weights = np.full(len(items.vocabulary), np.log1p(total), dtype=np.float32)
    for word, n in table.select(F.explode(F.array_distinct("ids")).alias("w")).groupBy("w").count().collect():
        weights[word] = max(np.log((total + 1) / n), LEAST_WEIGHT)
    return reduce(DataFrame.unionByName, [_group_leaks(table, group, weights) for group in items.by_length()])


def _group_leaks(table: DataFrame, items: Items, weights: np.ndarray) -> DataFrame:
    matrix = np.zeros((len(items.ids), len(weights)), dtype=np.float32)
    for row, words in zip(matrix, items.words, strict=True):
        np.add.at(row, words, weights[words])
    searched = search_weights(matrix, weights)
    matrix *= searched > 0
    basis = latent_space(table, matrix, searched, -(-items.width // 2))
    names = table.sparkSession.createDataFrame(pd.DataFrame({"item": range(len(items.ids)), "item_id": items.ids}))
    return _search(table, items, weights, searched, basis).join(F.broadcast(names), "item").select(
        "doc_id", "item_id", "overlap", "cosine"
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found; columns as they came."""
    found = leaks(docs, benchmark).select("doc_id").distinct()
    return without_ids(docs, found, new_run_dir(docs.sparkSession, "leaks"))
