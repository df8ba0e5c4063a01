"""Whitening, nearest neighbours and ranked search against plain versions on small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sparkclean.llm import lexical, nearest, whitening
from tests.llm.conftest import make, prose

VECTORS = "vec_id long, embedding array<float>, key string, size int, rank int, score double"


def vectors(spark, rows):
    """A table of these vectors with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, v, "k", 1, 2, 3.0) for i, v in rows], VECTORS)


@pytest.fixture(scope="module")
def cloud():
    """Vectors in clusters, with repeated and unusable ones."""
    rng = np.random.default_rng(5)
    points = (rng.normal(size=(6, 12))[rng.integers(0, 6, 1500)] + 0.3 * rng.normal(size=(1500, 12))).astype(np.float32)
    points[700:900] = points[0]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 12, [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    return rows + [(10_000 + i, v) for i, v in enumerate(odd)]


def test_whitening_equals_whole_number_statistics(spark, cloud):
    got = whitening.whiten(vectors(spark, cloud).repartition(5), components=4).toPandas()
    used = {i: v for i, v in cloud if v and len(v) == 12 and None not in v and np.isfinite(v).all()}
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in used.values()]
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for i, row in zip(used, x, strict=True)}
    assert len(got) == 4 * n and set(got.n) == {n}
    assert {(r.vec_id, r.deviation) for r in got.itertuples()} == set(deviation.items())
    values, axes = np.linalg.eigh(np.cov(np.array(x, float).T, bias=True))
    centred = np.array(x, float) - np.array(sums) / n
    for c in range(1, 5):
        mine = got[got.component == c].set_index("vec_id").whitened.loc[list(used)].to_numpy()
        want = centred @ axes[:, -c] / math.sqrt(values[-c])
        assert min(abs(mine - want).max(), abs(mine + want).max()) < 1e-8
        assert got[got.component == c].explained.iloc[0] == pytest.approx(values[-c] / values.sum())
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_bit_products_are_exact_for_any_sign():
    rng = random.Random(3)
    x = np.array([[rng.randint(-(2**40), 2**50), rng.randint(-3, 3), 1] for _ in range(130)])
    levels = whitening.bit_products(x, 50)
    for i in range(3):
        for j in range(3):
            assert sum(int(m[i, j]) << s for s, m in enumerate(levels)) == sum(int(a) * int(b) for a, b in x[:, [i, j]])


def test_whitening_without_variance(spark):
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    flat = whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (None, [3.0, 2.0]), (2, [3.0, 2.0])]))
    assert sorted((r.vec_id or 0, r.component) for r in flat.collect()) == [(0, 1), (1, 1), (2, 1), (2, 1)]


def brute_nearest(rows, k):
    kept = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    for q, a in kept:
        if q % 50 == 0:
            away = sorted((float(np.sqrt(((a - b) ** 2).sum())), i) for i, b in kept if i != q and len(a) == len(b))
            yield from ((q, rank, i, pytest.approx(d)) for rank, (d, i) in enumerate(away[:k], 1))


def test_nearest_equals_brute_force(spark, cloud, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 600)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    table = vectors(spark, cloud + cloud[:3])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = nearest.nearest(table, table.filter("vec_id % 50 = 0"), k=7).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sorted(map(tuple, got)) == sorted(brute_nearest(cloud, 7))


def test_shorter_reach_compares_less_and_keeps_most():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 8))[rng.integers(0, 20, 4000)] + 0.2 * rng.normal(size=(4000, 8))
    ids, asked = np.arange(4000), np.arange(0, 4000, 50)
    exact, short = (nearest.Search(points, ids, points[asked], asked, 10, reach) for reach in (1.0, 0.5))
    kept = np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact.found, short.found, strict=True)])
    assert short.compared < exact.compared < 4000 * len(asked)
    assert kept >= 0.9


def test_nearest_with_few_candidates(spark):
    empty = vectors(spark, [])
    assert nearest.nearest(empty, empty).count() == 0
    few = vectors(spark, [(0, [3.0, 0.0]), (1, [0.0, 4.0]), (None, [1.0, 1.0]), (1, [0.0, 4.0])])
    assert [tuple(r) for r in nearest.nearest(few, few.filter("vec_id = 0")).collect()] == [(0, 1, 1, 5.0)]


def brute_ranking(docs, items, k):
    def terms(text):
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", low)

    counted = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [c.total() for _, c in counted]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counted for t in c)
    for item, text in items:
        scores = []
        for (doc, c), size in zip(counted, sizes, strict=True):
            m = 50 + 50 * size * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1))


def test_ranking_equals_plain_scores(spark, monkeypatch):
    monkeypatch.setattr(lexical, "LEAF_DOCS", 8)
    monkeypatch.setattr(lexical, "TREE_CELLS", 20_000)
    rng = random.Random(7)
    words = [prose(i, 1) for i in range(60)] + ["Été", "ÇA", "a1"]
    def text(size):
        return rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=size))

    texts = [text(rng.randint(1, 80)) for _ in range(500)] + ["", None, " .,", text(20_000), words[0], words[0].upper()]
    texts += [texts[3]] * 40
    items = [(i, text(12)) for i in range(20)] + [(20, None), (21, ""), (22, "unheard of"), (23, "Été ÇA été ça")]
    docs = make(spark, texts).repartition(6)
    for terms in (50_000, 90):
        monkeypatch.setattr(lexical, "BLOCK_TERMS", terms)
        got = lexical.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k=9)
        assert sorted(map(tuple, got.collect())) == sorted(brute_ranking(list(enumerate(texts)), items, 9))


def test_ranking_of_odd_tables(spark, odd, empty):
    items = spark.createDataFrame([(1, "one", 5), (1, "one", 5), (None, "one", 5)], "item_id long, text string, doc_id long")
    assert [(r.rank, r.doc_id) for r in lexical.rank_documents(odd, items).orderBy("rank").collect()] == [(1, 4), (2, 5)]
    assert lexical.rank_documents(empty, items).count() == 0
    assert lexical.rank_documents(odd, items.limit(0)).count() == 0
