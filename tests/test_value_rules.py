"""Misspelt values and rules between columns against plain versions on small tables."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from sparkclean.operators.dependencies import find_rules, rule_breaks
from sparkclean.operators.misspellings import correct_tables, find_misspellings


def edits(word, alphabet):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in alphabet)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in alphabet)
        if i + 1 < len(word):
            yield word[:i] + word[i + 1] + word[i] + word[i + 2 :]


def corrections(values):
    counts = Counter(v for v in values if v is not None)
    alphabet = {c for v in counts for c in v}
    meant = {}
    for value, n in counts.items():
        near = {e for e in edits(value, alphabet) if e != value and len(e) >= 5 and counts[e] >= 10 * n}
        if len(value) >= 5 and near:
            meant[value] = min(near, key=lambda e: (-counts[e], e))

    def end(value):
        return end(meant[value]) if value in meant else value

    return {v: (n, end(v)) for v, n in counts.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_misspellings_equal_all_edits(spark, scratch, seed):
    rng = random.Random(seed)
    base = ["Support", "Suport", "abcde", "abcd", "Zürich", "ab ab", "Sales", "Sales "]
    values = [v for v in base for _ in range(rng.choice([1, 12, 130, 1500]))]
    values += [rng.choice(list(edits(v, "abZü "))) for v in base for _ in range(12)] + [None, "", "a"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, name string")
    got = {r.value: (r.row_count, r.corrected) for r in find_misspellings({"t": df}, {"t": ["name"]}).collect()}
    want = corrections(values)
    assert got == want
    correct_tables({"t": df}, {"t": ["name"]}, f"{scratch}/out")
    written = {r.id: r.name for r in spark.read.parquet(f"{scratch}/out/t").collect()}
    assert written == {i: v if v is None else want[v][1] for i, v in enumerate(values)}


def plain_rules(rows, columns):
    """{(determinants, dependent): broken rows as (id, model)} by trying every set of columns."""
    found = {}
    for size in range(len(columns)):
        for dependent in columns:
            for x in combinations([c for c in columns if c != dependent], size):
                if any(set(y) <= set(x) and d == dependent for y, d in found):
                    continue
                groups = {}
                for row in rows:
                    if all(row[c] is not None and row[c] == row[c] for c in (*x, dependent)):
                        groups.setdefault(tuple(row[c] for c in x), []).append(row)
                groups = [g for g in groups.values() if len(g) > 1]
                counted, broken = sum(map(len, groups)), []
                for g in groups:
                    counts = Counter(r[dependent] for r in g)
                    first = {v: min(r["id"] for r in g if r[dependent] == v) for v in counts}
                    usual = min(counts, key=lambda v: (-counts[v], first[v]))
                    broken += [(r["id"], first[usual]) for r in g if r[dependent] != usual]
                if 2 * counted >= len(rows) and 10 * len(broken) <= counted:
                    found[x, dependent] = broken
    return found


@pytest.mark.parametrize("seed", [3, 4])
def test_rules_equal_all_column_sets(spark, seed):
    rng = random.Random(seed)
    money = {"US": "USD", "DE": "EUR", "FR": "EUR", "UK": "GBP"}
    rows = []
    for i in range(150):
        country, size = rng.choice([*money, None]), rng.choice([1.0, 2.0, float("nan")])
        currency = money.get(country, "USD") if rng.random() < 0.95 else "XXX"
        rows.append({
            "id": i, "country": country, "currency": currency, "size": size, "fixed": "a" if i else "b",
            "plan": f"{country}{size}" if rng.random() < 0.97 else "none", "name": f"n{i}",
        })
    kind = "id long, country string, currency string, size double, fixed string, plan string, name string"
    df = spark.createDataFrame([tuple(r.values()) for r in rows], kind)
    rules = find_rules(df)
    want = plain_rules(rows, sorted(set(rows[0]) - {"id"}))
    assert {(r.determinants, r.dependent): r.lost for r in rules} == {k: len(v) for k, v in want.items()}
    assert ((), "fixed") in want and (("country",), "currency") in want
    broken = {(r.determinants, r.dependent, r.id, r.model_id) for r in rule_breaks(df, rules).collect()}
    assert broken == {(",".join(x), d, i, m) for (x, d), pairs in want.items() for i, m in pairs}
    assert find_rules(df.limit(0)) == [] and rule_breaks(df, []).count() == 0
