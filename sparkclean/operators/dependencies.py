"""Columns that determine another column, such as country and currency, and the records that break the rule.

The search goes level by level: first no determining column, then one, then two. A set is only
tried for a column that none of its subsets determines, and only while enough rows share
their combination of values; both can only get rarer on later levels. Each level is one job
over the table, whose counts are summed up before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclean.functions.missing import is_missing

#: Share of the counted rows that may break a rule.
MAX_LOST = 0.1
#: Share of all rows that must share their combination with another row.
MIN_COUNTED = 0.5


@dataclass(frozen=True)
class Rule:
    """``determinants`` determine ``dependent`` but for ``lost`` of ``counted`` rows."""

    determinants: tuple[str, ...]
    dependent: str
    counted: int = 0
    lost: int = 0


def _text(df: DataFrame, column: str) -> Column:
    """The value as text, null where missing; equal numbers have equal text."""
    value = F.col(column)
    if df.schema[column].dataType.typeName() in ("float", "double"):
        value = value + F.lit(0.0)
    return F.when(~is_missing(df, column), value.cast("string"))


def _combinations(df: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """(rule, combination, value, id): each row once for each rule whose columns it has."""
    columns = sorted({c for r in rules for c in (*r.determinants, r.dependent)})
    place = {c: F.lit(i) for i, c in enumerate(columns)}
    determinants = F.array(*[F.array(*[place[c] for c in r.determinants]).cast("array<int>") for r in rules])
    dependents = F.array(*[place[r.dependent] for r in rules])
    cells = df.select(F.col(key).alias("id"), F.array(*[_text(df, c) for c in columns]).alias("cells"))
    rows = cells.select("id", "cells", F.explode(F.sequence(F.lit(0), F.lit(len(rules) - 1))).alias("rule"))
    rows = rows.select(
        "rule", F.transform(F.get(determinants, F.col("rule")), lambda i: F.get("cells", i)).alias("combination"),
        F.get("cells", F.get(dependents, F.col("rule"))).alias("value"), "id",
    )
    return rows.filter(F.col("value").isNotNull() & ~F.exists("combination", lambda c: c.isNull()))


def _usual_values(rows: DataFrame) -> DataFrame:
    """(rule, combination, total, kept, usual, model_id): the most frequent value of each shared combination."""
    values = rows.groupBy("rule", "combination", "value").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    order = F.struct(-F.col("n"), "first", "value")
    best = values.groupBy("rule", "combination").agg(F.sum("n").alias("total"), F.min(order).alias("best"))
    return best.filter("total > 1").select(
        "rule", "combination", "total", (-F.col("best.col1")).alias("kept"), F.col("best.value").alias("usual"), F.col("best.first").alias("model_id")
    )


def find_rules(df: DataFrame, key: str = "id", max_lost: float = MAX_LOST, min_counted: float = MIN_COUNTED) -> list[Rule]:
    """The minimal sets of columns that determine another column, ``key`` left out.

    Rows with a missing value in one of the columns, or with a combination that no other row
    has, are not counted for a rule.
    """
    columns = sorted(c for c in df.columns if c != key)
    rows, found, open_ = df.count(), [], {(frozenset(), c) for c in columns}
    for size in range(len(columns) if rows else 0):
        tried = [
            Rule(x, c) for c in columns for x in combinations([d for d in columns if d != c], size)
            if (size == 0 or all((frozenset(x) - {d}, c) in open_ for d in x))
        ]
        if not tried:
            break
        usual = _usual_values(_combinations(df, key, tried))
        sums = {r.rule: r for r in usual.groupBy("rule").agg(F.sum("total").alias("n"), F.sum("kept").alias("kept")).collect()}
        open_ = set()
        for number, rule in enumerate(tried):
            counted, kept = (sums[number].n, sums[number].kept) if number in sums else (0, 0)
            if counted < min_counted * rows:
                continue
            if counted - kept <= max_lost * counted:
                found.append(Rule(rule.determinants, rule.dependent, counted, counted - kept))
            else:
                open_.add((frozenset(rule.determinants), rule.dependent))
    return found


def rule_breaks(df: DataFrame, rules: Sequence[Rule], key: str = "id") -> DataFrame:
    """(determinants, dependent, id, model_id): rows whose value is not the usual one of their combination.

    model_id is the first record with the same combination and its most frequent value.
    """
    names = [F.struct(F.lit(",".join(r.determinants)).alias("determinants"), F.lit(r.dependent).alias("dependent")) for r in rules]
    if not rules:
        none = F.lit(None).cast("string")
        return df.limit(0).select(none.alias("determinants"), none.alias("dependent"), F.col(key).alias("id"), F.col(key).alias("model_id"))
    rows = _combinations(df, key, rules)
    broken = rows.join(_usual_values(rows), ["rule", "combination"]).filter(F.col("value") != F.col("usual"))
    return broken.select(F.get(F.array(*names), F.col("rule")).alias("_name"), "id", "model_id").select("_name.*", "id", "model_id")
