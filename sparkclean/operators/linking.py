"""Pairs of contact records that name one person, found without any reviewed pair.

Each field that two records share or do not share is evidence. How often two random
records share a field follows from how frequent its values are. How often two records of
one person do is estimated from the pairs themselves: starting from a guess, the
probability of each pair and these rates are computed from each other until they agree
(expectation-maximisation). Pairs count only through which fields they share, so the
estimate works on a few hundred combinations, however many records there are.

Candidates are pairs that share at least two fields; one shared field alone is not enough
to tell two people apart.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclean.functions.dates import parse_date
from sparkclean.functions.missing import is_missing
from sparkclean.functions.phones import normalize_phone
from sparkclean.operators.dedup import dedup_on_key
from sparkclean.session import work_root

FIELDS = ("name", "email", "join_date", "phone", "score")
#: An email that more records carry is no evidence: many people share it.
SHARED_EMAIL = 100
#: Rates are kept this far from 0 and 1, so that no single field decides alone.
_EDGE = 0.001


def _evidence(contacts: DataFrame) -> DataFrame:
    """(id, fields): each record once with comparable values, null where a field says nothing."""
    once = dedup_on_key(contacts, "id")
    phone = normalize_phone(F.col("phone"))
    values = once.select(
        "id", F.lower("name").alias("name"), F.lower("email").alias("email"),
        F.coalesce(parse_date(F.col("join_date")).cast("string"), F.nullif(F.trim("join_date"), F.lit(""))).alias("join_date"),
        F.when(phone.rlike(r"\A[0-9]{10}\z"), phone).alias("phone"),
        F.when(~is_missing(once, "score"), F.col("score").cast("string")).alias("score"),
    )
    shared = values.groupBy("email").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > SHARED_EMAIL)
    shared = shared.filter("email IS NOT NULL").select(F.col("email").alias("_shared"))
    values = values.join(shared, F.col("email") == F.col("_shared"), "left")
    return values.withColumn("email", F.when(F.col("_shared").isNull(), F.col("email"))).drop("_shared")


def _chance_rates(values: DataFrame) -> dict[str, float]:
    """How often two random records that both have a field share its value."""
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS])
    counts = values.select(F.inline(cells)).filter("value IS NOT NULL").groupBy("field", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = counts.groupBy("field").agg((F.sum(F.col("n") * (F.col("n") - 1)) / (F.sum("n") * F.greatest(F.sum("n") - 1, F.lit(1.0)))).alias("rate"))
    return {r.field: r.rate for r in pairs.collect()}


def _agreement(a: str, b: str) -> Column:
    """One character a field: 1 shared, 0 different, - unknown."""
    signs = [F.when(F.col(f"{a}.{f}") == F.col(f"{b}.{f}"), "1").when(F.col(f"{a}.{f}").isNull() | F.col(f"{b}.{f}").isNull(), "-").otherwise("0") for f in FIELDS]
    return F.concat(*signs)


def _candidates(values: DataFrame) -> DataFrame:
    """(id_a, id_b, agreement) for every pair that shares two fields or more, each pair once."""
    rows = values.select(F.struct("*").alias("r"))
    keys = [
        F.when(F.col(f"r.{x}").isNotNull() & F.col(f"r.{y}").isNotNull(), F.struct(F.lit(n).alias("pair"), F.col(f"r.{x}").alias("x"), F.col(f"r.{y}").alias("y")))
        for n, (x, y) in enumerate(combinations(FIELDS, 2))
    ]
    keyed = rows.select("r", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    left, right = keyed.withColumnRenamed("r", "a"), keyed.withColumnRenamed("r", "b")
    pairs = left.join(right, "key").filter(F.col("a.id") < F.col("b.id"))
    # A pair that meets under several keys is kept under the first.
    first = F.coalesce(*[
        F.when((F.col(f"a.{x}") == F.col(f"b.{x}")) & (F.col(f"a.{y}") == F.col(f"b.{y}")), F.lit(n)) for n, (x, y) in enumerate(combinations(FIELDS, 2))
    ])
    pairs = pairs.filter(F.col("key.pair") == first)
    return pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), _agreement("a", "b").alias("agreement"))


def estimate(patterns: dict[str, int], chance: dict[str, float], pairs: float, rounds: int = 200) -> dict[str, float]:
    """Probability of one person for each agreement pattern, given how many of all ``pairs`` show it."""
    share, same = min(0.5, sum(patterns.values()) / max(pairs, 1.0)), dict.fromkeys(FIELDS, 0.9)
    chance = {f: min(1 - _EDGE, max(1e-9, chance.get(f, _EDGE))) for f in FIELDS}
    found: dict[str, float] = {}
    for _ in range(rounds):
        before = found
        found = {}
        for pattern in patterns:
            odds = math.log(share / (1 - share))
            for f, sign in zip(FIELDS, pattern, strict=True):
                if sign != "-":
                    odds += math.log(same[f] / chance[f]) if sign == "1" else math.log((1 - same[f]) / (1 - chance[f]))
            found[pattern] = 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))
        total = sum(n * found[p] for p, n in patterns.items())
        share = min(0.5, max(1e-15, total / max(pairs, 1.0)))
        for i, f in enumerate(FIELDS):
            seen = sum(n * found[p] for p, n in patterns.items() if p[i] != "-")
            agreed = sum(n * found[p] for p, n in patterns.items() if p[i] == "1")
            same[f] = min(1 - _EDGE, max(_EDGE, agreed / seen)) if seen else same[f]
        if before and max(abs(found[p] - before[p]) for p in found) < 1e-9:
            break
    return found


def link_contacts(contacts: DataFrame, least: float = 0.5) -> DataFrame:
    """(id_a, id_b, p_same): pairs of records that name one person with probability ``least`` or more."""
    work_root(contacts.sparkSession)
    values = _evidence(contacts).checkpoint()
    pairs = _candidates(values).checkpoint()
    patterns = {r.agreement: r["count"] for r in pairs.groupBy("agreement").count().collect()}
    records = values.count()
    found = estimate(patterns, _chance_rates(values), records * (records - 1) / 2)
    likely = [(F.col("agreement") == pattern, p) for pattern, p in found.items() if p >= least]
    p_same = reduce(lambda rest, item: F.when(item[0], F.lit(item[1])).otherwise(rest), likely, F.lit(None).cast("double"))
    return pairs.select("id_a", "id_b", p_same.alias("p_same")).filter("p_same IS NOT NULL")
