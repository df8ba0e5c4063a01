"""Records that are odd only in combination are found among made-up ones."""

from __future__ import annotations

import random

from sparkclean.operators.oddities import oddest, oddness
from sparkclean.plans import jobs

KIND = "id long, age double, salary double, note string"


def test_mixed_up_values_are_the_oddest(spark):
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        age = rng.uniform(18, 80)
        rows.append([i, age, 1000 * age + rng.gauss(0, 1500), "kept"])
    mixed = range(0, 4000, 200)
    for i in mixed:  # the age of another person: usual by itself, but not with this salary
        rows[i][1] = rng.uniform(20, 25) if rows[i][1] > 49 else rng.uniform(73, 78)
    rows[1][1], rows[2][2], rows[3][1:3] = None, float("nan"), [None, None]
    scored = oddness(spark.createDataFrame(rows, KIND), ["age", "salary"]).checkpoint()
    assert scored.count() == len(rows)
    found = {r["id"] for r in oddest(scored, 0.01).collect()}
    assert len(found & set(mixed)) >= 0.9 * len(mixed)
    assert not found & {1, 2, 3}
    again = oddness(spark.createDataFrame(rows, KIND).repartition(7), ["age", "salary"])
    assert scored.exceptAll(again).count() == 0


def test_the_misfit_is_the_column_that_does_not_go_with_the_others(spark):
    rng = random.Random(6)
    rows = []
    for i in range(3000):
        x = rng.uniform(0, 1)
        rows.append([i, x, 5 * x + rng.gauss(0, 0.02), 9 * x + rng.gauss(0, 0.02)])
    rows[7][1:] = [0.95, 0.5 * 5, 0.5 * 9]
    rows[8][1:] = [0.5, 0.5 * 5, 0.95 * 9]
    scored = oddness(spark.createDataFrame(rows, "id long, a double, b double, c double"), ["a", "b", "c"])
    assert {r["id"]: r["misfit"] for r in scored.filter("id in (7, 8)").collect()} == {7: "a", 8: "c"}


def test_tables_without_rows_values_or_differences(spark):
    empty = spark.createDataFrame([], KIND)
    assert oddest(oddness(empty, ["age", "salary"]), 0.01).count() == 0
    same = spark.createDataFrame([(1, None, 5.0, "x"), (1, None, 5.0, "x"), (2, None, 5.0, "y")], KIND)
    rows = oddness(same, ["age", "salary"]).collect()
    assert len(rows) == 3 and len({r["oddness"] for r in rows}) == 1 and {r["misfit"] for r in rows} == {None}


def test_odd_people_of_the_tables(spark, sf001):
    found = jobs.odd_people(spark, sf001)
    people = jobs._read(spark, sf001, "people")
    assert found.columns == ["id", "oddness", "misfit", "age", "salary", "score"]
    assert 0 < found.count() < 0.05 * people.count()
    assert found.join(people, "id", "left_anti").count() == 0
