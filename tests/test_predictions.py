"""Predicted values are at least as good as plain ones on cells that were blanked for the test."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest

from sparkclean.operators.differences import differences
from sparkclean.operators.patterns import column_patterns
from sparkclean.operators.predictions import filled, filled_cells, predict_missing
from sparkclean.plans import jobs

NAN = float("nan")


def test_multiples_groups_and_plain_values(spark):
    rng = random.Random(2)
    money = {"US": "USD", "DE": "EUR", "UK": "GBP"}
    rows, truth = [], {}
    for i in range(3000):
        country, size = rng.choice(list(money)), rng.randint(1, 90)
        row = {"country": country, "currency": money[country], "size": float(size), "price": 2.5 * size, "none": None}
        for c in ("currency", "price", "size"):
            if rng.random() < 0.1:
                truth[i, c] = row[c]
                row[c] = None if c != "size" or i % 2 else NAN
        rows.append((i, *row.values(), "kept"))
    df = spark.createDataFrame(rows, "id long, country string, currency string, size double, price double, none string, _row string")
    columns = ("country", "currency", "size", "price", "none")
    predicted = predict_missing(df, columns).checkpoint()
    got = {(r.id, r.column_name): r.text_value if r.number_value is None else r.number_value for r in filled_cells(predicted, columns).collect()}
    assert got.keys() == truth.keys()
    right = [got[k] == pytest.approx(v) for k, v in truth.items()]
    assert sum(right) > 0.9 * len(right)
    table = filled(predicted, columns)
    assert table.columns == df.columns
    for before, after in zip(sorted(rows), sorted(map(tuple, table.collect())), strict=True):
        assert all(a == b for a, b in zip(before, after, strict=True) if a is not None and a == a)
    assert predict_missing(df.limit(0), columns).count() == 0


@pytest.mark.parametrize("name", ["people", "accounts"])
def test_blanked_cells_of_the_tables(spark, sf001, name):
    columns = jobs.PREDICTED_COLUMNS[name]
    raw = jobs._read(spark, sf001, name).toPandas()
    rng = random.Random(4)
    truth = {}
    for c in columns:
        known = [i for i in raw.index if raw[c][i] is not None and raw[c][i] == raw[c][i]]
        truth[c] = {raw.id[i]: raw.at[i, c] for i in rng.sample(known, len(known) // 10)}
        raw[c] = raw[c].where(~raw.id.isin(truth[c].keys()), None)
    df = spark.createDataFrame(raw, jobs._read(spark, sf001, name).schema)
    got = {(r.id, r.column_name): r for r in filled_cells(predict_missing(df, columns), columns).collect()}
    for c, cells in truth.items():
        known = [v for v in raw[c] if v is not None and v == v]
        if isinstance(known[0], str):
            plain = Counter(known).most_common(1)[0][0]
            right = [sum(got[i, c].text_value == v for i, v in cells.items()), sum(plain == v for v in cells.values())]
            assert right[0] >= right[1] - 0.05 * len(cells), c
            assert {got[i, c].text_value for i in cells} <= set(known)
        else:
            plain = statistics.median(known)
            errors = [sum(abs(got[i, c].number_value - v) for i, v in cells.items()), sum(abs(plain - v) for v in cells.values())]
            assert errors[0] <= 1.05 * errors[1], c


def test_differences_of_equal_and_exchanged_states(spark):
    kind = "id long, balance double, currency string"
    old = spark.createDataFrame([(1, 5.0, "USD"), (2, NAN, None), (3, 1.0, "EUR"), (4, None, None), (6, 0.0, "a")], kind)
    new = spark.createDataFrame([(1, 5.0, "USD"), (2, None, None), (3, 1.0, " EUR"), (5, None, None), (6, 0.5, "a")], kind)
    for buckets in (1, 3, 65_536):
        got = {tuple(r) for r in differences(old, new, ("balance", "currency"), buckets=buckets).collect()}
        assert got == {
            (3, "changed", 1.0, 1.0, "EUR", " EUR"), (4, "removed", None, None, None, None),
            (5, "added", None, None, None, None), (6, "changed", 0.0, 0.5, "a", "a"),
        }
    assert differences(old, old, ("balance", "currency")).count() == 0


def test_patterns_of_letters_and_digits(spark):
    values = ["$1,234.50", " 5 MAR 2023", "", "é-ü٣4", "Ab9", "x\ny", None, "bb1"]
    got = {r.pattern: (r.row_count, r.example) for r in column_patterns({"t": spark.createDataFrame([(v,) for v in values], "v string")}).collect()}
    assert got == {
        "$9,999.99": (1, "$1,234.50"), " 9 a 9999": (1, " 5 MAR 2023"), "": (1, ""), "a-a#9": (1, "é-ü٣4"),
        "a9": (2, "Ab9"), "a\na": (1, "x\ny"),
    }
