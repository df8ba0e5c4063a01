"""Linked contacts against reviewed pairs, and the drift of daily values against exact shares."""

from __future__ import annotations

import bisect
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sparkclean.operators import drift, linking
from sparkclean.plans import jobs


def test_links_find_approved_pairs(spark, data_root):
    base = f"{data_root}/sf0.1"
    links = jobs.link_contacts(spark, base).checkpoint()
    assert links.filter("id_a >= id_b OR p_same < 0.5 OR p_same > 1").count() == 0
    assert links.count() == links.select("id_a", "id_b").distinct().count()
    contacts, requests = jobs._read(spark, base, "contacts", "merge_requests")
    pairs = requests.filter("keep_id != drop_id").groupBy(F.least("keep_id", "drop_id").alias("id_a"), F.greatest("keep_id", "drop_id").alias("id_b"))
    pairs = pairs.agg(F.collect_set(F.coalesce("verdict", F.lit("none"))).alias("v")).filter("size(v) = 1")
    for end in ("id_a", "id_b"):
        pairs = pairs.join(contacts.select(F.col("id").alias(end)), end, "left_semi")
    found = pairs.join(links, ["id_a", "id_b"], "left").groupBy(F.col("v")[0].alias("v")).agg(F.avg(F.col("p_same").isNotNull().cast("int")).alias("share"))
    shares = {r.v: r.share for r in found.collect()}
    assert shares["approved"] >= 0.7 and shares["rejected"] <= 0.25


def test_a_shared_mailbox_is_no_evidence(spark):
    kind = "id long, name string, email string, join_date string, phone string, score double, received_at timestamp_ntz"
    rows = [(i, f"n{i}", "Info@x.org" if i % 2 else "info@x.org", None, None, float(i), None) for i in range(150)]
    rows += [(200, "Ann", "ann@x.org", "2020-01-02", "5550001111", 7.5, None), (201, "ann", "ANN@x.org", "Jan 2 2020", "+91 5550001111", 7.5, None)]
    found = linking.link_contacts(spark.createDataFrame(rows + rows[-1:], kind)).collect()
    assert [(r.id_a, r.id_b) for r in found] == [(200, 201)]
    assert linking.link_contacts(spark.createDataFrame([], kind)).count() == 0


def largest_gap(own, base):
    own, base = sorted(own), sorted(base)
    return max(abs(bisect.bisect_right(own, x) / len(own) - bisect.bisect_right(base, x) / len(base)) for x in {*own, *base})


def test_drift_is_close_to_exact(spark):
    rng = random.Random(6)
    start, days = dt.date(2024, 1, 1), {}
    for d in [*range(40), 80, 81]:
        size = rng.choice([1, 3, 70, 900])
        days[start + dt.timedelta(d)] = [rng.choice([0.0, 5.0, rng.gauss(d / 10, 2)]) for _ in range(size)]
    rows = [(day, v, len(values) if i == 0 else None) for day, values in days.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "day date, price double, size long")
    measures = {"price": F.col("price"), "size": F.col("size")}
    # Summaries of two loads of the same days count together.
    parts = [drift.day_summaries(df.filter(c), F.col("day"), measures) for c in ("price < 2 OR size IS NOT NULL", "price >= 2 AND size IS NULL")]
    got = {(r.measure, r.order_date): r for r in drift.drift(parts[0].unionByName(parts[1]).checkpoint()).collect()}
    assert len(got) == 2 * len(days)
    for day, values in days.items():
        base = [v for back in range(1, 29) for v in days.get(day - dt.timedelta(back), [])]
        row = got["price", day]
        assert (row.value_count, row.baseline_count) == (len(values), len(base))
        assert row.drift is None if not base else row.drift == pytest.approx(largest_gap(values, base), abs=0.02)
