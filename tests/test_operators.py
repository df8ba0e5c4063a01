"""Operators on small tables built here, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from sparkclean.operators import casts, dedup, graph, integrity, normalize, nulls, outliers, profile
from sparkclean.operators.fixes import apply_account_fixes, apply_merge_requests, contact_clusters
from sparkclean.operators.fixes import merge_chain_survivors
from sparkclean.plans import reports
from sparkclean.sources import inject

NAN = float("nan")
T0 = dt.datetime(2024, 1, 1)

PEOPLE = "id bigint, name string, age double, salary double, department string, city string, score double"
CONTACTS = "id bigint, name string, email string, join_date string, phone string, score double, received_at timestamp_ntz"
ACCOUNTS = "id bigint, name string, age double, country string, currency string, balance double, updated_at timestamp_ntz"
PURCHASES = ("order_id bigint, customer_id bigint, product string, price string, quantity bigint, "
             "ordered_at timestamp_ntz, received_at timestamp_ntz")


def _canon(rows):
    """Rows as sorted tuples with NaN made comparable."""
    return sorted(
        (tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def _people(spark):
    rows = [
        (1, "A", 30.0, 100.0, "Ops", "X", 0.5),
        (2, "B", None, 200.0, "", "Y", 0.1),
        (3, "C", NAN, None, None, "  ", NAN),
        (4, "D", 44.0, NAN, "Legal", None, None),
        (5, "E", 50.0, 1.0, "Ops", "Z", 0.9),
    ]
    return spark.createDataFrame(rows, PEOPLE)


def test_fill_and_drop(spark):
    df = _people(spark)
    filled = nulls.fill_nulls(df, "department", "Unassigned")
    assert {r.id: r.department for r in filled.collect()} == {1: "Ops", 2: "", 3: "Unassigned", 4: "Legal", 5: "Ops"}
    ages = {r.id: r.age for r in nulls.fill_nulls(df, "age", 0).collect()}
    assert ages[2] == 0.0 and ages[3] == 0.0 and ages[1] == 30.0
    assert _canon(nulls.fill_nulls(filled, "department", "Unassigned").collect()) == _canon(filled.collect())
    with pytest.raises(ValueError):
        nulls.fill_nulls(df, "nope", "x")
    with pytest.raises(ValueError):
        nulls.fill_nulls(df, "age", "old")
    with pytest.raises(ValueError):
        nulls.fill_nulls(df, "department", 3)
    assert sorted(r.id for r in nulls.drop_nulls_column(df, "age").collect()) == [1, 4, 5]
    assert sorted(r.id for r in nulls.drop_nulls_any(df).collect()) == [1, 5]
    with pytest.raises(ValueError):
        nulls.drop_nulls_column(df, "nope")


def test_profiles(spark):
    df = _people(spark)
    counts = {r.column_name: (r.missing_count, r.row_count) for r in profile.null_counts(df).collect()}
    assert counts == {"id": (0, 5), "name": (0, 5), "age": (2, 5), "salary": (2, 5), "department": (1, 5),
                      "city": (1, 5), "score": (2, 5)}
    cn = profile.column_nulls(df, "department", "id", 5).first()
    assert (cn.missing_count, cn.row_count, cn.first_values) == (1, 5, ["Ops", "", "Legal", "Ops"])
    cc = profile.column_cardinality(df, "department", "id", 3).first()
    assert (cc.distinct_count, cc.first_values) == (3, ["Ops", "", None])
    prof = {r.column_name: r for r in profile.column_profile(df, "id", 3).collect()}
    assert prof["age"].data_type == "double" and prof["age"].first_values == ["30.0", None, None]
    assert prof["age"].missing_count == 2
    prev = profile.preview(df, "id", 3).collect()
    assert [r.row_no for r in prev] == [1, 2, 3]
    assert (prev[2].age, prev[2].salary, prev[2].city) == ("", "", "  ")
    pats = {r.pattern: (r.row_count, r.missing_cells) for r in profile.null_pattern_counts(
        df, ["age", "salary", "department", "city", "score"]).collect()}
    assert pats == {"": (2, 0), "age": (1, 1), "age,salary,department,score": (1, 4), "salary,city,score": (1, 3)}


def _contacts(spark):
    # Made-up contact records for the test.
    rows = [
        (1, "Ann", "ann@example.com", "2024-01-05", "5550000001", 1.0, T0),
        (2, "Ann", "ann@example.com", "2024-01-05", "5550000001", 1.0, T0),
        (3, "Ann", "ANN@example.com", "2024-01-05", "5550000001", 1.0, T0),
        (4, "Bob", None, None, None, NAN, T0),
        (5, "Bob", None, None, None, NAN, T0),
        (5, "Bob", None, None, None, NAN, T0),
        (6, "Cy", " ann@example.com", "Jan 5 2024", "(555) 000-0002", 2.0, T0),
        (7, "Cy", "info@example.com", "Jan 5 2024", "(555) 000-0002", 2.0, T0),
        (0, "Zed", "Info@Example.com", "x", "1", None, T0),
    ]
    return spark.createDataFrame(rows, CONTACTS)


def _content(row):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row[1:6])


def _brute_marks(rows):
    seen_exact, seen_near, out = set(), set(), []
    for r in sorted(rows, key=lambda r: r[0]):
        k1, k2 = _content(r), (r[2].lower() if r[2] is not None else None)
        out.append((r[0], k1 in seen_exact, k2 in seen_near))
        seen_exact.add(k1)
        seen_near.add(k2)
    return sorted(out)


def test_mark_and_dedup(spark):
    df = _contacts(spark)
    rows = [tuple(r) for r in df.collect()]
    got = sorted(tuple(r) for r in dedup.mark_duplicates(df).collect())
    assert got == _brute_marks(rows)
    exact = sorted(r.id for r in dedup.dedup_exact(df).collect())
    assert exact == [0, 1, 3, 4, 6, 7]
    fold = {r.id: r.email for r in dedup.dedup_casefold(df).collect()}
    assert fold == {0: "Info@Example.com", 1: "ann@example.com", 4: None, 6: " ann@example.com"}
    again = dedup.dedup_casefold(dedup.dedup_casefold(df))
    assert sorted(r.id for r in again.collect()) == sorted(fold)
    upper = df.withColumn("email", F.upper("email"))
    assert sorted(r.id for r in dedup.dedup_casefold(upper).collect()) == sorted(fold)
    assert sorted(r.id for r in dedup.dedup_exact(df.repartition(3)).collect()) == exact


def test_casts_and_normalizers(spark):
    acc = spark.createDataFrame([(1, 44.5), (2, -5.0), (3, None), (4, NAN), (5, 999.0), (6, -12.7)], "id bigint, age double")
    got = {r.id: r.age for r in casts.cast_int(acc, "age").collect()}
    assert got == {1: 44, 2: -5, 3: 0, 4: 0, 5: 999, 6: -12}
    assert casts.cast_int(casts.cast_int(acc, "age"), "age").collect() == casts.cast_int(acc, "age").collect()
    txt = spark.createDataFrame([("12.7",), ("-12.7",), ("1e3",), ("abc",), (None,), ("9007199254740993",)], "v string")
    assert [r.v for r in casts.cast_int(txt, "v").collect()] == [12, -12, 1000, 0, 0, 9007199254740993]
    q = spark.createDataFrame([(1, 7), (2, None), (3, -1)], "id bigint, quantity bigint")
    assert [r.quantity for r in casts.cast_string(q, "quantity").collect()] == ["7", None, "-1"]
    c = spark.createDataFrame([(1, " us"), (2, "U.S."), (3, None), (4, "straße")], "id bigint, country string")
    assert [r.country for r in normalize.normalize_upper(c, "country").collect()] == [" US", "U.S.", None, "STRASSE"]


def test_orphans_partition_the_child(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,)], "id bigint")
    child = spark.createDataFrame([(10, 1), (11, 1), (11, 1), (12, None), (13, 9), (14, 2)], "order_id bigint, customer_id bigint")
    kept = sorted(tuple(r) for r in integrity.remove_orphans(child, "customer_id", parent, "id").collect())
    lost = sorted(tuple(r) for r in integrity.find_orphans(child, "customer_id", parent, "id").collect())
    assert kept == [(10, 1), (11, 1), (11, 1), (14, 2)]
    assert lost == [(12, None), (13, 9)]
    assert integrity.count_orphans(child, "customer_id", parent, "id").first().orphans == 2


def test_outliers_and_fix_values(spark):
    acc = spark.createDataFrame([(1, 0.0, 9000.0), (2, 120.0, 9000.01), (3, -0.5, NAN), (4, NAN, -5.0), (5, None, None),
                                 (6, 121.0, 1.0)], "id bigint, age double, balance double")
    assert sorted(r.id for r in outliers.flag_out_of_range(acc, "age", 0, 120).collect()) == [3, 6]
    assert sorted(r.id for r in outliers.flag_above_threshold(acc, "balance", 9000, extra=()).collect()) == [2]
    fixes = spark.createDataFrame([(3, 30.0), (6, None)], "id bigint, value double")
    got = {r.id: r.age for r in outliers.fix_values(acc, "id", "age", fixes).collect()}
    assert got[3] == 30.0 and got[6] is None and got[1] == 0.0
    twice = spark.createDataFrame([(3, 30.0), (3, 31.0)], "id bigint, value double")
    with pytest.raises(Exception):
        outliers.fix_values(acc, "id", "age", twice).collect()


def test_account_fixes(spark):
    acc = spark.createDataFrame(
        [(1, "a", 30.0, "US", "USD", 10.0, T0), (2, "b", 40.0, "US", "USD", 20.0, T0)], ACCOUNTS)
    t1, t2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    fixes = spark.createDataFrame(
        [(1, 1, "age", 31.0, t1), (2, 1, "age", 32.0, t2), (3, 1, "age", 33.0, t2), (4, 2, "balance", None, t1),
         (5, 2, "Age", 50.0, t2), (6, 9, "age", 1.0, t1), (7, 2, "credit_limit", 5.0, t1)],
        "fix_id bigint, account_id bigint, column_name string, new_value double, issued_at timestamp_ntz")
    updated, rejected = apply_account_fixes(acc, fixes)
    got = {r.id: (r.age, r.balance) for r in updated.collect()}
    assert got == {1: (33.0, 10.0), 2: (40.0, None)}
    assert sorted((r.fix_id, r.reason) for r in rejected.collect()) == [
        (5, "unknown_column"), (6, "unknown_account"), (7, "unknown_column")]
    again, _ = apply_account_fixes(updated, fixes)
    assert _canon(again.collect()) == _canon(updated.collect())
    shuffled, _ = apply_account_fixes(acc, fixes.orderBy(F.rand(3)).repartition(3))
    assert _canon(shuffled.collect()) == _canon(updated.collect())


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i + 1, k, d, T0 + dt.timedelta(days=t), v) for i, (k, d, t, v) in enumerate(rows)],
        "request_id bigint, keep_id bigint, drop_id bigint, requested_at timestamp_ntz, verdict string")


def test_merge_requests(spark):
    contacts = spark.createDataFrame([(i, f"n{i}", f"e{i}@x", None, None, None, T0) for i in range(1, 10)]
                                     + [(3, "n3", "e3@x", None, None, None, T0)], CONTACTS)
    reqs = _requests(spark, [
        (1, 2, 0, "approved"),   # chain 1 <- 2 <- 3
        (2, 3, 0, "approved"),
        (4, 5, 0, "approved"),   # cycle 4 <- 5 <- 6 <- 4
        (5, 6, 0, "approved"),
        (6, 4, 0, "approved"),
        (7, 7, 0, "approved"),   # self pair
        (7, 99, 0, "approved"),  # unknown drop
        (8, 9, 0, "rejected"),
        (8, 9, 0, None),
    ])
    merged, rejected = apply_merge_requests(contacts, reqs)
    assert sorted(r.id for r in merged.collect()) == [1, 4, 5, 6, 7, 8, 9]
    assert sorted((r.request_id, r.reason) for r in rejected.collect()) == [
        (3, "cycle"), (4, "cycle"), (5, "cycle"), (6, "self_pair"), (7, "unknown_drop")]
    again, _ = apply_merge_requests(merged, reqs.filter(F.col("request_id") <= 2))
    assert sorted(r.id for r in again.collect()) == [1, 4, 5, 6, 7, 8, 9]
    surv = {r.drop_id: (r.survivor_id, r.hops) for r in merge_chain_survivors(contacts, reqs).collect()}
    assert surv == {2: (1, 1), 3: (1, 2), 5: (None, None), 6: (None, None), 4: (None, None)}


def _components_brute(n_nodes, edges):
    parent = list(range(n_nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in range(n_nodes):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_connected_components_match_union_find(spark):
    from sparkclean.operators.graph import connected_components

    rng = random.Random(5)
    n = 60
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(45)] + [(i, i + 1) for i in range(40, 55)]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.id: r.component for r in connected_components(nodes, e).collect()}
    assert got == _components_brute(n, edges)


def _scc_edges_brute(edges):
    nodes = {x for e in edges for x in e[1:]}
    adj = {v: set() for v in nodes}
    for _, s, d in edges:
        adj[s].add(d)

    def reach(a):
        seen, stack = {a}, [a]
        while stack:
            for w in adj[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        return seen

    r = {v: reach(v) for v in nodes}
    return sorted(i for i, s, d in edges if s != d and s in r[d])


def test_edges_on_cycles_match_brute_force(spark):
    from sparkclean.operators.graph import edges_on_cycles

    rng = random.Random(11)
    edges = [(i, rng.randrange(30), rng.randrange(30)) for i in range(45)]
    df = spark.createDataFrame(edges, "edge_id bigint, src bigint, dst bigint")
    got = sorted(r.edge_id for r in edges_on_cycles(df).collect())
    assert got == _scc_edges_brute(edges)


def test_contact_clusters(spark):
    contacts = spark.createDataFrame([
        (1, "a", "X@y", None, None, None, T0), (2, "b", "x@Y", None, None, None, T0),
        (3, "c", None, None, None, None, T0), (4, "d", None, None, None, None, T0),
        (5, "e", "z@y", None, None, None, T0), (6, "f", " x@y", None, None, None, T0)], CONTACTS)
    reqs = _requests(spark, [(5, 3, 0, "approved"), (2, 5, 0, "approved"), (4, 6, 0, "rejected")])
    got = {r.id: r.cluster_id for r in contact_clusters(contacts, reqs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 1, 4: 4, 6: 6}


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicate_names_match_brute_force(spark):
    from sparkclean.operators.similarity import near_duplicate_names

    rng = random.Random(3)
    syll = ["ka", "zen", "mi", "lo", "ran", "vo", "shi", "ba"]
    names = []
    for i in range(120):
        base = "".join(rng.choice(syll) for _ in range(rng.randint(2, 5)))
        names.append(base if rng.random() < 0.5 else base + rng.choice(["", "a", "o", "n"]))
    names += ["ab", "", "  Kazenmi  ", "kazenmi"]
    rows = [(i, n, None, None, None, None, T0) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, CONTACTS)
    keys = {i: n.strip().lower() for i, n in enumerate(names)}
    grams = {i: {k[j:j + 3] for j in range(len(k) - 2)} for i, k in keys.items()}
    want = set()
    for a in keys:
        for b in keys:
            if a < b and keys[a] != keys[b] and grams[a] and grams[b] and _jaccard(grams[a], grams[b]) >= 0.8:
                want.add((a, b))
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_names(df).collect()}
    assert set(got) == want
    for (a, b), s in got.items():
        assert abs(s - _jaccard(grams[a], grams[b])) < 1e-12


def test_names_that_share_grams_but_are_not_similar_are_dropped_in_the_join(spark, scratch):
    from sparkclean.operators.similarity import _candidates, _gram_sets, _similar_sets

    rng = random.Random(5)
    syll = ["ka", "zen", "mi", "lo", "ran", "vo", "shi", "ba"]
    word = lambda: "".join(rng.choice(syll) for _ in range(rng.randint(2, 3)))
    keys = spark.createDataFrame([(k,) for k in {f"{word()} {word()}" for _ in range(1500)}], "key string")
    sets = _gram_sets(keys, 3, f"{scratch}/sets")
    similar = _similar_sets(sets, 0.8).count()
    assert 0 < similar <= _candidates(sets, 4, 5).count() <= 2 * similar


def test_ingest_contacts_checks_schema_and_quarantines(spark, scratch):
    from sparkclean.sources.ingest import ingest_contacts
    from sparkclean.sources.snapshots import current_snapshot

    # Made-up contact rows for the test, with a missing id and a repeated one.
    rows = [(1, "a", "a@x", None, None, 1.0, T0), (1, "a", "a@x", None, None, 1.0, T0),
            (None, "b", "b@x", None, None, 2.0, T0), (2, "c", None, None, None, None, None),
            (3, "d", "d@x", "2024-01-01", "5550000000", 3.0, dt.datetime(2024, 5, 6, 7, 8))]
    src = f"{scratch}/raw"
    spark.createDataFrame(rows, CONTACTS).write.parquet(src)
    table, held = ingest_contacts(spark, src, f"{scratch}/t1", f"{scratch}/q1")
    assert sorted((r.id, str(r.received_date)) for r in table.collect()) == [(1, "2024-01-01"), (3, "2024-05-06")]
    assert held.count() == 2
    again, _ = ingest_contacts(spark, src, f"{scratch}/t1", f"{scratch}/q1")
    assert sorted(again.collect()) == sorted(table.collect())
    assert spark.read.parquet(current_snapshot(spark, f"{scratch}/t1")).count() == 2
    spark.createDataFrame(rows, CONTACTS).drop("phone").coalesce(1).write.mode("append").parquet(src)
    with pytest.raises(ValueError, match="phone"):
        ingest_contacts(spark, src, f"{scratch}/t1", f"{scratch}/q1")
    bad = f"{scratch}/bad"
    spark.createDataFrame([(1, "a")], "id string, name string").write.parquet(bad)
    with pytest.raises(ValueError):
        ingest_contacts(spark, bad, f"{scratch}/t3", f"{scratch}/q3")


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_similar_keys_small_alphabet_match_brute_force(spark, threshold):
    from sparkclean.operators.similarity import similar_keys

    rng = random.Random(17)
    keys = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 14))) for _ in range(400)})
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    grams = {k: {k[j:j + 3] for j in range(len(k) - 2)} for k in keys}
    want = {
        (a, b)
        for a in keys for b in keys
        if a < b and grams[a] and grams[b] and len(grams[a] & grams[b]) / len(grams[a] | grams[b]) >= threshold
    }
    got = {(r.key_a, r.key_b) for r in similar_keys(df, threshold).collect()}
    assert got == want


def test_contact_clusters_match_union_find_on_tables(spark, sf001):
    from sparkclean.sources.tables import read_table

    contacts = read_table(spark, sf001, "contacts")
    requests = read_table(spark, sf001, "merge_requests")
    rows = contacts.select("id", "email").distinct().collect()
    index = {rid: i for i, rid in enumerate(sorted({r.id for r in rows}))}
    ids = sorted(index)
    edges = []
    by_email = {}
    for r in rows:
        if r.email is not None:
            by_email.setdefault(r.email.lower(), []).append(index[r.id])
    for members in by_email.values():
        edges += [(members[0], m) for m in members[1:]]
    for r in requests.filter("verdict = 'approved'").collect():
        if r.keep_id in index and r.drop_id in index and r.keep_id != r.drop_id:
            edges.append((index[r.keep_id], index[r.drop_id]))
    smallest = _components_brute(len(ids), edges)
    want = {ids[i]: ids[c] for i, c in smallest.items()}
    got = {r.id: r.cluster_id for r in contact_clusters(contacts, requests).collect()}
    assert got == want


def test_long_chains_and_rings_are_decided(spark):
    n = 2000
    chain = [(i, i, i + 1) for i in range(n)]
    ring = [(n + i, 10_000 + i, 10_000 + (i + 1) % n) for i in range(n)]
    tail = [(3 * n, 10_005, 50_000), (3 * n + 1, 50_001, 10_005)]
    edges = spark.createDataFrame(chain + ring + tail, "edge_id long, src long, dst long")
    assert {r[0] for r in graph.edges_on_cycles(edges).collect()} == {e for e, _, _ in ring}
    parts = graph.connected_components(edges.selectExpr("src AS id").union(edges.selectExpr("dst")), edges)
    assert {r[0] for r in parts.select("component").distinct().collect()} == {0, 10_000}


def test_null_nation_gets_no_currency(spark):
    customer = spark.createDataFrame([(1, "a", None, 1.0, "x"), (2, "b", 0, 1.0, "x")],
                                     "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string")
    assert [r["currency"] is None for r in inject.inject_violations(customer).orderBy("id").collect()] == [True, False]


def test_very_large_price_is_read(spark):
    purchases = spark.createDataFrame([(1, 5, "9" * 30), (2, 5, "n/a"), (3, 5, "$2.50")], "order_id long, customer_id long, price string")
    row = reports.customer_order_value(purchases, spark.createDataFrame([(5,)], "id long")).first()
    assert (row["order_count"], row["unparsed_count"]) == (3, 1)
    assert abs(row["price_total"] - 1e30) < 1e16
