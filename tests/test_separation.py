"""Clusters that respect rejected merges keep their laws on random graphs."""

from __future__ import annotations

import random

import pytest

from sparkclean.operators.fixes import contact_clusters
from sparkclean.operators.separation import separate_clusters
from sparkclean.plans import jobs

REQUEST = "request_id bigint, keep_id bigint, drop_id bigint, requested_at timestamp_ntz, verdict string"


def laws(contacts, requests, found):
    """Check every law of the clusters on plain rows."""
    emails = {i: e.lower() for i, e in contacts if e}
    pairs = {v: {frozenset((k, d)) for k, d, w in requests if w == v and k != d} for v in ("approved", "rejected")}
    assert found.keys() == {i for i, _ in contacts}
    members = {}
    for i, c in found.items():
        members.setdefault(c, set()).add(i)
    barred = {(a, b) for p in pairs["rejected"] for a in p for b in p if a != b and a in found and b in found}
    assert all(found[a] != found[b] for a, b in barred)
    apart = {(found[a], found[b]) for a, b in barred}
    by_email = {}
    for i, e in emails.items():
        by_email.setdefault(e, set()).add(i)
    links = [s for s in by_email.values()] + [p for p in pairs["approved"] if p <= found.keys()]
    for link in links:
        clusters = {found[i] for i in link}
        assert all((a, b) in apart for a in clusters for b in clusters if a != b)
    for name, ids in members.items():
        assert name == min(ids)
        reached, wave = {name}, {name}
        while wave:
            wave = {j for link in links if link & wave for j in link & ids} - reached
            reached |= wave
        assert reached == ids


@pytest.mark.parametrize("seed,people,requests", [(1, 60, 40), (2, 25, 120), (3, 200, 90)])
def test_clusters_keep_their_laws(spark, seed, people, requests):
    rng = random.Random(seed)
    contacts = [(i, rng.choice([None, *(f"{c}@x.org" for c in "aaaabcdefGg")])) for i in range(people)]
    asked = [
        (rng.randrange(people + 3), rng.randrange(people), rng.choice(["approved", "rejected", "rejected", None])) for _ in range(requests)
    ]
    df = spark.createDataFrame(contacts + contacts[:5], "id bigint, email string")
    merges = spark.createDataFrame([(n, k, d, None, v) for n, (k, d, v) in enumerate(asked)], REQUEST)
    laws(contacts, asked, {r.id: r.cluster_id for r in separate_clusters(df, merges).collect()})


def test_all_neighbours_of_a_hub_join_it_in_few_rounds(spark, monkeypatch):
    from sparkclean.operators import separation

    rounds, moves = [], separation._moves
    monkeypatch.setattr(separation, "_moves", lambda *args: rounds.append(1) or moves(*args))
    leaves, others = range(1, 41), 100
    # Every leaf is linked with record 0 and told apart from a record that has no links.
    asked = [(0, i, "approved") for i in leaves] + [(i, i + others, "rejected") for i in range(41)]
    contacts = [(i, None) for i in [*range(41), *range(others, others + 41)]]
    merges = spark.createDataFrame([(n, k, d, None, v) for n, (k, d, v) in enumerate(asked)], REQUEST)
    found = separate_clusters(spark.createDataFrame(contacts, "id bigint, email string"), merges)
    laws(contacts, asked, {r.id: r.cluster_id for r in found.collect()})
    assert len(rounds) <= 3


def test_clusters_without_rejections_are_plain_clusters(spark, sf0001):
    contacts, requests = jobs._read(spark, sf0001, "contacts", "merge_requests")
    requests = requests.filter("verdict = 'approved'")
    assert separate_clusters(contacts, requests).exceptAll(contact_clusters(contacts, requests)).isEmpty()


def test_clusters_of_the_contacts_table_keep_their_laws(spark, sf0001):
    found = {r.id: r.cluster_id for r in jobs.separate_contact_clusters(spark, sf0001).collect()}
    contacts, requests = jobs._read(spark, sf0001, "contacts", "merge_requests")
    contacts = [tuple(r) for r in contacts.select("id", "email").distinct().collect()]
    laws(contacts, [(r.keep_id, r.drop_id, r.verdict) for r in requests.collect()], found)
