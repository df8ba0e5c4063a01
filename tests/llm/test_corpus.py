"""Each corpus operator against a plain version of its rule, on odd rows and on empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkclean.llm import (
    decontaminate,
    licenses,
    line_runs,
    mixing,
    private_data,
    ranking,
    rules,
    sharding,
    simhash,
    token_counts,
)
from tests.llm.conftest import make, prose


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(0, prose(50, 25)), (1, prose(51, 36) + ". " + prose(52, 4)), (2, None), (3, "")], "item_id long, text string")


def operators(items):
    labels = items.sparkSession.createDataFrame([(4, 0), (6, 1), (7, None)], "doc_id long, quality int")
    return {
        "judge": rules.judge,
        "near_duplicates": simhash.near_duplicates,
        "mix_plan": mixing.mix_plan,
        "shard_records": sharding.shard_records,
        "tokens": lambda d: token_counts.count_tokens(d, tokenizer_path()),
        "private": private_data.find_private_data,
        "scores": lambda d: ranking.score_documents(d, labels),
        "licenses": lambda d: licenses.scan(d.withColumn("path", F.concat(F.lit("a/"), F.col("doc_id").cast("string")))),
    }


def test_one_row_per_document_on_odd_rows_and_none_on_empty_tables(odd, empty, items):
    for name, operator in operators(items).items():
        expected = odd.filter("doc_id is not null") if name == "licenses" else odd
        assert operator(expected).count() == expected.count(), name
        assert operator(empty).count() == 0, name


def test_stages_keep_columns_on_odd_rows_and_empty_tables(odd, empty, items):
    for stage in (rules.keep_good, simhash.keep_one, lambda d: decontaminate.without_leaks(d, items), mixing.mix, line_runs.without_repeats):
        assert stage(odd).columns == odd.columns
        assert stage(empty).collect() == []
    placed = sharding.shard_documents(odd)
    assert placed.columns == [*odd.columns, "shard", "slot"]
    assert placed.count() == odd.count()
    assert sharding.shard_documents(empty).count() == 0


def test_rule_measures_match_a_plain_count(spark):
    texts = ["a b c a b c a", "x\nx\n\nx y # |\n x", prose(5, 70), "the end " * 40, "é ü é ü é ü é", "a\r\nb\x0bc\fd\te"]
    got = {r["doc_id"]: r for r in rules.judge(make(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {k + d for k, g in enumerate(grams) if grams.count(g) > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[i]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(again)
        assert row["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert [i for i in got if got[i]["kept"]] == [2]


def test_rule_order_does_not_change_the_verdict(spark):
    docs = make(spark, [prose(6, 80), "WORD! " * 60, " ".join(w + "***" for w in prose(7, 60).split()), "short"])
    names = list(rules.ALL_RULES)
    for order in (names, names[::-1]):
        kept = docs.filter(rules.rejecting_rule(F.col("text"), rules.ALL_RULES, order).isNull())
        assert [r["doc_id"] for r in kept.collect()] == [0]


def test_fingerprint_groups_match_all_pairs(spark):
    base = prose(8, 300)
    texts = [base, base + " tail", base.upper(), prose(9, 300), "", None, "a b"] + [prose(100 + i % 4, 40 + i) for i in range(40)]
    rows = simhash.near_duplicates(make(spark, texts)).toPandas().sort_values("doc_id")
    prints = [simhash.fingerprint(t) for t in texts]
    assert [int(x, 16) for x in rows["fingerprint"]] == prints
    group = list(range(len(texts)))
    for _ in group:
        group = [min(group[j] for j in range(len(group)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(group))]
    assert list(rows["component_id"]) == group


def test_tile_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    values = np.unique(np.concatenate([seeds, seeds ^ np.uint64(5), seeds[:50] ^ np.uint64(0xFF)]))
    src, dst = simhash.tile_links(values, None, 4)
    joined = {int(v): int(v) for v in values}
    top = lambda v: v if joined[v] == v else top(joined[v])
    for a, b in zip(src, dst, strict=True):
        joined[top(int(a))] = top(int(b))
    for i, v in enumerate(values):
        for near in values[i:][np.bitwise_count(values[i:] ^ v) <= 4]:
            assert top(int(v)) == top(int(near))


@pytest.mark.parametrize("tile", [8, 16_384])
def test_banded_links_connect_what_all_pairs_connect(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    for _ in range(3):
        flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (5, len(values)), dtype=np.uint64))
        values = np.unique(np.concatenate([values, values ^ flips, values[:9] ^ np.uint64(1 << 63)]))
    found = simhash.links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")).collect()
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    linked = np.eye(len(values), dtype=bool)
    for r in found:
        a, b = place[r["src"]], place[r["dst"]]
        linked[a, b] = linked[b, a] = True
    for matrix in (near, linked):
        for _ in range(10):
            matrix |= matrix.astype(np.float32) @ matrix.astype(np.float32) > 0
    assert (near == linked).all() and 60 < near.sum() < near.size / 2


def test_leaks_finds_verbatim_and_paraphrased_items_only(spark, items):
    first, second = items.orderBy("item_id").limit(2).toPandas()["text"]
    words = second.split()
    changed = " ".join(w if i % 5 else "other" for i, w in enumerate(words[:-4])) + " " + " ".join(words[-4:])
    texts = [prose(60, 200) + " " + first.upper() + ". " + prose(61, 300), prose(62, 90) + " " + changed, prose(63, 400), " ".join(sorted(words))]
    found = decontaminate.leaks(make(spark, texts + [prose(200 + i, 90) for i in range(30)]), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1)}


def test_leaks_finds_items_that_many_or_all_documents_hold(spark):
    common, shared, rare = prose(70, 30), prose(71, 30), prose(72, 200)
    texts = [f"{prose(700 + i, 40)} {common} {' '.join(rare.split()[i : i + 20])} {shared if i % 3 == 0 else ''}" for i in range(90)]
    items = spark.createDataFrame([(0, common), (1, shared), (2, rare)], "item_id long, text string")
    found = decontaminate.leaks(make(spark, texts), items).collect()
    assert sorted((r["item_id"], r["doc_id"]) for r in found) == [(0, i) for i in range(90)] + [(1, i) for i in range(0, 90, 3)]


def test_leaks_compares_short_items_with_short_passages_beside_a_long_item(spark):
    short, long = prose(80, 20), prose(81, 1000)
    parts = long.split()
    scattered = " ".join(f"{w} {' '.join(parts[20 * i : 20 * i + 15])}" for i, w in enumerate(short.split()))
    texts = [f"{' '.join(parts[:400])} {short} {' '.join(parts[500:900:2])}", scattered, long] + [prose(800 + i, 90) for i in range(30)]
    items = spark.createDataFrame([(0, short), (1, long)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["cosine"] for r in decontaminate.leaks(make(spark, texts), items).collect()}
    assert (0, 0) in found and (1, 0) not in found and (2, 1) in found
    assert found[0, 0] > 0.9


def test_latent_space_is_fitted_on_every_document(spark, items, monkeypatch):
    seen = []
    fit = decontaminate.latent_space
    monkeypatch.setattr(decontaminate, "latent_space", lambda table, *rest: seen.append(table.count()) or fit(table, *rest))
    docs = spark.range(2500).select(F.col("id").alias("doc_id"), F.lit(prose(50, 5)).alias("text"))
    decontaminate.leaks(docs, items)
    assert set(seen) == {2500}


def test_budgets_cap_sources_and_share_the_excess():
    plan = mixing.budgets({"b": 100, "a": 10, None: 1000})
    assert plan["a"].target == 20
    assert plan["b"].target == 200
    assert plan[None].target == pytest.approx(1.5 * 1110 - 220)


def test_mix_meets_each_budget_and_repeats_documents(spark):
    docs = make(spark, [prose(300 + i, 20 + i) for i in range(60)])
    plan = mixing.mix_plan(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    for _, rows in plan.groupby("source", dropna=False):
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= 1
        assert rows["size"].sum() == rows["source_size"].iloc[0]
    assert (plan["taken"] <= 2 * plan["size"]).all()
    mixed = mixing.mix(docs).withColumn("n", F.size(F.split("text", " "))).groupBy("doc_id").agg(F.sum("n").alias("n"))
    nearest = {r.doc_id: int(r.taken / r.size + 0.5) * r.size for r in plan.itertuples()}
    assert {r["doc_id"]: r["n"] for r in mixed.collect()} == {doc: n for doc, n in nearest.items() if n}


def test_mix_keeps_every_text_whole(spark):
    texts = [prose(900 + i, 20 + i).replace(" ", "\n", 3) for i in range(60)]
    mixed = mixing.mix(make(spark, texts)).collect()
    assert mixed and all(r["text"] == texts[r["doc_id"]] and r["n_chars"] == len(r["text"]) for r in mixed)


def test_shards_are_even_and_gapless_with_one_text_in_a_third_of_the_rows(spark):
    docs = make(spark, [prose(400 + i, 30) if i % 3 else prose(400, 30) for i in range(1500)])
    rows = sharding.shard_records(docs, shards=5).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() < 0.1 * sizes.mean()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_token_counts_at_every_prefix_match_the_library():
    path = tokenizer_path()
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    for text in ("we'll  go\n\n to  <|endoftext|> x 's  ", "çà et là\t\t12345 $$ \x1c ***", prose(11, 20), ""):
        table = counter.table(text)
        for end in range(len(text) + 1):
            assert counter.at(text, table, end) == len(library.encode(text[:end], add_special_tokens=False).ids)


def test_private_data_spans():
    # Made-up addresses and numbers for the test.
    text = "é a.b@c.example.com 10.0.0.256 10.0.0.25 or 4111 1111 1111 1111 and 4111111111111112, +1 (555) 010-2000, IBAN GB82 WEST 1234 5698 7654 32"
    found = [(private_data.KINDS[k], text[s:e]) for s, k, e, _ in private_data.find_spans(text)]
    assert found == [
        ("email", "a.b@c.example.com"),
        ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-2000"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert private_data.find_spans("id 123-45-6789") == []
    assert len(private_data.find_spans("ssn 123-45-6789")) == 1
    assert private_data.luhn("4111111111111111") and not private_data.luhn("4111111111111112")


def plain_base_spans(text):
    """(kind, start, end) by the defining patterns alone."""
    def digits(m):
        return re.sub("[^0-9]", "", m)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and private_data.luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), n, kind, m.end()) for n, (kind, (p, ok)) in enumerate(rules.items()) for m in re.finditer(p, text) if ok(m[0])]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_private_data_columns_equal_the_defining_patterns(spark):
    rng = random.Random(11)
    pieces = ["@", "a", "B.c", "%d", ".", "-", " ", "1", "25", "0", "+1", "(5", ")", "é", "@x.org", "4111 1111 1111 1111", "10.0.0.2", "555-010-2000", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(3000)] + [None, "", "a@b.c%d@e.f", "1.2.3.4.5.6.7.8", "0" * 30 + "1.1.1.1"]
    for row in private_data.find_private_data(make(spark, texts)).collect():
        want = plain_base_spans(texts[row.doc_id] or "")
        kinds = [w.split(":")[0] for w in want]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [kinds.count(k) for k in ("email", "ip", "card", "phone")]
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[row.doc_id]
        spans = row.spans.split(",") if row.spans else []
        assert [s for s in spans if s.split(":")[0] in ("email", "ip", "card", "phone")] == want
        assert sorted(spans, key=lambda s: int(s.split(":")[1])) == spans


def test_private_data_in_very_long_runs():
    start = time.perf_counter()
    million = 1_000_000
    assert private_data.find_spans("7" * million) == []
    assert private_data.find_spans("x" * million + " @ " + "x" * million) == []
    assert private_data.find_spans("0" * 5_000 + ".1.1.1")[0][2] == 5_006
    assert len(private_data.find_spans("a@b.c 123-45-6789 ssn " * 20_000)) == 40_000
    assert time.perf_counter() - start < 15


def test_secrets_are_long_values_of_a_telling_name():
    # Made-up values for the test.
    text = 'token = "04dbebab91ab85687d33" and password: hunter, api_key=AAAABBBBCCCCDDDD1 token of 04dbebab91ab85687d33'
    found = [text[s:e] for s, k, e, _ in private_data.find_spans(text) if private_data.KINDS[k] == "secret"]
    assert found == ["04dbebab91ab85687d33", "AAAABBBBCCCCDDDD1"]


def test_mix_keeps_columns_of_any_name(spark):
    docs = make(spark, [prose(n, 40) for n in range(60)]).withColumns(
        {c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in ("target", "source_size", "_size", "_key", "row", "_copies", "_source")}
    )
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    given = {tuple(r) for r in docs.collect()}
    assert mixed.count() > 60 and {tuple(r) for r in mixed.collect()} <= given


def test_repeated_runs_go_with_the_blank_lines_inside(spark):
    shared, verse = prose(20, 60), [prose(21 + i, 12) for i in range(6)]
    texts = [
        "\n".join([prose(30, 5), shared, prose(31, 9)]),
        "\n".join([*verse, prose(32, 70)]),
        "\n".join([prose(33, 20), "", *verse[:3], "", *verse[3:], shared]),
        "\n".join([prose(34, 55), verse[0], prose(35, 55)]),
        "\n".join([shared, shared]),
    ]
    got = {r["doc_id"]: (r["lines"], r["earlier_docs"]) for r in line_runs.repeated_lines(make(spark, texts)).collect()}
    assert got == {2: ([2, 3, 4, 5, 6, 7, 8, 9], [0, 1]), 4: ([0, 1], [0])}


def test_ranking_separates_held_out_documents(spark):
    noisy = lambda i: " ".join(w + "$$" * (k % 3 == 0) for k, w in enumerate(prose(600 + i, 60).split()))
    docs = make(spark, [noisy(i) if i % 4 == 0 else prose(600 + i, 60) for i in range(200)])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    scored = ranking.score_documents(docs, labels).join(labels, "doc_id").filter("held_out")
    assert scored.count() > 20
    assert scored.filter("predicted != quality").count() == 0


def test_license_of_nearest_directory(spark):
    rows = [
        (0, "a/LICENSE", "Released under the MIT License."),
        (1, "a/b/c/x.txt", "text"),
        (2, "a/b/LICENSE.md", "Licensed under the Apache License, Version 2.0."),
        (3, "a/b/c/y.txt", "Licensed under CC BY-NC 4.0.\nmore"),
        (4, "a/z.txt", None),
        (5, "other.txt", "we speak of a license here and of nothing else"),
        (6, None, "text"),
    ]
    got = {r["doc_id"]: r["license"] for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {0: "MIT", 1: "Apache-2.0", 2: "Apache-2.0", 3: "CC-BY-NC-4.0", 4: "MIT", 5: None, 6: None}


def test_license_texts_and_headers_are_compared_as_wholes(spark):
    texts = {(name, len(text) > 2000): text for name, text in licenses.license_texts()}
    bsd = next(t for n, t in licenses.license_texts() if n == "BSD-3-Clause").replace("The Regents of the University of California", "2020 A. Writer")
    isc = next(t for n, t in licenses.license_texts() if n == "ISC").replace("ISC License\n", "")
    header = next(t for n, t in licenses.license_texts() if n == "GPL-2.0" and len(t) < 2000)
    comment = "/*\n * tool.c - does things\n *\n" + "".join(f" * {x}".rstrip() + "\n" for x in header.split("\n")) + " */\n\nint main() { return run(); }\n"
    rows = [
        (0, "a/LICENSE", bsd),
        (1, "a/x/y.txt", "text"),
        (2, "b/COPYING", isc),
        (3, "b/z.c", comment),
        (4, "c/COPYING", texts["GPL-2.0", True]),
        (5, "d/x.py", "# Licensed under the GNU General Public\n# License, version 3\n\n" + prose(90, 50)),
        (6, "d/y.py", prose(91, 80)),
    ]
    got = {r["doc_id"]: r["license"] for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {0: "BSD-3-Clause", 1: "BSD-3-Clause", 2: "ISC", 3: "GPL-2.0", 4: "GPL-2.0", 5: "GPL-3.0", 6: None}


def test_license_texts_are_found_anywhere_and_told_apart(spark):
    texts = {(name, len(text) > 900): text for name, text in licenses.license_texts()}
    code = "\n\n".join(f"def f{i}(x):\n    return {prose(i, 9)}" for i in range(200))
    gpl, affero = texts["GPL-3.0", True], texts["AGPL-3.0", True]
    retitled = gpl.replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE", 1)
    cases = [
        ("a/LICENSE", gpl, "GPL-3.0"), ("b/LICENSE", affero, "AGPL-3.0"), ("c/COPYING", retitled, "AGPL-3.0"),
        ("d/x.py", f"{code}\n\n{texts['BSD-3-Clause', True]}\n\n{code}", "BSD-3-Clause"),
        ("e/x.py", f"{code}\n\n{texts['MIT', True]}", "MIT"), ("f/x.py", f"{code}\n\n{texts['AGPL-3.0', False]}\n\n{code}", "AGPL-3.0"),
        ("g/x.py", code + " copyright of nobody", None),
    ]
    df = spark.createDataFrame([(i, path, text) for i, (path, text, _) in enumerate(cases)], "doc_id long, path string, text string")
    got = {r.doc_id: r.license for r in licenses.scan(df).collect()}
    assert got == {i: name for i, (_, _, name) in enumerate(cases)}
