"""Near-duplicate names: exact set-similarity join on character 3-grams.

A name's key is the name trimmed and lower-cased; its grams are the set of its
3-character substrings. Two keys qualify when the Jaccard similarity of their
gram sets reaches the threshold t.

Candidates come from prefix filtering (Bayardo et al., "Scaling up all pairs
similarity search", 2007; Xiao et al., "Efficient similarity joins for
near-duplicate detection", 2008): order grams by global frequency, rarest first;
two sets that must share at least k grams share k of them near the start of both.
Joining on pairs of such grams finds every qualifying pair.

Many more keys share two grams than are similar, and their number grows with the
square of the keys. So each row carries a 64-bit sketch of its key's grams, and
the join itself drops the pairs whose sketches differ in more bits than similar
sets can. Only the few that are left are stored and verified exactly. All
arithmetic on t is done on integers, so no pair is lost to rounding.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclean.session import new_run_dir


def name_key(col: Column) -> Column:
    """Trimmed (whitespace at both ends) and lower-cased."""
    return F.lower(F.regexp_replace(col, r"\A\s+|\s+\z", ""))


def grams(key: Column, q: int = 3) -> Column:
    """The distinct ``q``-character substrings of ``key``; empty when it is shorter than ``q``.

    A zero-width lookahead captures the ``q`` characters at every position, so
    one linear regex pass yields all overlapping substrings.
    """
    subs = F.regexp_extract_all(key, F.lit(f"(?s)(?=(.{{{q}}}))"), 1)
    return F.when(key.isNotNull(), F.array_distinct(subs))


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _gram_sets(keys: DataFrame, q: int, path: str) -> DataFrame:
    """(no, key, n, grams): each key with a number of its own and its ``n`` grams as numbers, rarest first."""
    numbered = _saved(keys.select(F.monotonically_increasing_id().alias("no"), "key"), f"{path}/keys")
    tokens = numbered.select("no", F.explode(grams(F.col("key"), q)).alias("gram"))
    # Numbers given after a global sort rise with the frequency; they are saved, so they never change.
    ranks = tokens.groupBy("gram").count().orderBy("count", "gram")
    ranks = _saved(ranks.select("gram", F.monotonically_increasing_id().alias("rank")), f"{path}/ranks")
    sets = tokens.join(ranks, "gram").groupBy("no").agg(F.sort_array(F.collect_list("rank")).alias("grams"))
    return _saved(numbered.join(sets, "no").select("no", "key", F.size("grams").alias("n"), "grams"), f"{path}/sets")


def _signatures(sets: DataFrame, num: int, den: int) -> DataFrame:
    """(signature, place, no, n, sketch): pairs of grams near the start of each set, the later one at ``place``.

    Sets so small that one shared gram can be enough also get a signature for each gram alone.
    """
    sketch = F.expr("aggregate(grams, 0L, (bits, g) -> bits ^ shiftleft(1L, cast(pmod(xxhash64(g), 64) as int)))")
    prefix = F.slice("grams", F.lit(1), F.expr(f"n - (n * {num} + {den} - 1) div {den} + 2"))
    rows = sets.select("no", "n", sketch.alias("sketch"), "grams", prefix.alias("_g"))
    combos = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("_g") - 1),
        lambda i: F.transform(
            F.sequence(i + 1, F.size("_g")),
            lambda j: F.struct(F.xxhash64(F.element_at("_g", i), F.element_at("_g", j)).alias("signature"), j.alias("place")),
        ),
    ))
    two = rows.filter(F.size("_g") >= 2).select("no", "n", "sketch", F.inline(combos))
    one = rows.filter(F.col("n") <= den // num).select("no", "n", "sketch", F.posexplode("grams").alias("_at", "_gram"))
    # As if an earlier gram had been shared too: the bound on what is left then holds for both kinds.
    one = one.select("no", "n", "sketch", F.xxhash64("_gram").alias("signature"), (F.col("_at") + 2).alias("place"))
    return two.unionByName(one)


def _candidates(sets: DataFrame, num: int, den: int) -> DataFrame:
    """(a, b): each pair of sets whose Jaccard similarity t = num / den or more cannot be ruled out, once.

    Sets of sizes n >= m with Jaccard >= t share at least t n grams and at least
    t (n + m) / (1 + t). So two shared grams lie among the first n - ceil(t n) + 2 of the
    larger and the first m - ceil(2 t m / (1 + t)) + 2 of the smaller one, and at most
    (n + m) (1 - t) / (1 + t) grams are in one of them only. A gram in one set only
    changes one bit of its sketch.
    """
    rows = _signatures(sets, num, den)
    larger = rows.select("signature", *[F.col(c).alias(f"{c}_a") for c in ("no", "n", "place", "sketch")])
    smaller = rows.filter(f"place <= n - (2 * n * {num} + {num + den} - 1) div {num + den} + 2")
    smaller = smaller.select("signature", *[F.col(c).alias(f"{c}_b") for c in ("no", "n", "place", "sketch")])
    # Every other shared gram lies after the first two shared ones, so a qualifying pair passes at those.
    possible = F.expr(f"""
        (n_b < n_a OR n_b = n_a AND no_b < no_a) AND n_b * {den} >= n_a * {num}
        AND (2 + least(n_a - place_a, n_b - place_b)) * {num + den} >= (n_a + n_b) * {num}
        AND bit_count(sketch_a ^ sketch_b) * {num + den} <= (n_a + n_b) * {den - num}
    """)
    pairs = larger.join(smaller, "signature").filter(possible)
    return pairs.select(F.col("no_a").alias("a"), F.col("no_b").alias("b")).distinct()


def _similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b, similarity): numbers of the sets whose Jaccard similarity is at least ``threshold``, each pair once."""
    t = Fraction(threshold).limit_denominator(1000)
    num, den = t.numerator, t.denominator
    pairs = _candidates(sets, num, den)
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("no").alias(end), F.col("n").alias(f"_n{end}"), F.col("grams").alias(f"_g{end}")), end)
    pairs = pairs.select("a", "b", F.size(F.array_intersect("_ga", "_gb")).alias("_both"), (F.col("_na") + F.col("_nb")).alias("_sum"))
    union = F.col("_sum") - F.col("_both")
    return pairs.filter(F.col("_both") * den >= union * num).select("a", "b", (F.col("_both") / union).alias("similarity"))


def similar_keys(keys: DataFrame, threshold: float = 0.8, q: int = 3) -> DataFrame:
    """(key_a, key_b, similarity) with key_a < key_b and Jaccard >= ``threshold``.

    ``keys`` has one column, ``key``, holding distinct values.
    """
    sets = _gram_sets(keys, q, new_run_dir(keys.sparkSession, "similar_keys"))
    pairs = _similar_sets(sets, threshold)
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("no").alias(end), F.col("key").alias(f"_{end}")), end)
    return pairs.select(F.least("_a", "_b").alias("key_a"), F.greatest("_a", "_b").alias("key_b"), "similarity")


def near_duplicate_names(contacts: DataFrame, column: str = "name", threshold: float = 0.8,
                         q: int = 3) -> DataFrame:
    """(id_a, id_b, similarity): pairs of distinct ids whose name keys differ yet are similar."""
    path = new_run_dir(contacts.sparkSession, "near_duplicate_names")
    ids = contacts.select("id", name_key(F.col(column)).alias("key")).distinct()
    sets = _gram_sets(ids.select("key").distinct(), q, path)
    members = _saved(ids.join(sets.select("no", "key"), "key").select("id", "no"), f"{path}/members")
    pairs = _similar_sets(sets, threshold)
    for end in ("a", "b"):
        pairs = pairs.join(members.select(F.col("no").alias(end), F.col("id").alias(f"_{end}")), end)
    return pairs.select(F.least("_a", "_b").alias("id_a"), F.greatest("_a", "_b").alias("id_b"), "similarity")
