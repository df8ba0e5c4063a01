"""Quality rules as a short-circuit cascade, in built-in expressions only.

A rule is a condition on the text that rejects a document. Which rules reject
does not depend on their order, so the order is free: each rule's cost and
share of rejected documents are measured on a sample, and the rules run in the
order of documents rejected per second. A document that one rule rejects is
not shown to the next.

Empty and null texts have no words, so the length rule rejects them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclean.llm.text import SPACES, let, share_of, spaced, word_count, words
from sparkclean.session import new_run_dir

MIN_WORDS = 50
SAMPLE_ROWS = 2000

Rule = Callable[[Column], Column]


def word_chars(text: Column) -> Column:
    """Code points of ``text`` that belong to words."""
    return F.length(F.replace(spaced(text), F.lit(" "), F.lit(""))).cast("long")


def symbol_count(text: Column) -> Column:
    """Number of the markup and filler characters ``# * $ % & | < >``."""
    return (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    return let(
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != ""),
        lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    )


def repeated_words(tokens: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more, the first included.

    Windows are compared by hash: each is packed with its position into one
    long (as many low bits as the positions need), the longs are sorted, and
    neighbours with equal hash bits are repeats.
    """

    def hashes(w: Column) -> Column:
        return F.transform(
            F.slice(w, F.lit(1), F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
        )

    def starts(h: Column, bits: Column) -> Column:
        """First positions of the windows whose hash occurs again."""
        shifted = F.transform(h, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long")))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        pairs = let(
            F.sort_array(shifted),
            lambda s: F.zip_with(
                F.slice(s, F.lit(1), F.size(s) - 1),
                F.slice(s, F.lit(2), F.size(s) - 1),
                lambda x, y: F.when(
                    F.call_function("shiftrightunsigned", x.bitwiseXOR(y), bits) == 0, F.array(x, y)
                ),
            ),
        )
        return F.transform(F.array_distinct(F.flatten(F.array_compact(pairs))), lambda x: x.bitwiseAND(mask))

    def covered(h: Column) -> Column:
        found = let(F.length(F.bin(F.size(h).cast("long"))), lambda bits: starts(h, bits))
        reach = F.transform(found, lambda p: F.array(p, p + 1, p + 2))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(F.size(F.array_distinct(F.flatten(reach))))

    return let(tokens, lambda w: F.when(F.size(w) < 4, 0).otherwise(let(hashes(w), covered))).cast("long")


#: Conditions on a non-null text that reject it, beside the length rule and the repetition rule.
STYLE_RULES: dict[str, Rule] = {
    "symbols": lambda t: symbol_count(t) * 4 > word_count(t),
    "capitals": lambda t: share_of(t, r"\p{Lu}") > 0.4,
    "exclamations": lambda t: (F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit("")))) * 4 > word_count(t),
    "repeated_lines": lambda t: repeated_lines(t) * 2 > F.size(F.split(t, "\n")),
    "few_letters": lambda t: share_of(t, r"\p{L}") < 0.5,
}


def too_short(text: Column) -> Column:
    """True for fewer than 50 words."""
    return word_count(text) < MIN_WORDS


def too_repetitive(text: Column) -> Column:
    """True where over half the words lie in repeated three-word windows."""
    return let(words(text), lambda w: 100 * repeated_words(w) > 50 * F.size(w))


ALL_RULES: dict[str, Rule] = {"short": too_short, "repetitive": too_repetitive, **STYLE_RULES}


def order_by_yield(docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules``, those first that reject most documents per second on a sample of about ``sample_rows``.

    The sample sets the order only; it has no part in which documents a rule rejects.
    """
    spark = docs.sparkSession
    share = min(1.0, sample_rows / max(1, docs.count()))
    path = new_run_dir(spark, "rule_sample")
    docs.select(F.coalesce("text", F.lit("")).alias("text")).sample(share, seed=1).write.parquet(path)
    sample = spark.read.parquet(path)

    def measured(condition: Column) -> tuple[int, float]:
        start = time.perf_counter()
        hits = sample.agg(F.count_if(condition)).first()[0]
        return hits, time.perf_counter() - start

    idle = min(measured(F.length("text") < 0)[1] for _ in range(2))
    gain = {}
    for name, rule in rules.items():
        hits, seconds = measured(rule(F.col("text")))
        gain[name] = hits / max(seconds - idle, 1e-3)
    return sorted(gain, key=lambda name: -gain[name])


def rejecting_rule(text: Column, rules: Mapping[str, Rule], order: Sequence[str]) -> Column:
    """Name of the first rule in ``order`` that rejects ``text``; null where none does. Later rules are not evaluated."""
    t = F.coalesce(text, F.lit(""))
    cascade = F
    for name in order:
        cascade = cascade.when(rules[name](t), F.lit(name))
    return cascade


def keep_good(docs: DataFrame, rules: Mapping[str, Rule] = ALL_RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with the columns they came with."""
    return docs.filter(rejecting_rule(F.col("text"), rules, order_by_yield(docs, rules)).isNull())


def judge(docs: DataFrame, rules: Mapping[str, Rule] = STYLE_RULES) -> DataFrame:
    """Measures and verdict for every row of ``docs``: word counts, symbols, repetition, ``base_failed`` and ``kept``.

    Short or repetitive documents fail at once; the others are kept unless a
    rule of the cascade rejects them.
    """
    t = F.coalesce("text", F.lit(""))
    measures = docs.select(
        "doc_id",
        t.alias("text"),
        let(words(t), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("again"))).alias("w"),
    ).select(
        "doc_id",
        "text",
        F.col("w.n").alias("n_words"),
        word_chars(F.col("text")).alias("word_chars"),
        symbol_count(F.col("text")).alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        F.col("w.again").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = rejecting_rule(F.col("text"), rules, order_by_yield(docs, rules)).isNull()
    return measures.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(good).alias("kept"),
    )
