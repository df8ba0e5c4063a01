"""Small invented corpora for the corpus operators."""

from __future__ import annotations

import random

import pytest

KIND = "doc_id long, text string, lang string, source string, n_chars long, size long, key string, _r string"


def prose(seed: int, words: int) -> str:
    """Invented words from syllables, so that different seeds share next to no word."""
    rng = random.Random(seed)
    parts = "ka lo mi ter su ven dra pil ost une gar wi".split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(2, 5))) for _ in range(words))


def make(spark, texts):
    """A documents table with these texts, odd sources and extra columns named like the operators' own."""
    rows = [(i, t, "en", None if i % 3 == 0 else f"s{i % 3}", len(t or ""), 7, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, KIND)


@pytest.fixture(scope="session")
def odd(spark):
    """Null, empty, blank and very long texts, a repeated row, ties, and a null id."""
    texts = [None, "", " \n\t ", prose(1, 30_000), "one", "one", prose(2, 80), prose(2, 80)]
    docs = make(spark, texts)
    return docs.union(docs.filter("doc_id = 6")).union(spark.createDataFrame([(None, prose(3, 60), None, None, None, None, None, None)], KIND))


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], KIND)
