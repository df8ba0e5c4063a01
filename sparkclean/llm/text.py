"""Column expressions over whole texts: words, word counts and a let-binding for lambdas.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, and only where the result is needed."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def spaced(text: Column) -> Column:
    """``text`` with every white-space character that parts words replaced by a blank; empty for null."""
    out = F.coalesce(text, F.lit(""))
    for c in SPACES[1:]:
        out = F.replace(out, F.lit(c), F.lit(" "))
    return out


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array where there is none."""
    return F.array_remove(F.split(spaced(text), " "), "")


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as a long; 0 for a null text."""
    return F.size(words(text)).cast("long")


def share_of(text: Column, pattern: str) -> Column:
    """Share of the code points of ``text`` that match the one-character ``pattern``; 0 for an empty text."""
    total = F.length(text)
    return F.when(total > 0, 1 - F.length(F.regexp_replace(text, pattern, "")) / total).otherwise(0.0)


def without_ids(docs: DataFrame, ids: DataFrame, path: str) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``ids``; columns as they came.

    The ids are written to the new folder ``path`` first. Spark then knows their size and, where they are
    few, sends them to the documents instead of shuffling all texts.
    """
    ids.write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), "doc_id", "left_anti").select(*docs.columns)
