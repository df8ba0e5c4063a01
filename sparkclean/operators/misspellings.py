"""Misspelt values of category columns, such as 'Suport', and the frequent value each was meant to be.

Two values that are one edit apart become equal when at most one character of each is
removed. So every value is listed under itself and under each form with one
character removed, and only values that meet there are compared. How many can meet is
bounded by their length and alphabet, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclean.operators.graph import follow_pointers
from sparkclean.operators.spellings import count_values, rewrite_spellings
from sparkclean.session import work_root

#: A value is only taken for a misspelling of one with at least this many times its rows.
RATIO = 10
#: Shorter values take no part: one edit turns too many of them into another.
MIN_LENGTH = 5


def _without(value: Column, position: Column) -> Column:
    """``value`` without the character at ``position`` (from 1)."""
    return F.concat(F.substring(value, F.lit(1), position - 1), F.substring(value, position + 1, F.length(value)))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether adding, removing or replacing a character or exchanging two neighbours turns ``a`` into ``b``."""
    def exchanged(i: Column) -> Column:
        pair = F.concat(F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)))
        return F.concat(F.substring(a, F.lit(1), i - 1), pair, F.substring(a, i + 2, F.length(a)))

    edits = F.levenshtein(a, b)
    neighbours = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: exchanged(i) == b)
    return (edits == 1) | ((edits == 2) & (F.length(a) == F.length(b)) & neighbours)


def find_misspellings(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]], ratio: int = RATIO,
                      min_length: int = MIN_LENGTH) -> DataFrame:
    """(table_name, column_name, value, row_count, corrected) for every distinct value of ``columns``.

    A value is a misspelling of one that is one edit away and has at least ``ratio`` times
    its rows. Of several, the one with the most rows is meant, then the first by code
    point. If that is a misspelling too, its own correction counts. Any other value is its
    own correction. Case and blanks count; nulls are left out.
    """
    counted = count_values(tables, columns, "value")
    work_root(counted.sparkSession)
    counted = counted.checkpoint()
    place = ["table_name", "column_name"]
    long = counted.filter(F.char_length("value") >= min_length)
    forms = F.transform(F.sequence(F.lit(1), F.length("value")), lambda i: _without(F.col("value"), i))
    forms = F.array_distinct(F.array_append(forms, F.col("value")))
    rare = long.select(*place, F.col("value").alias("a"), F.col("row_count").alias("_a"), F.explode(forms).alias("form"))
    meant = long.filter(F.col("row_count") >= ratio)
    meant = meant.select(*place, F.col("value").alias("b"), F.col("row_count").alias("_b"), F.explode(forms).alias("form"))
    pairs = rare.join(meant, [*place, "form"]).filter(F.col("_b") >= ratio * F.col("_a"))
    pairs = pairs.filter(one_edit_apart(F.col("a"), F.col("b")))
    best = pairs.groupBy(*place, "a").agg(F.min(F.struct(-F.col("_b"), F.col("b").alias("value")))["value"].alias("b"))
    steps = best.select(F.struct(*place, F.col("a").alias("value")).alias("src"), F.struct(*place, F.col("b").alias("value")).alias("dst"))
    ends = follow_pointers(steps).select("src.*", F.col("root.value").alias("_end"))
    return counted.join(ends, [*place, "value"], "left").select(
        *place, "value", "row_count", F.coalesce("_end", "value").alias("corrected")
    )


def correct_tables(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]], path: str) -> DataFrame:
    """Write the values found and each table with its misspellings corrected below the new folder ``path``."""
    find_misspellings(tables, columns).write.parquet(f"{path}/values")
    found = next(iter(tables.values())).sparkSession.read.parquet(f"{path}/values")
    changes = found.withColumnsRenamed({"value": "spelling", "corrected": "canonical"})
    for name, table in tables.items():
        rewrite_spellings(table, name, columns[name], changes).write.parquet(f"{path}/{name}")
    return found
