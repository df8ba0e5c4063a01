"""Deduplication and duplicate flags.

"Keep the first row" means the row with the smallest key: every keep-first
operator is a hash aggregate of ``min(struct(key, ...))`` per group, so each
task pre-aggregates its rows before the shuffle and a group holding a third of
the table still leaves every task with one row per group. Rows that repeat a
key are identical copies, so the minimum is well defined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclean.functions.missing import require_columns

CONTACT_IGNORE = ("id", "received_at")

DEDUP_EXACT_SQL = """
SELECT c.* FROM contacts c
JOIN (SELECT name, email, join_date, phone, score, min(id) AS id FROM contacts
      GROUP BY name, email, join_date, phone, score) g
  ON c.id = g.id AND c.name IS NOT DISTINCT FROM g.name AND c.email IS NOT DISTINCT FROM g.email
 AND c.join_date IS NOT DISTINCT FROM g.join_date AND c.phone IS NOT DISTINCT FROM g.phone
 AND c.score IS NOT DISTINCT FROM g.score
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY c.received_at) = 1
"""

DEDUP_CASEFOLD_SQL = """
SELECT * FROM contacts
QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY id, received_at) = 1
"""

DEDUP_PURCHASES_SQL = """
SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at) = 1
"""

MARK_DUPLICATES_SQL = """
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY id) AS copy_no FROM contacts)
SELECT id,
       row_number() OVER (PARTITION BY name, email, join_date, phone, score ORDER BY id, copy_no) > 1
         AS is_exact_duplicate,
       row_number() OVER (PARTITION BY lower(email) ORDER BY id, copy_no) > 1 AS is_near_duplicate
FROM numbered
"""


def _keep_first(df: DataFrame, group: Sequence[Column], order_by: str) -> DataFrame:
    others = [c for c in df.columns if c != order_by]
    best = F.min(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(*group).agg(best).select(*[F.col("_best")[c].alias(c) for c in df.columns])


def dedup_exact(df: DataFrame, ignore: Sequence[str] = CONTACT_IGNORE, order_by: str = "id") -> DataFrame:
    """Keep the row with the smallest ``order_by`` among rows equal on every column but ``ignore``.

    Nulls equal nulls and NaN equals NaN, as in any Spark grouping.
    """
    require_columns(df, [order_by])
    content = [c for c in df.columns if c not in ignore and c != order_by]
    if not content:
        raise ValueError("every column is ignored; nothing to compare")
    others = [c for c in df.columns if c not in content and c != order_by]
    first = df.groupBy(*content).agg(F.min(F.struct(order_by, *others)).alias("_first"))
    return first.select("*", "_first.*").select(*df.columns)


def dedup_casefold(df: DataFrame, match_col: str = "email", order_by: str = "id") -> DataFrame:
    """Keep the row with the smallest ``order_by`` per lower-cased ``match_col``, casing unchanged.

    Values are not trimmed; all null values form one group.
    """
    require_columns(df, [match_col, order_by])
    return _keep_first(df, [F.lower(F.col(match_col))], order_by)


def dedup_on_key(df: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per ``key``, for tables whose rows repeating a key are identical copies."""
    return _keep_first(df, [F.col(key)], key)


def mark_duplicates(df: DataFrame, key: str = "id", ignore: Sequence[str] = CONTACT_IGNORE,
                    match_col: str = "email") -> DataFrame:
    """``key``, ``is_exact_duplicate``, ``is_near_duplicate`` for every input row, copies included.

    A row is not a duplicate only when it is the first (smallest ``key``) of its
    group: by every column but ``ignore`` for the exact flag, by lower-cased
    ``match_col`` for the near flag. Of several identical copies of that first
    row, exactly one is unflagged.

    Plan: copies are first collapsed to one row per key with their count; the
    smallest key per group comes from two partial aggregates; the flags come from
    joining each distinct row with its two group minima (joins on group keys,
    which adaptive execution splits when one group is hot); the copies are then
    restored with ``explode``.
    """
    require_columns(df, [key, match_col])
    content = [c for c in df.columns if c not in ignore and c != key]
    distinct_rows = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min(F.struct(*[F.col(c) for c in df.columns if c != key])).alias("_row"),
    ).select(key, "_copies", *[F.col("_row")[c].alias(c) for c in df.columns if c != key])
    distinct_rows = distinct_rows.withColumn("_match", F.lower(F.col(match_col)))

    exact_first = distinct_rows.groupBy(*content).agg(F.min(key).alias("_exact_first"))
    near_first = distinct_rows.groupBy("_match").agg(F.min(key).alias("_near_first"))

    r = distinct_rows.alias("r")
    e = exact_first.alias("e")
    n = near_first.alias("n")
    exact_cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}")) for c in content]
    joined = (
        r.join(e, exact_cond, "inner")
        .join(n, F.col("r._match").eqNullSafe(F.col("n._match")), "inner")
        .select(
            F.col(f"r.{key}").alias(key),
            F.col("r._copies").alias("_copies"),
            (F.col(f"r.{key}") == F.col("e._exact_first")).alias("_exact_head"),
            (F.col(f"r.{key}") == F.col("n._near_first")).alias("_near_head"),
        )
    )
    copy_no = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy_no")
    return joined.select(key, "_exact_head", "_near_head", copy_no).select(
        key,
        (~(F.col("_exact_head") & (F.col("_copy_no") == 1))).alias("is_exact_duplicate"),
        (~(F.col("_near_head") & (F.col("_copy_no") == 1))).alias("is_near_duplicate"),
    )
