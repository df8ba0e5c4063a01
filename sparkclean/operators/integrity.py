"""Referential integrity: child rows whose foreign key has no parent.

Row-level results use semi and anti joins; Spark picks a broadcast when the
parent's measured size is under the broadcast threshold and a sort-merge join
otherwise, and adaptive execution splits a child partition that one hot key
makes too large. Counts pre-aggregate the child by key first, so the join sees
one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclean.functions.missing import require_columns

FIND_ORPHANS_SQL = """
SELECT order_id, customer_id FROM purchases p
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.customer_id)
"""

REMOVE_ORPHANS_SQL = """
SELECT * FROM purchases p WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.customer_id)
"""


def _parent_keys(parent: DataFrame, pk: str) -> DataFrame:
    return parent.select(F.col(pk).alias("_pk"))


def find_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose ``fk`` is null or matches no parent ``pk``; repeated rows each appear."""
    require_columns(child, [fk])
    require_columns(parent, [pk])
    return child.join(_parent_keys(parent, pk), F.col(fk) == F.col("_pk"), "left_anti")


def remove_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose ``fk`` matches a parent ``pk``; a repeated parent key does not repeat rows."""
    require_columns(child, [fk])
    require_columns(parent, [pk])
    return child.join(_parent_keys(parent, pk), F.col(fk) == F.col("_pk"), "left_semi")


def flag_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, flag: str = "is_orphan") -> DataFrame:
    """Every child row with boolean ``flag``: true when ``fk`` is null or has no parent.

    The parent's distinct keys are grouped by key and hash. That grouping does not
    partition them for the join, so they are shuffled once more, and adaptive
    execution can split the child rows of a hot key (it cannot where an
    aggregate feeds the join directly).
    """
    require_columns(child, [fk])
    keys = _parent_keys(parent, pk).groupBy("_pk", F.xxhash64("_pk").alias("_hash")).agg(F.lit(True).alias("_found"))
    keys = keys.drop("_hash")
    return (
        child.join(keys, F.col(fk) == F.col("_pk"), "left")
        .withColumn(flag, F.col("_found").isNull())
        .drop("_pk", "_found")
    )


def count_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row, ``orphans``: child rows without a parent, counted per key before the join."""
    per_key = child.groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias("_n"))
    missing = per_key.join(_parent_keys(parent, pk), F.col("_fk") == F.col("_pk"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans"))
