"""Takes chosen changes of a cleanup back, from its change log, the cleaned table and the raw one.

Nothing of the cleanup runs again. A changed cell gets the value in the log, and a removed
record comes back from the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparkclean.functions.missing import column_type


def _asked(columns: list[str]) -> list[Column]:
    """For each column, whether any request of a group names it, or names none and so means all."""
    return [F.coalesce(F.max(F.col("column_name").isNull() | (F.col("column_name") == c)), F.lit(False)).alias(c) for c in columns]


def undo_changes(raw: DataFrame, cleaned: DataFrame, log: DataFrame, requests: DataFrame, key: str = "id") -> DataFrame:
    """``cleaned`` with the changes that ``requests`` choose taken back, in the columns and types of ``raw``.

    ``log`` has one entry per changed cell (``key``, column_name, old_text, old_number) and one
    per removed record, which names the ``key`` column. A request (``key``, column_name) chooses
    the entries of that record and column; null stands for all records or all columns.
    Requests without an entry, and repeated ones, change nothing.
    """
    columns = list(raw.columns)
    everywhere = requests.filter(F.col(key).isNull()).agg(*_asked(columns)).first()
    asked = requests.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_asked")).agg(F.struct(*_asked(columns)).alias("asked"))
    old = {c: F.col("old_text") if isinstance(column_type(raw, c), StringType) else F.col("old_number") for c in columns}
    entries = [F.max(F.when(F.col("column_name") == c, F.struct(old[c].alias("value")))).alias(c) for c in columns]
    entries = log.groupBy(F.col(key).alias("_key")).agg(F.struct(*entries).alias("entry"))
    entries = entries.join(asked, F.col("_key") == F.col("_asked"), "left")
    chosen = {c: F.lit(everywhere[c]) | F.coalesce(F.col(f"asked.{c}"), F.lit(False)) for c in columns}
    undone = entries.select("_key", F.struct(*[F.when(chosen[c], F.col(f"entry.{c}")).alias(c) for c in columns]).alias("undone"))

    def restored(c: str) -> Column:
        kind, change = column_type(raw, c), F.col(f"undone.{c}")
        return F.when(change.isNotNull(), change["value"].cast(kind)).otherwise(F.col(c).cast(kind)).alias(c)

    plain = {"timestamp_ntz", "timestamp", "date"}
    kept = cleaned.join(undone, F.col(key) == F.col("_key"), "left").select(
        *[F.col(c) if c == key or column_type(raw, c).typeName() in plain else restored(c) for c in columns]
    )
    returned = undone.filter(F.col(f"undone.{key}").isNotNull()).select(F.col("_key").alias(key))
    return kept.unionByName(raw.join(returned, key, "left_semi"))
