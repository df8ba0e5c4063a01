"""What was added, removed or changed between two states of a table.

Each state's rows are summed up into checksums of key buckets. Only the rows of buckets
whose checksums differ are matched, so comparing a large table with a copy of it that
has few differences moves next to no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclean.functions.missing import is_missing

BUCKETS = 65_536

ACCOUNTS_DIFF_SQL = """
WITH old AS (SELECT id, CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance, currency FROM accounts),
new AS (
  SELECT account_id AS id, CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance, currency FROM account_versions
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, version_id DESC) = 1)
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.balance AS old_balance, n.balance AS new_balance, o.currency AS old_currency, n.currency AS new_currency
FROM old o FULL JOIN new n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.balance IS DISTINCT FROM n.balance OR o.currency IS DISTINCT FROM n.currency
"""


def latest_state(versions: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: ``columns`` of its last version by ``order``."""
    last = versions.groupBy(key).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"))
    return last.select(key, "_last.*")


def _checksums(state: DataFrame, values: Column, side: str) -> DataFrame:
    sums = [F.count(F.lit(1)).alias("rows"), *[F.bit_xor(F.xxhash64("_key", values, F.lit(seed))).alias(f"sum{seed}") for seed in (0, 1)]]
    return state.groupBy("_bucket").agg(F.struct(*sums).alias(side))


def differences(old: DataFrame, new: DataFrame, columns: Sequence[str], key: str = "id", buckets: int = BUCKETS) -> DataFrame:
    """(key, change, old_..., new_...) for every key whose ``columns`` differ; each key occurs once in a state.

    change is 'added', 'removed' or 'changed'. Missing values equal each other and are
    returned as null; text is compared exactly. A difference could only be overlooked if
    two 64-bit checksums of its bucket agreed by chance.
    """
    sides = []
    for df, side in ((old, "old"), (new, "new")):
        values = F.struct(*[F.when(~is_missing(df, c), F.col(c)).alias(c) for c in columns])
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        sides.append(df.select(F.col(key).alias("_key"), values.alias(side), bucket.alias("_bucket")))
    sums = [_checksums(df, F.col(side), side) for df, side in zip(sides, ("old", "new"), strict=True)]
    differing = sums[0].join(sums[1], "_bucket", "full").filter(~F.col("old").eqNullSafe(F.col("new"))).select("_bucket")
    before, after = (df.join(differing, "_bucket", "left_semi").drop("_bucket") for df in sides)
    both = before.join(after, "_key", "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        F.col("_key").alias(key), change.alias("change"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in columns for side in ("old", "new")],
    )
