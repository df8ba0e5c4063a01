"""Keyed edits: value fixes for accounts and merge requests for contacts.

Fixes: per (account, column) the latest fix wins (ties to the larger fix id).
The winner is a ``max(struct(issued_at, fix_id, value))`` aggregate per account,
so each task pre-aggregates and a hot account costs no more than any other;
the result joins the accounts table once on its unique key.

Merges: an approved request drops one record and keeps the other. Requests are
checked against the input; requests on a directed cycle are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclean.functions.missing import column_type, is_missing
from sparkclean.operators.dedup import dedup_on_key
from sparkclean.operators.graph import connected_components, edges_on_cycles, follow_pointers
from sparkclean.session import work_root

FIX_COLUMNS = ("age", "balance")

APPLY_ACCOUNT_FIXES_SQL = """
WITH valid AS (
  SELECT f.* FROM account_fixes f
  WHERE f.column_name IN ('age', 'balance') AND EXISTS (SELECT 1 FROM accounts a WHERE a.id = f.account_id)),
win AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY account_id, column_name ORDER BY issued_at DESC, fix_id DESC) = 1)
SELECT a.id, a.name,
       CASE WHEN wa.account_id IS NOT NULL THEN wa.new_value ELSE a.age END AS age,
       a.country, a.currency,
       CASE WHEN wb.account_id IS NOT NULL THEN wb.new_value ELSE a.balance END AS balance,
       a.updated_at
FROM accounts a
LEFT JOIN win wa ON wa.account_id = a.id AND wa.column_name = 'age'
LEFT JOIN win wb ON wb.account_id = a.id AND wb.column_name = 'balance'
"""

APPLY_MERGE_REQUESTS_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT id FROM contacts),
app AS (
  SELECT * FROM merge_requests
  WHERE verdict = 'approved' AND keep_id <> drop_id
    AND keep_id IN (SELECT id FROM ids) AND drop_id IN (SELECT id FROM ids)),
reach(src, dst) AS (
  SELECT drop_id, keep_id FROM app
  UNION
  SELECT r.src, a.keep_id FROM reach r JOIN app a ON a.drop_id = r.dst),
applied AS (
  SELECT * FROM app a WHERE NOT EXISTS (SELECT 1 FROM reach r WHERE r.src = a.keep_id AND r.dst = a.drop_id))
SELECT * FROM contacts WHERE id NOT IN (SELECT drop_id FROM applied)
"""

MERGE_CHAIN_SURVIVORS_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT id FROM contacts),
applying AS (
  SELECT r.* FROM merge_requests r
  WHERE r.verdict = 'approved' AND r.keep_id <> r.drop_id
    AND r.keep_id IN (SELECT id FROM ids) AND r.drop_id IN (SELECT id FROM ids)),
ptr AS (
  SELECT drop_id, keep_id FROM applying
  QUALIFY row_number() OVER (PARTITION BY drop_id ORDER BY requested_at DESC, request_id DESC) = 1),
walk(drop_id, node, hops) AS (
  SELECT drop_id, keep_id, 1 FROM ptr
  UNION ALL
  SELECT w.drop_id, p.keep_id, w.hops + 1 FROM walk w JOIN ptr p ON p.drop_id = w.node
  WHERE w.hops <= (SELECT count(*) FROM ptr))
SELECT p.drop_id,
       e.node AS survivor_id,
       CAST(e.hops AS INTEGER) AS hops
FROM ptr p
LEFT JOIN (SELECT * FROM walk WHERE node NOT IN (SELECT drop_id FROM ptr)) e ON e.drop_id = p.drop_id
"""


GOLDEN_CONTACTS_SQL = f"""
WITH once AS (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY id) = 1),
folded AS (
  SELECT s.survivor_id, c.* FROM ({MERGE_CHAIN_SURVIVORS_SQL}) s JOIN once c ON c.id = s.drop_id
  WHERE s.survivor_id IS NOT NULL),
gaps AS (
  SELECT survivor_id, count(*) AS merged_count,
         max(struct_pack(a := received_at, b := id, v := email)) FILTER (WHERE email IS NOT NULL) AS e,
         max(struct_pack(a := received_at, b := id, v := join_date)) FILTER (WHERE join_date IS NOT NULL) AS j,
         max(struct_pack(a := received_at, b := id, v := phone)) FILTER (WHERE phone IS NOT NULL) AS p,
         max(struct_pack(a := received_at, b := id, v := score))
           FILTER (WHERE score IS NOT NULL AND NOT isnan(score)) AS s
  FROM folded GROUP BY survivor_id)
SELECT c.id, c.name, coalesce(c.email, g.e.v) AS email, coalesce(c.join_date, g.j.v) AS join_date,
       coalesce(c.phone, g.p.v) AS phone,
       coalesce(CASE WHEN isnan(c.score) THEN NULL ELSE c.score END, g.s.v) AS score, c.received_at,
       coalesce(g.merged_count, 0) AS merged_count
FROM once c LEFT JOIN gaps g ON g.survivor_id = c.id
WHERE c.id NOT IN (SELECT id FROM folded)
"""


def _winning_fixes(fixes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per account_id with a struct column per fixed column (null when not fixed)."""
    aggs = [
        F.max(
            F.when(
                F.col("column_name") == c,
                F.struct(F.col("issued_at"), F.col("fix_id"), F.col("new_value").alias("value")),
            )
        ).alias(f"_fix_{c}")
        for c in columns
    ]
    return fixes.groupBy("account_id").agg(*aggs)


def split_fixes(accounts: DataFrame, fixes: DataFrame, columns: Sequence[str] = FIX_COLUMNS,
                key: str = "id") -> tuple[DataFrame, DataFrame]:
    """(valid fixes, rejected fixes with ``reason``).

    A fix is valid when ``column_name`` is exactly one of ``columns`` and its
    account exists. Reasons: 'unknown_column', then 'unknown_account'.
    """
    for c in columns:
        column_type(accounts, c)
    known = accounts.select(F.col(key).alias("_acc")).distinct().withColumn("_known", F.lit(True))
    marked = fixes.join(known, F.col("account_id") == F.col("_acc"), "left")
    reason = (
        F.when(~F.col("column_name").isin(*columns), F.lit("unknown_column"))
        .when(F.col("_known").isNull(), F.lit("unknown_account"))
    )
    marked = marked.withColumn("reason", reason).drop("_acc", "_known")
    return marked.filter(F.col("reason").isNull()).drop("reason"), marked.filter(F.col("reason").isNotNull())


def apply_fixes(accounts: DataFrame, fixes: DataFrame, columns: Sequence[str] = FIX_COLUMNS,
                key: str = "id", whole: Sequence[str] = ()) -> DataFrame:
    """Set each fixed column to its winning value (nulls included); columns in ``whole`` are truncated."""
    winners = _winning_fixes(fixes, columns)
    joined = accounts.join(winners, F.col(key) == F.col("account_id"), "left")
    updates = {}
    for c in columns:
        fix = F.col(f"_fix_{c}")
        value = fix["value"]
        if c in whole:
            value = F.when(~F.isnan(value), value.try_cast("bigint"))
        updates[c] = F.when(fix.isNotNull(), value.cast(column_type(accounts, c))).otherwise(F.col(c))
    return joined.withColumns(updates).select(*accounts.columns)


def apply_account_fixes(accounts: DataFrame, fixes: DataFrame,
                        columns: Sequence[str] = FIX_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(updated accounts, rejected fixes). Applying the same fixes twice changes nothing."""
    _, rejected = split_fixes(accounts, fixes, columns)
    return apply_fixes(accounts, fixes, columns), rejected


def _contact_ids(contacts: DataFrame) -> DataFrame:
    return contacts.select("id").distinct()


def check_merge_requests(contacts: DataFrame, requests: DataFrame) -> DataFrame:
    """Approved requests with ``reason`` null when they apply to the input, else why not.

    Reasons: 'self_pair', 'unknown_keep', 'unknown_drop'.
    """
    ids = _contact_ids(contacts)
    approved = requests.filter(F.col("verdict") == "approved")
    keep = ids.select(F.col("id").alias("_k"), F.lit(True).alias("_kf"))
    drop = ids.select(F.col("id").alias("_d"), F.lit(True).alias("_df"))
    marked = approved.join(keep, F.col("keep_id") == F.col("_k"), "left").join(
        drop, F.col("drop_id") == F.col("_d"), "left"
    )
    reason = (
        F.when(F.col("keep_id") == F.col("drop_id"), F.lit("self_pair"))
        .when(F.col("_kf").isNull(), F.lit("unknown_keep"))
        .when(F.col("_df").isNull(), F.lit("unknown_drop"))
    )
    return marked.withColumn("reason", reason).drop("_k", "_kf", "_d", "_df")


def apply_merge_requests(contacts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(contacts without the dropped ids, rejected approved requests with ``reason``).

    Every row whose id is the drop_id of an applied request is removed; no
    field is merged. Requests on a directed cycle of applicable requests are
    rejected with reason 'cycle'.
    """
    work_root(contacts.sparkSession)
    checked = check_merge_requests(contacts, requests).checkpoint()
    applicable = checked.filter(F.col("reason").isNull()).drop("reason")
    cyc = edges_on_cycles(
        applicable.select(F.col("request_id").alias("edge_id"), F.col("drop_id").alias("src"),
                          F.col("keep_id").alias("dst"))
    )
    on_cycle = applicable.join(cyc, F.col("request_id") == F.col("edge_id"), "left_semi")
    applied = applicable.join(cyc, F.col("request_id") == F.col("edge_id"), "left_anti")
    dropped = applied.select(F.col("drop_id").alias("_drop")).distinct()
    merged = contacts.join(dropped, F.col("id") == F.col("_drop"), "left_anti")
    rejected = checked.filter(F.col("reason").isNotNull()).unionByName(
        on_cycle.withColumn("reason", F.lit("cycle"))
    )
    return merged, rejected


def merge_chain_survivors(contacts: DataFrame, requests: DataFrame) -> DataFrame:
    """(drop_id, survivor_id, hops): where each dropped contact's chain of merges ends.

    Of several applying requests for one drop_id the latest (then the larger
    request_id) wins. Chains that never end are cycles: survivor and hops null.
    """
    applicable = check_merge_requests(contacts, requests).filter(F.col("reason").isNull())
    pointers = applicable.groupBy("drop_id").agg(
        F.max(F.struct("requested_at", "request_id", "keep_id")).alias("_w")
    ).select(F.col("drop_id").alias("src"), F.col("_w")["keep_id"].alias("dst"))
    walked = follow_pointers(pointers)
    return walked.select(
        F.col("src").alias("drop_id"), F.col("root").alias("survivor_id"), F.col("hops").cast("int").alias("hops")
    )


def golden_contacts(contacts: DataFrame, requests: DataFrame,
                    fill: Sequence[str] = ("email", "join_date", "phone", "score")) -> DataFrame:
    """One record per contact left after all approved merges, with its gaps filled from those merged into it.

    A missing value of ``fill`` is taken from the merged record received last that has
    one, then the larger id. ``merged_count`` is the number of records merged in. Records
    on a cycle of merges stay.
    """
    records = dedup_on_key(contacts, "id")
    merges = merge_chain_survivors(contacts, requests).filter(F.col("survivor_id").isNotNull())
    merges = merges.select(F.col("drop_id").alias("id"), "survivor_id").checkpoint()
    latest = {
        c: F.max(F.when(~is_missing(contacts, c), F.struct("received_at", "id", F.col(c).alias("value"))))
        for c in fill
    }
    gaps = records.join(merges, "id").groupBy(F.col("survivor_id").alias("id")).agg(
        F.count(F.lit(1)).alias("merged_count"), *[best.alias(f"_{c}") for c, best in latest.items()]
    )
    kept = records.join(merges, "id", "left_anti").join(gaps, "id", "left")
    filled = {c: F.when(~is_missing(contacts, c), F.col(c)).otherwise(F.col(f"_{c}.value")) for c in fill}
    return kept.withColumns(filled).select(
        *contacts.columns, F.coalesce("merged_count", F.lit(0)).cast("bigint").alias("merged_count")
    )


def contact_clusters(contacts: DataFrame, requests: DataFrame, match_col: str = "email") -> DataFrame:
    """(id, cluster_id): connected components of shared lower-cased emails and approved merges.

    Records sharing an email form one group, represented by its smallest id (a
    partial aggregate; no pairs are formed). Approved merges then link groups,
    and only this much smaller graph of links between group heads goes through
    the iterative component search; each record finally takes its head's
    component.
    """
    work_root(contacts.sparkSession)
    ids = contacts.select("id", F.lower(F.col(match_col)).alias("_m")).distinct()
    # Grouped by a hash too, so that the heads are shuffled for the join and a hot email can be split there.
    heads = ids.filter(F.col("_m").isNotNull()).groupBy("_m", F.xxhash64("_m").alias("_hash"))
    heads = heads.agg(F.min("id").alias("_head")).drop("_hash")
    node_head = ids.join(heads, "_m", "left").select("id", F.coalesce(F.col("_head"), F.col("id")).alias("head"))
    node_head = node_head.checkpoint(eager=True)
    links = check_merge_requests(contacts, requests).filter(F.col("reason").isNull())
    head_links = (
        links.join(node_head.select(F.col("id").alias("keep_id"), F.col("head").alias("src")), "keep_id")
        .join(node_head.select(F.col("id").alias("drop_id"), F.col("head").alias("dst")), "drop_id")
        .select("src", "dst")
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    linked_heads = head_links.select(F.col("src").alias("id")).union(head_links.select(F.col("dst").alias("id")))
    comps = connected_components(linked_heads.distinct(), head_links)
    joined = node_head.join(comps.select(F.col("id").alias("head"), "component"), "head", "left")
    return joined.select("id", F.coalesce(F.col("component"), F.col("head")).alias("cluster_id"))
