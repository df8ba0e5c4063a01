"""Clusters of linked records that never hold two records declared to be different.

Records that nobody was told apart from another ("free" ones) can be clustered by
their links alone. Only the others are then placed one by one, in rounds. In each
round, the clusters that share a link elect a pivot, in turn one with many links and
one with few clusters it must stay apart from; others that may join it do, except
where two of them must stay apart. Rounds end when all clusters that share a link must stay
apart, so no two of them could be joined any more.

The rounds work on the records told apart and their links, not on all records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclean.operators.fixes import check_merge_requests, contact_clusters
from sparkclean.session import new_run_dir


class _Tables:
    """Tables written below one folder; reading them back tells Spark their real sizes."""

    def __init__(self, path: str):
        self.path, self.count = path, 0

    def save(self, df: DataFrame) -> DataFrame:
        self.count += 1
        df.write.parquet(f"{self.path}/{self.count}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.path}/{self.count}")


def barred_pairs(contacts: DataFrame, requests: DataFrame) -> DataFrame:
    """(a, b), both ways: different contacts named together by a rejected request."""
    pairs = requests.filter((F.col("verdict") == "rejected") & (F.col("keep_id") != F.col("drop_id")))
    pairs = pairs.select(F.col("keep_id").alias("a"), F.col("drop_id").alias("b"))
    for end in ("a", "b"):
        pairs = pairs.join(contacts.select(F.col("id").alias(end)), end, "left_semi")
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _links(contacts: DataFrame, requests: DataFrame, clusters: DataFrame, match_col: str) -> DataFrame:
    """(link, cluster): for each email or approved request of a record told apart, the clusters that share it."""
    records = contacts.select("id", F.lower(F.col(match_col)).alias("email")).distinct().join(clusters, "id")
    single = records.filter("single")
    emails = records.join(single.select("email").distinct(), "email", "left_semi")
    emails = emails.select(F.struct(F.col("email"), F.lit(None).cast("bigint").alias("request")).alias("link"), "cluster")
    approved = check_merge_requests(contacts, requests).filter(F.col("reason").isNull())
    ends = approved.select("request_id", F.explode(F.array("keep_id", "drop_id")).alias("id"))
    ends = ends.join(clusters, "id").select(
        F.struct(F.lit(None).cast("string").alias("email"), F.col("request_id").alias("request")).alias("link"), "cluster"
    )
    return emails.unionByName(ends).distinct()


def _order(links: DataFrame, round_no: int) -> DataFrame:
    """``links`` with the ``rank`` of each cluster in this round and what its link elects a pivot by, both low first.

    Ranks are random and new in every round. In every other round clusters with many
    links come first, so that all their neighbours can join a hub at once. In the rounds
    between, those come first that must stay apart from the fewest others in the link.
    """
    hubs = round_no % 2 == 0
    size = -F.floor(F.log2("links")) if hubs else F.lit(0).cast("bigint")
    rank = F.struct(size.alias("size"), F.xxhash64("cluster", F.lit(round_no)).alias("random"), F.col("cluster"))
    first = F.lit(0).cast("bigint") if hubs else F.col("apart")
    return links.select("link", "cluster", rank.alias("rank"), F.struct(first.alias("apart"), rank.alias("rank")).alias("vote"))


def _moves(links: DataFrame, barred: DataFrame, round_no: int, tables: _Tables) -> DataFrame:
    """(cluster, pivot): clusters to merge into others.

    ``links`` has each cluster's barred clusters in that link (``apart``) and its number of ``links``.
    A cluster only moves to a pivot that comes before it in the round's order and stays itself.
    """
    links = _order(links, round_no)
    pivots = links.groupBy("link").agg(F.min("vote")["rank"].alias("to"))
    offers = links.join(pivots, "link").filter(F.col("rank") > F.col("to")).select("cluster", "rank", "to")
    offers = offers.join(barred, (F.col("a") == F.col("cluster")) & (F.col("b") == F.col("to")["cluster"]), "left_anti")
    chosen = offers.groupBy("cluster").agg(F.min("rank").alias("rank"), F.min("to")["cluster"].alias("pivot"))
    chosen = tables.save(chosen)
    chosen = chosen.join(chosen.select(F.col("cluster").alias("_moving")), F.col("pivot") == F.col("_moving"), "left_anti")
    first, second = (
        chosen.select(F.col("cluster").alias(end), F.col("pivot").alias(f"_{end}"), F.col("rank").alias(f"_rank_{end}")) for end in ("a", "b")
    )
    clash = barred.join(first, "a").join(second, "b").filter(F.col("_a") == F.col("_b"))
    later = clash.filter(F.col("_rank_a") > F.col("_rank_b")).select(F.col("a").alias("cluster"))
    return chosen.join(later, "cluster", "left_anti").select("cluster", "pivot")


def _moved(df: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """``df`` with the merged clusters of ``column`` renamed to those they went into."""
    to = moves.select(F.col("cluster").alias(column), F.col("pivot").alias("_to"))
    return df.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")


def separate_clusters(contacts: DataFrame, requests: DataFrame, match_col: str = "email") -> DataFrame:
    """(id, cluster_id): persons among the contacts, linked by equal emails or approved requests.

    Two records that a rejected request names together are never in one cluster, even if
    they share an email. The records of a cluster are connected by links among themselves,
    and two clusters with a link between them always hold such a pair. Without rejected
    requests the result is that of ``contact_clusters``. cluster_id is the smallest id.
    """
    tables = _Tables(new_run_dir(contacts.sparkSession, "separate_clusters"))
    barred = tables.save(barred_pairs(contacts, requests))
    single = barred.select(F.col("a").alias("id")).distinct()
    free = contact_clusters(contacts.join(single, "id", "left_anti"), requests, match_col)
    clusters = free.select("id", F.col("cluster_id").alias("cluster"), F.lit(False).alias("single"))
    clusters = tables.save(clusters.unionByName(single.select("id", F.col("id").alias("cluster"), F.lit(True).alias("single"))))
    links = tables.save(_links(contacts, requests, clusters, match_col))
    placed, round_no = clusters.select("id", "cluster"), 0
    while True:
        open_links = links.groupBy("link").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        links = links.join(open_links, "link")
        sizes = links.groupBy("cluster").agg(F.count(F.lit(1)).alias("links"))
        # Each pair is looked up from the side with fewer links.
        ends = barred.join(sizes.select(F.col("cluster").alias("a"), F.col("links").alias("_a")), "a")
        ends = ends.join(sizes.select(F.col("cluster").alias("b"), F.col("links").alias("_b")), "b")
        ends = ends.filter(F.struct("_a", "a") < F.struct("_b", "b")).select("a", "b")
        both = ends.join(links.select(F.col("cluster").alias("a"), "link"), "a").join(
            links.select(F.col("cluster").alias("b"), "link"), ["b", "link"], "left_semi"
        )
        apart = both.select("link", F.explode(F.array("a", "b")).alias("cluster")).groupBy("link", "cluster")
        links = links.join(apart.agg(F.count(F.lit(1)).alias("apart")), ["link", "cluster"], "left").fillna(0, ["apart"])
        undecided = links.filter(F.col("apart") < F.col("size") - 1).select("link").distinct()
        links = tables.save(links.join(undecided, "link", "left_semi").join(sizes, "cluster"))
        if links.isEmpty():
            break
        moves = tables.save(_moves(links, barred, round_no, tables))
        links = _moved(links.select("link", "cluster"), "cluster", moves).distinct()
        barred = tables.save(_moved(_moved(barred, "a", moves), "b", moves).distinct())
        placed = _moved(placed, "cluster", moves)
        round_no += 1

    placed = tables.save(placed)
    names = placed.groupBy("cluster").agg(F.min("id").alias("cluster_id"))
    return placed.join(names, "cluster").select("id", "cluster_id")
