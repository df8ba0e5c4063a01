"""Iterative graph operators over edge tables, in rounds of joins and aggregates.

Each round is a few joins and partial aggregates over the edge and label
tables; its result is checkpointed to the session's checkpoint folder, so the
lineage stays one round long and a lost executor recomputes at most one round.
The convergence count of a round is one aggregate over the saved round.

- ``connected_components``: repeated contraction of nodes to representatives.
- ``follow_pointers``: pointer jumping (path doubling) to the end of each chain,
  ``ceil(log2 n) + 1`` rounds at most; chains that never end are cycles.
- ``edges_on_cycles``: edges inside a strongly connected component, found by
  bypassing chains and trimming loose ends, then forward/backward colouring.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclean.session import work_root


class _Rounds:
    """Saves each round's table with a reliable checkpoint, returning metrics over it when asked."""

    def __init__(self, df: DataFrame, job: str):
        self.job = job
        work_root(df.sparkSession)

    def save(self, df: DataFrame, **metrics: Column):
        saved = df.checkpoint(eager=True)
        if not metrics:
            return saved
        return saved, saved.agg(*[m.alias(k) for k, m in metrics.items()]).first().asDict()


def _min_label_rounds(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Lower each node's ``label`` to the smallest label among its in-neighbours, to a fixpoint.

    ``labels``: (id, label); ``edges``: (src, dst), labels flow from src to dst.
    After each step a node also takes the label of its label (pointer jumping),
    which is valid because labels only ever name nodes that reach the node.
    """
    rounds = _Rounds(labels, "labels")
    current = rounds.save(labels)
    while True:
        incoming = (
            edges.join(current.select(F.col("id").alias("src"), F.col("label").alias("_in")), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("_in").alias("_cand"))
        )
        step = current.join(incoming, "id", "left").select(
            "id",
            F.col("label").alias("_old"),
            F.least(F.col("label"), F.coalesce(F.col("_cand"), F.col("label"))).alias("_new"),
        )
        hop = step.select(F.col("id").alias("_lid"), F.col("_new").alias("_hop"))
        jumped = step.join(hop, step["_new"] == hop["_lid"], "left").select(
            "id", "_old", F.least(F.col("_new"), F.coalesce(F.col("_hop"), F.col("_new"))).alias("label")
        )
        jumped, seen = rounds.save(jumped, changed=F.count_if(F.col("label") != F.col("_old")))
        current = jumped.select("id", "label")
        if seen["changed"] == 0:
            return current


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id of each node's connected component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    Ids of edges that are not in ``nodes`` are ignored.

    Each round lets every node choose one representative among itself and its
    neighbours and replaces the edges by edges between representatives. The
    choice is the smallest id in the first round, which collapses stars at once,
    and the smallest hash under a new seed later. A random order is expected to
    remove a fixed share of the nodes of any graph, so the number of rounds
    grows with the logarithm of the graph's size, for long chains too.
    """
    ids = nodes.select("id").distinct()
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    e = e.join(ids.select(F.col("id").alias("src")), "src", "left_semi")
    e = e.join(ids.select(F.col("id").alias("dst")), "dst", "left_semi")
    labels = _representatives(e)
    smallest = _Rounds(labels, "smallest").save(labels.groupBy("label").agg(F.min("id").alias("component")))
    found = labels.join(smallest, "label").select(F.col("id").alias("_node"), "component")
    return ids.join(found, F.col("id") == F.col("_node"), "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def _representatives(edges: DataFrame) -> DataFrame:
    """(id, label) for every node of an edge: nodes are connected exactly when their labels are equal."""
    rounds = _Rounds(edges, "components")
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    e, levels = rounds.save(both.distinct()), []
    while not levels or not e.isEmpty():
        order = F.xxhash64(F.col("dst"), F.lit(len(levels))) if levels else F.lit(0).cast("long")
        own = F.xxhash64(F.col("src"), F.lit(len(levels))) if levels else F.lit(0).cast("long")
        best = e.groupBy("src").agg(F.min(F.struct(order.alias("h"), F.col("dst").alias("id"))).alias("best"))
        best = best.select(
            F.col("src").alias("id"), F.least(F.struct(own.alias("h"), F.col("src").alias("id")), F.col("best"))["id"].alias("label")
        )
        levels.append(rounds.save(best))
        to_src = levels[-1].select(F.col("id").alias("src"), F.col("label").alias("_a"))
        to_dst = levels[-1].select(F.col("id").alias("dst"), F.col("label").alias("_b"))
        e = e.join(to_src, "src").join(to_dst, "dst").filter(F.col("_a") != F.col("_b"))
        e = rounds.save(e.select(F.col("_a").alias("src"), F.col("_b").alias("dst")).distinct())
    labels = levels.pop()
    while levels:
        above = labels.select(F.col("id").alias("_rep"), F.col("label").alias("_top"))
        labels = rounds.save(
            levels.pop().join(above, F.col("label") == F.col("_rep"), "left").select("id", F.coalesce("_top", "label").alias("label"))
        )
    return labels


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """(src, root, hops) for a table of pointers (src, dst), one pointer per src.

    ``root`` is the first node along the chain that has no pointer, ``hops`` the
    number of pointers followed. Chains that run into a cycle get null root and
    hops.
    """
    rounds = _Rounds(pointers, "pointers")
    p, seen = rounds.save(pointers.select("src", "dst"), n=F.count(F.lit(1)))
    n = seen["n"]
    sources = p.select(F.col("src").alias("_s"), F.lit(True).alias("_has"))
    state = p.join(sources, F.col("dst") == F.col("_s"), "left").select(
        "src", F.col("dst").alias("target"), F.lit(1).alias("hops"), F.col("_has").isNull().alias("done")
    )
    state, seen = rounds.save(state, open=F.count_if(~F.col("done")))
    for _ in range(max(1, math.ceil(math.log2(n + 1)) + 1)):
        if seen["open"] == 0:
            break
        ahead = state.select(
            F.col("src").alias("_n"), F.col("target").alias("_t"), F.col("hops").alias("_h"), F.col("done").alias("_d")
        )
        state = state.join(ahead, (~F.col("done")) & (F.col("target") == F.col("_n")), "left").select(
            "src",
            F.when(F.col("done"), F.col("target")).otherwise(F.col("_t")).alias("target"),
            F.when(F.col("done"), F.col("hops")).otherwise(F.col("hops") + F.col("_h")).alias("hops"),
            F.when(F.col("done"), F.col("done")).otherwise(F.col("_d")).alias("done"),
        )
        state, seen = rounds.save(state, open=F.count_if(~F.col("done")))
    return state.select(
        "src",
        F.when(F.col("done"), F.col("target")).alias("root"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
    )


def _bypass_chains(edges: DataFrame) -> DataFrame:
    """``edges`` with every chain of pass-through nodes (one edge in, one edge out) skipped.

    Each edge gets the first other node before and after its chain as its ends, so
    it lies on a cycle exactly when it did before; its ends are then equal if
    the chain closes on itself. A ring of pass-through nodes alone has no other
    node: its edges get null ends.
    """
    pairs = edges.select("src", "dst").distinct()
    outgoing = pairs.groupBy("src").agg(F.count("*").alias("_n"), F.min("dst").alias("_next")).filter("_n = 1")
    incoming = pairs.groupBy("dst").agg(F.count("*").alias("_m"), F.min("src").alias("_back")).filter("_m = 1")
    inner = _Rounds(edges, "inner").save(
        outgoing.join(incoming, F.col("src") == F.col("dst")).select(F.col("src").alias("node"), "_next", "_back")
    )
    if inner.isEmpty():
        return edges
    after = follow_pointers(inner.select(F.col("node").alias("src"), F.col("_next").alias("dst")))
    before = follow_pointers(inner.select(F.col("node").alias("src"), F.col("_back").alias("dst")))
    after = after.select(F.col("src").alias("_a"), F.col("root").alias("_to"))
    before = before.select(F.col("src").alias("_b"), F.col("root").alias("_from"))
    return (
        edges.join(after, F.col("dst") == F.col("_a"), "left")
        .join(before, F.col("src") == F.col("_b"), "left")
        .select(
            "edge_id",
            F.when(F.col("_b").isNull(), F.col("src")).otherwise(F.col("_from")).alias("src"),
            F.when(F.col("_a").isNull(), F.col("dst")).otherwise(F.col("_to")).alias("dst"),
        )
    )


def _trim(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges still undecided, edge_id of edges found on cycles).

    Edges at loose ends are dropped for as long as that halves the edges, then chains are
    bypassed. So trees and long chains or rings are decided in logarithmic rounds.
    """
    rounds = _Rounds(edges, "trim")
    e, found, size, bypassed = rounds.save(edges), edges.select("edge_id").limit(0), math.inf, False
    while True:
        has_in = e.select(F.col("dst").alias("_node")).distinct()
        has_out = e.select(F.col("src").alias("_node")).distinct()
        kept = e.join(has_in, F.col("src") == F.col("_node"), "left_semi")
        kept = kept.join(has_out, F.col("dst") == F.col("_node"), "left_semi")
        e, seen = rounds.save(kept, size=F.count(F.lit(1)))
        before, size = size, seen["size"]
        if size == 0 or (bypassed and size == before):
            return e, found
        bypassed = 2 * size > before
        if not bypassed:
            continue
        short = rounds.save(_bypass_chains(e))
        closed = F.col("src").isNull() | F.col("dst").isNull() | (F.col("src") == F.col("dst"))
        found = rounds.save(found.unionByName(short.filter(closed).select("edge_id")))
        e = short.filter(~closed)


def _backward_reach(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes (id, color) that reach their colour's root using edges inside the colour."""
    rounds = _Rounds(nodes, "reach")
    reached, seen = rounds.save(nodes.filter(F.col("id") == F.col("color")).select("id", "color"),
                                size=F.count(F.lit(1)))
    inner = edges.filter(F.col("src_color") == F.col("dst_color"))
    size = seen["size"]
    while True:
        new = inner.join(reached.select(F.col("id").alias("dst")), "dst", "left_semi").select(
            F.col("src").alias("id"), F.col("src_color").alias("color")
        )
        grown, seen = rounds.save(reached.unionByName(new).distinct(), size=F.count(F.lit(1)))
        grown_size = seen["size"]
        if grown_size == size:
            return grown
        reached, size = grown, grown_size


def edges_on_cycles(edges: DataFrame) -> DataFrame:
    """``edge_id`` of every edge (edge_id, src, dst) that lies on a directed cycle.

    An edge lies on a cycle exactly when both ends are in one strongly
    connected component. Self-loops are not considered.
    """
    e, found = _trim(edges.select("edge_id", "src", "dst").filter(F.col("src") != F.col("dst")))
    rounds = _Rounds(edges, "cycles")
    while not e.isEmpty():
        nodes = e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id"))).distinct()
        colors = _min_label_rounds(nodes.select("id", F.col("id").alias("label")), e.select("src", "dst"))
        colors = colors.select("id", F.col("label").alias("color"))
        colored = (
            e.join(colors.select(F.col("id").alias("src"), F.col("color").alias("src_color")), "src")
            .join(colors.select(F.col("id").alias("dst"), F.col("color").alias("dst_color")), "dst")
        )
        colored = rounds.save(colored)
        scc = _backward_reach(colors, colored)
        s_src = scc.select(F.col("id").alias("src"), F.col("color").alias("_cs"))
        s_dst = scc.select(F.col("id").alias("dst"), F.col("color").alias("_cd"))
        inside = colored.join(s_src, "src").join(s_dst, "dst").filter(F.col("_cs") == F.col("_cd"))
        found = rounds.save(found.unionByName(inside.select("edge_id")))
        rest = colored.filter(F.col("src_color") == F.col("dst_color"))
        rest = rest.join(scc.select(F.col("id").alias("src")), "src", "left_anti")
        rest = rest.join(scc.select(F.col("id").alias("dst")), "dst", "left_anti")
        e, closed = _trim(rest.select("edge_id", "src", "dst"))
        found = found.unionByName(closed)
    return found.distinct()
