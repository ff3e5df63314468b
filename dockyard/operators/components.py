"""Connected components of large graphs with DataFrame operations.

Implements the alternating large-star / small-star algorithm (Kiveris et
al., "Connected Components in MapReduce and Beyond", SoCC 2014).  Each
round is a per-node minimum (a partial aggregation, so a node with a huge
degree costs one buffer per task) and a join that re-points edges at those
minima (skewed nodes are split by adaptive execution).  Edges stay linear
in the input: no round emits all pairs within a neighbourhood.  Every
round's edges are checkpointed to the shared folder, which bounds the plan
and lets a lost executor recompute from the last round.

At convergence every component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.store import cut_lineage


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as (a, b) with a < b, distinct, self-loops removed."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's
    closed neighbourhood."""
    nb = _both_ways(e)
    m = nb.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = nb.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    nb = _both_ways(e).where(F.col("v") < F.col("u"))
    m = nb.groupBy("u").agg(F.min("v").alias("m"))
    moved = nb.join(m, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    own = m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return _undirected(moved.unionByName(own))


def _fingerprint(e: DataFrame) -> tuple:
    """Size and order-free checksums of an edge set, in one aggregation.
    A round that changes no edge leaves them equal; a changed edge set
    matching both 64-bit sums by chance is vanishingly unlikely."""
    h = F.xxhash64("a", "b")
    row = e.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(38,0)")), F.sum(F.xxhash64(h).cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 64) -> DataFrame:
    """``edges`` (src, dst) of one comparable type -> (node, component),
    where component is the smallest node of the node's component.  Nodes
    listed in ``nodes`` (column ``node``) without edges are their own
    component."""
    e = cut_lineage(_undirected(edges))
    seen = _fingerprint(e)
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(e)))
        now = _fingerprint(nxt)
        e = nxt
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    star = e.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        e.select(F.col("a").alias("node"), F.col("a").alias("component")))
    labels = star.groupBy("node").agg(F.min("component").alias("component"))
    if nodes is not None:
        lone = nodes.select("node").distinct().join(labels, "node", "left_anti")
        labels = labels.unionByName(lone.select("node", F.col("node").alias("component")))
    return labels
