"""Connected components of an undirected graph given as an edge DataFrame.

The alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is
a few joins and grouped minimums over the edge set, and the number of rounds
grows with the logarithm of the component size, not its diameter.  At the
end every node points straight at the smallest node of its component.

Each round's edges are checkpointed to the shared checkpoint folder, which
cuts the lineage of the loop, so a lost executor recomputes at most one
round.  Convergence is tested on the cluster (two anti joins reduced to
one boolean each); nothing but that boolean reaches the driver.  Grouped
minimums are partial aggregates, so a hub node with a third of all edges is
reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.sources.storage import ensure_checkpoint_dir


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    sym = _both_directions(edges)
    smallest = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.join(smallest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    down = (_both_directions(edges).where(F.col("v") <= F.col("u")))
    smallest = down.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = down.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.join(b, ["u", "v"], "left_anti").isEmpty() and b.join(a, ["u", "v"], "left_anti").isEmpty()


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge; ``edges`` has
    columns u and v.  The root is the smallest node of the component.

    Every round but the last changes the edges and moves them closer to the
    fixed point, so the rounds run until nothing changes."""
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint()
    while True:
        following = small_star(large_star(current)).checkpoint()
        if _same(current, following):
            nodes = _both_directions(edges.select("u", "v")).select(F.col("u").alias("node")).distinct()
            pointers = following.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return (nodes.join(pointers, "node", "left")
                    .select("node", F.coalesce(F.col("root"), F.col("node")).alias("root")))
        current = following
