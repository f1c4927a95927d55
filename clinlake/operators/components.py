"""Connected components of large graphs by alternating star contractions.

Every step re-hangs links on the smallest node in reach: a *large star* links a
node's larger neighbours to its smallest neighbour, a *small star* links a node and
its smaller neighbours to the smallest of them. Repeated in turn, they leave one
star per component, centred on its smallest node, after a number of steps that
grows with the logarithm of the graph, not with its longest chain.

A step is one aggregation with a map-side part and one join, so a node with very
many links is never gathered in one task. Links are checkpointed after each pair
of steps, so lineage stays short and survives lost executors. As links are counted
after each pair of steps, small graphs are joined by broadcast and read in few tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.operators.joins import MAX_BROADCAST_ROWS
from clinlake.session import ensure_checkpoint_dir

# Links that one task reads at least.
LINKS_PER_TASK = 200_000


def _rehang(links: DataFrame, keep: Column, few: bool) -> DataFrame:
    """For links (a, b): every kept b, and a itself, linked to the smallest node among a and its b's; ``few`` may be broadcast."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = links.join(F.broadcast(smallest) if few else smallest, "a").where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.union(smallest.select("a", F.col("m").alias("b"))).where("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, component) for every node that is linked to another; ``component`` is the smallest node it can reach.

    ``links`` has two columns of one type, in any direction. Nulls, loops and repeats are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("proper"))
    links = links.where("proper").select("a", "b").distinct().checkpoint()
    state = (links.count(), None)
    while True:
        links = links.coalesce(max(1, math.ceil(state[0] / LINKS_PER_TASK)))
        # Neither step makes more links than twice those it gets.
        few = 4 * state[0] <= MAX_BROADCAST_ROWS
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _rehang(both, F.col("b") > F.col("a"), few)
        links = _rehang(large, F.lit(True), few).checkpoint()
        before, state = state, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, size) for every node; ``component`` is the smallest node id in it.

    ``nodes`` has one column ``node``; ``edges`` has ``node`` and ``sig``: nodes that share a
    signature are linked. Node ids compare as text in code-point order.
    """
    shared = edges.select("node", "sig").where(F.col("node").isNotNull() & F.col("sig").isNotNull())
    first = shared.groupBy("sig").agg(F.min("node").alias("first"))
    roots = component_roots(shared.join(first, "sig").select("node", "first"))
    labels = nodes.select("node").distinct().join(roots, "node", "left")
    labels = labels.select("node", F.coalesce("component", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
