"""Connected components of a graph given as an edge table.

Large-star and small-star steps take turns: each node hangs its larger, then
its smaller neighbours on the smallest node it knows. No step gathers a
node's neighbours in one task: smallest neighbours are partial aggregates,
and the join that hands them back can be split on a hot node. The edge table
never grows, and the loop ends when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def _state(edges: DataFrame) -> tuple[int, int]:
    """Row count and an order-free fingerprint of the edges."""
    row = edges.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("node", "root").cast("decimal(20,0)")), F.lit(0))
    ).first()
    return row[0], int(row[1])


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
    larger = both.where(F.col("root") > F.col("node"))
    return larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    hung = edges.join(least, "node").where(F.col("root") > F.col("least"))
    moved = hung.select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` for every node with a smaller one in its component; ``root`` is the smallest.

    Nodes that are the smallest of their component, and nodes without edges,
    have no row. Edges may repeat, point either way or join a node to itself;
    edges with a null end are no edges.
    """
    checkpoint_dir(edges.sparkSession)
    ends = [F.greatest(left, right).alias("node"), F.least(left, right).alias("root")]
    joined = edges.where(F.col(left) != F.col(right)).select(*ends).distinct().checkpoint()
    state = _state(joined)
    while state[0]:
        joined = _small_star(_large_star(joined)).checkpoint()
        before, state = state, _state(joined)
        if state == before:
            break
    return joined
