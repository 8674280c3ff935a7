"""Connected components of a graph too large for one machine.

Each task first joins up the edges that it holds, a bounded number, which
leaves one edge for each node it has met. When all edges fit one task, that is
the result. Otherwise two steps follow that hang every node on its smallest
neighbour, and all is repeated until the edges form stars around each
component's smallest node. A step is one aggregation and one join on the node,
so a node with very many edges costs partial minima and a join that Spark can
split, never a group in one task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.layers import ensure_checkpoint_dir


# Edges that one task joins up.
TASK_EDGES = 1_000_000


def _join_up(batches):
    """The edges of a task as stars around the smallest node of each local component."""
    parent = {}

    def root(node):
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    kind = None
    for batch in batches:
        kind = batch.column(0).type
        for high, low in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            high, low = root(high), root(low)
            if high != low:
                parent[max(high, low)] = min(high, low)
    stars = [(node, root(node)) for node in list(parent) if parent[node] != node]
    if stars:
        high, low = zip(*stars)
        yield pa.RecordBatch.from_arrays([pa.array(high, kind), pa.array(low, kind)], names=["high", "low"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's greater neighbours on the smallest of it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (
        around.where(F.col("other") > F.col("node"))
        .join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where(F.col("low") != F.col("least"))
    return (
        moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(least.select("high", F.col("least").alias("low")))
        .distinct()
    )


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of an edge to another node.

    ``component`` is the smallest node that can be reached. Null ends and edges
    from a node to itself count for nothing; repeated edges count once.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = _state(edges)
        tasks = -(-state[0] // TASK_EDGES) or 1
        if state == before:
            break
        edges = edges.coalesce(tasks).mapInArrow(_join_up, edges.schema)
        if tasks == 1:
            break
        edges = _small_star(_large_star(edges)).checkpoint()
        before = state
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
