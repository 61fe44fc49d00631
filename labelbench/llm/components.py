"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from labelbench.llm.staging import stage

#: Edges that a task joins at a time.
EDGES = 1_000_000


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of these edges that reach a smaller one, and the smallest that each reaches."""
    nodes, ends = np.unique(np.r_[a, b], return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(x):
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up
        x, y = root[x], root[y]
        x, y = x[x != y], y[x != y]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace edges by as few that connect the same nodes; each node is left with one smaller neighbour at most."""
    held, size = [], 0

    def joined() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        found = smallest_reached(table.column("a").to_numpy(), table.column("b").to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["a", "b"])

    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= EDGES:
            yield joined()
            held, size = [], 0
    if size:
        yield joined()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node each node can reach: ``node, component``.

    ``edges`` has columns ``a`` and ``b``.  Tasks first join the edges they
    read, which leaves a node one smaller neighbour for each of them.  Every
    round then links these neighbours to the smallest among them, and each
    node to the smallest neighbour of its own neighbour, until each node is
    linked to its component's smallest node alone.  Rounds grow with the
    logarithm of a component's size.  A node with many larger neighbours is no
    burden to one task: rows are grouped by the larger node of an edge.
    """
    def fewer(links: DataFrame) -> DataFrame:
        return links.mapInArrow(_join, "a long, b long")

    links = stage(fewer(edges.where("a != b").select(F.col("a").cast("long"), F.col("b").cast("long"))), "edges")
    while True:
        near = fewer(links).groupBy("a").agg(F.collect_set("b").alias("all"), F.min("b").alias("b"))
        links = stage(near.select(F.explode(F.concat(F.array("a"), F.array_remove("all", F.col("b")))).alias("a"), "b"), "edges")
        nodes = stage(links.select(F.col("a").alias("node"), "b", F.lit(False).alias("linked"))
                      .unionByName(links.select(F.col("b").alias("node"), F.lit(None).cast("long").alias("b"), F.lit(True).alias("linked")))
                      .groupBy("node").agg(F.min("b").alias("least"), F.max("b").alias("most"), F.max("linked").alias("linked")), "nodes")
        # A node that others are linked to should have no smaller neighbour, any other just one.
        if nodes.where("least < most or linked and least is not null").isEmpty():
            return nodes.select("node", F.coalesce("least", "node").alias("component"))
        further = nodes.where("linked and least is not null").select(F.col("node").alias("b"), "least")
        links = stage(links.join(further, "b", "left").select("a", F.coalesce("least", "b").alias("b"))
                      .unionByName(nodes.where("least is not null").select(F.col("node").alias("a"), F.col("least").alias("b"))), "edges")
