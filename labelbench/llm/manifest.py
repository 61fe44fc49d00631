"""A Merkle tree over documents, with a witness for each of them.

Every three neighbouring nodes are hashed into one until one is left: first
the documents of a source, then the sources.  Nodes are appended in order.  An
appended node starts with an empty witness; whenever siblings complete a
parent, the witnesses of all nodes below are extended by the siblings they
lack.  Spark deals each tree out in aligned blocks, of which each has a root of
its own; these roots are appended to a further tree in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from labelbench.llm.ordered import numbered
from labelbench.llm.staging import if_small, stage

#: Nodes hashed into one parent, and levels of the tree that one block covers.
WIDTH, LEVELS = 3, 7
BLOCK = WIDTH ** LEVELS


def leaf_hash(*columns: str | Column) -> Column:
    """SHA-256 of the columns, each as its length in bytes, ``:`` and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class OpenTree:
    """A tree that nodes are appended to, with the witnesses of all of them.

    A witness lists, from the bottom up, the siblings on the left and on the
    right of the path to the root, joined.
    """

    def __init__(self, levels: int):
        self.levels = levels
        self.open: list[list[tuple[str, int]]] = [[] for _ in range(levels + 1)]
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._place(0, node, len(self.witnesses) - 1)

    def _place(self, level: int, node: str, first: int) -> None:
        """Put a finished subtree, which begins at leaf ``first``, beside its siblings."""
        self.open[level].append((node, first))
        if len(self.open[level]) == WIDTH and level < self.levels:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        hashes = [node for node, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for i, ((_, first), end) in enumerate(zip(run, ends, strict=True)):
            siblings = "".join(hashes[:i]), "".join(hashes[i + 1:])
            for witness in self.witnesses[first:end]:
                witness.append(siblings)
        self._place(level + 1, sha256("".join(hashes).encode()).hexdigest(), run[0][1])

    def close(self) -> str:
        """Complete what is open, up to the root."""
        for level in range(self.levels):
            if self.open[level]:
                self._complete(level)
        return self.open[self.levels][0][0]


def levels_of(n: int) -> int:
    """Levels above ``n`` nodes."""
    levels = 0
    while WIDTH ** levels < n:
        levels += 1
    return levels


def _grow(nodes: list[str], total: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and witnesses of one block of a tree that has ``total`` nodes."""
    tree = OpenTree(min(LEVELS, levels_of(total)))
    for node in nodes:
        tree.append(node)
    return tree.close(), tree.witnesses


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots = [_grow(nodes.as_py(), total.as_py())[0] for nodes, total in zip(batch.column("nodes"), batch.column("total"), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("block"), batch.column("total"), pa.array(roots, pa.string())],
                                         ["tree", "block", "total", "node"])


def _pass_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of a block with its own witness, continued by that of the block."""
    for batch in batches:
        for i in range(batch.num_rows):
            tree, block, total, subroot, root = (batch.column(c)[i].as_py() for c in ("tree", "block", "total", "subroot", "root"))
            nodes = batch.column("nodes")[i].as_py()
            _, witnesses = _grow(nodes, total)
            above = [(s["left"], s["right"]) for s in batch.column("above")[i].as_py()]
            flat = [s for w in witnesses for s in w + above]
            ends = [0, *accumulate(len(w) + len(above) for w in witnesses)]
            pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in flat], pa.string()) for k in (0, 1)], ["left", "right"])
            n = len(nodes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree] * n, pa.string()), pa.array(range(block * BLOCK, block * BLOCK + n), pa.int64()), pa.array(nodes, pa.string()),
                 batch.column("kept")[i].values, pa.array([subroot] * n, pa.string()), pa.array([root] * n, pa.string()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                ["tree", "at", "node", "kept", "subroot", "root", "witness"])


SIBLINGS = "array<struct<left:string,right:string>>"


def _blocks(nodes: DataFrame) -> DataFrame:
    """Rows ``tree, at, total, node, kept`` as one row per aligned block, its nodes in order."""
    ordered = F.array_sort(F.collect_list(F.struct("at", "node", "kept")))
    return stage(nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "total").agg(ordered.alias("rows"))
                 .select("tree", "block", "total", F.transform("rows", lambda x: x["node"]).alias("nodes"),
                         F.transform("rows", lambda x: x["kept"]).alias("kept")), "blocks")


def grow_trees(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of many trees, pass by pass, and the root of each tree.

    ``nodes`` has ``tree``, ``at`` (the place in the tree, from 0), ``total``
    (nodes of the tree), ``node`` and ``kept`` (what else to return of it).
    Only the nodes of one block meet in a task.  Each pass leaves one root of
    every 2187 nodes, until all trees have one.
    """
    passes = []
    while True:
        passes.append(_blocks(nodes))
        roots = stage(passes[-1].mapInArrow(_roots, "tree string, block long, total long, node string"), "roots")
        if roots.where(f"total > {BLOCK}").isEmpty():
            return passes, roots.select("tree", "node")
        # Finished trees stay in the next pass, as trees of a single node.
        nodes = roots.select("tree", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"), "node", F.lit(0).alias("kept"))


def witnesses(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tree, at, node, kept, subroot, root, witness`` of every node; ``tops`` holds what lies above each tree."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for number, blocks in enumerate(reversed(passes), 1):
        kept = blocks.schema["kept"].dataType.elementType.simpleString()
        down = (blocks.join(if_small(above, 100_000), ["tree", "block"])
                .mapInArrow(_pass_down, f"tree string, at long, node string, kept {kept}, subroot string, root string, witness {SIBLINGS}"))
        if number < len(passes):
            above = stage(down.select("tree", F.col("at").alias("block"), "subroot", "root", F.col("witness").alias("above")), "above")
    return down


def build_manifest(leaves: DataFrame, doc_id: str = "doc_id", source: str = "source", leaf: str = "leaf") -> DataFrame:
    """The columns of ``leaves`` with ``subroot, root, witness`` of every document.

    Documents of a source stand in ascending id order, nulls first, and
    sources in the order of their bytes, the missing one first.  Rows that
    share an id are ordered by leaf.  A source with one document has its leaf
    as ``subroot``; a single source's ``subroot`` is the ``root``.  An empty
    table has no rows and no root.  ``leaf`` holds hashes as hexadecimal text;
    further columns are carried along, so keep them narrow.
    """
    columns = [F.col(f"`{c}`") for c in leaves.columns]
    named = leaves.select(F.coalesce(F.concat(F.lit("s"), F.col(source).cast("string")), F.lit("")).alias("tree"),
                          F.col(doc_id).alias("order"), F.col(leaf).alias("node"), F.struct(*columns).alias("kept"))
    placed = stage(numbered(named, "tree", "order", "node"), "leaves")
    sizes = stage(placed.groupBy("tree").agg(F.count("*").alias("total")), "sizes")
    inner, subroots = grow_trees(placed.join(if_small(sizes), "tree"))
    # Sources are the leaves of one more tree.
    listed = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("kept"), "node")
    outer, roots = grow_trees(numbered(listed, "tree", "kept").withColumn("total", F.lit(subroots.count()).cast("long")))
    tops = roots.select("tree", F.col("node").alias("subroot"), F.col("node").alias("root"), F.array().cast(SIBLINGS).alias("above"))
    sources = stage(witnesses(outer, tops).select(F.col("kept").alias("tree"), F.col("node").alias("subroot"), "root", F.col("witness").alias("above")), "sources")
    return witnesses(inner, sources).select("kept.*", "subroot", "root", "witness")


def folded(leaf: Column | str, witness: Column | str = "witness") -> Column:
    """The root that follows from a leaf and its witness; it differs from the true one if the document was changed."""
    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def siblings(witness: Column | str = "witness") -> Column:
    """All hashes of a witness in one text, from the bottom up and from left to right."""
    return F.array_join(F.transform(witness, lambda s: F.concat(s["left"], s["right"])), "")
