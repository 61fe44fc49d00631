"""Near copies found by an LSH forest of minhash signatures.

A signature holds the least hash of a text's shingles under many orders.  Each
tree of the forest sorts the texts by the signature from another place on, so
similar texts tend to stand next to each other, the closer the longer the part
they have in common.  Texts with a common beginning form a region.  Neighbours
in a region are joined first, however deep their common part is; that leaves
little to compare in regions full of copies of one text.  Texts of a region
that are still apart are then compared with each other.  What is joined this
way is only a group to look into: links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from labelbench.llm.components import components
from labelbench.llm.near_duplicates import Similarity, groups_of, links_within
from labelbench.llm.staging import if_small, stage
from labelbench.llm.text_arrays import mix, shingles, text_chunks, utf8, words

TREES, HASHES = 32, 160
#: Chance that no tree puts two texts, just similar enough, in one region.
MISSED = 1e-5
#: Standard deviations by which the signatures of similar texts may agree less than expected.
SLACK = 5
#: Texts of a region that one task compares with those outside its largest group.
REGION = 5000
_ORDERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


class Forest:
    """Depth of regions, and values that two signatures must share, for a similarity in percent."""

    def __init__(self, percent: int):
        share = percent / 100
        self.depth = min(HASHES // 2, max(1, floor(log(1 - MISSED ** (1 / TREES)) / log(share)))) if share < 1 else HASHES // 2
        self.least = ceil(HASHES * share - SLACK * sqrt(HASHES * share * (1 - share)))
        self.step = HASHES // TREES


def signatures(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """One byte of the least hash of each set under each order; ``values`` are sorted by row."""
    out = np.zeros((n_rows, HASHES), np.uint8)
    if len(values):
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        for k, order in enumerate(_ORDERS):
            out[rows[first], k] = mix(np.minimum.reduceat(values * order, first)) >> np.uint64(56)
    return out


def _describe(size: int):
    """A row per text: set size, a key equal for equal sets, and its signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            n = batch.num_rows
            values, rows = shingles(*words(*utf8(batch.column("text"))), size)
            keys = []
            for salt in (1, 2):
                total = np.zeros(n, np.uint64)
                np.add.at(total, rows, mix(values + np.uint64(salt)))
                keys.append(pa.array(total.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(rows, minlength=n)), *keys,
                 pa.array([s.tobytes() for s in signatures(values, rows, n)], pa.binary())],
                ["doc_id", "n_shingles", "key1", "key2", "signature"])
    return run


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _regions(forest: Forest):
    """The region of each text in each tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch.column("signature")).astype(np.uint64)
            for tree in range(TREES):
                region = np.full(len(found), tree, np.uint64)
                for k in range(forest.depth):
                    region = mix(region * np.uint64(257) + found[:, (tree * forest.step + k) % HASHES] + np.uint64(1))
                yield pa.RecordBatch.from_arrays([pa.array(region.view(np.int64)), pa.array(np.full(len(found), tree, np.int32)), batch.column("doc_id")],
                                                 ["region", "tree", "doc_id"])
    return run


def _neighbours(forest: Forest):
    """Links between texts that stand next to each other in a region and have similar signatures."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            region, ids, found = batch.column("region").to_numpy(), batch.column("doc_id").to_numpy(), _matrix(batch.column("order"))
            if held:
                region, ids, found = np.r_[held[0], region], np.r_[held[1], ids], np.r_[held[2], found]
            held = region[-1:], ids[-1:], found[-1:]
            alike = (region[1:] == region[:-1]) & ((found[1:] == found[:-1]).sum(axis=1) >= forest.least)
            yield pa.RecordBatch.from_arrays([pa.array(ids[1:][alike]), pa.array(ids[:-1][alike])], ["a", "b"])
    return run


def _apart(forest: Forest):
    """Links between texts of one region with similar signatures that are not in one group yet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in groups_of(batches, ["region", "block"]):
            ids, group, outside, home = (part.column(c).to_numpy() for c in ("doc_id", "component", "outside", "home"))
            found, group, links = _matrix(part.column("order")), group.copy(), []
            here = np.flatnonzero(home)
            for x in np.flatnonzero(outside):
                others = here[group[here] != group[x]]
                for y in others[(found[others] == found[x]).sum(axis=1) >= forest.least].tolist():
                    if group[y] != group[x]:
                        links.append((ids[x], ids[y]))
                        group[group == group[y]] = group[x]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.array(c)) for c in zip(*links, strict=True)], ["a", "b"])
    return run


def _still_apart(placed: DataFrame, group: DataFrame, forest: Forest) -> DataFrame:
    """Compare the texts of each region that are in different groups.

    The largest group of a region is dealt out to blocks.  Texts outside it
    meet every block, so each of them meets each text of the region once.
    """
    rows = (placed.join(if_small(group.withColumnRenamed("node", "doc_id")), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
    sizes = (rows.groupBy("region", "component").count().groupBy("region")
             .agg(F.ceil(F.sum("count") / REGION).alias("blocks"), F.max(F.struct("count", "component"))["component"].alias("largest"),
                  F.count("*").alias("groups")).where("groups > 1").drop("groups"))
    outside, mine = F.col("component") != F.col("largest"), F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    blocks = F.when(outside, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(mine))
    return (rows.join(if_small(stage(sizes, "regions")), "region")
            .select("region", F.explode(blocks).alias("block"), "doc_id", "component", outside.alias("outside"), mine.alias("mine"), "order")
            .withColumn("home", F.col("mine") == F.col("block")).drop("mine")
            .repartition("region", "block").sortWithinPartitions("region", "block").mapInArrow(_apart(forest), "a long, b long").distinct())


def link_near_copies(docs: DataFrame, words_each: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of texts that share ``percent`` % of their shingles: ``doc_id, n_shingles, component_id, kept``.

    A text's set holds its distinct runs of ``words_each`` words (A-Z read as
    a-z); a shorter text's whole word sequence is its one shingle; a text
    without words has an empty set and links with nothing.  ``component_id`` is
    the smallest id reachable by links, and the document with that id is
    ``kept``.  Every link is confirmed on the full sets.  Two texts that are
    just similar enough miss each other with a chance of 1 in 100,000; more
    similar ones, and those linked through others, with less.  Rows that share
    an id count as one document; a row without an id links with nothing, has
    no component and is kept.
    """
    forest, near = Forest(percent), Similarity(percent)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = stage(docs.mapInArrow(_describe(words_each), "doc_id long, n_shingles long, key1 long, key2 long, signature binary"), "sets")
    same = ["n_shingles", "key1", "key2"]
    full = sets.where("n_shingles > 0 and doc_id is not null")
    # Of equal sets the first one stands for all.
    firsts = stage(full.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "firsts")
    copies = stage(full.select("doc_id", *same).join(if_small(firsts.where("n > 1")), same).where("doc_id != first").drop("n"), "copies")
    different = stage(full.join(if_small(copies.select("doc_id", *same).distinct()), ["doc_id", *same], "left_anti")
                      .dropDuplicates(["doc_id", *same]).select("doc_id", "n_shingles", "signature"), "different")

    regions = stage(different.mapInArrow(_regions(forest), "region long, tree int, doc_id long"), "places")
    shared = stage(regions.groupBy("region").count().where("count > 1").select("region"), "shared")
    turned = F.expr(f"concat(substr(signature, tree * {forest.step} + 1), substr(signature, 1, tree * {forest.step}))")
    placed = stage(regions.join(if_small(shared), "region").join(different.select("doc_id", "signature"), "doc_id")
                   .select("region", turned.alias("order"), "doc_id")
                   .repartitionByRange("region", "order", "doc_id").sortWithinPartitions("region", "order", "doc_id"), "forest")
    links = stage(placed.mapInArrow(_neighbours(forest), "a long, b long").distinct(), "neighbours")
    group = stage(components(links), "groups")
    apart = stage(_still_apart(placed, group, forest), "apart")
    if not apart.isEmpty():
        group = stage(components(group.toDF("a", "b").unionByName(apart)), "groups")
    members = group.join(different.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    confirmed = links_within(docs.where("doc_id is not null"), members, words_each, near)
    found = stage(components(confirmed.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))), "components")
    return (sets.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
