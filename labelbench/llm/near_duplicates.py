"""Texts whose word shingles overlap enough, joined through PartEnum signatures.

Two sets with Jaccard similarity t differ in few elements relative to their
sizes.  Sets are put in bands of similar size; a band fixes the most elements
k in which a similar pair can differ.  The element domain is cut by a hash
into so many parts that one part holds at most one differing element, and
each part into three pieces, so two of the three pieces agree entirely.
Hashing every choice of two pieces of every part gives signatures of which
each similar pair shares at least one: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from labelbench.llm.components import components
from labelbench.llm.staging import if_small, stage
from labelbench.llm.text_arrays import distinct, mix, shingles, text_chunks, utf8, words

PIECES = 3
#: Shingles of one group that a task compares at once; larger groups are compared block by block.
GROUP_SHINGLES = 1_000_000
#: Texts with one signature that a task looks through at once; more of them are dealt out to blocks.
BLOCK = 8192
#: Cells of a set's histogram, and smallest element hashes kept of it.
CELLS, MINIMA = 256, 32
#: Sets of more elements have a finer histogram too: in few cells, large sets all look the same.
LARGE, FINE_CELLS = 2048, 4096
#: Equal minima, of MINIMA, that put two sets in one group to compare.
ALIKE = 10
#: Texts of a large group, on average, that each of its blocks is compared with first.
GUIDES = 8


class Similarity:
    """Jaccard similarity of at least ``percent`` / 100, in whole numbers."""

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(int(self.starts[-1] * (100 / percent) ** 2) + 1)

    def most_apart(self, total):
        """Most elements in which two similar sets with ``total`` elements together differ."""
        return (100 - self.percent) * total // (100 + self.percent)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The band of each size, and whether a similar set may be in the next band."""
        starts = np.array(self.starts)
        band = np.searchsorted(starts, sizes, side="right") - 1
        return band, 100 * sizes >= self.percent * starts[band + 1]

    def parts(self, band: np.ndarray) -> np.ndarray:
        """Parts of the domain for a band: one has at most one differing element."""
        apart = self.most_apart(2 * (np.array(self.starts)[band + 1] - 1))
        return np.where(apart > 0, apart // 2 + 1, 0)


def signatures(values: np.ndarray, rows: np.ndarray, n_rows: int, near: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of distinct sets and the row of each; ``values`` are sorted by row."""
    sizes = np.bincount(rows, minlength=n_rows)
    band, also_next = near.bands(np.maximum(sizes, 1))
    found = []
    for step in (0, 1):
        parts = near.parts(band + step) * (sizes > 0) * (1 if step == 0 else also_next)
        first = np.cumsum(parts) - parts
        n = int(parts.sum())
        if not n:
            continue
        mine = parts[rows] > 0
        v, r = values[mine], rows[mine]
        part = ((v >> np.uint64(32)) % parts[r].astype(np.uint64)).astype(np.int64)
        cell = (first[r] + part) * PIECES + ((v & np.uint64(0xFFFF)) % np.uint64(PIECES)).astype(np.int64)
        sums = np.zeros(n * PIECES, np.uint64)
        np.add.at(sums, cell, mix(v))
        sums = sums.reshape(n, PIECES)
        owner = np.repeat(np.arange(n_rows), parts)
        label = ((band[owner] + step) << 40) + np.arange(n) - first[owner]
        label = mix(label.astype(np.uint64) + np.uint64(1))
        for left_out in range(PIECES):
            pair = [sums[:, (left_out + i) % PIECES] for i in (1, 2)]
            found.append((mix(mix(pair[0] + label) + pair[1] * np.uint64(3) + np.uint64(left_out)), owner))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _minima(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    out = np.zeros((n_rows, MINIMA), np.uint16)
    if len(values):
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        for k in range(MINIMA):
            least = np.minimum.reduceat(values * np.uint64(2 * k + 0x9E3779B1) ^ (values >> np.uint64(29 + k % 8)), first)
            out[rows[first], k] = (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)
    return out


def _sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    return shingles(*words(*utf8(batch.column("text"))), size)


def _describe(size: int):
    """A row per text: set size, a key equal for equal sets, histogram and minima of the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            n = batch.num_rows
            values, rows = _sets(batch, size)
            keys = []
            for salt in (1, 2):
                total = np.zeros(n, np.uint64)
                np.add.at(total, rows, mix(values + np.uint64(salt)))
                keys.append(pa.array(total.view(np.int64)))
            cells = np.bincount(rows * CELLS + (values & np.uint64(CELLS - 1)).astype(np.int64), minlength=n * CELLS)
            cells = np.minimum(cells, 255).astype(np.uint8).reshape(n, CELLS)
            minima, sizes = _minima(values, rows, n), np.bincount(rows, minlength=n)
            ends = np.cumsum(sizes)
            fine = [np.minimum(np.bincount((values[b - k:b] & np.uint64(FINE_CELLS - 1)).astype(np.int64), minlength=FINE_CELLS), 255)
                    .astype(np.uint8).tobytes() if k > LARGE else b"" for b, k in zip(ends.tolist(), sizes.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *keys,
                 pa.array([x.tobytes() for x in cells], pa.binary()), pa.array([x.tobytes() for x in minima], pa.binary()),
                 pa.array(fine, pa.binary())],
                ["doc_id", "n_shingles", "key1", "key2", "cells", "minima", "fine"])
    return run


def _sign(size: int, near: Similarity):
    """(signature, doc_id) rows, once for equal sets that are read together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            values, rows = _sets(batch, size)
            total = np.zeros(batch.num_rows, np.uint64)
            np.add.at(total, rows, mix(values))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            order = np.lexsort((ids, total))
            once = np.zeros(len(order), bool)
            once[order[np.r_[True, total[order][1:] != total[order][:-1]]]] = True
            keep = once[rows]
            found, owner = signatures(values[keep], rows[keep], batch.num_rows, near)
            for at in range(0, len(found), 1 << 18):
                part = slice(at, at + (1 << 18))
                yield pa.RecordBatch.from_arrays([pa.array(found[part].view(np.int64)), pa.array(ids[owner[part]])],
                                                 ["signature", "doc_id"])
    return run


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut batches sorted by ``keys`` into one table per key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            now = tuple(c[a] for c in columns)
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            last = now
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def similar_links(values: np.ndarray, rows: np.ndarray, known: np.ndarray, near: Similarity) -> np.ndarray:
    """For each set the first of its component within these sets.

    Sets with one number in ``known`` are known to be in one component.

    Elements are ordered from rare to common.  Two similar sets share one of
    the first ``size - least overlap + 1`` elements of each in this order, so
    only sets met there are compared, and only while they are not yet in one
    component.
    """
    n_rows = len(known)
    _, first, which = np.unique(known, return_index=True, return_inverse=True)
    root = first[which]
    if not len(values):
        return root
    _, element, count = np.unique(values, return_inverse=True, return_counts=True)
    element = element.astype(np.int32)
    element = element[np.lexsort((element, count[element], rows))]
    sizes = np.bincount(rows, minlength=n_rows)
    first = np.cumsum(sizes) - sizes
    member = np.zeros(len(count), bool)
    seen: dict[int, list[int]] = {}
    # The first set met at each element, and whether all sets met there are in its component.
    earliest, joined = np.full(len(count), -1), np.ones(len(count), bool)
    common = count > 1

    def link(x: int, others: np.ndarray) -> None:
        """Join set ``x``, the one marked in ``member``, with those of ``others`` that are similar."""
        n, m = sizes[x], sizes[others]
        others = others[(100 * m >= near.percent * n) & (100 * n >= near.percent * m)]
        while len(others := others[root[others] != root[x]]):
            some, others = others[:16], others[16:]
            both = np.array([np.count_nonzero(member[element[first[y]:first[y] + sizes[y]]]) for y in some])
            for y in some[100 * both >= near.percent * (n + sizes[some] - both)]:
                if root[y] != root[x]:
                    root[root == max(root[x], root[y])] = min(root[x], root[y])

    # Sets with the fewest rare elements come first: others of their kind then meet them at once.
    rare = np.bincount(rows, weights=1.0 / count[element], minlength=n_rows) / np.maximum(sizes, 1)
    for x in np.argsort(rare, kind="stable").tolist():
        n = int(sizes[x])
        if not n:
            continue
        mine = element[first[x]:first[x] + n]
        prefix = mine[:n - -(-near.percent * n // 100) + 1]
        prefix = prefix[common[prefix]]
        met = prefix[earliest[prefix] >= 0]
        if len(met):
            member[mine] = True
            link(x, np.unique(earliest[met]))
            # Near copies have joined by now; the rest is looked up only where another component may be met.
            apart = met[~joined[met] | (root[earliest[met]] != root[x])].tolist()
            if apart:
                others = [np.array(seen[e]) for e in apart]
                link(x, np.unique(np.concatenate(others)))
                joined[apart] = [bool((root[y] == root[y[0]]).all()) for y in others]
            member[mine] = False
            joined[met] &= root[earliest[met]] == root[x]
        earliest[prefix[earliest[prefix] < 0]] = x
        for e in prefix.tolist():
            seen.setdefault(e, []).append(x)
    return root


def _compare(size: int, near: Similarity):
    """Links (a, b) that join the similar texts of each group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ["group", "block1", "block2"]):
            values, rows, done = [], [], 0
            for part in text_chunks(iter(group.to_batches()), "text"):
                v, r = _sets(part, size)
                values.append(v)
                rows.append(r + done)
                done += part.num_rows
            ids = group.column("doc_id").to_numpy()
            root = similar_links(np.concatenate(values), np.concatenate(rows), group.column("part").to_numpy(), near)
            linked = root != np.arange(done)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])
    return run


def _possible(near: Similarity):
    """Links between groups of which members share a signature and may be similar.

    Two sets differ in at least as many elements as their histograms do, so
    most pairs are ruled out by sizes and histograms.  The rest join their
    groups; links that would join them again are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in groups_of(batches, ["signature", "block1", "block2"]):
            ids, group, sizes = (bucket.column(c).to_numpy() for c in ("doc_id", "component", "n_shingles"))
            order = np.argsort(sizes, kind="stable")
            ids, group, sizes = ids[order], group[order].copy(), sizes[order]
            cells = np.frombuffer(b"".join(bucket.column("cells").to_pylist()), np.uint8).reshape(-1, CELLS)[order].astype(np.int16)
            finer = bucket.column("fine").to_pylist()
            finer = [np.frombuffer(finer[i], np.uint8).astype(np.int16) for i in order.tolist()]
            last = np.searchsorted(near.percent * sizes, 100 * sizes, side="right")
            links = []
            for x in range(len(ids) - 1):
                others = np.arange(x + 1, last[x])
                others = others[group[others] != group[x]]
                if len(others):
                    apart = np.abs(cells[others] - cells[x]).sum(axis=1)
                    for y in others[apart <= near.most_apart(sizes[others] + sizes[x])].tolist():
                        if group[y] != group[x] and not (len(finer[x]) and len(finer[y]) and np.abs(finer[x] - finer[y]).sum()
                                                         > near.most_apart(sizes[x] + sizes[y])):
                            links.append((ids[x], ids[y]))
                            group[group == group[y]] = group[x]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.array(c)) for c in zip(*links, strict=True)], ["a", "b"])
    return run


def _meetings(placed: DataFrame) -> DataFrame:
    """Deal the texts of each signature to pairs of blocks in which all from different groups meet.

    ``placed`` has ``signature, doc_id, component``.  The texts of a
    signature's largest group lie in blocks of their own, which meet only the
    blocks of the others: however many near copies share a signature, they
    are not compared with each other here.  A signature with few texts has
    one pair of blocks.
    """
    sizes = (placed.groupBy("signature", "component").count().groupBy("signature")
             .agg(F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("n"))
             .where("n > most.count")
             .selectExpr("signature", "most.component as largest", f"ceil((n - most.count) / {BLOCK}) as others",
                         f"ceil(most.count / {BLOCK}) as own"))
    return _met(placed.join(sizes, "signature"), "component", "doc_id").select("signature", "block1", "block2", "doc_id", "component")


def _met(rows: DataFrame, part: str, node: str) -> DataFrame:
    """A row for each pair of blocks, ``block1`` and ``block2``, that a text belongs to.

    Texts of the ``largest`` part lie in ``own`` blocks and meet only the
    ``others``, the blocks of the rest, which meet all blocks.
    """
    return (rows.withColumn("hash", F.xxhash64(node))
            .withColumn("mine", F.expr(f"if({part} = largest, others + pmod(hash, own), pmod(hash, others))"))
            .withColumn("other", F.explode(F.expr(f"if({part} = largest, sequence(0L, others - 1), "
                                                  "array_except(sequence(0L, others + own - 1), array(mine)))")))
            .withColumn("block1", F.least("mine", "other")).withColumn("block2", F.greatest("mine", "other")))


def links_within(docs: DataFrame, members: DataFrame, words_each: int, near: Similarity) -> DataFrame:
    """Links ``a, b`` that join the similar texts of each group, all compared in full.

    ``members`` lists the groups: ``node``, ``component`` and ``n_shingles``.
    A group of many shingles is dealt to blocks.  Each block is compared within
    itself and with a few texts that all blocks get, which joins most near
    copies.  Then only texts outside the group's largest part meet the other
    blocks, so a text is sent on once or twice, however large its group is.
    """
    weight = stage(members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("blocks"),
                                                    F.count("*").alias("n")).where("n > 1"), "weights")
    rows = members.join(if_small(weight), "component").withColumn("hash", F.xxhash64("node"))
    guide = (F.col("node") == F.col("component")) | (F.pmod("hash", "n") < GUIDES)
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own = stage(rows.withColumn("block1", F.explode(F.when(guide, every).otherwise(F.array(F.pmod("hash", "blocks")))))
                .select(F.col("node").alias("doc_id"), F.col("component").alias("group"), "block1",
                        F.col("block1").alias("block2"), F.col("node").alias("part")), "tasks")
    links = stage(_compared(docs, own, words_each, near), "compared")
    large = weight.where("blocks > 1").select("component")
    if large.isEmpty():
        return links
    parts = components(links).withColumnRenamed("component", "part")
    rows = stage(members.join(if_small(large), "component").join(parts, "node", "left")
                 .withColumn("part", F.coalesce("part", "node")), "parts")
    sizes = (rows.groupBy("component", "part").agg(F.sum("n_shingles").alias("size")).groupBy("component")
             .agg(F.max(F.struct("size", "part")).alias("most"), F.sum("size").alias("size"), F.count("*").alias("parts"))
             .where("parts > 1")
             .selectExpr("component", "most.part as largest", f"ceil((size - most.size) / {GROUP_SHINGLES}) as others",
                         f"ceil(most.size / {GROUP_SHINGLES}) as own"))
    apart = stage(_met(rows.join(if_small(stage(sizes, "sizes")), "component"), "part", "node")
                  .select(F.col("node").alias("doc_id"), F.col("component").alias("group"), "block1", "block2", "part"), "tasks")
    return links.unionByName(_compared(docs, apart, words_each, near))


def _compared(docs: DataFrame, tasks: DataFrame, words_each: int, near: Similarity) -> DataFrame:
    """Links between the similar texts of each pair of blocks; ``part`` tells which are joined already."""
    return (docs.join(if_small(tasks), "doc_id").select("group", "block1", "block2", "doc_id", "part", "text")
            .repartition("group", "block1", "block2").sortWithinPartitions("group", "block1", "block2")
            .mapInArrow(_compare(words_each, near), "a long, b long"))


def link_similar(docs: DataFrame, words_each: int = 5, percent: int = 80, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Components of texts linked by Jaccard similarity of their word shingles.

    A text's set holds its distinct runs of ``words_each`` words (A-Z read as
    a-z); a shorter text's whole word sequence is its one shingle; a text
    without words has an empty set and links with nothing.  Texts link when
    the shared shingles are at least ``percent`` % of all shingles of both.
    The result is exact: signatures miss no similar pair, and what shares one
    is compared in full.

    Returns a row per input row: ``doc_id, n_shingles, component_id``, the
    smallest id reachable by links.  Rows that share an id count as one
    document with several texts; a row without an id links with nothing and
    has no component.

    Texts that share a signature and look alike by a sketch form groups.
    Groups whose members share a signature too are joined, unless histograms
    rule out that those are similar.  Each group is then compared within one
    task, or block by block where it is large.  No step lists all pairs of a
    group.
    """
    near = Similarity(percent)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = docs.where("doc_id is not null")
    sets = stage(docs.mapInArrow(_describe(words_each), "doc_id long, n_shingles long, key1 long, key2 long, "
                                 "cells binary, minima binary, fine binary"), "sets")
    same = ["n_shingles", "key1", "key2"]
    firsts = stage(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                   .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "firsts")
    copies = stage(sets.join(firsts.where("n > 1"), same).where("doc_id != first").select("doc_id", "first"), "copies")

    bucket = Window.partitionBy("signature")
    shared = stage(known.mapInArrow(_sign(words_each, near), "signature long, doc_id long")
                   .withColumn("leader", F.min("doc_id").over(bucket)).withColumn("last", F.max("doc_id").over(bucket))
                   .where("leader != last").select("signature", "doc_id", "leader"), "shared")
    if shared.isEmpty():
        links = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    else:
        sketch = sets.select("doc_id", "n_shingles", "cells", "minima", "fine")
        sketch = stage(sketch.join(if_small(stage(shared.select("doc_id").distinct(), "members")), "doc_id", "left_semi")
                       .dropDuplicates(["doc_id"]), "sketches")
        equal = " + ".join(f"int(substr(minima, {2 * k + 1}, 2) = substr(other, {2 * k + 1}, 2))" for k in range(MINIMA))
        alike = (shared.where("doc_id != leader").select("doc_id", "leader").distinct()
                 .join(sketch.select("doc_id", "minima"), "doc_id")
                 .join(sketch.select(F.col("doc_id").alias("leader"), F.col("minima").alias("other")), "leader")
                 .where(F.expr(equal) >= ALIKE).select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
        alike = stage(alike, "alike")
        group = stage(components(alike), "groups")
        placed = stage(shared.select("signature", "doc_id").join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                       .withColumn("component", F.coalesce("component", "doc_id")), "placed")
        key = ["signature", "block1", "block2"]
        pairs = stage(_meetings(placed).join(sketch.select("doc_id", "n_shingles", "cells", "fine"), "doc_id")
                      .repartition(*key).sortWithinPartitions(*key)
                      .mapInArrow(_possible(near), "a long, b long").distinct(), "pairs")
        if not pairs.isEmpty():
            group = stage(components(alike.unionByName(pairs)), "groups")
        # A copy needs no comparison of its own: its first stands for it.
        members = (group.join(copies.select(F.col("doc_id").alias("node")).distinct(), "node", "left_anti")
                   .join(sketch.select(F.col("doc_id").alias("node"), "n_shingles"), "node"))
        compared = links_within(known, members, words_each, near)
        links = compared.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    # Copies of a text whose own component is larger are reached through its first.
    found = stage(components(links), "components")
    return (sets.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, words_each: int = 5, percent: int = 80, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``docs`` without the documents that a similar one with a smaller id stands for."""
    gone = stage(link_similar(docs, words_each, percent, doc_id, text).where("component_id != doc_id")
                 .select(F.col("doc_id").alias("__id")).distinct(), "gone")
    return docs.join(if_small(gone), F.col(f"`{doc_id}`") == F.col("__id"), "left_anti")
