"""The manifest against a tree hashed level by level on small rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from labelbench.llm import manifest
from labelbench.llm.manifest import OpenTree, build_manifest, folded, leaf_hash, levels_of, siblings


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root and siblings of every leaf, level by level."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        below = [[x for i in run for x in below[i]] for run in runs]
        nodes = [h(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 28, 100])
def test_appended_tree_equals_levels(n):
    nodes = [h(str(i)) for i in range(n)]
    grown = OpenTree(levels_of(n))
    for node in nodes:
        grown.append(node)
    root, proofs = tree(nodes)
    assert grown.close() == root
    assert ["".join(a + b for a, b in w) for w in grown.witnesses] == ["".join(p) for p in proofs]


@pytest.mark.parametrize("source_count", [1, 5])
def test_manifest_of_odd_rows(spark, source_count):
    # Made-up rows: one large source, nulls everywhere, an empty and a long text, a clashing column name.
    rows = [(i, None if i % 50 == 3 else f"line {i}\nend é", "big") for i in range(5000)]
    if source_count > 1:
        rows += [(7001, "", None), (7002, "x" * 100_000, "é"), (None, "no id", "z"), (-4, "a", "z"), (7003, "b", "S")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, total int").repartition(7)
    leaves = df.select("doc_id", "source", "total", leaf_hash("doc_id", "text").alias("leaf"), leaf_hash("doc_id", F.replace("text", F.lit("\n"), F.lit(""))).alias("received"))
    got = {r.doc_id: r for r in build_manifest(leaves).withColumns({"proof": siblings(), "back": folded("leaf"), "changed": folded("received")}).collect()}

    def leaf(i, text):
        return h(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (i, text)))
    names = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[2] == s), key=lambda r: (r[0] is not None, r[0] or 0)) for s in names}
    trees = {s: tree([leaf(*r[:2]) for r in members[s]]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    assert len(got) == len(rows)
    for s, top in zip(names, above, strict=True):
        for (i, text, _), proof in zip(members[s], trees[s][1], strict=True):
            r = got[i]
            assert (r.source, r.leaf, r.subroot, r.root, r.proof) == (s, leaf(i, text), trees[s][0], root, "".join(proof + top))
            assert r.back == root and (r.changed == root) == ("\n" not in (text or ""))


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], "doc_id long, source string, leaf string")).count() == 0
    assert manifest.BLOCK == 3 ** manifest.LEVELS
