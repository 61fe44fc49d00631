"""Components of graphs with long chains and nodes with many neighbours."""

import random

import pytest

from labelbench.llm import components as graphs


def _smallest(edges):
    root = {x: x for e in edges for x in e}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {(x, find(x)) for x in root}


@pytest.mark.parametrize("at_once", [7, 1_000_000])
def test_components_of_long_chains_take_few_rounds(spark, monkeypatch, at_once):
    monkeypatch.setattr(graphs, "EDGES", at_once)
    written, stage = [], graphs.stage
    monkeypatch.setattr(graphs, "stage", lambda df, name: written.append(name) or stage(df, name))
    draw = random.Random(4)
    path = draw.sample(range(10_000), 900)
    edges = [*zip(path, path[1:], strict=False), *((20_000 + i, 20_001 + i) for i in range(400)), *((40_000, 30_000 + i) for i in range(300)),
             *((draw.randrange(50_000, 50_400), draw.randrange(50_000, 50_400)) for _ in range(250))]
    edges = [(a, b) for a, b in edges if a != b]
    draw.shuffle(edges)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, min(at_once, 10_000))
    try:
        got = list(map(tuple, graphs.components(spark.createDataFrame(edges, "a long, b long").repartition(9)).collect()))
    finally:
        spark.conf.set(batch, before)
    assert len(got) == len(set(got)) and set(got) == _smallest(edges)
    assert at_once < 1000 or len(written) <= 6
