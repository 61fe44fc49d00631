"""Property tests on small rows built here: the candidate sweep equals a
brute-force count, and the error metrics obey their algebraic laws."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from labelbench.functions import metrics as M
from labelbench.operators import sweeps as SW

ROW_SCHEMA = StructType([
    StructField("record_id", LongType()), StructField("provider", StringType()),
    StructField("gender", StringType()), StructField("gender_infered", StringType()),
    StructField("s1", DoubleType()), StructField("s2", DoubleType()),
])
GRID_SCHEMA = StructType([
    StructField("provider", StringType()), StructField("candidate_id", IntegerType()),
    StructField("t1", DoubleType()), StructField("t2", DoubleType()),
])

# Scores and thresholds share values so that ties (a score equal to a
# threshold) and nulls occur often.
SCORES = st.sampled_from([None, -1.0, 0.0, 0.5, 1.0, 2.0, 2.5, 10.0])
THRESHOLDS = st.sampled_from([0.0, 0.5, 1.0, 2.0, 3.0, 11.0])
LABELS = st.sampled_from(["f", "m", "u"])
PROVIDERS = st.sampled_from(["p1", "p2"])

ROWS = st.lists(st.tuples(PROVIDERS, LABELS, LABELS, SCORES, SCORES), min_size=1, max_size=40)
GRIDS = st.lists(st.tuples(PROVIDERS, THRESHOLDS, st.one_of(st.none(), THRESHOLDS)),
                 min_size=1, max_size=8)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


def _abstains(s1, s2, t1, t2):
    below1 = t1 is None or (s1 is not None and s1 < t1)
    below2 = t2 is None or (s2 is not None and s2 < t2)
    return (t1 is not None or t2 is not None) and below1 and below2


def _brute_cells(rows, grid):
    """Cells per (provider, candidate_id) by relabelling every row."""
    out = {}
    for provider, cid, t1, t2 in grid:
        cells = Counter()
        for _, p, truth, label, s1, s2 in rows:
            if p != provider or truth not in ("f", "m"):
                continue
            if label in ("f", "m") and _abstains(s1, s2, t1, t2):
                label = "u"
            cells[truth + label] += 1
        if any(r[1] == provider and r[2] in ("f", "m") for r in rows):
            out[(provider, cid)] = tuple(cells[c] for c in M.METRIC_CELLS)
    return out


def _frames(spark, rows, grid):
    rows = [(i, *r) for i, r in enumerate(rows)]
    grid = [(p, i, t1, t2) for i, (p, t1, t2) in enumerate(grid)]
    return rows, grid, spark.createDataFrame(rows, ROW_SCHEMA), spark.createDataFrame(grid, GRID_SCHEMA)


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 2])
@SETTINGS
@given(rows=ROWS, grid=GRIDS)
def test_candidate_cells_equal_brute_force(spark, broadcast_rows, rows, grid):
    """Grids above the broadcast bound give the same cells."""
    rows, grid, rdf, gdf = _frames(spark, rows, grid)
    saved = SW.GRID_BROADCAST_ROWS
    try:
        SW.GRID_BROADCAST_ROWS = broadcast_rows
        got = {(r.provider, r.candidate_id): tuple(r[c] for c in M.METRIC_CELLS)
               for r in SW.candidate_cells(rdf, gdf).collect()}
    finally:
        SW.GRID_BROADCAST_ROWS = saved
    assert got == _brute_cells(rows, grid)


@SETTINGS
@given(rows=ROWS, grids=st.lists(GRIDS, min_size=2, max_size=3))
def test_grids_of_several_repetitions_equal_brute_force(spark, rows, grids):
    """Each repetition's cells follow from its own thresholds, fold by fold."""
    rows = [(i, *r) for i, r in enumerate(rows)]
    drawn = [(p, r, i, t1, t2) for r, grid in enumerate(grids) for i, (p, t1, t2) in enumerate(grid)]
    gdf = spark.createDataFrame(drawn, "provider string, repetition int, candidate_id int, t1 double, t2 double")
    rdf = spark.createDataFrame(rows, ROW_SCHEMA).selectExpr("*", "record_id % 2 AS fold")
    got = {(r.repetition, r.fold, r.provider, r.candidate_id): tuple(r[c] for c in M.METRIC_CELLS)
           for r in SW.candidate_cells(rdf, gdf, ["fold"]).collect()}
    assert got == {(r, fold, *key): cells for r in range(len(grids)) for fold in (0, 1) for key, cells in _brute_cells(
        [x for x in rows if x[0] % 2 == fold], [(p, i, t1, t2) for p, n, i, t1, t2 in drawn if n == r]).items()}


CELLS = st.lists(st.tuples(*[st.integers(0, 30)] * 6), min_size=1, max_size=25)


@SETTINGS
@given(cells=CELLS)
def test_metric_laws(spark, cells):
    df = spark.createDataFrame(cells, list(M.METRIC_CELLS))
    rows = df.select(
        M.error_without_unknown().alias("ewo"), M.error_with_unknown().alias("ewu"),
        M.error_gender_bias().alias("bias"), M.error_unknown().alias("eu"),
        M.weighted_error(eps=0.0).alias("w0"), M.weighted_error(eps=1.0).alias("w1"),
        M.weighted_error().alias("w"),
    ).collect()
    for r in rows:
        # Weighting abstentions by 0 ignores them; by 1 counts them as mistakes.
        assert (r.w0 is None) == (r.ewo is None) and (r.w1 is None) == (r.ewu is None)
        if r.ewo is not None:
            assert r.w0 == pytest.approx(r.ewo)
        if r.ewu is not None:
            assert r.w1 == pytest.approx(r.ewu)
        if r.bias is not None:
            assert abs(r.bias) <= r.ewo + 1e-12
        if r.w is not None and r.ewo is not None:
            assert min(r.ewo, r.ewu) - 1e-12 <= r.w <= max(r.ewo, r.ewu) + 1e-12


@SETTINGS
@given(rows=ROWS, thresholds=st.lists(THRESHOLDS, min_size=2, max_size=6, unique=True))
def test_abstention_never_falls_as_a_threshold_rises(spark, rows, thresholds):
    thresholds = sorted(thresholds)
    grid = [("p1", t, None) for t in thresholds]
    rows = [("p1", *r[1:]) for r in rows]
    _, grid, rdf, gdf = _frames(spark, rows, grid)
    cells = SW.candidate_cells(rdf, gdf).select(
        "candidate_id", M.error_unknown().alias("eu")).collect()
    by_id = {r.candidate_id: r.eu for r in cells}
    seq = [by_id[cid] for _, cid, _, _ in grid if cid in by_id]
    seq = [x for x in seq if x is not None]
    assert seq == sorted(seq)
