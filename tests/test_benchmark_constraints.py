"""Constrained cross-validation against a naive loop over the same folds and grids."""

import pytest
from pyspark.sql import functions as F

from labelbench.operators import evaluated as E
from labelbench.operators import grids as G
from labelbench.operators import ranking as R
from labelbench.plans import tuning as T


def _metric(name, rows):
    rows = [r for r in rows if r[0] in ("f", "m")]  # other labels are in no cell
    answered = [r for r in rows if r[1] != "u"]
    wrong = sum(t != p for t, p in answered)
    away = len(rows) - len(answered)
    n, d = {"error_with_unknown": (wrong + away, len(rows)), "error_without_unknown": (wrong, len(answered)),
            "error_unknown": (away, len(rows))}[name]
    return n / d if d else None


def _naive(rows, grid, k, objective, constraint, bound):
    def label(r, c):
        below = [s < t for s, t in ((r.s1, c.t1), (r.s2, c.t2)) if t is not None and s is not None]
        given = sum(t is not None for t in (c.t1, c.t2))
        return "u" if given and len(below) == given and all(below) else r.gender_infered
    errors = []
    for fold in range(k):
        best = None
        for c in sorted(grid, key=lambda c: c.candidate_id):
            train = [(r.gender, label(r, c)) for r in rows if r.fold != fold]
            test = [(r.gender, label(r, c)) for r in rows if r.fold == fold]
            held = _metric(constraint, test)
            error = _metric(objective, train)
            if held is not None and held < bound and error is not None and (best is None or error < best[0]):
                best = (error, _metric(objective, test))
        errors.append(best[1] if best else 1.0)
    return None if None in errors else sum(errors) / k


@pytest.mark.parametrize("name", ["bounded_mistakes", "bounded_abstention"])
def test_constrained_benchmark_equals_naive_loop(spark, small_dir, name):
    objective, constraint, bound = T.BENCHMARKS[name]
    got = {r.provider: r.cv_error for r in
           T.repeated_cv(spark, small_dir, objective, constraint, bound, n_repeat=1, n_iter=6).collect()}
    scored = T._scored_copy(spark, small_dir)
    rows = R.stratified_kfold(E.drop_unknown(scored), k=T.K_FOLDS, seed=T.SHUFFLE_SEED).collect()
    low = min(r.fold for r in rows)
    grids = T.drawn_grids(spark, scored, [0], 6, G.CONSTANT).collect()
    for provider, error in got.items():
        mine = [type("Row", (), {**r.asDict(), "fold": r.fold - low}) for r in rows if r.provider == provider]
        want = _naive(mine, [g for g in grids if g.provider == provider], T.K_FOLDS, objective, constraint, bound)
        assert error == pytest.approx(want, abs=1e-9), provider


def test_impossible_bound_costs_one_everywhere(spark, small_dir):
    got = T.repeated_cv(spark, small_dir, bound=-1.0, n_repeat=1, n_iter=3)
    assert got.where(F.col("cv_error") != 1.0).count() == 0 and got.count() == 7
