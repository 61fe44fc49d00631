"""Laws of folds, grids and cross-validation, and CV against a naive loop."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from labelbench.operators import evaluated as E
from labelbench.operators import ranking as R
from labelbench.plans import scorecards, tuning
from labelbench.sources.tables import read_table


def test_stratified_folds_cut_each_class_evenly(spark, small_dir):
    folds = tuning.stratified_kfold(spark, small_dir)
    sizes = defaultdict(list)
    for r in folds.groupBy("provider", "gender", "fold").count().collect():
        sizes[(r.provider, r.gender)].append((r.fold, r["count"]))
    for key, fs in sizes.items():
        counts = [c for _, c in sorted(fs)]
        assert max(counts) - min(counts) <= 1, key
        assert counts == sorted(counts, reverse=True), key
    prepared = E.prepared_rows(read_table(spark, small_dir, "evaluations"))
    assert folds.count() == prepared.count() == folds.select("record_id", "provider").distinct().count()


def test_kfold_and_positions(spark, small_dir):
    pos = tuning.seeded_shuffle(spark, small_dir)
    per = pos.groupBy("provider").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("mx"),
                                      F.countDistinct("position").alias("d")).collect()
    for r in per:
        assert r.mx == r.n - 1 and r.d == r.n
    kf = tuning.kfold(spark, small_dir).groupBy("provider", "fold").count().collect()
    by = defaultdict(list)
    for r in kf:
        by[r.provider].append(r["count"])
    for counts in by.values():
        assert max(counts) - min(counts) <= 1


def test_drawn_grids_follow_their_laws(spark, small_dir):
    g = tuning.provider_grids(spark, small_dir, n_iter=5, method="square", seed=3)
    rows = g.collect()
    by = defaultdict(list)
    for r in rows:
        by[r.provider].append(r)
    ev = E.scored_answers(read_table(spark, small_dir, "evaluations")).filter(F.col("gender_infered").isin("f", "m"))
    observed = defaultdict(set)
    for r in ev.select("provider", "s1", "s2").collect():
        observed[(r.provider, 1)].add(None if r.s1 is None else round(r.s1, 6))
        observed[(r.provider, 2)].add(None if r.s2 is None else round(r.s2, 6))
    for p, cands in by.items():
        cands.sort(key=lambda r: r.candidate_id)
        assert [c.candidate_id for c in cands] == list(range(len(cands)))
        assert cands[-1].t1 == 0.0
        n_scores = 2 if p in ("gender_api", "gender_api_full", "genderize_io") else 1
        assert len(cands) <= 5 ** n_scores + 1
        for c in cands[:-1]:
            assert c.t1 in observed[(p, 1)]
            if n_scores == 2:
                assert c.t2 in observed[(p, 2)]
            else:
                assert c.t2 is None
    again = tuning.provider_grids(spark, small_dir, n_iter=5, method="square", seed=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def _naive_metric(cells, name):
    ff, fm, fu, mf, mm, mu = (cells[c] for c in ("ff", "fm", "fu", "mf", "mm", "mu"))
    a, w, n = ff + fm + mf + mm, fm + mf, fu + mu
    if name == "error_with_unknown":
        return None if a + n == 0 else (w + n) / (a + n)
    if name == "error_without_unknown":
        return None if a == 0 else w / a
    raise KeyError(name)


def _naive_cells(rows, t1, t2):
    cells = defaultdict(int)
    for truth, label, s1, s2 in rows:
        masked = (t1 is not None or t2 is not None) and (t1 is None or (s1 is not None and s1 < t1)) \
            and (t2 is None or (s2 is not None and s2 < t2))
        pred = "u" if masked else label
        if truth in ("f", "m"):
            cells[truth + pred] += 1
    return cells


def test_cv_matches_naive_loop(spark, small_dir):
    got = {r.provider: r.cv_error for r in tuning.cv_score(spark, small_dir).collect()}
    folded = tuning.stratified_kfold(spark, small_dir).join(
        tuning.prepare_for_tuning(spark, small_dir), ["record_id", "provider", "gender"])
    grid = read_table(spark, small_dir, "threshold_grids").collect()
    rows = defaultdict(list)
    for r in folded.collect():
        rows[r.provider].append((r.fold, r.gender, r.gender_infered, r.s1, r.s2))
    for provider, prow in rows.items():
        cands = sorted((g.candidate_id, g.t1, g.t2) for g in grid if g.provider == provider)
        errors = []
        for fold in range(5):
            train = [x[1:] for x in prow if x[0] != fold]
            test = [x[1:] for x in prow if x[0] == fold]
            best = None
            for cid, t1, t2 in cands:
                tr = _naive_metric(_naive_cells(train, t1, t2), "error_with_unknown")
                te_cells = _naive_cells(test, t1, t2)
                con = _naive_metric(te_cells, "error_without_unknown")
                if con is None or not con < 0.05:
                    continue
                key = (tr is None, tr if tr is not None else 0.0, cid)
                if best is None or key < best[0]:
                    best = (key, _naive_metric(te_cells, "error_with_unknown"))
            errors.append(1.0 if best is None else best[1])
        want = None if any(e is None for e in errors) else sum(errors) / 5
        assert got[provider] == pytest.approx(want), provider


def test_zero_grid_cv_is_mean_of_untuned_fold_errors(spark, small_dir):
    from labelbench.operators import sweeps as SW
    folded = R.stratified_kfold(E.prepared_rows(read_table(spark, small_dir, "evaluations")), k=5)
    zero = spark.createDataFrame([(p, 0, 0.0, None) for p in ["gender_api", "namsor"]],
                                 "provider string, candidate_id int, t1 double, t2 double")
    cells = SW.fold_train_test_cells(folded, zero, 5)
    cv = {r.provider: r.cv_error for r in SW.cross_validate(cells, "error_with_unknown", k=5).collect()}
    from labelbench.functions.metrics import cell_counts, error_with_unknown
    per_fold = folded.groupBy("provider", "fold").agg(*cell_counts()).select(
        "provider", error_with_unknown().alias("e")).groupBy("provider").agg(F.avg("e").alias("m"))
    for r in per_fold.filter(F.col("provider").isin("gender_api", "namsor")).collect():
        assert cv[r.provider] == pytest.approx(r.m)


def test_benchmark_places_are_permutations(spark, small_dir):
    b = tuning._benchmark(spark, small_dir, "weighted", n_repeat=2, n_iter=5).collect()
    by = defaultdict(list)
    for r in b:
        by[r.repetition].append(r.place)
        assert r.cv_error is None or 0.0 <= r.cv_error <= 1.0
    assert {k: sorted(v) for k, v in by.items()} == {0: list(range(1, 8)), 1: list(range(1, 8))}


def test_weighted_error_lies_between(spark, small_dir):
    for r in scorecards.all_errors(spark, small_dir).collect():
        lo, hi = sorted([r.error_without_unknown, r.error_with_unknown])
        assert lo - 1e-12 <= r.weighted_error <= hi + 1e-12
        assert abs(r.error_gender_bias) <= r.error_without_unknown + 1e-12


def test_threshold_sweep_zero_candidate_is_untuned_error(spark, small_dir):
    sweep = {(r.provider, r.candidate_id): r.error for r in tuning.threshold_sweep(spark, small_dir).collect()}
    grid = read_table(spark, small_dir, "threshold_grids").collect()
    untuned = {r.provider: r.error_with_unknown for r in scorecards.all_errors(spark, small_dir).collect()}
    for g in grid:
        if g.t1 == 0 and (g.t2 is None or g.t2 == 0):
            assert sweep[(g.provider, g.candidate_id)] == pytest.approx(untuned[g.provider])


def test_benchmark_table_has_average_row(spark):
    cv = spark.createDataFrame([("a", 0, 0.1), ("a", 1, 0.3), ("b", 0, None), ("b", 1, 0.5)],
                               "provider string, repetition int, cv_error double")
    got = {r.repetition: (r.a, r.b) for r in tuning.benchmark_table(cv, ["a", "b"]).collect()}
    assert got["0"] == (0.1, None) and got["1"] == (0.3, 0.5)
    assert got["average error"][0] == pytest.approx(0.2) and got["average error"][1] == pytest.approx(0.5)
