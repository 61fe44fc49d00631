"""Comparisons between services against plain loops over the same rows."""

import json
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from labelbench.operators import evaluated as E
from labelbench.plans import comparisons as C
from labelbench.plans import tuning as T
from labelbench.providers import PROVIDER_NAMES, RESPONSE_PROVIDERS
from labelbench.sources.tables import read_table


def _rows(spark, folder):
    return E.labelled_answers(read_table(spark, folder, "evaluations")).collect()


def test_pairs_of_services_equal_a_loop(spark, small_dir):
    answers = {(r.record_id, r.provider): (r.gender, r.gender_infered) for r in _rows(spark, small_dir)}
    ids = {record for record, _ in answers}
    got = {(r.provider_a, r.provider_b): r for r in C.compare_services(spark, small_dir).collect()}
    assert set(got) == set(combinations(sorted(PROVIDER_NAMES), 2))
    for (a, b), row in got.items():
        both = [(answers[i, a], answers[i, b]) for i in ids if (i, a) in answers and (i, b) in answers]
        both = [(x[1] == x[0], y[1] == y[0], x[1] == y[1]) for x, y in both if x[0] == y[0] and x[0] in ("f", "m")]
        only_a, only_b = sum(x and not y for x, y, _ in both), sum(y and not x for x, y, _ in both)
        assert (row.n_records, row.only_a_right, row.only_b_right) == (len(both), only_a, only_b)
        assert row.both_right == sum(x and y for x, y, _ in both) and row.same_prediction == sum(s for *_, s in both)
        assert row.none_right == len(both) - only_a - only_b - row.both_right
        assert row.statistic == (pytest.approx((only_a - only_b) ** 2 / (only_a + only_b)) if only_a + only_b else None)


def test_cascade_equals_a_greedy_loop(spark, small_dir):
    truths, labels = defaultdict(set), defaultdict(dict)
    for r in _rows(spark, small_dir):
        truths[r.record_id].add(r.gender)
        labels[r.record_id][r.provider] = r.gender_infered
    truth = {i: next(iter(t)) for i, t in truths.items() if t in ({"f"}, {"m"})}
    chain, left = dict.fromkeys(truth, "u"), sorted(PROVIDER_NAMES)
    for row in sorted(C.service_cascade(spark, small_dir).collect()):
        after = {p: {i: c if c != "u" else labels[i].get(p, "u") for i, c in chain.items()} for p in left}
        bad = {p: sum(x != truth[i] for i, x in a.items()) for p, a in after.items()}
        best = min(left, key=bad.get)
        assert (row.provider, row.n_asked) == (best, sum(c == "u" for c in chain.values()))
        assert row.error_with_unknown == pytest.approx(bad[best] / len(truth))
        chain = after[best]
        left.remove(best)
    assert not left


def test_drift_compares_first_and_latest_answers(spark, scratch):
    # Made-up answers for the test.
    def row(name, gender, day, body=None):
        return ("gender_api", name, "", body or json.dumps({"gender": gender}), f"2025-01-0{day}")
    rows = [row("a", "male", 1), row("a", "female", 2), row("a", "female", 2), row("b", "male", 1), row("b", "unknown", 3),
            row("b", "female", 2), row("c", "male", 1), row("c", "male", 2), row("d", "male", 1), row("e", "", 1, "broken"),
            row("d", "", 2, '{"errmsg": "busy"}')]
    (spark.createDataFrame(rows, "provider string, query_name string, query_surname string, body string, fetched_at string")
     .withColumn("fetched_at", F.to_timestamp("fetched_at")).write.parquet(f"{scratch}/responses.parquet"))
    got = {r.provider: tuple(r)[1:] for r in C.answer_drift(spark, scratch).collect()}
    assert set(got) == set(RESPONSE_PROVIDERS)
    assert got["gender_api"] == (4, 3, 2, 1, pytest.approx(2 / 3))
    assert got["namsor"] == (0, 0, 0, 0, None)


def test_settings_and_overview_keep_their_laws(spark, small_dir):
    settings = T.cv_settings(spark, small_dir).collect()
    assert len({(r.provider, r.split, r.constraint_on) for r in settings}) == len(settings) == 28
    assert all(r.cv_error is None or r.infeasible_folds / 5 <= r.cv_error <= 1 for r in settings)
    places = (T.benchmark_overview(spark, small_dir, n_repeat=2, n_iter=4).groupBy("benchmark")
              .agg(F.sum("first_places"), F.sum("second_places"), F.sum("average_place"), F.count("*")).collect())
    assert sorted(tuple(r) for r in places) == [(b, 2, 2, 28.0, 7) for b in sorted(T.BENCHMARKS)]
