"""Hand-worked cases: small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labelbench.functions import metrics as M
from labelbench.functions.labels import apply_thresholds, translate_labels
from labelbench.functions.names import build_full_name, clean_name_part, form_encode, path_encode, title_case
from labelbench.operators import distributions as D
from labelbench.operators import grids as G
from labelbench.operators import lookups as LK
from labelbench.operators import ranking as R
from labelbench.operators import sweeps as SW
from labelbench.plans import enrichment as EN
from labelbench.providers import PROVIDERS
from labelbench.sources import responses as RS
from labelbench.sources.tables import MissingColumnsError, SCHEMAS, conform_names

PEOPLE = SCHEMAS["people"].simpleString()
RESPONSES = SCHEMAS["responses"].simpleString()
T0 = dt.datetime(2025, 1, 1)


def person(rid, first, middle="", last="doe", gender="f"):
    return (rid, first, middle, last, f"{first} {last}", gender, "made_up", T0)


def test_clean_name_part(spark):
    df = spark.createDataFrame([("ANNA",), ("J",), ("J.",), (None,), (" Li ",)], "x string")
    got = [r[0] for r in df.select(clean_name_part("x")).collect()]
    assert got == ["anna", "", "j.", "", " li "]


def test_build_full_name_does_not_trim(spark):
    df = spark.createDataFrame([("ab", "", "cd"), ("", "", "cd"), ("a", None, "cd")], "f string, m string, l string")
    got = [r[0] for r in df.select(build_full_name("f", "m", "l")).collect()]
    assert got == ["ab cd", " cd", " cd"]


def test_title_case_and_encodings(spark):
    df = spark.createDataFrame([("ab-cd o'ef",), ("ana maria*~",)], "x string")
    got = df.select(title_case("x"), form_encode("x"), path_encode("x")).collect()
    assert got[0][0] == "Ab-Cd O'Ef"
    assert got[1][1] == "ana+maria%2A~"
    assert got[1][2] == "ana%20maria%2A~"


def test_translate_labels_is_exact(spark):
    df = spark.createDataFrame([("gender_api", "male"), ("gender_api", "MALE"), ("gender_api", "f"),
                                ("gender_api", None), ("name_api", "MALE"), ("gender_guesser", "mostly_female"),
                                ("gender_guesser", "andy"), ("genderize_io", "")], "provider string, api_gender string")
    got = [r[0] for r in df.select(translate_labels()).collect()]
    assert got == ["m", "u", "f", "u", "m", "f", "u", "u"]


def test_thresholds_join_tests_with_and(spark):
    df = spark.createDataFrame([("f", 80.0, 50.0), ("f", 80.0, 500.0), ("f", 90.0, 50.0), ("f", None, 50.0)],
                               "label string, s1 double, s2 double")
    out = df.select(F.lit(90.0).alias("t1"), F.lit(100.0).alias("t2"), "*").select(
        apply_thresholds("label", "s1", "s2", "t1", "t2")).collect()
    assert [r[0] for r in out] == ["u", "f", "f", "f"]


def test_no_threshold_masks_nothing(spark):
    df = spark.createDataFrame([("m", 0.1, None)], "label string, s1 double, s2 double")
    out = df.select(F.lit(None).cast("double").alias("t1"), F.lit(None).cast("double").alias("t2"), "*")
    assert out.select(apply_thresholds("label", "s1", "s2", "t1", "t2")).first()[0] == "m"


def test_namsor_magnitude_before_threshold(spark):
    s1, _ = PROVIDERS["namsor"].scores()
    df = spark.createDataFrame([(-0.9,)], "api_scale double").select(s1.alias("s1"))
    assert df.first()[0] == pytest.approx(0.9)


def _cells(spark, values):
    names = ", ".join(f"{c} bigint" for c in M.METRIC_CELLS)
    return spark.createDataFrame([values], names)


def test_metrics_worked_example(spark):
    got = _cells(spark, (3, 1, 1, 2, 4, 1)).select(*M.all_metric_columns()).first().asDict()
    assert got["error_without_unknown"] == pytest.approx(0.3)
    assert got["error_with_unknown"] == pytest.approx(0.416667, abs=1e-6)
    assert got["error_unknown"] == pytest.approx(0.166667, abs=1e-6)
    assert got["error_gender_bias"] == pytest.approx(0.1)
    assert got["weighted_error"] == pytest.approx(0.326923, abs=1e-6)


def test_zero_denominators_give_null(spark):
    got = _cells(spark, (0, 0, 2, 0, 0, 3)).select(*M.all_metric_columns()).first().asDict()
    assert got["error_without_unknown"] is None and got["error_gender_bias"] is None
    assert got["error_with_unknown"] == 1.0 and got["error_unknown"] == 1.0 and got["weighted_error"] == 1.0


def test_fold_sizes_larger_first(spark):
    df = spark.createDataFrame([(i, "p", "f") for i in range(12)], "record_id bigint, provider string, gender string")
    sizes = sorted(R.kfold(df, k=5).groupBy("fold").count().collect())
    assert [r["count"] for r in sizes] == [3, 3, 2, 2, 2]
    with pytest.raises(ValueError):
        R.kfold(df, k=1)


def test_positions_ignore_partitioning(spark):
    df = spark.range(500).selectExpr("id AS record_id", "'p' AS provider")
    a = {r.record_id: r.position for r in R.seeded_shuffle(df, bucket_bits=4).collect()}
    b = {r.record_id: r.position for r in R.seeded_shuffle(df.repartition(7), bucket_bits=4).collect()}
    assert a == b and sorted(a.values()) == list(range(500))


def test_infeasible_only_candidate(spark):
    # cells giving errorCodedWithoutNA exactly 0.05 on test: 1 wrong of 20 answered
    rows = [(i, "gender_api", "f", "f", 99.0, 999.0) for i in range(19)] + [(19, "gender_api", "f", "m", 99.0, 999.0)]
    df = spark.createDataFrame(rows, "record_id bigint, provider string, gender string, gender_infered string, s1 double, s2 double")
    grid = spark.createDataFrame([("gender_api", 0, 0.0, 0.0)], "provider string, candidate_id int, t1 double, t2 double")
    cells = SW.subset_train_test_cells(df, grid, F.lit(True), F.lit(True))
    out = SW.tune(cells, ["provider"], "error_with_unknown", "error_without_unknown", 0.05).first()
    assert out.test_error == 1.0 and out.train_error is None and out.t1 is None and not out.feasible


def test_finalize_grid_rounds_then_dedups(spark):
    g = spark.createDataFrame([("gender_api", 0, 0.87301585, 1.0), ("gender_api", 1, 0.873016, 1.0),
                               ("gender_api", 2, 0.0, 0.0), ("namsor", 0, 0.5, None)],
                              "provider string, candidate_id int, t1 double, t2 double")
    got = sorted(tuple(r) for r in G.finalize_grid(g).collect())
    assert got == [("gender_api", 0, 0.873016, 1.0, False), ("gender_api", 1, 0.0, 0.0, True),
                   ("namsor", 0, 0.5, None, False), ("namsor", 1, 0.0, None, True)]


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 0.5), ("a", 1.0), ("b", 2.0)], "g string, v double")
    got = {(r.g, r.bin): r["count"] for r in D.histogram(df, ["g"], "v", bins=2).collect()}
    assert got[("a", 0)] == 1 and got[("a", 1)] == 2
    assert got[("b", 0)] == 0 and got[("b", 1)] == 1  # constant subset widened to [1.5, 2.5]


def _resolve(spark, people_rows, response_rows, provider):
    people = spark.createDataFrame(people_rows, PEOPLE)
    responses = spark.createDataFrame(response_rows, RESPONSES)
    keyed = LK.keyed_answers(people, responses, [provider])
    return {r.record_id: r for r in LK.resolve(keyed).collect()}


def test_best_evidence_tie_goes_to_space_variant(spark):
    got = _resolve(spark, [person(1, "ab", "cd")], [
        ("gender_api", "ab cd", "", '{"gender":"male","samples":10}', 200, T0),
        ("gender_api", "ab-cd", "", '{"gender":"female","samples":10}', 200, T0)], "gender_api")
    assert got[1].api_gender == "male" and got[1].chosen_pos == 0


def test_confident_non_gendered_variant_wins(spark):
    got = _resolve(spark, [person(1, "ab", "cd")], [
        ("name_api", "Ab Cd", "", '{"gender":"MALE","confidence":0.8}', 200, T0),
        ("name_api", "Ab-Cd", "", '{"gender":"NEUTRAL","confidence":1.0}', 200, T0)], "name_api")
    assert got[1].api_gender == "NEUTRAL" and got[1].chosen_pos == 1


def test_fallback_to_first_name(spark):
    got = _resolve(spark, [person(1, "ab", "cd"), person(2, "ef", "gh")], [
        ("gender_api", "ab cd", "", '{"gender":"unknown","samples":0}', 200, T0),
        ("gender_api", "ab-cd", "", '{"gender":"unknown","samples":0}', 200, T0),
        ("gender_api", "ab", "", '{"gender":"female","samples":5}', 200, T0),
        ("gender_api", "ef gh", "", '{"gender":"unknown","samples":0}', 200, T0)], "gender_api")
    assert got[1].api_gender == "female" and got[1].chosen_pos == 2
    assert not got[2].answered and got[2].chosen_pos is None


def test_latest_success_wins_and_failures_never_replace(spark):
    # made-up log: a failure after a success, and a later different answer
    got = _resolve(spark, [person(1, "ab")], [
        ("gender_api", "ab", "", '{"gender":"male","samples":3}', 200, T0),
        ("gender_api", "ab", "", '{"gender":"female","samples":4}', 200, T0 + dt.timedelta(days=1)),
        ("gender_api", "ab", "", '{"errmsg":"daily limit reached","errno":30}', 429, T0 + dt.timedelta(days=2)),
        ("gender_api", "ab", "", '{"gender":"ma', 200, T0 + dt.timedelta(days=3))], "gender_api")
    assert got[1].api_gender == "female"


def test_dictionary_hyphen_answer_is_final(spark):
    people = spark.createDataFrame([person(1, "ab", "cd"), person(2, "Ef"), person(3, "zz")], PEOPLE)
    dictionary = spark.createDataFrame([("ab-cd", "andy"), ("ab", "male"), ("EF", "female"), ("ef", "male")],
                                       "name string, label string")
    got = {r.record_id: (r.api_gender, r.via) for r in LK.lookup_dictionary(people, dictionary).collect()}
    assert got == {1: ("andy", "hyphen"), 2: ("female", "first"), 3: ("unknown", None)}
    enriched = EN.enrich(people, spark.createDataFrame([], RESPONSES), dictionary, "gender_guesser")
    assert {r.record_id: r.gender_infered for r in enriched.collect()} == {1: "u", 2: "f", 3: "u"}


def test_failure_reasons(spark):
    # made-up bodies, one deliberately truncated
    df = spark.createDataFrame([(None,), ("",), ('{"gender":"MA',), ("[1]",), ('{"errmsg":"x"}',), ('{"gender":null}',)],
                               "body string")
    got = [r[0] for r in df.select(RS.failure_reason(F.col("body"))).collect()]
    assert got == ["null", "empty", "malformed", "malformed", "errmsg", None]


def test_conform_requires_base_columns(spark):
    df = spark.createDataFrame([(1, None, "", "x", None, None)],
                               "record_id bigint, first_name string, middle_name string, last_name string, full_name string, gender string")
    assert conform_names(df).first()[1:] == ("", "", "x", "", "")
    with pytest.raises(MissingColumnsError):
        conform_names(df.drop("gender"))


def test_refresh_with_unknown_answer(spark):
    people = spark.createDataFrame([person(1, "ab")], PEOPLE)
    responses = spark.createDataFrame([
        ("gender_api", "ab", "", '{"gender":"male","samples":3}', 200, T0),
        ("gender_api", "ab", "", '{"gender":"unknown","samples":0}', 200, T0 + dt.timedelta(days=5))], RESPONSES)
    requests = spark.createDataFrame([(1, T0 + dt.timedelta(days=1), None), (1, T0 + dt.timedelta(days=2), "x"),
                                      (9, T0, None)], "record_id bigint, requested_at timestamp, reason string")
    out = EN.refreshed(people, responses, spark.createDataFrame([], "name string, label string"), requests,
                       "gender_api").collect()
    assert len(out) == 1
    r = out[0]
    assert (r.previous_gender_infered, r.gender_infered, r.changed) == ("m", "u", True)
    assert r.requested_at == T0 + dt.timedelta(days=2)


def test_vendor_latency_against_python(spark, small_dir):
    from labelbench.plans import scorecards
    from labelbench.sources.tables import read_table
    got = {r.provider: r for r in scorecards.vendor_latency(spark, small_dir).collect()}
    seen = {}
    for r in read_table(spark, small_dir, "evaluations").collect():
        d = (r.api_duration or "").strip()
        if d.endswith("ms") and d[:-2].strip().replace(".", "", 1).isdigit():
            seen[(r.record_id, r.provider)] = float(d[:-2])
    by = {}
    for (_, p), v in seen.items():
        by.setdefault(p, []).append(v)
    assert set(got) == set(by)
    for p, vals in by.items():
        assert got[p].n_lookups == len(vals)
        assert got[p].mean_ms == pytest.approx(sum(vals) / len(vals))
        assert (got[p].min_ms, got[p].max_ms) == (min(vals), max(vals))
        srt = sorted(vals)
        assert srt[0] <= got[p].median_ms <= srt[-1]


def test_three_row_matrix_view(spark):
    from labelbench.operators.confusion import cells_view
    names = ", ".join(f"{c} bigint" for c in M.CELLS)
    cells = spark.createDataFrame([("p", 3, 1, 1, 2, 4, 1, 0, 5, 6)], "provider string, " + names)
    got = {r.truth: (r.f_pred, r.m_pred, r.u_pred) for r in cells_view(cells).collect()}
    assert got == {"f": (3, 1, 1), "m": (2, 4, 1), "u": (0, 5, 6)}
