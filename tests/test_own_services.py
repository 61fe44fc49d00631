"""A described service is tuned and scored as a plain loop over its answers says."""

import datetime as dt
import json

from labelbench.plans.own_services import HOUSE_CANDIDATES, HOUSE_SERVICE, custom_service, evaluate_service
from labelbench.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1)
# Made-up names and answers: (name, truth, answer).
PEOPLE = [("ab", "f", {"gender": "female", "count": 5, "probability": 0.7}), ("cd", "m", {"gender": "female", "count": 20, "probability": 0.7}),
          ("ef", "m", {"gender": "male", "count": 500, "probability": 0.99}), ("gh", "f", {"gender": "female", "count": 50, "probability": 0.97}),
          ("ij", "m", {"gender": "male", "count": 2000, "probability": 0.6}), ("kl", "f", {"gender": "female"}),
          ("mn", None, {"gender": None}), ("op", "u", None)]


def _tables(spark, people):
    rows = [(i, n, "", "doe", f"{n} doe", g, "made_up", T0) for i, (n, g, _) in enumerate(people)]
    answers = [("genderize_io", n, "", json.dumps(a), 200, T0) for n, _, a in people if a]
    return spark.createDataFrame(rows, SCHEMAS["people"]), spark.createDataFrame(answers, SCHEMAS["responses"])


def _label(answer, t1, t2):
    if not answer or not answer["gender"]:
        return "u"
    low = answer.get("count", 1.0) < t1 and answer.get("probability", 1.0) < t2
    return "u" if low else answer["gender"][0]


def test_tuned_like_a_plain_loop(spark):
    errors = []
    for t1, t2 in HOUSE_CANDIDATES:
        pairs = [(g, _label(a, t1, t2)) for _, g, a in PEOPLE if g in ("f", "m")]
        told = [(g, x) for g, x in pairs if x != "u"]
        if 1 - len(told) / len(pairs) < 0.25:
            errors.append((sum(g != x for g, x in told) / len(told), t1, t2))
    error, t1, t2 = min(errors, key=lambda e: e[0])
    rows, report = evaluate_service(*_tables(spark, PEOPLE), HOUSE_SERVICE, HOUSE_CANDIDATES)
    [r] = report.collect()
    assert (r.t1, r.t2, r.error_without_unknown) == (t1, t2, error)
    got = {r.record_id: r for r in rows.collect()}
    assert [got[i].gender_infered for i in range(len(PEOPLE))] == [_label(a, t1, t2) for _, _, a in PEOPLE]
    assert (got[5].score1, got[5].score2, got[7].score1, got[7].api_gender) == (1.0, 1.0, None, None)


def test_labels_stay_untuned_where_no_candidate_qualifies(spark):
    rows, report = evaluate_service(*_tables(spark, PEOPLE), HOUSE_SERVICE, HOUSE_CANDIDATES, bound=-1.0)
    assert report.first().t1 is None
    assert {r.record_id: r.gender_infered for r in rows.collect()}[1] == "f"


def test_one_row_per_person(spark, odd_dir):
    assert custom_service(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/people.parquet").count()
