"""The own name model, and all services on newly loaded names, against plain loops."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest
from labelbench.plans.name_model import fit_name_model, own_name_model, predict_gender

NAMES = "record_id long, first_name string, middle_name string, last_name string, full_name string, gender string"
# Made-up people: padded, missing and repeated names, and truths that do not count.
PEOPLE = [(1, "Anna", None, "x", None, "f"), (2, " anna", "", "y", None, "f"), (3, "Hanna", None, None, None, "f"), (4, "Otto", None, None, None, "m"),
          (5, None, None, None, "otto z", "m"), (6, "Ot", None, None, None, "m"), (7, "Anna", None, None, None, "u"), (8, None, " ", None, "", "f"),
          (9, None, None, "Q", None, None), (10, "A" * 5000, None, None, None, "F")]


def _parts(name):
    marked = f"^{name}$"
    return {marked[i:i + n] for n in (2, 3, 4) for i in range(max(1, len(marked) - n + 1))} | {"=" + name, ""}


def test_model_equals_counting_parts(spark):
    people = spark.createDataFrame(PEOPLE, NAMES)
    names = {i: next((x for x in ((f or "").strip(), (full or "").strip().split(" ")[0], (m or "").strip(), (last or "").strip()) if x), None)
             for i, f, m, last, full, _ in PEOPLE}
    counts, total = defaultdict(Counter), Counter()
    for i, *_, gender in PEOPLE:
        if gender in ("f", "m") and names[i]:
            total[gender] += 1
            for part in _parts(names[i].lower()):
                counts[part][gender] += 1
    want = {}
    for part, c in counts.items():
        f, m = c["f"] + 0.5, c["m"] + 0.5
        want[part] = math.log(f / m) if not part else math.log(f / (total["f"] + 1)) - math.log(m / (total["m"] + 1))
    model = fit_name_model(people)
    assert {r.part: r.weight / 1e6 for r in model.collect()} == pytest.approx(want, abs=1e-6)
    for r in predict_gender(people, model).collect():
        score = sum(want.get(p, 0) for p in _parts(names[r.record_id].lower())) if names[r.record_id] else 0
        assert r.gender_infered == ("u" if abs(score) < 1e-5 else "f" if score > 0 else "m")
        assert r.confidence == pytest.approx(1 / (1 + math.exp(-abs(score) / 4)), abs=1e-5)


def test_model_is_stored_and_good_enough(spark, medium_dir, scratch):
    rows = own_name_model(spark, medium_dir, f"{scratch}/model")
    assert spark.read.parquet(f"{scratch}/model/report").first().error_with_unknown <= 0.12
    people = spark.read.parquet(f"{medium_dir}/people.parquet")
    again = predict_gender(people.drop("gender"), spark.read.parquet(f"{scratch}/model/model"))
    assert sorted(again.collect()) == sorted(rows.collect()) and rows.count() == people.count()


def _scores(provider, body):
    a = json.loads(body)
    if provider.startswith("gender_api"):
        return a.get("accuracy"), a.get("samples")
    if provider.startswith("name_api"):
        return a.get("confidence"), None
    if provider == "namsor":
        return abs(a["scale"]) if a.get("scale") is not None else None, None
    if provider == "genderize_io":
        return tuple(1.0 if a.get(x) is None else float(a[x]) for x in ("probability", "count"))
    return {"male": 1.0, "female": 1.0, "mostly_male": 0.75, "mostly_female": 0.75}.get(a["gender"], 0.0), None
