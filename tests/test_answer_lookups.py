"""Lookups without bodies and as of a time, against plain loops over a made-up log."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from labelbench.operators import lookups as LK
from labelbench.plans import comparisons, enrichment
from labelbench.sources import responses as RS
from labelbench.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def log():
    """Answers made up for the test: failures, repeats, and different answers at the same time."""
    chance = random.Random(3)
    bodies = ['{"gender":"male","samples":5}', '{"gender":"female","samples":9}', '{"gender":"unknown","samples":0}', '{"errmsg":"x"}', "", None]
    return [("gender_api", chance.choice(["ann", "bob", "cy", "ann lee"]), "", chance.choice(bodies), 200, T0 + dt.timedelta(minutes=chance.randrange(12)))
            for _ in range(90)]


def _good(body):
    return bool(body) and "errmsg" not in body


def test_facts_without_bodies_equal_those_of_the_current_answer(spark, log):
    df = spark.createDataFrame(log, SCHEMAS["responses"]).repartition(4)
    columns = [*RS.KEY, "n_rows", "n_ok", "_gender", "_evidence"]
    want = LK.with_answer_fields(RS.key_summary(df)).select(*columns)
    assert sorted(LK.answer_facts(df).select(*columns).collect()) == sorted(want.collect())


def test_answers_before_a_time(spark, log):
    asked = [(i, "gender_api", name, "", T0 + dt.timedelta(minutes=m, seconds=s)) for i, (name, m, s) in enumerate(
        (n, m, s) for n in ("ann", "bob", "cy", "ann lee", "nobody") for m in range(-1, 13) for s in (0, 30))]
    keys = spark.createDataFrame(asked, "record_id long, provider string, query_name string, query_surname string, since timestamp")
    got = {r.record_id: (r.n_rows, r.n_ok, r.body) for r in LK.answers_as_of(keys, spark.createDataFrame(log, SCHEMAS["responses"]), "since").collect()}
    for i, _, name, _, since in asked:
        seen = [r for r in log if r[1] == name and r[5] < since]
        good = [(r[5], r[3]) for r in seen if _good(r[3])]
        assert got[i] == (len(seen), len(good), max(good)[1] if good else None)


@pytest.mark.parametrize("job", [enrichment.pending_requests, enrichment.enrichment_status])
def test_counting_jobs_do_not_read_current_bodies(spark, small_dir, job, monkeypatch):
    """The summary that carries bodies through a shuffle is not used."""
    monkeypatch.setattr(LK, "key_summary", None)
    assert job(spark, small_dir).count() > 0


def test_every_pair_of_services_has_a_row_without_data(spark, scratch):
    spark.createDataFrame([], SCHEMAS["evaluations"]).write.parquet(f"{scratch}/evaluations.parquet")
    rows = comparisons.compare_services(spark, scratch)
    assert rows.count() == 21 and rows.where("n_records != 0 OR statistic IS NOT NULL").count() == 0
    assert rows.agg(F.countDistinct("provider_a")).first()[0] == 6
