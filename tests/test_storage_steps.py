"""Store-only-when-complete, reuse, refresh writes, and load errors."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from labelbench.plans import enrichment as EN
from labelbench.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1)
PEOPLE = SCHEMAS["people"].simpleString()
RESPONSES = SCHEMAS["responses"].simpleString()


def _tables(spark, answered_all=True):
    # made-up names and vendor answers
    people = spark.createDataFrame([
        (1, "ab", "", "doe", "ab doe", "f", "made_up", T0),
        (2, "cd", "ef", "roe", "cd ef roe", "m", "made_up", T0),
    ], PEOPLE)
    rows = [("gender_api", "ab", "", '{"gender":"female","samples":3}', 200, T0),
            ("gender_api", "cd ef", "", '{"gender":"male","samples":9}', 200, T0),
            ("gender_api", "cd-ef", "", '{"gender":"unknown","samples":0}', 200, T0)]
    if not answered_all:
        rows = rows[:1]
    return people, spark.createDataFrame(rows, RESPONSES), spark.createDataFrame([], "name string, label string")


def test_refresh_writes_a_new_full_table(spark, scratch):
    people, responses, dictionary = _tables(spark)
    evaluated = EN.enrich(people, responses, dictionary, "gender_api")
    later = responses.unionByName(spark.createDataFrame(
        [("gender_api", "ab", "", '{"gender":"male","samples":30}', 200, T0 + dt.timedelta(days=3))], RESPONSES))
    requests = spark.createDataFrame([(1, T0 + dt.timedelta(days=1), None)],
                                     "record_id bigint, requested_at timestamp, reason string")
    r = EN.refreshed(people, later, dictionary, requests, "gender_api")
    EN.replace_records(evaluated, r, scratch + "/refreshed")
    out = {x.record_id: x for x in spark.read.parquet(scratch + "/refreshed").collect()}
    assert out[1].gender_infered == "m" and out[1].api_body.endswith('"samples":30}')
    assert out[1].first_name == "ab" and out[2].gender_infered == "m"
    with pytest.raises(Exception):
        EN.replace_records(evaluated, r, scratch + "/refreshed")


def test_write_evaluated_twice_in_one_session(spark, small_dir):
    """Each call stores and reads back its own table with one prediction column."""
    from labelbench.plans import enrichment

    first = enrichment.write_evaluated(spark, small_dir)
    second = enrichment.write_evaluated(spark, small_dir)
    assert first.columns == second.columns
    assert first.columns.count("gender_infered") == 1
    assert first.count() == second.count()


def test_refresh_looks_everyone_up_once(spark, small_dir, monkeypatch):
    """Only the requested records are looked up again, as of their requests."""
    cutoffs, real = [], EN.enrich_all
    monkeypatch.setattr(EN, "enrich_all", lambda *tables: cutoffs.append(tables[-1]) or real(*tables))
    EN.refresh_records(spark, small_dir)
    assert cutoffs == [None, "requested_at"]
