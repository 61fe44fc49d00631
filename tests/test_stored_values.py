"""Values and stores that must survive odd input and interrupted runs."""

import os
import shutil

from pyspark.sql import functions as F

from labelbench.plans import incremental, scorecards
from labelbench.providers import _as_double
from labelbench.sources import responses as RS
from labelbench.streaming.response_store import ResponseStore


def test_bodies_must_be_one_json_object(spark):
    # Deliberately broken bodies, made up for this test.
    bodies = ['{"gender":"male"}', ' {"gender":null} ', '{"gender":"male"} x', '{"gender":"male"}}', "{'gender':'male'}",
              "[1]", "3", '{"gender":"ma', "", None, '{"errmsg":"limit"}', "{}",
              '{"gender":"male","gender":"male"}', '{"gender":"male","errmsg":\'x\'}', '{"a":{"b":[1,"é"]},"gender":"x"}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = [r[0] for r in rows.orderBy("i").select(RS.failure_reason(F.col("body"))).collect()]
    assert got == [None, None, *["malformed"] * 6, "empty", "null", "errmsg", None, None, "malformed", None]


def test_only_plain_numbers_are_scores(spark):
    texts = ["12", "5.0", " 7 ", "1e-3", "nan", "Infinity", "5d", "", None, "x"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string").orderBy("i")
    assert [r[0] for r in rows.selectExpr(_as_double("v")).collect()] == [12.0, 5.0, 7.0, 0.001] + [None] * 6


def _log(spark, name):
    body = '{"gender":"male","samples":1}'
    return spark.createDataFrame([("gender_api", name, "", body)], "provider string, query_name string, query_surname string, body string") \
        .withColumn("fetched_at", F.timestamp_seconds(F.lit(0)))


def test_abandoned_merge_leaves_no_trace(spark, scratch, monkeypatch):
    for trial in range(3):
        store = ResponseStore(spark, f"{scratch}/{trial}")
        store.merge(_log(spark, "ann"), "1")

        def stop(*_):
            raise RuntimeError("stopped before the commit")

        with monkeypatch.context() as m:
            m.setattr(store.applied, "write", stop)
            try:
                store.merge(_log(spark, "lost"), "2")
            except RuntimeError:
                pass
        store.merge(_log(spark, "bob"), "3")
        assert sorted(r.query_name for r in store.current().collect()) == ["ann", "bob"]


def test_streams_read_folders_and_ignore_neighbours(spark, small_dir, scratch):
    for name in ("evaluations", "responses"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/folders/{name}.parquet")
    incremental_files = f"{scratch}/files"
    os.mkdir(incremental_files)
    for name in ("evaluations", "responses"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{incremental_files}/{name}.parquet")
    shutil.copyfile(f"{small_dir}/responses.parquet", f"{incremental_files}/responses_old.parquet")
    shutil.copyfile(f"{small_dir}/evaluations.parquet", f"{incremental_files}/evaluations_old.parquet")
    want = sorted(scorecards.all_errors(spark, small_dir).collect())
    keys = incremental.upsert_response_store(spark, small_dir)
    for data in (f"{scratch}/folders", incremental_files):
        assert sorted(incremental.streaming_scorecard(spark, data).collect()) == want
        root = f"{data}-stream"
        assert incremental.response_stream_ingest(spark, data, location=root).count() == keys.count()
        rows = ResponseStore(spark, root + "/store").current().agg(F.sum("n_rows")).first()[0]
        assert rows == keys.agg(F.sum("n_rows")).first()[0]
