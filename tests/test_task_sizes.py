"""Tasks stay small when tables grow: how rows are dealt before they are sorted."""

import glob

import pytest
from pyspark.sql import functions as F

from labelbench import session
from labelbench.operators import evaluated as E
from labelbench.operators import lookups as LK
from labelbench.plans.enrichment import enrich_all
from labelbench.sources.csv_files import export_csv
from labelbench.sources.tables import read_table


@pytest.fixture()
def evaluated(spark):
    """Rows of two origins, dealt over eight tasks."""
    return spark.range(800).repartition(8).selectExpr(
        "id AS record_id", "'gender_api' AS provider", "CASE WHEN id % 2 = 0 THEN 'a' ELSE 'b' END AS origin", "'f' AS gender_infered")


def test_larger_tables_are_spread_over_more_tasks(spark, small_dir, monkeypatch):
    responses = read_table(spark, small_dir, "responses")
    cores = spark.sparkContext.defaultParallelism
    assert session.spread(responses, "provider").rdd.getNumPartitions() == cores
    monkeypatch.setattr(session, "BYTES_PER_TASK", 1000)
    assert session.spread(responses, "provider").rdd.getNumPartitions() > 2 * cores


def test_distinct_answers_of_larger_tables_use_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(session, "BYTES_PER_TASK", 1000)
    rows = E.distinct_answers(read_table(spark, small_dir, "evaluations"), "gender", "full_name")
    assert session.materialize(rows).rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism


def test_repetitive_rows_are_spread_by_their_number(spark, scratch, monkeypatch):
    spark.range(5000).selectExpr("id AS record_id", "'gender_api' AS provider").coalesce(1).write.parquet(scratch + "/rows")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    assert session.spread(spark.read.parquet(scratch + "/rows"), "record_id").rdd.getNumPartitions() == 50


def test_lookups_of_many_rows_use_more_tasks(spark, small_dir, monkeypatch):
    people, responses = (read_table(spark, small_dir, name) for name in ("people", "responses"))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    rows = 2 * people.count() + responses.count()
    assert LK.lookup_tasks(people, responses, ["gender_api", "namsor"]) == -(-rows // 100)


@pytest.mark.parametrize("bodies", [True, False])
def test_lookups_in_larger_logs_use_more_tasks(spark, small_dir, monkeypatch, bodies):
    monkeypatch.setattr(session, "BYTES_PER_TASK", 1000)
    found = LK.keyed_answers(read_table(spark, small_dir, "people"), read_table(spark, small_dir, "responses"), ["gender_api"], bodies=bodies)
    assert session.materialize(found).rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism


def test_tables_of_many_scan_tasks_are_spread_too(spark, small_dir, monkeypatch):
    monkeypatch.setattr(session, "BYTES_PER_TASK", 4000)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = E.distinct_answers(read_table(spark, small_dir, "evaluations"), "gender", "full_name")
        assert session.materialize(rows).rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_rows_with_a_common_name_are_joined_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(LK, "ROWS_PER_SHARE", 5)
    names = ["ann"] * 60 + ["bob", "cy", None]
    keys = spark.createDataFrame([(i, "gender_api", name, "") for i, name in enumerate(names)], "record_id long, provider string, query_name string, query_surname string")
    summary = spark.createDataFrame([("gender_api", name, "", name + "!") for name in ("ann", "bob", "dan")], "provider string, query_name string, query_surname string, body string")
    found = LK.join_answers(keys, summary, 16).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.record_id, r.body) for r in found) == [(i, f"{n}!" if n in ("ann", "bob") else None) for i, n in enumerate(names)]
    assert len({r.task for r in found if r.query_name == "ann"}) > 3


def test_choices_are_the_same_in_more_tasks_and_shares(spark, small_dir, monkeypatch):
    def chosen():
        tables = [read_table(spark, small_dir, name) for name in ("people", "responses", "dictionary")]
        return session.materialize(enrich_all(*tables, ["gender_api", "namsor"]).drop("open_keys"))

    few = chosen()
    monkeypatch.setattr(session, "BYTES_PER_TASK", 6000)
    monkeypatch.setattr(LK, "ROWS_PER_SHARE", 3)
    many = chosen()
    assert many.rdd.getNumPartitions() > 2 * few.rdd.getNumPartitions()
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))


def test_lookups_read_only_the_answers_of_their_providers(spark, small_dir):
    found = LK.keyed_answers(read_table(spark, small_dir, "people"), read_table(spark, small_dir, "responses"), ["gender_api"])
    assert "EqualTo(provider,gender_api)" in found._jdf.queryExecution().executedPlan().toString()


def test_exported_rows_are_gathered_by_folder(evaluated, scratch):
    export_csv(evaluated, scratch + "/exported")
    assert len(glob.glob(scratch + "/exported/*/*/*.csv")) == 2
