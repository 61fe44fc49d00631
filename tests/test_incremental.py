"""Streaming and store jobs: batching, order, replays and restarts change nothing."""

import os
import shutil

from pyspark.sql import functions as F

from labelbench.plans import incremental, scorecards
from labelbench.sources.tables import read_table
from labelbench.streaming import jobs as J
from labelbench.streaming.response_store import ResponseStore

from .helpers import rows_of


def test_store_is_independent_of_batching_and_replays(spark, small_dir, scratch):
    log = read_table(spark, small_dir, "responses")
    whole = ResponseStore(spark, scratch + "/whole")
    whole.merge(log, "all")
    parts = log.randomSplit([1.0, 1.0, 1.0], seed=7)
    split = ResponseStore(spark, scratch + "/split")
    for i in (2, 0, 1):
        assert split.merge(parts[i], f"b{i}")
    assert not split.merge(parts[0], "b0")
    assert rows_of(split.current()) == rows_of(whole.current())
    assert split.quarantined().count() == whole.quarantined().count()


def test_a_batch_rewrites_only_its_buckets(spark, small_dir, scratch):
    log = read_table(spark, small_dir, "responses")
    store = ResponseStore(spark, scratch + "/store", buckets=8)
    store.merge(log, "all")
    before = rows_of(store.state_rows())
    assert not store.replaced_folders()
    one = spark.createDataFrame(log.limit(1).collect(), log.schema)
    store.merge(one, "one")
    [replaced] = store.replaced_folders()
    after = rows_of(store.state_rows())
    assert len(after) == len(before) and len(set(after) - set(before)) == 1
    # An existing store keeps its number of buckets, and an empty batch rewrites none.
    again = ResponseStore(spark, scratch + "/store", buckets=3)
    assert again.merge(log.limit(0), "none")
    assert again.replaced_folders() == [replaced] and rows_of(again.state_rows()) == after


def _deliver(df, dst, name):
    """Write ``df`` as one Parquet file named ``name`` inside ``dst``."""
    tmp = f"{dst}_staging/{name}"
    df.coalesce(1).write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.startswith("part-") and f.endswith(".parquet"))
    os.makedirs(dst, exist_ok=True)
    shutil.copy(os.path.join(tmp, part), os.path.join(dst, name))


def _split_copy(spark, src, dst, table, n):
    df = read_table(spark, src, table)
    parts = df.randomSplit([1.0] * n, seed=3)
    for i, part in enumerate(parts):
        _deliver(part, dst, f"{table}_{i}.parquet")
    # a repeated delivery of the first part, arriving last
    _deliver(parts[0], dst, f"{table}_{n}.parquet")


def test_streaming_scorecard_equals_batch_and_survives_restart(spark, small_dir, scratch):
    src = scratch + "/src"
    _split_copy(spark, small_dir, src, "evaluations", 3)
    out, ck = scratch + "/out", scratch + "/ck"
    q = J.start_scorecard_stream(spark, src, ck, out, file_glob="evaluations_*", max_files_per_trigger=1)
    q.awaitTermination()
    want = rows_of(scorecards.all_errors(spark, small_dir))
    assert rows_of(J.scorecard_from_output(spark, out)) == want
    # restart on the same checkpoint with one more (repeated) delivery
    _deliver(read_table(spark, small_dir, "evaluations").limit(50), src, "evaluations_x.parquet")
    q = J.start_scorecard_stream(spark, src, ck, out, file_glob="evaluations_*", max_files_per_trigger=1)
    q.awaitTermination()
    assert rows_of(J.scorecard_from_output(spark, out)) == want


def test_response_stream_matches_store(spark, small_dir, scratch):
    src = scratch + "/src"
    _split_copy(spark, small_dir, src, "responses", 3)
    q = J.start_response_ingest(spark, src, scratch + "/ck", scratch + "/store", file_glob="responses_*",
                                max_files_per_trigger=1)
    q.awaitTermination()
    streamed = J.decoded_store(ResponseStore(spark, scratch + "/store"))
    batch = incremental.response_stream_ingest(spark, small_dir, location=scratch + "/batch")
    assert rows_of(streamed) == rows_of(batch)
    failed = ResponseStore(spark, scratch + "/store").quarantined()
    assert failed.filter(F.col("reason").isNull()).count() == 0
