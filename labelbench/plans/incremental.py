"""Incremental jobs over the response log and the evaluated rows.

Their state lives under the session's shared folder (the checkpoint
directory), each run in a fresh sub-folder unless a location is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from labelbench.session import shared_dir
from labelbench.sources.tables import read_table
from labelbench.streaming import jobs as J
from labelbench.streaming.response_store import ResponseStore


def _root(spark: SparkSession, name: str, location: str | None) -> str:
    return location or f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def upsert_response_store(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Merge the response log into a store of one current answer per key."""
    store = ResponseStore(spark, _root(spark, "response-store", location))
    store.merge(read_table(spark, data_dir, "responses"), "responses-log")
    return store.current().select("provider", "query_name", "query_surname", "body", "fetched_at",
                                  "n_rows", "n_failed")


def response_stream_ingest(spark: SparkSession, data_dir: str, location: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the response log as a stream into the store; return decoded answers."""
    root = _root(spark, "response-stream", location)
    source, only = J.stream_source(spark, data_dir, "responses")
    q = J.start_response_ingest(spark, source, root + "/checkpoint", root + "/store", file_glob=only,
                                max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return J.decoded_store(ResponseStore(spark, root + "/store"))


def streaming_scorecard(spark: SparkSession, data_dir: str, location: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-provider scorecard kept current over the evaluated rows read as a stream."""
    root = _root(spark, "scorecard-stream", location)
    source, only = J.stream_source(spark, data_dir, "evaluations")
    q = J.start_scorecard_stream(spark, source, root + "/checkpoint", root + "/cells", file_glob=only,
                                 max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return J.scorecard_from_output(spark, root + "/cells")
