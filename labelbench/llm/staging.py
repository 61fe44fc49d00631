"""Intermediate tables written to the folder all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from labelbench.session import shared_dir

#: Bytes of rows that Spark hands to a Python task at a time, for each task that runs.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the memory of jobs started within: by rows alone, a batch of long texts takes tens of MB, several times over."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Several branches of a plan then read one written copy, and a lost
    executor costs a re-read instead of the work behind it.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Mark a written table of narrow rows for broadcast when its row count allows.

    A longer table is left to a shuffled join, which gives the same rows.
    """
    return F.broadcast(df) if df.count() <= rows else df
