"""Texts dealt out in ascending id order, so that tasks see neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

#: Stands for a missing id, which comes before all others.
NO_ID = -(1 << 63)


def in_id_order(docs: DataFrame, doc_id: str, text: str, rows_per_bucket: int = 20_000) -> DataFrame:
    """Rows ``bucket, tail, doc_id, packed`` sorted by bucket, tail and id.

    Buckets follow each other in id order, each starting at an id of the
    table, and one task reads a bucket in order.  ``packed`` is the
    compressed text, null as empty.  The first document of a bucket is also
    the ``tail`` of the bucket before it (that of the first bucket closes the
    last one), so every document meets its successor.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    count = rows.count()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // rows_per_bucket))
    shares = F.array(*[F.lit(i / buckets) for i in range(1, buckets)] or [F.lit(0.5)])
    least, marks = rows.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, max(10_000, 10 * buckets))).first()
    firsts = np.array(sorted({least, *(marks or [])}) if count else [0], np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            packed = pa.array([pack(t.encode("utf-8")) for t in batch.column("text").to_pylist()], pa.binary())
            bucket = np.searchsorted(firsts, ids, side="right") - 1
            again = np.flatnonzero(firsts[bucket] == ids) if len(ids) else np.zeros(0, np.int64)
            for where, at, tail in ((np.arange(len(ids)), bucket, 0), (again, (bucket[again] - 1) % len(firsts), 1)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at.astype(np.int64)), pa.array(np.full(len(where), tail, np.int32)),
                     pa.array(ids[where]), packed.take(pa.array(where))], ["bucket", "tail", "doc_id", "packed"])

    return (rows.mapInArrow(deal, "bucket long, tail int, doc_id long, packed binary")
            .repartitionById(buckets, F.col("bucket").cast("int")).sortWithinPartitions("bucket", "tail", "doc_id", "packed"))


def unpacked(batches: Iterator[pa.RecordBatch], limit: int = 1 << 21) -> Iterator[tuple[int, list[int], list[int], list[str]]]:
    """(bucket, tails, ids, texts) of consecutive rows of one bucket, about ``limit`` bytes at most."""
    unpack = zstandard.ZstdDecompressor().decompress
    bucket, tails, ids, texts, size = None, [], [], [], 0
    for batch in batches:
        for b, tail, i, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = unpack(packed)
            if texts and (b != bucket or size + len(text) > limit):
                yield bucket, tails, ids, texts
                tails, ids, texts, size = [], [], [], 0
            bucket = b
            tails.append(tail)
            ids.append(i)
            texts.append(text.decode("utf-8"))
            size += len(text)
    if texts:
        yield bucket, tails, ids, texts


def or_null(ids: list[int]) -> pa.Array:
    return pa.array([None if i == NO_ID else i for i in ids], pa.int64())
