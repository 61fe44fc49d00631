"""Packing token sequences into windows of fixed length with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from labelbench.llm.near_duplicates import groups_of
from labelbench.llm.staging import stage
from labelbench.llm.text_arrays import text_chunks
from labelbench.llm.tokens import TEXT_BYTES, PieceTokenizer

#: Pieces that one task packs together.
PIECES_PER_TASK = 200_000


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of consecutive texts with ``end_id`` after each, and where each text starts."""
    n = len(starts) - 1
    out = np.full(len(ids) + n, end_id, np.uint32)
    out[np.arange(len(ids)) + np.repeat(np.arange(n), np.diff(starts))] = ids
    return out, starts + np.arange(n + 1)


def fill_windows(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """A window number and an offset in it for each piece, by minimum bin slack.

    Each window opens with the longest piece left.  A set of reachable sums,
    kept as the bits of one number, grows by one piece length at a time until
    it holds the exact rest of the window or no piece is left; walking back
    through the sets tells how many pieces of each length make the fullest
    window.  That choice is repeated as long as such pieces last.
    """
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(window + 2))
    left = np.diff(ends).tolist()
    taken = ends[1:].copy()
    lengths_left = sum(1 << n for n, c in enumerate(left) if c)
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    windows = 0
    while lengths_left:
        longest = lengths_left.bit_length() - 1
        room = window - longest
        left[longest] -= 1
        sums, steps, full = 1, [], (1 << room + 1) - 1
        candidates = lengths_left & full
        while candidates and not sums >> room & 1:
            n = candidates.bit_length() - 1
            candidates ^= 1 << n
            for _ in range(min(left[n], room // max(n, 1))):
                more = (sums | sums << n) & full
                if more == sums:
                    break
                steps.append((n, sums))
                sums = more
                if sums >> room & 1:
                    break
        left[longest] += 1
        chosen, rest = {longest: 1}, sums.bit_length() - 1
        for n, before in reversed(steps):
            if not before >> rest & 1:
                chosen[n] = chosen.get(n, 0) + 1
                rest -= n
        times = min(left[n] // c for n, c in chosen.items())
        at = 0
        for n, c in chosen.items():
            for _ in range(c):
                pieces = order[taken[n] - times:taken[n]]
                taken[n] -= times
                number[pieces] = np.arange(windows, windows + times)
                offset[pieces] = at
                at += n
            left[n] -= c * times
            if not left[n]:
                lengths_left ^= 1 << n
        windows += times
    return number, offset


def _cut(definition: str, window: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer.load(definition)
        for batch in text_chunks(batches, "text", TEXT_BYTES):
            ids, starts = with_end(*tokenizer.encode(batch.column("text")), end_id)
            tokens = np.diff(starts)
            pieces = -(-tokens // window)
            doc = np.repeat(np.arange(batch.num_rows), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(window, tokens[doc] - start)
            data, begin = memoryview(ids.astype("<u4", copy=False)).cast("B"), (starts[doc] + start) * 4
            sums = [zlib.crc32(data[a:a + n]) for a, n in zip(begin.tolist(), (length * 4).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length),
                 pa.array(sums, pa.int64()), pa.array(tokens[doc])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def _pack(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ["task"]):
            number, offset = fill_windows(group.column("length").to_numpy(), window)
            number += int(group.column("task")[0].as_py()) << 32
            packed = (group.drop_columns(["task"]).append_column("sequence_id", pa.array(number))
                      .append_column("offset", pa.array(offset)))
            yield from packed.combine_chunks().to_batches()
    return run


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Token pieces of every document and their places in sequences of ``window`` tokens.

    ``tokenizer`` is the JSON definition of a byte-level tokenizer.  A
    document's ids, with ``end_id`` after them, are cut at multiples of the
    window.  Full pieces are sequences of their own; the rest are packed so
    that each sequence is as full as the pieces left allow.  Null text is
    empty and gives the end id alone.  Only lengths are packed: ids stay
    where they are and can be found again by ``doc_id``, ``start`` and
    ``length``; ``ids_crc32`` is their checksum as little-endian 32-bit
    integers.  Pieces are packed in groups, so a corpus has a few windows per
    PIECES_PER_TASK pieces that are not full.
    """
    spark = docs.sparkSession
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    schema = ", ".join(f"{c} long" for c in columns)
    pieces = stage(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
                   .mapInArrow(_cut(tokenizer, window, end_id), schema), "pieces")
    full = pieces.where(F.col("length") == window).select(
        *columns, (F.lit(1 << 62) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.where(F.col("length") < window)
    tasks = max(1, -(-short.count() // PIECES_PER_TASK))
    packed = (short.withColumn("task", F.pmod(F.xxhash64("doc_id", "ids_crc32", "length"), F.lit(tasks)))
              .repartition(min(tasks, 10 * int(spark.conf.get("spark.sql.shuffle.partitions"))), "task")
              .sortWithinPartitions("task", "length", "doc_id")
              .mapInArrow(_pack(window), schema + ", sequence_id long, offset long"))
    return full.unionByName(packed)
