"""Token ids stored as canonical Huffman codes, in blocks that decode on their own.

A token file is a Parquet table of blocks; read in the order of their names,
its parts hold the documents in ascending id order.  A block
holds the ids of consecutive documents: ``doc_ids`` and ``tokens`` (ids per
document), ``first`` (ids before the block within its ``bucket``), ``codes``
(the bit stream, as big-endian 16-bit words) and ``checkpoints`` (the bit at
which every CHECKPOINT-th id starts).  Codes are canonical, so a table of
``code_lengths`` by id, stored beside the blocks, is all a reader needs.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from labelbench.llm.id_order import in_id_order, or_null, unpacked
from labelbench.llm.packing import with_end
from labelbench.llm.staging import if_small, stage
from labelbench.llm.tokens import TEXT_BYTES, PieceTokenizer
from labelbench.session import shared_dir

LONGEST_CODE = 16
CHECKPOINT = 256
#: Blocks, of a few MB each, that Spark hands to a Python task at a time.
BLOCKS_AT_ONCE = 8


@contextmanager
def _few_blocks_at_once(spark: SparkSession):
    """Bound the memory of jobs started within: a batch has a number of rows, however large they are."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BLOCKS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each id's code: the shortest total with no code over LONGEST_CODE (package-merge).

    Ids with count 0 have no code.  Level by level, packages of two items of
    the level before are merged into the sorted counts; the cheapest
    2n - 2 items of the last level, and what their packages hold, tell how
    often an id is paid for, which is its code length.
    """
    used = np.flatnonzero(counts)
    if len(used) > 1 << LONGEST_CODE:
        raise ValueError(f"{len(used)} different ids do not fit codes of {LONGEST_CODE} bits")
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    levels, items = [], single
    for _ in range(LONGEST_CODE):
        levels.append(np.zeros(0, bool) if not levels else is_package)
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        together = np.r_[single, packages]
        order = np.argsort(together, kind="stable")
        items, is_package = together[order], order >= len(single)
    wanted = 2 * len(used) - 2
    for is_package in [*levels[:0:-1], np.zeros(len(used), bool)]:
        packages = int(is_package[:wanted].sum())
        lengths[used[:wanted - packages]] += 1
        wanted = 2 * packages
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.left_shift(1, LONGEST_CODE - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST_CODE - lengths[order].astype(np.int64))
    return codes


def encode_ids(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bit stream of ``ids`` as 16-bit words, and its checkpoints."""
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    at = ends - bits
    word, shifted = at >> 4, codes[ids] << (32 - bits - (at & 15))
    n = (int(ends[-1]) >> 4) + 2 if len(ids) else 0
    # Codes never overlap, so adding them up sets each bit once.
    words = np.bincount(word, shifted >> 16, n) + np.bincount(word + 1, shifted & 0xFFFF, n)
    return words.astype(">u2"), at[::CHECKPOINT]


def first_ids(lengths: np.ndarray) -> np.ndarray:
    """The id whose code begins each run of LONGEST_CODE bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    fill = np.left_shift(1, LONGEST_CODE - lengths[order].astype(np.int64))
    symbols = np.zeros(1 << LONGEST_CODE, np.uint32)
    symbols[:fill.sum()] = np.repeat(order, fill)
    return symbols


def decode_ids(words: np.ndarray, checkpoints: np.ndarray, count: int, lengths: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids of a block, with ``symbols`` from ``first_ids``.  Each step looks up the next id after every checkpoint."""
    double = np.r_[words.astype(np.int64), 0, 0]
    double = double[:-1] << 16 | double[1:]
    at, out = checkpoints.astype(np.int64), np.zeros((CHECKPOINT, len(checkpoints)), np.uint32)
    last = len(double) - 1
    for k in range(CHECKPOINT):
        out[k] = symbols[double[np.minimum(at >> 4, last)] >> (16 - (at & 15)) & 0xFFFF]
        at = at + lengths[out[k]]
    return out.T.reshape(-1)[:count]


def _planes(ids: np.ndarray) -> bytes:
    """Ids byte by byte, lowest bytes first, which compresses well."""
    return ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes()


def _ids(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def _tokenize(definition: str, end_id: int):
    """Blocks of ids, and after them a row with ``counts``, how often the task met each id."""
    names = ["bucket", "first", "doc_ids", "tokens", "ids", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, at, first, total = PieceTokenizer.load(definition), None, 0, np.zeros(0, np.int64)
        for bucket, tails, doc_ids, texts in unpacked(batches, TEXT_BYTES):
            first = first if bucket == at else 0
            at, n = bucket, tails.index(1) if 1 in tails else len(tails)
            if n:
                ids, starts = with_end(*tokenizer.encode(pa.array(texts[:n], pa.string())), end_id)
                total = _added(total, np.bincount(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket]), pa.array([first]), pa.array([or_null(doc_ids[:n]).to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.diff(starts).tolist()], pa.list_(pa.int64())), pa.array([_planes(ids)], pa.binary()),
                     pa.nulls(1, pa.binary())], names)
                first += len(ids)
        if len(total):
            long, many = pa.int64(), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in (long, long, many, many, pa.binary())),
                                              pa.array([total.tobytes()], pa.binary())], names)
    return run


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of two lists of counts; the shorter one goes on with zeros."""
    a, b = (a, b) if len(a) > len(b) else (b, a)
    out = a.astype(np.int64)
    out[:len(b)] += b
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for counts in batch.column("counts"):
            total = _added(total, np.frombuffer(counts.as_buffer(), np.int64))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _encode(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = canonical_codes(lengths)
        for batch in batches:
            for k, planes in enumerate(batch.column("ids")):
                words, checkpoints = encode_ids(_ids(planes.as_buffer()), lengths, codes)
                row = batch.slice(k, 1)
                yield pa.RecordBatch.from_arrays(
                    [*(row.column(c) for c in ("bucket", "first", "doc_ids", "tokens")), pa.array([words.tobytes()], pa.binary()),
                     pa.array([checkpoints.tolist()], pa.list_(pa.int64()))],
                    ["bucket", "first", "doc_ids", "tokens", "codes", "checkpoints"])
    return run


def _decode(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = first_ids(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                tokens = batch.column("tokens")[row].values.to_numpy()
                ids = decode_ids(np.frombuffer(batch.column("codes")[row].as_buffer(), ">u2"),
                                 batch.column("checkpoints")[row].values.to_numpy(), int(tokens.sum()), lengths, symbols)
                data, ends = memoryview(ids.astype("<u4", copy=False)).cast("B"), np.cumsum(tokens)
                sums = [zlib.crc32(data[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), tokens.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("bucket").take(pa.array(np.full(len(tokens), row))), batch.column("doc_ids")[row].values,
                     pa.array(ends - tokens + batch.column("first")[row].as_py()), pa.array(tokens), pa.array(sums, pa.int64())],
                    ["bucket", "doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every text and write its ids under ``path``, documents in ascending id order.

    ``tokenizer`` is the JSON definition of a byte-level tokenizer; each
    document's ids are followed by ``end_id``.  Null text is empty; rows
    without an id come first; rows that share one are ordered by content.
    Code lengths follow from the counts of all ids, so ids are kept once,
    compressed, until every text is encoded.
    """
    spark = docs.sparkSession
    plain = f"{shared_dir(spark)}/ids-{uuid.uuid4().hex}"
    schema = "bucket long, first long, doc_ids array<long>, tokens array<long>"
    (in_id_order(docs, doc_id, text).mapInArrow(_tokenize(tokenizer, end_id), f"{schema}, ids binary, counts binary")
     .write.option("compression", "zstd").parquet(plain))
    written = spark.read.schema(f"{schema}, ids binary, counts binary").parquet(plain)
    with _few_blocks_at_once(spark):
        counted = (written.select("counts").where("counts is not null").mapInArrow(_count, "id long, n long")
                   .groupBy("id").agg(F.sum("n").alias("n")).collect())
    ids = written.where("bucket is not null").drop("counts")
    buckets = (ids.agg(F.max("bucket")).first()[0] or 0) + 1
    counts = np.zeros(max((r.id for r in counted), default=0) + 1, np.int64)
    for r in counted:
        counts[r.id] = r.n
    lengths = code_lengths(counts)
    with _few_blocks_at_once(spark):
        (ids.mapInArrow(_encode(lengths), f"{schema}, codes binary, checkpoints array<long>")
         .repartitionById(buckets, F.col("bucket").cast("int")).sortWithinPartitions("bucket", "first")
         .write.option("compression", "none").parquet(f"{path}/blocks"))
    spark.createDataFrame([(lengths.tobytes(),)], "code_lengths binary").write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in token files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its decoded ids as little-endian 32-bit integers.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()[0], np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    order = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = stage(blocks.groupBy("bucket").agg(F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
                   .select("bucket", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before")), "starts")
    with _few_blocks_at_once(spark):
        decoded = stage(blocks.mapInArrow(_decode(lengths), "bucket long, doc_id long, start long, n_tokens long, ids_crc32 long"),
                        "decoded")
    return (decoded.join(if_small(before), "bucket")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
