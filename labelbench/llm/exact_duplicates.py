"""Exact copies of texts, found through a cuckoo filter over their digests."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from labelbench.llm.staging import if_small, stage

#: Digests that one task indexes, so that its index fits in memory.
DIGESTS_PER_TASK = 500_000
SLOTS = 4
MAX_MOVES = 200
ENTRY = "digest binary, keep_id long, keep_row long, copies long"


class CuckooIndex:
    """Live digests with a 16-bit mark in one of two buckets of four slots.

    The marks are the filter: a digest whose mark is in neither bucket is new.
    A matching mark is only a hint, so it is verified against the digest
    stored in the same slot.  An insertion that keeps displacing others
    doubles the table and files every stored digest again.
    """

    def __init__(self, buckets: int = 1024):
        self.mask = buckets - 1
        self.marks = [0] * (buckets * SLOTS)
        self.stored: list[list | None] = [None] * (buckets * SLOTS)

    def _mark(self, digest: bytes) -> int:
        return int.from_bytes(digest[8:10], "little") or 1

    def _home(self, digest: bytes) -> int:
        return int.from_bytes(digest[:8], "little") & self.mask

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> int:
        """The slot of a live digest, or -1."""
        mark, bucket = self._mark(digest), self._home(digest)
        for b in (bucket, self._other(bucket, mark)):
            for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                if self.marks[slot] == mark and self.stored[slot][0] == digest:
                    return slot
        return -1

    def change(self, digest: bytes, keep_id: int | None, keep_row: int, copies: int) -> None:
        """Count ``copies`` more (or, if negative, fewer) rows with this digest.

        When the row that stays is removed, the next one is not known here:
        ``keep_id`` and ``keep_row`` become null until it is looked up.
        """
        slot = self.find(digest)
        if slot < 0:
            if copies > 0:
                self._insert([digest, keep_id, keep_row, copies])
            return
        entry = self.stored[slot]
        entry[3] += copies
        if entry[3] <= 0:
            self.marks[slot], self.stored[slot] = 0, None
        elif entry[2] is None or (keep_row is None and copies > 0) or (copies < 0 and keep_id == entry[1]):
            entry[1:3] = None, None
        elif copies > 0 and _rank(keep_id, keep_row) < _rank(entry[1], entry[2]):
            entry[1:3] = keep_id, keep_row

    def _insert(self, entry: list) -> None:
        mark, bucket = self._mark(entry[0]), self._home(entry[0])
        for move in range(MAX_MOVES):
            for b in (bucket, self._other(bucket, mark)):
                for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.stored[slot] = mark, entry
                        return
            bucket = self._other(bucket, mark) if move % 2 else bucket
            slot = bucket * SLOTS + move // 2 % SLOTS
            self.marks[slot], mark = mark, self.marks[slot]
            self.stored[slot], entry = entry, self.stored[slot]
            bucket = self._other(bucket, mark)
        entries = [*self.entries(), entry]
        self.__init__(2 * (self.mask + 1))
        for x in entries:
            self._insert(x)

    def entries(self) -> Iterator[list]:
        return (x for x in self.stored if x is not None)


def _rank(keep_id: int | None, row: int) -> tuple:
    return keep_id is None, keep_id or 0, row


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = CuckooIndex()
    for batch in batches:
        for entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            index.change(*entry)
    rows = list(index.entries())
    names = ["digest", "keep_id", "keep_row", "copies"]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    for at in range(0, len(rows), 50_000):
        columns = zip(*rows[at:at + 50_000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def text_digest(text: str = "text") -> Column:
    """SHA-256 (hex) of a text with each run of white space made one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def index_digests(changes: DataFrame, rows: int) -> DataFrame:
    """Live digests after ``changes`` (digest, keep_id, keep_row, copies).

    Pass a former result together with rows for added texts (``copies`` 1)
    and removed ones (``copies`` -1) to maintain an index; a digest leaves it
    with its last copy.  Where the row that stays was removed, ``keep_row`` is
    null; ``name_keepers`` finds the next one.  ``rows`` is the number of changes and sets how many
    tasks share the index.  Each task first indexes the rows it reads, so a
    text copied millions of times reaches the shuffle once per task.
    """
    spark = changes.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // DIGESTS_PER_TASK))
    added = changes.where("copies > 0").mapInArrow(_index_rows, ENTRY)
    return (added.unionByName(changes.where("copies < 0"))
            .repartition(tasks, "digest")
            .sortWithinPartitions(F.col("copies") < 0)
            .mapInArrow(_index_rows, ENTRY))


def name_keepers(index: DataFrame, live: DataFrame) -> DataFrame:
    """``index`` with the smallest live id of each digest that lost the row that stays.

    ``live`` holds ``digest, keep_id, keep_row`` of all rows that are left.
    """
    lost = index.where("keep_row is null").select("digest", "copies")
    least = F.min(F.struct(F.col("keep_id").isNull().alias("last"), "keep_id", "keep_row")).alias("least")
    found = (live.join(lost.select("digest"), "digest", "left_semi").groupBy("digest").agg(least)
             .select("digest", "least.keep_id", "least.keep_row").join(lost, "digest"))
    return index.where("keep_row is not null").unionByName(found)


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of equal texts and the row of each that stays.

    Texts are equal when identical after each run of white space is made one
    space; null counts as empty.  The row with the smallest id stays, one of
    them if that row is repeated; rows without an id stay only where no copy
    has one.  Returns a row per input row: ``doc_id, keep_id, group_size,
    kept, text_sha256``.
    """
    digests = stage(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                F.unhex(text_digest(text)).alias("digest"),
                                F.monotonically_increasing_id().alias("row")), "digests")
    changes = digests.select("digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"),
                             F.lit(1).cast("long").alias("copies"))
    groups = index_digests(changes, digests.count()).where("copies > 1")
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    Rows that repeat both id and text are merged into one of them.
    """
    marked = stage(exact_copies(docs, doc_id, text).select("doc_id", "text_sha256", "kept"), "copies")
    keys = [F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__digest")]
    stays = marked.where("kept")
    gone = marked.where(~F.col("kept")).join(stays, ["doc_id", "text_sha256"], "left_anti").select(*keys)
    repeated = stage(marked.where(F.col("doc_id").isNotNull()).groupBy("doc_id", "text_sha256").count()
                     .where("count > 1").join(stays, ["doc_id", "text_sha256"], "left_semi").select(*keys), "repeated")
    no_id = stage(marked.where("doc_id is null").groupBy("text_sha256").agg(
        F.max("kept").alias("stays"), F.count("*").alias("n")).where("stays and n > 1")
        .select(F.lit(None).cast("long").alias("__id"), F.col("text_sha256").alias("__digest")), "repeated")
    once = repeated.unionByName(no_id)
    same = F.col(f"`{doc_id}`").eqNullSafe(F.col("__id")) & (text_digest(text) == F.col("__digest"))
    left = docs.join(if_small(stage(gone.distinct(), "gone")), same, "left_anti")
    if once.isEmpty():
        return left
    merged = left.join(once, same, "left_semi").withColumn("__digest", text_digest(text))
    merged = merged.dropDuplicates([doc_id, "__digest"]).drop("__digest")
    return left.join(once, same, "left_anti").unionByName(merged)
