"""A store holding one current answer per lookup key, merged batch by batch.

For every key the store keeps the number of log rows, the number of failed
rows and the best successful ``(fetched_at, body)``.  Counts add up and the
best answer is a maximum, so merging batches in any split or order gives
the same store as one pass over the whole log, and a failure never
replaces a success.

Keys are dealt to buckets by their hash, and a merge reads and rewrites only
the buckets that its batch has keys in.  Each merge ends by recording its
batch id, the buckets and the folders it wrote; readers take every bucket from
the last merge that recorded it, so a merge that stopped halfway leaves no
trace.  A batch id already applied is skipped, so a replayed batch is never
counted twice.
Failed rows are kept in a quarantine table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelbench.sources.responses import KEY, failure_reason, is_success
from labelbench.streaming.versioned import VersionedTable

STATE_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()), T.StructField("query_name", T.StringType()),
    T.StructField("query_surname", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_failed", T.LongType()),
])
#: Column and folder name of a state row's bucket.
BUCKET = "bucket"
APPLIED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()), T.StructField("version", T.LongType()),
    T.StructField("state_path", T.StringType()), T.StructField("quarantine_path", T.StringType()),
    T.StructField("n_buckets", T.IntegerType()), T.StructField("buckets", T.ArrayType(T.IntegerType())),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()), T.StructField("query_name", T.StringType()),
    T.StructField("query_surname", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("reason", T.StringType()),
    T.StructField("batch_id", T.StringType()),
])


class ResponseStore:
    """The store at ``location``; ``buckets`` counts for a new store, an existing one keeps its own number.

    One task merges one bucket, so take more of them for a store of many
    hundred million keys.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 64):
        self.spark = spark
        self.location = location.rstrip("/")
        self.buckets = buckets
        self.state = VersionedTable(spark, self.location + "/state", STATE_SCHEMA)
        self.applied = VersionedTable(spark, self.location + "/applied", APPLIED_SCHEMA)
        self.quarantine_log = VersionedTable(spark, self.location + "/quarantine", QUARANTINE_SCHEMA)

    def version(self) -> int:
        # The applied-batch table is written last, so it marks the commit.
        return self.applied.latest_version()

    def _merges(self) -> list:
        """The recorded merges, oldest first: one narrow row per merged batch."""
        return self.applied.read(self.version()).orderBy("version").collect()

    def _bucket_folders(self, merges: list) -> dict[int, str]:
        """Bucket -> the folder that holds its current rows."""
        return {b: f"{m.state_path}/{BUCKET}={b}" for m in merges for b in m.buckets}

    def state_rows(self) -> DataFrame:
        """Every key seen, including keys with only failed rows."""
        return self.state.read_paths(list(self._bucket_folders(self._merges()).values()))

    def current(self) -> DataFrame:
        """One row per key with at least one successful response."""
        return self.state_rows().filter(F.col("body").isNotNull())

    def quarantined(self) -> DataFrame:
        return self.quarantine_log.read_paths([m.quarantine_path for m in self._merges()])

    def replaced_folders(self) -> list[str]:
        """Bucket folders that later merges replaced, for whoever cleans up the storage.

        Readers that began before the last merge may still use them.
        """
        merges = self._merges()
        used = set(self._bucket_folders(merges).values())
        return [path for m in merges for b in m.buckets if (path := f"{m.state_path}/{BUCKET}={b}") not in used]

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch of log rows; returns False if it was already applied."""
        merges = self._merges()
        if any(m.batch_id == batch_id for m in merges):
            return False
        v = self.version()
        n_buckets = merges[0].n_buckets if merges else self.buckets
        bucket = F.pmod(F.xxhash64(*KEY), F.lit(n_buckets)).cast("int").alias(BUCKET)
        touched = sorted(r[0] for r in batch.select(bucket).distinct().collect())
        folders = self._bucket_folders(merges)
        ok = is_success(F.col("body"))
        part = batch.groupBy(*KEY).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(~ok).alias("n_failed"),
            F.max(F.when(ok, F.struct("fetched_at", "body"))).alias("_best"))
        old = self.state.read_paths([folders[b] for b in touched if b in folders]).select(
            *KEY, "n_rows", "n_failed",
            F.when(F.col("body").isNotNull(), F.struct("fetched_at", "body")).alias("_best"))
        # Rows of a bucket meet in one task, which then writes one file for it.
        merged = old.unionByName(part).select(bucket, "*").repartition(max(len(touched), 1), BUCKET).groupBy(BUCKET, *KEY).agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_failed").alias("n_failed"),
            F.max("_best").alias("_best")).select(
            *KEY, F.col("_best.body").alias("body"), F.col("_best.fetched_at").alias("fetched_at"),
            F.col("n_rows").cast("bigint"), F.col("n_failed").cast("bigint"), BUCKET)
        reason = failure_reason(F.col("body"))
        failed = batch.filter(reason.isNotNull()).select(
            *KEY, "body", "fetched_at", reason.alias("reason"), F.lit(batch_id).alias("batch_id"))
        record = (batch_id, v + 1, self.state.write(merged, v + 1, BUCKET), self.quarantine_log.write(failed, v + 1), n_buckets, touched)
        self.applied.write(self.spark.createDataFrame([*merges, record], APPLIED_SCHEMA), v + 1)
        return True
