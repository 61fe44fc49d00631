"""Structured Streaming jobs.

Both jobs read a folder of Parquet files as a stream (new files are picked
up as they arrive), keep their progress in a checkpoint on the shared
folder, and can be stopped and restarted without losing or double
counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelbench.functions.metrics import CELLS, all_metric_columns, cell_counts
from labelbench.operators.evaluated import untuned_label
from labelbench.sources.responses import FIELDS, KEY, decoded_fields
from labelbench.sources.tables import SCHEMAS, table_path
from labelbench.streaming.response_store import ResponseStore
from labelbench.streaming.versioned import VersionedTable


def stream_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """The folder to stream a stored table from, and the file name to keep to.

    A table stored as a folder is streamed from that folder.  One stored as a
    single file is streamed from its parent, by its exact name, so tables
    beside it are not read.
    """
    path = table_path(data_dir, table)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(target).isDirectory():
        return path, None
    return data_dir, target.getName()


def read_stream(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


CELLS_SCHEMA = T.StructType([T.StructField("provider", T.StringType())] +
                            [T.StructField(c, T.LongType()) for c in CELLS])


def start_scorecard_stream(spark: SparkSession, source_dir: str, checkpoint: str, output: str,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Keep the per-provider confusion cells current as evaluated rows arrive.

    A ``(record_id, provider)`` seen again, in the same or a later batch, is
    dropped by streaming deduplication (its keys live in the state store,
    partitioned by key).  The cell counts are a streaming aggregation in
    complete mode; each batch writes the full, small cell table as a new
    version of ``output``.
    """
    ev = read_stream(spark, source_dir, "evaluations", file_glob, max_files_per_trigger)
    rows = ev.select("record_id", "provider", "gender", untuned_label().alias("gender_infered"))
    cells = rows.dropDuplicates(["record_id", "provider"]).groupBy("provider").agg(
        *cell_counts("gender", "gender_infered"))
    table = VersionedTable(spark, output, CELLS_SCHEMA)

    def write(batch: DataFrame, epoch_id: int) -> None:
        table.write(batch, epoch_id + 1)

    w = cells.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def scorecard_from_output(spark: SparkSession, output: str) -> DataFrame:
    cells = VersionedTable(spark, output, CELLS_SCHEMA).read()
    return cells.select("provider", *all_metric_columns())


def start_response_ingest(spark: SparkSession, source_dir: str, checkpoint: str, store: str,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True, stream_name: str = "responses"):
    """Merge the response log, read as a stream, into a :class:`ResponseStore`.

    Each micro-batch is merged under the id ``<stream_name>-<epoch>``; after a
    restart the checkpoint replays the unfinished epoch, which the store
    recognises, so nothing is counted twice.  Failed rows go to the store's
    quarantine with their reason; late rows still update a key's answer
    because the merge keeps the maximum ``(fetched_at, body)``.
    """
    log = read_stream(spark, source_dir, "responses", file_glob, max_files_per_trigger)
    rs = ResponseStore(spark, store)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        rs.merge(batch, f"{stream_name}-{epoch_id}")

    w = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def decoded_store(store: ResponseStore) -> DataFrame:
    """The store's current answers with their decoded vendor fields."""
    cur = store.current()
    d = {alias: col for (_, alias, _), col in zip(FIELDS, decoded_fields(F.col("body")))}
    return cur.select(
        *KEY,
        d["api_gender"].alias("gender"), d["api_samples"].alias("samples"),
        d["api_accuracy"].alias("accuracy"), d["api_duration"].alias("duration"),
        d["api_confidence"].alias("confidence"), d["api_scale"].alias("scale"),
        d["api_probability"].alias("probability"), d["api_count"].alias("count"),
        d["api_first_name"].alias("first_name"), d["api_last_name"].alias("last_name"),
        "fetched_at")
