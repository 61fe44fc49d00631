"""Spark session helpers."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

#: Stored bytes that :func:`spread` deals to one task; lookups sort up to a hundred times as much.
BYTES_PER_TASK = 4 << 20
#: Rows that :func:`spread` deals to one task, however few bytes they are stored in.
ROWS_PER_TASK = 150_000
#: Estimates above this say that Spark does not know a table's size.
UNKNOWN_SIZE = 1 << 50


def local_session(cores: int | str = "*", app: str = "labelbench", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("LABELBENCH_DRIVER_MEMORY", "8g"))
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs may write intermediate tables and state to.

    This is the cluster's checkpoint directory (``spark.checkpoint.dir``).
    Where none is configured, a local session uses a folder under the SQL
    warehouse directory and registers it as the checkpoint directory.  On a
    cluster that folder may be local to one machine, so a missing setting is
    an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        conf = warehouse.rstrip("/") + "/labelbench-checkpoints"
    sc.setCheckpointDir(conf)
    got = sc.getCheckpointDir() or conf
    return got.rstrip("/")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where one intermediate feeds several branches of a plan: each branch
    then reads the written copy instead of recomputing it, and the lineage is
    cut, so a lost executor re-reads the copy rather than redoing the work.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_size(df) -> int:
    """Stored bytes of the tables that ``df`` reads, as the planner estimates them."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def tasks_for(spark, size: int, rows: int) -> int:
    """Tasks for ``rows`` rows in ``size`` stored bytes: one a core at least.

    Repetitive rows are stored in few bytes, but take as much memory as others
    once they are read, so a task gets at most about :data:`ROWS_PER_TASK` rows
    as well as :data:`BYTES_PER_TASK` bytes.
    """
    least = spark.sparkContext.defaultParallelism
    if size > UNKNOWN_SIZE:
        least, size = int(spark.conf.get("spark.sql.shuffle.partitions")), 0
    return max(least, -(-size // BYTES_PER_TASK), -(-rows // ROWS_PER_TASK))


def spread(df, *keys):
    """Hash-partition ``df`` by ``keys`` over tasks that follow its rows and stored size.

    Small inputs stored as one file scan as one task; spreading them lets
    the per-row work that follows (JSON parsing, name cleaning) use every
    core.  Large ones get more tasks instead of larger ones, so what a task
    sorts does not grow with the input.  The next aggregation by the same keys
    reuses this partitioning, so it takes the place of that shuffle.  Rows are
    counted first, for which a Parquet table's footers are enough.
    """
    return df.repartition(tasks_for(df.sparkSession, stored_size(df), df.count()), *keys)
