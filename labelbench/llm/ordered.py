"""Places of rows within their groups, however large one group is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from labelbench.llm.staging import stage


def numbered(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with ``at``, the place (from 0) of each row in its ``group`` by ``order``.

    ``group`` holds no nulls.  Rows are sorted by range over all tasks, so a
    group with a third of all rows is spread like any other.  A task numbers
    its own rows; a group that began in earlier tasks, of which a task has one
    at most, is moved on by the rows it has there.
    """
    def count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.column(group)
            change = np.flatnonzero(pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)) + 1
            first = np.r_[0 if names[0].as_py() != last else -held, change]
            place = np.arange(batch.num_rows) - np.repeat(first, np.diff(np.r_[0, change, batch.num_rows]))
            last, held = names[-1].as_py(), int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "at"])

    schema = df.withColumn("at", F.lit(0).cast("long")).schema
    rows = stage(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order).mapInArrow(count_up, schema)
                 .withColumn("task", F.spark_partition_id()), "numbered")
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    moved = rows.groupBy(group, "task").count().select(group, "task", F.sum("count").over(earlier).alias("moved")).where("moved > 0")
    return (rows.join(F.broadcast(moved), [group, "task"], "left")
            .select(*df.columns, (F.col("at") + F.coalesce("moved", F.lit(0))).alias("at")))
