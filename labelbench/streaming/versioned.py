"""Append-only versioned tables on a shared file system.

Every write goes to a fresh folder ``<version:010d>-<attempt>`` under the
table's location; a folder counts once Spark has committed it (its
``_SUCCESS`` marker).  Readers take the committed folder of the highest
version.  Nothing is ever overwritten or deleted, so a retried write after
a lost executor or driver simply adds another committed attempt with the
same content.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class VersionedTable:
    def __init__(self, spark: SparkSession, location: str, schema: T.StructType):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema

    def committed(self) -> dict[int, str]:
        """Version -> path of one committed attempt (the greatest name)."""
        fs, root = _fs(self.spark, self.location)
        if not fs.exists(root):
            return {}
        out: dict[int, str] = {}
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if not st.isDirectory() or "-" not in name:
                continue
            head = name.split("-", 1)[0]
            if not head.isdigit():
                continue
            path = f"{self.location}/{name}"
            jvm = self.spark.sparkContext._jvm
            if not fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
                continue
            v = int(head)
            if v not in out or path > out[v]:
                out[v] = path
        return out

    def latest_version(self) -> int:
        c = self.committed()
        return max(c) if c else 0

    def read(self, version: int | None = None) -> DataFrame:
        c = self.committed()
        if version is None:
            version = max(c) if c else 0
        if version == 0 or version not in c:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(c[version])

    def read_paths(self, paths: list[str]) -> DataFrame:
        """Rows of exactly these written folders."""
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, version: int, *folders: str) -> str:
        """Write ``df`` to a new folder, apart by the columns ``folders`` if given."""
        path = f"{self.location}/{version:010d}-{uuid.uuid4().hex}"
        df.select(*[f.name for f in self.schema.fields], *folders).write.parquet(path, partitionBy=list(folders))
        return path
