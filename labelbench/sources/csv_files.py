"""Evaluated tables as CSV files, to exchange them with other tools.

Each provider and origin has its own folder of files with a header row.
Every value is quoted, and quotes within text are doubled, so commas, line
breaks, backslashes, outer spaces and words such as ``nan`` survive.  CSV
cannot tell null text from ``''``: both are read as ``''``.  Null numbers and
timestamps stay null.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelbench.functions.names import BASE_COLUMNS
from labelbench.sources.store import PREDICTION, MissingPredictionError, by_folder
from labelbench.sources.tables import require_columns

#: How both sides write text.  A fixed line end keeps readers from guessing it.
FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: A file with line breaks in its text is read by one task, so files are kept this short.
ROWS_PER_FILE = 500_000
TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _as_text(field: T.StructField) -> Column:
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        column = F.date_format(column, TIMESTAMP)
    return F.coalesce(column.cast("string"), F.lit("")).alias(field.name)


def _from_text(field: T.StructField, present: set[str]) -> Column:
    if field.name not in present:
        return F.lit(None).cast(field.dataType).alias(field.name)
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(column, F.lit("")).alias(field.name)
    return F.nullif(column, F.lit("")).cast(field.dataType).alias(field.name)


def export_csv(evaluated: DataFrame, path: str) -> None:
    """Write evaluated rows as CSV to a new folder, apart by provider and origin.

    A table without predictions is refused before anything is written.
    """
    if PREDICTION not in evaluated.columns:
        raise MissingPredictionError(f"refusing to export an evaluated table without a {PREDICTION!r} column")
    folders = {"provider_folder": F.col("provider"), "origin_folder": F.col("origin")}
    (by_folder(evaluated.select([_as_text(f) for f in evaluated.schema.fields]).withColumns(folders), folders)
     .write.partitionBy(*folders).options(**FORMAT, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE).csv(path))


def load_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read a folder, a file or a list of CSV files that share a header.

    Columns are found by their names in the header, whatever their order; one
    that the header lacks is null, but the base name columns must be there.
    A number or timestamp that cannot be read is an error.
    """
    text = spark.read.options(**FORMAT, multiLine=True).csv(path)
    require_columns(text.columns, BASE_COLUMNS, f"CSV at {path if isinstance(path, str) else path[0]}")
    return text.select([_from_text(f, set(text.columns)) for f in schema.fields])


def _by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files below ``path``, together where their first lines are equal.

    A header names the base columns, which hardly any other line does, so few
    lines are compared.  Files without such a line form a group of their own.
    """
    lines = spark.read.text(path, lineSep=FORMAT["lineSep"], recursiveFileLookup=True)
    likely = reduce(Column.__and__, (F.contains("value", F.lit(name)) for name in BASE_COLUMNS))
    first = (lines.where(likely)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line"), "value")
             .groupBy("file").agg(F.min(F.struct("block", "line", "value")).alias("first")).collect())
    headers = {unquote(row.file).split(":", 1)[1].lstrip("/"): row.first.value for row in first}
    groups: dict[str | None, list[str]] = {}
    for file in map(unquote, lines.inputFiles()):
        groups.setdefault(headers.get(file.split(":", 1)[1].lstrip("/")), []).append(file)
    return list(groups.values())


def load_exported(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read all providers and origins below ``path``, each file by its own header.

    Files that share a header are read in one scan, however many folders they are in.
    """
    parts = [load_csv(spark, files, schema) for files in _by_header(spark, path)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
