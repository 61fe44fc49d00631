"""Typed readers for the audit tables.

Every table is read from ``<data_dir>/<name>.parquet`` with an explicit
schema, binding columns by name.  Required columns are checked against the
stored schema first, because a Parquet read under an explicit schema would
otherwise fill an absent column with nulls silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelbench.functions.names import BASE_COLUMNS

S, L, D, I, B, TS = (T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "people": _schema(("record_id", L), ("first_name", S), ("middle_name", S),
                      ("last_name", S), ("full_name", S), ("gender", S),
                      ("origin", S), ("loaded_at", TS)),
    "responses": _schema(("provider", S), ("query_name", S), ("query_surname", S),
                         ("body", S), ("status", I), ("fetched_at", TS)),
    "evaluations": _schema(("record_id", L), ("provider", S), ("origin", S),
                           ("first_name", S), ("middle_name", S), ("last_name", S),
                           ("full_name", S), ("gender", S), ("api_gender", S),
                           ("api_name", S), ("api_accuracy", L), ("api_samples", L),
                           ("api_duration", S), ("api_confidence", D),
                           ("api_male_proportion", S), ("api_first_name", S),
                           ("api_last_name", S), ("api_scale", D), ("api_count", S),
                           ("api_probability", S), ("evaluated_at", TS)),
    "dictionary": _schema(("name", S), ("label", S)),
    "provider_specs": _schema(("provider", S), ("lookup_mode", S), ("variant_rule", S),
                              ("evidence_field", S),
                              ("female_labels", T.ArrayType(S)),
                              ("male_labels", T.ArrayType(S)),
                              ("score_columns", T.ArrayType(S)),
                              ("title_case_query", B)),
    "threshold_grids": _schema(("grid_id", L), ("provider", S), ("candidate_id", I),
                               ("t1", D), ("t2", D)),
    "refresh_requests": _schema(("record_id", L), ("requested_at", TS), ("reason", S)),
}

REQUIRED: dict[str, tuple[str, ...]] = {
    "people": ("record_id",) + BASE_COLUMNS,
    "evaluations": ("record_id", "provider") + BASE_COLUMNS,
    "responses": ("provider", "query_name", "query_surname", "body", "fetched_at"),
    "dictionary": ("name", "label"),
    "provider_specs": ("provider", "female_labels", "male_labels", "score_columns"),
    "threshold_grids": ("provider", "candidate_id", "t1", "t2"),
    "refresh_requests": ("record_id", "requested_at"),
}


class MissingColumnsError(ValueError):
    """A table lacks columns the job depends on."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(columns, required, what: str = "table") -> None:
    missing = [c for c in required if c not in set(columns)]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


_STORED_COLUMNS: dict[tuple[str, str], tuple[str, ...]] = {}


def stored_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names stored at ``path`` (read from the Parquet footers once per
    application and path)."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _STORED_COLUMNS:
        _STORED_COLUMNS[key] = tuple(spark.read.parquet(path).columns)
    return _STORED_COLUMNS[key]


def read_table(spark: SparkSession, data_dir: str, name: str,
               check: bool = True) -> DataFrame:
    """Read one audit table under its explicit schema, columns bound by name."""
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    if check:
        stored = stored_columns(spark, path)
        require_columns(stored, REQUIRED.get(name, ()), f"{name} at {path}")
        present = [f for f in schema.fields if f.name in stored]
        schema = T.StructType(present)
    return spark.read.schema(schema).parquet(path)


def conform_names(df: DataFrame) -> DataFrame:
    """Require the five base columns and replace their nulls with ''.

    Every other column passes through; nothing is trimmed, re-cased or
    normalized, and ``full_name`` is never rebuilt from the parts.
    """
    require_columns(df.columns, BASE_COLUMNS, "labelled names")
    return df.select(*[
        F.coalesce(F.col(c), F.lit("")).alias(c) if c in BASE_COLUMNS else F.col(c)
        for c in df.columns
    ])


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw labelled names, text exactly as stored ('nan' stays text)."""
    people = read_table(spark, data_dir, "people")
    return people.select("record_id", *BASE_COLUMNS, "origin")
