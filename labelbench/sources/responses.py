"""Vendor responses: failure detection, typed decoding and current answers.

The response log has one row per answer received, keyed by
``(provider, query_name, query_surname)``.  A row is successful when its
body is a JSON object without an ``errmsg`` field.  A key's current answer
is its successful row with the latest ``fetched_at``; ties go to the
greater body, so the choice never depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("provider", "query_name", "query_surname")

# Response fields read from a body, by JSON name: (output column, type).
# Every field is parsed as text first and cast afterwards, so one field of an
# unexpected type never nulls its neighbours.
FIELDS = (
    ("gender", "api_gender", "string"),
    ("name", "api_name", "string"),
    ("samples", "api_samples", "bigint"),
    ("accuracy", "api_accuracy", "bigint"),
    ("duration", "api_duration", "string"),
    ("confidence", "api_confidence", "double"),
    ("scale", "api_scale", "double"),
    ("probability", "api_probability", "double"),
    ("count", "api_count", "double"),
    ("firstName", "api_first_name", "string"),
    ("lastName", "api_last_name", "string"),
    ("maleProportion", "api_male_proportion", "string"),
)
_TEXT_SCHEMA = ", ".join(f"`{name}` string" for name, _, _ in FIELDS)


def failure_reason(body: Column) -> Column:
    """'null', 'empty', 'malformed' (not a JSON object), 'errmsg', or null if ok."""
    # The parser stops after the first value and accepts single quotes; a body
    # must be one object from start to end, in double quotes.  It may repeat a name.
    strict = F.from_json(body, "`_broken` string", {"columnNameOfCorruptRecord": "_broken", "allowSingleQuotes": "false"})
    keys = F.when((F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
                  & strict["_broken"].isNull(), F.json_object_keys(body))
    return (
        F.when(body.isNull(), F.lit("null"))
        .when(body == F.lit(""), F.lit("empty"))
        .when(keys.isNull(), F.lit("malformed"))
        .when(F.array_contains(keys, F.lit("errmsg")), F.lit("errmsg"))
    )


def is_success(body: Column) -> Column:
    return failure_reason(body).isNull()


def decoded_fields(body: Column, ok: Column | None = None) -> list[Column]:
    """Typed ``api_`` columns parsed from a body (null where not ok)."""
    parsed = F.from_json(body, _TEXT_SCHEMA)
    out = []
    for name, alias, typ in FIELDS:
        v = parsed.getField(name)
        v = v if typ == "string" else v.try_cast(typ)
        if ok is not None:
            v = F.when(ok, v)
        out.append(v.alias(alias))
    return out


def decode_responses(responses: DataFrame) -> DataFrame:
    """Every response row with ``ok``, ``reason`` and its typed fields.

    Never fails on a bad body: unparseable text is a ``malformed`` row.
    namsor's ``id`` is not kept.
    """
    reason = failure_reason(F.col("body"))
    return responses.select(
        *KEY, "fetched_at", reason.isNull().alias("ok"), reason.alias("reason"),
        *decoded_fields(F.col("body"), reason.isNull()),
    )


def key_summary(responses: DataFrame) -> DataFrame:
    """Per key: number of rows, number of successful rows and the current
    successful ``(fetched_at, body)``.  One aggregation (sort-based, as the
    kept answer is text, so it spills rather than failing on a large
    partition); map-side partial aggregation keeps a hot key from landing in
    one task whole.
    """
    ok = is_success(F.col("body"))
    best = F.max(F.when(ok, F.struct(F.col("fetched_at"), F.col("body"))))
    return responses.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ok).alias("n_ok"),
        best.alias("_best"),
    ).select(*KEY, "n_rows", "n_ok",
             F.col("_best.body").alias("body"), F.col("_best.fetched_at").alias("fetched_at"))


def current_answers(responses: DataFrame) -> DataFrame:
    """One row per key with a successful response: its current body."""
    return key_summary(responses).filter(F.col("n_ok") > 0).select(*KEY, "body", "fetched_at")
