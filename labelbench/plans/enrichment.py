"""Enrichment jobs: from labelled names and the response log to evaluated rows.

Each job reads ``people`` (labelled names), ``responses`` (the vendor log)
and, for the offline guesser, ``dictionary`` from ``data_dir``.  Lookups are
joins; choices among name variants are one aggregation per record.
"""

from __future__ import annotations

import hashlib
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from labelbench.functions.names import BASE_COLUMNS, build_full_name as full_name_expr
from labelbench.functions.names import clean_name_part as clean_expr
from labelbench.functions.names import form_encode_sql, path_encode_sql
from labelbench.operators import lookups as LK
from labelbench.operators.evaluated import untuned_label
from labelbench.providers import DICTIONARY, FULL, RESPONSE_PROVIDERS
from labelbench.session import materialize, shared_dir
from labelbench.sources import responses as RS
from labelbench.sources import store as ST
from labelbench.sources.csv_files import export_csv, load_exported
from labelbench.sources.tables import SCHEMAS, conform_names as conform, read_table

DICTIONARY_BROADCAST_ROWS = 1_000_000

ENRICHED_COLUMNS = ("record_id", "provider", "origin", "first_name", "middle_name", "last_name",
                    "full_name", "gender", "api_gender", "api_body", "answered", "gender_infered")


def _people(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "people")


def _responses(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a reference table only after checking it is small."""
    return F.broadcast(df) if df.count() <= max_rows else df


def _dictionary(spark, data_dir, provider: str = "gender_guesser") -> DataFrame:
    """The name list; its size is checked only for a provider that uses it."""
    d = read_table(spark, data_dir, "dictionary")
    return bounded_broadcast(d, DICTIONARY_BROADCAST_ROWS) if LK.provider_of(provider).lookup_mode == DICTIONARY else d


# --- name parts -----------------------------------------------------------

def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw labelled names bound by name under an explicit schema."""
    from labelbench.sources.tables import scan_raw as scan
    return scan(spark, data_dir)


def conform_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled names with the five base columns' nulls replaced by ''."""
    return conform(_people(spark, data_dir)).select(
        "record_id", *BASE_COLUMNS, "origin", "loaded_at")


def clean_name_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned first, middle and last name per labelled row."""
    p = _people(spark, data_dir)
    return p.select("record_id", clean_expr("`first_name`").alias("first_clean"),
                    clean_expr("`middle_name`").alias("middle_clean"),
                    clean_expr("`last_name`").alias("last_clean"))


def build_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full name rebuilt from cleaned parts, double spaces collapsed once."""
    p = _people(spark, data_dir)
    return p.select("record_id", full_name_expr("`first_name`", "`middle_name`",
                                                "`last_name`").alias("built_full_name"))


def route_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lookup applies per labelled row and provider."""
    p = LK.cleaned(_people(spark, data_dir))
    specs = read_table(spark, data_dir, "provider_specs").select("provider", "lookup_mode")
    # Every labelled row is expanded over the specs, which a subquery gathers.
    listed = specs.agg(F.collect_list(F.struct("provider", F.col("lookup_mode").alias("mode")))).scalar()
    route = F.when(F.col("s.mode") == F.lit(FULL), F.lit("full")).when(
        F.col("middle_clean") == F.lit(""), F.lit("first_only")).otherwise(F.lit("first_mid"))
    return p.select("record_id", "middle_clean", F.explode(listed).alias("s")).select(
        "record_id", F.col("s.provider").alias("provider"), route.alias("route"))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name variants a lookup may try, per labelled row."""
    return LK.name_variants(_people(spark, data_dir)).select(
        "record_id", F.col("pos").cast("int"), "variant")


# --- requests and responses ----------------------------------------------

def _request_sql() -> str:
    """The request text per provider for columns provider, query_name, query_surname."""
    body = ("to_json(named_struct('inputPerson', named_struct('type', 'NaturalInputPerson', "
            "'personName', named_struct('nameFields', array(named_struct('string', query_name, "
            "'fieldType', 'FULLNAME'))))))")
    return ("CASE "
            f"WHEN provider IN ('gender_api', 'genderize_io') THEN concat('name=', {form_encode_sql('query_name')}) "
            f"WHEN provider = 'gender_api_full' THEN concat('split=', {form_encode_sql('query_name')}) "
            f"WHEN provider IN ('name_api', 'name_api_full') THEN {body} "
            f"WHEN provider = 'namsor' THEN concat({path_encode_sql('query_name')}, '/', "
            f"{path_encode_sql('query_surname')}) END")


def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request each provider must receive for every distinct round 1 key.

    Holds no credentials; those belong to the caller that sends requests.
    """
    keys = LK.lookup_keys(_people(spark, data_dir), RESPONSE_PROVIDERS).filter(
        (F.col("round") == 1) & F.col("query_name").isNotNull() & (F.col("query_name") != ""))
    distinct = keys.select(*RS.KEY).distinct()
    return distinct.select(*RS.KEY, F.expr(_request_sql()).alias("request"))


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every response row decoded into typed api_ fields with a failure reason."""
    return RS.decode_responses(_responses(spark, data_dir))


def _answer_rows(spark, data_dir, providers, positions) -> DataFrame:
    keyed = LK.keyed_answers(_people(spark, data_dir), _responses(spark, data_dir), providers)
    return keyed.filter(F.col("pos").isin(*positions))


def lookup_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer for the first name alone, for the first-name providers."""
    k = _answer_rows(spark, data_dir, ["gender_api", "name_api", "genderize_io"], [LK.POS_FIRST])
    return k.select("record_id", "provider", "query_name", F.col("body").alias("api_body"),
                    "answered")


def lookup_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """namsor's answer for the (first name, surname) pair."""
    k = _answer_rows(spark, data_dir, ["namsor"], [LK.POS_FIRST])
    return k.select("record_id", "query_name", "query_surname", F.col("body").alias("api_body"),
                    "answered")


def lookup_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer for the stored full name, for the full-name providers."""
    k = _answer_rows(spark, data_dir, ["gender_api_full", "name_api_full"], [LK.POS_FULL])
    return k.select("record_id", "provider", "query_name", F.col("body").alias("api_body"),
                    "answered")


def resolve_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen answer among name variants for the variant providers."""
    chosen = LK.chosen_answers(_people(spark, data_dir), _responses(spark, data_dir), LK.VARIANT_PROVIDERS)
    return chosen.select("record_id", "provider", "chosen_pos", "api_body", "api_gender", "answered")


def lookup_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offline dictionary's answer per labelled row and how it was found."""
    d = LK.lookup_dictionary(_people(spark, data_dir), _dictionary(spark, data_dir))
    return d.select("record_id", "api_gender", "via")


def dictionary_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows answered per dictionary label, by hyphenated key or first name."""
    d = LK.lookup_dictionary(_people(spark, data_dir), _dictionary(spark, data_dir))
    return d.groupBy(F.col("api_gender").alias("label")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("via") == "hyphen").alias("n_hyphen"),
        F.count_if(F.col("via") == "first").alias("n_first"))


# --- enrichment -----------------------------------------------------------

NO_KEYS = "CAST(array() AS ARRAY<STRUCT<query_name: STRING, query_surname: STRING, round: INT>>)"


def enrich_all(people: DataFrame, responses: DataFrame, dictionary: DataFrame, providers,
               cutoff: str | None = None) -> DataFrame:
    """Labelled rows with each provider's chosen answer, untuned prediction and ``open_keys``.

    One plan looks up the keys of all ``providers``.  ``cutoff`` optionally
    names a timestamp column of ``people``; each row then sees only responses
    fetched strictly before it.
    """
    asked = [LK.provider_of(p) for p in providers]
    online = [p for p in asked if p.lookup_mode != DICTIONARY]
    base, carry, parts = conform(people), ["origin", *BASE_COLUMNS], []
    if online:
        parts.append(LK.chosen_answers(base, responses, online, carry, cutoff).select("record_id", "provider", *carry, "api_gender", "api_body", "answered", "open_keys"))
    for p in asked:
        if p.lookup_mode == DICTIONARY:
            parts.append(LK.lookup_dictionary(base, dictionary).select(
                "record_id", F.lit(p.name).alias("provider"), *carry, "api_gender",
                F.to_json(F.struct(F.col("api_gender").alias("gender"))).alias("api_body"),
                F.lit(True).alias("answered"), F.expr(NO_KEYS).alias("open_keys")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.withColumn("gender_infered", untuned_label()).select(*ENRICHED_COLUMNS, "open_keys")


def enrich(people: DataFrame, responses: DataFrame, dictionary: DataFrame, provider: str,
           cutoff: str | None = None) -> DataFrame:
    """Labelled rows with one provider's chosen answer and untuned prediction."""
    return enrich_all(people, responses, dictionary, [provider], cutoff).select(*ENRICHED_COLUMNS)


def enriched_people(spark: SparkSession, data_dir: str, provider: str) -> DataFrame:
    """One provider's enriched rows for every labelled person."""
    return enrich(_people(spark, data_dir), _responses(spark, data_dir),
                  _dictionary(spark, data_dir, provider), provider)


def enrich_dataset(spark: SparkSession, data_dir: str, provider: str = "gender_api",
                   location: str | None = None) -> DataFrame:
    """One provider's enriched rows for every labelled person, stored once complete.

    The rows are stored under ``location`` (default: a fresh folder under the
    shared one) only if each has an answer.  Otherwise the keys that are
    still unanswered are written to its ``unanswered`` folder, and a warning
    tells how many rows wait for them.
    """
    location = location or f"{shared_dir(spark)}/enriched-{uuid.uuid4().hex}"
    found = materialize(enrich_all(_people(spark, data_dir), _responses(spark, data_dir),
                                   _dictionary(spark, data_dir, provider), [provider]))
    rows = found.select(*ENRICHED_COLUMNS)
    if not ST.store_if_complete(rows, location, provider):
        report = f"{location}/unanswered/{provider}-{uuid.uuid4().hex}"
        LK.pending_keys(found).select(*RS.KEY, "round").write.parquet(report)
        warnings.warn(f"{provider} has not answered {rows.filter(~F.col('answered')).count()} rows; "
                      f"their keys are listed in {report}", stacklevel=2)
    return rows


def attach_responses(spark: SparkSession, data_dir: str, provider: str = "gender_api") -> DataFrame:
    """Labelled rows with the chosen answer's decoded response columns."""
    e = enriched_people(spark, data_dir, provider)
    decoded = RS.decoded_fields(F.col("api_body"), F.col("answered"))
    by_name = dict(zip([a for _, a, _ in RS.FIELDS], decoded))
    if LK.provider_of(provider).lookup_mode == DICTIONARY:
        by_name = {a: F.lit(None).cast(t).alias(a) for _, a, t in RS.FIELDS}
        by_name["api_gender"] = F.col("api_gender")
    cols = ["api_gender", "api_name", "api_samples", "api_accuracy", "api_duration",
            "api_confidence", "api_scale", "api_probability", "api_count", "api_first_name",
            "api_last_name"]
    return e.select("record_id", "provider", "first_name", "middle_name", "last_name",
                    "full_name", "gender", *[by_name[c] for c in cols])


def _enriched_schema():
    from pyspark.sql import types as T
    return T.StructType([
        T.StructField("record_id", T.LongType()), T.StructField("provider", T.StringType()),
        T.StructField("origin", T.StringType()), T.StructField("first_name", T.StringType()),
        T.StructField("middle_name", T.StringType()), T.StructField("last_name", T.StringType()),
        T.StructField("full_name", T.StringType()), T.StructField("gender", T.StringType()),
        T.StructField("api_gender", T.StringType()), T.StructField("api_body", T.StringType()),
        T.StructField("answered", T.BooleanType()), T.StructField("gender_infered", T.StringType()),
    ])


def read_or_enrich_at(spark: SparkSession, data_dir: str, provider: str, location: str) -> DataFrame:
    """The stored result for ``provider`` at ``location`` if a complete one
    exists; otherwise enrich, store when every row is answered, and return
    the enriched rows."""
    stored = ST.read_stored_provider(spark, location, provider, _enriched_schema())
    if stored is not None:
        return stored
    enriched = materialize(enriched_people(spark, data_dir, provider))
    if ST.store_if_complete(enriched, location, provider):
        return ST.read_stored_provider(spark, location, provider, _enriched_schema())
    return enriched


def read_or_enrich(spark: SparkSession, data_dir: str, provider: str = "gender_api",
                   location: str | None = None) -> DataFrame:
    """Read-or-enrich with the store kept under the session's shared folder.

    The default location is named after the input folder, so a session that
    enriches several inputs never returns one input's stored result for
    another.
    """
    if location is None:
        source = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
        location = f"{shared_dir(spark)}/evaluated-{source}"
    return read_or_enrich_at(spark, data_dir, provider, location)


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lookup keys each response provider still needs."""
    chosen = LK.chosen_answers(_people(spark, data_dir), _responses(spark, data_dir), RESPONSE_PROVIDERS, bodies=False)
    return LK.pending_keys(chosen).select(*RS.KEY, "round")


def enrichment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: labelled rows answered, failed and missing, and completeness."""
    people = _people(spark, data_dir)
    resolved = LK.chosen_answers(people, _responses(spark, data_dir), RESPONSE_PROVIDERS, bodies=False)
    counts = resolved.groupBy("provider").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("answered")).alias("n_answered"),
        F.count_if(F.col("failed")).alias("n_failed"))
    guesser = people.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("gender_guesser").alias("provider"), "n_rows", F.col("n_rows").alias("n_answered"),
        F.lit(0).cast("bigint").alias("n_failed"))
    out = counts.unionByName(guesser)
    return out.select("provider", "n_rows", "n_answered", "n_failed",
                      (F.col("n_rows") - F.col("n_answered") - F.col("n_failed")).alias("n_missing"),
                      (F.col("n_answered") == F.col("n_rows")).alias("complete"))


def refreshed(people: DataFrame, responses: DataFrame, dictionary: DataFrame,
              requests: DataFrame, provider: str, evaluated: DataFrame | None = None) -> DataFrame:
    """Requested records resolved twice: with the answers fetched before the
    (latest) request and with all answers.  ``evaluated`` gives the latter for
    all ``people`` where they are resolved already."""
    latest = requests.groupBy("record_id").agg(F.max("requested_at").alias("requested_at"))
    targets = people.join(latest, "record_id", "inner")
    if evaluated is None:
        now = enrich(targets, responses, dictionary, provider)
    else:
        now = evaluated.join(latest, "record_id", "left_semi")
    now = now.select(
        "record_id", "provider", "api_gender", "gender_infered", "api_body")
    if LK.provider_of(provider).lookup_mode == DICTIONARY:
        before = now.select("record_id", F.col("api_gender").alias("previous_api_gender"),
                            F.col("gender_infered").alias("previous_gender_infered"))
    else:
        before = enrich(targets, responses, dictionary, provider, cutoff="requested_at").select(
            "record_id", F.col("api_gender").alias("previous_api_gender"),
            F.col("gender_infered").alias("previous_gender_infered"))
    return (now.join(before, "record_id").join(latest, "record_id")
            .select("record_id", "provider", "requested_at", "previous_api_gender",
                    "previous_gender_infered", "api_gender", "gender_infered", "api_body",
                    (F.col("previous_gender_infered") != F.col("gender_infered")).alias("changed")))


def replace_records(evaluated: DataFrame, refreshed_rows: DataFrame, out_path: str) -> None:
    """Write the evaluated table with refreshed rows' responses and
    predictions replaced whole; base columns are kept.  Writes to a new
    location only (never over the input)."""
    r = refreshed_rows.select("record_id", "provider", F.col("api_gender").alias("_g"),
                              F.col("api_body").alias("_b"), F.col("gender_infered").alias("_p"))
    joined = evaluated.join(r, ["record_id", "provider"], "left")
    hit = F.col("_p").isNotNull()
    out = joined.select(*[
        F.when(hit, F.col("_g")).otherwise(F.col(c)).alias(c) if c == "api_gender" else
        F.when(hit, F.col("_b")).otherwise(F.col(c)).alias(c) if c == "api_body" else
        F.when(hit, F.col("_p")).otherwise(F.col(c)).alias(c) if c == "gender_infered" else
        F.col(c) for c in evaluated.columns])
    ST.write_evaluated(out, out_path)


def refresh_records(spark: SparkSession, data_dir: str, provider: str = "gender_api",
                    location: str | None = None) -> DataFrame:
    """Requested records re-resolved: previous and refreshed answer and prediction.

    The provider's whole evaluated table, with these records' responses and
    predictions replaced, is written to ``location`` (default: a fresh folder
    under the shared one).
    """
    evaluated = materialize(enriched_people(spark, data_dir, provider))
    r = materialize(refreshed(_people(spark, data_dir), _responses(spark, data_dir),
                              _dictionary(spark, data_dir, provider),
                              read_table(spark, data_dir, "refresh_requests"), provider, evaluated))
    replace_records(evaluated, r,
                    location or f"{shared_dir(spark)}/refreshed-{uuid.uuid4().hex}")
    return r.drop("api_body")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All labelled datasets concatenated, each row keeping its origin."""
    cols = ["record_id", *BASE_COLUMNS, "origin"]
    people = _people(spark, data_dir).select(*cols, F.lit("people").alias("source"))
    ev = read_table(spark, data_dir, "evaluations").select(*cols).distinct().withColumn(
        "source", F.lit("evaluations"))
    return people.unionByName(ev, allowMissingColumns=True)


EVALUATED_SCHEMA = StructType([*SCHEMAS["evaluations"].fields, StructField("gender_infered", StringType())])


def _evaluated(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "evaluations").withColumn("gender_infered", untuned_label())


def write_evaluated(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Store the evaluated table with its predictions and read it back."""
    location = location or f"{shared_dir(spark)}/evaluated-{uuid.uuid4().hex}"
    ST.write_evaluated(_evaluated(spark, data_dir), location)
    return ST.read_evaluated(spark, location, EVALUATED_SCHEMA, EVALUATED_SCHEMA.names)


def csv_exchange(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Export the evaluated table with its predictions as CSV files and load them again."""
    location = location or f"{shared_dir(spark)}/csv-{uuid.uuid4().hex}"
    export_csv(_evaluated(spark, data_dir), location)
    return load_exported(spark, location, EVALUATED_SCHEMA)
