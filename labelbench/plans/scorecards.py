"""Untuned scorecards: confusion cells and error metrics per provider.

Each job deduplicates the evaluated rows on ``(record_id, provider)`` (after
projecting the few columns it needs), labels them with the untuned
prediction and aggregates the nine cells per group in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelbench.functions import metrics as M
from labelbench.operators import confusion as C
from labelbench.operators import evaluated as E
from labelbench.providers import PROVIDERS, provider_from_spec
from labelbench.sources.tables import read_table

# Display names of the published scorecard, in report order.
SCORECARD_SERVICES = {
    "gender_api": "Gender API",
    "gender_guesser": "gender-guesser",
    "genderize_io": "genderize.io",
    "name_api_full": "NameAPI",
    "namsor": "NamSor",
}


def _evaluations(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "evaluations")


def _cells(spark, data_dir, group_cols=("provider",)) -> DataFrame:
    extra = [c for c in group_cols if c != "provider"]
    rows = E.labelled_answers(_evaluations(spark, data_dir), *extra)
    return C.confusion_matrix(rows, group_cols)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 3x3 truth-by-prediction counts per provider."""
    return _cells(spark, data_dir).select("provider", *M.CELLS)


def all_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five error metrics of every provider's untuned answers."""
    return C.error_metrics(_cells(spark, data_dir))


def _single(spark, data_dir, name) -> DataFrame:
    return C.metric_table(_cells(spark, data_dir), name, name)


def error_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """errorCoded per provider: share of known-truth rows wrong or abstained."""
    return _single(spark, data_dir, "error_with_unknown")


def error_without_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """errorCodedWithoutNA per provider: share of answered rows that are wrong."""
    return _single(spark, data_dir, "error_without_unknown")


def error_gender_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """errorGenderBias per provider: (mf - fm) / answered."""
    return _single(spark, data_dir, "error_gender_bias")


def error_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """naCoded per provider: share of known-truth rows abstained."""
    return _single(spark, data_dir, "error_unknown")


def weighted_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """WeightedError per provider, an abstention costing 0.2 of a mistake."""
    return _single(spark, data_dir, "weighted_error")


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published scorecard: five providers, display names, 3 places."""
    return C.report_table(all_errors(spark, data_dir), SCORECARD_SERVICES, places=3)


def scorecard_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five metrics per provider and source dataset."""
    return C.error_metrics(_cells(spark, data_dir, ("provider", "origin")), ("provider", "origin"))


def custom_metric(spark: SparkSession, data_dir: str, fn=M.female_precision) -> DataFrame:
    """Any function of the nine cells per provider; female precision by default."""
    return C.metric_table(_cells(spark, data_dir), fn, "value")


def translate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every evaluated row (repeats kept) with its untuned prediction."""
    ev = _evaluations(spark, data_dir)
    return ev.select("record_id", "provider", "api_gender",
                     E.untuned_label().alias("gender_infered"))


def drop_unknown(spark: SparkSession, data_dir: str, on_truth: bool = True,
                 on_prediction: bool = False) -> DataFrame:
    """Deduplicated rows filtered by the known-truth and answered switches."""
    rows = E.labelled_answers(_evaluations(spark, data_dir))
    return E.drop_unknown(rows, on_truth, on_prediction).select(
        "record_id", "provider", "gender", "gender_infered")


def confusion_cell_rows(spark: SparkSession, data_dir: str, truth_label: str = "f",
                        pred_label: str = "m") -> DataFrame:
    """Deduplicated rows with a given truth and prediction (women predicted as men)."""
    rows = E.labelled_answers(_evaluations(spark, data_dir), "first_name", "last_name",
                              "full_name", "api_gender")
    return E.confusion_cell_rows(rows, truth_label, pred_label).select(
        "record_id", "provider", "first_name", "last_name", "full_name", "gender",
        "gender_infered", "api_gender")


def _provider_scores(spark, data_dir, names, n_scores):
    ev = _evaluations(spark, data_dir).filter(F.col("provider").isin(*names))
    s1, s2 = E.prepared_scores({n: PROVIDERS[n] for n in names})
    cols = [s1.alias("s1")] + ([s2.alias("s2")] if n_scores == 2 else [])
    return ev.select("record_id", "provider", *cols)


def scores_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """gender_api accuracy and samples as double scores (repeats kept)."""
    return _provider_scores(spark, data_dir, ["gender_api", "gender_api_full"], 2)


def scores_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """namsor's signed scale replaced by its magnitude (repeats kept)."""
    return _provider_scores(spark, data_dir, ["namsor"], 1)


def scores_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """gender_guesser's confidence derived from its answer label (repeats kept)."""
    return _provider_scores(spark, data_dir, ["gender_guesser"], 1)


def scores_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """genderize_io probability and count as doubles, missing as 1.0."""
    return _provider_scores(spark, data_dir, ["genderize_io"], 2)


def _spec_provider(spark, data_dir, provider):
    spec = (read_table(spark, data_dir, "provider_specs")
            .filter(F.col("provider") == provider).limit(1).collect())
    if not spec:
        raise ValueError(f"no provider spec named {provider!r}")
    s = spec[0]
    return provider_from_spec(s["provider"], s["female_labels"], s["male_labels"],
                              s["score_columns"])


def custom_provider(spark: SparkSession, data_dir: str, provider: str = "gender_api") -> DataFrame:
    """Untuned predictions and raw scores of a provider known only by its spec.

    The spec row (a fixed, one-row lookup) supplies the label lists and score
    columns; every evaluated row of the provider is labelled from them.
    """
    p = _spec_provider(spark, data_dir, provider)
    s1, s2 = p.scores()
    ev = _evaluations(spark, data_dir).filter(F.col("provider") == provider)
    return ev.select("record_id", "provider", "gender",
                     p.translate("api_gender").alias("gender_infered"),
                     s1.alias("score1"), s2.alias("score2"))


def scan_evaluated(spark: SparkSession, data_dir: str, provider: str = "gender_api") -> DataFrame:
    """One provider's stored evaluated rows with its score columns as doubles."""
    p = _spec_provider(spark, data_dir, provider)
    s1, s2 = p.raw_scores()
    ev = _evaluations(spark, data_dir).filter(F.col("provider") == provider)
    return ev.select("record_id", "provider", "origin", "first_name", "middle_name",
                     "last_name", "full_name", "gender", "api_gender",
                     s1.alias("score1"), s2.alias("score2"), "evaluated_at")


def vendor_latency(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Vendor-reported lookup time per provider, from texts such as ``'23ms'``.

    Count, mean, minimum and maximum are exact; the median is
    ``percentile_approx`` (an exact median would gather a provider's values
    in one task).  Rows without a parseable duration are not counted.
    """
    rows = E.distinct_answers(_evaluations(spark, data_dir),
                              F.expr("try_cast(regexp_extract(api_duration, '^\\\\s*([0-9.]+)\\\\s*ms\\\\s*$', 1) AS DOUBLE)")
                              .alias("ms"))
    timed = rows.filter(F.col("ms").isNotNull())
    return timed.groupBy("provider").agg(
        F.count(F.lit(1)).alias("n_lookups"),
        F.avg("ms").alias("mean_ms"),
        F.percentile_approx("ms", 0.5, accuracy).alias("median_ms"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
    )
