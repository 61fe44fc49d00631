"""Evaluated rows: deduplication, untuned predictions and prepared scores.

An evaluated table holds one row per provider per labelled record, with the
vendor's answer flattened into ``api_`` columns.  A ``(record_id, provider)``
pair names one answer; stored copies of it are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelbench.functions.labels import translate_labels
from labelbench.session import spread
from labelbench.providers import NULL_DOUBLE, PROVIDERS, Provider, by_provider_sql

KEY = ("record_id", "provider")


def untuned_label(providers: dict[str, Provider] | None = None) -> Column:
    """The untuned prediction of an evaluated row: translate_labels(api_gender)."""
    return translate_labels("provider", "api_gender", providers)


def prepared_scores(providers: dict[str, Provider] | None = None) -> tuple[Column, Column]:
    """Per-provider prepared scores ``(s1, s2)`` of an evaluated row."""
    providers = providers or PROVIDERS
    s1 = by_provider_sql(lambda p: p.scores_sql()[0], providers, NULL_DOUBLE)
    s2 = by_provider_sql(lambda p: p.scores_sql()[1], providers, NULL_DOUBLE)
    return F.expr(s1), F.expr(s2)


def distinct_answers(evaluations: DataFrame, *columns) -> DataFrame:
    """One row per ``(record_id, provider)`` carrying ``columns``.

    Stored copies of a pair are whole-row equal, so after projecting the
    narrow derived columns a plain ``distinct`` removes them: a hash
    aggregate that combines map-side, with no sort and a small shuffle.
    """
    cols = [c if isinstance(c, Column) else F.col(c) for c in columns]
    projected = evaluations.select(*[F.col(k) for k in KEY], *cols)
    return spread(projected, *KEY).distinct()


def labelled_answers(evaluations: DataFrame, *extra, providers=None) -> DataFrame:
    """Deduplicated rows with truth ``gender`` and the untuned ``gender_infered``."""
    return distinct_answers(
        evaluations, "gender", untuned_label(providers).alias("gender_infered"), *extra
    )


def scored_answers(evaluations: DataFrame, *extra, providers=None) -> DataFrame:
    """Deduplicated rows with truth, untuned prediction and prepared scores."""
    s1, s2 = prepared_scores(providers)
    return distinct_answers(
        evaluations, "gender", untuned_label(providers).alias("gender_infered"),
        s1.alias("s1"), s2.alias("s2"), *extra,
    )


def drop_unknown(df: DataFrame, on_truth: bool = True, on_prediction: bool = False,
                 truth: str = "gender", pred: str = "gender_infered") -> DataFrame:
    """Two independent switches: keep truth not exactly ``u``; keep f/m predictions.

    Null truth and other spellings (``'U'``, ``''``) are kept by the truth
    switch, since only an exact ``u`` means unknown.
    """
    cond = F.lit(True)
    if on_truth:
        cond = cond & F.coalesce(F.col(truth) != F.lit("u"), F.lit(True))
    if on_prediction:
        cond = cond & F.col(pred).isin("f", "m")
    return df.filter(cond)


def prepared_rows(evaluations: DataFrame, providers=None) -> DataFrame:
    """Rows ready for tuning: scores as numbers, untuned prediction, known truth.

    Truth exactly ``u`` is removed; abstentions stay.
    """
    return drop_unknown(scored_answers(evaluations, providers=providers), on_truth=True)


def confusion_cell_rows(df: DataFrame, truth_label: str, pred_label: str,
                        truth: str = "gender", pred: str = "gender_infered") -> DataFrame:
    """Rows with exactly the given truth and prediction (they may be equal)."""
    return df.filter((F.col(truth) == F.lit(truth_label)) & (F.col(pred) == F.lit(pred_label)))
