"""Label translation and threshold masking, as SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelbench.providers import PROVIDERS, Provider, sql_list

LABELS = ("f", "m", "u")


def translate_labels_sql(provider: str = "provider", api_gender: str = "api_gender",
                         providers: dict[str, Provider] | None = None) -> str:
    """Map each provider's raw answer to ``f``/``m``; everything else is ``u``.

    Matching is exact and case-sensitive.  A raw ``f`` or ``m`` passes
    through; null, ``''`` and unknown spellings become ``u``.
    """
    providers = providers or PROVIDERS
    g = f"`{api_gender}`"
    parts = [f"WHEN {g} IN ('f', 'm') THEN {g}"]
    for p in providers.values():
        parts.append(f"WHEN `{provider}` = '{p.name}' AND {g} IN ({sql_list(p.female_labels)}) THEN 'f'")
        parts.append(f"WHEN `{provider}` = '{p.name}' AND {g} IN ({sql_list(p.male_labels)}) THEN 'm'")
    return "CASE " + " ".join(parts) + " ELSE 'u' END"


def translate_labels(provider: str = "provider", api_gender: str = "api_gender",
                     providers: dict[str, Provider] | None = None) -> Column:
    return F.expr(translate_labels_sql(provider, api_gender, providers))


def abstains_sql(s1: str, s2: str, t1: str, t2: str) -> str:
    """True where every given threshold has its score strictly below it.

    Tests are joined with AND, so one score at or above its threshold keeps
    the prediction.  A null score is below nothing; with no threshold given
    nothing is masked.
    """
    return (f"coalesce((`{t1}` IS NOT NULL OR `{t2}` IS NOT NULL)"
            f" AND (`{t1}` IS NULL OR `{s1}` < `{t1}`)"
            f" AND (`{t2}` IS NULL OR `{s2}` < `{t2}`), false)")


def apply_thresholds_sql(label: str, s1: str, s2: str, t1: str, t2: str) -> str:
    return f"CASE WHEN {abstains_sql(s1, s2, t1, t2)} THEN 'u' ELSE `{label}` END"


def abstains(s1: str, s2: str, t1: str, t2: str) -> Column:
    return F.expr(abstains_sql(s1, s2, t1, t2))


def apply_thresholds(label: str, s1: str, s2: str, t1: str, t2: str) -> Column:
    """Turn ``label`` into ``u`` where :func:`abstains` holds."""
    return F.expr(apply_thresholds_sql(label, s1, s2, t1, t2))
