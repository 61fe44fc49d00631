"""Provider descriptions.

A provider is one name-to-gender service used in one lookup mode.  Each one
declares how its raw answer label maps to ``f``/``m`` (everything else means
the provider abstained, ``u``), which numeric response fields serve as
confidence scores, and how those scores are prepared before thresholds are
applied to them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookup modes: what part of the name is sent to the service.
FIRST = "first"
FULL = "full"
FIRST_LAST = "first_last"
DICTIONARY = "dictionary"


def sql_list(values) -> str:
    """Quoted SQL literals for an IN list."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_NUMBER = "^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def number_sql(text: str) -> str:
    """Text read as a double; what is no plain number gives null.

    The pattern keeps out what a cast would accept: ``nan``, ``Infinity``, ``5d``.
    """
    return f"CASE WHEN {text} RLIKE '{_NUMBER}' THEN try_cast({text} AS DOUBLE) END"


def _as_double(name: str) -> str:
    """A stored column read as a double."""
    return number_sql(f"CAST(`{name}` AS STRING)")


def _at_most_two(score_columns) -> tuple[str, ...]:
    columns = tuple(score_columns or ())
    if len(columns) > 2:
        raise ValueError(f"a provider has at most two scores, not {len(columns)}: {', '.join(columns)}")
    return columns


NULL_DOUBLE = "CAST(NULL AS DOUBLE)"


def _numeric_scores() -> tuple[str, str]:
    # Accuracy and sample counts are integers in storage; thresholds compare
    # them as doubles so nothing is truncated.
    return _as_double("api_accuracy"), _as_double("api_samples")


def _confidence_score() -> tuple[str, str]:
    return _as_double("api_confidence"), NULL_DOUBLE


def _absolute_scale() -> tuple[str, str]:
    # The signed scale runs from -1 (male) to +1 (female); thresholds apply to
    # its magnitude.
    return f"abs({_as_double('api_scale')})", NULL_DOUBLE


def _label_confidence() -> tuple[str, str]:
    # The offline dictionary returns no number: a clear label counts as full
    # confidence, a "mostly_" label as 0.75, anything else as none.
    return ("CASE WHEN `api_gender` IN ('male', 'female') THEN 1.0D"
            " WHEN `api_gender` IN ('mostly_male', 'mostly_female') THEN 0.75D ELSE 0.0D END",
            NULL_DOUBLE)


def _filled_scores() -> tuple[str, str]:
    # A missing probability or count counts as full confidence.
    return (f"coalesce({_as_double('api_probability')}, 1.0D)",
            f"coalesce({_as_double('api_count')}, 1.0D)")


@dataclass(frozen=True)
class Provider:
    """One evaluated service in one lookup mode."""

    name: str
    lookup_mode: str
    female_labels: tuple[str, ...]
    male_labels: tuple[str, ...]
    score_columns: tuple[str, ...]
    prepare: Callable[[], tuple[str, str]] = field(compare=False, repr=False)
    variant_rule: str = "none"
    evidence_field: str | None = None
    title_case_query: bool = False

    @property
    def n_scores(self) -> int:
        return len(self.score_columns)

    @property
    def uses_responses(self) -> bool:
        return self.lookup_mode != DICTIONARY

    def translate_sql(self, api_gender: str = "api_gender") -> str:
        """Untuned prediction: ``f``/``m`` from the label lists, else ``u``."""
        g = f"`{api_gender}`"
        fem = f"WHEN {g} IN ({sql_list(self.female_labels)}) THEN 'f' " if self.female_labels else ""
        mal = f"WHEN {g} IN ({sql_list(self.male_labels)}) THEN 'm' " if self.male_labels else ""
        return f"CASE {fem}{mal}WHEN {g} IN ('f', 'm') THEN {g} ELSE 'u' END"

    def translate(self, api_gender: str = "api_gender") -> Column:
        return F.expr(self.translate_sql(api_gender))

    def scores_sql(self) -> tuple[str, str]:
        """Prepared scores ``(s1, s2)`` of an evaluated row as SQL; s2 may be null."""
        return self.prepare()

    def scores(self) -> tuple[Column, Column]:
        s1, s2 = self.prepare()
        return F.expr(s1), F.expr(s2)

    def raw_scores(self) -> tuple[Column, Column]:
        """The listed score columns read as doubles, without preparation."""
        cols = [_as_double(c) for c in _at_most_two(self.score_columns)]
        while len(cols) < 2:
            cols.append(NULL_DOUBLE)
        return F.expr(cols[0]), F.expr(cols[1])


def provider_from_spec(
    name: str,
    female_labels,
    male_labels,
    score_columns,
    lookup_mode: str = FIRST,
    variant_rule: str = "none",
    evidence_field: str | None = None,
    title_case_query: bool = False,
) -> Provider:
    """A provider described only by its label lists and score columns.

    Scores are the listed columns read as doubles with no further preparation.
    """
    scols = _at_most_two(score_columns)

    def prepare() -> tuple[str, str]:
        cols = [_as_double(c) for c in scols]
        while len(cols) < 2:
            cols.append(NULL_DOUBLE)
        return cols[0], cols[1]

    return Provider(
        name=name,
        lookup_mode=lookup_mode,
        female_labels=tuple(female_labels or ()),
        male_labels=tuple(male_labels or ()),
        score_columns=scols,
        prepare=prepare,
        variant_rule=variant_rule,
        evidence_field=evidence_field,
        title_case_query=title_case_query,
    )


# The seven shipped providers.  Label vocabularies are the services' own
# spellings and are matched exactly (case-sensitive).
PROVIDERS: dict[str, Provider] = {
    p.name: p
    for p in [
        Provider("gender_api", FIRST, ("female",), ("male",),
                 ("api_accuracy", "api_samples"), _numeric_scores,
                 "best_evidence", "samples"),
        Provider("gender_api_full", FULL, ("female",), ("male",),
                 ("api_accuracy", "api_samples"), _numeric_scores),
        Provider("name_api", FIRST, ("FEMALE",), ("MALE",),
                 ("api_confidence",), _confidence_score,
                 "best_evidence", "confidence", title_case_query=True),
        Provider("name_api_full", FULL, ("FEMALE",), ("MALE",),
                 ("api_confidence",), _confidence_score, title_case_query=True),
        Provider("namsor", FIRST_LAST, ("female",), ("male",),
                 ("api_scale",), _absolute_scale,
                 "best_evidence", "abs_scale"),
        Provider("gender_guesser", DICTIONARY, ("female", "mostly_female"),
                 ("male", "mostly_male"), ("api_confidence",), _label_confidence,
                 "hyphen_then_first"),
        Provider("genderize_io", FIRST, ("female",), ("male",),
                 ("api_probability", "api_count"), _filled_scores,
                 "best_evidence", "count"),
    ]
}

PROVIDER_NAMES: tuple[str, ...] = tuple(PROVIDERS)
RESPONSE_PROVIDERS: tuple[str, ...] = tuple(p.name for p in PROVIDERS.values() if p.uses_responses)
TWO_SCORE_PROVIDERS: tuple[str, ...] = tuple(p.name for p in PROVIDERS.values() if p.n_scores == 2)


def by_provider_sql(pick: Callable[[Provider], str], providers: dict[str, Provider] | None = None,
                    default: str = "NULL", provider: str = "provider") -> str:
    """One CASE over the provider column choosing a per-provider SQL expression."""
    providers = providers or PROVIDERS
    whens = " ".join(f"WHEN `{provider}` = '{p.name}' THEN {pick(p)}" for p in providers.values())
    return f"CASE {whens} ELSE {default} END"
