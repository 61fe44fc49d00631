"""Confusion cells and the error metrics computed from them.

Cells are named truth first: ``fm`` counts truth ``f`` predicted ``m``.  With
A = ff+fm+mf+mm (answered), W = fm+mf (wrong) and N = fu+mu (abstained), the
metrics are ratios of these counts.  Truth ``u`` rows are counted in the
matrix but enter no metric.  Counts stay integers until the final division;
a zero denominator gives null.

Expressions are built as SQL text and parsed once by Spark, which keeps
building a plan cheap even when it holds many metric columns.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS = ("ff", "fm", "fu", "mf", "mm", "mu", "uf", "um", "uu")
METRIC_CELLS = ("ff", "fm", "fu", "mf", "mm", "mu")
METRIC_NAMES = (
    "error_with_unknown",
    "error_without_unknown",
    "error_gender_bias",
    "error_unknown",
    "weighted_error",
)
# Display names used by the published scorecard, in the same order.
REPORT_NAMES = {
    "error_with_unknown": "errorCoded",
    "error_without_unknown": "errorCodedWithoutNA",
    "error_gender_bias": "errorGenderBias",
    "error_unknown": "naCoded",
    "weighted_error": "WeightedError",
}


def cell_counts(truth: str = "gender", pred: str = "gender_infered", weight: str | None = None,
                cells=CELLS) -> list[Column]:
    """Aggregate expressions counting each cell (optionally summing a weight column)."""
    out = []
    for cell in cells:
        cond = f"`{truth}` = '{cell[0]}' AND `{pred}` = '{cell[1]}'"
        if weight is None:
            out.append(F.expr(f"count_if({cond})").alias(cell))
        else:
            out.append(F.expr(f"CAST(coalesce(sum(CASE WHEN {cond} THEN `{weight}` ELSE 0 END), 0) AS BIGINT)")
                       .alias(cell))
    return out


def ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(({num}) AS DOUBLE) / CAST(({den}) AS DOUBLE) END"


def _c(p: str) -> dict[str, str]:
    return {c: f"`{p}{c}`" for c in METRIC_CELLS}


def answered_sql(p: str = "") -> str:
    c = _c(p)
    return f"{c['ff']} + {c['fm']} + {c['mf']} + {c['mm']}"


def wrong_sql(p: str = "") -> str:
    c = _c(p)
    return f"{c['fm']} + {c['mf']}"


def abstained_sql(p: str = "") -> str:
    c = _c(p)
    return f"{c['fu']} + {c['mu']}"


def error_with_unknown_sql(p: str = "") -> str:
    """errorCoded: (W + N) / (A + N)."""
    return ratio_sql(f"{wrong_sql(p)} + {abstained_sql(p)}", f"{answered_sql(p)} + {abstained_sql(p)}")


def error_without_unknown_sql(p: str = "") -> str:
    """errorCodedWithoutNA: W / A."""
    return ratio_sql(wrong_sql(p), answered_sql(p))


def error_gender_bias_sql(p: str = "") -> str:
    """errorGenderBias: (mf - fm) / A; positive means f is over-predicted."""
    c = _c(p)
    return ratio_sql(f"{c['mf']} - {c['fm']}", answered_sql(p))


def error_unknown_sql(p: str = "") -> str:
    """naCoded: N / (A + N)."""
    return ratio_sql(abstained_sql(p), f"{answered_sql(p)} + {abstained_sql(p)}")


def weighted_error_sql(p: str = "", eps: float = 0.2) -> str:
    """WeightedError: (W + eps N) / (A + eps N); an abstention costs eps."""
    e = f"CAST({float(eps)!r} AS DOUBLE)"
    return ratio_sql(f"{wrong_sql(p)} + {e} * ({abstained_sql(p)})",
                     f"{answered_sql(p)} + {e} * ({abstained_sql(p)})")


def female_precision_sql(p: str = "") -> str:
    """ff / (ff + mf): share of f predictions that are right."""
    c = _c(p)
    return ratio_sql(c["ff"], f"{c['ff']} + {c['mf']}")


METRIC_SQL: dict[str, Callable[[str], str]] = {
    "error_with_unknown": error_with_unknown_sql,
    "error_without_unknown": error_without_unknown_sql,
    "error_gender_bias": error_gender_bias_sql,
    "error_unknown": error_unknown_sql,
    "weighted_error": weighted_error_sql,
}


def error_with_unknown(p: str = "") -> Column:
    return F.expr(error_with_unknown_sql(p))


def error_without_unknown(p: str = "") -> Column:
    return F.expr(error_without_unknown_sql(p))


def error_gender_bias(p: str = "") -> Column:
    return F.expr(error_gender_bias_sql(p))


def error_unknown(p: str = "") -> Column:
    return F.expr(error_unknown_sql(p))


def weighted_error(p: str = "", eps: float = 0.2) -> Column:
    return F.expr(weighted_error_sql(p, eps))


def female_precision(p: str = "") -> Column:
    return F.expr(female_precision_sql(p))


METRICS: dict[str, Callable[[str], Column]] = {
    "error_with_unknown": error_with_unknown,
    "error_without_unknown": error_without_unknown,
    "error_gender_bias": error_gender_bias,
    "error_unknown": error_unknown,
    "weighted_error": weighted_error,
}


def metric(name_or_fn, prefix: str = "") -> Column:
    """A metric given by name, or any function of the cell prefix returning a Column."""
    if callable(name_or_fn):
        return name_or_fn(prefix)
    return METRICS[name_or_fn](prefix)


def all_metric_columns(prefix: str = "") -> list[Column]:
    return [METRICS[m](prefix).alias(m) for m in METRIC_NAMES]
