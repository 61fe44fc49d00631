"""Confusion matrices and error metrics per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelbench.functions.metrics import CELLS, REPORT_NAMES, all_metric_columns, cell_counts, metric


def confusion_matrix(df: DataFrame, group_cols=("provider",), truth: str = "gender",
                     pred: str = "gender_infered") -> DataFrame:
    """Dense 3x3 counts of truth against prediction per group, zeros included.

    One aggregation of nine conditional counts; Spark combines map-side, so
    the shuffle carries nine counters per group per task.  Truth values
    other than exactly f, m, u fall in no cell.
    """
    return df.groupBy(*group_cols).agg(*cell_counts(truth, pred))


def error_metrics(cells: DataFrame, group_cols=("provider",)) -> DataFrame:
    """The five metrics, in the fixed order, from a table of cells."""
    return cells.select(*group_cols, *all_metric_columns())


def metric_table(cells: DataFrame, name_or_fn, alias: str, group_cols=("provider",)) -> DataFrame:
    return cells.select(*group_cols, metric(name_or_fn).alias(alias))


def cells_view(cells: DataFrame, group_cols=("provider",)) -> DataFrame:
    """The 3-row matrix view: one row per truth with f_pred, m_pred, u_pred."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(t).alias("truth"), F.col(t + "f").alias("f_pred"),
                 F.col(t + "m").alias("m_pred"), F.col(t + "u").alias("u_pred"))
        for t in ("f", "m", "u")]))
    return cells.select(*group_cols, rows.alias("r")).select(*group_cols, "r.*")


def report_table(metrics: DataFrame, display_names: dict[str, str], places: int = 3,
                 key: str = "provider", out_key: str = "service") -> DataFrame:
    """Keep chosen providers, give them display names, round half to even."""
    mapping = F.create_map(*[F.lit(x) for kv in display_names.items() for x in kv])
    names = [c for c in metrics.columns if c in REPORT_NAMES]
    return metrics.filter(F.col(key).isin(*display_names)).select(
        mapping[F.col(key)].alias(out_key),
        *[F.bround(F.col(c), places).alias(REPORT_NAMES[c]) for c in names])


__all__ = ["CELLS", "confusion_matrix", "error_metrics", "metric_table", "cells_view",
           "report_table"]
