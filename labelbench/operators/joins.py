"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys, null_safe_keys=None,
                   how: str = "inner") -> DataFrame:
    """Equi-join where the ``null_safe_keys`` (default: all keys) match nulls
    to nulls.  Output: all left columns, then the right's non-key columns.

    Both sides are aliased, so joining a table with an aggregate of itself
    is unambiguous.
    """
    keys = list(keys)
    ns = set(keys if null_safe_keys is None else null_safe_keys)
    lft, rgt = left.alias("_l"), right.alias("_r")
    conds = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) if k in ns
             else F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in keys]
    joined = lft.join(rgt, reduce(lambda a, b: a & b, conds), how)
    return joined.select(*[F.col(f"_l.{c}").alias(c) for c in left.columns],
                         *[F.col(f"_r.{c}").alias(c) for c in right.columns if c not in keys])
