"""Equal-width histograms of scores and thresholds.

Each subset's bins span its own min to max; bins are closed on the left and
the last is closed on both sides.  A constant subset is widened by 0.5 on
each side.  Empty bins are emitted with count 0.  Ranges come from one
aggregate per subset (a table bounded by the number of subsets), and the
value rows never leave their partitions except as per-bin counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BINS = 20


def ranges(df: DataFrame, group_cols, value: str, prefix: str = "") -> DataFrame:
    """Per subset: low and high bin edges (widened when constant)."""
    lo, hi = F.min(value), F.max(value)
    return df.groupBy(*group_cols).agg(lo.alias("_lo"), hi.alias("_hi")).select(
        *group_cols,
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias(prefix + "lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias(prefix + "hi"),
    )


def edge(lo: Column, hi: Column, i: Column, bins: int) -> Column:
    return lo + (hi - lo) * i.cast("double") / F.lit(float(bins))


def bin_of(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Index of ``v`` in ``bins`` equal bins over ``[lo, hi]``; values on an
    inner edge go to the upper bin, the maximum to the last bin."""
    raw = F.floor((v - lo) / (hi - lo) * F.lit(float(bins))).cast("int")
    b = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    b = F.when((b > 0) & (v < edge(lo, hi, b, bins)), b - 1).otherwise(b)
    b = F.when((b < bins - 1) & (v >= edge(lo, hi, b + 1, bins)), b + 1).otherwise(b)
    return b


def histogram(df: DataFrame, group_cols, value: str, bins: int = DEFAULT_BINS) -> DataFrame:
    """``group_cols, bin, lower, upper, count`` for every bin of every subset."""
    group_cols = list(group_cols)
    rows = df.filter(F.col(value).isNotNull())
    rng = ranges(rows, group_cols, value)
    binned = rows.join(F.broadcast(rng), group_cols).select(
        *group_cols, bin_of(F.col(value), F.col("lo"), F.col("hi"), bins).alias("bin"))
    counts = binned.groupBy(*group_cols, "bin").agg(F.count(F.lit(1)).alias("count"))
    dense = rng.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = dense.join(counts, group_cols + ["bin"], "left")
    upper = F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(
        edge(F.col("lo"), F.col("hi"), F.col("bin") + 1, bins))
    return out.select(*group_cols, "bin", edge(F.col("lo"), F.col("hi"), F.col("bin"), bins).alias("lower"),
                      upper.alias("upper"), F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def joint_histogram(df: DataFrame, group_cols, v1: str, v2: str,
                    bins: int = DEFAULT_BINS) -> DataFrame:
    """Dense joint counts ``(bin1, bin2)`` plus both marginals (the other
    bin null), each score binned over the subset's own range."""
    group_cols = list(group_cols)
    rows = df.filter(F.col(v1).isNotNull() & F.col(v2).isNotNull())
    r1 = ranges(rows, group_cols, v1, "a_")
    r2 = ranges(rows, group_cols, v2, "b_")
    rng = r1.join(r2, group_cols)
    binned = rows.join(F.broadcast(rng), group_cols).select(
        *group_cols,
        bin_of(F.col(v1), F.col("a_lo"), F.col("a_hi"), bins).alias("bin1"),
        bin_of(F.col(v2), F.col("b_lo"), F.col("b_hi"), bins).alias("bin2"))
    cells = binned.groupBy(*group_cols, "bin1", "bin2").agg(F.count(F.lit(1)).alias("count"))
    def bins_of(name):
        return F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias(name)

    keys = rng.select(*group_cols)
    b1 = keys.select("*", bins_of("bin1"))
    joint = b1.select("*", bins_of("bin2")).join(cells, group_cols + ["bin1", "bin2"], "left")
    m1 = b1.join(
        cells.groupBy(*group_cols, "bin1").agg(F.sum("count").alias("count")),
        group_cols + ["bin1"], "left").withColumn("bin2", F.lit(None).cast("int"))
    m2 = keys.select("*", bins_of("bin2")).join(
        cells.groupBy(*group_cols, "bin2").agg(F.sum("count").alias("count")),
        group_cols + ["bin2"], "left").withColumn("bin1", F.lit(None).cast("int"))
    out = joint.unionByName(m1).unionByName(m2)
    return out.select(*group_cols, "bin1", "bin2",
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
