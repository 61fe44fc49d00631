"""Exact row positions within groups, computed without one-task windows.

A window ``row_number().over(partitionBy(g).orderBy(k))`` sends a whole
group to one task, which fails when one group holds a large share of the
rows.  Here the order key is cut into ordered buckets instead: rows are
counted per ``(group, bucket)``, the counts are turned into running offsets
(a window over the small count table), and each row's position is its
bucket's offset plus its rank inside the bucket.  Buckets are balanced
because the keys are hashes, so every task sorts only a slice of a group.

Folds follow from positions: with ``n`` rows in a group and ``k`` folds the
first ``n mod k`` folds take one row more, in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelbench.operators.joins import null_safe_join
from labelbench.session import materialize

# Rows a bucket should hold at most when the bucket count is chosen from
# the data size; one task sorts one bucket.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKET_BITS = 24
DEFAULT_BUCKET_BITS = None


def bucket_bits_for(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Bits of hash to bucket by so that buckets hold about ``rows_per_bucket``."""
    bits = 0
    while (n_rows >> bits) > rows_per_bucket and bits < MAX_BUCKET_BITS:
        bits += 1
    return bits


def shuffle_key(seed: int, *cols: str) -> Column:
    """A reproducible pseudo-random order key from a seed and row identity."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def exact_positions(df: DataFrame, group_cols, bucket_cols, order_cols,
                    position: str = "position", size: str = "group_size") -> DataFrame:
    """Add the 0-based position of each row within its group, ordered by
    ``order_cols`` ascending, and the group's size.

    ``bucket_cols`` must be coarsenings of the order: sorting by them
    ascending never contradicts sorting by ``order_cols``.  Null group values
    form groups of their own.
    """
    group_cols, bucket_cols, order_cols = list(group_cols), list(bucket_cols), list(order_cols)
    counts = df.groupBy(*group_cols, *bucket_cols).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols)
    offsets = counts.select(
        *group_cols, *bucket_cols,
        F.coalesce(F.sum("_n").over(w.orderBy(*bucket_cols).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(w).alias(size),
    )
    joined = null_safe_join(df, offsets, group_cols + bucket_cols)
    inner = Window.partitionBy(*group_cols, *bucket_cols).orderBy(*order_cols)
    out = joined.withColumn(position, F.col("_offset") + F.row_number().over(inner) - 1)
    return out.drop("_offset")


def hashed_positions(df: DataFrame, group_cols, seed: int, bucket_bits: int | None = DEFAULT_BUCKET_BITS,
                     position: str = "position", size: str = "group_size") -> DataFrame:
    """Positions in the pseudo-random order of ``xxhash64(seed, record_id)``
    (ties by ``record_id``); buckets are the hash's top ``bucket_bits`` bits,
    and an arithmetic shift keeps bucket order equal to hash order.  Without
    ``bucket_bits`` the rows are written once to the checkpoint folder and
    counted, and the bits chosen so that a bucket holds at most about
    :data:`ROWS_PER_BUCKET` rows."""
    if bucket_bits is None:
        # The rows are read three times (count, bucket counts, positions);
        # one written copy keeps their upstream work from running thrice.
        df = materialize(df)
        bucket_bits = bucket_bits_for(df.count())
    key = shuffle_key(seed, "record_id")
    bucket = F.lit(0).cast("bigint") if bucket_bits == 0 else F.shiftright(key, 64 - bucket_bits)
    keyed = df.withColumn("_key", key).withColumn("_bucket", bucket)
    out = exact_positions(keyed, group_cols, ["_bucket"], ["_key", "record_id"], position, size)
    return out.drop("_key", "_bucket")


def ordered_positions(df: DataFrame, group_cols, score: Column, tiebreak: str = "record_id",
                      position: str = "position") -> DataFrame:
    """Positions by ``score`` descending (nulls last), ties by ``tiebreak``
    ascending.

    The rows are sorted by range over all tasks, so neither a large group nor
    a score shared by most rows gathers in one.  A row's position is its place
    within its task and group plus the group's rows in earlier tasks.
    """
    group_cols = list(group_cols)
    order = [*[F.col(c) for c in group_cols], F.col("_score").desc_nulls_last(), F.col(tiebreak)]
    rows = materialize(df.withColumn("_score", score).repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("_row", F.monotonically_increasing_id()).withColumn("_task", F.spark_partition_id()))
    earlier = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per task and group that begins or ends in it.
    offsets = rows.groupBy(*group_cols, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        *group_cols, "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    return (null_safe_join(rows, offsets, [*group_cols, "_task"])
            .withColumn(position, F.col("_row") + F.col("_offset")).drop("_score", "_row", "_task", "_offset"))


def fold_of(position: Column, size: Column, k: int) -> Column:
    """Contiguous fold of a 0-based position: the first ``size mod k`` folds
    hold ``size div k + 1`` rows, the others ``size div k``."""
    q = F.floor(size / F.lit(k)).cast("bigint")
    r = (size % F.lit(k)).cast("bigint")
    big = r * (q + 1)
    return (
        F.when(position < big, F.floor(position / (q + 1)))
        .otherwise(r + F.floor((position - big) / F.greatest(q, F.lit(1))))
        .cast("int")
    )


def seeded_shuffle(df: DataFrame, seed: int = 1, group_cols=("provider",),
                   bucket_bits: int | None = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Positions 0..n-1 per group in a pseudo-random order fixed by ``seed``.

    The order depends only on the seed and ``record_id``, never on how the
    data is partitioned.
    """
    return hashed_positions(df, group_cols, seed, bucket_bits).drop("group_size")


def _check_k(k: int) -> None:
    if k < 2:
        raise ValueError(f"k-fold needs at least 2 folds, got {k}")


def kfold(df: DataFrame, k: int = 5, seed: int = 1, group_cols=("provider",),
          bucket_bits: int | None = DEFAULT_BUCKET_BITS) -> DataFrame:
    """k contiguous folds of near-equal size over the seeded order, per group."""
    _check_k(k)
    out = hashed_positions(df, group_cols, seed, bucket_bits)
    return out.withColumn("fold", fold_of(F.col("position"), F.col("group_size"), k)).drop(
        "group_size")


def stratified_kfold(df: DataFrame, k: int = 5, seed: int = 1, group_cols=("provider",),
                     truth: str = "gender", bucket_bits: int | None = DEFAULT_BUCKET_BITS) -> DataFrame:
    """k folds that keep class proportions: each (group, truth) class is cut
    as in :func:`kfold` along the same seeded order.  Truth values compare
    exactly, so ``'F'`` and null are classes of their own."""
    _check_k(k)
    out = hashed_positions(df, list(group_cols) + [truth], seed, bucket_bits, position="_class_pos")
    return out.withColumn("fold", fold_of(F.col("_class_pos"), F.col("group_size"), k)).drop(
        "group_size", "_class_pos")
