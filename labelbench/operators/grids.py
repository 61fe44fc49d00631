"""Threshold grids: cleaning user grids and drawing grids from observed scores.

A candidate is one threshold per score (``t1`` and, for two-score providers,
``t2``).  Grids are small by construction - at most the number of draws plus
one per provider and repetition - so later steps may broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelbench.providers import PROVIDERS, TWO_SCORE_PROVIDERS
from labelbench.session import materialize

ROUND_PLACES = 6
SQUARE = "square"
CONSTANT = "constant"


def _two_score(provider_col):
    return provider_col.isin(*TWO_SCORE_PROVIDERS)


def finalize_grid(grid: DataFrame, group_cols=("provider",), order: str = "input",
                  two_score=None) -> DataFrame:
    """Round to six places, drop repeats and any all-zero candidate, then
    append the all-zero candidate last and renumber from 0.

    ``order='input'`` keeps the first occurrence in ``candidate_id`` order;
    ``order='ascending'`` numbers candidates by ascending ``(t1, t2)`` (used
    for drawn grids, whose draw order carries no meaning).  Rounding happens
    before deduplication, so values that round alike merge.  The appended
    default has ``t2 = 0`` only for two-score providers.  One aggregate and
    one window over the (small) grid; the default row is emitted by the last
    row of each group.
    """
    group_cols = list(group_cols)
    two = two_score if two_score is not None else _two_score(F.col("provider"))
    cid = F.col("candidate_id") if "candidate_id" in grid.columns else F.lit(0)
    t1 = F.bround(F.col("t1").cast("double"), ROUND_PLACES)
    t2 = F.bround(F.col("t2").cast("double"), ROUND_PLACES)
    is_zero = F.coalesce((t1 == 0) & (t2.isNull() | (t2 == 0)), F.lit(False))
    distinct = (grid.select(*group_cols, cid.alias("_cid"), t1.alias("t1"), t2.alias("t2"),
                            is_zero.alias("_zero"))
                .groupBy(*group_cols, "t1", "t2")
                .agg(F.min("_cid").alias("_first"), F.max("_zero").alias("_zero")))
    order_cols = [F.col("_zero"), F.col("_first")] if order == "input" else [
        F.col("_zero"), F.col("t1").asc_nulls_first(), F.col("t2").asc_nulls_first()]
    w = Window.partitionBy(*group_cols)
    ranked = distinct.select(
        "*",
        (F.row_number().over(w.orderBy(*order_cols)) - 1).cast("int").alias("_pos"),
        F.count(F.lit(1)).over(w).alias("_rows"),
        F.count_if(~F.col("_zero")).over(w).cast("int").alias("_kept"),
    )
    default = F.struct(F.col("_kept").alias("candidate_id"), F.lit(0.0).alias("t1"),
                       F.when(two, F.lit(0.0)).otherwise(F.lit(None).cast("double")).alias("t2"),
                       F.lit(True).alias("is_default"))
    own = F.struct(F.col("_pos").alias("candidate_id"), F.col("t1"), F.col("t2"),
                   F.lit(False).alias("is_default"))
    last = F.col("_pos") == F.col("_rows") - 1
    rows = F.when(~F.col("_zero") & last, F.array(own, default)).when(
        ~F.col("_zero"), F.array(own)).when(last, F.array(default)).otherwise(
        F.array().cast("array<struct<candidate_id:int,t1:double,t2:double,is_default:boolean>>"))
    return ranked.select(*group_cols, F.explode(rows).alias("_c")).select(*group_cols, "_c.*")


def grid_row_bound(n_providers: int, n_repetitions: int, n_iter: int, method: str,
                   max_scores: int = 2) -> int:
    """Most rows drawn grids can have: every draw distinct, plus the
    all-zero candidate, for each provider and repetition."""
    per = (n_iter ** max_scores if method == SQUARE else n_iter) + 1
    return n_providers * n_repetitions * per


def draw_counts(spark: SparkSession, providers, repetitions, n_iter: int, method: str) -> DataFrame:
    """(provider, repetition, n_draws): ``n_iter ** d`` draws for ``square``
    with d scores, else ``n_iter``."""
    if method not in (SQUARE, CONSTANT):
        raise ValueError(f"unknown sampling method {method!r}")
    rows = []
    for p in providers:
        d = PROVIDERS[p].n_scores if p in PROVIDERS else 1
        n = n_iter ** d if method == SQUARE else n_iter
        for r in repetitions:
            rows.append((p, int(r), int(n)))
    return spark.createDataFrame(rows, "provider string, repetition int, n_draws int")


def values_by_range(pool: DataFrame) -> DataFrame:
    """How often each score value occurs, ``provider, score, v, n``, sorted by ``range`` over all tasks.

    ``pool`` holds ``provider, s1, s2`` for the rows to draw from.
    """
    scores = pool.select("provider", F.explode(F.array(
        F.struct(F.lit(1).alias("score"), F.col("s1").alias("v")),
        F.struct(F.lit(2).alias("score"), F.col("s2").alias("v")))).alias("x")).select("provider", "x.score", "x.v")
    return materialize(scores.filter(F.col("v").isNotNull()).groupBy("provider", "score", "v").agg(F.count(F.lit(1)).alias("n"))
                       .repartitionByRange("provider", "score", "v").withColumn("range", F.spark_partition_id()))


def sample_thresholds(values: DataFrame, draws: DataFrame) -> DataFrame:
    """Draw candidate thresholds from observed score values.

    ``values`` are those of :func:`values_by_range`; ``draws`` holds
    ``provider, repetition, n_draws``.  Draw ``j`` of repetition ``r``
    takes each score independently: a row index is hashed from
    ``(r, provider, score, j)`` into ``[0, n)`` over the rows whose score is
    not null, so every row's value is equally likely and common values are
    drawn more often.

    Counts per range, added up, tell in which range an index lies; its value is then looked up among
    the values of that range alone, so no task holds all values of a score.

    Returns the finalized grid ``provider, repetition, candidate_id, t1, t2,
    is_default`` (ascending candidates, all-zero last).
    """
    key = ["provider", "score"]
    by_range = Window.partitionBy(*key)
    ranges = values.groupBy(*key, "range").agg(F.sum("n").alias("n")).select(
        *key, "range", F.sum("n").over(by_range).alias("total"),
        (F.sum("n").over(by_range.orderBy("range")) - F.col("n")).alias("index"))
    totals = ranges.filter("index = 0").select(*key, "total")
    indices = (draws.select("provider", "repetition", F.explode(F.sequence(F.lit(0), F.col("n_draws") - 1)).alias("draw"))
               .filter(F.col("draw") >= 0)
               .select("provider", "repetition", "draw", F.explode(F.array(F.lit(1), F.lit(2))).alias("score"))
               .join(F.broadcast(totals), key)
               .withColumn("index", F.pmod(F.xxhash64("repetition", "provider", "score", "draw"), F.col("total"))))

    def last_before(marks: DataFrame, within, *columns: str) -> DataFrame:
        """Give each draw the columns of the last mark at or before its index."""
        both = marks.select(*within, "index", *columns).unionByName(
            indices.select(*within, "index", "repetition", "draw"), allowMissingColumns=True)
        order = Window.partitionBy(*within).orderBy("index", F.col("draw").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
        return both.select(*within, "index", "repetition", "draw", *[F.last(c, ignorenulls=True).over(order).alias(c) for c in columns]).filter(
            "draw IS NOT NULL")

    indices = last_before(ranges.withColumn("start", F.col("index")), key, "range", "start").withColumn(
        "index", F.col("index") - F.col("start"))
    inside = Window.partitionBy(*key, "range").orderBy("v")
    drawn = last_before(values.withColumn("index", F.sum("n").over(inside) - F.col("n")), [*key, "range"], "v")
    candidates = drawn.groupBy("provider", "repetition", "draw").agg(
        F.max(F.when(F.col("score") == 1, F.col("v"))).alias("t1"),
        F.max(F.when(F.col("score") == 2, F.col("v"))).alias("t2"))
    one_score = ~_two_score(F.col("provider"))
    candidates = candidates.withColumn(
        "t2", F.when(one_score, F.lit(None).cast("double")).otherwise(F.col("t2"))
    ).filter(F.col("t1").isNotNull()).withColumnRenamed("draw", "candidate_id")
    # Providers with no drawable value still get the all-zero candidate.
    present = draws.select("provider", "repetition").withColumn("candidate_id", F.lit(-1)).withColumn(
        "t1", F.lit(0.0)).withColumn("t2", F.lit(None).cast("double"))
    return finalize_grid(candidates.unionByName(present), ("provider", "repetition"),
                         order="ascending")
