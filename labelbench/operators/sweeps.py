"""Confusion cells for every candidate of a threshold grid, and selection.

A candidate turns an answer into ``u`` where both scores lie below its
thresholds.  Only the order of scores and thresholds matters, so the rows are
read once and everything after that is bounded by the grid:

1. Each score is replaced by the number of thresholds, of all its provider's
   grids, that are not above it, found by binary search.  Rows are counted by
   these numbers; a hash aggregate with map-side combine.
2. The counts are placed into the cells of each single grid: ``r1`` and
   ``r2`` are then the numbers of its own thresholds not above the scores.
3. Running sums along ``r2``, then along ``r1``, give the counts below both
   thresholds of every candidate at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelbench.functions.metrics import METRIC_CELLS, cell_counts, metric
from labelbench.session import materialize

# Grids of up to this many candidates (over all grid keys) are broadcast to
# the counts; for larger ones Spark chooses a join by size.
GRID_BROADCAST_ROWS = 2_000_000
# Cells that a threshold can move to ``u``, and those they are moved to.
MOVABLE = {"ff": "fu", "fm": "fu", "mf": "mu", "mm": "mu"}


def grid_keys(grid: DataFrame) -> list[str]:
    """Columns that tell one grid from another: the provider, and others such as the repetition."""
    return [c for c in grid.columns if c not in ("candidate_id", "t1", "t2", "is_default")]


def _levels(grid: DataFrame, keys) -> DataFrame:
    """``keys, l1, l2``: the distinct thresholds of each grid in ascending order."""
    return grid.groupBy(*keys).agg(*[F.sort_array(F.collect_set(f"t{i}")).alias(f"l{i}") for i in (1, 2)])


def _rank_sql(levels: str, value: str) -> str:
    """How many of the sorted ``levels`` are not above ``value``, by binary search; all of them for null."""
    steps = f"transform(sequence(cast(ceil(log2(size({levels}) + 1)) as int), 0, -1), x -> shiftleft(1, x))"
    return (f"CASE WHEN {value} IS NULL THEN size({levels}) ELSE aggregate({steps}, 0, (k, s) -> "
            f"CASE WHEN get({levels}, k + s - 1) <= {value} THEN k + s ELSE k END) END")


def grid_cells(rows: DataFrame, grid: DataFrame, group_cols, small: bool, truth: str, label: str) -> DataFrame:
    """The six metric cells by grid keys, groups, ``r1`` and ``r2``.

    Rows predicted ``u`` never change under a threshold, so their scores are
    dropped.  Only truth ``f``/``m`` rows are kept: no metric reads others.
    """
    groups, keys = list(group_cols), grid_keys(grid)
    every = _levels(grid, ["provider"])
    ranked = (rows.filter(F.col(truth).isin("f", "m"))
              .select("provider", *groups, F.col(truth).alias("truth"), F.col(label).alias("label"),
                      *[F.when(F.col(label).isin("f", "m"), F.col(s)).alias(s) for s in ("s1", "s2")])
              .join(F.broadcast(every) if small else every, "provider")
              .select("provider", *groups, "truth", "label", *[F.expr(_rank_sql(f"l{i}", f"s{i}")).alias(f"r{i}") for i in (1, 2)]))
    counted = ranked.groupBy("provider", *groups, "r1", "r2").agg(*cell_counts("truth", "label", cells=METRIC_CELLS))
    # The place of each of the provider's thresholds in every single grid.
    places = _levels(grid, keys).join(every.withColumnsRenamed({"l1": "u1", "l2": "u2"}), "provider").select(
        *keys, *[F.expr(f"transform(u{i}, u -> {_rank_sql(f'l{i}', 'u')})").alias(f"m{i}") for i in (1, 2)])
    return (counted.join(F.broadcast(places) if small else places, "provider")
            .select(*keys, *groups, *METRIC_CELLS, *[F.expr(f"CASE WHEN r{i} = 0 THEN 0 ELSE get(m{i}, r{i} - 1) END").alias(f"r{i}") for i in (1, 2)])
            .groupBy(*keys, *groups, "r1", "r2").agg(*[F.sum(c).alias(c) for c in METRIC_CELLS]))


def _below(cells: DataFrame, marks: DataFrame, within, along: str) -> DataFrame:
    """``marks`` with the sums of the movable cells whose ``along`` lies below theirs."""
    columns = [*within, along, *[c for c in marks.columns if c not in (*within, along)]]
    both = (cells.select(*within, along, *MOVABLE, F.lit(1).alias("_cell"))
            .unionByName(marks.select(*columns, F.lit(0).alias("_cell")), allowMissingColumns=True))
    before = Window.partitionBy(*within).orderBy(along, "_cell").rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in MOVABLE]
    return both.select(*columns, "_cell", *sums).filter("_cell = 0").drop("_cell")


def candidate_cells(rows: DataFrame, grid: DataFrame, group_cols=(), truth: str = "gender", label: str = "gender_infered",
                    grid_rows: int | None = None) -> DataFrame:
    """The six metric cells per grid key, candidate and group.

    ``rows``: provider, truth, label, s1, s2 and ``group_cols``.  ``grid``:
    provider, optional further key columns (such as repetition),
    candidate_id, t1, t2.  The cells are the untuned cells minus what lies
    below the candidate's thresholds.  A missing threshold has every score
    below it, missing scores too; with both missing nothing moves.
    ``grid_rows`` is an upper bound on the grid's rows (counted when not
    given); it decides whether its thresholds are broadcast.
    """
    groups, keys = list(group_cols), grid_keys(grid)
    small = (grid.count() if grid_rows is None else grid_rows) <= GRID_BROADCAST_ROWS
    # Small and read several times below.
    cells = materialize(grid_cells(rows, grid, groups, small, truth, label))
    untuned = cells.groupBy(*keys, *groups).agg(*[F.sum(c).alias("_" + c) for c in METRIC_CELLS])
    place = "CASE WHEN t{0} IS NULL THEN size(l{0}) + 1 ELSE {1} END"
    placed = (grid.join(_levels(grid, keys), keys)
              .select(*keys, "candidate_id", *[F.expr(place.format(i, _rank_sql(f"l{i}", f"t{i}"))).alias(f"r{i}") for i in (1, 2)],
                      F.expr("t1 IS NULL AND t2 IS NULL").alias("_never"))
              .withColumn("r1", F.expr("CASE WHEN _never THEN 0 ELSE r1 END")).drop("_never"))
    columns = cells.select(*keys, *groups, "r1").distinct().join(placed.select(*keys, "r2").distinct(), keys)
    along_second = _below(cells, columns, [*keys, *groups, "r1"], "r2")
    wanted = placed.join(untuned, keys)
    moved = _below(along_second, wanted, [*keys, *groups, "r2"], "r1")
    return moved.select(*keys, "candidate_id", *groups,
                        *[F.expr(f"_{c} - {c}" if c in MOVABLE else "_" + c + "".join(f" + {m}" for m, to in MOVABLE.items() if to == c)).alias(c)
                          for c in METRIC_CELLS])


def select_candidates(scored: DataFrame, partition_cols, objective: str = "objective",
                      feasible: str = "feasible") -> DataFrame:
    """Keep the best candidate per partition: feasible first, then the lowest
    objective (null last), then the lowest ``candidate_id``.  Partitions are
    tiny (one grid's candidates), so the window is cheap."""
    w = Window.partitionBy(*partition_cols).orderBy(
        F.col(feasible).desc(), F.col(objective).asc_nulls_last(), F.col("candidate_id").asc())
    return scored.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def feasibility(constraint, bound, prefix: str) -> Column:
    """``constraint < bound`` (strict) on the cells under ``prefix``; a null
    constraint fails; no constraint is always feasible."""
    if constraint is None:
        return F.lit(True)
    return F.coalesce(metric(constraint, prefix) < F.lit(float(bound)), F.lit(False))


def tune(train_test_cells: DataFrame, partition_cols, objective, constraint=None, bound=None,
         constraint_on: str = "test") -> DataFrame:
    """Pick per partition the candidate with the lowest train objective among
    those meeting the constraint; report its test objective.

    ``train_test_cells`` holds the six cells twice, prefixed ``train_`` and
    ``test_``.  By default the constraint is measured on the test rows.  With
    no feasible candidate the test error is 1.0 and the thresholds are null.
    """
    if constraint_on not in ("test", "train"):
        raise ValueError("constraint_on must be 'test' or 'train'")
    scored = train_test_cells.select(
        "*",
        metric(objective, "train_").alias("train_error"),
        metric(objective, "test_").alias("test_error"),
        feasibility(constraint, bound, constraint_on + "_").alias("feasible"),
    )
    best = select_candidates(scored, partition_cols, "train_error")
    ok = F.col("feasible")
    return best.select(
        *partition_cols,
        F.when(ok, F.col("candidate_id")).alias("candidate_id"),
        F.when(ok, F.col("t1")).alias("t1"),
        F.when(ok, F.col("t2")).alias("t2"),
        F.when(ok, F.col("train_error")).alias("train_error"),
        F.when(ok, F.col("test_error")).otherwise(F.lit(1.0)).alias("test_error"),
        F.col("feasible"),
    )


def subset_train_test_cells(rows: DataFrame, grid: DataFrame, is_train: Column, is_test: Column,
                            grid_rows: int | None = None) -> DataFrame:
    """Train and test cells per candidate for two row subsets that may overlap."""
    flagged = rows.withColumn("_train", F.coalesce(is_train, F.lit(False))).withColumn(
        "_test", F.coalesce(is_test, F.lit(False))).filter(F.col("_train") | F.col("_test"))
    cells = candidate_cells(flagged, grid, ["_train", "_test"], grid_rows=grid_rows)
    gkeys = grid_keys(grid)
    keys = gkeys + ["candidate_id"]
    agg = cells.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("_train"), F.col(c)).otherwise(0)).alias("train_" + c)
          for c in METRIC_CELLS],
        *[F.sum(F.when(F.col("_test"), F.col(c)).otherwise(0)).alias("test_" + c)
          for c in METRIC_CELLS])
    # Every candidate appears, even when a subset has no rows at all.
    full = grid.select(*keys, "t1", "t2").join(agg, keys, "left").fillna(
        0, ["train_" + c for c in METRIC_CELLS] + ["test_" + c for c in METRIC_CELLS])
    return full


def fold_train_test_cells(rows: DataFrame, grid: DataFrame, k: int,
                          grid_rows: int | None = None) -> DataFrame:
    """Per candidate and fold: test cells are the fold's, train cells are the
    total over folds minus the fold's.  Every fold 0..k-1 is present."""
    gkeys = grid_keys(grid)
    keys = gkeys + ["candidate_id"]
    cells = candidate_cells(rows, grid, ["fold"], grid_rows=grid_rows)
    dense = (grid.select(*keys, "t1", "t2",
                         F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
             .join(cells, keys + ["fold"], "left").fillna(0, list(METRIC_CELLS)))
    w = Window.partitionBy(*keys)
    return dense.select(
        *keys, "fold", "t1", "t2",
        *[F.col(c).alias("test_" + c) for c in METRIC_CELLS],
        *[(F.sum(c).over(w) - F.col(c)).alias("train_" + c) for c in METRIC_CELLS],
    )


def cross_validate(fold_cells: DataFrame, objective, constraint=None, bound=None, k: int = 5,
                   constraint_on: str = "test") -> DataFrame:
    """Tune on each fold and average the fold test errors, unweighted.

    An infeasible fold contributes 1.0; any null fold error makes the mean
    null.  Returns grid keys, ``cv_error`` and ``infeasible_folds``.
    """
    gkeys = [c for c in fold_cells.columns
             if c not in ("candidate_id", "t1", "t2", "fold") and not c.startswith(("train_", "test_"))]
    per_fold = tune(fold_cells, gkeys + ["fold"], objective, constraint, bound, constraint_on)
    return per_fold.groupBy(*gkeys).agg(
        F.when((F.count("test_error") == F.count(F.lit(1))) & (F.count(F.lit(1)) == F.lit(k)),
               F.avg("test_error")).alias("cv_error"),
        F.count_if(~F.col("feasible")).cast("int").alias("infeasible_folds"))
