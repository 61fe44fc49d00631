"""Threshold tuning, cross-validation and the provider benchmarks.

The loop variables of a benchmark (provider, repetition, fold, candidate)
are columns, so a whole benchmark is one Spark plan: rows are deduplicated,
prepared and assigned folds once; counts are compressed once; the drawn
grids (bounded by the number of draws) are broadcast against the counts;
and selection and averaging run on tables whose size depends only on the
grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelbench.functions import metrics as M
from labelbench.functions.labels import apply_thresholds as threshold_label
from labelbench.operators import evaluated as E
from labelbench.operators import grids as G
from labelbench.operators import ranking as R
from labelbench.operators import sweeps as SW
from labelbench.providers import PROVIDER_NAMES
from labelbench.session import materialize
from labelbench.sources.tables import read_table

K_FOLDS = 5
SHUFFLE_SEED = 1

# The three benchmark objectives: (objective, constraint, strict upper bound).
BENCHMARKS = {
    "bounded_mistakes": ("error_with_unknown", "error_without_unknown", 0.05),
    "bounded_abstention": ("error_without_unknown", "error_unknown", 0.25),
    "weighted": ("weighted_error", None, None),
}


def _evaluations(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "evaluations")


def _grid(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "threshold_grids").select("provider", "candidate_id", "t1", "t2")


def _prepared(spark, data_dir) -> DataFrame:
    return E.prepared_rows(_evaluations(spark, data_dir))


def _folded(spark, data_dir, k=K_FOLDS) -> DataFrame:
    return R.stratified_kfold(_prepared(spark, data_dir), k=k, seed=SHUFFLE_SEED)


def _pool(scored: DataFrame) -> DataFrame:
    """Rows a grid is drawn from: answered (f/m) deduplicated rows, truth u kept."""
    return scored.filter(F.col("gender_infered").isin("f", "m"))


def _scored_copy(spark, data_dir) -> DataFrame:
    """Deduplicated scored rows, written once for jobs that read them repeatedly."""
    return materialize(E.scored_answers(_evaluations(spark, data_dir)))


# --- rows, order and folds -------------------------------------------------

def prepare_for_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with their seeded shuffle position."""
    out = R.seeded_shuffle(_prepared(spark, data_dir), seed=SHUFFLE_SEED)
    return out.select("record_id", "provider", "gender", "gender_infered", "s1", "s2", "position")


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible per-provider positions of the prepared rows."""
    return R.seeded_shuffle(_prepared(spark, data_dir), seed=SHUFFLE_SEED).select(
        "record_id", "provider", "position")


def kfold(spark: SparkSession, data_dir: str, k: int = K_FOLDS) -> DataFrame:
    """Contiguous near-equal folds over the shuffled prepared rows."""
    return R.kfold(_prepared(spark, data_dir), k=k, seed=SHUFFLE_SEED).select(
        "record_id", "provider", "fold")


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = K_FOLDS) -> DataFrame:
    """Folds that keep each truth class's share, per provider."""
    return _folded(spark, data_dir, k).select("record_id", "provider", "gender", "fold")


# --- grids -----------------------------------------------------------------

def finalize_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user grid cleaned: rounded, repeats dropped, all-zero candidate last."""
    return G.finalize_grid(_grid(spark, data_dir)).select(
        "provider", "candidate_id", "t1", "t2", "is_default")


def drawn_grids(spark: SparkSession, scored: DataFrame, repetitions, n_iter: int,
                method: str, providers=PROVIDER_NAMES) -> DataFrame:
    """Grids drawn from deduplicated scored rows, one per provider and repetition."""
    draws = G.draw_counts(spark, providers, repetitions, n_iter, method)
    return G.sample_thresholds(G.values_by_range(_pool(scored)), draws)


def provider_grids(spark: SparkSession, data_dir: str, n_iter: int = 20, method: str = G.SQUARE,
                   seed: int = 0) -> DataFrame:
    """One drawn, finalized grid per provider for one repetition seed."""
    scored = E.scored_answers(_evaluations(spark, data_dir))
    g = drawn_grids(spark, scored, [seed], n_iter, method)
    return g.select("provider", "candidate_id", "t1", "t2")


def sample_thresholds(spark: SparkSession, data_dir: str, n_iter: int = 20,
                      method: str = G.SQUARE, seed: int = 0) -> DataFrame:
    """Candidate thresholds drawn from observed score values, per provider."""
    return provider_grids(spark, data_dir, n_iter, method, seed)


# Grid sampling settings compared by grid_sizes: (method, n_iter).
GRID_SETTINGS = {
    "a: 20-20": (G.CONSTANT, 20),
    "b: 30-30": (G.CONSTANT, 30),
    "c: 50-50": (G.CONSTANT, 50),
    "d: 100-100": (G.CONSTANT, 100),
    "e: 20-400": (G.SQUARE, 20),
}


def grid_sizes(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Candidates per provider for each sampling setting, after finalizing."""
    values, out = G.values_by_range(_pool(E.scored_answers(_evaluations(spark, data_dir)))), None
    for setting, (method, n_iter) in GRID_SETTINGS.items():
        g = G.sample_thresholds(values, G.draw_counts(spark, PROVIDER_NAMES, [seed], n_iter, method)).groupBy("provider").agg(
            F.count(F.lit(1)).alias("candidates")).withColumn("setting", F.lit(setting))
        out = g if out is None else out.unionByName(g)
    return out.select("setting", "provider", "candidates")


# --- sweeps and tuning -----------------------------------------------------

def apply_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated row relabelled under every candidate of its grid.

    The output is rows x candidates by definition.  The grid is broadcast
    when its row count is within the sweep's broadcast bound.
    """
    rows = E.scored_answers(_evaluations(spark, data_dir))
    grid = _grid(spark, data_dir)
    if grid.count() <= SW.GRID_BROADCAST_ROWS:
        pairs = rows.join(F.broadcast(grid), "provider")
    else:
        # A large grid is copied once per salt and each provider's rows are
        # split over the salts, so no task holds a provider's rows whole.
        salts = spark.sparkContext.defaultParallelism
        salted = rows.withColumn("_salt", F.pmod(F.xxhash64("record_id"), F.lit(salts)))
        copies = grid.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        pairs = salted.join(copies, ["provider", "_salt"])
    return pairs.select(
        "record_id", "provider", "candidate_id",
        threshold_label("gender_infered", "s1", "s2", "t1", "t2").alias("gender_infered"))


def threshold_sweep(spark: SparkSession, data_dir: str, metric: str = "error_with_unknown") -> DataFrame:
    """One metric per candidate of each provider's grid, over all its rows."""
    rows = E.scored_answers(_evaluations(spark, data_dir))
    grid = _grid(spark, data_dir)
    cells = SW.candidate_cells(rows, grid)
    full = grid.join(cells, ["provider", "candidate_id"], "left").fillna(0, list(M.METRIC_CELLS))
    return full.select("provider", "candidate_id", M.metric(metric).alias("error"))


def _even(c):
    return (F.col(c) % 2) == 0


def _third(c):
    return (F.col(c) % 3) == 0


def train_test_sweep(spark: SparkSession, data_dir: str, metric: str = "error_with_unknown") -> DataFrame:
    """Train and test metric per candidate; train = even ids, test = ids divisible by 3."""
    rows = E.scored_answers(_evaluations(spark, data_dir))
    cells = SW.subset_train_test_cells(rows, _grid(spark, data_dir), _even("record_id"),
                                       _third("record_id"))
    return cells.select("provider", "candidate_id",
                        M.metric(metric, "train_").alias("train_error"),
                        M.metric(metric, "test_").alias("test_error"))


def tune_thresholds(spark: SparkSession, data_dir: str, objective: str = "error_with_unknown",
                    constraint: str | None = "error_without_unknown", bound: float | None = 0.05,
                    constraint_on: str = "test") -> DataFrame:
    """Best candidate per provider on even ids, constraint checked on ids divisible by 3."""
    cells = SW.subset_train_test_cells(_prepared(spark, data_dir), _grid(spark, data_dir),
                                       _even("record_id"), _third("record_id"))
    out = SW.tune(cells, ["provider"], objective, constraint, bound, constraint_on)
    return out.select("provider", "candidate_id", "t1", "t2", "train_error", "test_error",
                      "feasible")


def cv_score(spark: SparkSession, data_dir: str, objective: str = "error_with_unknown",
             constraint: str | None = "error_without_unknown", bound: float | None = 0.05,
             k: int = K_FOLDS) -> DataFrame:
    """Stratified k-fold CV error per provider over the user grid."""
    cells = SW.fold_train_test_cells(_folded(spark, data_dir, k), _grid(spark, data_dir), k)
    return SW.cross_validate(cells, objective, constraint, bound, k).select("provider", "cv_error")


def cv_settings(spark: SparkSession, data_dir: str, objective: str = "error_without_unknown",
                constraint: str | None = "error_unknown", bound: float | None = 0.25,
                k: int = K_FOLDS) -> DataFrame:
    """CV error per provider under plain and stratified folds, with the
    constraint checked on training or on test rows; both share their folds."""
    rows, out = materialize(_prepared(spark, data_dir)), None
    for split, cut in (("plain", R.kfold), ("stratified", R.stratified_kfold)):
        cells = materialize(SW.fold_train_test_cells(cut(rows, k=k, seed=SHUFFLE_SEED), _grid(spark, data_dir), k))
        for rows_checked in ("train", "test"):
            cv = SW.cross_validate(cells, objective, constraint, bound, k, rows_checked).select(
                "provider", F.lit(split).alias("split"), F.lit(rows_checked).alias("constraint_on"),
                "cv_error", "infeasible_folds")
            out = cv if out is None else out.unionByName(cv)
    return out


def _repeated_cells(spark, data_dir, n_repeat, n_iter, method, k) -> DataFrame:
    """Train and test cells per provider, repetition, fold and drawn candidate."""
    scored = _scored_copy(spark, data_dir)
    folded = R.stratified_kfold(E.drop_unknown(scored), k=k, seed=SHUFFLE_SEED, bucket_bits=R.bucket_bits_for(scored.count()))
    grids = drawn_grids(spark, scored, list(range(n_repeat)), n_iter, method).select(
        "provider", "repetition", "candidate_id", "t1", "t2")
    grid_rows = G.grid_row_bound(len(PROVIDER_NAMES), n_repeat, n_iter, method)
    return SW.fold_train_test_cells(folded, grids, k, grid_rows=grid_rows)


def repeated_cv(spark: SparkSession, data_dir: str, objective: str = "error_with_unknown",
                constraint: str | None = "error_without_unknown", bound: float | None = 0.05,
                n_repeat: int = 10, n_iter: int = 40, method: str = G.CONSTANT,
                k: int = K_FOLDS) -> DataFrame:
    """CV error per provider and repetition; repetition r draws its grids with seed r.

    Folds are shared by all repetitions, so repetitions differ only in grid.
    """
    cells = _repeated_cells(spark, data_dir, n_repeat, n_iter, method, k)
    out = SW.cross_validate(cells, objective, constraint, bound, k)
    return out.select("provider", F.col("repetition").cast("int"), "cv_error")


def with_places(cv: DataFrame) -> DataFrame:
    """Place of each provider within its repetition: lowest error first,
    null last, ties by provider name (at most one row per provider)."""
    w = Window.partitionBy("repetition").orderBy(F.col("cv_error").asc_nulls_last(), "provider")
    return cv.withColumn("place", F.row_number().over(w).cast("int"))


def _benchmark(spark, data_dir, name, n_repeat=10, n_iter=40) -> DataFrame:
    objective, constraint, bound = BENCHMARKS[name]
    cv = repeated_cv(spark, data_dir, objective, constraint, bound, n_repeat, n_iter, G.CONSTANT)
    return with_places(cv).select("provider", "repetition", "cv_error", "place")


def benchmark_bounded_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimise errorCoded with errorCodedWithoutNA < 0.05; 40 draws, 10 repetitions."""
    return _benchmark(spark, data_dir, "bounded_mistakes")


def benchmark_bounded_abstention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimise errorCodedWithoutNA with naCoded < 0.25; 40 draws, 10 repetitions."""
    return _benchmark(spark, data_dir, "bounded_abstention")


def benchmark_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimise WeightedError, unconstrained; 40 draws, 10 repetitions."""
    return _benchmark(spark, data_dir, "weighted")


def rank_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the seven providers per repetition of the bounded-mistakes benchmark."""
    return benchmark_bounded_mistakes(spark, data_dir).select("provider", "repetition", "place")


def podium_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each provider came first and second."""
    ranks = rank_providers(spark, data_dir)
    return (ranks.filter(F.col("place") <= 2).groupBy("place", "provider")
            .agg(F.count(F.lit(1)).alias("times")).select("place", "provider", "times"))


def benchmark_overview(spark: SparkSession, data_dir: str, n_repeat: int = 10, n_iter: int = 40) -> DataFrame:
    """Average error, average place and wins of every provider in each benchmark.

    The benchmarks share folds and drawn grids, so their cells are counted once.
    """
    cells, out = materialize(_repeated_cells(spark, data_dir, n_repeat, n_iter, G.CONSTANT, K_FOLDS)), None
    for name, (objective, constraint, bound) in BENCHMARKS.items():
        places = with_places(SW.cross_validate(cells, objective, constraint, bound, K_FOLDS))
        summary = places.groupBy(F.lit(name).alias("benchmark"), "provider").agg(
            F.avg("cv_error").alias("average_error"), F.avg("place").alias("average_place"),
            F.count_if(F.col("place") == 1).alias("first_places"), F.count_if(F.col("place") == 2).alias("second_places"))
        out = summary if out is None else out.unionByName(summary)
    return out


# --- final models ----------------------------------------------------------

def fit_final_models(prepared: DataFrame, grid: DataFrame) -> DataFrame:
    """Best candidate per benchmark and provider with train = test = all rows."""
    cells = SW.candidate_cells(prepared, grid)
    full = grid.join(cells, ["provider", "candidate_id"], "left").fillna(0, list(M.METRIC_CELLS))
    both = full.select("provider", "candidate_id", "t1", "t2",
                       *[F.col(c).alias("train_" + c) for c in M.METRIC_CELLS],
                       *[F.col(c).alias("test_" + c) for c in M.METRIC_CELLS])
    out = None
    for name, (objective, constraint, bound) in BENCHMARKS.items():
        t = SW.tune(both, ["provider"], objective, constraint, bound).select(
            F.lit(name).alias("benchmark"), "provider", "candidate_id", "t1", "t2",
            F.col("test_error").alias("error"), "feasible")
        out = t if out is None else out.unionByName(t)
    return out


def final_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final thresholds per provider for each of the three benchmark objectives."""
    return fit_final_models(_prepared(spark, data_dir), _grid(spark, data_dir))


def tuned_rows(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Apply each feasible model's thresholds to all deduplicated scored rows
    of its provider, unknown truth included.  Models are at most one per
    benchmark and provider, so they are broadcast."""
    m = F.broadcast(models.filter(F.col("feasible")).select(
        "benchmark", "provider", F.col("t1").alias("_t1"), F.col("t2").alias("_t2")))
    return rows.join(m, "provider").withColumn(
        "gender_infered",
        threshold_label("gender_infered", "s1", "s2", "_t1", "_t2")).drop("_t1", "_t2")


def _applied(spark, data_dir, *extra) -> DataFrame:
    rows = materialize(E.scored_answers(_evaluations(spark, data_dir), *extra))
    models = fit_final_models(E.drop_unknown(rows), _grid(spark, data_dir))
    return tuned_rows(rows, models)


def apply_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned predictions of every row for each benchmark's final models."""
    return _applied(spark, data_dir).select("benchmark", "record_id", "provider", "gender",
                                            "gender_infered")


def misclassification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women predicted as men, men as women, and the bias, per tuned provider."""
    from labelbench.operators.confusion import confusion_matrix
    cells = confusion_matrix(_applied(spark, data_dir), ("benchmark", "provider"))
    return cells.select("benchmark", "provider", "mf", "fm", M.error_gender_bias().alias(
        "error_gender_bias"))


def tuned_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five metrics per provider under each benchmark's final thresholds."""
    from labelbench.operators.confusion import confusion_matrix, error_metrics
    cells = confusion_matrix(_applied(spark, data_dir), ("benchmark", "provider"))
    return error_metrics(cells, ("benchmark", "provider"))


def confident_errors(spark: SparkSession, data_dir: str, benchmark: str = "bounded_mistakes") -> DataFrame:
    """Wrong answers of each tuned provider, most confident first.

    The rank is exact but never sorts a whole provider in one task: rows are
    sorted by ranges of score and id.
    """
    rows = _applied(spark, data_dir, "first_name", "last_name", "full_name").filter(
        F.col("benchmark") == benchmark)
    wrong = rows.filter(((F.col("gender") == "f") & (F.col("gender_infered") == "m"))
                        | ((F.col("gender") == "m") & (F.col("gender_infered") == "f")))
    ranked = R.ordered_positions(wrong, ["provider"], F.col("s1"), "record_id")
    return ranked.select("provider", "record_id", "first_name", "last_name", "full_name", "gender",
                         "gender_infered", "s1", (F.col("position") + 1).alias("rank"))


# --- error surface ---------------------------------------------------------

def error_surface(spark: SparkSession, data_dir: str, provider: str = "gender_api") -> DataFrame:
    """errorCoded and errorCodedWithoutNA over every (accuracy, samples)
    pair of the provider's distinct grid thresholds, on its answered rows."""
    ev = _evaluations(spark, data_dir).filter(F.col("provider") == provider)
    rows = E.scored_answers(ev).filter(F.col("gender_infered").isin("f", "m"))
    g = _grid(spark, data_dir).filter(F.col("provider") == provider)
    t1 = g.select("provider", "t1").distinct()
    t2 = g.select("provider", "t2").filter(F.col("t2").isNotNull()).distinct()
    pairs = t1.join(t2, "provider").withColumn(
        "candidate_id", F.row_number().over(Window.partitionBy("provider").orderBy("t1", "t2")))
    cells = SW.candidate_cells(rows, pairs.select("provider", "candidate_id", "t1", "t2"))
    full = pairs.join(cells, ["provider", "candidate_id"], "left").fillna(0, list(M.METRIC_CELLS))
    return full.select(F.col("t1").alias("accuracy"), F.col("t2").alias("samples"),
                       M.error_with_unknown().alias("error_with_unknown"),
                       M.error_without_unknown().alias("error_without_unknown"))


# --- distributions ---------------------------------------------------------

def _known_answered(spark, data_dir) -> DataFrame:
    rows = E.scored_answers(_evaluations(spark, data_dir))
    return rows.filter(F.col("gender").isin("f", "m") & F.col("gender_infered").isin("f", "m"))


def _with_truth_groups(rows: DataFrame) -> DataFrame:
    return rows.withColumn("truth", F.explode(F.array(F.lit("all"), F.col("gender"))))


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of each prepared score, overall and per truth class."""
    from labelbench.operators.distributions import histogram
    rows = _with_truth_groups(_known_answered(spark, data_dir))
    long = rows.select("provider", "truth", F.explode(F.array(
        F.struct(F.lit("s1").alias("score"), F.col("s1").alias("v")),
        F.struct(F.lit("s2").alias("score"), F.col("s2").alias("v")))).alias("x")).select(
        "provider", "truth", "x.score", "x.v")
    h = histogram(long, ["provider", "score", "truth"], "v", bins)
    return h.select("provider", "score", "truth", "bin", "lower", "upper", "count")


def score_joint_distribution(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Joint distribution of the two prepared scores with both marginals."""
    from labelbench.operators.distributions import joint_histogram
    from labelbench.providers import TWO_SCORE_PROVIDERS
    rows = _with_truth_groups(_known_answered(spark, data_dir).filter(
        F.col("provider").isin(*TWO_SCORE_PROVIDERS)))
    return joint_histogram(rows, ["provider", "truth"], "s1", "s2", bins).select(
        "provider", "truth", "bin1", "bin2", "count")


def grid_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Histogram of each provider's grid thresholds, all-zero candidates left out."""
    from labelbench.operators.distributions import histogram
    g = _grid(spark, data_dir)
    zero = (F.col("t1") == 0) & (F.col("t2").isNull() | (F.col("t2") == 0))
    g = g.filter(~F.coalesce(zero, F.lit(False)))
    long = g.select("provider", F.explode(F.array(
        F.struct(F.lit("t1").alias("threshold"), F.col("t1").alias("v")),
        F.struct(F.lit("t2").alias("threshold"), F.col("t2").alias("v")))).alias("x")).select(
        "provider", "x.threshold", "x.v")
    h = histogram(long, ["provider", "threshold"], "v", bins)
    return h.select("provider", "threshold", "bin", "lower", "upper", "count")


# --- benchmark tables --------------------------------------------------------

# Display names of the five providers shown in reports, in report order.
REPORT_SERVICES = {
    "gender_api": "Gender API",
    "gender_guesser": "gender-guesser",
    "genderize_io": "genderize.io",
    "name_api_full": "NameAPI",
    "namsor": "NamSor",
}
AVERAGE_ROW = "average error"


def benchmark_table(cv: DataFrame, providers=PROVIDER_NAMES) -> DataFrame:
    """Repetition x provider CV errors with an ``average error`` row.

    The pivot values are the known provider list, so Spark needs no extra
    pass to find them; the table has one row per repetition plus one.
    """
    rows = cv.select(F.col("repetition").cast("string").alias("repetition"), "provider", "cv_error")
    average = cv.groupBy("provider").agg(F.avg("cv_error").alias("cv_error")).select(
        F.lit(AVERAGE_ROW).alias("repetition"), "provider", "cv_error")
    return (rows.unionByName(average).groupBy("repetition")
            .pivot("provider", list(providers)).agg(F.first("cv_error")))


def benchmark_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bounded-mistakes benchmark as repetitions x providers, with the average."""
    cv = repeated_cv(spark, data_dir)
    return benchmark_table(cv).select("repetition", *PROVIDER_NAMES)


def report_table(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """The benchmark table as published: five providers as display-named
    columns (sorted by display name), values rounded half to even."""
    table = benchmark_table(repeated_cv(spark, data_dir), list(REPORT_SERVICES))
    shown = sorted(REPORT_SERVICES.items(), key=lambda kv: kv[1])
    return table.select("repetition", *[F.bround(F.col(p), places).alias(name) for p, name in shown])
