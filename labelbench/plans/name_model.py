"""An own gender model, learned from labelled names: free, and available for every name.

A name is described by its runs of two to four letters and by itself.  The
model weighs each of these by how often women and men have it (naive Bayes).
Weights are whole numbers of millionths, so sums do not depend on the order
of adding and a rerun predicts the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelbench.functions.metrics import METRIC_CELLS, all_metric_columns, cell_counts
from labelbench.session import shared_dir
from labelbench.sources.tables import read_table

GRAMS = (2, 3, 4)
MILLION = 1_000_000
#: Added to every count, so that a part seen with one gender only does not decide alone.
SMOOTHING = 0.5
#: Each letter is seen about this many times, in runs of every length and in the name, so weights are shared out.
OVERLAP = len(GRAMS) + 1


def given_name() -> Column:
    """The name that tells most: the first name, else the first word of the full name, the middle or the last name; null if all are blank."""
    parts = ["first_name", "regexp_extract(trim(full_name), '^\\\\S+', 0)", "middle_name", "last_name"]
    return F.expr("coalesce(" + ", ".join(f"nullif(lower(trim({p})), '')" for p in parts) + ")")


def name_parts(name: str = "name") -> Column:
    """The distinct parts of a name; ``^`` and ``$`` mark its ends."""
    marked = f"concat('^', {name}, '$')"
    runs = [f"transform(sequence(1, greatest(length({marked}) - {n - 1}, 1)), i -> substr({marked}, i, {n}))" for n in GRAMS]
    return F.expr(f"array_distinct(concat({', '.join(runs)}, array(concat('=', {name}))))")


def fit_name_model(labelled: DataFrame) -> DataFrame:
    """``part, weight``: how much each part of a name speaks for a woman (above 0) or a man.

    ``labelled`` has the name columns and ``gender``; only exactly ``f`` and
    ``m`` count.  The part ``''`` stands for every name.  Names are counted
    before they are cut up, so a common name is cut up once.
    """
    women, men = (F.sum(F.when(F.col("gender") == g, F.col("n")).otherwise(0)).alias(g) for g in "fm")
    names = (labelled.filter("gender IN ('f', 'm')").select(given_name().alias("name"), "gender").filter("name IS NOT NULL")
             .groupBy("name", "gender").agg(F.count("*").alias("n")))
    parts = names.select(F.explode(F.array_append(name_parts(), F.lit(""))).alias("part"), "gender", "n").groupBy("part").agg(women, men)
    total = names.agg(women, men).select(F.struct("f", "m")).scalar()
    weight = (f"CASE WHEN part = '' THEN ln((f + {SMOOTHING}) / (m + {SMOOTHING})) ELSE "
              f"ln((f + {SMOOTHING}) / (total.f + 1)) - ln((m + {SMOOTHING}) / (total.m + 1)) END")
    return parts.withColumn("total", total).select("part", F.expr(f"CAST(round({weight} * {MILLION}) AS BIGINT)").alias("weight"))


def predict_gender(people: DataFrame, model: DataFrame) -> DataFrame:
    """``record_id, gender_infered, confidence`` per row, from the name columns alone.

    Every different name is scored once.  Rows without any name get ``u`` and
    confidence 0.5; so do names for which nothing speaks either way.
    """
    named = people.select("record_id", given_name().alias("name"))
    parts = named.select("name").filter("name IS NOT NULL").distinct().select(
        "name", F.explode(F.array_append(name_parts(), F.lit(""))).alias("part"))
    scores = parts.join(model, "part").groupBy("name").agg(F.sum("weight").alias("score"))
    return named.join(scores, "name", "left").select(
        "record_id", F.expr("CASE WHEN score > 0 THEN 'f' WHEN score < 0 THEN 'm' ELSE 'u' END").alias("gender_infered"),
        F.expr(f"1 / (1 + exp(-abs(coalesce(score, 0)) / {MILLION * OVERLAP}D))").alias("confidence"))


def own_name_model(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Learn from the names of stored evaluations and predict the gender of all people.

    The model is written to ``location`` (default: a fresh folder under the
    shared one), where :func:`predict_gender` can use it again, next to a
    report of its five error metrics on these people.
    """
    location = location or f"{shared_dir(spark)}/name-model-{uuid.uuid4().hex}"
    columns = ["first_name", "middle_name", "last_name", "full_name", "gender"]
    records = (read_table(spark, data_dir, "evaluations").groupBy("record_id").agg(F.min(F.struct(*columns)).alias("r")).select("r.*"))
    fit_name_model(records).write.parquet(f"{location}/model")
    people = read_table(spark, data_dir, "people")
    predicted = predict_gender(people, spark.read.parquet(f"{location}/model"))
    (predicted.join(people.select("record_id", "gender"), "record_id").agg(*cell_counts(cells=METRIC_CELLS)).select(*all_metric_columns())
     .write.parquet(f"{location}/report"))
    return predicted
