"""Services compared on the same people, asked in turn, and asked again.

Labels are read as numbers (f 1, m 2, u 3), so that a record's answers from
all services are gathered by a hash aggregation.  Records are then counted by
their combination of truth and answers: a few thousand rows at any data size,
from which the comparisons follow.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelbench.functions.labels import translate_labels
from labelbench.operators import evaluated as E
from labelbench.providers import PROVIDER_NAMES, RESPONSE_PROVIDERS
from labelbench.session import materialize
from labelbench.sources import responses as RS
from labelbench.sources.tables import read_table

UNKNOWN = 3


def _answers_by_service() -> list:
    """Each service's label of a record as a column of its name; null without a row."""
    label = F.expr("instr('fmu', gender_infered)")
    return [F.max(F.when(F.col("provider") == p, label)).alias(p) for p in PROVIDER_NAMES]


def compare_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of services, whether one is right more often on the same people.

    A pair is compared on records that both answered under the same known
    truth; an abstention is not right.  ``statistic`` is McNemar's, without
    correction, and null where the two never differ in being right.
    """
    rows = E.labelled_answers(read_table(spark, data_dir, "evaluations")).where("gender IN ('f', 'm')")
    counted = (rows.groupBy("record_id", F.expr("instr('fm', gender)").alias("truth")).agg(*_answers_by_service())
               .groupBy("truth", *PROVIDER_NAMES).agg(F.count("*").alias("n")))
    pairs = F.array(*[F.struct(F.lit(a).alias("provider_a"), F.lit(b).alias("provider_b"), F.col(a).alias("a"), F.col(b).alias("b"))
                      for a, b in combinations(sorted(PROVIDER_NAMES), 2)])

    def records(condition: str, name: str):
        return F.expr(f"coalesce(sum(CASE WHEN a IS NOT NULL AND b IS NOT NULL AND {condition} THEN n END), 0)").alias(name)

    totals = (counted.select("truth", "n", F.explode(pairs).alias("p")).select("truth", "n", "p.*")
              .groupBy("provider_a", "provider_b").agg(
                  records("true", "n_records"), records("a = truth AND b = truth", "both_right"),
                  records("a = truth AND b != truth", "only_a_right"), records("a != truth AND b = truth", "only_b_right"),
                  records("a != truth AND b != truth", "none_right"), records("a = b", "same_prediction")))
    listed = spark.createDataFrame(list(combinations(sorted(PROVIDER_NAMES), 2)), "provider_a string, provider_b string")
    totals = listed.join(totals, ["provider_a", "provider_b"], "left").fillna(0)
    difference = (F.col("only_a_right") - F.col("only_b_right")).cast("double")
    return totals.withColumn("statistic", F.try_divide(difference * difference, F.col("only_a_right") + F.col("only_b_right")))


def service_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which order to ask services when each gets only the names left unknown.

    The first step takes the service with the fewest wrong or unknown
    records; each further one the service that leaves the chain with the
    fewest, ties by name.  Records whose rows disagree on the truth, or whose
    truth is unknown, are left out.
    """
    rows = E.labelled_answers(read_table(spark, data_dir, "evaluations"))
    truth = F.coalesce(F.expr("CASE gender WHEN 'f' THEN 1 WHEN 'm' THEN 2 END"), F.lit(0))
    counted = materialize(
        rows.groupBy("record_id").agg(F.min(truth).alias("truth"), F.max(truth).alias("other"), *_answers_by_service())
        .where("truth = other AND truth > 0").groupBy("truth", *PROVIDER_NAMES).agg(F.count("*").alias("n")))
    chain, left, steps = F.lit(UNKNOWN), sorted(PROVIDER_NAMES), []
    while left:
        after = {p: F.when(chain != UNKNOWN, chain).otherwise(F.coalesce(F.col(p), F.lit(UNKNOWN))) for p in left}

        def records(condition):
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

        found = counted.agg(
            records(F.lit(True)).alias("all"), records(chain == UNKNOWN).alias("asked"),
            *[records(x == UNKNOWN).alias(f"{p}_unknown") for p, x in after.items()],
            *[records((x != UNKNOWN) & (x != F.col("truth"))).alias(f"{p}_wrong") for p, x in after.items()]).first()
        best = min(left, key=lambda p: found[f"{p}_unknown"] + found[f"{p}_wrong"])
        unknown, wrong, total = found[f"{best}_unknown"], found[f"{best}_wrong"], found["all"]
        steps.append((len(steps) + 1, best, found["asked"], (unknown + wrong) / total if total else None,
                      wrong / (total - unknown) if total > unknown else None))
        chain = after[best]
        left.remove(best)
    return spark.createDataFrame(steps, "step int, provider string, n_asked bigint, error_with_unknown double, "
                                        "error_without_unknown double")


def answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often services changed their answer when asked again.

    The first and the latest successful answer of each key are compared by
    label.  Every service has a row, with zeros where nothing was answered.
    """
    log = read_table(spark, data_dir, "responses").where(RS.is_success(F.col("body")))
    answer = F.struct("fetched_at", "body")
    keys = (log.groupBy(*RS.KEY).agg(F.min(answer).alias("first"), F.max(answer).alias("last"))
            .select("provider", (F.col("first.fetched_at") < F.col("last.fetched_at")).alias("again"),
                    F.get_json_object("first.body", "$.gender").alias("before"),
                    F.get_json_object("last.body", "$.gender").alias("now"))
            .select("provider", "again", translate_labels("provider", "before").alias("before"),
                    translate_labels("provider", "now").alias("now")))
    changed = F.col("again") & (F.col("before") != F.col("now"))
    counts = keys.groupBy("provider").agg(
        F.count("*").alias("n_keys"), F.count_if("again").alias("n_reasked"), F.count_if(changed).alias("n_changed"),
        F.count_if(changed & (F.col("before") != "u") & (F.col("now") != "u")).alias("n_reversed"))
    services = spark.createDataFrame([(p,) for p in RESPONSE_PROVIDERS], "provider string")
    return (services.join(counts, "provider", "left").fillna(0)
            .withColumn("changed_share", F.try_divide("n_changed", "n_reasked")))
