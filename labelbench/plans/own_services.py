"""Services that a user describes: enriched, tuned and scored like the built-in ones."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelbench.functions.labels import apply_thresholds
from labelbench.functions.metrics import METRIC_CELLS, all_metric_columns, cell_counts, metric
from labelbench.operators.lookups import POS_FIRST, keyed_answers
from labelbench.operators.sweeps import candidate_cells, feasibility, select_candidates
from labelbench.providers import number_sql, sql_list
from labelbench.session import materialize, shared_dir
from labelbench.sources.tables import read_table


@dataclass(frozen=True)
class Service:
    """A service asked for the cleaned first name alone.

    ``answers`` names the provider under which the response log keeps its
    answers.  ``scores`` are one or two fields of an answer, in threshold
    order; ``missing`` stands for one that an answer lacks.
    """

    name: str
    answers: str
    female_labels: tuple[str, ...]
    male_labels: tuple[str, ...]
    scores: tuple[str, ...]
    missing: float = 1.0

    def label_sql(self) -> str:
        return (f"CASE WHEN api_gender IN ({sql_list(self.female_labels)}) THEN 'f' "
                f"WHEN api_gender IN ({sql_list(self.male_labels)}) THEN 'm' ELSE 'u' END")

    def score_sql(self, place: int) -> str:
        if place >= len(self.scores):
            return "CAST(NULL AS DOUBLE)"
        value = number_sql(f"get_json_object(body, '$.{self.scores[place]}')")
        return f"CASE WHEN answered THEN coalesce({value}, {float(self.missing)}D) END"


def enrich_with(people: DataFrame, responses: DataFrame, service: Service) -> DataFrame:
    """``record_id, provider, gender, api_gender, s1, s2, gender_infered`` (untuned) per person.

    A person without an answer has null answer and scores, and label ``u``.
    """
    found = keyed_answers(people, responses, [service.answers]).where(F.col("pos") == POS_FIRST)
    return (found.select("record_id", F.lit(service.name).alias("provider"), "gender",
                         F.col("answer_gender").alias("api_gender"),
                         F.expr(service.score_sql(0)).alias("s1"), F.expr(service.score_sql(1)).alias("s2"))
            .withColumn("gender_infered", F.expr(service.label_sql())))


def tune_service(rows: DataFrame, service: Service, candidates: list[tuple], objective: str, constraint: str, bound: float) -> DataFrame:
    """The first candidate with the lowest ``objective`` where ``constraint`` is below ``bound``.

    One row ``t1, t2``, or none if no candidate qualifies.  ``candidates``
    are threshold pairs; a one-score service has null second thresholds.
    """
    grid = rows.sparkSession.createDataFrame([(service.name, i, *c) for i, c in enumerate(candidates)],
                                             "provider string, candidate_id int, t1 double, t2 double")
    cells = candidate_cells(rows, grid, grid_rows=len(candidates))
    scored = cells.withColumns({"objective": metric(objective), "feasible": feasibility(constraint, bound, "")})
    best = select_candidates(scored, ["provider"]).where("feasible").select("candidate_id")
    return grid.join(F.broadcast(best), "candidate_id").select("t1", "t2")


def evaluate_service(people: DataFrame, responses: DataFrame, service: Service, candidates: list[tuple],
                     objective: str = "error_without_unknown", constraint: str = "error_unknown",
                     bound: float = 0.25) -> tuple[DataFrame, DataFrame]:
    """Tuned labels per person, and a report of thresholds and the five error metrics."""
    rows = materialize(enrich_with(people, responses, service))
    best = tune_service(rows, service, candidates, objective, constraint, bound).first()
    t1, t2 = best or (None, None)
    tuned = (rows.withColumns({"t1": F.lit(t1).cast("double"), "t2": F.lit(t2).cast("double")})
             .withColumn("gender_infered", apply_thresholds("gender_infered", "s1", "s2", "t1", "t2")))
    report = (tuned.groupBy("provider", "t1", "t2").agg(*cell_counts(cells=METRIC_CELLS))
              .select("provider", "t1", "t2", *all_metric_columns()))
    return tuned.select("record_id", "provider", "gender", "api_gender", F.col("s1").alias("score1"),
                        F.col("s2").alias("score2"), "gender_infered"), report


HOUSE_SERVICE = Service("house_service", "genderize_io", ("female",), ("male",), ("count", "probability"))
HOUSE_CANDIDATES = list(product((0.0, 10.0, 100.0, 1000.0), (0.0, 0.8, 0.9, 0.95)))


def custom_service(spark: SparkSession, data_dir: str, service: Service = HOUSE_SERVICE,
                   candidates: list[tuple] | None = None, location: str | None = None) -> DataFrame:
    """Every person's tuned label from a service known only by its description.

    The report of chosen thresholds and errors is written to ``location``
    (default: a fresh folder under the shared one).
    """
    rows, report = evaluate_service(read_table(spark, data_dir, "people"), read_table(spark, data_dir, "responses"),
                                    service, candidates or HOUSE_CANDIDATES)
    report.write.parquet(location or f"{shared_dir(spark)}/service-report-{uuid.uuid4().hex}")
    return rows
