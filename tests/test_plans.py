"""Physical plans stay on the JVM and never pair rows by nested loops."""

import contextlib
import io

import pytest

from labelbench.plans import enrichment, incremental, scorecards, tuning

JOBS = [scorecards.all_errors, scorecards.provider_scorecard, scorecards.scorecard_by_origin,
        tuning.cv_score, tuning.repeated_cv, tuning.final_models, tuning.apply_models,
        tuning.confident_errors, tuning.score_histogram, tuning.score_joint_distribution,
        tuning.grid_histogram, tuning.error_surface, enrichment.resolve_variants,
        enrichment.enrich_dataset, enrichment.pending_requests, enrichment.route_lookup,
        enrichment.request_table, incremental.upsert_response_store]


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_nested_loops(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(scorecards.all_errors(spark, small_dir))
    assert "ReadSchema: struct<record_id:bigint,provider:string,gender:string,api_gender:string>" in text
