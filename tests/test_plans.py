"""Physical plans of the feature pipeline: no Python, no pair products, pruned scans."""

import os

from citelink.plans import features as pf
from citelink.plans.workspace import Workspace
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_or_cartesian_product(spark):
    ws = Workspace(spark, os.path.join(data_dir(), "sf0.001"))
    plan = _plan(pf.pair_features(ws.training_rows, ws.context))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_scans_read_only_needed_columns(spark):
    from citelink.plans import graph_jobs

    df = graph_jobs.in_degrees(spark, os.path.join(data_dir(), "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<t_id:bigint,label:int>" in plan
    assert "PushedFilters: [IsNotNull(label), EqualTo(label,1)]" in plan


def test_feed_delay_report_reads_three_columns(spark):
    from citelink.plans import graph_jobs

    plan = _plan(graph_jobs.feed_late_rows_report(spark, os.path.join(data_dir(), "sf0.001")))
    assert "ReadSchema: struct<citing_id:bigint,cited_id:bigint,recorded_at:timestamp>" in plan
