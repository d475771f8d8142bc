"""Physical plans: built-in expressions only, no cross joins, and pruned scans."""

from __future__ import annotations

import pytest

from trisketch.plans import graph_jobs as G
from trisketch.plans import stream_jobs as S

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [G.count_triangles, G.vertex_triangle_counts, G.triangles_per_triplet,
                                 G.median_triangle_estimate, G.approx_triangles_by_part, G.color_count_sweep,
                                 S.frequency_report, S.sketch_accuracy_sweep, S.stream_batch_ledger,
                                 S.late_item_rows, S.sketch_point_queries],
                         ids=lambda j: j.__name__)
def test_no_python_and_no_cross_join(spark, small_dir, job):
    df = job(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().toString()
    for node in FORBIDDEN:
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = G.edge_count(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<graph:string,u:bigint,v:bigint>" in plan
    plan = S.item_frequencies(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "added_at" not in plan and "sent_at" not in plan and "arrived_at" not in plan
    assert "PushedFilters" in plan


@pytest.mark.parametrize("job", [S.top_k_items_job, S.sketch_top_k_items, G.top_degree_vertices],
                         ids=lambda j: j.__name__)
def test_top_k_keeps_k_rows_per_task_before_the_shuffle(spark, small_dir, job):
    plan = executed_plan(job(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
