"""Graph jobs against their reference SQL on the generated tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from trisketch.plans import graph_jobs as J

CASES = [
    (J.edge_count, J.EDGE_COUNT_SQL),
    (J.edge_quality_summary, J.EDGE_QUALITY_SUMMARY_SQL),
    (J.simple_graph_edges, J.SIMPLE_GRAPH_EDGES_SQL),
    (J.distinct_vertices, J.DISTINCT_VERTICES_SQL),
    (J.vertex_adjacency, J.VERTEX_ADJACENCY_SQL),
    (J.vertex_degrees, J.VERTEX_DEGREES_SQL),
    (J.degree_distribution, J.DEGREE_DISTRIBUTION_SQL),
    (J.top_degree_vertices, J.TOP_DEGREE_VERTICES_SQL),
    (J.count_triangles, J.COUNT_TRIANGLES_SQL),
    (J.graph_summary, J.GRAPH_SUMMARY_SQL),
    (J.vertex_triangle_counts, J.VERTEX_TRIANGLE_COUNTS_SQL),
    (J.local_clustering_coefficients, J.LOCAL_CLUSTERING_COEFFICIENTS_SQL),
    (J.graph_transitivity, J.GRAPH_TRANSITIVITY_SQL),
    (J.replicate_by_triplet, J.REPLICATE_BY_TRIPLET_SQL),
    (J.triplet_subgraph_sizes, J.TRIPLET_SUBGRAPH_SIZES_SQL),
    (J.triangles_per_triplet, J.TRIANGLES_PER_TRIPLET_SQL),
    (J.exact_triangles_by_triplet, J.EXACT_TRIANGLES_BY_TRIPLET_SQL),
    (J.color_vertices, J.COLOR_VERTICES_SQL),
    (J.monochromatic_edges, J.MONOCHROMATIC_EDGES_SQL),
    (J.triangles_per_color, J.TRIANGLES_PER_COLOR_SQL),
    (J.approx_triangles_by_color, J.APPROX_TRIANGLES_BY_COLOR_SQL),
    (J.color_estimates_per_run, J.COLOR_ESTIMATES_PER_RUN_SQL),
    (J.median_triangle_estimate, J.MEDIAN_TRIANGLE_ESTIMATE_SQL),
    (J.color_count_sweep, J.COLOR_COUNT_SWEEP_SQL),
    (J.color_run_spread, J.COLOR_RUN_SPREAD_SQL),
    (J.color_hash_comparison, J.COLOR_HASH_COMPARISON_SQL),
    (J.hub_triangle_stress, J.HUB_TRIANGLE_STRESS_SQL),
    (J.split_edges, J.SPLIT_EDGES_SQL),
    (J.triangles_per_part, J.TRIANGLES_PER_PART_SQL),
    (J.approx_triangles_by_part, J.APPROX_TRIANGLES_BY_PART_SQL),
    (J.triangle_estimate_errors, J.TRIANGLE_ESTIMATE_ERRORS_SQL),
    (J.estimator_comparison_report, J.ESTIMATOR_COMPARISON_REPORT_SQL),
    (J.cluster_color_estimate_report, J.CLUSTER_COLOR_ESTIMATE_REPORT_SQL),
    (J.cluster_exact_count_report, J.CLUSTER_EXACT_COUNT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_cluster_entry_checks_before_work(spark):
    missing = "/nonexistent/tables"
    # Bad parameters fail before the (missing) tables are touched.
    for kwargs in ({"mode": 2}, {"mode": "median"}, {"colors": 0}, {"runs": 0}):
        with pytest.raises(ValueError):
            J.cluster_report(spark, missing, **kwargs)
    with pytest.raises(ValueError):
        J.estimator_comparison_report(spark, missing, colors=0)
    with pytest.raises(ValueError):
        J.cluster_exact_count_report(spark, missing, colors=-1)


def test_cluster_modes_by_number(spark, small_dir):
    a = sorted(map(tuple, J.cluster_report(spark, small_dir, mode=1).collect()))
    b = sorted(map(tuple, J.cluster_exact_count_report(spark, small_dir).collect()))
    assert a == b
