"""Whole jobs with a tiny split size, so hub vertices and hot batches take the salted joins."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from trisketch.operators.skew import SPLIT_ROWS_CONF, find_hot_keys, salted_join
from trisketch.plans import graph_jobs as G
from trisketch.plans import stream_jobs as S


@pytest.fixture()
def tiny_splits(spark):
    spark.conf.set(SPLIT_ROWS_CONF, "3")
    yield
    spark.conf.unset(SPLIT_ROWS_CONF)


@pytest.mark.parametrize("job,sql", [
    (G.count_triangles, G.COUNT_TRIANGLES_SQL),
    (G.vertex_triangle_counts, G.VERTEX_TRIANGLE_COUNTS_SQL),
    (G.triangles_per_triplet, G.TRIANGLES_PER_TRIPLET_SQL),
    (G.median_triangle_estimate, G.MEDIAN_TRIANGLE_ESTIMATE_SQL),
    (S.admit_batches, S.ADMIT_BATCHES_SQL),
    (S.late_item_rows, S.LATE_ITEM_ROWS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_salted_plans_match_sql(spark, mid_dir, tiny_splits, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


def test_salting_is_used(spark, mid_dir, tiny_splits):
    from trisketch.operators import graph as GO
    from trisketch.operators import triangles as T
    from trisketch.sources.tables import read_table

    job = T.TriangleJob(GO.simple_edges(read_table(spark, mid_dir, "graph_edges")))
    assert job.hot is not None and job.hot.count() > 0


def test_large_totals_and_many_hot_keys_are_still_split(spark):
    """A key counts as hot by its own rows alone, also when there are too many hot keys to broadcast."""
    big = spark.range(3000).selectExpr("id % 3 as k", "id")
    small = spark.range(4).selectExpr("id as k", "id * 10 as v")
    hot = find_hot_keys(big.groupBy("k").count(), ["k"], "count", split_rows=100, max_hot=2)
    assert {tuple(r) for r in hot.collect()} == {(0, 10), (1, 10), (2, 10)}
    joined = salted_join(big, small, ["k"], hot, ["id"])
    assert joined.count() == 3000 and joined.where("v <> 10 * k").count() == 0
