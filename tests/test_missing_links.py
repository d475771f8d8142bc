"""Missing links against plain Python on made-up graphs, and against SQL on the generated tables."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.test_truss import made_up_graph
from trisketch.operators import graph as G
from trisketch.operators import missing_links as M
from trisketch.operators.missing_links import missing_links
from trisketch.plans import graph_jobs as J


def best(edges, k):
    near: dict = {}
    for u, v in edges:
        near.setdefault(u, set()).add(v)
        near.setdefault(v, set()).add(u)
    counts = Counter(p for w in near for p in combinations(sorted(near[w]), 2) if p not in edges)
    first = sorted(counts, key=lambda p: (-counts[p], p))[:k]
    return {(rank, *p, counts[p]) for rank, p in enumerate(first, 1)}


@pytest.mark.parametrize("k,sorted_neighbours", [(1, 3), (25, 1000), (25, 3), (5000, 1000)])
def test_first_pairs(spark, k, sorted_neighbours):
    graphs = {"a": made_up_graph(1), "b": made_up_graph(2), "star": {(7, x) for x in range(8, 300)},
              "two hubs": {(h, x) for h in (500, 501) for x in range(60)}, "clique": set(combinations(range(9), 2)), "edge": {(1, 2)}}
    rows = [(g, *(e if n % 2 else e[::-1])) for g, edges in graphs.items() for n, e in enumerate(sorted(edges))]
    simple = G.simple_edges(spark.createDataFrame([*rows, *rows[:40], ("a", 5, 5), ("a", None, 1)], "graph string, u long, v long"))
    found = [tuple(r) for r in missing_links(simple, k, sorted_neighbours=sorted_neighbours).collect()]
    expected = {(g, *row) for g, edges in graphs.items() for row in best(edges, k)}
    assert len(found) == len(expected) and set(found) == expected


def test_job_matches_sql(spark, data_root, mid_dir):
    for tables in (f"{data_root}/odd", mid_dir):
        assert_same(J.missing_link_candidates(spark, tables), tables, J.MISSING_LINK_CANDIDATES_SQL)


def test_more_edges_mean_more_tasks_not_larger_ones(spark, small_dir, monkeypatch):
    ranked_rows, ranked = [], M.ranked
    monkeypatch.setattr(M, "TASK_ROWS", 300, raising=False)
    monkeypatch.setattr(M, "ranked", lambda rows, *args: ranked_rows.append(rows) or ranked(rows, *args))
    found = J.missing_link_candidates(spark, small_dir)
    per_task = ranked_rows[-1].groupBy(F.spark_partition_id()).count().agg(F.count("*"), F.max("count"), F.sum("count")).first()
    assert per_task[0] > 8 and per_task[1] < per_task[2] / 4
    assert_same(found, small_dir, J.MISSING_LINK_CANDIDATES_SQL)
