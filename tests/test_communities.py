"""Triangle communities and connected components against plain Python on small made-up graphs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.test_truss import made_up_graph
from trisketch.operators import components
from trisketch.operators import graph as G
from trisketch.operators.communities import triangle_communities
from trisketch.operators.components import connected_components
from trisketch.storage import materialize


def merged(groups):
    """Sets that share an element, put together until none do."""
    found: list[set] = []
    for group in groups:
        apart = [g for g in found if not g & group]
        found = [*apart, set(group).union(*(g for g in found if g & group))]
    return found


def expected_rows(edges):
    corners = sorted({x for e in edges for x in e})
    triangles = [t for t in combinations(corners, 3) if all(e in edges for e in combinations(t, 2))]
    for community in merged([set(combinations(t, 2)) for t in triangles]):
        counts = Counter(x for t in triangles if t[:2] in community for x in t)
        yield from ((*min(community), x, n) for x, n in counts.items())


@pytest.mark.parametrize("split_rows", [None, 5])
def test_communities_equal_merged_triangles(spark, split_rows):
    graphs = {"a": made_up_graph(1), "bow tie": {(1, 2), (1, 3), (2, 3), (3, 4), (3, 5), (4, 5)}, "path": {(1, 2), (2, 3)},
              "strip": {(k, k + d) for k in range(60) for d in (1, 2)}}
    rows = [(g, *(e if k % 2 else e[::-1])) for g, edges in graphs.items() for k, e in enumerate(sorted(edges))]
    rows += [*rows[:30], ("a", 5, 5), ("a", None, 1)]
    simple = G.simple_edges(spark.createDataFrame(rows, "graph string, u long, v long"))
    found = [tuple(r) for r in triangle_communities(simple, split_rows=split_rows).collect()]
    expected = {(g, *row) for g, edges in graphs.items() for row in expected_rows(edges)}
    assert len(found) == len(expected) and set(found) == expected


def test_components_equal_merged_links(spark):
    pick = random.Random(5)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(140)] + [(k, k + 1) for k in range(400, 480)] + [(7, None)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {x: min(g) for g in merged([{a, b} for a, b in links if b is not None and a != b]) for x in g}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
    assert triangle_communities(spark.createDataFrame([], "graph string, u long, v long")).collect() == []


def test_settled_components_cost_nothing_more(spark, monkeypatch):
    """A long path takes many steps; the small components beside it are stored in the first few only."""
    stored = []
    monkeypatch.setattr(components, "materialize", lambda df: stored.append(materialize(df)) or stored[-1])
    links = [(k, k + 1) for k in range(300)] + [(k, k + 1) for k in range(1000, 9000, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert found.where("vertex <= 300").select("component").distinct().collect() == [(0,)]
    assert found.where("vertex >= 1000").groupBy("component").count().where("count = 2").count() == 4000
    assert sum(t.count() for t in stored) < 8 * len(links)
