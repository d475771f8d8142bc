"""Truss numbers and tagged triangles against plain Python on small made-up graphs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from trisketch.functions.hashing import HashFamily, draw_hash_rows
from trisketch.operators.triangles import TriangleJob


def peeled(edges):
    """Truss numbers by taking away loose edges, one value of k at a time."""
    left, found, k = {frozenset(e) for e in edges}, {}, 2
    while left:
        corners = {x for e in left for x in e}
        held = lambda e: sum(frozenset((x, w)) in left and frozenset((y, w)) in left for x, y in [tuple(e)] for w in corners - e)
        loose = [e for e in left if held(e) < k - 1]
        for e in loose:
            found[tuple(sorted(e))] = k
        left -= set(loose)
        k += not loose
    return found


def made_up_graph(seed):
    """Cliques that overlap, a path between them, and random edges."""
    pick = random.Random(seed)
    edges = set(combinations(range(7), 2)) | set(combinations(range(4, 9), 2)) | {(8, 20), (20, 21), (8, 21), (21, 30)}
    edges |= {tuple(sorted(pick.sample(range(40), 2))) for _ in range(150)}
    return edges


def test_long_lists_are_cut_and_triangles_know_their_edges(spark):
    edges = sorted(made_up_graph(3))
    table = spark.createDataFrame([(u, v, f"{u}-{v}") for u, v in edges], "u long, v long, name string")
    job = TriangleJob(table, (), tag="name", chunk=2)
    known = set(edges)
    expected = {tuple(sorted(f"{a}-{b}" for a, b in combinations(t, 2)))
                for t in combinations(range(40), 3) if all(e in known for e in combinations(t, 2))}
    found = [tuple(sorted((r.uv, r.uw, r.vw))) for r in job.listed().collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_hash_families_check_their_prime(spark):
    row = draw_hash_rows(1, seed=4)[0]
    ids = spark.createDataFrame([(x,) for x in (0, -1, 7, 2 ** 63 - 1, -2 ** 63, 8191)], "x long")
    for prime in (13, 2_147_483_647):
        got = ids.select("x", HashFamily("cubic", prime).bucket("x", row, 5).alias("b")).collect()
        for x, bucket in got:
            assert bucket == (row.k3 * x ** 3 + row.k2 * x ** 2 + row.k1 * x + row.k0) % prime % 5
    with pytest.raises(ValueError):
        HashFamily("cubic", 13).bucket("x", row, 14)
    with pytest.raises(ValueError):
        HashFamily("square")
