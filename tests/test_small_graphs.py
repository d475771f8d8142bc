"""Triangle operators on small hand-built graphs, and against a brute-force counter."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from trisketch.functions.hashing import HashRow
from trisketch.operators import graph as G
from trisketch.operators import triangles as T

# Fixed coefficients for the small cases (row 0 and row 1).
ROW0 = HashRow(0, 1237, 4099, 1103515245, 12345, 1664525, 1013904223)
ROW1 = HashRow(1, 5003, 17, 22695477, 987654321, 214013, 2531011)
MAX = 2**63 - 1


def edges_df(spark, pairs, graph="g"):
    rows = [(i, graph, u, v) for i, (u, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "edge_id long, graph string, u long, v long")


def groups_of(df):
    return df.select("graph").distinct()


def exact(spark, pairs, **tuning):
    e = edges_df(spark, pairs)
    return T.count_triangles(G.simple_edges(e), groups_of(e), **tuning).collect()[0]["triangles"]


def colour(x, row, c):
    return ((row.a * (x % 8191) + row.b) % 8191) % c


def cubic(x, row):
    p = 2**31 - 1
    y = x % p
    return (row.k3 * y**3 + row.k2 * y**2 + row.k1 * y + row.k0) % p


def part(u, v, row, c):
    p = 2**31 - 1
    lo, hi = min(u, v), max(u, v)
    return cubic(((lo % p) * 1000003 + hi % p) % p, row) % c


def brute_triangles(pairs):
    simple = {(min(u, v), max(u, v)) for u, v in pairs if u is not None and v is not None and u != v}
    adj = {}
    for u, v in simple:
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    tris = []
    for u, v in simple:
        for w in adj[u] & adj[v]:
            if w > v:
                tris.append((u, v, w))
    return simple, tris


CLIQUE6 = list(itertools.combinations(range(1, 7), 2))


@pytest.mark.parametrize("pairs,want", [
    ([], 0),
    ([(1, 2), (2, 3), (1, 3)], 1),
    ([(1, 2), (2, 3), (3, 4), (4, 1)], 0),
    ([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)], 2),
    (CLIQUE6, 20),
    ([(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3), (9, 9)], 1),
    ([(-7, 0), (0, MAX), (-7, MAX)], 1),
    ([(-(2**63), MAX), (MAX, 5), (5, -(2**63))], 1),
    ([(0, 8191), (8191, 16382), (0, 16382)], 1),
], ids=["empty", "triangle", "square", "diamond", "clique", "dirty", "extreme", "extremes", "congruent"])
def test_exact_small(spark, pairs, want):
    if not pairs:
        e = spark.createDataFrame([(0, "g", None, None)], "edge_id long, graph string, u long, v long")
        assert T.count_triangles(G.simple_edges(e), groups_of(e)).collect()[0]["triangles"] == 0
        return
    assert exact(spark, pairs) == want


@pytest.mark.parametrize("n", [4, 9, 40])
def test_hub_is_salted_and_exact(spark, n):
    cycle = [(i, (i + 1) % n) for i in range(n)]
    spokes = [(1000, i) for i in range(n)]
    # A split size of 2 rows makes the hub (and more) hot, so the salted joins are exercised.
    assert exact(spark, cycle + spokes, split_rows=2, max_hot=1000) == n
    assert exact(spark, cycle + spokes) == n


def test_colour_and_triplet_small_cases(spark):
    tri = edges_df(spark, [(1, 2), (2, 3), (1, 3)])
    cols = {r["vertex"]: r["color"] for r in G.color_vertices(tri, ROW0, 2).collect()}
    assert [cols[1], cols[2], cols[3]] == [colour(1, ROW0, 2), colour(2, ROW0, 2), colour(3, ROW0, 2)]
    est = T.color_estimates(G.simple_edges(tri), groups_of(tri), [(0, ROW0, 2)]).collect()[0]["estimate"]
    assert est == (4 if len(set(cols.values())) == 1 else 0)

    clique = edges_df(spark, CLIQUE6)
    per = T.TriangleJob(G.simple_edges(clique)).per_triplet(ROW0, 2)
    got = {(r["c1"], r["c2"], r["c3"]): r["triangles"] for r in per.collect()}
    want = {}
    for x, y, z in itertools.combinations(range(1, 7), 3):
        key = tuple(sorted(colour(w, ROW0, 2) for w in (x, y, z)))
        want[key] = want.get(key, 0) + 1
    assert got == want
    assert sum(got.values()) == 20


def test_extreme_ids_do_not_overflow(spark):
    e = edges_df(spark, [(-7, 0), (0, MAX), (-7, MAX)])
    cols = {r["vertex"]: r["color"] for r in G.color_vertices(e, ROW0, 4).collect()}
    assert cols == {x: colour(x, ROW0, 4) for x in (-7, 0, MAX)}
    parts = {(r["u"], r["v"]): r["part"] for r in G.split_edges(e, ROW0, 4).collect()}
    assert parts == {(u, v): part(u, v, ROW0, 4) for u, v in [(-7, 0), (0, MAX), (-7, MAX)]}


def test_congruent_ids_share_colours(spark):
    e = edges_df(spark, [(0, 8191), (8191, 16382), (0, 16382)])
    for row in (ROW0, ROW1):
        est = T.color_estimates(G.simple_edges(e), groups_of(e), [(0, row, 4)]).collect()[0]["estimate"]
        assert est == 16


def test_random_graphs_against_brute_force(spark):
    rng = random.Random(7)
    graphs = []
    for g in range(4):
        n = rng.randint(5, 25)
        pairs = [(rng.randint(0, n), rng.randint(0, n)) for _ in range(rng.randint(10, 80))]
        pairs += [(None, 1), (2, None)]
        graphs.append((f"g{g}", pairs))
    rows = [(i, name, u, v) for name, pairs in graphs for i, (u, v) in enumerate(pairs)]
    e = spark.createDataFrame(rows, "edge_id long, graph string, u long, v long")
    simple = G.simple_edges(e)
    groups = groups_of(e)
    exact_counts = {r["graph"]: r["triangles"] for r in T.count_triangles(simple, groups).collect()}
    job = T.TriangleJob(simple)
    per_vertex = {(r["graph"], r["vertex"]): r["triangles"] for r in job.per_vertex().collect()}
    per_trip = {(r["graph"], r["c1"], r["c2"], r["c3"]): r["triangles"] for r in job.per_triplet(ROW1, 3).collect()}
    colours = {(r["graph"], r["run"]): r["estimate"] for r in
               T.color_estimates(simple, groups, [(0, ROW0, 2), (1, ROW1, 3)]).collect()}
    parts = {(r["graph"], r["part"]): r["triangles"] for r in T.triangles_per_part(simple, groups, ROW0, 3).collect()}
    for name, pairs in graphs:
        _, tris = brute_triangles(pairs)
        assert exact_counts[name] == len(tris)
        corner = {}
        for t in tris:
            for w in t:
                corner[w] = corner.get(w, 0) + 1
        assert {v: c for (g, v), c in per_vertex.items() if g == name} == corner
        trip = {}
        for t in tris:
            k = tuple(sorted(colour(w, ROW1, 3) for w in t))
            trip[k] = trip.get(k, 0) + 1
        assert {k[1:]: c for k, c in per_trip.items() if k[0] == name} == trip
        for run, row, c in [(0, ROW0, 2), (1, ROW1, 3)]:
            mono = sum(1 for t in tris if len({colour(w, row, c) for w in t}) == 1)
            assert colours[(name, run)] == c * c * mono
        for p in range(3):
            inside = sum(1 for x, y, z in tris
                         if part(x, y, ROW0, 3) == part(y, z, ROW0, 3) == part(x, z, ROW0, 3) == p)
            assert parts[(name, p)] == inside


def test_one_colour_and_one_part_are_exact(spark):
    e = edges_df(spark, CLIQUE6 + [(6, 7), (7, 8), (6, 8)])
    simple, groups = G.simple_edges(e), groups_of(e)
    assert T.color_estimates(simple, groups, [(0, ROW0, 1)]).collect()[0]["estimate"] == 21
    assert T.scaled_total(T.triangles_per_part(simple, groups, ROW0, 1), 1).collect()[0]["estimate"] == 21


def test_gained_triangles_equal_difference(spark):
    rng = random.Random(3)
    pairs = list({(min(u, v), max(u, v)) for u, v in
                  ((rng.randint(0, 15), rng.randint(0, 15)) for _ in range(70)) if u != v})
    old, new = pairs[:40], pairs[40:]
    to_df = lambda ps: spark.createDataFrame([("g", u, v) for u, v in ps] or [], "graph string, u long, v long")
    gained = T.triangles_gained(to_df(old), to_df(new)).collect()
    want = len(brute_triangles(pairs)[1]) - len(brute_triangles(old)[1])
    assert (gained[0]["triangles"] if gained else 0) == want


def test_triplet_sizes_sum_to_copies(spark):
    e = edges_df(spark, CLIQUE6 + [(1, 1), (2, 1)])
    sizes = G.triplet_subgraph_sizes(e, ROW0, 4)
    assert sizes.count() == 20
    assert sizes.agg(F.sum("n_copies")).collect()[0][0] == 4 * 17
    rep = G.replicate_by_triplet(e, ROW0, 4)
    assert rep.count() == 4 * 17
    assert rep.where((F.col("c1") > F.col("c2")) | (F.col("c2") > F.col("c3"))).count() == 0


def test_running_triangle_count_across_restarts(spark, scratch):
    import os
    import uuid

    import pyarrow as pa
    import pyarrow.parquet as pq

    from trisketch.streaming.triangles import keep_triangle_count
    from trisketch.sources.tables import read_stream_table

    rng = random.Random(11)
    pairs = [(rng.randint(0, 12), rng.randint(0, 12)) for _ in range(90)] + [(None, 3), (4, 4)]
    other = CLIQUE6 + [(2, 1), (6, 5)]
    rows = [("a", u, v) for u, v in pairs] + [("b", u, v) for u, v in other] + [("c", 1, 1)]
    base = os.path.join(scratch, f"edges-{uuid.uuid4().hex}")
    target = os.path.join(base, "graph_edges.parquet")
    os.makedirs(target)
    schema = pa.schema([("edge_id", pa.int64()), ("graph", pa.string()), ("u", pa.int64()), ("v", pa.int64()),
                        ("added_at", pa.timestamp("us", tz="UTC"))])

    def land(chunk, first):
        cols = {"edge_id": list(range(first, first + len(chunk))), "graph": [r[0] for r in chunk],
                "u": [r[1] for r in chunk], "v": [r[2] for r in chunk], "added_at": [None] * len(chunk)}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(target, f"part-{uuid.uuid4().hex}.parquet"))

    state = os.path.join(base, "state")
    cuts = [0, 30, 31, 70, len(rows)]
    for i in range(2):
        land(rows[cuts[i]:cuts[i + 1]], cuts[i])
    keep_triangle_count(read_stream_table(spark, base, "graph_edges", max_files_per_trigger=1), state)
    for i in range(2, 4):
        land(rows[cuts[i]:cuts[i + 1]], cuts[i])
    # The first chunk lands again: repeated edges add nothing.
    land(rows[:30], 10_000)
    got = keep_triangle_count(read_stream_table(spark, base, "graph_edges", max_files_per_trigger=1), state)
    got = {r["graph"]: r["triangles"] for r in got.collect()}
    assert got == {"a": len(brute_triangles(pairs)[1]), "b": 20, "c": 0}


def test_physical_partitions_with_one_part_are_exact(spark, small_dir):
    from trisketch.plans import graph_jobs as J

    one = {r["graph"]: r["estimate"] for r in J.physical_partition_estimate(spark, small_dir, parts=1).collect()}
    exact_counts = {r["graph"]: r["triangles"] for r in J.count_triangles(spark, small_dir).collect()}
    assert one == exact_counts
    four = J.physical_partition_estimate(spark, small_dir)
    assert four.columns == ["graph", "parts", "estimate"]
    assert four.count() == len(exact_counts)


@pytest.mark.parametrize("seed", [1, 2, 5])
def test_gained_triangles_on_several_graphs(spark, seed):
    rng = random.Random(seed)
    old_rows, new_rows, want = [], [], {}
    for g in ("p", "q", "r"):
        pairs = list({(min(u, v), max(u, v)) for u, v in
                      ((rng.randint(0, 10), rng.randint(0, 10)) for _ in range(45)) if u != v})
        rng.shuffle(pairs)
        cut = rng.randint(0, len(pairs))
        old_rows += [(g, u, v) for u, v in pairs[:cut]]
        new_rows += [(g, u, v) for u, v in pairs[cut:]]
        want[g] = len(brute_triangles(pairs)[1]) - len(brute_triangles(pairs[:cut])[1])
    schema = "graph string, u long, v long"
    got = {r["graph"]: r["triangles"] for r in
           T.triangles_gained(spark.createDataFrame(old_rows, schema), spark.createDataFrame(new_rows, schema),
                              max_broadcast_keys=0 if seed == 5 else 1_000_000).collect()}
    assert {g: got.get(g, 0) for g in want} == want


def test_hub_out_lists_stay_within_the_degree_bound(spark):
    import math

    n = 3000
    cycle = [(i, (i + 1) % n) for i in range(n)]
    spokes = [(-1, i) for i in range(n)]
    e = spark.createDataFrame([("g", u, v) for u, v in cycle + spokes], "graph string, u long, v long")
    simple = G.simple_edges(e)
    job = T.TriangleJob(simple)
    longest = job.oriented().groupBy("graph", "src").count().agg(F.max("count")).collect()[0][0]
    assert longest <= math.sqrt(2 * 2 * n)
    assert job.per_group().collect()[0]["triangles"] == n
    salted = T.TriangleJob(simple, split_rows=100)
    assert salted.hot is not None
    assert salted.per_group().collect()[0]["triangles"] == n


def test_edges_that_cannot_close_a_triangle_are_left_out(spark):
    triangle, path = [(1, 2), (2, 3), (1, 3)], [(3, 4), (5, 6), (7, 8)]
    simple = spark.createDataFrame([("g", u, v, 10 * u + v) for u, v in triangle + path], "graph string, u long, v long, name long")
    job = T.TriangleJob(simple, tag="name")
    assert sorted(r["name"] for r in job.oriented().collect()) == [12, 13, 23]
    assert [sorted(r[k] for k in ("uv", "uw", "vw")) for r in job.listed().collect()] == [[12, 13, 23]]
