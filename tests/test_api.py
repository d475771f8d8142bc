"""The single-import operator surface on small inputs."""

from __future__ import annotations

import itertools

from trisketch import api
from trisketch.functions.hashing import HashRow

# Fixed coefficients for the small cases.
ROWS = [HashRow(0, 1237, 4099, 1103515245, 12345, 1664525, 1013904223),
        HashRow(1, 5003, 17, 22695477, 987654321, 214013, 2531011),
        HashRow(2, 7717, 2718, 134775813, 1140671485, 12820163, 16807)]


def test_graph_surface(spark):
    pairs = list(itertools.combinations(range(1, 7), 2)) + [(2, 1), (3, 3)]
    e = spark.createDataFrame([(i, "g", u, v) for i, (u, v) in enumerate(pairs)],
                              "edge_id long, graph string, u long, v long")
    assert api.edge_count(e).collect()[0]["n_edges"] == 17
    assert api.count_triangles(e).collect()[0]["triangles"] == 20
    assert api.count_triangles(e, ("graph",)).collect()[0]["triangles"] == 20
    assert api.exact_triangles(e, 4, ROWS[0]).collect()[0]["triangles"] == 20
    assert api.approx_triangles_by_color(e, 1, ROWS[0]).collect()[0]["estimate"] == 20
    assert api.approx_triangles_by_part(e, 1, ROWS[0]).collect()[0]["estimate"] == 20
    assert api.median_triangle_estimate(e, 1, ROWS).collect()[0]["estimate"] == 20
    report = {r["method"]: r["triangles"] for r in api.triangle_report(e, 1, 3, ("color", "part", "exact"), seed=4).collect()}
    assert report == {"color": 20, "part": 20, "exact": 20}
    adj = {r["vertex"]: r["neighbors"] for r in api.adjacency(e).collect()}
    assert adj[3] == [1, 2, 3, 4, 5, 6] and adj[1] == [2, 3, 4, 5, 6]


def test_item_surface(spark):
    rows = [(i, "s", i // 4, None, None, x) for i, x in enumerate([1, 2, 2, 9, 3, 3, 3, 0, 2, 4, 5, 3, -1])]
    items = spark.createDataFrame(rows, "event_id long, stream string, batch_id long, sent_at timestamp, "
                                        "arrived_at timestamp, item long")
    spec = api.SketchSpec(tuple(ROWS), 3)
    report, top = api.frequency_report(items, spec, 1, 5, 10)
    r = report.collect()[0]
    assert (r["n_items"], r["n_distinct"], r["f2"], r["f2_est"]) == (13, 8, 28.0, 30.0)
    assert api.item_count(items).collect()[0]["n_items"] == 13
    freqs = api.item_frequencies(items, 1, 5)
    keys = spark.createDataFrame([("s", 3), ("s", 7)], "stream string, item long")
    est = {r["item"]: r["est_freq"] for r in api.estimate_frequencies(api.count_sketch(freqs, spec), keys, spec).collect()}
    assert est[3] == 5.0
