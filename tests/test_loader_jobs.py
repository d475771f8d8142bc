"""Loaders against their reference SQL, the quarantine's completeness and strict runs."""

from __future__ import annotations

import pytest
from tests.compare import assert_same, sql_rows
from trisketch.plans import loader_jobs as J
from trisketch.sources import lines as L
from trisketch.storage import fresh_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edge_loader_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(J.load_edge_list(spark, d), d, J.LOAD_EDGE_LIST_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_item_loader_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(J.load_item_lines(spark, d), d, J.LOAD_ITEM_LINES_SQL)


def test_quarantine_holds_every_other_line(spark, mid_dir):
    good = {r[0] for r in J.load_edge_list(spark, mid_dir).select("line_id").collect()}
    bad = {r[0] for r in J.rejected_edge_lines(spark, mid_dir).select("line_id").collect()}
    _, all_ids = sql_rows(mid_dir, "SELECT line_id FROM edge_lines")
    assert not good & bad
    assert good | bad == {r[0] for r in all_ids}
    good = {r[0] for r in J.load_item_lines(spark, mid_dir).select("line_id").collect()}
    bad = {r[0] for r in J.rejected_item_lines(spark, mid_dir).select("line_id").collect()}
    _, all_ids = sql_rows(mid_dir, "SELECT line_id FROM item_lines")
    assert not good & bad
    assert good | bad == {r[0] for r in all_ids}


def test_parser_cases(spark):
    # Made-up lines covering the accepted and rejected forms.
    cases = [(" 2 , 3", (2, 3)), ("+5,6", (5, 6)), ("1,3,99", (1, 3)), ("42,49,", (42, 49)),
             ("007,-0008\r", (7, -8)), ("\t-9223372036854775808,9223372036854775807", (-9223372036854775808, 9223372036854775807)),
             ("", None), ("1", None), ("u,v", None), ("1.5,2", None), ("0x1F,3", None), ("1_000,2", None),
             ("9223372036854775808,1", None), ("59 97", None), ("1 2,3", None), ("١٢,3", None), ("1;2", None),
             ("   ", None), ("1e3,2", None)]
    df = spark.createDataFrame([(i, "f", i, line) for i, (line, _) in enumerate(cases)],
                               "line_id long, file_path string, line_no int, line string")
    parsed = {r["line_id"]: r for r in L.parse_edge_lines(df).collect()}
    for i, (_, want) in enumerate(cases):
        r = parsed[i]
        if want is None:
            assert r["reason"] is not None, cases[i]
        else:
            assert r["reason"] is None and (r["u"], r["v"]) == want, cases[i]


def test_strict_load_fails_before_writing(spark, mid_dir):
    with pytest.raises(ValueError):
        J.load_edge_list(spark, mid_dir, strict=True)


def test_edge_file_report_matches_sql(spark, mid_dir):
    assert_same(J.edge_file_triangle_report(spark, mid_dir), mid_dir, J.EDGE_FILE_TRIANGLE_REPORT_SQL)


def test_item_parser_cases(spark):
    # Made-up item lines.
    cases = [("13", 13), (" +0042\t", 42), ("-7\r", -7), ("NaN", None), ("null", None), ("1,2", None),
             ("1 2", None), ("3.0", None), ("", None), ("99999999999999999999", None), ("--", None), ("1,", None)]
    df = spark.createDataFrame([(i, "s", 0, line) for i, (line, _) in enumerate(cases)],
                               "line_id long, stream string, batch_id long, line string")
    got = {r["line_id"]: (r["item"], r["reason"]) for r in L.parse_item_lines(df).collect()}
    for i, (_, want) in enumerate(cases):
        item, reason = got[i]
        assert (reason is None) == (want is not None), cases[i]
        if want is not None:
            assert item == want


def test_read_edge_list_from_text_files(spark, scratch):
    import os
    import uuid

    folder = os.path.join(scratch, f"edges-{uuid.uuid4().hex}")
    os.makedirs(folder)
    # Made-up edge files; the second one starts with a header line on purpose.
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("1,2\n2,3\n 3 , 1\n+4,5,extra\n")
    edges = L.read_edge_list(spark, folder, partitions=3)
    assert sorted((r["u"], r["v"]) for r in edges.collect()) == [(1, 2), (2, 3), (3, 1), (4, 5)]
    assert edges.rdd.getNumPartitions() == 3
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("u,v\n7,8\n")
    with pytest.raises(ValueError):
        L.read_edge_list(spark, folder)
    assert L.read_edge_list(spark, folder, strict=False).count() == 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edge_file_quality_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(J.edge_file_quality_summary(spark, d), d, J.EDGE_FILE_QUALITY_SUMMARY_SQL)


def _rule(text):
    """The integer rule stated directly: strip padding, optional sign, ASCII digits, 64-bit range."""
    stripped = text.strip(" \t\r")
    body = stripped[1:] if stripped[:1] in "+-" else stripped
    if not body or any(c not in "0123456789" for c in body):
        return None
    value = int(stripped)
    return value if -(2**63) <= value < 2**63 else None


def test_integer_parser_matches_the_rule_on_random_text(spark):
    import random

    rng = random.Random(17)
    # Made-up text from characters that stress the rule.
    alphabet = list("0123456789+- \t\r,.xe_") + ["٣", " ", "\n"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(600)]
    texts += [str(2**63 - 1), str(-(2**63)), str(2**63), str(-(2**63) - 1), "0" * 30 + "7", " +0 "]
    df = spark.createDataFrame([(i, "s", 0, t) for i, t in enumerate(texts)],
                               "line_id long, stream string, batch_id long, line string")
    got = {r["line_id"]: (r["item"], r["reason"]) for r in L.parse_item_lines(df).collect()}
    for i, t in enumerate(texts):
        want = _rule(t)
        item, reason = got[i]
        assert item == want and (reason is None) == (want is not None), (t, item, reason, want)


def test_edge_parser_matches_the_rule_on_random_text(spark):
    import random

    rng = random.Random(23)
    # Made-up edge lines built from valid and invalid fields.
    fields = ["1", " 2", "+3 ", "-4\r", "007", "x", "", "1.5", " ", "9223372036854775808", "5\n", "٣", "6 7"]
    texts = [",".join(rng.choice(fields) for _ in range(rng.randint(1, 4))) for _ in range(500)]
    df = spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(texts)],
                               "line_id long, file_path string, line_no int, line string")
    got = {r["line_id"]: (r["u"], r["v"], r["reason"]) for r in L.parse_edge_lines(df).collect()}
    for i, t in enumerate(texts):
        parts = t.split(",")
        want = (_rule(parts[0]), _rule(parts[1])) if len(parts) >= 2 else (None, None)
        ok = want[0] is not None and want[1] is not None
        u, v, reason = got[i]
        assert (reason is None) == ok, (t, reason)
        if ok:
            assert (u, v) == want, t


def test_median_of_color_runs_is_the_reported_estimate(spark, small_dir):
    runs = {}
    for r in J.edge_file_color_runs(spark, small_dir).collect():
        runs.setdefault(r["file_path"], []).append(r["estimate"])
    report = J.edge_file_triangle_report(spark, small_dir).where("method = 'color'").collect()
    assert {f: sorted(e)[2] for f, e in runs.items()} == {r["file_path"]: r["triangles"] for r in report}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_triangle_gain_matches_sql(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    assert_same(J.edge_file_triangle_gain(spark, d), d, J.EDGE_FILE_TRIANGLE_GAIN_SQL)


def test_triangles_belong_to_the_last_file_of_their_edges(spark):
    # Two files land together, one of them without a valid line; the last repeats an edge and closes triangles.
    rows = [("b", "1,2", 10), ("b", "2,1", 10), ("b", "4,4", 10), ("a", "x", 10), ("c", "2,3", 30), ("c", "2,1", 30), ("c", "3,1", 30),
            ("d", "4,1", 20), ("d", "4,2", 20)]
    lines = spark.createDataFrame([(k, f, k, line, at) for k, (f, line, at) in enumerate(rows)],
                                  "line_id long, file_path string, line_no int, line string, at long")
    lines = lines.selectExpr("line_id", "file_path", "line_no", "line", "timestamp_seconds(at) landed_at")
    edges, _ = J.load_edges(lines, fresh_folder(spark, "gain"))
    found = sorted(map(tuple, J.triangle_gain(edges, J.landing_order(lines)).collect()), key=lambda r: r[1])
    assert found == [("a", 1, 0, 0, 0, 0), ("b", 2, 3, 1, 0, 0), ("d", 3, 2, 2, 1, 1), ("c", 4, 3, 2, 1, 2)]
