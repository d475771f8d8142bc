"""Stream statistics on a small hand-built stream, and continuous queries across restarts."""

from __future__ import annotations

import datetime
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trisketch.functions.hashing import HashRow
from trisketch.operators import items as I
from trisketch.operators import sketch as S
from trisketch.plans import stream_jobs as SJ
from trisketch.sources.tables import STREAM_ITEMS, read_stream_table
from trisketch.streaming import running as R
from trisketch.streaming.monitor import Monitor

# Fixed coefficients for the small cases.
ROWS = (HashRow(0, 1237, 4099, 1103515245, 12345, 1664525, 1013904223),
        HashRow(1, 5003, 17, 22695477, 987654321, 214013, 2531011),
        HashRow(2, 7717, 2718, 134775813, 1140671485, 12820163, 16807))
BATCHES = [[1, 2, 2, 9], [3, 3, 3, 0, 2], [4, 5, 3, -1], [1, 1, 1]]
T0 = datetime.datetime(2026, 3, 2)


def item_rows(batches, stream="s", first_event=0):
    rows, e = [], first_event
    for b, items in enumerate(batches):
        for x in items:
            t = T0 + datetime.timedelta(seconds=b)
            rows.append((e, stream, b, t, t, x))
            e += 1
    return rows


def items_df(spark, rows):
    return spark.createDataFrame(rows, STREAM_ITEMS)


def report_for(spark, rows, depth, left=1, right=5, k=10, threshold=10):
    items = items_df(spark, rows)
    admitted = I.admit_batches(items, threshold)
    spec = S.SketchSpec(ROWS[:depth], 3)
    return SJ.frequency_report_tables(admitted, spec, left, right, k), spec, admitted


def test_threshold_admits_the_crossing_batch_whole(spark):
    items = items_df(spark, item_rows(BATCHES))
    assert I.admit_batches(items, 10).count() == 13
    assert I.admit_batches(items, 9).count() == 9
    ledger = {r["batch_id"]: (r["batch_size"], r["items_before"], r["admitted"])
              for r in I.batch_ledger(items, 10).collect()}
    assert ledger == {0: (4, 0, True), 1: (5, 4, True), 2: (4, 9, True), 3: (3, 13, False)}


def test_sketch_cells_and_report(spark):
    (report, top), spec, admitted = report_for(spark, item_rows(BATCHES), depth=3)
    freqs = I.item_frequencies(admitted, 1, 5)
    cells = {(r["sketch_row"], r["bucket"]): r["counter"]
             for r in S.full_sketch(S.sketch_cells(freqs, spec), I.streams(admitted), spec).collect()}
    assert [[cells[(j, b)] for b in range(3)] for j in range(3)] == [[-3, 5, 2], [1, 5, 2], [0, 0, 0]]
    r = report.collect()[0]
    assert (r["n_items"], r["n_distinct"], r["n_in_interval"], r["n_distinct_interval"]) == (13, 8, 10, 5)
    assert r["f2"] == 28 and r["f2_norm"] == pytest.approx(0.28)
    assert r["f2_est"] == 30
    assert r["avg_rel_error"] == pytest.approx(0.258333, abs=1e-6)
    got = [(t["item"], t["freq"], t["est_freq"], round(t["rel_error"], 6)) for t in top.orderBy("rank").collect()]
    assert got == [(3, 4, 5.0, 0.25), (2, 3, 2.0, 0.333333), (1, 1, 2.0, 1.0), (5, 1, 1.0, 0.0), (4, 1, 0.0, 1.0)]


def test_even_depth_ties_and_small_k(spark):
    (report, top), _, _ = report_for(spark, item_rows(BATCHES), depth=2)
    got = [(t["item"], t["est_freq"]) for t in top.orderBy("rank").collect()]
    assert got == [(3, 5.0), (2, 2.5), (1, 3.5), (4, 1.5), (5, 1.5)]
    assert report.collect()[0]["f2_est"] == 34
    (report, _), _, _ = report_for(spark, item_rows(BATCHES), depth=3, k=2)
    assert report.collect()[0]["avg_rel_error"] == pytest.approx(0.291667, abs=1e-6)


def test_empty_interval_gives_zero_counts_and_null_ratios(spark):
    (report, top), _, _ = report_for(spark, item_rows(BATCHES), depth=3, left=100, right=200)
    r = report.collect()[0]
    assert (r["n_in_interval"], r["n_distinct_interval"], r["f2"], r["avg_rel_error"]) == (0, 0, 0.0, 0.0)
    assert r["f2_norm"] is None and r["f2_est_norm"] is None
    assert top.count() == 0


def test_merged_sketches_equal_sketch_of_union(spark):
    rows = item_rows(BATCHES)
    items = items_df(spark, rows)
    spec = S.SketchSpec(ROWS, 3)
    per_batch = S.sketch_cells(I.item_frequencies(items, 1, 9, by=("stream", "batch_id")), spec, by=("stream", "batch_id"))
    merged = {tuple(r[:3]): r[3] for r in S.merge_sketches(per_batch).collect()}
    whole = {tuple(r[:3]): r[3] for r in S.sketch_cells(I.item_frequencies(items, 1, 9), spec).collect()}
    assert merged == whole


def test_redelivered_rows_count_once(spark):
    rows = item_rows(BATCHES)
    copies = rows + [r for r in rows if r[2] == 1]
    a = {r["stream"]: r["n_items"] for r in I.stream_length(items_df(spark, copies)).collect()}
    assert a == {"s": 16}
    b = sorted(tuple(r) for r in I.item_frequencies(items_df(spark, copies), 1, 5).collect())
    c = sorted(tuple(r) for r in I.item_frequencies(items_df(spark, rows), 1, 5).collect())
    assert b == c


def _write_batches(spark, folder, rows_per_file):
    target = os.path.join(folder, "stream_items.parquet")
    os.makedirs(target, exist_ok=True)
    names = ["event_id", "stream", "batch_id", "sent_at", "arrived_at", "item"]
    schema = pa.schema([("event_id", pa.int64()), ("stream", pa.string()), ("batch_id", pa.int64()),
                        ("sent_at", pa.timestamp("us", tz="UTC")), ("arrived_at", pa.timestamp("us", tz="UTC")),
                        ("item", pa.int64())])
    for rows in rows_per_file:
        cols = {n: [r[i] for r in rows] for i, n in enumerate(names)}
        for n in ("sent_at", "arrived_at"):
            cols[n] = [t.replace(tzinfo=datetime.timezone.utc) for t in cols[n]]
        path = os.path.join(target, f"part-{uuid.uuid4().hex}.parquet")
        pq.write_table(pa.table(cols, schema=schema), path)
        # Files are picked up in modification-time order: make that the landing order.
        _write_batches.clock += 10
        os.utime(path, (_write_batches.clock, _write_batches.clock))


_write_batches.clock = 1_000_000


def _source(spark, folder):
    return read_stream_table(spark, folder, "stream_items", max_files_per_trigger=1)


def test_monitor_resumes_without_double_counting(spark, scratch):
    base = os.path.join(scratch, f"monitor-{uuid.uuid4().hex}")
    rows = item_rows(BATCHES)
    by_batch = [[r for r in rows if r[2] == b] for b in range(4)]
    spec = S.SketchSpec(ROWS, 3)
    _write_batches(spark, base, by_batch[:2])
    state = os.path.join(base, "state")
    first = Monitor(spark, state, spec, 1, 5, 10, 10)
    first.run(_source(spark, base).select("event_id", "stream", "batch_id", "item"))
    # Fold the epochs so far; the next run reads the compaction plus its own epochs.
    assert first.compact() is not None
    # A redelivered copy of batch 1 lands with the remaining batches.
    _write_batches(spark, base, [by_batch[1], by_batch[2], by_batch[3]])
    monitor = Monitor(spark, state, spec, 1, 5, 10, 10)
    monitor.run(_source(spark, base).select("event_id", "stream", "batch_id", "item"), compact_every=1)
    report, top = monitor.report()
    r = report.collect()[0]
    assert (r["n_batches"], r["n_items"], r["n_distinct"], r["n_in_interval"]) == (3, 13, 8, 10)
    assert r["f2_est"] == 30
    assert [t["item"] for t in top.orderBy("rank").collect()] == [3, 2, 1, 5, 4]
    with pytest.raises(ValueError):
        Monitor(spark, state, S.SketchSpec(ROWS[:2], 3)).run(_source(spark, base))


def test_running_queries_resume_and_match_batch(spark, scratch):
    base = os.path.join(scratch, f"running-{uuid.uuid4().hex}")
    rows = item_rows(BATCHES) + item_rows([[7, 7, None, 3]], stream="t", first_event=100)
    by_batch = [[r for r in rows if r[2] == b] for b in range(4)]
    _write_batches(spark, base, by_batch[:2])
    state = {name: os.path.join(base, name) for name in ("len", "freq", "sketch", "distinct", "win")}
    spec = S.SketchSpec(ROWS, 3)

    def run():
        src = _source(spark, base)
        return (R.keep_stream_length(src, state["len"]), R.keep_item_frequencies(src, state["freq"], 1, 5),
                R.keep_count_sketch(src, state["sketch"], spec, 1, 5), R.keep_distinct_items(src, state["distinct"]),
                R.keep_windowed_counts(src, state["win"]))

    run()
    _write_batches(spark, base, [by_batch[1], by_batch[2], by_batch[3]])
    length, freq, sketch, distinct, windows = run()
    items = items_df(spark, rows)
    assert sorted(map(tuple, length.collect())) == sorted(map(tuple, I.stream_length(items).collect()))
    assert sorted(map(tuple, freq.collect())) == sorted(map(tuple, I.item_frequencies(items, 1, 5).collect()))
    want = S.sketch_cells(I.item_frequencies(items, 1, 5), spec)
    assert sorted(map(tuple, sketch.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, distinct.collect())) == sorted(map(tuple, I.distinct_items(items).collect()))
    assert windows.agg(F.sum("n_items")).collect()[0][0] == I.present(items).count()
    with pytest.raises(ValueError):
        R.keep_count_sketch(_source(spark, base), state["sketch"], S.SketchSpec(ROWS, 4), 1, 5)


def test_monitor_on_raw_text_lines(spark, scratch):
    from trisketch.sources.lines import read_item_stream

    base = os.path.join(scratch, f"lines-{uuid.uuid4().hex}")
    src = os.path.join(base, "in")
    os.makedirs(src)
    # Made-up received lines, one file per micro-batch, one bad line among them.
    files = [["1", " 2", "2", "9"], ["3", "3\r", "+3", "0", "2", "abc"], ["4", "5", "3", "-1"], ["1", "1", "1"]]
    for i, lines in enumerate(files):
        path = os.path.join(src, f"batch-{i}.txt")
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
    monitor = Monitor(spark, os.path.join(base, "state"), S.SketchSpec(ROWS, 3), 1, 5, 10, 10)
    monitor.run(read_item_stream(spark, "text", src, maxFilesPerTrigger="1"), stream_name="s")
    report, top = monitor.report()
    r = report.collect()[0]
    assert (r["n_batches"], r["n_items"], r["n_distinct"], r["f2"], r["f2_est"]) == (3, 13, 8, 28.0, 30.0)
    assert [x["line"] for x in monitor.rejected().collect()] == ["abc"]


def test_interval_keys_cover_the_interval_in_chunks(spark):
    groups = spark.createDataFrame([("a",), ("b",)], "stream string")
    keys = I.interval_keys(groups, -5, 20, chunk=4)
    got = sorted((r["stream"], r["item"]) for r in keys.collect())
    assert got == sorted((s, x) for s in ("a", "b") for x in range(-5, 21))
    assert I.interval_keys(groups, 3, 2).count() == 0
    assert I.interval_keys(groups, 7, 7).count() == 2


def test_bounded_dedup_matches_exact_on_ordered_arrivals(spark, scratch):
    base = os.path.join(scratch, f"bounded-{uuid.uuid4().hex}")
    rows = item_rows(BATCHES)
    by_batch = [[r for r in rows if r[2] == b] for b in range(4)]
    # Each batch lands with a copy of itself: copies share every column, arrival time included.
    _write_batches(spark, base, [b + b for b in by_batch])
    src = _source(spark, base)
    got = R.keep_stream_length(src, os.path.join(base, "len"), dedup_delay="1 hour").collect()
    assert [(r["stream"], r["n_items"]) for r in got] == [("s", 16)]
    spec = S.SketchSpec(ROWS, 3)
    cells = R.keep_count_sketch(src, os.path.join(base, "sketch"), spec, 1, 5, dedup_delay="1 hour")
    want = S.sketch_cells(I.item_frequencies(items_df(spark, rows), 1, 5), spec)
    assert sorted(map(tuple, cells.collect())) == sorted(map(tuple, want.collect()))
    monitor = Monitor(spark, os.path.join(base, "monitor"), spec, 1, 5, 10, 10)
    monitor.run(src, dedup_delay="1 hour")
    r = monitor.report()[0].collect()[0]
    assert (r["n_batches"], r["n_items"], r["f2_est"]) == (3, 13, 30.0)


def test_monitor_report_ignores_landing_order(spark, scratch):
    base = os.path.join(scratch, f"order-{uuid.uuid4().hex}")
    rows = item_rows(BATCHES)
    by_batch = [[r for r in rows if r[2] == b] for b in range(4)]
    # Batch 3 lands before batch 2: it reaches the threshold first but must not be admitted.
    _write_batches(spark, base, [by_batch[0], by_batch[1], by_batch[3], by_batch[2]])
    monitor = Monitor(spark, os.path.join(base, "state"), S.SketchSpec(ROWS, 3), 1, 5, 10, 10)
    monitor.run(_source(spark, base).select("event_id", "stream", "batch_id", "item"))
    r = monitor.report()[0].collect()[0]
    assert (r["n_batches"], r["n_items"], r["n_distinct"], r["n_in_interval"]) == (3, 13, 8, 10)


def test_monitor_restarted_past_the_threshold_still_reads_late_batches(spark, scratch):
    base = os.path.join(scratch, f"late-{uuid.uuid4().hex}")
    rows = item_rows(BATCHES)
    by_batch = [[r for r in rows if r[2] == b] for b in range(4)]
    _write_batches(spark, base, [by_batch[0], by_batch[1], by_batch[3]])
    for late in ([], [by_batch[2]]):
        _write_batches(spark, base, late)
        monitor = Monitor(spark, os.path.join(base, "state"), S.SketchSpec(ROWS, 3), 1, 5, 10, 10)
        monitor.run(_source(spark, base).select("event_id", "stream", "batch_id", "item"))
    r = monitor.report()[0].collect()[0]
    assert (r["n_batches"], r["n_items"], r["f2"]) == (3, 13, 28.0)


def test_live_monitor_waits_for_every_expected_stream(spark, scratch):
    base = os.path.join(scratch, f"live-{uuid.uuid4().hex}")
    first, second = item_rows(BATCHES), item_rows(BATCHES, "t", 100)
    _write_batches(spark, base, [first, [r for r in second if r[2] < 2], [r for r in second if r[2] >= 2]])
    monitor = Monitor(spark, os.path.join(base, "state"), S.SketchSpec(ROWS, 3), 1, 5, 10, 10)
    monitor.run(_source(spark, base).select("event_id", "stream", "batch_id", "item"),
                processing_time="0 seconds", timeout=120, expected_streams=["s", "t"])
    assert {(r["stream"], r["n_batches"], r["n_items"]) for r in monitor.report()[0].collect()} == {("s", 3, 13), ("t", 3, 13)}


def test_sketches_of_a_micro_batch_move_items_not_cells(spark, scratch, monkeypatch):
    made, cells = [], S.sketch_cells
    monkeypatch.setattr(S, "sketch_cells", lambda *args, **named: made.append(cells(*args, **named)) or made[-1])
    monitor = Monitor(spark, os.path.join(scratch, uuid.uuid4().hex), S.SketchSpec(ROWS, 3), 1, 5, 2)
    monitor._process(items_df(spark, item_rows(BATCHES)), 0, False, None)
    plan = made[0]._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(stream" in plan and "sketch_row" not in "".join(x for x in plan.splitlines() if "hashpartitioning" in x)
