"""Item-stream jobs at rest against their reference SQL on the generated tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, sql_rows
from trisketch.plans import stream_jobs as J

CASES = [
    (J.item_change_report, J.ITEM_CHANGE_REPORT_SQL),
    (J.stream_similarity, J.STREAM_SIMILARITY_SQL),
    (J.dedup_redelivered_items, J.DEDUP_REDELIVERED_ITEMS_SQL),
    (J.stream_length, J.STREAM_LENGTH_SQL),
    (J.batch_item_counts, J.BATCH_ITEM_COUNTS_SQL),
    (J.stream_batch_ledger, J.STREAM_BATCH_LEDGER_SQL),
    (J.admit_batches, J.ADMIT_BATCHES_SQL),
    (J.distinct_items, J.DISTINCT_ITEMS_SQL),
    (J.distinct_item_count, J.DISTINCT_ITEM_COUNT_SQL),
    (J.filter_interval, J.FILTER_INTERVAL_SQL),
    (J.item_frequencies, J.ITEM_FREQUENCIES_SQL),
    (J.batch_frequencies, J.BATCH_FREQUENCIES_SQL),
    (J.interval_totals, J.INTERVAL_TOTALS_SQL),
    (J.exact_f2, J.EXACT_F2_SQL),
    (J.late_item_rows, J.LATE_ITEM_ROWS_SQL),
    (J.count_sketch, J.COUNT_SKETCH_SQL),
    (J.batch_sketches, J.BATCH_SKETCHES_SQL),
    (J.merge_sketches, J.MERGE_SKETCHES_SQL),
    (J.estimate_frequencies, J.ESTIMATE_FREQUENCIES_SQL),
    (J.frequency_errors_job, J.FREQUENCY_ERRORS_SQL),
    (J.top_k_items_job, J.TOP_K_ITEMS_SQL),
    (J.top_k_mean_error_job, J.TOP_K_MEAN_ERROR_SQL),
    (J.estimate_f2_job, J.ESTIMATE_F2_SQL),
    (J.f2_estimate_error, J.F2_ESTIMATE_ERROR_SQL),
    (J.frequency_report, J.FREQUENCY_REPORT_SQL),
    (J.sketch_point_queries, J.SKETCH_POINT_QUERIES_SQL),
    (J.sketch_top_k_items, J.SKETCH_TOP_K_ITEMS_SQL),
    (J.sketch_heavy_hitters, J.SKETCH_HEAVY_HITTERS_SQL),
    (J.sketch_accuracy_sweep, J.SKETCH_ACCURACY_SWEEP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:16], ids=[c[0].__name__ for c in CASES[:16]])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_approx_distinct_within_five_percent(spark, mid_dir):
    got = dict(J.approx_distinct_items(spark, mid_dir).collect())
    _, exact = sql_rows(mid_dir, J.DISTINCT_ITEM_COUNT_SQL)
    for stream, n in exact:
        assert abs(got[stream] - n) <= 0.05 * n


def test_sweep_point_equals_report(spark, mid_dir):
    sweep = J.sketch_accuracy_sweep(spark, mid_dir).where((F.col("depth") == 5) & (F.col("width") == 64))
    report = J.frequency_report(spark, mid_dir)
    a = {r["stream"]: (round(r["avg_rel_error"], 9), r["f2_est_norm"]) for r in sweep.collect()}
    b = {r["stream"]: (round(r["avg_rel_error"], 9), r["f2_est_norm"]) for r in report.collect()}
    assert a == b
    assert J.sketch_accuracy_sweep(spark, mid_dir).count() == 9 * len(b)


def test_sweep_matches_each_sketch_built_alone(spark, mid_dir):
    from trisketch.operators import items as I
    from trisketch.operators import sketch as S

    sweep = {(r["stream"], r["depth"], r["width"]): (round(r["avg_rel_error"], 9), r["f2_est_norm"])
             for r in J.sketch_accuracy_sweep(spark, mid_dir, depths=(2, 3), widths=(16, 40)).collect()}
    items = J._items(spark, mid_dir)
    freqs = I.item_frequencies(items)
    groups = I.streams(items)
    totals = I.interval_totals(freqs, groups)
    for d in (2, 3):
        for w in (16, 40):
            spec = J.load_spec(spark, mid_dir, d, w)
            cells = S.sketch_cells(freqs, spec)
            avg = J.top_k_mean_error(J.top_k_items(J.frequency_errors(freqs, cells, spec), 10), groups, 10)
            f2 = J.sketched_f2(cells, groups, spec, totals)
            for r in avg.join(f2, "stream").collect():
                got = sweep[(r["stream"], d, w)]
                assert got[0] == round(r["avg_rel_error"], 9)
                assert got[1] == pytest.approx(r["f2_est_norm"])


def test_estimates_without_broadcast_match(spark, mid_dir):
    from trisketch.operators import sketch as S

    spec = J.load_spec(spark, mid_dir)
    _, freqs = J._interval_freqs(spark, mid_dir, 1, 8000)
    cells = S.sketch_cells(freqs, spec)
    keys = freqs.select("stream", "item")
    small = {(r[0], r[1]): r[2] for r in S.point_estimates(keys, cells, spec).collect()}
    large = {(r[0], r[1]): r[2] for r in S.point_estimates(keys, cells, spec, max_broadcast_cells=0).collect()}
    assert small == large
    rows = list(spec.rows)
    grid = S.grid_cells(freqs, rows, (16, 64))
    a = {tuple(r[:4]): r[4] for r in S.grid_point_estimates(keys, grid, rows, (16, 64), (2, 5))
         .select("stream", "item", "depth", "width", "est_freq").collect()}
    b = {tuple(r[:4]): r[4] for r in S.grid_point_estimates(keys, grid, rows, (16, 64), (2, 5), max_broadcast_cells=0)
         .select("stream", "item", "depth", "width", "est_freq").collect()}
    assert a == b


def test_reports_check_parameters_before_work(spark):
    missing = "/nonexistent/tables"
    for kwargs in ({"depth": 0}, {"width": 0}, {"k": 0}):
        with pytest.raises(ValueError):
            J.frequency_report(spark, missing, **kwargs)
    with pytest.raises(ValueError):
        J.top_k_items_job(spark, missing, k=0)


@pytest.mark.parametrize("job", [J.batch_sketches, J.merge_sketches])
def test_more_items_mean_more_tasks_not_larger_ones(spark, small_dir, monkeypatch, job):
    dealt, cells = [], J.S.sketch_cells
    monkeypatch.setattr(J, "TASK_ITEMS", 300)
    monkeypatch.setattr(J.S, "sketch_cells", lambda freqs, *args, **named: dealt.append(freqs) or cells(freqs, *args, **named))
    job(spark, small_dir)
    per_task = dealt[0].groupBy(F.spark_partition_id()).agg(F.sum("freq").alias("items")).agg(F.count("*"), F.max("items")).first()
    assert per_task[0] > 8 and per_task[1] < 900
