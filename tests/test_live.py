"""Live statistics: results against SQL, and a stop and restart in the middle of the input."""

from __future__ import annotations

import os
import tempfile
import threading
import time

import pytest

from tests.compare import assert_same, spark_rows
from trisketch.functions.hashing import draw_hash_rows
from trisketch.operators.sketch import SketchSpec
from trisketch.plans import graph_jobs as GJ
from trisketch.plans import stream_jobs as SJ
from trisketch.streaming import jobs as running
from trisketch.streaming import monitor, triangles
from trisketch.streaming.live import LIVE_STREAM_STATISTICS_SQL, LiveStatistics, live_stream_statistics

SPEC = SketchSpec(tuple(draw_hash_rows(3, seed=2)), 8)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_live_statistics_match_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same(live_stream_statistics(spark, folder), folder, LIVE_STREAM_STATISTICS_SQL)


def _lines(spark, folder):
    reader = spark.readStream.option("maxFilesPerTrigger", 1).text(folder)
    return reader.withColumnRenamed("value", "line")


def test_a_stopped_run_goes_on_without_counting_twice(spark, scratch):
    source, state, whole = (tempfile.mkdtemp(dir=scratch) for _ in range(3))
    for k in range(6):
        with open(os.path.join(source, f"{k}.txt"), "w", encoding="utf-8") as file:
            file.write("".join(f"{n % (k + 3)}\n" for n in range(40)) + " +7\r\nabc\n\n")
    live = LiveStatistics(spark, state, SPEC, 1, 5, 3)
    follower = threading.Thread(target=live.run, args=(_lines(spark, source), "1 second"))
    follower.start()
    deadline = time.monotonic() + 120
    while live.last_batch() < 1 and time.monotonic() < deadline:
        time.sleep(0.1)
    live.stop()
    follower.join()
    seen = live.statistics().first()["n_items"]
    assert 0 < seen <= 6 * 41

    again = LiveStatistics(spark, state, SPEC, 1, 5, 3)
    again.run(_lines(spark, source), interval=None)
    once = LiveStatistics(spark, whole, SPEC, 1, 5, 3)
    once.run(spark.readStream.text(source).withColumnRenamed("value", "line"), interval=None)
    assert spark_rows(again.statistics()) == spark_rows(once.statistics())
    assert again.statistics().first()["n_items"] == 6 * 41
    assert again.rejected().count() == 12
    assert again.published().count() >= 2 and again.top_k().count() == 3
    with pytest.raises(ValueError, match="refusing to resume"):
        LiveStatistics(spark, state, SketchSpec(SPEC.rows, 4), 1, 5, 3).run(_lines(spark, source), interval=None)


def test_no_lines_give_a_row_of_zeros(spark, scratch):
    live = LiveStatistics(spark, tempfile.mkdtemp(dir=scratch), SPEC)
    row = live.statistics().first()
    assert (row.n_items, row.n_in_interval, row.f2, row.f2_norm, row.f2_est_norm) == (0, 0, 0.0, None, None)


def _split_table(spark, folder, name, tables):
    """Two parts of a table under one folder: the second is added by calling the result."""
    table = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    first, second = table.where(table[table.columns[0]] % 2 == 0), table.where(table[table.columns[0]] % 2 != 0)
    path = os.path.join(folder, f"{name}.parquet")
    first.coalesce(1).write.parquet(path)
    spark.read.parquet(os.path.join(tables, "hash_rows.parquet")).write.mode("ignore").parquet(os.path.join(folder, "hash_rows.parquet"))
    return lambda: second.coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("job,name,sql", [
    (running.running_stream_length, "stream_items", SJ.STREAM_LENGTH_SQL),
    (running.running_item_frequencies, "stream_items", SJ.ITEM_FREQUENCIES_SQL),
    (running.running_count_sketch, "stream_items", SJ.RUNNING_COUNT_SKETCH_SQL),
    (monitor.stream_frequency_monitor, "stream_items", monitor.STREAM_FREQUENCY_MONITOR_SQL),
    (triangles.running_triangle_count, "graph_edges", GJ.COUNT_TRIANGLES_SQL),
], ids=lambda x: getattr(x, "__name__", None))
def test_stream_jobs_go_on_from_their_folder(spark, scratch, small_dir, job, name, sql):
    folder, state = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    add_rest = _split_table(spark, folder, name, small_dir)
    job(spark, folder, state_dir=state)
    add_rest()
    assert_same(job(spark, folder, state_dir=state), small_dir, sql)
