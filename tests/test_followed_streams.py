"""Leaderboards and bursts: equal to SQL over the whole table, also when the stream stops and goes on."""

from __future__ import annotations

import datetime
import os
import random
import tempfile

import pytest

from tests.compare import assert_same
from trisketch.plans.graph_jobs import count_triangles
from trisketch.sources.tables import read_table
from trisketch.streaming.bursts import BURST_TRIANGLES_SQL, BurstWatch, burst_triangles
from trisketch.streaming.trending import TRENDING_ITEMS_SQL, Leaderboard, trending_items

JOBS = {"stream_items": (trending_items, TRENDING_ITEMS_SQL), "graph_edges": (burst_triangles, BURST_TRIANGLES_SQL)}
START = datetime.datetime(2024, 3, 1)


@pytest.mark.parametrize("table", JOBS)
def test_stop_and_restart(spark, data_root, scratch, table):
    job, sql = JOBS[table]
    folder, odd = tempfile.mkdtemp(dir=scratch), f"{data_root}/odd"
    state, rows = f"{folder}/state", read_table(spark, odd, table)
    for part in range(2):
        rows.where(f"pmod(hash(*), 2) = {part}").write.mode("append").parquet(f"{folder}/{table}.parquet")
        found = job(spark, folder, state)
    assert_same(found, odd, sql)
    assert_same(job(spark, folder, state), odd, sql)


@pytest.mark.parametrize("table", JOBS)
def test_generated_tables(spark, mid_dir, table):
    job, sql = JOBS[table]
    assert_same(job(spark, mid_dir), mid_dir, sql)


def test_an_unlimited_span_finds_every_triangle(spark, small_dir):
    found = burst_triangles(spark, small_dir, span_seconds=10 ** 9).groupBy("graph").count()
    assert dict(found.collect()) == {g: n for g, n in count_triangles(spark, small_dir).collect() if n}


def test_forgotten_edges_do_not_take_bursts_along(spark, scratch):
    folder, pick = tempfile.mkdtemp(dir=scratch), random.Random(2)
    ends = [pick.sample(range(12), 2) for _ in range(400)]
    # An edge every five minutes, each file a stretch of time.
    rows = [(k, "g", *e, START + datetime.timedelta(minutes=5 * k)) for k, e in enumerate(ends)]
    schema = "edge_id long, graph string, u long, v long, added_at timestamp"
    path, watch = f"{folder}/graph_edges.parquet", BurstWatch(spark, f"{folder}/state", forget="1 hour")
    for k in range(0, len(rows), 100):
        spark.createDataFrame(rows[k:k + 100], schema).coalesce(1).write.mode("append").parquet(path)
        watch.run(spark.readStream.schema(schema).parquet(path), None)
    left = watch.state(watch.last_batch(), "dedupe").count()
    assert left < 200
    os.makedirs(f"{folder}/whole")
    spark.createDataFrame(rows, schema).toPandas().to_parquet(f"{folder}/whole/graph_edges.parquet")
    assert_same(watch.bursts(), f"{folder}/whole", BURST_TRIANGLES_SQL)


def test_leaderboard_counts_only_items_that_can_rank(spark, scratch, monkeypatch):
    """A few frequent items among many rare ones, with a window in which hardly anything happens."""
    folder, pick, wanted = tempfile.mkdtemp(dir=scratch), random.Random(4), []
    rows = [(k, "s", 0, at := START + datetime.timedelta(minutes=pick.uniform(0, 600)), at,
             pick.choice([pick.randrange(12), pick.randrange(10 ** 9)])) for k in range(8000)]
    rows += [(k, "s", 1, at := START + datetime.timedelta(days=2, minutes=k % 7), at, k % 3) for k in range(9000, 9005)]
    schema = "event_id long, stream string, batch_id long, sent_at timestamp, arrived_at timestamp, item long"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/stream_items.parquet")
    count = Leaderboard._in_windows
    monkeypatch.setattr(Leaderboard, "_in_windows", lambda board, counts, items: wanted.append(items.count()) or count(board, counts, items))
    found = trending_items(spark, folder)
    spark.createDataFrame(rows, schema).toPandas().to_parquet(f"{folder}/whole.parquet")
    os.makedirs(f"{folder}/whole")
    os.rename(f"{folder}/whole.parquet", f"{folder}/whole/stream_items.parquet")
    assert_same(found, f"{folder}/whole", TRENDING_ITEMS_SQL)
    # The ranking is made once, and most of the 4000 rare items are never spread over the windows that hold them.
    assert len(wanted) == 2 and wanted[1] < 2500
