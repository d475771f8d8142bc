"""Frequent items of wide intervals against exact counts of made-up items."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trisketch.functions.hashing import CUBIC_PRIME, HashFamily, draw_hash_rows
from trisketch.operators import dyadic as D
from trisketch.operators.sketch import SketchSpec, merge_sketches
from trisketch.plans.stream_jobs import wide_interval_frequent_items

SPEC = SketchSpec(tuple(draw_hash_rows(5, seed=3)), 16_384, HashFamily("affine_large", CUBIC_PRIME))


def check(found, counts, share):
    """All items above the share, none below half of it, and estimates within 0.2 percent of all items."""
    for stream, freqs in counts.items():
        n = sum(freqs.values())
        assert {x for x, f in freqs.items() if f >= share * n} <= {x for s, x in found if s == stream}
    for (stream, item), estimate in found.items():
        n = sum(counts[stream].values())
        assert counts[stream][item] >= share * n / 2
        assert abs(estimate - counts[stream][item]) <= 0.002 * n


@pytest.mark.parametrize("left,right", [(0, 999_999_999), (-700, 1_000_000), (5, 5), (0, 1024)])
def test_frequent_items_of_an_interval(spark, left, right):
    pick = random.Random(right)
    rows = [("a", pick.randint(left, right)) for _ in range(8000)] + [("a", left)] * 300 + [("a", right)] * 200
    rows += [("b", right)] * 7 + [("outside", left - 1), ("outside", right + 1), ("a", None)]
    items = spark.createDataFrame(rows, "stream string, item long")
    counts = {s: Counter(x for t, x in rows if t == s and x is not None and left <= x <= right) for s in "ab"}
    found = D.frequent_items(D.interval_summary(items, SPEC, left, right), SPEC, left, right, 0.02)
    check({(r.stream, r.item): r.est_freq for r in found.collect()}, counts, 0.02)


def test_summaries_of_batches_add_up(spark):
    items = spark.range(5000).select(F.lit("a").alias("stream"), (F.col("id") * 7919 % 100_003).alias("item"),
                                     (F.col("id") % 3).alias("batch"))
    whole = D.interval_summary(items, SPEC, 0, 99_999)
    parts = merge_sketches(D.interval_summary(items, SPEC, 0, 99_999, ("stream", "batch")), ("stream", "level"))
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


def test_job_on_generated_tables(spark, mid_dir):
    rows = spark.read.parquet(f"{mid_dir}/stream_items.parquet").where("item between 0 and 999999999")
    counts: dict = {}
    for r in rows.select("event_id", "stream", "item").distinct().groupBy("stream", "item").count().collect():
        counts.setdefault(r.stream, Counter())[r.item] = r[2]
    check({(r.stream, r.item): r.est_freq for r in wide_interval_frequent_items(spark, mid_dir).collect()}, counts, 0.01)


def test_refused_parameters(spark):
    with pytest.raises(ValueError):
        D.top_level(0, CUBIC_PRIME)
    with pytest.raises(ValueError):
        D.top_level(3, 2)
    with pytest.raises(ValueError):
        D.frequent_items(spark.createDataFrame([], "stream string"), SPEC, 0, 9, 0)
