"""Replacing single batches of a stored table."""

from __future__ import annotations

import glob

from trisketch.operators.batch_table import BatchTable
from trisketch.plans import loader_jobs as J
from tests.compare import assert_same

FREQS = "stream string, batch_id long, item long, freq long"


def files(table):
    return {f for f in glob.glob(f"{table.path}/block=*/*.parquet")}


def test_replaced_batches_leave_others_alone(spark):
    rows = [("a", 1, 5, 2), ("a", 2, 5, 1), ("a", 11, 6, 3), ("b", 11, 6, 4), ("a", 25, 7, 1)]
    table = BatchTable(spark.createDataFrame(rows, FREQS), block_batches=10)
    before = files(table)
    # Batch 25 loses all its items and is alone in its block; batch 31 is new; batch 2 of the new rows isn't named.
    batches = spark.createDataFrame([("a", 11), ("a", 25), ("a", 31), ("a", 31)], "stream string, batch_id long")
    new = spark.createDataFrame([("a", 11, 8, 9), ("a", 31, 1, 1), ("a", 2, 9, 9)], FREQS)
    expected = {("a", 1, 5, 2, False), ("a", 2, 5, 1, False), ("b", 11, 6, 4, False), ("a", 11, 8, 9, True), ("a", 31, 1, 1, True)}
    for _ in range(2):
        table.replace(batches, new)
        found = [tuple(r) for r in table.rows().collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert {f for f in before if "block=0/" in f} == {f for f in files(table) if "block=0/" in f}


def test_corrected_batches_match_sql(spark, mid_dir, data_root):
    for tables in (mid_dir, f"{data_root}/odd"):
        assert_same(J.corrected_batch_frequencies(spark, tables), tables, J.CORRECTED_BATCH_FREQUENCIES_SQL)
