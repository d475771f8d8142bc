"""Per-epoch tables: commit marks, replays and compaction."""

from __future__ import annotations

import os
import uuid

from trisketch.streaming.epochs import EpochTables

SCHEMA = "k string, n long"


def _write(spark, tables, epoch, rows, commit=True):
    writer = tables.begin(epoch)
    writer.write("t", spark.createDataFrame(rows, SCHEMA))
    if commit:
        writer.commit()


def _read(tables):
    return sorted((r["k"], r["n"], r["epoch"]) for r in tables.read("t", SCHEMA).collect())


def test_replays_and_compaction(spark, scratch):
    tables = EpochTables(spark, os.path.join(scratch, f"epochs-{uuid.uuid4().hex}"))
    assert _read(tables) == []
    _write(spark, tables, 0, [("a", 1)])
    _write(spark, tables, 1, [("b", 2)], commit=False)   # a failed attempt
    _write(spark, tables, 1, [("b", 2)])                 # its replay
    _write(spark, tables, 1, [("b", 2)])                 # a second committed replay
    assert _read(tables) == [("a", 1, 0), ("b", 2, 1)]
    assert tables.compact({"t": SCHEMA}) == 1
    _write(spark, tables, 2, [("c", 3)])
    _write(spark, tables, 3, [("d", 4)], commit=False)
    assert _read(tables) == [("a", 1, 0), ("b", 2, 1), ("c", 3, 2)]
    assert tables.compact({"t": SCHEMA}) == 2
    assert tables.compact({"t": SCHEMA}) == 2
    _write(spark, tables, 3, [("d", 4)])
    assert _read(tables) == [("a", 1, 0), ("b", 2, 1), ("c", 3, 2), ("d", 4, 3)]
