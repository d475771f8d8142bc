"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.storage import fresh_folder

# Rows of a few numbers each that every executor can hold: some tens of megabytes.
BROADCAST_ROWS = 1 << 20


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder of the shared checkpoint root and read it from there.

    What follows neither repeats the work nor depends on the executors that did it.
    """
    path = fresh_folder(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, weight: Column | None = None) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has at most ``BROADCAST_ROWS``.

    ``weight`` counts a row's values where rows hold arrays. A longer table is joined by a shuffle.
    """
    rows = table.count() if weight is None else table.agg(F.count("*") + F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table
