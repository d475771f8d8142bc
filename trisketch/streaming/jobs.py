"""Continuous jobs over a folder of input tables.

Each job reads its table as a stream with the declared schema, processes all input available now, and
returns the result.  State and output are kept in ``state_dir``: a later call with the same folder goes on
from there and reads only new input.  Without one, a new folder under the session's checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators.items import LEFT, RIGHT
from trisketch.plans.stream_jobs import DEPTH, WIDTH, load_spec
from trisketch.sources.tables import read_stream_table
from trisketch.storage import fresh_folder
from trisketch.streaming import running as R


def running_stream_length(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per stream, the item count kept current by a continuous query."""
    items = read_stream_table(spark, tables_dir, "stream_items")
    return R.keep_stream_length(items, state_dir or fresh_folder(spark, "running_stream_length"))


def running_distinct_items(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per stream, the exact distinct item set kept current by a continuous query."""
    items = read_stream_table(spark, tables_dir, "stream_items")
    return R.keep_distinct_items(items, state_dir or fresh_folder(spark, "running_distinct_items"))


def running_item_frequencies(spark: SparkSession, tables_dir: str, state_dir: str | None = None, left: int = LEFT,
                             right: int = RIGHT) -> DataFrame:
    """Per stream and interval item, the exact frequency kept current by a continuous query."""
    items = read_stream_table(spark, tables_dir, "stream_items")
    return R.keep_item_frequencies(items, state_dir or fresh_folder(spark, "running_item_frequencies"), left, right)


def running_count_sketch(spark: SparkSession, tables_dir: str, state_dir: str | None = None, depth: int = DEPTH,
                         width: int = WIDTH, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    """Per stream, the Count Sketch kept current by a continuous query (touched cells)."""
    spec = load_spec(spark, tables_dir, depth, width)
    items = read_stream_table(spark, tables_dir, "stream_items")
    return R.keep_count_sketch(items, state_dir or fresh_folder(spark, "running_count_sketch"), spec, left, right)


def windowed_item_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per stream and one-minute window of send time: items and distinct items, late ones kept."""
    items = read_stream_table(spark, tables_dir, "stream_items")
    return R.keep_windowed_counts(items, state_dir or fresh_folder(spark, "windowed_item_counts"))
