"""Frequent items of a wide interval, found from a summary of fixed size.

One Count Sketch can estimate any item's frequency, but not name the frequent ones without trying every
value.  Here the interval is cut into ranges of ``FANOUT ** level`` values for each level, and a
sketch per level counts the items in every range.  A range holds at least as many items as its most
frequent value, so the search starts at the whole interval and looks only inside ranges that are
frequent themselves: at most ``FANOUT`` estimates for each of them and level.

The summary is a table of sketch cells with a ``level``.  Summaries of separate batches add up with
``merge_sketches(cells, [*by, "level"])``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import CUBIC_PRIME
from trisketch.operators.sketch import SketchSpec, point_estimates, sketch_cells
from trisketch.storage import materialize

# Ranges of one level that make up a range of the next.
FANOUT = 1024
# A range is searched, and an item returned, from this part of the wanted share on: estimates may be too low.
MARGIN = 0.75


def top_level(left: int, right: int) -> int:
    """The level at which one range covers the whole interval."""
    if not 0 <= right - left < CUBIC_PRIME:
        raise ValueError(f"the interval must hold between 1 and {CUBIC_PRIME} values, got [{left}, {right}]")
    level = 0
    while FANOUT ** level <= right - left:
        level += 1
    return level


def interval_summary(items: DataFrame, spec: SketchSpec, left: int, right: int,
                     by: Sequence[str] = ("stream",)) -> DataFrame:
    """The sketch cells of every level, ``(*by, level, sketch_row, bucket, counter)``, from one row per item."""
    ranges = F.array(*[F.struct(F.lit(level).alias("level"),
                                F.floor((F.col("item") - F.lit(left)) / F.lit(FANOUT ** level)).alias("item"))
                       for level in range(top_level(left, right) + 1)])
    inside = items.where(F.col("item").between(left, right)).select(*by, F.inline(ranges))
    return sketch_cells(inside, spec, [*by, "level"], weight=None)


def frequent_items(summary: DataFrame, spec: SketchSpec, left: int, right: int, share: float,
                   by: Sequence[str] = ("stream",)) -> DataFrame:
    """Items that make up at least ``share`` of the interval's items, as ``(*by, item, est_freq)``.

    Items somewhat below that share may be among them, from about ``MARGIN`` of it on.  A group
    without interval items has no rows.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must lie above 0 and be at most 1, got {share}")
    by, level = list(by), top_level(left, right)
    summary = materialize(summary)

    def estimated(ranges: DataFrame, level: int) -> DataFrame:
        # A few ranges meet a wide sketch: joined to their cells, not sent the whole of it.
        cells = summary.where(F.col("level") == level)
        return point_estimates(ranges.withColumn("level", F.lit(level)), cells, spec, [*by, "level"],
                               max_broadcast_cells=0).drop("level")

    # The whole interval is alone on its level, so its estimate is the exact number of items.
    whole = summary.select(*by).distinct().withColumn("item", F.lit(0).cast("bigint"))
    found = estimated(whole, level).withColumn("least", F.col("est_freq") * share * MARGIN)
    while level:
        level -= 1
        last = F.least(F.col("item") * FANOUT + FANOUT - 1, F.lit((right - left) // FANOUT ** level))
        inner = found.select(*by, "least", F.explode(F.sequence(F.col("item") * FANOUT, last)).alias("item"))
        found = materialize(estimated(inner, level).where("est_freq >= least"))
    return found.select(*by, (F.col("item") + F.lit(left)).alias("item"), "est_freq")
