"""Running totals over an ordered key without sending a whole partition to one task.

A plain ``Window.partitionBy(stream).orderBy(batch_id)`` puts every batch of a stream into one
task, and one stream may carry a large share of the data.  ``exclusive_prefix`` computes the same
"everything strictly before this row" aggregate in two levels: rows are cut into blocks of the
ordering key, block totals are accumulated per partition key (a small table, one row per block),
and each block is then scanned on its own.  No task holds more than one block of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def exclusive_prefix(df: DataFrame, partition: Sequence[str], order: str, value: str, out: str,
                     how: str = "sum", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add column ``out``: the ``how`` ('sum' or 'max') of ``value`` over rows of the same
    partition whose ``order`` is strictly smaller.  Rows must be unique per (partition, order).

    For 'sum' the result is 0 when no row precedes; for 'max' it is null.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    partition = list(partition)
    agg = F.sum if how == "sum" else F.max
    blk = F.floor(F.col(order) / F.lit(block))
    tagged = df.withColumn("_blk", blk)
    totals = tagged.groupBy(*partition, "_blk").agg(agg(value).alias("_blk_total"))
    before_blocks = Window.partitionBy(*partition).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = totals.select(*partition, "_blk", agg("_blk_total").over(before_blocks).alias("_blk_prefix"))
    before_rows = Window.partitionBy(*partition, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = tagged.withColumn("_in_prefix", agg(value).over(before_rows))
    joined = inner.join(block_prefix, [*partition, "_blk"], "left")
    combined: Column
    if how == "sum":
        combined = F.coalesce("_blk_prefix", F.lit(0)) + F.coalesce("_in_prefix", F.lit(0))
    else:
        combined = F.greatest("_blk_prefix", "_in_prefix")
    return joined.withColumn(out, combined).drop("_blk", "_blk_prefix", "_in_prefix")
