"""A stored table of per-batch rows in which single batches can be replaced.

Rows are partitioned by blocks of neighbouring batches.  To replace batches, the blocks that hold them are
written anew and Spark swaps exactly those partitions, so the cost follows the blocks touched, not the
table, and doing the same again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.storage import fresh_folder, materialize

BLOCK_BATCHES = 4096


class BatchTable:
    """Item frequencies ``(stream, batch_id, item, freq)`` by batch, in a new folder of its own.

    Beside them stands one row without an item for every batch that was replaced.  It tells corrected
    batches from others, and keeps a block in place whose last items a correction took away.
    """

    def __init__(self, freqs: DataFrame, block_batches: int = BLOCK_BATCHES):
        self.spark, self.block_batches = freqs.sparkSession, block_batches
        self.path = fresh_folder(self.spark, "batch_table")
        self._write(freqs.withColumn("corrected", F.lit(False)), "errorifexists")

    def _block(self) -> Column:
        return F.floor(F.col("batch_id") / self.block_batches).alias("block")

    def _write(self, rows: DataFrame, mode: str) -> None:
        # Rebalancing gives a block few files, and a crowded one several tasks.
        rows = rows.select("stream", "batch_id", "item", "freq", "corrected", self._block())
        (rows.hint("rebalance", "block").write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy("block").parquet(self.path))

    def _stored(self) -> DataFrame:
        schema = "stream string, batch_id long, item long, freq long, corrected boolean, block long"
        return self.spark.read.schema(schema).parquet(self.path)

    def rows(self) -> DataFrame:
        """The table as it is now; ``corrected`` marks the rows of replaced batches."""
        return self._stored().where("item is not null").drop("block")

    def replace(self, batches: DataFrame, freqs: DataFrame) -> None:
        """Put ``freqs`` in the place of all rows of ``batches`` (stream, batch_id), which may be new.

        A batch for which ``freqs`` has no rows ends up empty.  Rows of other batches in ``freqs`` are ignored.
        """
        batches = materialize(batches.select("stream", "batch_id").distinct())
        blocks = batches.select(self._block()).distinct()
        kept = self._stored().join(blocks, "block", "left_semi").drop("block").join(batches, ["stream", "batch_id"], "left_anti")
        marks = batches.select("*", F.lit(None).cast("long").alias("item"), F.lit(0).cast("long").alias("freq"))
        new = freqs.join(batches, ["stream", "batch_id"], "left_semi").unionByName(marks).withColumn("corrected", F.lit(True))
        # Computed in full before the first partition is swapped, as it reads the same table.
        self._write(materialize(kept.unionByName(new)), "overwrite")
