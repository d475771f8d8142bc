"""A leaderboard of each stream's most frequent items in a sliding window of send time.

Spark's state holds the events seen, so that copies count once. Each micro-batch adds its counts per stream, step of
the window and item to a table. A window's counts are the sums over its steps, so an item is counted once
however many windows hold it, and a late one changes all of them.

Only few items can be among the first of a window. Time is cut into blocks as long as a window, so a window lies in two
neighbouring ones. The first items of both blocks are counted in it exactly; the ``k``-th of them sets a bound, and an item
that stays below half of it in both blocks cannot rank. All others are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trisketch.functions.hashing import check_positive
from trisketch.operators.items import ranked
from trisketch.plans.stream_jobs import TOP_K
from trisketch.sources.tables import read_stream_table
from trisketch.storage import fresh_folder, materialize
from trisketch.streaming.epochs import EpochTables
from trisketch.streaming.followed import FollowedState
from trisketch.streaming.running import deduplicated

TRENDING_ITEMS_SQL = """WITH items AS (SELECT DISTINCT event_id, stream, sent_at, item FROM stream_items WHERE item IS NOT NULL),
f AS (SELECT stream, time_bucket(INTERVAL 5 MINUTE, sent_at) - s * INTERVAL 5 MINUTE AS window_start, item, count(*) AS freq
      FROM items, range(12) r(s) GROUP BY ALL),
t AS (SELECT stream, window_start, CAST(row_number() OVER (PARTITION BY stream, window_start ORDER BY freq DESC, item) AS INTEGER) AS rank,
      item, freq FROM f QUALIFY rank <= 10)
SELECT t.*, p.rank AS prev_rank FROM t LEFT JOIN t p
ON p.stream = t.stream AND p.item = t.item AND p.window_start = t.window_start - INTERVAL 5 MINUTE"""


COUNTS = "stream string, step long, item long, n long"
# Micro-batches after which their tables of counts are folded into one.
COMPACT_EVERY = 500


class Leaderboard(FollowedState):
    """The ``k`` most frequent items of every window of ``steps`` steps of ``minutes`` minutes."""

    def __init__(self, spark: SparkSession, state_dir: str, k: int = TOP_K, minutes: int = 5, steps: int = 12):
        check_positive(k=k, minutes=minutes, steps=steps)
        super().__init__(spark, state_dir, f"events-{minutes}")
        self.k, self.seconds, self.steps = k, 60 * minutes, steps
        self.tables = EpochTables(spark, f"{self.state_dir}/counts-{minutes}")
        self._latest: tuple[int, DataFrame] | None = None

    def _start(self, rows: DataFrame, trigger: dict) -> list[StreamingQuery]:
        items = deduplicated(rows.where("item is not null").select("event_id", "stream", "item", "sent_at"))
        return [items.writeStream.foreachBatch(self._count).trigger(**trigger)
                .option("checkpointLocation", self.checkpoint).start()]

    def _count(self, items: DataFrame, batch: int) -> None:
        if self.tables.is_committed(batch):
            return
        if batch and batch % COMPACT_EVERY == 0:
            self.tables.compact({"counts": COUNTS})
        writer = self.tables.begin(batch)
        writer.write("counts", items.groupBy("stream", F.floor(F.unix_seconds("sent_at") / self.seconds).alias("step"), "item")
                     .agg(F.count("*").alias("n")))
        writer.commit()

    def _in_windows(self, counts: DataFrame, wanted: DataFrame) -> DataFrame:
        """The counts of ``wanted`` items (name, block, item) in every window that starts in their block."""
        first, last = F.greatest(F.col("step") - self.steps + 1, F.col("block") * self.steps), F.least(
            F.col("step"), (F.col("block") + 1) * self.steps - 1)
        return (counts.withColumn("block", F.explode(F.array(F.col("block") - 1, "block"))).where(first <= last)
                .join(wanted, ["name", "block", "item"], "left_semi")
                .select("name", "block", "item", "n", F.explode(F.sequence(first, last)).alias("start"))
                .groupBy("name", "block", "start", "item").agg(F.sum("n").alias("freq")))

    def _top(self, counts: DataFrame) -> DataFrame:
        """The first ``k`` items of every window of ``counts`` (name, step, item, n)."""
        order = [F.desc("freq"), F.asc("item")]
        counts = counts.withColumn("block", F.floor(F.col("step") / self.steps))
        blocks = materialize(counts.groupBy("name", "block", "item").agg(F.sum("n").alias("freq")))
        # A window that starts in one block ends there or in the next.
        starts = F.explode(F.array(F.col("block") - 1, "block")).alias("block")
        first = materialize(ranked(blocks, ["name", "block"], order, self.k).select("name", "item", starts).distinct())
        last = ranked(self._in_windows(counts, first), ["name", "start"], order, self.k).where(F.col("rank") == self.k)
        # Where a window has fewer items than that, any item can rank.
        bounds = materialize(last.groupBy("name", "block").agg(F.min("freq").alias("least"), F.count("*").alias("windows"))
                             .where(F.col("windows") == self.steps).drop("windows"))
        able = materialize(blocks.select("name", "item", "freq", starts).join(bounds, ["name", "block"], "left")
                           .where("least is null or 2 * freq >= least").select("name", "block", "item").distinct())
        return ranked(self._in_windows(counts, able), ["name", "start"], order, self.k)

    def ranking(self, batch: int | None = None) -> DataFrame:
        """The leaderboard of every window after ``batch``, by default the last, with each item's rank one step before."""
        batch = self.last_batch() if batch is None else batch
        if batch < 0:
            return self.spark.createDataFrame([], "stream string, window_start timestamp, rank int, item long, freq long, prev_rank int")
        if self._latest is None or self._latest[0] != batch:
            # As a struct, a missing stream name equals another in joins too.
            counts = (self.tables.read("counts", COUNTS).where((F.col("epoch") <= batch) & F.col("step").isNotNull())
                      .select(F.struct("stream").alias("name"), "step", "item", "n"))
            top = self._top(counts).select("name.stream", F.col("start").alias("step"), "rank", "item", "freq")
            self._latest = batch, materialize(top)
        top = self._latest[1]
        before = top.select("stream", "item", (F.col("step") + 1).alias("step"), F.col("rank").alias("prev_rank"))
        return (top.join(before, ["stream", "item", "step"], "left")
                .select("stream", F.timestamp_seconds(F.col("step") * self.seconds).alias("window_start"), "rank", "item", "freq",
                        "prev_rank"))

    def publish(self) -> int:
        """Write the current leaderboard to a folder of its micro-batch, late changes included."""
        batch = self.last_batch()
        self.ranking(batch).write.mode("ignore").parquet(f"{self.state_dir}/published/batch={batch}")
        return batch


def trending_items(spark: SparkSession, tables_dir: str, state_dir: str | None = None, k: int = TOP_K, minutes: int = 5,
                   steps: int = 12, interval: str | None = None) -> DataFrame:
    """Per stream and one-hour window, renewed every five minutes, its most frequent items and their previous ranks.

    ``stream_items`` is read as a stream. A later call with the same ``state_dir`` goes on from there.
    """
    board = Leaderboard(spark, state_dir or fresh_folder(spark, "trending_items"), k, minutes, steps)
    board.run(read_stream_table(spark, tables_dir, "stream_items"), interval)
    return board.ranking()
