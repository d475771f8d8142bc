"""Watch one live stream of integers and keep its statistics current for as long as it runs.

The only state is the exact frequency of every item, a streaming count that Spark keeps in its own
checkpoint, so that a restarted query goes on where the last one stopped and counts no line twice. After
each micro-batch the frequencies are read back from that checkpoint, and counts, top items, second moments
and the Count Sketch are derived from them. They are therefore the same however the input was cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trisketch.operators import sketch as S
from trisketch.operators.items import LEFT, RIGHT
from trisketch.plans import stream_jobs as SJ
from trisketch.sources import lines as L
from trisketch.sources.tables import read_stream_table
from trisketch.storage import fresh_folder, materialize
from trisketch.streaming.followed import FollowedState
from trisketch.streaming.running import check_spec

STATISTICS = ("n_items", "n_distinct", "n_in_interval", "n_distinct_interval", "avg_rel_error", "f2", "f2_norm",
              "f2_est", "f2_est_norm")


class LiveStatistics(FollowedState):
    """Statistics of one stream of item lines, with all state in ``state_dir``.

    ``run`` follows the stream, ``statistics`` and ``top_k`` read what has been counted so far, and
    ``published`` lists the row of every micro-batch after which statistics were published.
    """

    def __init__(self, spark: SparkSession, state_dir: str, spec: S.SketchSpec, left: int = LEFT, right: int = RIGHT,
                 k: int = SJ.TOP_K):
        SJ._check_report_params(spec.depth, spec.width, k)
        super().__init__(spark, state_dir, "frequencies")
        self.spec, self.left, self.right, self.k = spec, left, right, k

    def _start(self, lines: DataFrame, trigger: dict) -> list[StreamingQuery]:
        """One query counts the valid lines, the other sets the invalid ones aside."""
        parsed = L.parse_item_lines(lines)
        counts = parsed.where("reason is null").groupBy("item").agg(F.count("*").alias("freq"))
        counting = (counts.writeStream.outputMode("update").format("noop").trigger(**trigger)
                    .option("checkpointLocation", f"{self.state_dir}/frequencies").start())
        rejected = (parsed.where("reason is not null").drop("item").writeStream.format("parquet").trigger(**trigger)
                    .option("checkpointLocation", f"{self.state_dir}/rejected-progress")
                    .option("path", f"{self.state_dir}/rejected").start())
        return [counting, rejected]

    def run(self, rows: DataFrame, interval: str | None = "1 second") -> None:
        """Follow lines (column ``line``) as ``FollowedState.run`` does; state of other hash parameters is refused."""
        check_spec(self.spark, self.state_dir, self.spec.to_json())
        super().run(rows, interval)

    def frequencies(self, batch: int | None = None) -> DataFrame:
        """Every item with its frequency after ``batch``, by default the last one."""
        batch = self.last_batch() if batch is None else batch
        if batch < 0:
            return self.spark.createDataFrame([], "item long, freq long")
        return self.state(batch).select("key.item", F.col("value.count").alias("freq"))

    def _report(self, batch: int | None = None) -> tuple[DataFrame, DataFrame]:
        freqs = materialize(self.frequencies(batch).select(F.lit("live").alias("stream"), "item", "freq"))
        counts = freqs.groupBy("stream").agg(F.sum("freq").alias("n_items"), F.count("*").alias("n_distinct"))
        interval = freqs.where(F.col("item").between(self.left, self.right))
        groups = self.spark.createDataFrame([("live",)], "stream string")
        return SJ.frequency_summary(counts, interval, S.sketch_cells(interval, self.spec), groups, self.spec, self.left,
                                    self.right, self.k)

    def statistics(self) -> DataFrame:
        """One row over all lines counted so far."""
        return self._report()[0].select(*STATISTICS)

    def top_k(self) -> DataFrame:
        """The most frequent interval items so far, with their sketched frequencies."""
        return self._report()[1].drop("stream")

    def publish(self) -> int:
        """Add a row of current statistics to the published ones; returns its micro-batch."""
        batch = self.last_batch()
        row = self._report(batch)[0].select(F.lit(batch).cast("long").alias("batch"), *STATISTICS)
        row.write.mode("append").parquet(f"{self.state_dir}/published")
        return batch

    def published(self) -> DataFrame:
        """The statistics after each micro-batch for which they were published."""
        return self.spark.read.parquet(f"{self.state_dir}/published").dropDuplicates(["batch"])

    def rejected(self) -> DataFrame:
        """The invalid lines, with all their columns and a reason."""
        return self.spark.read.parquet(f"{self.state_dir}/rejected")


LIVE_STREAM_STATISTICS_SQL = SJ.FREQUENCY_REPORT_SQL.replace(SJ._ITEMS, """items AS (
  SELECT line_id AS event_id, 'live' AS stream, CAST(regexp_extract(line, '^[ \\t\\r]*([+-]?[0-9]+)[ \\t\\r]*$', 1) AS BIGINT) AS item
  FROM item_lines WHERE regexp_full_match(line, '^[ \\t\\r]*([+-]?[0-9]+)[ \\t\\r]*$')
  AND try_cast(regexp_extract(line, '^[ \\t\\r]*([+-]?[0-9]+)[ \\t\\r]*$', 1) AS BIGINT) IS NOT NULL),
streams AS (SELECT 'live' AS stream)""")
LIVE_STREAM_STATISTICS_SQL = f"SELECT {', '.join(STATISTICS)} FROM ({LIVE_STREAM_STATISTICS_SQL})"


def live_stream_statistics(spark: SparkSession, tables_dir: str, state_dir: str | None = None, depth: int = SJ.DEPTH,
                           width: int = SJ.WIDTH, left: int = LEFT, right: int = RIGHT, k: int = SJ.TOP_K,
                           interval: str | None = None) -> DataFrame:
    """The statistics of ``item_lines`` read as one live stream of bare integers.

    A later call with the same ``state_dir`` goes on from there. By default all input there is now is read; with an
    ``interval``, such as ``"1 second"``, the stream is followed until its queries are stopped.
    """
    live = LiveStatistics(spark, state_dir or fresh_folder(spark, "live_stream_statistics"),
                          SJ.load_spec(spark, tables_dir, depth, width), left, right, k)
    live.run(read_stream_table(spark, tables_dir, "item_lines").select("line_id", "line"), interval)
    return live.statistics()
