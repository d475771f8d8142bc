"""Bursts: triangles whose three edges were added within a short time of each other, as edges arrive.

The state is every edge with the times at which it was added. Time is cut into slots as long as the span, and
each edge goes into the two windows of two slots that hold its time. Every burst lies whole in one of them, so triangles
are listed per window and older edges never meet newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trisketch.functions.hashing import check_positive
from trisketch.operators.triangles import TriangleJob
from trisketch.sources.tables import read_stream_table
from trisketch.storage import fresh_folder
from trisketch.streaming.followed import FollowedState

BURST_TRIANGLES_SQL = """WITH e AS (SELECT DISTINCT graph, least(u, v) AS lo, greatest(u, v) AS hi, added_at AS t FROM graph_edges WHERE u <> v),
p AS (SELECT a.graph, a.lo AS a, a.hi AS b, b.hi AS c, least(a.t, b.t) AS first, greatest(a.t, b.t) AS last
      FROM e a JOIN e b ON a.graph = b.graph AND a.hi = b.lo AND b.t BETWEEN a.t - INTERVAL 1 HOUR AND a.t + INTERVAL 1 HOUR)
SELECT p.graph, a, b, c, min(greatest(last, t)) AS completed_at FROM p JOIN e ON e.graph = p.graph AND e.lo = a AND e.hi = c
WHERE greatest(last, t) - least(first, t) <= INTERVAL 1 HOUR GROUP BY ALL"""


ROWS = "graph string, a long, b long, c long, completed_at timestamp, batch int"


def burst_triangles_in(edges: DataFrame, span_seconds: int) -> DataFrame:
    """Every triangle ``a < b < c`` with a burst, and ``completed_at``, when its first one was complete.

    ``edges`` has graph, u, v with ``u < v``, and added_at; each row of a repeated edge can take part.
    """
    span = span_seconds * 1_000_000
    slot = F.floor(F.col("t") / span)
    timed = (edges.select("graph", "u", "v", F.unix_micros("added_at").alias("t"))
             .select("*", F.explode(F.array(slot - 1, slot)).alias("window"))
             .groupBy("graph", "window", "u", "v").agg(F.collect_set("t").alias("times")))
    found = TriangleJob(timed, ["graph", "window"], tag="times").listed()
    in_time = lambda times, last: F.exists(times, lambda t: t.between(last - span, last))
    complete = F.filter(F.concat("uv", "uw", "vw"), lambda last: in_time("uv", last) & in_time("uw", last) & in_time("vw", last))
    corners = F.array_sort(F.array("u", "v", "w"))
    return (found.select("graph", *(corners[k].alias(name) for k, name in enumerate("abc")), F.array_min(complete).alias("t"))
            .where("t is not null").groupBy("graph", "a", "b", "c").agg(F.timestamp_micros(F.min("t")).alias("completed_at")))


class BurstWatch(FollowedState):
    """Bursts among the edges of a stream.

    Edges are kept for good, unless ``forget`` names a delay such as ``"2 days"``: an edge that comes later than
    that behind the newest one may be ignored, and older edges leave the state.
    """

    def __init__(self, spark: SparkSession, state_dir: str, span_seconds: int = 3600, forget: str | None = None):
        check_positive(span_seconds=span_seconds)
        super().__init__(spark, state_dir, "edges")
        self.span_seconds, self.forget = span_seconds, forget
        self.results = f"{self.state_dir}/bursts-{span_seconds}"

    def _start(self, rows: DataFrame, trigger: dict) -> list[StreamingQuery]:
        edges = rows.where("u <> v").select("graph", F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"), "added_at")
        if self.forget:
            # An edge that is just in time must still find partners that are a whole span older.
            edges = edges.withWatermark("added_at", f"{self.forget} {self.span_seconds} seconds")
        return [edges.dropDuplicates(["graph", "u", "v", "added_at"]).writeStream.format("noop").trigger(**trigger)
                .option("checkpointLocation", self.checkpoint).start()]

    def _written(self) -> DataFrame:
        """The bursts found after each micro-batch; a row without a graph marks a micro-batch as done."""
        self.spark.createDataFrame([], ROWS).write.mode("append").parquet(self.results)
        return self.spark.read.schema(ROWS).parquet(self.results)

    def publish(self) -> int:
        """Write the bursts known after the last micro-batch.

        Where edges are forgotten, those of every micro-batch since the last call are written, as a later one may
        lack their edges.
        """
        batch = self.last_batch()
        done = self._written().agg(F.max("batch")).first()[0]
        first = (-1 if done is None else done) + 1
        for number in range(first if self.forget else max(first, batch), batch + 1):
            edges = self.state(number, "dedupe").select("key.*")
            mark = self.spark.range(1).select(F.lit(None).cast("string").alias("graph"))
            (burst_triangles_in(edges, self.span_seconds).unionByName(mark, allowMissingColumns=True)
             .withColumn("batch", F.lit(number)).write.mode("append").parquet(self.results))
        return batch

    def bursts(self) -> DataFrame:
        """Every burst's triangle so far, with the time at which its first burst was complete."""
        self.publish()
        return (self._written().where("graph is not null").groupBy("graph", "a", "b", "c")
                .agg(F.min("completed_at").alias("completed_at")))


def burst_triangles(spark: SparkSession, tables_dir: str, state_dir: str | None = None, span_seconds: int = 3600,
                    forget: str | None = None, interval: str | None = None) -> DataFrame:
    """Per graph, the triangles whose three edges were added within an hour, found while ``graph_edges`` streams in.

    A later call with the same ``state_dir`` goes on from there.
    """
    watch = BurstWatch(spark, state_dir or fresh_folder(spark, "burst_triangles"), span_seconds, forget)
    watch.run(read_stream_table(spark, tables_dir, "graph_edges"), interval)
    return watch.bursts()
