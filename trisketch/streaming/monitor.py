"""The stream frequency monitor: read item streams up to a size threshold, keep exact and
sketched state across micro-batches, and report once stopped.

Per micro-batch (epoch) the monitor writes three small tables, each keyed by stream and source
batch: the batch ledger (its size), item counts per value, and the batch's Count Sketch cells.
The ledger rows are written last, then the epoch's commit mark (see ``EpochTables``), so a
replayed epoch never counts twice and a batch split over several epochs adds up correctly.

Admission follows the threshold rule on source batch ids: a batch is admitted whole while the
items of the stream's earlier batches number fewer than the threshold.  It is decided when the
report is built, from the committed ledger in ``batch_id`` order, so the report is the same
however the input was cut into micro-batches and after any stop and restart.  A live source
(processing-time trigger) stops once every stream the caller expects is
past that batch, or at a timeout; a replay of files reads to the end of its input, since its batches may come out of order.  While it runs, the per-epoch tables
are compacted every so many epochs, so a long run does not leave readers thousands of folders.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators import items as I
from trisketch.operators import sketch as S
from trisketch.operators.prefix import exclusive_prefix
from trisketch.plans import stream_jobs as SJ
from trisketch.sources import lines as L
from trisketch.sources.tables import read_stream_table
from trisketch.storage import fresh_folder, materialize, write_table
from trisketch.streaming.epochs import EpochTables
from trisketch.streaming.running import check_spec, deduplicated, use_rocksdb_state

LEDGER_SCHEMA = "stream string, batch_id long, batch_size long"
VALUES_SCHEMA = "stream string, batch_id long, item long, n long"
CELLS_SCHEMA = "stream string, batch_id long, sketch_row int, bucket int, counter long"
REJECTED_SCHEMA = "line_id long, stream string, batch_id long, line string, reason string"


class Monitor:
    """A monitor over one state folder; ``run`` processes input, ``report`` reads the result."""

    def __init__(self, spark: SparkSession, state_dir: str, spec: S.SketchSpec, left: int = I.LEFT,
                 right: int = I.RIGHT, k: int = SJ.TOP_K, threshold: int = I.THRESHOLD):
        SJ._check_report_params(spec.depth, spec.width, k)
        if threshold < 1:
            raise ValueError("threshold must be at least 1")
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.spec, self.left, self.right, self.k, self.threshold = spec, left, right, k, threshold
        self.tables = EpochTables(spark, f"{self.state_dir}/tables")
        self._reached = threading.Event()
        # Per stream: items before its latest batch, the latest batch, and that batch's items.
        self._progress: dict[str, tuple[int, int, int]] = {}
        self._expected: frozenset[str] = frozenset()
        self._compact_every = 500

    # ------------------------------------------------------------ per micro-batch

    def _process(self, batch: DataFrame, epoch_id: int, parse_lines: bool, stream_name: str | None) -> None:
        if self.tables.is_committed(epoch_id):
            return
        if epoch_id > 0 and epoch_id % self._compact_every == 0:
            # Compaction runs here, between micro-batches, never beside one.
            self.compact()
        if stream_name is not None:
            # A raw line source has no stream or batch columns: the micro-batch is the batch.
            batch = batch.select(F.lit(None).cast("long").alias("line_id"), F.lit(stream_name).alias("stream"),
                                 F.lit(epoch_id).cast("long").alias("batch_id"), "line")
        writer = self.tables.begin(epoch_id)
        if parse_lines:
            # Invalid lines keep their batch in the ledger, with a null item that counts for nothing.
            parsed = L.parse_item_lines(batch)
            writer.write("rejected", L.rejected_items(parsed))
            items = parsed
        else:
            items = batch
        items = items.select("stream", "batch_id", "item").persist()
        values = (items.where(F.col("item").isNotNull())
                  .groupBy("stream", "batch_id", "item").agg(F.count("*").alias("n")).persist())
        try:
            writer.write("values", values)
            interval = values.where(F.col("item").between(self.left, self.right))
            # An item makes a cell in every sketch row, so items move to their batch, not cells.
            cells = S.sketch_cells(interval.repartition("stream", "batch_id"), self.spec, by=("stream", "batch_id"), weight="n")
            writer.write("cells", cells)
            ledger = items.groupBy("stream", "batch_id").agg(F.count("item").alias("batch_size"))
            writer.write("ledger", ledger)
            writer.commit()
            if self._expected:
                self._note_progress(ledger)
        finally:
            values.unpersist()
            items.unpersist()

    def _note_progress(self, ledger: DataFrame) -> None:
        """Keep one small row per expected stream current, and note when all are past their last admitted batch.

        A batch may be split over micro-batches, so it only counts as complete once a later one is seen.
        """
        rows = ledger.where(F.col("stream").isin(*self._expected)).groupBy("stream").agg(
            F.sum("batch_size").alias("n"), F.max("batch_id").alias("last"),
            F.max_by("batch_size", "batch_id").alias("size")).collect()
        for row in rows:
            before, last, size = self._progress.get(row["stream"], (0, row["last"], 0))
            if row["last"] > last:
                before, last, size = before + size + row["n"] - row["size"], row["last"], row["size"]
            elif row["last"] == last:
                before, size = before + row["n"] - row["size"], size + row["size"]
            else:
                before += row["n"]
            self._progress[row["stream"]] = (before, last, size)
        if all(self._progress.get(s, (0,))[0] >= self.threshold for s in self._expected):
            self._reached.set()

    def run(self, stream: DataFrame, parse_lines: bool = False, deduplicate: bool = True,
            stream_name: str | None = None, processing_time: str | None = None,
            timeout: float | None = None, dedup_delay: str | None = None, compact_every: int = 500,
            expected_streams: Collection[str] = ()) -> None:
        """Process the stream; a live one until every expected stream is past its last admitted batch.

        ``stream`` holds ``event_id, stream, batch_id, item``, or ``line_id, stream, batch_id,
        line`` with ``parse_lines``, or only ``line`` with ``stream_name`` (a raw text or socket
        source, whose micro-batches become the batches).  Redelivered events are dropped across
        micro-batches by the state store when ``deduplicate`` is set.  Without
        ``processing_time`` all input available now is processed; with it (e.g. ``"1 second"``)
        the query follows a live source until all of ``expected_streams`` have moved past the batch
        that reached the threshold, or ``timeout`` seconds pass; without their names, only the
        timeout ends it.  A restart goes on with whatever input is left.  ``dedup_delay`` bounds the de-duplication state (see ``running.deduplicated``; the
        stream then needs ``arrived_at``).  Every ``compact_every`` epochs the committed
        per-epoch tables are compacted at the start of a micro-batch, so compaction never runs
        beside a write.  The query is stopped from this thread, never from inside a micro-batch.
        """
        if stream_name is not None:
            parse_lines, deduplicate = True, False
        use_rocksdb_state(self.spark)
        check_spec(self.spark, self.state_dir, self.spec.to_json())
        self._progress, self._reached = {}, threading.Event()
        # Only a live source can stop early: it delivers batches in order. A replay of files may
        # deliver them in any order, so it reads all input and admission decides.
        live = processing_time is not None
        self._expected = frozenset([stream_name] if stream_name is not None else expected_streams) if live else frozenset()
        if self._expected:
            self._note_progress(self.ledger())
        if deduplicate and not parse_lines:
            stream = deduplicated(stream, dedup_delay).select("event_id", "stream", "batch_id", "item")
        self._compact_every = compact_every
        writer = (stream.writeStream.option("checkpointLocation", f"{self.state_dir}/checkpoint")
                  .foreachBatch(lambda df, epoch: self._process(df, epoch, parse_lines, stream_name)))
        writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
        query = writer.start()
        deadline = time.monotonic() + timeout if timeout else None
        while query.isActive:
            if self._reached.is_set() or (deadline is not None and time.monotonic() > deadline):
                query.stop()
                break
            query.awaitTermination(1)
        if query.exception() is not None:
            raise RuntimeError(f"monitor query failed: {query.exception()}")

    def compact(self) -> int | None:
        """Fold the committed per-epoch tables into one compaction (see ``EpochTables``)."""
        return self.tables.compact({"ledger": LEDGER_SCHEMA, "values": VALUES_SCHEMA, "cells": CELLS_SCHEMA,
                                    "rejected": REJECTED_SCHEMA})

    # ------------------------------------------------------------ the report

    def ledger(self) -> DataFrame:
        """Per stream and source batch: its size (summed over epochs)."""
        rows = self.tables.read("ledger", LEDGER_SCHEMA)
        return rows.groupBy("stream", "batch_id").agg(F.sum("batch_size").cast("bigint").alias("batch_size"))

    def batch_ledger(self) -> DataFrame:
        """The ledger with the items before each batch and its admission."""
        with_before = exclusive_prefix(self.ledger(), ["stream"], "batch_id", "batch_size", "items_before")
        return with_before.select("stream", "batch_id", "batch_size",
                                  F.col("items_before").cast("bigint").alias("items_before"),
                                  (F.col("items_before") < F.lit(self.threshold)).alias("admitted"))

    def rejected(self) -> DataFrame:
        return self.tables.read("rejected", REJECTED_SCHEMA).drop("epoch")

    def report(self) -> tuple[DataFrame, DataFrame]:
        """The report row per stream (with ``n_batches``) and the top-K table, over admitted batches."""
        # Each piece below feeds several branches of the report, so each is computed once.
        ledger = materialize(self.batch_ledger())
        admitted = ledger.where("admitted").select("stream", "batch_id", "batch_size")
        # The admitted batches of a stream are those up to a last one.
        last = materialize(admitted.groupBy("stream").agg(F.max("batch_id").alias("last_batch")))
        upto = lambda rows: rows.join(last, "stream").where("batch_id <= last_batch").drop("last_batch")
        values = upto(self.tables.read("values", VALUES_SCHEMA))
        cells = upto(self.tables.read("cells", CELLS_SCHEMA))
        groups = ledger.select("stream").distinct()
        per_value = materialize(values.groupBy("stream", "item").agg(F.sum("n").alias("freq")))
        counts = per_value.groupBy("stream").agg(F.sum("freq").alias("n_items"), F.count("*").alias("n_distinct"))
        freqs = per_value.where(F.col("item").between(self.left, self.right))
        report, top = SJ.frequency_summary(counts, freqs, materialize(S.merge_sketches(cells)), groups, self.spec,
                                           self.left, self.right, self.k)
        n_batches = (admitted.where(F.col("batch_size") > 0).groupBy("stream")
                     .agg(F.count("*").alias("n_batches")))
        report = (report.join(n_batches, "stream", "left")
                  .withColumn("n_batches", F.coalesce("n_batches", F.lit(0)).cast("bigint")))
        return report.select("stream", "n_batches", *[c for c in report.columns if c not in ("stream", "n_batches")]), top


    def publish(self) -> tuple[DataFrame, DataFrame]:
        """Write the report and the top-K table to a new folder under the state folder and
        return readers over them (``report`` and ``top_k``)."""
        folder = f"{self.state_dir}/published/{uuid.uuid4().hex}"
        report, top = self.report()
        return write_table(report, f"{folder}/report"), write_table(top, f"{folder}/top_k")


def _monitor(spark: SparkSession, tables_dir: str, name: str, state_dir: str | None = None, *, depth: int = SJ.DEPTH,
             width: int = SJ.WIDTH, left: int = I.LEFT, right: int = I.RIGHT, k: int = SJ.TOP_K,
             threshold: int = I.THRESHOLD) -> Monitor:
    """A monitor over ``state_dir``, which a later call can go on from, or over a new folder."""
    spec = SJ.load_spec(spark, tables_dir, depth, width)
    return Monitor(spark, state_dir or fresh_folder(spark, name), spec, left, right, k, threshold)


def stream_frequency_monitor(spark: SparkSession, tables_dir: str, state_dir: str | None = None, **settings) -> DataFrame:
    """Monitor ``stream_items`` as a stream and return the report row per stream.

    ``settings`` are ``depth``, ``width``, ``left``, ``right``, ``k`` and ``threshold``; this holds for all monitor jobs.
    """
    monitor = _monitor(spark, tables_dir, "stream_frequency_monitor", state_dir, **settings)
    monitor.run(read_stream_table(spark, tables_dir, "stream_items").select("event_id", "stream", "batch_id", "item"))
    return monitor.publish()[0]


def stream_monitor_top_k(spark: SparkSession, tables_dir: str, state_dir: str | None = None, **settings) -> DataFrame:
    """Monitor ``stream_items`` as a stream and return its top-K table."""
    monitor = _monitor(spark, tables_dir, "stream_monitor_top_k", state_dir, **settings)
    monitor.run(read_stream_table(spark, tables_dir, "stream_items").select("event_id", "stream", "batch_id", "item"))
    return monitor.publish()[1]


def stream_monitor_ledger(spark: SparkSession, tables_dir: str, state_dir: str | None = None, **settings) -> DataFrame:
    """Monitor ``stream_items`` as a stream and return the batch ledger it committed: per stream
    and batch, its size, the items before it and whether the threshold admitted it."""
    monitor = _monitor(spark, tables_dir, "stream_monitor_ledger", state_dir, **settings)
    monitor.run(read_stream_table(spark, tables_dir, "stream_items").select("event_id", "stream", "batch_id", "item"))
    return write_table(monitor.batch_ledger(), f"{monitor.state_dir}/published/{uuid.uuid4().hex}/ledger")


def line_stream_monitor(spark: SparkSession, tables_dir: str, state_dir: str | None = None, **settings) -> DataFrame:
    """Monitor raw item lines as a text stream (invalid lines quarantined) and report per stream."""
    monitor = _monitor(spark, tables_dir, "line_stream_monitor", state_dir, **settings)
    monitor.run(read_stream_table(spark, tables_dir, "item_lines"), parse_lines=True)
    return monitor.publish()[0]


def _admitted_sql(items_cte: str, streams_cte: str) -> str:
    """Frequency-report SQL restricted to admitted batches, with ``n_batches``."""
    admitted = f"""{items_cte},
{streams_cte},
bl AS (SELECT stream, batch_id, count(*) AS size FROM raw_items GROUP BY ALL),
bp AS (SELECT stream, batch_id, size, coalesce(sum(size) OVER (PARTITION BY stream ORDER BY batch_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM bl),
items AS (SELECT r.* FROM raw_items r JOIN bp USING (stream, batch_id) WHERE bp.before < 10000000),
nb AS (SELECT stream, count(*) AS n FROM bp WHERE before < 10000000 GROUP BY stream)"""
    base = SJ.FREQUENCY_REPORT_SQL
    rest = base.split("freq AS (", 1)[1]
    sql = "WITH " + admitted + ",\nfreq AS (" + rest
    sql = sql.replace("SELECT cnt.stream, 5 AS depth",
                      "SELECT cnt.stream, CAST(coalesce(nb.n, 0) AS BIGINT) AS n_batches, 5 AS depth")
    return sql + " LEFT JOIN nb USING (stream)"


_RAW_STREAM_ITEMS = ("raw_items AS (SELECT DISTINCT event_id, stream, batch_id, sent_at, item "
                     "FROM stream_items WHERE item IS NOT NULL)")

STREAM_FREQUENCY_MONITOR_SQL = _admitted_sql(_RAW_STREAM_ITEMS, "streams AS (SELECT DISTINCT stream FROM stream_items)")

STREAM_MONITOR_TOP_K_SQL = (STREAM_FREQUENCY_MONITOR_SQL.rsplit("SELECT cnt.stream, CAST", 1)[0] +
                            """SELECT stream, CAST(rank AS INTEGER) AS rank, item, CAST(freq AS BIGINT) AS freq,
  est_freq, rel_error FROM top""")

_VALID_LINES = ("raw_items AS (SELECT line_id AS event_id, stream, batch_id, NULL AS sent_at, "
                "CAST(regexp_extract(line, '^[ \\t\\r]*([+-]?[0-9]+)[ \\t\\r]*$', 1) AS BIGINT) AS item "
                "FROM item_lines WHERE regexp_full_match(line, '^[ \\t\\r]*([+-]?[0-9]+)[ \\t\\r]*$') "
                "AND try_cast(regexp_extract(line, '^[ \\t\\r]*([+-]?[0-9]+)[ \\t\\r]*$', 1) AS BIGINT) IS NOT NULL)")

STREAM_MONITOR_LEDGER_SQL = SJ.STREAM_BATCH_LEDGER_SQL

LINE_STREAM_MONITOR_SQL = _admitted_sql(_VALID_LINES, "streams AS (SELECT DISTINCT stream FROM item_lines)")
