"""Continuous queries that keep exact stream statistics current across micro-batches.

Each query reads a stream of item rows ``(event_id, stream, batch_id, sent_at, arrived_at, item)``
and keeps one piece of state in Spark's state store: the stream length, the distinct item set,
interval frequencies, a Count Sketch, or per-minute counts.  Redelivered rows are dropped by a
streaming de-duplication on ``event_id``, so a copy arriving in a later micro-batch adds nothing.

Results leave the query through ``foreachBatch`` into per-epoch tables with commit marks
(``EpochTables``), so a replayed micro-batch replaces nothing and doubles nothing.  The final
answer is read back from the committed epochs.  Everything lives in ``state_dir``: the query's
checkpoint (offsets and state) and its output.  Running again with the same ``state_dir`` resumes
where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trisketch.operators import sketch as S
from trisketch.operators.items import LEFT, RIGHT
from trisketch.streaming.epochs import EpochTables

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large state (distinct sets, de-duplication keys) in RocksDB unless a provider is set.

    RocksDB then doesn't count its rows, for which it would look up every key once more before each write.
    """
    for name, value in (("providerClass", ROCKSDB), ("rocksdb.trackTotalNumberOfRows", "false")):
        if not spark.conf.get(f"spark.sql.streaming.stateStore.{name}", None):
            spark.conf.set(f"spark.sql.streaming.stateStore.{name}", value)


def changelog_sink(tables: EpochTables, table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each epoch's rows once, then commits the epoch."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        if tables.is_committed(epoch_id):
            return
        writer = tables.begin(epoch_id)
        writer.write(table, batch)
        writer.commit()
    return sink


def start(result: DataFrame, state_dir: str, table: str, output_mode: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``result`` with its checkpoint and changelog under ``state_dir``."""
    tables = EpochTables(result.sparkSession, f"{state_dir}/tables")
    writer = (result.writeStream.outputMode(output_mode)
              .option("checkpointLocation", f"{state_dir}/checkpoint")
              .foreachBatch(changelog_sink(tables, table)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def latest(spark: SparkSession, state_dir: str, table: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The last committed value of every key of an update-mode changelog."""
    keys = list(keys)
    rows = EpochTables(spark, f"{state_dir}/tables").read(table, schema)
    values = [c for c in rows.columns if c not in keys and c != "epoch"]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def deduplicated(items: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop redelivered rows across micro-batches.

    Without ``delay`` the de-duplication is exact and its state holds every ``event_id`` seen.
    With ``delay`` (e.g. ``"10 minutes"``) the state keeps an ``event_id`` only until the
    watermark on ``arrived_at`` passes it: state stays bounded, which suits a live source read in
    arrival order, but a row arriving more than ``delay`` behind the others is dropped as late.
    """
    if delay is None:
        return items.dropDuplicates(["event_id"])
    return items.withWatermark("arrived_at", delay).dropDuplicatesWithinWatermark(["event_id"])


# ---------------------------------------------------------------- the running statistics

def keep_stream_length(items: DataFrame, state_dir: str, dedup_delay: str | None = None) -> DataFrame:
    """Per stream, the number of items so far; returns the final table after all input.
    ``dedup_delay`` bounds the de-duplication state (see ``deduplicated``)."""
    use_rocksdb_state(items.sparkSession)
    counts = deduplicated(items, dedup_delay).groupBy("stream").agg(F.count("item").alias("n_items"))
    run_until_done(start(counts, state_dir, "length", "update"))
    return latest(items.sparkSession, state_dir, "length", "stream string, n_items long", ["stream"])


def keep_distinct_items(items: DataFrame, state_dir: str) -> DataFrame:
    """Per stream, the set of distinct items so far (no eviction)."""
    use_rocksdb_state(items.sparkSession)
    new = items.where(F.col("item").isNotNull()).select("stream", "item").dropDuplicates(["stream", "item"])
    run_until_done(start(new, state_dir, "distinct", "append"))
    rows = EpochTables(items.sparkSession, f"{state_dir}/tables").read("distinct", "stream string, item long")
    return rows.select("stream", "item").distinct()


def keep_item_frequencies(items: DataFrame, state_dir: str, left: int = LEFT, right: int = RIGHT,
                          dedup_delay: str | None = None) -> DataFrame:
    """Per stream and interval item, its exact frequency so far."""
    use_rocksdb_state(items.sparkSession)
    freqs = (deduplicated(items, dedup_delay).where(F.col("item").isNotNull() & F.col("item").between(left, right))
             .groupBy("stream", "item").agg(F.count("*").alias("freq")))
    run_until_done(start(freqs, state_dir, "freq", "update"))
    return latest(items.sparkSession, state_dir, "freq", "stream string, item long, freq long", ["stream", "item"])


def keep_count_sketch(items: DataFrame, state_dir: str, spec: S.SketchSpec,
                      left: int = LEFT, right: int = RIGHT, dedup_delay: str | None = None) -> DataFrame:
    """Per stream, the Count Sketch of the interval items so far; state is one row per cell.

    The spec is stored with the state on the first run, and a later run with a different spec
    is refused: sketches only add up under identical hash parameters.  With ``dedup_delay`` the
    whole state is bounded: cells plus the event ids within the delay.
    """
    spark = items.sparkSession
    use_rocksdb_state(spark)
    check_spec(spark, state_dir, spec.to_json())
    interval = deduplicated(items, dedup_delay).where(F.col("item").isNotNull() & F.col("item").between(left, right))
    cells = (S.cell_updates(interval, spec, weight=None)
             .groupBy("stream", "sketch_row", "bucket").agg(F.sum("delta").alias("counter")))
    run_until_done(start(cells, state_dir, "sketch", "update"))
    return latest(spark, state_dir, "sketch", "stream string, sketch_row int, bucket int, counter long",
                  ["stream", "sketch_row", "bucket"])


def keep_windowed_counts(items: DataFrame, state_dir: str, minutes: int = 1, dedup_delay: str | None = None) -> DataFrame:
    """Per stream and tumbling window of send time: items and distinct items, late ones included.

    State is one counter per (stream, window, item); no watermark is set, so no late item is
    ever dropped.
    """
    use_rocksdb_state(items.sparkSession)
    per_item = (deduplicated(items, dedup_delay).where(F.col("item").isNotNull())
                .groupBy("stream", F.window("sent_at", f"{minutes} minutes").alias("w"), "item")
                .agg(F.count("*").alias("n"))
                .select("stream", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "item", "n"))
    run_until_done(start(per_item, state_dir, "windows", "update"))
    rows = latest(items.sparkSession, state_dir, "windows",
                  "stream string, window_start timestamp, window_end timestamp, item long, n long",
                  ["stream", "window_start", "window_end", "item"])
    return rows.groupBy("stream", "window_start", "window_end").agg(
        F.sum("n").cast("bigint").alias("n_items"), F.count("*").cast("bigint").alias("n_distinct"))


def check_spec(spark: SparkSession, state_dir: str, spec_json: str) -> None:
    """Record ``spec_json`` with new state, or refuse state recorded under another spec."""
    path = f"{state_dir}/spec"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        stored = spark.read.schema("spec string").json(path).collect()
        if not stored or stored[0]["spec"] != spec_json:
            raise ValueError(f"state in {state_dir} was built with other hash parameters; refusing to resume")
        return
    spark.createDataFrame([(spec_json,)], "spec string").coalesce(1).write.mode("errorifexists").json(path)
