"""Exact statistics of item streams held as tables.

An item table has columns ``event_id, stream, batch_id, item`` (and possibly timestamps).  A
delivery may be repeated: rows sharing an ``event_id`` are copies and count once.  Rows with a
null item are not items.  The watched interval ``[left, right]`` is inclusive; length, threshold
and the distinct set see every item, frequencies and the sketch only the interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.operators.prefix import exclusive_prefix
from trisketch.operators.skew import DEFAULT_MAX_HOT, find_hot_keys, salted_join
from trisketch.storage import materialize

THRESHOLD = 10_000_000
LEFT = 1
RIGHT = 8000


def delivered(items: DataFrame) -> DataFrame:
    """One row per ``event_id``: copies are equal in every column, so they collapse by hash, without a sort.

    Select the columns needed first; unused ones cannot be pruned through this.
    """
    return items.distinct()


def present(items: DataFrame) -> DataFrame:
    """Items proper: non-null item values, one row per ``event_id``."""
    return delivered(items.where(F.col("item").isNotNull()))


def streams(items: DataFrame) -> DataFrame:
    """Every stream name present in the table, whatever its items."""
    return items.select("stream").distinct()


def stream_length(items: DataFrame) -> DataFrame:
    """Per stream, the number of items (0 when all its rows have null items)."""
    rows = delivered(items.select("event_id", "stream", "item"))
    return rows.groupBy("stream").agg(F.count("item").alias("n_items"))


def batch_item_counts(items: DataFrame) -> DataFrame:
    """Per stream and batch holding an item, its number of items."""
    rows = present(items.select("event_id", "stream", "batch_id", "item"))
    return rows.groupBy("stream", "batch_id").agg(F.count("*").alias("n_items"))


def distinct_items(items: DataFrame) -> DataFrame:
    """Per stream, each distinct item value once (copies need no special care here)."""
    return items.where(F.col("item").isNotNull()).select("stream", "item").distinct()


def distinct_item_count(items: DataFrame) -> DataFrame:
    """Per stream, the exact number of distinct item values (0 when none)."""
    counts = distinct_items(items).groupBy("stream").agg(F.count("*").alias("n_distinct"))
    return (streams(items).join(counts, "stream", "left")
            .select("stream", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def approx_distinct_items(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per stream, a HyperLogLog++ distinct count with relative standard deviation ``rsd``.

    Memory per stream is fixed by ``rsd``; copies do not change the sketch.
    """
    return items.groupBy("stream").agg(F.approx_count_distinct("item", rsd).cast("bigint").alias("approx_distinct"))


def in_interval(items: DataFrame, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    """Items with ``left <= item <= right`` (none when ``left > right``), one per ``event_id``.

    Copies of an event are equal in every column, so the interval filter runs before the
    de-duplication: it reaches the parquet scan and only interval rows are shuffled.
    """
    return delivered(items.where(F.col("item").isNotNull() & F.col("item").between(left, right)))


def item_frequencies(items: DataFrame, left: int = LEFT, right: int = RIGHT,
                     by: Sequence[str] = ("stream",)) -> DataFrame:
    """Per group and interval item, its frequency."""
    by = list(by)
    rows = items.select("event_id", *by, "item")
    return in_interval(rows, left, right).groupBy(*by, "item").agg(F.count("*").alias("freq"))


def interval_totals(freqs: DataFrame, groups: DataFrame, by: Sequence[str] = ("stream",)) -> DataFrame:
    """Per group: interval items and distinct interval items, 0 when none."""
    by = list(by)
    tot = freqs.groupBy(*by).agg(F.sum("freq").alias("n_in_interval"), F.count("*").alias("n_distinct_interval"))
    return (groups.join(tot, by, "left")
            .select(*by, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                           for c in ("n_in_interval", "n_distinct_interval")]))


def exact_f2(freqs: DataFrame, groups: DataFrame, by: Sequence[str] = ("stream",)) -> DataFrame:
    """Per group: ``n_in_interval``, ``f2 = sum freq^2`` (exact in decimal, returned as a double)
    and ``f2_norm = f2 / n_in_interval^2`` (null when the interval is empty)."""
    by = list(by)
    sq = F.col("freq").cast("decimal(38,0)") * F.col("freq").cast("decimal(38,0)")
    tot = freqs.groupBy(*by).agg(F.sum("freq").alias("n"), F.sum(sq).alias("f2"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (groups.join(tot, by, "left")
            .select(*by, n.alias("n_in_interval"), F.coalesce(F.col("f2").cast("double"), F.lit(0.0)).alias("f2"))
            .withColumn("f2_norm", normalized("f2", "n_in_interval")))


def normalized(value: str, count: str) -> F.Column:
    """``value / count^2`` as a double, null when ``count`` is 0."""
    c = F.col(count).cast("double")
    return F.when(F.col(count) > 0, F.col(value) / (c * c))


def batch_ledger(items: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per stream and batch: its size, the items of earlier batches and whether it is admitted.

    Every batch with a row is listed, even when all its items are null (size 0).  A batch is
    admitted while the items before it number fewer than ``threshold``; the batch that reaches
    the threshold is admitted whole.
    """
    return _ledger(delivered(items.select("event_id", "stream", "batch_id", "item")), threshold)


def _ledger(events: DataFrame, threshold: int) -> DataFrame:
    # The running total reads the sizes twice.
    sizes = materialize(events.groupBy("stream", "batch_id").agg(F.count("item").alias("batch_size")))
    with_before = exclusive_prefix(sizes, ["stream"], "batch_id", "batch_size", "items_before", "sum")
    return with_before.select("stream", "batch_id", "batch_size",
                              F.col("items_before").cast("bigint").alias("items_before"),
                              (F.col("items_before") < F.lit(threshold)).alias("admitted"))


def admit_batches(items: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Items of admitted batches, one per ``event_id``.

    Items are de-duplicated once and stored; the ledger and the result read them there.  The admitted
    batches of a stream are those up to a last one, so the items need only that one number per stream.
    """
    events = materialize(delivered(items.select("event_id", "stream", "batch_id", "item")))
    last = materialize(_ledger(events, threshold).where("admitted")
                       .groupBy("stream").agg(F.max("batch_id").alias("last_batch")))
    if last.count() <= DEFAULT_MAX_HOT:
        last = F.broadcast(last)
    return (events.where(F.col("item").isNotNull()).join(last, "stream").where("batch_id <= last_batch")
            .select("event_id", "stream", "batch_id", "item"))


def late_item_rows(items: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Items sent before the watermark of their batch.

    The watermark of batch ``b`` of a stream is the latest ``sent_at`` of its items in earlier
    batches minus the delay (null for the first batch), so items of one batch never make each
    other late.
    """
    items = present(items)
    latest = materialize(items.groupBy("stream", "batch_id")
                         .agg(F.max("sent_at").alias("latest"), F.count("*").alias("n")))
    with_mark = exclusive_prefix(latest, ["stream"], "batch_id", "latest", "seen", "max")
    marks = with_mark.select("stream", "batch_id",
                             (F.col("seen") - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("watermark"))
    hot = find_hot_keys(latest, ["stream", "batch_id"], "n")
    return (salted_join(items, marks, ["stream", "batch_id"], hot, ["event_id"])
            .where(F.col("sent_at") < F.col("watermark"))
            .select("event_id", "stream", "batch_id", "sent_at", "watermark"))


def ranked(df: DataFrame, by: Sequence[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows per group in ``order``, with ``rank`` 1..k.

    Spark keeps only the best ``k`` rows per group within each task before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def interval_keys(groups: DataFrame, left: int, right: int, chunk: int = 1 << 16,
                  by: Sequence[str] = ("stream",)) -> DataFrame:
    """Every integer of ``[left, right]`` for every group, as ``(*by, item)``.

    The interval is cut into chunks of ``chunk`` values; chunks are spread over tasks before each
    is expanded, so a wide interval never becomes one array in one task.
    """
    by = list(by)
    if left > right:
        return groups.select(*by, F.lit(None).cast("bigint").alias("item")).where(F.lit(False))
    n_chunks = (right - left) // chunk + 1
    starts = groups.select(*by, F.explode(F.sequence(F.lit(left).cast("bigint"), F.lit(right).cast("bigint"),
                                                     F.lit(chunk).cast("bigint"))).alias("_start"))
    if n_chunks > 1:
        starts = starts.repartition(*by, "_start")
    end = F.least(F.col("_start") + F.lit(chunk - 1), F.lit(right).cast("bigint"))
    return starts.select(*by, F.explode(F.sequence("_start", end)).alias("item"))
