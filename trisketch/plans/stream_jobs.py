"""Item-stream jobs over a folder of input tables, at rest.

Each job takes a ``SparkSession`` and the folder holding ``stream_items`` (and ``hash_rows`` for
sketches) and returns a DataFrame.  Items are rows with a non-null item, one per ``event_id``
(redelivered copies count once).  Parameters default to: sketch
depth ``D = 5`` (hash rows ``0 .. D-1``), width ``W = 64``, watched interval ``[1, 8000]``,
top ``K = 10`` and a stop threshold of 10,000,000 items.

The report pieces (estimates, errors, top-K, second moments) are functions of frequency and
sketch tables, so the streaming monitor reuses them on the state it has committed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import AFFINE, CUBIC_PRIME, HashFamily, check_positive, load_hash_rows
from trisketch.operators import items as I
from trisketch.operators import sketch as S
from trisketch.operators.dyadic import frequent_items, interval_summary
from trisketch.plans.sql_text import affine, pmod, sign
from trisketch.sources.tables import read_table
from trisketch.storage import fresh_folder, materialize, write_table

DEPTH = 5
WIDTH = 64
TOP_K = 10
HEAVY_SHARE = 0.01
SWEEP_DEPTHS = (1, 3, 5)
SWEEP_WIDTHS = (16, 64, 256)


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stream_items")


def load_spec(spark: SparkSession, tables_dir: str, depth: int = DEPTH, width: int = WIDTH,
              family: HashFamily = AFFINE) -> S.SketchSpec:
    """Sketch parameters from the coefficient table: rows ``0 .. depth-1``."""
    check_positive(depth=depth, width=width)
    return S.SketchSpec(tuple(load_hash_rows(read_table(spark, tables_dir, "hash_rows"), depth)), width, family)


# ---------------------------------------------------------------- report building blocks

def frequency_errors(freqs: DataFrame, cells: DataFrame, spec: S.SketchSpec,
                     by: Sequence[str] = ("stream",)) -> DataFrame:
    """Per group and interval item: ``freq``, sketch ``est_freq`` and ``|freq - est| / freq``."""
    by = list(by)
    est = S.point_estimates(freqs.select(*by, "item", "freq"), cells, spec, by)
    return est.withColumn("rel_error", F.abs(F.col("freq") - F.col("est_freq")) / F.col("freq").cast("double"))


def top_k_items(errors: DataFrame, k: int, by: Sequence[str] = ("stream",)) -> DataFrame:
    """The ``k`` items of highest true frequency per group (ties: higher estimate, smaller item)."""
    by = list(by)
    top = I.ranked(errors, by, [F.desc("freq"), F.desc("est_freq"), F.asc("item")], k)
    return top.select(*by, "rank", "item", "freq", "est_freq", "rel_error")


def top_k_mean_error(top: DataFrame, groups: DataFrame, k: int, by: Sequence[str] = ("stream",)) -> DataFrame:
    """Sum of the top-K relative errors divided by ``k`` (not by the rows present); 0 when none."""
    by = list(by)
    err = top.groupBy(*by).agg((F.sum("rel_error") / F.lit(float(k))).alias("avg_rel_error"))
    return (groups.join(err, by, "left")
            .select(*by, F.coalesce("avg_rel_error", F.lit(0.0)).alias("avg_rel_error")))


def sketched_f2(cells: DataFrame, groups: DataFrame, spec: S.SketchSpec, totals: DataFrame,
                by: Sequence[str] = ("stream",)) -> DataFrame:
    """Per group: ``n_in_interval``, ``f2_est`` and ``f2_est / n_in_interval^2`` (null when 0)."""
    by = list(by)
    est = S.estimate_f2(S.full_sketch(cells, groups, spec, by), spec, by)
    return (totals.select(*by, "n_in_interval").join(est, by, "left")
            .select(*by, "n_in_interval", F.coalesce("f2_est", F.lit(0.0)).alias("f2_est"))
            .withColumn("f2_est_norm", I.normalized("f2_est", "n_in_interval")))


def frequency_summary(counts: DataFrame, freqs: DataFrame, cells: DataFrame, groups: DataFrame,
                      spec: S.SketchSpec, left: int, right: int, k: int,
                      by: Sequence[str] = ("stream",)) -> tuple[DataFrame, DataFrame]:
    """The report row per group and the top-K table, from exact counts, interval frequencies and
    the sketch's cells.

    ``counts`` holds ``n_items`` and ``n_distinct`` over all items of each group.
    """
    by = list(by)
    # The errors feed both the top-K table and the report row built from it.
    errors = materialize(frequency_errors(freqs, cells, spec, by))
    top = top_k_items(errors, k, by)
    avg = top_k_mean_error(top, groups, k, by)
    totals = I.interval_totals(freqs, groups, by)
    exact = I.exact_f2(freqs, groups, by).select(*by, "f2", "f2_norm")
    est = sketched_f2(cells, groups, spec, totals, by).select(*by, "f2_est", "f2_est_norm")
    report = (groups.join(counts, by, "left").join(totals, by, "left").join(avg, by, "left")
              .join(exact, by, "left").join(est, by, "left")
              .select(*by,
                      F.lit(spec.depth).cast("int").alias("depth"), F.lit(spec.width).cast("int").alias("width"),
                      F.lit(left).cast("bigint").alias("left_bound"), F.lit(right).cast("bigint").alias("right_bound"),
                      F.lit(k).cast("int").alias("top_k"),
                      F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
                      F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                      "n_in_interval", "n_distinct_interval", "avg_rel_error", "f2", "f2_norm",
                      "f2_est", "f2_est_norm"))
    return report, top


def _check_report_params(depth: int, width: int, k: int) -> None:
    check_positive(depth=depth, width=width, top_k=k)


# ---------------------------------------------------------------- SQL building blocks

_ITEMS = """items AS (SELECT DISTINCT event_id, stream, batch_id, sent_at, item FROM stream_items WHERE item IS NOT NULL),
streams AS (SELECT DISTINCT stream FROM stream_items)"""
_FREQ = "freq AS (SELECT stream, item, count(*) AS freq FROM items WHERE item BETWEEN 1 AND 8000 GROUP BY ALL)"
_CELLS = f"""cells AS (SELECT f.stream, h.row_no AS sketch_row, {affine('f.item', 'h', '64')} AS bucket,
  sum({sign('f.item', 'h')} * f.freq) AS counter FROM freq f, hash_rows h WHERE h.row_no < 5 GROUP BY ALL)"""
_FULL = """grid AS (SELECT s.stream, j.sketch_row, b.bucket FROM streams s, range(5) j(sketch_row), range(64) b(bucket)),
fullc AS (SELECT g.stream, g.sketch_row, g.bucket, coalesce(c.counter, 0) AS counter
  FROM grid g LEFT JOIN cells c ON c.stream = g.stream AND c.sketch_row = g.sketch_row AND c.bucket = g.bucket)"""
_EST = f"""est AS (SELECT f.stream, f.item, f.freq,
  CAST(median({sign('f.item', 'h')} * coalesce(c.counter, 0)) AS DOUBLE) AS est_freq
  FROM freq f CROSS JOIN (SELECT * FROM hash_rows WHERE row_no < 5) h
  LEFT JOIN cells c ON c.stream = f.stream AND c.sketch_row = h.row_no AND c.bucket = {affine('f.item', 'h', '64')}
  GROUP BY f.stream, f.item, f.freq),
err AS (SELECT stream, item, freq, est_freq, abs(freq - est_freq) / freq AS rel_error FROM est)"""
_TOP = """top AS (SELECT * FROM (SELECT err.*, row_number() OVER (PARTITION BY stream
  ORDER BY freq DESC, est_freq DESC, item) AS rank FROM err) WHERE rank <= 10)"""
_F2 = """f2x AS (SELECT s.stream, CAST(coalesce(sum(f.freq), 0) AS BIGINT) AS n,
  CAST(coalesce(sum(CAST(f.freq AS HUGEINT) * f.freq), 0) AS DOUBLE) AS f2
  FROM streams s LEFT JOIN freq f ON f.stream = s.stream GROUP BY s.stream),
f2e AS (SELECT stream, CAST(median(r) AS DOUBLE) AS f2_est FROM (
  SELECT stream, sketch_row, CAST(sum(CAST(counter AS HUGEINT) * counter) AS DOUBLE) AS r FROM fullc GROUP BY ALL)
  GROUP BY stream)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# ---------------------------------------------------------------- exact statistics

DEDUP_REDELIVERED_ITEMS_SQL = "SELECT DISTINCT event_id, stream, batch_id, sent_at, arrived_at, item FROM stream_items"


def dedup_redelivered_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every delivered event once (null items kept) to a new table and read it back."""
    rows = I.delivered(_items(spark, tables_dir))
    return write_table(rows, fresh_folder(spark, "dedup_redelivered_items"))


STREAM_LENGTH_SQL = """
SELECT stream, CAST(count(item) AS BIGINT) AS n_items FROM
  (SELECT DISTINCT event_id, stream, item FROM stream_items) GROUP BY stream"""


def stream_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream, the items received, every value counted, copies once."""
    return I.stream_length(_items(spark, tables_dir))


BATCH_ITEM_COUNTS_SQL = _with(_ITEMS) + "SELECT stream, batch_id, CAST(count(*) AS BIGINT) AS n_items FROM items GROUP BY ALL"


def batch_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream and batch holding an item, the items it delivered."""
    return I.batch_item_counts(_items(spark, tables_dir))


STREAM_BATCH_LEDGER_SQL = """
WITH d AS (SELECT DISTINCT event_id, stream, batch_id, item FROM stream_items),
b AS (SELECT stream, batch_id, CAST(count(item) AS BIGINT) AS batch_size FROM d GROUP BY ALL),
p AS (SELECT stream, batch_id, batch_size, CAST(coalesce(sum(batch_size) OVER (PARTITION BY stream ORDER BY batch_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS items_before FROM b)
SELECT stream, batch_id, batch_size, items_before, items_before < 10000000 AS admitted FROM p"""


def stream_batch_ledger(spark: SparkSession, tables_dir: str, threshold: int = I.THRESHOLD) -> DataFrame:
    """Per stream and batch: size, items before it and whether the threshold admits it."""
    check_positive(threshold=threshold)
    return I.batch_ledger(_items(spark, tables_dir), threshold)


ADMIT_BATCHES_SQL = STREAM_BATCH_LEDGER_SQL.replace(
    "SELECT stream, batch_id, batch_size, items_before, items_before < 10000000 AS admitted FROM p",
    """SELECT i.event_id, i.stream, i.batch_id, i.item FROM (SELECT DISTINCT event_id, stream, batch_id, item
  FROM stream_items WHERE item IS NOT NULL) i JOIN p ON p.stream = i.stream AND p.batch_id = i.batch_id
WHERE p.items_before < 10000000""")


def admit_batches(spark: SparkSession, tables_dir: str, threshold: int = I.THRESHOLD) -> DataFrame:
    """Items of the whole batches admitted before each stream reaches the threshold."""
    check_positive(threshold=threshold)
    return I.admit_batches(_items(spark, tables_dir), threshold)


DISTINCT_ITEMS_SQL = "SELECT DISTINCT stream, item FROM stream_items WHERE item IS NOT NULL"


def distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream, each distinct item value received."""
    return I.distinct_items(_items(spark, tables_dir))


DISTINCT_ITEM_COUNT_SQL = "SELECT stream, CAST(count(DISTINCT item) AS BIGINT) AS n_distinct FROM stream_items GROUP BY stream"


def distinct_item_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream, the exact number of distinct items."""
    return I.distinct_item_count(_items(spark, tables_dir))


def approx_distinct_items(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per stream, a bounded-memory distinct count (HyperLogLog++, relative deviation ``rsd``)."""
    return I.approx_distinct_items(_items(spark, tables_dir), rsd)


FILTER_INTERVAL_SQL = _with(_ITEMS) + "SELECT event_id, stream, batch_id, item FROM items WHERE item BETWEEN 1 AND 8000"


def filter_interval(spark: SparkSession, tables_dir: str, left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Items inside the watched interval, one row per event."""
    return I.in_interval(_items(spark, tables_dir).select("event_id", "stream", "batch_id", "item"), left, right)


ITEM_FREQUENCIES_SQL = _with(_ITEMS, _FREQ) + "SELECT stream, item, CAST(freq AS BIGINT) AS freq FROM freq"


def item_frequencies(spark: SparkSession, tables_dir: str, left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream and interval item, its exact frequency."""
    return I.item_frequencies(_items(spark, tables_dir), left, right)


BATCH_FREQUENCIES_SQL = _with(_ITEMS) + """SELECT stream, batch_id, item, CAST(count(*) AS BIGINT) AS freq
FROM items WHERE item BETWEEN 1 AND 8000 GROUP BY ALL"""


def batch_frequencies(spark: SparkSession, tables_dir: str, left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream, batch and interval item, its frequency in that batch, written as a table.

    A re-run writes a complete new table instead of adding to an old one, so a replayed batch
    can never be counted twice.
    """
    freqs = I.item_frequencies(_items(spark, tables_dir), left, right, by=("stream", "batch_id"))
    return write_table(freqs, fresh_folder(spark, "batch_frequencies"))


INTERVAL_TOTALS_SQL = _with(_ITEMS, _FREQ) + """SELECT s.stream, CAST(coalesce(sum(f.freq), 0) AS BIGINT) AS n_in_interval,
  CAST(count(f.item) AS BIGINT) AS n_distinct_interval FROM streams s LEFT JOIN freq f USING (stream) GROUP BY s.stream"""


def interval_totals(spark: SparkSession, tables_dir: str, left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream, interval items and distinct interval items."""
    items = _items(spark, tables_dir)
    return I.interval_totals(I.item_frequencies(items, left, right), I.streams(items))


EXACT_F2_SQL = _with(_ITEMS, _FREQ, _CELLS, _FULL, _F2) + """SELECT stream, n AS n_in_interval, f2,
  CASE WHEN n = 0 THEN NULL ELSE f2 / (CAST(n AS DOUBLE) * n) END AS f2_norm FROM f2x"""


def exact_f2(spark: SparkSession, tables_dir: str, left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream, the exact second frequency moment of the interval items, raw and normalized."""
    items = _items(spark, tables_dir)
    return I.exact_f2(I.item_frequencies(items, left, right), I.streams(items))


LATE_ITEM_ROWS_SQL = _with(_ITEMS) + """, b AS (SELECT stream, batch_id, max(sent_at) AS latest FROM items GROUP BY ALL),
m AS (SELECT stream, batch_id, max(latest) OVER (PARTITION BY stream ORDER BY batch_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark FROM b)
SELECT i.event_id, i.stream, i.batch_id, i.sent_at, m.watermark FROM items i JOIN m USING (stream, batch_id)
WHERE i.sent_at < m.watermark"""


def late_item_rows(spark: SparkSession, tables_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Items sent more than the delay before the latest send time of earlier batches."""
    return I.late_item_rows(_items(spark, tables_dir), delay_seconds)


WINDOWED_ITEM_COUNTS_SQL = _with(_ITEMS) + """SELECT stream, time_bucket(INTERVAL 1 MINUTE, sent_at) AS window_start,
  time_bucket(INTERVAL 1 MINUTE, sent_at) + INTERVAL 1 MINUTE AS window_end,
  CAST(count(*) AS BIGINT) AS n_items, CAST(count(DISTINCT item) AS BIGINT) AS n_distinct FROM items GROUP BY ALL"""


# ---------------------------------------------------------------- sketches

COUNT_SKETCH_SQL = _with(_ITEMS, _FREQ, _CELLS, _FULL) + """SELECT stream, CAST(sketch_row AS INTEGER) AS sketch_row,
  CAST(bucket AS INTEGER) AS bucket, CAST(counter AS BIGINT) AS counter FROM fullc"""


def _interval_freqs(spark: SparkSession, tables_dir: str, left: int, right: int):
    """The item table and its interval frequencies, stored: the sketch, the estimates and
    the totals all read them, and recomputing them would repeat the de-duplication shuffle."""
    items = _items(spark, tables_dir)
    return items, materialize(I.item_frequencies(items, left, right))


def count_sketch(spark: SparkSession, tables_dir: str, depth: int = DEPTH, width: int = WIDTH,
                 left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream, every cell of the Count Sketch of the interval items."""
    spec = load_spec(spark, tables_dir, depth, width)
    items, freqs = _interval_freqs(spark, tables_dir, left, right)
    return S.full_sketch(S.sketch_cells(freqs, spec), I.streams(items), spec)


BATCH_SKETCHES_SQL = _with(_ITEMS) + f""", bf AS (SELECT stream, batch_id, item, count(*) AS freq FROM items
  WHERE item BETWEEN 1 AND 8000 GROUP BY ALL)
SELECT f.stream, f.batch_id, CAST(h.row_no AS INTEGER) AS sketch_row, CAST({affine('f.item', 'h', '64')} AS INTEGER) AS bucket,
  CAST(sum({sign('f.item', 'h')} * f.freq) AS BIGINT) AS counter FROM bf f, hash_rows h WHERE h.row_no < 5 GROUP BY ALL"""


# Items that a task turns into cells of their batches.
TASK_ITEMS = 1 << 18


def _batch_cells(spark: SparkSession, tables_dir: str, depth: int, width: int, left: int, right: int) -> DataFrame:
    """The cells of every batch.

    Rows are dealt by event, then by batch, each time to as many tasks as their number asks for. A task then holds about as
    many cells however large the table is, and cells are summed up where their batch's items are.
    """
    spec = load_spec(spark, tables_dir, depth, width)
    items = _items(spark, tables_dir).select("event_id", "stream", "batch_id", "item")
    tasks = items.count() // TASK_ITEMS + 1
    freqs = (I.in_interval(items.repartition(tasks, "event_id"), left, right).repartition(tasks, "stream", "batch_id")
             .groupBy("stream", "batch_id", "item").agg(F.count("*").alias("freq")))
    return S.sketch_cells(freqs, spec, by=("stream", "batch_id"))


def batch_sketches(spark: SparkSession, tables_dir: str, depth: int = DEPTH, width: int = WIDTH,
                   left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream and batch, the touched cells of that batch's sketch, written as a table.

    Every run writes a complete new table, so replaying a batch replaces its cells.
    """
    cells = _batch_cells(spark, tables_dir, depth, width, left, right)
    return write_table(cells, fresh_folder(spark, "batch_sketches"))


MERGE_SKETCHES_SQL = COUNT_SKETCH_SQL


def merge_sketches(spark: SparkSession, tables_dir: str, depth: int = DEPTH, width: int = WIDTH,
                   left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream, the cell-wise sum of its per-batch sketches (equal to the whole-stream sketch)."""
    spec = load_spec(spark, tables_dir, depth, width)
    per_batch = _batch_cells(spark, tables_dir, depth, width, left, right)
    merged = S.merge_sketches(per_batch)
    return S.full_sketch(merged, I.streams(_items(spark, tables_dir)), spec)


def _errors(spark: SparkSession, tables_dir: str, depth: int, width: int, left: int, right: int):
    spec = load_spec(spark, tables_dir, depth, width)
    items, freqs = _interval_freqs(spark, tables_dir, left, right)
    cells = S.sketch_cells(freqs, spec)
    return items, freqs, cells, spec, frequency_errors(freqs, cells, spec)


ESTIMATE_FREQUENCIES_SQL = _with(_ITEMS, _FREQ, _CELLS, _EST) + "SELECT stream, item, est_freq FROM est"


def estimate_frequencies(spark: SparkSession, tables_dir: str, depth: int = DEPTH, width: int = WIDTH,
                         left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream and seen interval item, the sketch's median estimate of its frequency."""
    return _errors(spark, tables_dir, depth, width, left, right)[4].select("stream", "item", "est_freq")


FREQUENCY_ERRORS_SQL = _with(_ITEMS, _FREQ, _CELLS, _EST) + "SELECT stream, item, CAST(freq AS BIGINT) AS freq, est_freq, rel_error FROM err"


def frequency_errors_job(spark: SparkSession, tables_dir: str, depth: int = DEPTH, width: int = WIDTH,
                         left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream and seen interval item: exact frequency, estimate and relative error."""
    return _errors(spark, tables_dir, depth, width, left, right)[4]


TOP_K_ITEMS_SQL = _with(_ITEMS, _FREQ, _CELLS, _EST, _TOP) + """SELECT stream, CAST(rank AS INTEGER) AS rank, item,
  CAST(freq AS BIGINT) AS freq, est_freq, rel_error FROM top"""


def top_k_items_job(spark: SparkSession, tables_dir: str, k: int = TOP_K, depth: int = DEPTH, width: int = WIDTH,
                    left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream, the ``k`` interval items of highest true frequency with estimates and errors."""
    _check_report_params(depth, width, k)
    return top_k_items(_errors(spark, tables_dir, depth, width, left, right)[4], k)


TOP_K_MEAN_ERROR_SQL = _with(_ITEMS, _FREQ, _CELLS, _EST, _TOP) + """SELECT s.stream,
  coalesce(sum(t.rel_error), 0) / 10.0 AS avg_rel_error FROM streams s LEFT JOIN top t USING (stream) GROUP BY s.stream"""


def top_k_mean_error_job(spark: SparkSession, tables_dir: str, k: int = TOP_K, depth: int = DEPTH,
                         width: int = WIDTH, left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream, the summed relative error of the top-K items divided by ``k``."""
    _check_report_params(depth, width, k)
    items, _, _, _, errors = _errors(spark, tables_dir, depth, width, left, right)
    return top_k_mean_error(top_k_items(errors, k), I.streams(items), k)


ESTIMATE_F2_SQL = _with(_ITEMS, _FREQ, _CELLS, _FULL, _F2) + """SELECT f2x.stream, f2x.n AS n_in_interval, f2e.f2_est,
  CASE WHEN f2x.n = 0 THEN NULL ELSE f2e.f2_est / (CAST(f2x.n AS DOUBLE) * f2x.n) END AS f2_est_norm
FROM f2x JOIN f2e USING (stream)"""


def estimate_f2_job(spark: SparkSession, tables_dir: str, depth: int = DEPTH, width: int = WIDTH,
                    left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream, the sketch's estimate of the second moment, raw and normalized."""
    spec = load_spec(spark, tables_dir, depth, width)
    items, freqs = _interval_freqs(spark, tables_dir, left, right)
    groups = I.streams(items)
    return sketched_f2(S.sketch_cells(freqs, spec), groups, spec, I.interval_totals(freqs, groups))


F2_ESTIMATE_ERROR_SQL = _with(_ITEMS, _FREQ, _CELLS, _FULL, _F2) + """SELECT f2x.stream, f2x.f2, f2e.f2_est,
  CASE WHEN f2x.f2 = 0 THEN NULL ELSE abs(f2e.f2_est - f2x.f2) / f2x.f2 END AS rel_error FROM f2x JOIN f2e USING (stream)"""


def f2_estimate_error(spark: SparkSession, tables_dir: str, depth: int = DEPTH, width: int = WIDTH,
                      left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream, exact and sketched second moments and their relative difference."""
    spec = load_spec(spark, tables_dir, depth, width)
    items, freqs = _interval_freqs(spark, tables_dir, left, right)
    groups = I.streams(items)
    exact = I.exact_f2(freqs, groups)
    est = sketched_f2(S.sketch_cells(freqs, spec), groups, spec, I.interval_totals(freqs, groups))
    return (exact.join(est.select("stream", "f2_est"), "stream")
            .select("stream", "f2", "f2_est",
                    F.when(F.col("f2") != 0, F.abs(F.col("f2_est") - F.col("f2")) / F.col("f2")).alias("rel_error")))


FREQUENCY_REPORT_SQL = _with(_ITEMS, _FREQ, _CELLS, _FULL, _EST, _TOP, _F2) + """,
cnt AS (SELECT s.stream, count(i.item) AS n_items, count(DISTINCT i.item) AS n_distinct
  FROM streams s LEFT JOIN items i USING (stream) GROUP BY s.stream),
itv AS (SELECT s.stream, count(f.item) AS nd FROM streams s LEFT JOIN freq f USING (stream) GROUP BY s.stream),
ae AS (SELECT s.stream, coalesce(sum(t.rel_error), 0) / 10.0 AS avg_rel_error
  FROM streams s LEFT JOIN top t USING (stream) GROUP BY s.stream)
SELECT cnt.stream, 5 AS depth, 64 AS width, CAST(1 AS BIGINT) AS left_bound, CAST(8000 AS BIGINT) AS right_bound,
  10 AS top_k, CAST(cnt.n_items AS BIGINT) AS n_items, CAST(cnt.n_distinct AS BIGINT) AS n_distinct,
  f2x.n AS n_in_interval, CAST(itv.nd AS BIGINT) AS n_distinct_interval, ae.avg_rel_error, f2x.f2,
  CASE WHEN f2x.n = 0 THEN NULL ELSE f2x.f2 / (CAST(f2x.n AS DOUBLE) * f2x.n) END AS f2_norm,
  f2e.f2_est, CASE WHEN f2x.n = 0 THEN NULL ELSE f2e.f2_est / (CAST(f2x.n AS DOUBLE) * f2x.n) END AS f2_est_norm
FROM cnt JOIN itv USING (stream) JOIN ae USING (stream) JOIN f2x USING (stream) JOIN f2e USING (stream)"""


def stream_counts(items: DataFrame, by: Sequence[str] = ("stream",)) -> DataFrame:
    """Per group, ``n_items`` and ``n_distinct`` over all items (items already one per event)."""
    by = list(by)
    per_value = items.groupBy(*by, "item").agg(F.count("*").alias("_n"))
    return per_value.groupBy(*by).agg(F.sum("_n").alias("n_items"), F.count("*").alias("n_distinct"))


def frequency_report_tables(items: DataFrame, spec: S.SketchSpec, left: int, right: int, k: int
                            ) -> tuple[DataFrame, DataFrame]:
    """The report row per stream and its top-K table over an item table."""
    groups = I.streams(items)
    present = I.present(items)
    freqs = materialize(I.item_frequencies(items, left, right))
    cells = S.sketch_cells(freqs, spec)
    return frequency_summary(stream_counts(present), freqs, cells, groups, spec, left, right, k)


def frequency_report(spark: SparkSession, tables_dir: str, depth: int = DEPTH, width: int = WIDTH,
                     left: int = I.LEFT, right: int = I.RIGHT, k: int = TOP_K) -> DataFrame:
    """One report row per stream: parameters, counts, top-K error, exact and sketched F2.

    Parameters are checked before any work.  The report row and the top-K table are written to
    a new folder under the checkpoint folder (``report`` and ``top_k``); the report is returned.
    """
    _check_report_params(depth, width, k)
    spec = load_spec(spark, tables_dir, depth, width)
    report, top = frequency_report_tables(_items(spark, tables_dir), spec, left, right, k)
    folder = fresh_folder(spark, "frequency_report")
    write_table(top, f"{folder}/top_k")
    return write_table(report, f"{folder}/report")


SKETCH_POINT_QUERIES_SQL = _with(_ITEMS, _FREQ, _CELLS) + f""", keys AS (SELECT s.stream, r.item FROM streams s,
  range(1, 8001) r(item))
SELECT k.stream, k.item, CAST(median({sign('k.item', 'h')} * coalesce(c.counter, 0)) AS DOUBLE) AS est_freq
FROM keys k CROSS JOIN (SELECT * FROM hash_rows WHERE row_no < 5) h
LEFT JOIN cells c ON c.stream = k.stream AND c.sketch_row = h.row_no AND c.bucket = {affine('k.item', 'h', '64')}
GROUP BY k.stream, k.item"""


def sketch_point_queries(spark: SparkSession, tables_dir: str, depth: int = DEPTH, width: int = WIDTH,
                         left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream, the sketch's estimate for every value of the interval, seen or not."""
    spec = load_spec(spark, tables_dir, depth, width)
    items, freqs = _interval_freqs(spark, tables_dir, left, right)
    keys = I.interval_keys(I.streams(items), left, right)
    return S.point_estimates(keys, S.sketch_cells(freqs, spec), spec)


SKETCH_TOP_K_ITEMS_SQL = _with(_ITEMS, _FREQ, _CELLS, _EST) + """SELECT stream, CAST(rank AS INTEGER) AS rank, item, est_freq
FROM (SELECT stream, item, est_freq, row_number() OVER (PARTITION BY stream ORDER BY est_freq DESC, item) AS rank FROM est)
WHERE rank <= 10"""


def sketch_top_k_items(spark: SparkSession, tables_dir: str, k: int = TOP_K, depth: int = DEPTH,
                       width: int = WIDTH, left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream, the ``k`` seen interval items with the highest estimates (ties: smaller item)."""
    _check_report_params(depth, width, k)
    errors = _errors(spark, tables_dir, depth, width, left, right)[4]
    return I.ranked(errors, ["stream"], [F.desc("est_freq"), F.asc("item")], k).select("stream", "rank", "item", "est_freq")


SKETCH_HEAVY_HITTERS_SQL = _with(_ITEMS, _FREQ, _CELLS, _EST) + """, n AS (SELECT stream, sum(freq) AS n FROM freq GROUP BY stream)
SELECT est.stream, est.item, est.est_freq, CAST(est.freq AS BIGINT) AS freq FROM est JOIN n USING (stream)
WHERE est.est_freq >= 0.01 * n.n"""


def sketch_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE, depth: int = DEPTH,
                         width: int = WIDTH, left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream, seen interval items whose estimate reaches ``share`` of the interval count."""
    items, freqs, _, _, errors = _errors(spark, tables_dir, depth, width, left, right)
    n = freqs.groupBy("stream").agg(F.sum("freq").alias("_n"))
    return (errors.join(n, "stream").where(F.col("est_freq") >= F.lit(share) * F.col("_n"))
            .select("stream", "item", "est_freq", "freq"))


SKETCH_ACCURACY_SWEEP_SQL = _with(_ITEMS, _FREQ) + f""",
g AS (SELECT depth, width FROM (VALUES (1), (3), (5)) d(depth), (VALUES (16), (64), (256)) w(width)),
ws AS (SELECT DISTINCT width FROM g),
gc AS (SELECT f.stream, ws.width, h.row_no AS j, {affine('f.item', 'h', 'ws.width')} AS bucket,
         sum({sign('f.item', 'h')} * f.freq) AS counter
       FROM freq f, hash_rows h, ws WHERE h.row_no < 5 GROUP BY ALL),
ge AS (SELECT f.stream, f.item, f.freq, g.depth, g.width,
         CAST(median({sign('f.item', 'h')} * coalesce(c.counter, 0)) AS DOUBLE) AS est_freq
       FROM freq f CROSS JOIN g JOIN hash_rows h ON h.row_no < g.depth
       LEFT JOIN gc c ON c.stream = f.stream AND c.width = g.width AND c.j = h.row_no
                     AND c.bucket = {affine('f.item', 'h', 'g.width')}
       GROUP BY f.stream, f.item, f.freq, g.depth, g.width),
gt AS (SELECT * FROM (SELECT ge.*, abs(freq - est_freq) / freq AS rel_error, row_number() OVER (
         PARTITION BY stream, depth, width ORDER BY freq DESC, est_freq DESC, item) AS rank FROM ge) WHERE rank <= 10),
ae AS (SELECT s.stream, g.depth, g.width, coalesce(sum(t.rel_error), 0) / 10.0 AS avg_rel_error
       FROM streams s CROSS JOIN g LEFT JOIN gt t ON t.stream = s.stream AND t.depth = g.depth AND t.width = g.width
       GROUP BY s.stream, g.depth, g.width),
fr AS (SELECT stream, width, j, CAST(sum(CAST(counter AS HUGEINT) * counter) AS DOUBLE) AS r FROM gc GROUP BY ALL),
fe AS (SELECT fr.stream, g.depth, g.width, CAST(median(fr.r) AS DOUBLE) AS f2_est
       FROM fr JOIN g ON fr.width = g.width AND fr.j < g.depth GROUP BY fr.stream, g.depth, g.width),
n AS (SELECT s.stream, coalesce(sum(f.freq), 0) AS n FROM streams s LEFT JOIN freq f USING (stream) GROUP BY s.stream)
SELECT ae.stream, CAST(ae.depth AS INTEGER) AS depth, CAST(ae.width AS INTEGER) AS width, ae.avg_rel_error,
  CASE WHEN n.n = 0 THEN NULL ELSE fe.f2_est / (CAST(n.n AS DOUBLE) * n.n) END AS f2_est_norm
FROM ae JOIN n USING (stream)
LEFT JOIN fe ON fe.stream = ae.stream AND fe.depth = ae.depth AND fe.width = ae.width"""


def sketch_accuracy_sweep(spark: SparkSession, tables_dir: str, depths: tuple[int, ...] = SWEEP_DEPTHS,
                          widths: tuple[int, ...] = SWEEP_WIDTHS, k: int = TOP_K,
                          left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per stream, depth and width: the top-K mean error and the normalized F2 estimate.

    One pass builds the sketches of every width with the deepest row set (a shallower sketch is
    a prefix of its rows), and one pass estimates every item under every grid point.
    """
    check_positive(top_k=k, **{f"depth_{d}": d for d in depths}, **{f"width_{w}": w for w in widths})
    items, freqs = _interval_freqs(spark, tables_dir, left, right)
    groups = I.streams(items)
    rows = load_hash_rows(read_table(spark, tables_dir, "hash_rows"), max(depths))
    cells = S.grid_cells(freqs, rows, widths)
    est = S.grid_point_estimates(freqs.select("stream", "item", "freq"), cells, rows, widths, depths)
    errors = est.withColumn("rel_error", F.abs(F.col("freq") - F.col("est_freq")) / F.col("freq").cast("double"))
    top = I.ranked(errors, ["stream", "depth", "width"], [F.desc("freq"), F.desc("est_freq"), F.asc("item")], k)
    grid = groups.select("stream", F.inline(F.array(*[F.struct(F.lit(d).alias("depth"), F.lit(w).alias("width"))
                                                      for d in depths for w in widths])))
    avg = top.groupBy("stream", "depth", "width").agg((F.sum("rel_error") / F.lit(float(k))).alias("avg_rel_error"))
    totals = I.interval_totals(freqs, groups).select("stream", "n_in_interval")
    f2 = S.grid_f2(cells, depths)
    return (grid.join(avg, ["stream", "depth", "width"], "left").join(f2, ["stream", "depth", "width"], "left")
            .join(totals, "stream", "left")
            .select("stream", F.col("depth").cast("int").alias("depth"), F.col("width").cast("int").alias("width"),
                    F.coalesce("avg_rel_error", F.lit(0.0)).alias("avg_rel_error"),
                    I.normalized("f2_est", "n_in_interval").alias("f2_est_norm")))


DAY_BATCHES = 86_400
WIDE = HashFamily("affine_large", CUBIC_PRIME)
_WIDE_BUCKET = f"(((h.k1 * {pmod('x.item', '2147483647')} + h.k0) % 2147483647) % 16384)"

ITEM_CHANGE_REPORT_SQL = _with(_ITEMS) + f""",
x AS (SELECT stream, item, count(CASE WHEN batch_id < 86400 THEN 1 END) AS freq_before,
        count(CASE WHEN batch_id >= 86400 THEN 1 END) AS freq_after FROM items GROUP BY ALL),
d AS (SELECT stream, h.row_no AS j, {_WIDE_BUCKET} AS bucket, sum({sign('x.item', 'h')} * (freq_after - freq_before)) AS counter
      FROM x, hash_rows h WHERE h.row_no < 5 GROUP BY ALL),
top AS (SELECT * FROM (SELECT x.*, row_number() OVER (PARTITION BY stream
        ORDER BY abs(freq_after - freq_before) DESC, item) AS rank FROM x) WHERE rank <= 10)
SELECT x.stream, CAST(x.rank AS INTEGER) AS rank, x.item, x.freq_before, x.freq_after, x.freq_after - x.freq_before AS change,
  CAST(median({sign('x.item', 'h')} * d.counter) AS DOUBLE) AS est_change
FROM top x JOIN hash_rows h ON h.row_no < 5 JOIN d ON d.stream = x.stream AND d.j = h.row_no AND d.bucket = {_WIDE_BUCKET}
GROUP BY ALL"""


def item_change_report(spark: SparkSession, tables_dir: str, split_batch: int = DAY_BATCHES, k: int = TOP_K,
                       depth: int = DEPTH, width: int = 16_384) -> DataFrame:
    """Per stream, the ``k`` items whose frequency changed most from the batches before ``split_batch`` to the rest.

    ``est_change`` is read off the difference of the two periods' sketches, which is how one would
    find out without exact counts.  The sketches hold items of any value, so they are wide and their
    buckets come from a large prime.
    """
    _check_report_params(depth, width, k)
    spec = load_spec(spark, tables_dir, depth, width, WIDE)
    items = I.present(_items(spark, tables_dir).select("event_id", "stream", "batch_id", "item"))
    later = F.col("batch_id") >= split_batch
    counts = materialize(items.groupBy("stream", "item").agg(F.count_if(~later).alias("freq_before"),
                                                             F.count_if(later).alias("freq_after"))
                         .withColumn("change", F.col("freq_after") - F.col("freq_before")))
    change = S.subtract_sketches(S.sketch_cells(counts, spec, weight="freq_after"),
                                 S.sketch_cells(counts, spec, weight="freq_before"))
    top = I.ranked(counts, ["stream"], [F.desc(F.abs("change")), F.asc("item")], k)
    return (S.point_estimates(top, change, spec)
            .select("stream", "rank", "item", "freq_before", "freq_after", "change", F.col("est_freq").alias("est_change")))


STREAM_SIMILARITY_SQL = _with(_ITEMS, _FREQ, _CELLS, _FULL) + """,
p AS (SELECT a.stream AS stream_a, b.stream AS stream_b FROM streams a JOIN streams b ON a.stream < b.stream),
x AS (SELECT a.stream AS stream_a, b.stream AS stream_b, count(*) AS n, sum(CAST(a.freq AS DOUBLE) * b.freq) AS size
      FROM freq a JOIN freq b ON a.item = b.item AND a.stream < b.stream GROUP BY ALL),
r AS (SELECT a.stream AS stream_a, b.stream AS stream_b, a.sketch_row, sum(a.counter * b.counter) AS product
      FROM fullc a JOIN fullc b ON a.sketch_row = b.sketch_row AND a.bucket = b.bucket AND a.stream < b.stream GROUP BY ALL),
m AS (SELECT stream_a, stream_b, CAST(median(product) AS DOUBLE) AS est FROM r GROUP BY ALL),
f AS (SELECT stream, sum(CAST(freq AS DOUBLE) * freq) AS f2 FROM freq GROUP BY ALL)
SELECT p.stream_a, p.stream_b, coalesce(x.n, 0) AS n_common, coalesce(x.size, 0) AS join_size, m.est AS est_join_size,
  coalesce(x.size, 0) / (sqrt(fa.f2) * sqrt(fb.f2)) AS cosine
FROM p JOIN m USING (stream_a, stream_b) LEFT JOIN x USING (stream_a, stream_b)
LEFT JOIN f fa ON fa.stream = p.stream_a LEFT JOIN f fb ON fb.stream = p.stream_b"""


def stream_similarity(spark: SparkSession, tables_dir: str, depth: int = DEPTH, width: int = WIDTH,
                      left: int = I.LEFT, right: int = I.RIGHT) -> DataFrame:
    """Per pair of streams, the exact size of their join on item, its sketched estimate and the cosine of their frequencies."""
    spec = load_spec(spark, tables_dir, depth, width)
    items, freqs = _interval_freqs(spark, tables_dir, left, right)
    groups = materialize(I.streams(items))
    estimates = S.join_size_estimates(materialize(S.full_sketch(S.sketch_cells(freqs, spec), groups, spec)), spec)
    wide = lambda s: freqs.select(F.col("stream").alias(f"stream_{s}"), "item", F.col("freq").cast("decimal(19,0)").alias(s))
    exact = (wide("a").join(wide("b"), "item").where("stream_a < stream_b").groupBy("stream_a", "stream_b")
             .agg(F.count("*").alias("n_common"), F.sum(F.col("a") * F.col("b")).cast("double").alias("join_size")))
    norms = I.exact_f2(freqs, groups).where("f2 > 0").select("stream", F.sqrt("f2").alias("norm"))
    norm = lambda s: norms.select(F.col("stream").alias(f"stream_{s}"), F.col("norm").alias(f"norm_{s}"))
    size = F.coalesce("join_size", F.lit(0.0))
    cosine = F.least(F.lit(1.0), size / (F.col("norm_a") * F.col("norm_b")))
    return (estimates.join(exact, ["stream_a", "stream_b"], "left").join(norm("a"), "stream_a", "left")
            .join(norm("b"), "stream_b", "left")
            .select("stream_a", "stream_b", F.coalesce("n_common", F.lit(0)).alias("n_common"), size.alias("join_size"),
                    "est_join_size", F.when(F.col("norm_a").isNotNull() & F.col("norm_b").isNotNull(), cosine).alias("cosine")))


RUNNING_COUNT_SKETCH_SQL = _with(_ITEMS, _FREQ, _CELLS) + """SELECT stream, CAST(sketch_row AS INTEGER) AS sketch_row,
  CAST(bucket AS INTEGER) AS bucket, CAST(counter AS BIGINT) AS counter FROM cells"""


def wide_interval_frequent_items(spark: SparkSession, tables_dir: str, left: int = 0, right: int = 999_999_999,
                                 share: float = 0.01, depth: int = DEPTH, width: int = 16_384) -> DataFrame:
    """Per stream, the items that make up at least ``share`` of those in a wide interval, with estimated frequencies.

    They are found from a summary of fixed size; no list of the items seen is kept.
    """
    spec = load_spec(spark, tables_dir, depth, width, WIDE)
    items = I.present(_items(spark, tables_dir).where(F.col("item").between(left, right)).select("event_id", "stream", "item"))
    return frequent_items(interval_summary(items, spec, left, right), spec, left, right, share)
