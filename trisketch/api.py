"""One import for every DataFrame-level operator.

Graph operators take an edge table with columns ``u`` and ``v`` (plus grouping columns such as
``graph``); item operators take an item table ``(event_id, stream, batch_id, item)``.  Colourings
and edge parts take a ``HashRow`` (see ``functions.hashing``: from a coefficient table with
``load_hash_rows`` or from a seed with ``draw_hash_rows``).  Every function returns a lazy
DataFrame, except the streaming ones, which run their query and return its final table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import HashRow, check_positive, draw_hash_rows, load_hash_rows
from trisketch.operators import graph as _graph
from trisketch.operators import items as _items
from trisketch.operators import sketch as _sketch
from trisketch.operators import triangles as _tri
from trisketch.operators.sketch import SketchSpec
from trisketch.plans import graph_jobs as _graph_jobs
from trisketch.plans import stream_jobs as _stream_jobs
from trisketch.sources.lines import read_edge_list, read_item_stream
from trisketch.storage import materialize
from trisketch.streaming import running as _running
from trisketch.streaming.monitor import Monitor

__all__ = [
    "HashRow", "SketchSpec", "draw_hash_rows", "load_hash_rows", "read_edge_list", "read_item_stream",
    "edge_count", "distinct_vertices", "adjacency", "count_triangles", "color_vertices",
    "monochromatic_edges", "triangles_per_color", "approx_triangles_by_color", "split_edges",
    "triangles_per_part", "approx_triangles_by_part", "replicate_by_triplet", "triangles_per_triplet",
    "exact_triangles", "median_triangle_estimate", "triangle_report", "item_count", "admit_batches",
    "distinct_items", "filter_interval", "item_frequencies", "interval_totals", "count_sketch",
    "merge_sketches", "estimate_frequencies", "frequency_errors", "top_k_items", "top_k_mean_error",
    "exact_f2", "estimate_f2", "frequency_report", "running_state", "monitor_stream",
]


def _by_key(edges: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Grouping columns, with a constant key when the whole table is one graph."""
    if by:
        return edges, list(by)
    return edges.withColumn("_all", F.lit(0)), ["_all"]


# ---------------------------------------------------------------- graphs

def edge_count(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows with both endpoints, repeats and loops included (``n_edges``)."""
    e, key = _by_key(edges, by)
    return _graph.edge_count(e, key).drop("_all")


def distinct_vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    e, key = _by_key(edges, by)
    return _graph.distinct_vertices(e, key).drop("_all")


def adjacency(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sorted distinct neighbours per vertex: ``(*by, vertex, neighbors)``."""
    e, key = _by_key(edges, by)
    return _graph.vertex_adjacency(e, key).drop("_all")


def count_triangles(edges: DataFrame, by: Sequence[str] = (), **tuning) -> DataFrame:
    """Exact triangles of the simple graph per group (``triangles``, 0 when none)."""
    e, key = _by_key(edges, by)
    groups = e.select(*key).distinct()
    return _tri.count_triangles(_graph.simple_edges(e, key), groups, key, **tuning).drop("_all")


def color_vertices(edges: DataFrame, colors: int, row: HashRow, by: Sequence[str] = ()) -> DataFrame:
    check_positive(colors=colors)
    e, key = _by_key(edges, by)
    return _graph.color_vertices(e, row, colors, key).drop("_all")


def monochromatic_edges(edges: DataFrame, colors: int, row: HashRow) -> DataFrame:
    """Rows of ``(edge_id, graph, u, v)`` whose endpoints share a colour, with ``color``."""
    check_positive(colors=colors)
    return _graph.monochromatic_edges(edges, row, colors)


def triangles_per_color(edges: DataFrame, colors: int, row: HashRow, group: str = "graph") -> DataFrame:
    check_positive(colors=colors)
    return _tri.triangles_per_color(_graph.simple_edges(edges, (group,)), edges.select(group).distinct(),
                                    row, colors, group)


def approx_triangles_by_color(edges: DataFrame, colors: int, row: HashRow, group: str = "graph") -> DataFrame:
    """``C**2`` times the monochromatic triangles under one colouring (``estimate``)."""
    check_positive(colors=colors)
    est = _tri.color_estimates(_graph.simple_edges(edges, (group,)), edges.select(group).distinct(),
                               [(0, row, colors)], group)
    return est.select(group, "estimate")


def split_edges(edges: DataFrame, parts: int, row: HashRow) -> DataFrame:
    check_positive(parts=parts)
    return _graph.split_edges(edges, row, parts)


def triangles_per_part(edges: DataFrame, parts: int, row: HashRow, group: str = "graph") -> DataFrame:
    check_positive(parts=parts)
    return _tri.triangles_per_part(_graph.simple_edges(edges, (group,)), edges.select(group).distinct(),
                                   row, parts, group)


def approx_triangles_by_part(edges: DataFrame, parts: int, row: HashRow, group: str = "graph") -> DataFrame:
    """``C**2`` times the triangles whose edges share one hashed part (``estimate``)."""
    return _tri.scaled_total(triangles_per_part(edges, parts, row, group), parts * parts, group)


def replicate_by_triplet(edges: DataFrame, colors: int, row: HashRow) -> DataFrame:
    check_positive(colors=colors)
    return _graph.replicate_by_triplet(edges, row, colors)


def triangles_per_triplet(edges: DataFrame, colors: int, row: HashRow, group: str = "graph") -> DataFrame:
    """Triangles per sorted colour triplet of their corners, every triplet listed."""
    check_positive(colors=colors)
    counts = _tri.TriangleJob(_graph.simple_edges(edges, (group,)), [group]).per_triplet(row, colors)
    grid = _graph.triplet_grid(edges.select(group).distinct(), colors)
    return _tri.zero_fill(counts, grid, [group, "c1", "c2", "c3"])


def exact_triangles(edges: DataFrame, colors: int = 1, row: HashRow | None = None, group: str = "graph") -> DataFrame:
    """The exact count as the sum of the triplet counts; the same for every ``colors`` and hash."""
    if colors == 1 or row is None:
        return count_triangles(edges, (group,))
    per = triangles_per_triplet(edges, colors, row, group)
    return per.groupBy(group).agg(F.sum("triangles").cast("bigint").alias("triangles"))


def median_triangle_estimate(edges: DataFrame, colors: int, rows: Sequence[HashRow], group: str = "graph") -> DataFrame:
    """Truncated median of the colour estimates under each of ``rows`` (``runs``, ``estimate``)."""
    check_positive(colors=colors, runs=len(rows))
    simple = materialize(_graph.simple_edges(edges, (group,)))
    est = _tri.color_estimates(simple, edges.select(group).distinct(),
                               [(j, r, colors) for j, r in enumerate(rows)], group)
    return _tri.median_estimate(est, group)


def triangle_report(edges: DataFrame, colors: int, runs: int, methods: Sequence[str] = ("color", "part"),
                    seed: int | None = None, rows: Sequence[HashRow] | None = None,
                    group: str = "graph") -> DataFrame:
    """One row per group and method ('color', 'part', 'exact') with raw edges and triangles.
    Hash rows come from ``rows`` or are drawn from ``seed``."""
    check_positive(colors=colors, runs=runs)
    if rows is None:
        rows = draw_hash_rows(runs, 0 if seed is None else seed)
    return _graph_jobs.triangle_report(edges, edges.select(group).distinct(), list(rows), colors, runs,
                                       tuple(methods), group)


# ---------------------------------------------------------------- items and sketches

def item_count(items: DataFrame, by: Sequence[str] = ("stream",)) -> DataFrame:
    """Items per group, copies of an event once, before any interval filter (``n_items``)."""
    return _items.present(items).groupBy(*by).agg(F.count("*").alias("n_items"))


admit_batches = _items.admit_batches
distinct_items = _items.distinct_items
filter_interval = _items.in_interval
item_frequencies = _items.item_frequencies
interval_totals = _items.interval_totals
exact_f2 = _items.exact_f2
merge_sketches = _sketch.merge_sketches
frequency_errors = _stream_jobs.frequency_errors
top_k_items = _stream_jobs.top_k_items
top_k_mean_error = _stream_jobs.top_k_mean_error


def count_sketch(freqs: DataFrame, spec: SketchSpec, weight: str | None = "freq",
                 by: Sequence[str] = ("stream",)) -> DataFrame:
    """Touched cells ``(*by, sketch_row, bucket, counter)`` of the sketch of ``freqs``
    (or of raw item rows with ``weight=None``)."""
    return _sketch.sketch_cells(freqs, spec, by, weight)


def estimate_frequencies(sketch: DataFrame, keys: DataFrame, spec: SketchSpec,
                         by: Sequence[str] = ("stream",)) -> DataFrame:
    """Median-of-rows estimate for every key ``(*by, item)``, seen or not (``est_freq``)."""
    return _sketch.point_estimates(keys, sketch, spec, by)


def estimate_f2(sketch: DataFrame, groups: DataFrame, spec: SketchSpec, totals: DataFrame,
                by: Sequence[str] = ("stream",)) -> DataFrame:
    """Sketched second moment, raw and normalized by ``totals.n_in_interval``."""
    return _stream_jobs.sketched_f2(sketch, groups, spec, totals, by)


def frequency_report(items: DataFrame, spec: SketchSpec, left: int, right: int, k: int) -> tuple[DataFrame, DataFrame]:
    """The report row per stream and its top-K table."""
    check_positive(top_k=k)
    return _stream_jobs.frequency_report_tables(items, spec, left, right, k)


# ---------------------------------------------------------------- streams

def running_state(stream: DataFrame, kind: str, state_dir: str, spec: SketchSpec | None = None,
                  left: int = _items.LEFT, right: int = _items.RIGHT) -> DataFrame:
    """Keep one state current over a stream of item rows and return it after all available input:
    ``kind`` is 'length', 'distinct', 'frequencies', 'sketch' or 'windows'."""
    if kind == "length":
        return _running.keep_stream_length(stream, state_dir)
    if kind == "distinct":
        return _running.keep_distinct_items(stream, state_dir)
    if kind == "frequencies":
        return _running.keep_item_frequencies(stream, state_dir, left, right)
    if kind == "sketch":
        if spec is None:
            raise ValueError("a sketch needs its spec")
        return _running.keep_count_sketch(stream, state_dir, spec, left, right)
    if kind == "windows":
        return _running.keep_windowed_counts(stream, state_dir)
    raise ValueError(f"unknown state kind {kind!r}")


def monitor_stream(stream: DataFrame, spec: SketchSpec, left: int, right: int, k: int, threshold: int,
                   state_dir: str, **run_options) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the threshold monitor and return its report row per stream, top-K table and ledger."""
    monitor = Monitor(stream.sparkSession, state_dir, spec, left, right, k, threshold)
    monitor.run(stream, **run_options)
    report, top = monitor.publish()
    return report, top, monitor.batch_ledger()
