"""A mergeable signed Count Sketch as DataFrame operations.

For sketch row ``j`` an item ``x`` goes to bucket ``((a_j*x + b_j) mod 8191) mod W`` with sign
``1 - 2*(q_j(x) mod 2)``, ``q_j`` the cubic hash of row ``j``.  A cell's counter is the signed
sum of the frequencies of the items it receives.  Both hashes are stateless functions of the
item, so sketches built anywhere with the same coefficients add up cell by cell: the sketch of a
union is the sum of the sketches, whatever the order or grouping of the parts.

A sketch is stored sparsely as ``(*by, sketch_row, bucket, counter)``; a missing cell is 0.
Building one aggregates item frequencies, not raw rows, so each distinct item is expanded ``D``
ways once, and the aggregation combines map-side into at most ``D * W`` cells per group per task.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import AFFINE, HashFamily, HashRow, affine_hash, check_positive, sign_hash
from trisketch.operators.skew import find_hot_keys, salted_join
from trisketch.storage import materialize

# Largest sketch, in cells over all groups, joined by broadcasting it to every task.
MAX_BROADCAST_CELLS = 4_000_000


@dataclass(frozen=True)
class SketchSpec:
    """Depth (one hash row per sketch row) and width of a Count Sketch, and the hash of its buckets.

    A sketch wider than the default prime needs a ``family`` with a larger one.
    """

    rows: tuple[HashRow, ...]
    width: int
    family: HashFamily = AFFINE

    def __post_init__(self) -> None:
        check_positive(depth=len(self.rows), width=self.width)

    @property
    def depth(self) -> int:
        return len(self.rows)

    def to_json(self) -> str:
        spec = {"width": self.width, "rows": [r.to_dict() for r in self.rows]}
        if self.family != AFFINE:
            spec["family"] = [self.family.kind, self.family.prime]
        return json.dumps(spec, sort_keys=True)

    def entries(self, item: Column) -> Column:
        """Array of ``(sketch_row, bucket, sign)`` for ``item``, one per sketch row."""
        return F.array(*[F.struct(F.lit(j).alias("sketch_row"),
                                  self.family.bucket(item, r, self.width).alias("bucket"),
                                  sign_hash(item, r).alias("sign"))
                         for j, r in enumerate(self.rows)])


def cell_updates(freqs: DataFrame, spec: SketchSpec, by: Sequence[str] = ("stream",),
                 weight: str | None = "freq") -> DataFrame:
    """Per input row and sketch row, the signed update ``(*by, sketch_row, bucket, delta)``.

    ``weight`` names a frequency column; with ``None`` every row counts 1 (raw items).
    """
    by = list(by)
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    return (freqs.select(*by, w.alias("_w"), F.inline(spec.entries(F.col("item"))))
            .select(*by, "sketch_row", "bucket", (F.col("sign") * F.col("_w")).cast("bigint").alias("delta")))


def sketch_cells(freqs: DataFrame, spec: SketchSpec, by: Sequence[str] = ("stream",),
                 weight: str | None = "freq") -> DataFrame:
    """The sketch's touched cells (a cell may hold 0 when updates cancel)."""
    by = list(by)
    return (cell_updates(freqs, spec, by, weight)
            .groupBy(*by, "sketch_row", "bucket").agg(F.sum("delta").cast("bigint").alias("counter")))


def merge_sketches(sketches: DataFrame, by: Sequence[str] = ("stream",)) -> DataFrame:
    """Add sketches of the same spec cell by cell (extra columns such as ``batch_id`` fold away)."""
    by = list(by)
    return (sketches.groupBy(*by, "sketch_row", "bucket")
            .agg(F.sum("counter").cast("bigint").alias("counter")))


def subtract_sketches(after: DataFrame, before: DataFrame, by: Sequence[str] = ("stream",)) -> DataFrame:
    """``after - before``, cell by cell: the sketch of the change in every item's frequency."""
    negated = before.withColumn("counter", -F.col("counter"))
    return merge_sketches(after.unionByName(negated), by)


def join_size_estimates(full: DataFrame, spec: SketchSpec, by: str = "stream") -> DataFrame:
    """For every pair of groups, the sketches' estimate of the size of their join on item.

    That is the median over sketch rows of the inner product of the two rows' counters, summed in
    decimals, which cannot overflow.  ``full`` lists every cell of every group (see ``full_sketch``), so
    the join on cells also brings together groups without a common item.
    """
    a = full.select(F.col(by).alias(f"{by}_a"), "sketch_row", "bucket", F.col("counter").cast("decimal(19,0)").alias("ca"))
    b = full.select(F.col(by).alias(f"{by}_b"), "sketch_row", "bucket", F.col("counter").cast("decimal(19,0)").alias("cb"))
    per_row = (a.join(b, ["sketch_row", "bucket"]).where(F.col(f"{by}_a") < F.col(f"{by}_b"))
               .groupBy(f"{by}_a", f"{by}_b", "sketch_row").agg(F.sum(F.col("ca") * F.col("cb")).alias("product")))
    return (per_row.groupBy(f"{by}_a", f"{by}_b").agg(F.collect_list("product").alias("all"))
            .select(f"{by}_a", f"{by}_b", median_of(F.col("all"), spec.depth).alias("est_join_size")))


def full_sketch(cells: DataFrame, groups: DataFrame, spec: SketchSpec, by: Sequence[str] = ("stream",)) -> DataFrame:
    """Every cell of every group, untouched cells as 0.  The grid is generated per group row."""
    by = list(by)
    grid = groups.select(*by, F.explode(F.sequence(F.lit(0), F.lit(spec.depth * spec.width - 1))).alias("_cell"))
    grid = grid.select(*by, (F.col("_cell") / spec.width).cast("int").alias("sketch_row"),
                       F.pmod(F.col("_cell"), F.lit(spec.width)).cast("int").alias("bucket"))
    return (grid.join(cells, [*by, "sketch_row", "bucket"], "left")
            .select(*by, "sketch_row", "bucket", F.coalesce("counter", F.lit(0)).cast("bigint").alias("counter")))


def median_of(values: Column, count: int) -> Column:
    """Median of an array column holding exactly ``count`` numbers, as a double (mean of the
    middle two for an even count)."""
    s = F.array_sort(values)
    if count % 2:
        return F.get(s, count // 2).cast("double")
    return (F.get(s, count // 2 - 1).cast("double") + F.get(s, count // 2).cast("double")) / 2.0


def dense_sketches(cells: DataFrame, cell_id: Column, n_cells: int, by: Sequence[str]) -> DataFrame:
    """One row per group holding all its counters as an array indexed by ``cell_id`` (untouched
    cells 0), so a lookup is one array access instead of a search through a map."""
    by = list(by)
    ids = cells.select(*by, cell_id.alias("_id"), "counter")
    grid = ids.select(*by).distinct().select(*by, F.explode(F.sequence(F.lit(0), F.lit(n_cells - 1))).alias("_id"))
    full = grid.join(ids, [*by, "_id"], "left").select(*by, "_id", F.coalesce("counter", F.lit(0)).alias("counter"))
    return (full.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("_id", "counter"))).alias("_cells"))
            .select(*by, F.transform("_cells", lambda c: c["counter"]).alias("_sketch")))


def _lookup(index: Column) -> Column:
    return F.coalesce(F.get(F.col("_sketch"), index), F.lit(0).cast("bigint"))


def point_estimates(keys: DataFrame, cells: DataFrame, spec: SketchSpec, by: Sequence[str] = ("stream",),
                    max_broadcast_cells: int = MAX_BROADCAST_CELLS) -> DataFrame:
    """Per key ``(*by, item)``: ``est_freq`` = the median over sketch rows of ``sign * counter``.

    Untouched cells count as 0 and every sketch row takes part.  The sketch is stored and
    its size checked: up to ``max_broadcast_cells`` it is shipped to every task as one dense
    counter array per group and the keys are never shuffled; beyond that, keys are expanded per sketch row and
    joined to the cells with hot cells salted.
    """
    by = list(by)
    cells = materialize(cells.select(*by, "sketch_row", "bucket", "counter"))
    n_dense = cells.select(*by).distinct().count() * spec.depth * spec.width
    if n_dense <= max_broadcast_cells:
        cell_id = F.col("sketch_row") * F.lit(spec.width) + F.col("bucket")
        sketches = dense_sketches(cells, cell_id, spec.depth * spec.width, by)
        joined = keys.join(F.broadcast(sketches), by, "left")
        item = F.col("item")
        ests = F.array(*[sign_hash(item, r) * _lookup(F.lit(j * spec.width) + spec.family.bucket(item, r, spec.width))
                         for j, r in enumerate(spec.rows)])
        return joined.select(*keys.columns, median_of(ests, spec.depth).alias("est_freq"))
    expanded = keys.select(*by, "item").distinct().select(*by, "item", F.inline(spec.entries(F.col("item"))))
    load = expanded.groupBy(*by, "sketch_row", "bucket").agg(F.count("*").alias("n"))
    hot = find_hot_keys(load, [*by, "sketch_row", "bucket"], "n")
    joined = salted_join(expanded, cells, [*by, "sketch_row", "bucket"], hot, ["item"], "left")
    signed = F.col("sign") * F.coalesce(F.col("counter"), F.lit(0))
    est = (joined.groupBy(*by, "item").agg(F.collect_list(signed).alias("_e"))
           .select(*by, "item", median_of(F.col("_e"), spec.depth).alias("est_freq")))
    return keys.join(est, [*by, "item"], "left")


def estimate_f2(full: DataFrame, spec: SketchSpec, by: Sequence[str] = ("stream",)) -> DataFrame:
    """Per group: ``f2_est`` = median over sketch rows of the sum of squared counters (exact in
    decimal, returned as a double).  ``full`` must list every cell (see ``full_sketch``)."""
    by = list(by)
    sq = F.col("counter").cast("decimal(38,0)") * F.col("counter").cast("decimal(38,0)")
    per_row = full.groupBy(*by, "sketch_row").agg(F.sum(sq).alias("_f2"))
    return (per_row.groupBy(*by).agg(F.collect_list("_f2").alias("_all"))
            .select(*by, median_of(F.col("_all"), spec.depth).alias("f2_est")))


def grid_cells(freqs: DataFrame, rows: Sequence[HashRow], widths: Sequence[int],
               by: Sequence[str] = ("stream",)) -> DataFrame:
    """Cells of the sketches of every width in ``widths`` with all ``rows``, in one aggregation:
    ``(*by, width, sketch_row, bucket, counter)``.  A sketch of depth ``D`` is the rows ``j < D``."""
    by = list(by)
    item = F.col("item")
    entries = F.array(*[F.struct(F.lit(w).alias("width"), F.lit(j).alias("sketch_row"),
                                 affine_hash(item, r.a, r.b, w).alias("bucket"), sign_hash(item, r).alias("sign"))
                        for w in widths for j, r in enumerate(rows)])
    return (freqs.select(*by, "freq", F.inline(entries))
            .groupBy(*by, "width", "sketch_row", "bucket")
            .agg(F.sum(F.col("sign") * F.col("freq")).cast("bigint").alias("counter")))


def grid_point_estimates(keys: DataFrame, cells: DataFrame, rows: Sequence[HashRow], widths: Sequence[int],
                         depths: Sequence[int], by: Sequence[str] = ("stream",),
                         max_broadcast_cells: int = MAX_BROADCAST_CELLS) -> DataFrame:
    """Point estimates of every key under every (depth, width) sketch of ``grid_cells``:
    ``keys`` columns plus ``depth``, ``width`` and ``est_freq``.

    One size-checked counter array per group holds all grid sketches, so the keys are read once for the
    whole grid.  Beyond the size bound, each grid point falls back to ``point_estimates``.
    """
    by = list(by)
    widths, depths = list(widths), list(depths)
    cells = materialize(cells.select(*by, "width", "sketch_row", "bucket", "counter"))
    n_dense = cells.select(*by).distinct().count() * len(rows) * sum(widths)
    if n_dense > max_broadcast_cells:
        parts = []
        for w in widths:
            for d in depths:
                one = cells.where(F.col("width") == w).drop("width")
                est = point_estimates(keys, one.where(F.col("sketch_row") < d), SketchSpec(tuple(rows[:d]), w), by)
                parts.append(est.withColumn("depth", F.lit(d)).withColumn("width", F.lit(w)))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    depth_max = len(rows)
    offsets, acc = {}, 0
    for w in widths:
        offsets[w] = acc
        acc += depth_max * w
    offset = F.lit(0)
    for w in widths:
        offset = F.when(F.col("width") == w, F.lit(offsets[w])).otherwise(offset)
    cell_id = offset + F.col("sketch_row") * F.col("width") + F.col("bucket")
    sketches = dense_sketches(cells, cell_id, acc, by)
    joined = keys.join(F.broadcast(sketches), by, "left")
    item = F.col("item")
    signed = {}
    for w in widths:
        for j, r in enumerate(rows):
            signed[(w, j)] = sign_hash(item, r) * _lookup(F.lit(offsets[w] + j * w) + affine_hash(item, r.a, r.b, w))
    points = F.array(*[F.struct(F.lit(d).alias("depth"), F.lit(w).alias("width"),
                                median_of(F.array(*[signed[(w, j)] for j in range(d)]), d).alias("est_freq"))
                       for w in widths for d in depths])
    return joined.select(*keys.columns, F.inline(points))


def grid_f2(cells: DataFrame, depths: Sequence[int], by: Sequence[str] = ("stream",)) -> DataFrame:
    """Per group, depth and width: the median over rows ``j < depth`` of the sum of squared
    counters.  ``cells`` are the touched cells of ``grid_cells``; a group with interval items
    touches every row, and a group without any is absent (its estimate is 0)."""
    by = list(by)
    sq = F.col("counter").cast("decimal(38,0)") * F.col("counter").cast("decimal(38,0)")
    per_row = cells.groupBy(*by, "width", "sketch_row").agg(F.sum(sq).alias("_f2"))
    rows = per_row.groupBy(*by, "width").agg(
        F.array_sort(F.collect_list(F.struct("sketch_row", "_f2"))).alias("_rows"))
    points = F.array(*[F.struct(F.lit(d).alias("depth"),
                                median_of(F.transform(F.slice("_rows", 1, d), lambda x: x["_f2"]), d).alias("f2_est"))
                       for d in depths])
    return rows.select(*by, "width", F.inline(points))
