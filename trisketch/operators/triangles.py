"""Exact triangle counting and the two sampling estimators, as DataFrame jobs.

The exact count works on the simple graph of each group (columns ``by``):

1. every vertex gets a rank ``(degree, id)`` and each edge points from its lower-ranked endpoint
   to the higher one; a vertex then has at most ``sqrt(2m)`` out-neighbours, even a hub, because
   each of them has a degree at least as large as its own;
2. out-neighbours are collected per vertex, sorted by rank (one bounded list per vertex), and stored;
3. each oriented edge ``u -> v`` meets the lists of both endpoints, and ``N+(u) ∩ N+(v)`` are
   exactly the third corners ``w`` of the triangles whose two lowest-ranked vertices are ``u, v``,
   so each triangle is found once, at one edge.  Only the part of ``N+(u)`` ranked after ``v``
   can meet ``N+(v)``, so only that suffix travels with the edge.

No step emits pairs of neighbours: the work per edge is one list intersection and the output per
edge is one row.  Joins keyed by a vertex are salted for hub vertices (see ``skew``), because a hub
is the destination of a large share of all oriented edges.

The colour estimator keeps only the edges whose endpoints share a colour and counts triangles per
colour class, times ``C**2``; the part estimator counts triangles per edge part, times ``C**2``.
Whether a sample keeps an edge follows from the edge's ends.  So the edges that any sample keeps make one
graph, whose triangles are listed once, and each counts for the samples that keep its three edges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import AFFINE, HashFamily, HashRow, edge_part, sorted_triplet
from trisketch.operators.graph import simple_degrees
from trisketch.operators.skew import DEFAULT_MAX_HOT, find_hot_keys, salted_join
from trisketch.storage import materialize


# Entries of one out-list that a single row expands into suffixes.
CHUNK = 1024


class TriangleJob:
    """The oriented-intersection plan over one simple edge table ``(*by, u, v)`` with ``u < v``.

    ``split_rows`` and ``max_hot`` tune the salting of hub vertices (rows of one vertex per task,
    and the most vertices treated as hubs), ``chunk`` the expansion of long out-lists.  ``tag`` names a
    column of the edges that goes with them to the triangles they close.
    """

    def __init__(self, simple: DataFrame, by: Sequence[str] = ("graph",), split_rows: int | None = None,
                 max_hot: int = DEFAULT_MAX_HOT, tag: str | None = None, chunk: int = CHUNK):
        self.by = list(by)
        self.tags = [tag] if tag else []
        self.chunk = chunk
        # The edge set is read by the degree count and by both orientation joins: compute it once.
        self.simple = materialize(simple)
        # Degrees feed the orientation and the hub test; they are computed once and stored.
        self.degrees = materialize(simple_degrees(self.simple, self.by))
        self.hot = find_hot_keys(self.degrees, [*self.by, "vertex"], "degree", split_rows, max_hot)

    def _hot_as(self, name: str) -> DataFrame | None:
        return None if self.hot is None else self.hot.withColumnRenamed("vertex", name)

    def oriented(self) -> DataFrame:
        """Edges ``src -> dst`` from the lower to the higher ``(degree, id)``, with ``dst_degree``.

        An edge to a vertex without another one can't be in a triangle and is left out.
        """
        by = self.by
        deg_u = self.degrees.select(*by, F.col("vertex").alias("u"), F.col("degree").alias("du"))
        deg_v = self.degrees.select(*by, F.col("vertex").alias("v"), F.col("degree").alias("dv"))
        with_u = salted_join(self.simple, deg_u, [*by, "u"], self._hot_as("u"), ["v"])
        with_both = salted_join(with_u, deg_v, [*by, "v"], self._hot_as("v"), ["u"])
        u_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
        return with_both.where("du > 1 and dv > 1").select(
            *by, F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("src"),
            F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("dst"),
            F.when(u_first, F.col("dv")).otherwise(F.col("du")).alias("dst_degree"), *self.tags)

    @cached_property
    def tagged(self) -> DataFrame:
        """The oriented edges with their tags, stored: out-lists and the triangles' sides come from them."""
        return materialize(self.oriented())

    @cached_property
    def out_lists(self) -> DataFrame:
        """Every vertex's out-neighbours by rising rank, as ``src`` and ``out``; computed once and stored."""
        entry = F.struct("dst_degree", "dst", *self.tags)
        edges = self.tagged if self.tags else self.oriented()
        return materialize(edges.groupBy(*self.by, "src").agg(F.array_sort(F.collect_list(entry)).alias("out")))

    def _lists_to_expand(self) -> DataFrame:
        """The out-lists as ``u`` and ``out``; a list longer than ``chunk`` once from every ``chunk``-th entry on.

        The suffixes of a list of ``d`` entries hold about ``d * d / 2`` values.  Cut and spread like
        this, no task writes more than ``chunk`` suffixes of one list in a row.
        """
        lists = self.out_lists.select(*self.by, F.col("src").alias("u"), "out")
        longest = lists.agg(F.max(F.size("out"))).first()[0] or 0
        if longest <= self.chunk:
            return lists
        starts = F.sequence(F.lit(1), F.size("out"), F.lit(self.chunk))
        return (lists.select(*self.by, "u", "out", F.explode(starts).alias("start"))
                .select(*self.by, "u", "start", F.slice("out", F.col("start"), F.size("out")).alias("out"))
                .repartition(*self.by, "u", "start").drop("start"))

    def closing(self) -> DataFrame:
        """One row per oriented edge ``u -> v`` that can close a triangle:
        ``common`` = the third corners of the triangles found at this edge.

        Out-lists are sorted by rank.  A third corner ``w`` ranks above ``v``, so the row for
        ``u -> v`` carries only the part of ``N+(u)`` after ``v``; rows with nothing after ``v``
        are dropped before the shuffle.  This halves the shuffled list volume.
        """
        by = self.by
        heads_of = F.posexplode(F.slice("out", 1, self.chunk))
        tails = (self._lists_to_expand().select(*by, "u", "out", heads_of.alias("pos", "head"))
                 .select(*by, "u", F.col("head.dst").alias("v"), *(F.col(f"head.{t}").alias(t) for t in self.tags),
                         F.transform(F.slice("out", F.col("pos") + 2, F.size("out") - F.col("pos") - 1),
                                     lambda x: x["dst"]).alias("nu"))
                 .where(F.size("nu") > 0))
        heads = self.out_lists.select(*by, F.col("src").alias("v"), F.transform("out", lambda x: x["dst"]).alias("nv"))
        joined = salted_join(tails, heads, [*by, "v"], self._hot_as("v"), ["u"])
        return joined.select(*by, "u", "v", *self.tags, F.array_intersect("nu", "nv").alias("common"))

    def listed(self) -> DataFrame:
        """One row per triangle ``u, v, w`` with the tags of its edges as ``uv``, ``uw`` and ``vw``."""
        by, (tag,) = self.by, self.tags
        found = self.closing().select(*by, "u", "v", F.col(tag).alias("uv"), F.explode("common").alias("w"))
        # Third corners rank above both ends, so their edges point at them.
        for end in ("u", "v"):
            edges = self.tagged.select(*by, F.col("src").alias(end), F.col("dst").alias("w"), F.col(tag).alias(f"{end}w"))
            found = found.join(edges, [*by, end, "w"])
        return found

    def per_group(self) -> DataFrame:
        """Triangles per group present in the closing step (groups without triangles may be absent)."""
        return (self.closing().groupBy(*self.by)
                .agg(F.sum(F.size("common")).cast("bigint").alias("triangles")))

    def per_vertex(self) -> DataFrame:
        """Triangles through each vertex that is a corner of at least one triangle."""
        by = self.by
        c = self.closing().where(F.size("common") > 0)
        t = F.size("common").cast("bigint")
        # One pass over the closing rows: both ends of the edge get all its triangles, and each
        # third corner gets one.
        corners = F.concat(
            F.array(F.struct(F.col("u").alias("vertex"), t.alias("t")),
                    F.struct(F.col("v").alias("vertex"), t.alias("t"))),
            F.transform("common", lambda w: F.struct(w.alias("vertex"), F.lit(1).cast("bigint").alias("t"))))
        return (c.select(*by, F.inline(corners))
                .groupBy(*by, "vertex").agg(F.sum("t").alias("triangles")))

    def per_triplet(self, row: HashRow, colors: int, family: HashFamily = AFFINE) -> DataFrame:
        """Triangles per sorted colour triplet of their corners.

        Each list of third corners is read once, and its colours are counted within the task, so what is
        shuffled grows with the number of triplets, not with triangles.
        """
        def colour(x: Column) -> Column:
            return family.bucket(x, row, colors)

        corners = self.closing().select(*self.by, colour(F.col("u")).alias("cu"), colour(F.col("v")).alias("cv"),
                                        F.explode(F.transform("common", colour)).alias("cw"))
        c1, c2, c3 = sorted_triplet(F.col("cu"), F.col("cv"), F.col("cw"))
        return (corners.groupBy(*self.by, c1.cast("int").alias("c1"), c2.cast("int").alias("c2"), c3.cast("int").alias("c3"))
                .agg(F.count("*").alias("triangles")))


def triangles_gained(old: DataFrame, new: DataFrame, by: Sequence[str] = ("graph",),
                     max_broadcast_keys: int = 1_000_000) -> DataFrame:
    """Per group, the triangles of ``old + new`` that use at least one edge of ``new``.

    Both inputs are simple edge tables ``(*by, u, v)`` with ``u < v`` and no edge in both; ``new``
    is the small side (one micro-batch).  The work is confined to the neighbourhoods of the new
    edges' endpoints: the old edge table is only scanned and filtered against those endpoints
    (broadcast when their number is within ``max_broadcast_keys``), never shuffled whole.

    Each new edge ``(u, v)`` walks the neighbours ``w`` of its lower-degree endpoint and looks up
    the pair from the other endpoint.  A triangle holding several new edges is counted only at
    the greatest of them (edges ordered by ``(u, v)``), so it is counted exactly once.
    """
    by = list(by)

    def adjacency(edges: DataFrame, is_new: bool) -> DataFrame:
        """Both directions of every edge, from one scan."""
        ends = F.array(F.struct(F.col("u").alias("x"), F.col("v").alias("y")),
                       F.struct(F.col("v").alias("x"), F.col("u").alias("y")))
        return edges.select(*by, F.inline(ends)).withColumn("new", F.lit(is_new))

    new = materialize(new.select(*by, "u", "v"))
    touched = materialize(adjacency(new, True).select(*by, "x").distinct())
    old_adj = adjacency(old.select(*by, "u", "v"), False)
    if touched.count() <= max_broadcast_keys:
        touched = F.broadcast(touched)
    adj = materialize(old_adj.join(touched, [*by, "x"], "left_semi").unionByName(adjacency(new, True)))
    deg = adj.groupBy(*by, "x").agg(F.count("*").alias("d"))
    with_deg = (new.join(deg.select(*by, F.col("x").alias("u"), F.col("d").alias("du")), [*by, "u"])
                .join(deg.select(*by, F.col("x").alias("v"), F.col("d").alias("dv")), [*by, "v"]))
    u_low = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    edges = with_deg.select(*by, "u", "v", F.when(u_low, F.col("u")).otherwise(F.col("v")).alias("s"),
                            F.when(u_low, F.col("v")).otherwise(F.col("u")).alias("t"))
    walks = (edges.join(adj.select(*by, F.col("x").alias("s"), F.col("y").alias("w"), F.col("new").alias("new_sw")),
                        [*by, "s"])
             .where(F.col("w") != F.col("t")))
    closed = walks.join(adj.select(*by, F.col("x").alias("t"), F.col("y").alias("w"), F.col("new").alias("new_tw")),
                        [*by, "t", "w"])

    def before(p: str, q: str) -> Column:
        lo, hi = F.least(p, q), F.greatest(p, q)
        return (lo < F.col("u")) | ((lo == F.col("u")) & (hi < F.col("v")))

    keep = (~F.col("new_sw") | before("s", "w")) & (~F.col("new_tw") | before("t", "w"))
    return closed.where(keep).groupBy(*by).agg(F.count("*").cast("bigint").alias("triangles"))


def zero_fill(counts: DataFrame, groups: DataFrame, keys: Sequence[str], value: str = "triangles") -> DataFrame:
    """Every row of ``groups`` with its count from ``counts``, 0 where absent."""
    keys = list(keys)
    return (groups.join(counts, keys, "left")
            .select(*keys, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)))


# Tells of an edge's two ends whether a sample keeps the edge.
Keeps = Callable[[str, str], Column]


def every_edge() -> dict[str, Keeps]:
    """The whole graph, as a sample for ``sampled_triangles``."""
    return {"all": lambda a, b: F.lit(True)}


def sampled_triangles(simple: DataFrame, samples: Mapping[str, Keeps], by: Sequence[str] = ("graph",), **tuning) -> DataFrame:
    """Per group and ``sample``, the ``triangles`` whose three edges the sample keeps (none: no row).

    Edges that no sample keeps are left out first.  The others are counted in one plan, however many samples keep them.
    """
    by, kept = list(by), F.lit(False)
    for keeps in samples.values():
        kept = kept | keeps("u", "v")
    corners = (TriangleJob(simple.where(kept), by, **tuning).closing()
               .select(*by, "u", "v", F.explode("common").alias("w")))
    holding = [F.when(keeps("u", "v") & keeps("u", "w") & keeps("v", "w"), F.lit(name)) for name, keeps in samples.items()]
    return (corners.select(*by, F.explode(F.array_compact(F.array(*holding))).alias("sample"))
            .groupBy(*by, "sample").agg(F.count("*").alias("triangles")))


def count_triangles(simple: DataFrame, groups: DataFrame, by: Sequence[str] = ("graph",),
                    counted: DataFrame | None = None, **tuning) -> DataFrame:
    """Exact triangles per group of ``groups`` (0 for groups without any).

    ``counted`` holds ``sampled_triangles`` with ``every_edge`` among the samples, where others are counted as well.
    """
    found = (TriangleJob(simple, by, **tuning).per_group() if counted is None
             else counted.where(F.col("sample") == "all").drop("sample"))
    return zero_fill(found, groups, by)


class Coloring(NamedTuple):
    """One colouring of the vertices: its key in the result, hash row, number of colours and kind of hash."""

    key: int | str
    row: HashRow
    colors: int
    family: HashFamily = AFFINE


def color_samples(simple: DataFrame, variants: Sequence[tuple], group: str = "graph", key: str = "run") -> DataFrame:
    """Simple edges kept by each colouring: ``(group, key, colors, color, u, v)``.

    ``variants`` lists ``Coloring`` values or plain tuples of the same fields.  An edge appears once for
    every variant in which its endpoints share a colour, so with ``C`` colours the sample holds
    about ``1/C`` of the edges per variant, never a full copy per variant.
    """
    kept = []
    for value, row, colors, family in (Coloring(*v) for v in variants):
        cu, cv = family.bucket("u", row, colors), family.bucket("v", row, colors)
        kept.append(F.when(cu == cv, F.struct(F.lit(value).alias("k"), F.lit(colors).alias("colors"),
                                               cu.alias("color"))))
    return (simple.select(group, "u", "v", F.explode(F.array(*kept)).alias("s"))
            .where(F.col("s").isNotNull())
            .select(group, F.col("s.k").alias(key), F.col("s.colors").alias("colors"),
                    F.col("s.color").alias("color"), "u", "v"))


def color_keeps(variants: Sequence[tuple]) -> dict[str, Keeps]:
    """Each colouring as a sample of the edges whose ends share a colour."""
    def keeps(row: HashRow, colors: int, family: HashFamily) -> Keeps:
        return lambda a, b: family.bucket(a, row, colors) == family.bucket(b, row, colors)

    return {f"color {v.key}": keeps(v.row, v.colors, v.family) for v in (Coloring(*v) for v in variants)}


def color_estimates(simple: DataFrame, groups: DataFrame, variants: Sequence[tuple], group: str = "graph",
                    key: str = "run", counted: DataFrame | None = None, **tuning) -> DataFrame:
    """Per group and variant: ``estimate = C**2 * triangles whose corners share one colour``.

    Every group of ``groups`` gets a row for every variant, 0 when the sample has no triangle.  ``counted`` holds
    ``sampled_triangles`` with ``color_keeps(variants)`` among the samples, where others are counted as well.
    """
    if counted is None:
        counted = sampled_triangles(simple, color_keeps(variants), [group], **tuning)
    grid = groups.select(group, F.inline(F.array(*[
        F.struct(F.lit(v).alias(key), F.lit(c).alias("colors"), F.lit(f"color {v}").alias("sample")) for v, _, c, *_ in variants])))
    return (grid.join(counted, [group, "sample"], "left")
            .select(group, key, "colors", (F.coalesce("triangles", F.lit(0)) * F.col("colors") * F.col("colors"))
                    .cast("bigint").alias("estimate")))


def triangles_per_color(simple: DataFrame, groups: DataFrame, row: HashRow, colors: int,
                        group: str = "graph", family: HashFamily = AFFINE, **tuning) -> DataFrame:
    """Triangles whose three corners all have colour ``c``, for every group and ``c < colors``."""
    samples = color_samples(simple, [(0, row, colors, family)], group, "run")
    per_class = TriangleJob(samples, [group, "run", "colors", "color"], **tuning).per_group()
    grid = groups.select(group, F.explode(F.sequence(F.lit(0), F.lit(colors - 1))).alias("color"))
    return zero_fill(per_class.select(group, "color", "triangles"), grid, [group, "color"])


def median_estimate(per_run: DataFrame, group: str = "graph") -> DataFrame:
    """Exact median of the run estimates per group (mean of the middle two), truncated to zero."""
    return per_run.groupBy(group).agg(
        F.count("*").cast("int").alias("runs"),
        truncate(F.median("estimate")).alias("estimate"))


def part_keeps(row: HashRow, parts: int) -> dict[str, Keeps]:
    """Each of the ``parts`` edge parts as a sample."""
    def keeps(part: int) -> Keeps:
        return lambda a, b: edge_part(a, b, row, parts) == part

    return {f"part {part}": keeps(part) for part in range(parts)}


def triangles_per_part(simple: DataFrame, groups: DataFrame, row: HashRow, parts: int, group: str = "graph",
                       counted: DataFrame | None = None, **tuning) -> DataFrame:
    """Triangles whose three edges share part ``p``, for every group and ``p < parts``.

    ``counted`` holds ``sampled_triangles`` with ``part_keeps(row, parts)`` among the samples, where others are
    counted as well.
    """
    if counted is None:
        counted = sampled_triangles(simple, part_keeps(row, parts), [group], **tuning)
    grid = groups.select(group, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    named = grid.withColumn("sample", F.concat(F.lit("part "), "part"))
    return zero_fill(named.join(counted, [group, "sample"]).select(group, "part", "triangles"), grid, [group, "part"])


def scaled_total(per_key: DataFrame, factor: int, group: str = "graph") -> DataFrame:
    """``factor * sum(triangles)`` per group."""
    return per_key.groupBy(group).agg((F.sum("triangles") * F.lit(factor)).cast("bigint").alias("estimate"))


def truncate(x: Column) -> Column:
    """Round a double toward zero, as a bigint."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("bigint")
