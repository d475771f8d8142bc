"""Graph-shaping operators over edge tables.

An edge table has grouping columns (``by``, usually ``graph``) and endpoint columns ``u`` and ``v``.
Edges are undirected.  Rows with a null endpoint are dropped on entry; the "simple graph" holds
each unordered pair ``{u, v}`` with ``u != v`` once, smaller endpoint first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import AFFINE, HashFamily, HashRow, affine_hash, edge_part, sorted_triplet


def clean_edges(edges: DataFrame) -> DataFrame:
    """Rows with both endpoints present; repeats and self-loops are kept."""
    return edges.where(F.col("u").isNotNull() & F.col("v").isNotNull())


def edge_count(edges: DataFrame, by: Sequence[str] = ("graph",)) -> DataFrame:
    """Per group, the number of loaded rows with both endpoints, repeats and loops included.

    Groups whose rows all have a null endpoint are listed with 0.
    """
    by = list(by)
    return edges.groupBy(*by).agg(
        F.count(F.when(F.col("u").isNotNull() & F.col("v").isNotNull(), 1)).alias("n_edges"))


def simple_edges(edges: DataFrame, by: Sequence[str] = ("graph",), with_counts: bool = False) -> DataFrame:
    """The simple undirected graph: one row per unordered pair, ``u < v``, no loops.

    With ``with_counts``, ``n_rows`` tells how many loaded rows, in either direction, gave the pair.
    """
    by = list(by)
    pairs = (clean_edges(edges).where(F.col("u") != F.col("v"))
             .select(*by, F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")))
    if with_counts:
        return pairs.groupBy(*by, "u", "v").agg(F.count("*").alias("n_rows"))
    return pairs.dropDuplicates([*by, "u", "v"])


def distinct_vertices(edges: DataFrame, by: Sequence[str] = ("graph",)) -> DataFrame:
    """Every endpoint of a loaded row once per group, vertices seen only in self-loops included."""
    by = list(by)
    return (clean_edges(edges)
            .select(*by, F.explode(F.array("u", "v")).alias("vertex"))
            .dropDuplicates([*by, "vertex"]))


def simple_degrees(simple: DataFrame, by: Sequence[str] = ("graph",)) -> DataFrame:
    """Degree of every vertex with at least one simple edge (partial aggregation per map task)."""
    by = list(by)
    return (simple.select(*by, F.explode(F.array("u", "v")).alias("vertex"))
            .groupBy(*by, "vertex").agg(F.count("*").alias("degree")))


def vertex_degrees(edges: DataFrame, by: Sequence[str] = ("graph",)) -> DataFrame:
    """Degree in the simple graph of every loaded vertex; vertices seen only in loops get 0.

    One pass: every row is seen from both ends, the (vertex, neighbour) pairs are de-duplicated
    (spread by the pair, so a hub's rows spread too), and each vertex counts its neighbours other
    than itself with map-side combining.
    """
    by = list(by)
    ends = F.array(F.struct(F.col("u").alias("vertex"), F.col("v").alias("other")),
                   F.struct(F.col("v").alias("vertex"), F.col("u").alias("other")))
    pairs = (clean_edges(edges).select(*by, F.inline(ends))
             .dropDuplicates([*by, "vertex", "other"]))
    return (pairs.groupBy(*by, "vertex")
            .agg(F.count(F.when(F.col("other") != F.col("vertex"), 1)).cast("bigint").alias("degree")))


def degree_distribution(degrees: DataFrame, by: Sequence[str] = ("graph",)) -> DataFrame:
    """How many vertices have each degree."""
    by = list(by)
    return degrees.groupBy(*by, "degree").agg(F.count("*").alias("n_vertices"))


def top_degree_vertices(degrees: DataFrame, k: int = 10, by: Sequence[str] = ("graph",)) -> DataFrame:
    """The ``k`` vertices of highest degree per group, ties to the smaller id, ranked 1..k.

    The rank filter lets Spark keep only the best ``k`` rows per group in each task before the
    shuffle, so a large group costs ``k`` rows per task, not all its vertices.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy(F.desc("degree"), F.asc("vertex"))
    return (degrees.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*by, F.col("rank").cast("int").alias("rank"), "vertex", "degree"))


def vertex_adjacency(edges: DataFrame, by: Sequence[str] = ("graph",)) -> DataFrame:
    """Sorted neighbour list of every loaded vertex; a looped vertex lists itself.

    Pairs are deduplicated before grouping, so each list holds distinct neighbours only.
    """
    by = list(by)
    ends = F.array(F.struct(F.col("u").alias("vertex"), F.col("v").alias("neighbor")),
                   F.struct(F.col("v").alias("vertex"), F.col("u").alias("neighbor")))
    pairs = (clean_edges(edges).select(*by, F.inline(ends))
             .dropDuplicates([*by, "vertex", "neighbor"]))
    return (pairs.groupBy(*by, "vertex")
            .agg(F.array_sort(F.collect_list("neighbor")).alias("neighbors")))


def color_vertices(edges: DataFrame, row: HashRow, colors: int, by: Sequence[str] = ("graph",),
                   family: HashFamily = AFFINE) -> DataFrame:
    """The colour of every loaded vertex, by default ``((a*vertex + b) mod 8191) mod colors``."""
    by = list(by)
    return (distinct_vertices(edges, by)
            .select(*by, "vertex", family.bucket("vertex", row, colors).alias("color")))


def monochromatic_edges(edges: DataFrame, row: HashRow, colors: int, family: HashFamily = AFFINE) -> DataFrame:
    """Loaded rows whose two endpoints share a colour, with that colour; nothing is deduplicated."""
    cu, cv = family.bucket("u", row, colors), family.bucket("v", row, colors)
    return (clean_edges(edges).where(cu == cv)
            .select("edge_id", "graph", cu.alias("color"), "u", "v"))


def split_edges(edges: DataFrame, row: HashRow, parts: int) -> DataFrame:
    """Assign every loaded row to a part by the cubic hash of its unordered endpoint pair."""
    return (clean_edges(edges)
            .select("edge_id", "graph", edge_part("u", "v", row, parts).alias("part"), "u", "v"))


def replicate_by_triplet(edges: DataFrame, row: HashRow, colors: int) -> DataFrame:
    """Copy every loaded row to the ``colors`` keys ``sort(colour(u), colour(v), i)``."""
    cu = affine_hash(F.col("u"), row.a, row.b, colors)
    cv = affine_hash(F.col("v"), row.a, row.b, colors)
    copies = (clean_edges(edges)
              .select("edge_id", "graph", "u", "v", cu.alias("cu"), cv.alias("cv"),
                      F.explode(F.sequence(F.lit(0), F.lit(colors - 1))).alias("copy")))
    c1, c2, c3 = sorted_triplet(F.col("cu"), F.col("cv"), F.col("copy"))
    return copies.select("edge_id", F.col("copy").cast("int").alias("copy"), "graph",
                         c1.cast("int").alias("c1"), c2.cast("int").alias("c2"), c3.cast("int").alias("c3"),
                         "u", "v")


def triplet_keys(colors: int) -> list[tuple[int, int, int]]:
    """All sorted colour triplets ``c1 <= c2 <= c3`` below ``colors``."""
    return [(a, b, c) for a in range(colors) for b in range(a, colors) for c in range(b, colors)]


def triplet_subgraph_sizes(edges: DataFrame, row: HashRow, colors: int) -> DataFrame:
    """How many edge copies the triplet method sends to each key, zero keys included.

    Rows are first counted per colour pair (at most ``colors**2`` groups per graph), and only
    those counts are spread over the ``colors`` keys of each pair.
    """
    cu = affine_hash(F.col("u"), row.a, row.b, colors)
    cv = affine_hash(F.col("v"), row.a, row.b, colors)
    per_pair = (clean_edges(edges).groupBy("graph", cu.alias("cu"), cv.alias("cv"))
                .agg(F.count("*").alias("n")))
    c1, c2, c3 = sorted_triplet(F.col("cu"), F.col("cv"), F.col("i"))
    spread = (per_pair.select("graph", "cu", "cv", "n",
                              F.explode(F.sequence(F.lit(0), F.lit(colors - 1))).alias("i"))
              .groupBy("graph", c1.alias("c1"), c2.alias("c2"), c3.alias("c3"))
              .agg(F.sum("n").alias("n_copies")))
    grid = triplet_grid(edges.select("graph").distinct(), colors)
    return (grid.join(spread, ["graph", "c1", "c2", "c3"], "left")
            .select("graph", "c1", "c2", "c3", F.coalesce("n_copies", F.lit(0)).cast("bigint").alias("n_copies")))


def triplet_grid(groups: DataFrame, colors: int) -> DataFrame:
    """Every group crossed with every sorted colour triplet, generated per row (no join)."""
    keys = F.array(*[F.struct(F.lit(a).alias("c1"), F.lit(b).alias("c2"), F.lit(c).alias("c3"))
                     for a, b, c in triplet_keys(colors)])
    return groups.select("*", F.inline(keys))


def value_grid(groups: DataFrame, name: str, count: int) -> DataFrame:
    """Every group crossed with the values ``0 .. count-1`` of column ``name``, per row."""
    return groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name))
