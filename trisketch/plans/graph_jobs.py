"""Graph jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding ``graph_edges`` (and ``hash_rows`` for
the hashed methods), and returns a DataFrame.  Parameters default to
``C = 4`` colours or parts, ``R = 5`` runs, hash rows ``0 .. R-1``.

Rows with a null endpoint are dropped first.  Counting works on each graph's simple graph, where
repeats, reversed copies and self-loops add nothing; raw edge counts keep them.  Beside most jobs
is a constant holding SQL that states the same result, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import AFFINE, CUBIC_PRIME, HashFamily, HashRow, check_positive, load_hash_rows
from trisketch.operators import communities
from trisketch.operators import graph as G
from trisketch.operators import triangles as T
from trisketch.operators import truss
from trisketch.operators.missing_links import missing_links
from trisketch.plans.sql_text import DEGREES_CTE, SIMPLE_EDGES_CTE, affine, cubic, part, pmod
from trisketch.sources.tables import read_table
from trisketch.storage import fresh_folder, materialize, write_table

COLORS = 4
RUNS = 5
SWEEP_COLORS = (1, 2, 4, 8)
TOP_K = 10


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_edges")


def _rows(spark: SparkSession, tables_dir: str, count: int) -> list[HashRow]:
    return load_hash_rows(read_table(spark, tables_dir, "hash_rows"), count)


def _graphs(edges: DataFrame) -> DataFrame:
    return edges.select("graph").distinct()


# ---------------------------------------------------------------- loading and shape

EDGE_COUNT_SQL = """
SELECT graph, CAST(count(CASE WHEN u IS NOT NULL AND v IS NOT NULL THEN 1 END) AS BIGINT) AS n_edges
FROM graph_edges GROUP BY graph"""


def edge_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph, loaded rows with both endpoints, repeats, reversed copies and loops included."""
    return G.edge_count(_edges(spark, tables_dir))


EDGE_QUALITY_SUMMARY_SQL = """
WITH k AS (
  SELECT graph, least(u, v) AS lo, greatest(u, v) AS hi,
         CASE WHEN u IS NULL OR v IS NULL THEN 'null' WHEN u = v THEN 'loop' ELSE 'pair' END AS kind
  FROM graph_edges
), p AS (SELECT graph, lo, hi, kind, count(*) AS n FROM k GROUP BY ALL)
SELECT graph,
  CAST(sum(n) AS BIGINT) AS n_rows,
  CAST(sum(CASE WHEN kind = 'null' THEN n ELSE 0 END) AS BIGINT) AS n_null,
  CAST(sum(CASE WHEN kind = 'loop' THEN n ELSE 0 END) AS BIGINT) AS n_loops,
  CAST(count(CASE WHEN kind = 'pair' THEN 1 END) AS BIGINT) AS n_simple,
  CAST(sum(CASE WHEN kind = 'pair' THEN n ELSE 0 END) - count(CASE WHEN kind = 'pair' THEN 1 END) AS BIGINT) AS n_repeats
FROM p GROUP BY graph"""


def edge_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph: all rows, rows with a null endpoint, loops, distinct simple pairs and repeats.

    One pass: rows are first counted per (graph, unordered pair, kind) with map-side combining,
    then folded per graph, so a hot pair never reaches one task in full.
    """
    e = _edges(spark, tables_dir)
    kind = (F.when(F.col("u").isNull() | F.col("v").isNull(), F.lit("null"))
            .when(F.col("u") == F.col("v"), F.lit("loop")).otherwise(F.lit("pair")))
    per_pair = (e.groupBy("graph", F.least("u", "v").alias("lo"), F.greatest("u", "v").alias("hi"),
                          kind.alias("kind"))
                .agg(F.count("*").alias("n")))
    is_pair = F.col("kind") == "pair"
    return (per_pair.groupBy("graph").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("kind") == "null", F.col("n")).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(F.when(F.col("kind") == "loop", F.col("n")).otherwise(0)).cast("bigint").alias("n_loops"),
        F.count(F.when(is_pair, 1)).cast("bigint").alias("n_simple"),
        (F.sum(F.when(is_pair, F.col("n")).otherwise(0)) - F.count(F.when(is_pair, 1))).cast("bigint").alias("n_repeats")))


SIMPLE_GRAPH_EDGES_SQL = """
SELECT graph, least(u, v) AS u, greatest(u, v) AS v, CAST(count(*) AS BIGINT) AS n_rows
FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v GROUP BY ALL"""


def simple_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each graph's simple edge set (smaller endpoint first, with its row count) as a table.

    The table lands in a new folder under the session's checkpoint folder, ready for later
    triangle jobs; the returned DataFrame reads it back.
    """
    simple = G.simple_edges(_edges(spark, tables_dir), with_counts=True)
    return write_table(simple, fresh_folder(spark, "simple_graph_edges"))


DISTINCT_VERTICES_SQL = """
SELECT DISTINCT graph, x AS vertex FROM (
  SELECT graph, u AS x FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL
  UNION ALL SELECT graph, v FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL)"""


def distinct_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph, every endpoint of a loaded row once."""
    return G.distinct_vertices(_edges(spark, tables_dir))


VERTEX_ADJACENCY_SQL = """
WITH c AS (SELECT graph, u, v FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL),
p AS (SELECT graph, u AS vertex, v AS neighbor FROM c UNION ALL SELECT graph, v, u FROM c)
SELECT graph, vertex, list_sort(list_distinct(list(neighbor))) AS neighbors FROM p GROUP BY ALL"""


def vertex_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph and vertex, its sorted list of distinct neighbours."""
    return G.vertex_adjacency(_edges(spark, tables_dir))


VERTEX_DEGREES_SQL = "WITH " + SIMPLE_EDGES_CTE + "," + DEGREES_CTE + "\nSELECT graph, vertex, degree FROM deg"


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph and vertex, its degree in the simple graph (0 when seen only in loops)."""
    return G.vertex_degrees(_edges(spark, tables_dir))


DEGREE_DISTRIBUTION_SQL = ("WITH " + SIMPLE_EDGES_CTE + "," + DEGREES_CTE +
                           "\nSELECT graph, degree, CAST(count(*) AS BIGINT) AS n_vertices FROM deg GROUP BY ALL")


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph and degree value, how many vertices have it."""
    return G.degree_distribution(G.vertex_degrees(_edges(spark, tables_dir)))


TOP_DEGREE_VERTICES_SQL = ("WITH " + SIMPLE_EDGES_CTE + "," + DEGREES_CTE + """
SELECT graph, CAST(rank AS INTEGER) AS rank, vertex, degree FROM (
  SELECT graph, vertex, degree, row_number() OVER (PARTITION BY graph ORDER BY degree DESC, vertex) AS rank
  FROM deg) WHERE rank <= 10""")


def top_degree_vertices(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Per graph, the ``k`` vertices of highest degree (ties to the smaller id), ranked 1..k."""
    check_positive(k=k)
    return G.top_degree_vertices(G.vertex_degrees(_edges(spark, tables_dir)), k)


# ---------------------------------------------------------------- exact counting

COUNT_TRIANGLES_SQL = "WITH " + SIMPLE_EDGES_CTE + """,
t AS (SELECT graph, count(*) AS n FROM tri GROUP BY graph)
SELECT graphs.graph, CAST(coalesce(t.n, 0) AS BIGINT) AS triangles FROM graphs LEFT JOIN t USING (graph)"""


def count_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph, the exact number of triangles in its simple graph."""
    e = _edges(spark, tables_dir)
    return T.count_triangles(G.simple_edges(e), _graphs(e))


HUB_TRIANGLE_STRESS_SQL = """WITH e AS (
  SELECT DISTINCT least(u, v) AS lo, greatest(u, v) AS hi FROM hub_edges WHERE u <> v)
SELECT count(*) AS triangles FROM e a JOIN e b ON a.hi = b.lo JOIN e c ON c.lo = a.lo AND c.hi = b.hi"""


def hub_triangle_stress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact number of triangles of ``hub_edges``, one graph where a vertex touches a third of all edges."""
    edges = read_table(spark, tables_dir, "hub_edges").withColumn("graph", F.lit("hub"))
    one = spark.range(1).select(F.lit("hub").alias("graph"))
    return T.count_triangles(G.simple_edges(edges), one).select("triangles")


GRAPH_SUMMARY_SQL = "WITH " + SIMPLE_EDGES_CTE + "," + DEGREES_CTE + """,
t AS (SELECT graph, count(*) AS n FROM tri GROUP BY graph),
raw AS (SELECT graph, count(CASE WHEN u IS NOT NULL AND v IS NOT NULL THEN 1 END) AS n FROM graph_edges GROUP BY graph),
s AS (SELECT graph, count(*) AS n FROM e GROUP BY graph),
vx AS (SELECT graph, count(*) AS n, max(degree) AS md FROM deg GROUP BY graph)
SELECT graphs.graph, CAST(raw.n AS BIGINT) AS n_edges, CAST(coalesce(s.n, 0) AS BIGINT) AS n_simple_edges,
  CAST(coalesce(vx.n, 0) AS BIGINT) AS n_vertices, CAST(coalesce(vx.md, 0) AS BIGINT) AS max_degree,
  CAST(coalesce(t.n, 0) AS BIGINT) AS triangles
FROM graphs JOIN raw USING (graph) LEFT JOIN s USING (graph) LEFT JOIN vx USING (graph) LEFT JOIN t USING (graph)"""


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per graph: raw and simple edges, vertices, maximum degree, triangles.

    The simple edge set feeds four branches, so it is computed once and stored.
    """
    e = _edges(spark, tables_dir)
    raw = G.edge_count(e)
    simple = materialize(G.simple_edges(e))
    n_simple = simple.groupBy("graph").agg(F.count("*").alias("n_simple_edges"))
    vertices = G.distinct_vertices(e).groupBy("graph").agg(F.count("*").alias("n_vertices"))
    job = T.TriangleJob(simple)
    max_deg = job.degrees.groupBy("graph").agg(F.max("degree").alias("max_degree"))
    tri = job.per_group()
    out = raw
    for part_df in (n_simple, vertices, max_deg, tri):
        out = out.join(part_df, "graph", "left")
    return out.select("graph", "n_edges",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_simple_edges", "n_vertices", "max_degree", "triangles")])


VERTEX_TRIANGLE_COUNTS_SQL = "WITH " + SIMPLE_EDGES_CTE + "," + DEGREES_CTE + """,
c AS (SELECT graph, w AS vertex, count(*) AS n FROM (
  SELECT graph, x AS w FROM tri UNION ALL SELECT graph, y FROM tri UNION ALL SELECT graph, z FROM tri) GROUP BY ALL)
SELECT deg.graph, deg.vertex, CAST(coalesce(c.n, 0) AS BIGINT) AS triangles
FROM deg LEFT JOIN c ON deg.graph = c.graph AND deg.vertex = c.vertex"""


def _vertex_triangles(e: DataFrame, job: T.TriangleJob | None = None) -> DataFrame:
    job = job or T.TriangleJob(G.simple_edges(e))
    return T.zero_fill(job.per_vertex(), G.distinct_vertices(e), ["graph", "vertex"])


def vertex_triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph and loaded vertex, the triangles having it as a corner (0 if none)."""
    return _vertex_triangles(_edges(spark, tables_dir))


LOCAL_CLUSTERING_COEFFICIENTS_SQL = "WITH " + SIMPLE_EDGES_CTE + "," + DEGREES_CTE + """,
c AS (SELECT graph, w AS vertex, count(*) AS n FROM (
  SELECT graph, x AS w FROM tri UNION ALL SELECT graph, y FROM tri UNION ALL SELECT graph, z FROM tri) GROUP BY ALL)
SELECT deg.graph, deg.vertex, deg.degree, CAST(coalesce(c.n, 0) AS BIGINT) AS triangles,
  CASE WHEN deg.degree < 2 THEN NULL
       ELSE 2.0 * coalesce(c.n, 0) / (deg.degree * (deg.degree - 1)) END AS coefficient
FROM deg LEFT JOIN c ON deg.graph = c.graph AND deg.vertex = c.vertex"""


def local_clustering_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph and vertex: degree, triangles through it and ``2t / (d(d-1))`` (null if d < 2)."""
    e = _edges(spark, tables_dir)
    job = T.TriangleJob(G.simple_edges(e))
    # Degrees come from the triangle job's checkpoint; vertices seen only in loops get 0.
    degrees = (G.distinct_vertices(e).join(job.degrees, ["graph", "vertex"], "left")
               .select("graph", "vertex", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))
    d = F.col("degree")
    return (degrees.join(_vertex_triangles(e, job), ["graph", "vertex"])
            .select("graph", "vertex", "degree", "triangles",
                    F.when(d >= 2, F.lit(2.0) * F.col("triangles") / (d * (d - 1)).cast("double"))
                    .alias("coefficient")))


GRAPH_TRANSITIVITY_SQL = "WITH " + SIMPLE_EDGES_CTE + "," + DEGREES_CTE + """,
t AS (SELECT graph, count(*) AS n FROM tri GROUP BY graph),
w AS (SELECT graph, sum(degree * (degree - 1) / 2) AS n FROM deg GROUP BY graph)
SELECT graphs.graph, CAST(coalesce(t.n, 0) AS BIGINT) AS triangles, CAST(coalesce(w.n, 0) AS BIGINT) AS wedges,
  CASE WHEN coalesce(w.n, 0) = 0 THEN NULL ELSE 3.0 * coalesce(t.n, 0) / w.n END AS transitivity
FROM graphs LEFT JOIN t USING (graph) LEFT JOIN w USING (graph)"""


def graph_transitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph: triangles, connected triples ``sum d(d-1)/2`` and ``3 * triangles / triples``."""
    e = _edges(spark, tables_dir)
    job = T.TriangleJob(G.simple_edges(e))
    # Integer halving keeps the count exact (ANSI mode raises instead of wrapping on overflow).
    wedges = job.degrees.groupBy("graph").agg(F.sum(F.expr("degree * (degree - 1) div 2")).alias("wedges"))
    tri = T.zero_fill(job.per_group(), _graphs(e), ["graph"])
    return (tri.join(wedges, "graph", "left")
            .select("graph", "triangles", F.coalesce("wedges", F.lit(0)).cast("bigint").alias("wedges"))
            .withColumn("transitivity", F.when(F.col("wedges") > 0,
                                               F.lit(3.0) * F.col("triangles") / F.col("wedges"))))


# ---------------------------------------------------------------- colour triplets

_H0 = "(SELECT * FROM hash_rows WHERE row_no = 0)"


def _triplet_grid_sql(colors: int) -> str:
    keys = " UNION ALL ".join(f"SELECT {a} AS c1, {b} AS c2, {c} AS c3" for a, b, c in G.triplet_keys(colors))
    return f"keys AS ({keys})"


REPLICATE_BY_TRIPLET_SQL = f"""
WITH c AS (
  SELECT edge_id, graph, u, v, {affine('u', 'h', '4')} AS cu, {affine('v', 'h', '4')} AS cv
  FROM graph_edges, {_H0} h WHERE u IS NOT NULL AND v IS NOT NULL
), x AS (SELECT c.*, CAST(i AS INTEGER) AS copy FROM c, range(4) r(i))
SELECT edge_id, copy, graph, CAST(least(cu, cv, copy) AS INTEGER) AS c1,
  CAST(cu + cv + copy - least(cu, cv, copy) - greatest(cu, cv, copy) AS INTEGER) AS c2,
  CAST(greatest(cu, cv, copy) AS INTEGER) AS c3, u, v
FROM x"""


def replicate_by_triplet(spark: SparkSession, tables_dir: str, colors: int = COLORS, hash_row: int = 0) -> DataFrame:
    """Copy every loaded row to its ``C`` sorted colour-triplet keys."""
    check_positive(colors=colors)
    row = _rows(spark, tables_dir, hash_row + 1)[hash_row]
    return G.replicate_by_triplet(_edges(spark, tables_dir), row, colors)


TRIPLET_SUBGRAPH_SIZES_SQL = f"""
WITH r AS (SELECT graph, cu, cv, i FROM (
  SELECT graph, {affine('u', 'h', '4')} AS cu, {affine('v', 'h', '4')} AS cv
  FROM graph_edges, {_H0} h WHERE u IS NOT NULL AND v IS NOT NULL), range(4) t(i)),
s AS (SELECT graph, least(cu, cv, i) AS c1, cu + cv + i - least(cu, cv, i) - greatest(cu, cv, i) AS c2,
        greatest(cu, cv, i) AS c3, count(*) AS n FROM r GROUP BY ALL),
{_triplet_grid_sql(4)}, graphs AS (SELECT DISTINCT graph FROM graph_edges)
SELECT graphs.graph, CAST(keys.c1 AS INTEGER) AS c1, CAST(keys.c2 AS INTEGER) AS c2, CAST(keys.c3 AS INTEGER) AS c3,
  CAST(coalesce(s.n, 0) AS BIGINT) AS n_copies
FROM graphs CROSS JOIN keys LEFT JOIN s ON s.graph = graphs.graph AND s.c1 = keys.c1 AND s.c2 = keys.c2 AND s.c3 = keys.c3"""


def triplet_subgraph_sizes(spark: SparkSession, tables_dir: str, colors: int = COLORS, hash_row: int = 0) -> DataFrame:
    """Per graph and colour triplet, the edge copies the triplet method sends there (zeros listed)."""
    check_positive(colors=colors)
    row = _rows(spark, tables_dir, hash_row + 1)[hash_row]
    return G.triplet_subgraph_sizes(_edges(spark, tables_dir), row, colors)


TRIANGLES_PER_TRIPLET_SQL = "WITH " + SIMPLE_EDGES_CTE + f""",
ct AS (SELECT graph, {affine('x', 'h', '4')} AS cx, {affine('y', 'h', '4')} AS cy, {affine('z', 'h', '4')} AS cz
       FROM tri, {_H0} h),
s AS (SELECT graph, least(cx, cy, cz) AS c1, cx + cy + cz - least(cx, cy, cz) - greatest(cx, cy, cz) AS c2,
        greatest(cx, cy, cz) AS c3, count(*) AS n FROM ct GROUP BY ALL),
{_triplet_grid_sql(4)}
SELECT graphs.graph, CAST(keys.c1 AS INTEGER) AS c1, CAST(keys.c2 AS INTEGER) AS c2, CAST(keys.c3 AS INTEGER) AS c3,
  CAST(coalesce(s.n, 0) AS BIGINT) AS triangles
FROM graphs CROSS JOIN keys LEFT JOIN s ON s.graph = graphs.graph AND s.c1 = keys.c1 AND s.c2 = keys.c2 AND s.c3 = keys.c3"""


def _per_triplet(e: DataFrame, row: HashRow, colors: int) -> DataFrame:
    counts = T.TriangleJob(G.simple_edges(e)).per_triplet(row, colors)
    return T.zero_fill(counts, G.triplet_grid(_graphs(e), colors), ["graph", "c1", "c2", "c3"])


def triangles_per_triplet(spark: SparkSession, tables_dir: str, colors: int = COLORS, hash_row: int = 0) -> DataFrame:
    """Per graph and sorted colour triplet, the triangles whose corners carry those colours."""
    check_positive(colors=colors)
    row = _rows(spark, tables_dir, hash_row + 1)[hash_row]
    return _per_triplet(_edges(spark, tables_dir), row, colors)


EXACT_TRIANGLES_BY_TRIPLET_SQL = COUNT_TRIANGLES_SQL


def exact_triangles_by_triplet(spark: SparkSession, tables_dir: str, colors: int = COLORS,
                               hash_row: int = 0) -> DataFrame:
    """Per graph, the exact triangle count as the sum of the colour-triplet counts."""
    check_positive(colors=colors)
    row = _rows(spark, tables_dir, hash_row + 1)[hash_row]
    per = _per_triplet(_edges(spark, tables_dir), row, colors)
    return per.groupBy("graph").agg(F.sum("triangles").cast("bigint").alias("triangles"))


# ---------------------------------------------------------------- colour sampling

COLOR_VERTICES_SQL = f"""
SELECT DISTINCT graph, x AS vertex, CAST({affine('x', 'h', '4')} AS INTEGER) AS color FROM (
  SELECT graph, u AS x FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL
  UNION ALL SELECT graph, v FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL), {_H0} h"""


def color_vertices(spark: SparkSession, tables_dir: str, colors: int = COLORS, hash_row: int = 0,
                   family: HashFamily = AFFINE) -> DataFrame:
    """Per graph, every loaded vertex with its affine-hash colour."""
    check_positive(colors=colors)
    row = _rows(spark, tables_dir, hash_row + 1)[hash_row]
    return G.color_vertices(_edges(spark, tables_dir), row, colors)


MONOCHROMATIC_EDGES_SQL = f"""
SELECT edge_id, graph, CAST({affine('u', 'h', '4')} AS INTEGER) AS color, u, v
FROM graph_edges, {_H0} h
WHERE u IS NOT NULL AND v IS NOT NULL AND {affine('u', 'h', '4')} = {affine('v', 'h', '4')}"""


def monochromatic_edges(spark: SparkSession, tables_dir: str, colors: int = COLORS, hash_row: int = 0,
                        family: HashFamily = AFFINE) -> DataFrame:
    """Loaded rows whose endpoints share a colour, with that colour; nothing deduplicated."""
    check_positive(colors=colors)
    row = _rows(spark, tables_dir, hash_row + 1)[hash_row]
    return G.monochromatic_edges(_edges(spark, tables_dir), row, colors)


def _mono_sql(colors: str, h: str) -> str:
    return (f"{affine('x', h, colors)} = {affine('y', h, colors)} AND "
            f"{affine('y', h, colors)} = {affine('z', h, colors)}")


TRIANGLES_PER_COLOR_SQL = "WITH " + SIMPLE_EDGES_CTE + f""",
s AS (SELECT graph, {affine('x', 'h', '4')} AS color, count(*) AS n FROM tri, {_H0} h
      WHERE {_mono_sql('4', 'h')} GROUP BY ALL)
SELECT graphs.graph, CAST(k.color AS INTEGER) AS color, CAST(coalesce(s.n, 0) AS BIGINT) AS triangles
FROM graphs CROSS JOIN range(4) k(color) LEFT JOIN s ON s.graph = graphs.graph AND s.color = k.color"""


def triangles_per_color(spark: SparkSession, tables_dir: str, colors: int = COLORS, hash_row: int = 0,
                        family: HashFamily = AFFINE) -> DataFrame:
    """Per graph and colour, the triangles whose three corners all have that colour."""
    check_positive(colors=colors)
    row = _rows(spark, tables_dir, hash_row + 1)[hash_row]
    e = _edges(spark, tables_dir)
    return T.triangles_per_color(G.simple_edges(e), _graphs(e), row, colors, family=family)


APPROX_TRIANGLES_BY_COLOR_SQL = "WITH " + SIMPLE_EDGES_CTE + f""",
s AS (SELECT graph, count(*) AS n FROM tri, {_H0} h WHERE {_mono_sql('4', 'h')} GROUP BY graph)
SELECT graphs.graph, CAST(16 * coalesce(s.n, 0) AS BIGINT) AS estimate FROM graphs LEFT JOIN s USING (graph)"""


def approx_triangles_by_color(spark: SparkSession, tables_dir: str, colors: int = COLORS,
                              hash_row: int = 0, family: HashFamily = AFFINE) -> DataFrame:
    """Per graph, ``C**2`` times the monochromatic triangles under one colouring."""
    check_positive(colors=colors)
    row = _rows(spark, tables_dir, hash_row + 1)[hash_row]
    e = _edges(spark, tables_dir)
    est = T.color_estimates(G.simple_edges(e), _graphs(e), [(0, row, colors, family)])
    return est.select("graph", "estimate")


COLOR_ESTIMATES_PER_RUN_SQL = "WITH " + SIMPLE_EDGES_CTE + f""",
s AS (SELECT graph, h.row_no AS run, count(*) AS n FROM tri, hash_rows h
      WHERE h.row_no < 5 AND {_mono_sql('4', 'h')} GROUP BY ALL)
SELECT graphs.graph, CAST(r.run AS INTEGER) AS run, CAST(16 * coalesce(s.n, 0) AS BIGINT) AS estimate
FROM graphs CROSS JOIN range(5) r(run) LEFT JOIN s ON s.graph = graphs.graph AND s.run = r.run"""


def _per_run(e: DataFrame, simple: DataFrame, rows: list[HashRow], colors: int,
             family: HashFamily = AFFINE) -> DataFrame:
    est = T.color_estimates(simple, _graphs(e), [(r.row_no, r, colors, family) for r in rows])
    return est.select("graph", F.col("run").cast("int").alias("run"), "estimate")


def color_estimates_per_run(spark: SparkSession, tables_dir: str, colors: int = COLORS, runs: int = RUNS,
                            family: HashFamily = AFFINE) -> DataFrame:
    """Per graph and run ``j``, the colour estimate under hash row ``j`` (0 when it finds none)."""
    check_positive(colors=colors, runs=runs)
    rows = _rows(spark, tables_dir, runs)
    e = _edges(spark, tables_dir)
    return _per_run(e, G.simple_edges(e), rows, colors, family)


MEDIAN_TRIANGLE_ESTIMATE_SQL = COLOR_ESTIMATES_PER_RUN_SQL.replace(
    "SELECT graphs.graph, CAST(r.run", ", runs AS (SELECT graphs.graph, CAST(r.run", 1) + """)
SELECT graph, CAST(count(*) AS INTEGER) AS runs, CAST(trunc(median(estimate)) AS BIGINT) AS estimate
FROM runs GROUP BY graph"""


def median_triangle_estimate(spark: SparkSession, tables_dir: str, colors: int = COLORS, runs: int = RUNS,
                             family: HashFamily = AFFINE) -> DataFrame:
    """Per graph, the truncated median of the ``R`` colour estimates."""
    check_positive(colors=colors, runs=runs)
    rows = _rows(spark, tables_dir, runs)
    e = _edges(spark, tables_dir)
    return T.median_estimate(_per_run(e, G.simple_edges(e), rows, colors, family))


COLOR_RUN_SPREAD_SQL = COLOR_ESTIMATES_PER_RUN_SQL.replace(
    "SELECT graphs.graph, CAST(r.run", ", runs AS (SELECT graphs.graph, CAST(r.run", 1) + """)
SELECT graph, CAST(count(*) AS INTEGER) AS runs, min(estimate) AS min_estimate, max(estimate) AS max_estimate,
  avg(estimate) AS mean_estimate, CAST(trunc(median(estimate)) AS BIGINT) AS estimate
FROM runs GROUP BY graph"""


def color_run_spread(spark: SparkSession, tables_dir: str, colors: int = COLORS, runs: int = RUNS) -> DataFrame:
    """Per graph, how far the ``R`` colour runs spread: smallest, largest and mean run estimate
    beside their truncated median, to judge whether ``R`` runs are enough."""
    check_positive(colors=colors, runs=runs)
    rows = _rows(spark, tables_dir, runs)
    e = _edges(spark, tables_dir)
    per_run = _per_run(e, G.simple_edges(e), rows, colors)
    return per_run.groupBy("graph").agg(
        F.count("*").cast("int").alias("runs"), F.min("estimate").alias("min_estimate"),
        F.max("estimate").alias("max_estimate"), F.avg("estimate").alias("mean_estimate"),
        T.truncate(F.median("estimate")).alias("estimate"))


# The vertex hashes that ``color_hash_comparison`` holds against each other.
HASH_FAMILIES = {"affine": AFFINE, "affine_large": HashFamily("affine_large", CUBIC_PRIME),
                 "cubic": HashFamily("cubic", CUBIC_PRIME)}


def _color_sql(x: str) -> str:
    """The colour of ``x`` among 4 by the hash that ``k.hash`` names, with coefficients from ``h``."""
    large = f"((h.k1 * {pmod(x, '2147483647')} + h.k0) % 2147483647)"
    return (f"(CASE k.hash WHEN 'affine' THEN {affine(x, 'h', '4')} WHEN 'affine_large' THEN {large} % 4 "
            f"ELSE {cubic(x, 'h')} % 4 END)")


COLOR_HASH_COMPARISON_SQL = "WITH " + SIMPLE_EDGES_CTE + f""",
k AS (SELECT unnest(['affine', 'affine_large', 'cubic']) AS hash),
s AS (SELECT graph, k.hash, h.row_no AS run, count(*) AS n FROM tri, k, hash_rows h
      WHERE h.row_no < 5 AND {_color_sql('x')} = {_color_sql('y')} AND {_color_sql('y')} = {_color_sql('z')} GROUP BY ALL),
r AS (SELECT graphs.graph, k.hash, CAST(trunc(median(16 * coalesce(s.n, 0))) AS BIGINT) AS estimate
      FROM graphs CROSS JOIN k CROSS JOIN range(5) j(run)
      LEFT JOIN s ON s.graph = graphs.graph AND s.hash = k.hash AND s.run = j.run GROUP BY ALL),
x AS (SELECT graphs.graph, CAST(count(tri.x) AS BIGINT) AS exact FROM graphs LEFT JOIN tri USING (graph) GROUP BY ALL)
SELECT r.graph, r.hash, r.estimate, x.exact,
  CASE WHEN x.exact > 0 THEN abs(r.estimate - x.exact) / CAST(x.exact AS DOUBLE) END AS rel_error
FROM r JOIN x USING (graph)"""


def color_hash_comparison(spark: SparkSession, tables_dir: str, colors: int = COLORS, runs: int = RUNS,
                          families: dict[str, HashFamily] | None = None) -> DataFrame:
    """Per graph and vertex hash, the median colour estimate beside the exact count, to choose a hash.

    ``families`` names the hashes to compare.  All of them sample the graph in one plan.
    """
    check_positive(colors=colors, runs=runs)
    families = families or HASH_FAMILIES
    e, rows = _edges(spark, tables_dir), _rows(spark, tables_dir, runs)
    simple = G.simple_edges(e)
    graphs = materialize(_graphs(e))
    variants = [(f"{name}/{r.row_no}", r, colors, family) for name, family in families.items() for r in rows]
    counted = materialize(T.sampled_triangles(simple, T.every_edge() | T.color_keeps(variants)))
    per_run = T.color_estimates(simple, graphs, variants, counted=counted)
    medians = (per_run.groupBy("graph", F.substring_index("run", "/", 1).alias("hash"))
               .agg(T.truncate(F.median("estimate")).alias("estimate")))
    exact = T.count_triangles(simple, graphs, counted=counted).withColumnRenamed("triangles", "exact")
    return medians.join(exact, "graph").select(
        "graph", "hash", "estimate", "exact",
        F.when(F.col("exact") > 0, F.abs(F.col("estimate") - F.col("exact")) / F.col("exact")).alias("rel_error"))


def truss_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph and edge, the largest ``k`` such that the edge is part of a group of edges that each
    close ``k - 2`` triangles within the group."""
    return truss.truss_numbers(G.simple_edges(_edges(spark, tables_dir)))


def triangle_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph, its groups of vertices held together by triangles that share edges, and each vertex's triangles there."""
    return communities.triangle_communities(G.simple_edges(_edges(spark, tables_dir)))


MISSING_LINK_CANDIDATES_SQL = "WITH " + SIMPLE_EDGES_CTE + """,
n AS (SELECT graph, lo AS x, hi AS w FROM e UNION ALL SELECT graph, hi, lo FROM e),
p AS (SELECT a.graph, a.x AS u, b.x AS v, count(*) AS common_neighbors
      FROM n a JOIN n b ON a.graph = b.graph AND a.w = b.w AND a.x < b.x GROUP BY ALL)
SELECT graph, CAST(row_number() OVER (PARTITION BY graph ORDER BY common_neighbors DESC, u, v) AS INTEGER) AS rank,
  u, v, common_neighbors
FROM p WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.graph = p.graph AND e.lo = p.u AND e.hi = p.v) QUALIFY rank <= 100"""


def missing_link_candidates(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Per graph, the ``k`` unjoined pairs of vertices that share the most neighbours."""
    check_positive(k=k)
    return missing_links(G.simple_edges(_edges(spark, tables_dir)), k)


COLOR_COUNT_SWEEP_SQL = "WITH " + SIMPLE_EDGES_CTE + f""",
cs AS (SELECT * FROM (VALUES (1), (2), (4), (8)) v(c)),
mono AS (SELECT graph, cs.c, count(*) AS n FROM tri, {_H0} h, cs
         WHERE {affine('x', 'h', 'cs.c')} = {affine('y', 'h', 'cs.c')} AND {affine('y', 'h', 'cs.c')} = {affine('z', 'h', 'cs.c')}
         GROUP BY ALL),
kept AS (SELECT graph, cs.c, count(*) AS n FROM e, {_H0} h, cs
         WHERE {affine('lo', 'h', 'cs.c')} = {affine('hi', 'h', 'cs.c')} GROUP BY ALL),
ex AS (SELECT graph, count(*) AS n FROM tri GROUP BY graph)
SELECT graphs.graph, CAST(cs.c AS INTEGER) AS colors, CAST(coalesce(kept.n, 0) AS BIGINT) AS kept_edges,
  CAST(cs.c * cs.c * coalesce(mono.n, 0) AS BIGINT) AS estimate, CAST(coalesce(ex.n, 0) AS BIGINT) AS exact
FROM graphs CROSS JOIN cs LEFT JOIN mono ON mono.graph = graphs.graph AND mono.c = cs.c
LEFT JOIN kept ON kept.graph = graphs.graph AND kept.c = cs.c LEFT JOIN ex ON ex.graph = graphs.graph"""


def color_count_sweep(spark: SparkSession, tables_dir: str, color_counts: tuple[int, ...] = SWEEP_COLORS,
                      hash_row: int = 0) -> DataFrame:
    """Per graph and number of colours: kept simple edges, the single-run estimate and the exact count."""
    check_positive(**{f"colors_{c}": c for c in color_counts})
    row = _rows(spark, tables_dir, hash_row + 1)[hash_row]
    e = _edges(spark, tables_dir)
    simple = materialize(G.simple_edges(e))
    graphs = _graphs(e)
    variants = [(c, row, c) for c in color_counts]
    counted = materialize(T.sampled_triangles(simple, T.every_edge() | T.color_keeps(variants)))
    est = T.color_estimates(simple, graphs, variants, key="c", counted=counted)
    kept = (T.color_samples(simple, variants, key="c").groupBy("graph", "c")
            .agg(F.count("*").alias("kept_edges")))
    exact = T.count_triangles(simple, graphs, counted=counted).withColumnRenamed("triangles", "exact")
    return (est.join(kept, ["graph", "c"], "left").join(exact, "graph")
            .select("graph", F.col("c").cast("int").alias("colors"),
                    F.coalesce("kept_edges", F.lit(0)).cast("bigint").alias("kept_edges"), "estimate", "exact"))


# ---------------------------------------------------------------- edge partitions

SPLIT_EDGES_SQL = f"""
SELECT edge_id, graph, CAST({part('least(u, v)', 'greatest(u, v)', 'h', '4')} AS INTEGER) AS part, u, v
FROM graph_edges, {_H0} h WHERE u IS NOT NULL AND v IS NOT NULL"""


def split_edges(spark: SparkSession, tables_dir: str, parts: int = COLORS, hash_row: int = 0) -> DataFrame:
    """Every loaded row with its part from the cubic hash of its unordered endpoint pair."""
    check_positive(parts=parts)
    row = _rows(spark, tables_dir, hash_row + 1)[hash_row]
    return G.split_edges(_edges(spark, tables_dir), row, parts)


def _part_of(a: str, b: str) -> str:
    return part(a, b, "h", "4")


TRIANGLES_PER_PART_SQL = "WITH " + SIMPLE_EDGES_CTE + f""",
s AS (SELECT graph, {_part_of('x', 'y')} AS part, count(*) AS n FROM tri, {_H0} h
      WHERE {_part_of('x', 'y')} = {_part_of('y', 'z')} AND {_part_of('y', 'z')} = {_part_of('x', 'z')} GROUP BY ALL)
SELECT graphs.graph, CAST(k.part AS INTEGER) AS part, CAST(coalesce(s.n, 0) AS BIGINT) AS triangles
FROM graphs CROSS JOIN range(4) k(part) LEFT JOIN s ON s.graph = graphs.graph AND s.part = k.part"""


def triangles_per_part(spark: SparkSession, tables_dir: str, parts: int = COLORS, hash_row: int = 0) -> DataFrame:
    """Per graph and part, the triangles whose three edges all fall in that part."""
    check_positive(parts=parts)
    row = _rows(spark, tables_dir, hash_row + 1)[hash_row]
    e = _edges(spark, tables_dir)
    return T.triangles_per_part(G.simple_edges(e), _graphs(e), row, parts)


APPROX_TRIANGLES_BY_PART_SQL = "WITH " + SIMPLE_EDGES_CTE + f""",
s AS (SELECT graph, count(*) AS n FROM tri, {_H0} h
      WHERE {_part_of('x', 'y')} = {_part_of('y', 'z')} AND {_part_of('y', 'z')} = {_part_of('x', 'z')} GROUP BY ALL)
SELECT graphs.graph, CAST(16 * coalesce(s.n, 0) AS BIGINT) AS estimate FROM graphs LEFT JOIN s USING (graph)"""


def _part_estimate(e: DataFrame, simple: DataFrame, row: HashRow, parts: int) -> DataFrame:
    per_part = T.triangles_per_part(simple, _graphs(e), row, parts)
    return T.scaled_total(per_part, parts * parts)


def approx_triangles_by_part(spark: SparkSession, tables_dir: str, parts: int = COLORS, hash_row: int = 0) -> DataFrame:
    """Per graph, ``C**2`` times the triangles lying inside one hashed edge part."""
    check_positive(parts=parts)
    row = _rows(spark, tables_dir, hash_row + 1)[hash_row]
    e = _edges(spark, tables_dir)
    return _part_estimate(e, G.simple_edges(e), row, parts)


def physical_partition_estimate(spark: SparkSession, tables_dir: str, parts: int = COLORS) -> DataFrame:
    """Per graph, ``C**2`` times the triangles inside the physical partitions Spark spreads edges over.

    Edges are dealt round-robin into ``parts`` partitions, as the engine would split a file, and
    each partition is counted on its own.  The tagged edges are stored so that every branch
    of the count sees the same assignment, even when a lost task is recomputed.  Unlike the
    hashed part estimator, repeats of an edge may land in different partitions.
    """
    check_positive(parts=parts)
    e = G.clean_edges(_edges(spark, tables_dir)).select("graph", "u", "v")
    tagged = materialize(e.repartition(parts).withColumn("part", F.spark_partition_id()))
    simple = G.simple_edges(tagged, by=("graph", "part"))
    per_part = T.TriangleJob(simple, ["graph", "part"]).per_group()
    grid = G.value_grid(_graphs(_edges(spark, tables_dir)), "part", parts)
    est = T.scaled_total(T.zero_fill(per_part, grid, ["graph", "part"]), parts * parts)
    return est.select("graph", F.lit(parts).alias("parts"), "estimate")


# ---------------------------------------------------------------- reports

REPORT_METHODS = ("color", "part", "exact")


def triangle_report(edges: DataFrame, groups: DataFrame, rows: list[HashRow] | None, colors: int, runs: int,
                    methods: tuple[str, ...], group: str = "graph") -> DataFrame:
    """One row per group and method: raw edge rows, ``colors``, ``runs`` and the triangle figure.

    'color' is the truncated median of ``runs`` colour estimates (hash rows ``0 .. runs-1``),
    'part' the hashed edge-part estimate (hash row 0, one run) and 'exact' the exact count.
    Parameters are checked before any work; triangles are listed once and shared by every run and
    method.  Every group of ``groups`` is reported, with 0 edges when it has none.
    """
    unknown = [m for m in methods if m not in REPORT_METHODS]
    if unknown or not methods:
        raise ValueError(f"unknown methods {unknown}; expected some of {REPORT_METHODS}")
    check_positive(colors=colors, runs=runs)
    if ("color" in methods or "part" in methods) and (rows is None or len(rows) < runs):
        raise ValueError(f"the sampling methods need {runs} hash rows")
    raw = T.zero_fill(G.edge_count(edges, by=(group,)), groups, [group], "n_edges")
    simple = G.simple_edges(edges, by=(group,))
    colorings = [(r.row_no, r, colors) for r in rows[:runs]] if "color" in methods else []
    samples = T.color_keeps(colorings)
    if "part" in methods:
        samples |= T.part_keeps(rows[0], colors)
    if "exact" in methods:
        samples |= T.every_edge()
    # An exact count alone needs no list of triangles.
    counted = materialize(T.sampled_triangles(simple, samples, [group])) if set(methods) != {"exact"} else None
    parts = []
    if "color" in methods:
        est = T.color_estimates(simple, groups, colorings, group=group, counted=counted)
        med = T.median_estimate(est, group)
        parts.append(med.select(group, F.lit("color").alias("method"), F.lit(runs).alias("runs"),
                                F.col("estimate").alias("triangles")))
    if "part" in methods:
        per_part = T.triangles_per_part(simple, groups, rows[0], colors, group, counted=counted)
        est = T.scaled_total(per_part, colors * colors, group)
        parts.append(est.select(group, F.lit("part").alias("method"), F.lit(1).alias("runs"),
                                F.col("estimate").alias("triangles")))
    if "exact" in methods:
        tri = T.count_triangles(simple, groups, by=(group,), counted=counted)
        parts.append(tri.select(group, F.lit("exact").alias("method"), F.lit(1).alias("runs"), "triangles"))
    per_method = parts[0]
    for p in parts[1:]:
        per_method = per_method.unionByName(p)
    return (per_method.join(raw, group)
            .select(group, "method", F.col("n_edges").cast("bigint").alias("n_edges"),
                    F.lit(colors).cast("int").alias("colors"), F.col("runs").cast("int").alias("runs"),
                    F.col("triangles").cast("bigint").alias("triangles")))


TRIANGLE_ESTIMATE_ERRORS_SQL = "WITH " + SIMPLE_EDGES_CTE + f""",
runs AS (SELECT graphs.graph, r.run, 16 * coalesce(s.n, 0) AS est FROM graphs CROSS JOIN range(5) r(run)
  LEFT JOIN (SELECT graph, h.row_no AS run, count(*) AS n FROM tri, hash_rows h
             WHERE h.row_no < 5 AND {_mono_sql('4', 'h')} GROUP BY ALL) s ON s.graph = graphs.graph AND s.run = r.run),
col AS (SELECT graph, CAST(trunc(median(est)) AS BIGINT) AS estimate FROM runs GROUP BY graph),
prt AS (SELECT graphs.graph, CAST(16 * coalesce(s.n, 0) AS BIGINT) AS estimate FROM graphs LEFT JOIN
  (SELECT graph, count(*) AS n FROM tri, {_H0} h
   WHERE {_part_of('x', 'y')} = {_part_of('y', 'z')} AND {_part_of('y', 'z')} = {_part_of('x', 'z')} GROUP BY ALL) s
  USING (graph)),
ex AS (SELECT graphs.graph, CAST(coalesce(t.n, 0) AS BIGINT) AS exact FROM graphs
  LEFT JOIN (SELECT graph, count(*) AS n FROM tri GROUP BY graph) t USING (graph)),
m AS (SELECT graph, 'color' AS method, estimate FROM col UNION ALL SELECT graph, 'part', estimate FROM prt)
SELECT m.graph, m.method, m.estimate, ex.exact,
  CASE WHEN ex.exact = 0 THEN NULL ELSE abs(m.estimate - ex.exact) / ex.exact END AS rel_error
FROM m JOIN ex USING (graph)"""


def triangle_estimate_errors(spark: SparkSession, tables_dir: str, colors: int = COLORS, runs: int = RUNS) -> DataFrame:
    """Per graph and method ('color' median, 'part'), the estimate, the exact count and the relative error."""
    check_positive(colors=colors, runs=runs)
    rows = _rows(spark, tables_dir, runs)
    e = _edges(spark, tables_dir)
    report = triangle_report(e, _graphs(e), rows, colors, runs, REPORT_METHODS)
    est = report.where(F.col("method") != "exact")
    exact = report.where(F.col("method") == "exact").select("graph", F.col("triangles").alias("exact"))
    return (est.join(exact, "graph")
            .select("graph", "method", F.col("triangles").alias("estimate"), "exact",
                    F.when(F.col("exact") != 0,
                           F.abs(F.col("triangles") - F.col("exact")) / F.col("exact").cast("double"))
                    .alias("rel_error")))


ESTIMATOR_COMPARISON_REPORT_SQL = "WITH " + SIMPLE_EDGES_CTE + f""",
runs AS (SELECT graphs.graph, r.run, 16 * coalesce(s.n, 0) AS est FROM graphs CROSS JOIN range(5) r(run)
  LEFT JOIN (SELECT graph, h.row_no AS run, count(*) AS n FROM tri, hash_rows h
             WHERE h.row_no < 5 AND {_mono_sql('4', 'h')} GROUP BY ALL) s ON s.graph = graphs.graph AND s.run = r.run),
col AS (SELECT graph, CAST(trunc(median(est)) AS BIGINT) AS t FROM runs GROUP BY graph),
prt AS (SELECT graphs.graph, CAST(16 * coalesce(s.n, 0) AS BIGINT) AS t FROM graphs LEFT JOIN
  (SELECT graph, count(*) AS n FROM tri, {_H0} h
   WHERE {_part_of('x', 'y')} = {_part_of('y', 'z')} AND {_part_of('y', 'z')} = {_part_of('x', 'z')} GROUP BY ALL) s
  USING (graph)),
raw AS (SELECT graph, count(CASE WHEN u IS NOT NULL AND v IS NOT NULL THEN 1 END) AS n FROM graph_edges GROUP BY graph)
SELECT graph, 'color' AS method, CAST(raw.n AS BIGINT) AS n_edges, 4 AS colors, 5 AS runs, col.t AS triangles
FROM col JOIN raw USING (graph)
UNION ALL
SELECT graph, 'part', CAST(raw.n AS BIGINT), 4, 1, prt.t FROM prt JOIN raw USING (graph)"""


def estimator_comparison_report(spark: SparkSession, tables_dir: str, colors: int = COLORS, runs: int = RUNS) -> DataFrame:
    """Per graph, the colour-median and edge-part estimates beside the raw edge count.

    Parameters are checked before any work; triangles are listed once for all runs and both methods.
    """
    check_positive(colors=colors, runs=runs)
    rows = _rows(spark, tables_dir, runs)
    e = _edges(spark, tables_dir)
    return triangle_report(e, _graphs(e), rows, colors, runs, ("color", "part"))


CLUSTER_COLOR_ESTIMATE_REPORT_SQL = ESTIMATOR_COMPARISON_REPORT_SQL.rsplit("UNION ALL", 1)[0]

CLUSTER_EXACT_COUNT_REPORT_SQL = "WITH " + SIMPLE_EDGES_CTE + """,
t AS (SELECT graph, count(*) AS n FROM tri GROUP BY graph),
raw AS (SELECT graph, count(CASE WHEN u IS NOT NULL AND v IS NOT NULL THEN 1 END) AS n FROM graph_edges GROUP BY graph)
SELECT graph, 'exact' AS method, CAST(raw.n AS BIGINT) AS n_edges, 4 AS colors, 1 AS runs,
  CAST(coalesce(t.n, 0) AS BIGINT) AS triangles
FROM raw LEFT JOIN t USING (graph)"""

# Modes of the cluster entry point, by name or by the numbers 0 (approximate) and 1 (exact).
CLUSTER_MODES = {"color": "color", "exact": "exact", 0: "color", 1: "exact"}


def cluster_report(spark: SparkSession, tables_dir: str, colors: int = COLORS, runs: int = RUNS,
                   mode: str | int = "color") -> DataFrame:
    """The cluster entry point: per graph, raw edges and either the median colour estimate over
    ``runs`` runs ('color' or 0) or the exact count ('exact' or 1).

    The mode and the numbers are checked before any data is touched; edges are read with their
    declared schema.
    """
    if mode not in CLUSTER_MODES:
        raise ValueError(f"unknown mode {mode!r}; expected 'color' (0) or 'exact' (1)")
    check_positive(colors=colors, runs=runs)
    method = CLUSTER_MODES[mode]
    e = _edges(spark, tables_dir)
    if method == "exact":
        return triangle_report(e, _graphs(e), None, colors, 1, ("exact",))
    return triangle_report(e, _graphs(e), _rows(spark, tables_dir, runs), colors, runs, ("color",))


def cluster_color_estimate_report(spark: SparkSession, tables_dir: str, colors: int = COLORS,
                                  runs: int = RUNS) -> DataFrame:
    """The cluster entry point in approximate mode: raw edges and the median colour estimate."""
    return cluster_report(spark, tables_dir, colors, runs, "color")


def cluster_exact_count_report(spark: SparkSession, tables_dir: str, colors: int = COLORS) -> DataFrame:
    """The cluster entry point in exact mode: raw edges and the exact triangle count."""
    return cluster_report(spark, tables_dir, colors, 1, "exact")
