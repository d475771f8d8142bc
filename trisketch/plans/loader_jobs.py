"""Loading jobs: parse landed edge lines and received item lines, quarantine invalid ones, and
run the triangle report on every landed edge file.

Valid rows and rejected lines are written as two tables in a new folder under the checkpoint
folder.  A strict run checks for invalid lines first and fails before writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import check_positive, load_hash_rows
from trisketch.operators.batch_table import BatchTable
from trisketch.operators.graph import simple_edges
from trisketch.operators.items import LEFT, RIGHT, item_frequencies
from trisketch.operators.prefix import exclusive_prefix
from trisketch.operators.skew import find_hot_keys, salted_join
from trisketch.operators.triangles import TriangleJob, color_estimates
from trisketch.plans.graph_jobs import COLORS, ESTIMATOR_COMPARISON_REPORT_SQL, RUNS, triangle_report
from trisketch.sources import lines as L
from trisketch.sources.tables import read_table
from trisketch.storage import fresh_folder, materialize, write_table


# A field: optional padding, optional sign, ASCII digits, optional padding (RE2 syntax).
_FIELD = "'^[ \\t\\r]*([+-]?[0-9]+)[ \\t\\r]*$'"

_PARSED_EDGE_LINES_CTE = f"""p AS (
  SELECT line_id, file_path, line_no, line, string_split(line, ',') AS f FROM edge_lines),
q AS (
  SELECT *, len(f) >= 2 AND regexp_full_match(f[1], {_FIELD}) AND regexp_full_match(f[2], {_FIELD})
         AND try_cast(regexp_extract(f[1], {_FIELD}, 1) AS BIGINT) IS NOT NULL
         AND try_cast(regexp_extract(f[2], {_FIELD}, 1) AS BIGINT) IS NOT NULL AS ok,
    try_cast(regexp_extract(f[1], {_FIELD}, 1) AS BIGINT) AS u,
    try_cast(regexp_extract(f[2], {_FIELD}, 1) AS BIGINT) AS v
  FROM p)"""

LOAD_EDGE_LIST_SQL = f"WITH {_PARSED_EDGE_LINES_CTE}\nSELECT line_id, file_path, line_no, u, v FROM q WHERE ok"

_PARSED_ITEM_LINES_CTE = f"""q AS (
  SELECT line_id, stream, batch_id, line,
    coalesce(regexp_full_match(line, {_FIELD}) AND try_cast(regexp_extract(line, {_FIELD}, 1) AS BIGINT) IS NOT NULL,
             false) AS ok,
    try_cast(regexp_extract(line, {_FIELD}, 1) AS BIGINT) AS item
  FROM item_lines)"""

LOAD_ITEM_LINES_SQL = f"WITH {_PARSED_ITEM_LINES_CTE}\nSELECT line_id, stream, batch_id, item FROM q WHERE ok"

# Each landed file is one graph; invalid lines become rows without endpoints, so a file without
# a valid line is still reported, with 0 edges.
EDGE_FILE_TRIANGLE_REPORT_SQL = (
    f"WITH {_PARSED_EDGE_LINES_CTE},\n"
    "ge AS (SELECT file_path AS graph, CASE WHEN ok THEN u END AS u, CASE WHEN ok THEN v END AS v FROM q),\n"
    "rep AS (" + ESTIMATOR_COMPARISON_REPORT_SQL.replace("graph_edges", "ge") + """
UNION ALL
SELECT graph, 'exact', CAST(raw.n AS BIGINT), 4, 1, CAST(coalesce(t.n, 0) AS BIGINT)
FROM raw LEFT JOIN (SELECT graph, count(*) AS n FROM tri GROUP BY graph) t USING (graph))
SELECT graph AS file_path, method, n_edges, colors, runs, triangles FROM rep""")


def _fail_if_invalid(parsed: DataFrame, what: str) -> None:
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "reason").limit(1).collect()
    if bad:
        raise ValueError(f"strict load of {what}: line {bad[0]['line_id']} is invalid ({bad[0]['reason']})")


def load_edges(lines: DataFrame, out_dir: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse edge lines into ``out_dir/edges`` and ``out_dir/rejected``; return both tables."""
    parsed = materialize(L.parse_edge_lines(lines))
    if strict:
        _fail_if_invalid(parsed, "edge lines")
    edges = write_table(L.valid_edges(parsed), f"{out_dir}/edges")
    rejected = write_table(L.rejected_edges(parsed), f"{out_dir}/rejected")
    return edges, rejected


def load_items(lines: DataFrame, out_dir: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse item lines into ``out_dir/items`` and ``out_dir/rejected``; return both tables."""
    parsed = materialize(L.parse_item_lines(lines))
    if strict:
        _fail_if_invalid(parsed, "item lines")
    items = write_table(L.valid_items(parsed), f"{out_dir}/items")
    rejected = write_table(L.rejected_items(parsed), f"{out_dir}/rejected")
    return items, rejected


def load_edge_list(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed edges of every valid landed line, with the line's id, file and number."""
    lines = read_table(spark, tables_dir, "edge_lines")
    return load_edges(lines, fresh_folder(spark, "load_edge_list"), strict)[0]


def rejected_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge loader's quarantine: every landed line that does not parse, with a reason."""
    lines = read_table(spark, tables_dir, "edge_lines")
    return load_edges(lines, fresh_folder(spark, "load_edge_list"))[1]


def load_item_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed items of every valid received line, with its stream and batch."""
    lines = read_table(spark, tables_dir, "item_lines")
    return load_items(lines, fresh_folder(spark, "load_item_lines"), strict)[0]


def rejected_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item loader's quarantine: every received line that is not one 64-bit integer."""
    lines = read_table(spark, tables_dir, "item_lines")
    return load_items(lines, fresh_folder(spark, "load_item_lines"))[1]


def edge_file_triangle_report(spark: SparkSession, tables_dir: str, colors: int = COLORS, runs: int = RUNS,
                              strict: bool = False) -> DataFrame:
    """Per landed edge file and method ('color', 'part', 'exact'): valid lines and triangles.

    Each file is one graph.  Lines are loaded as in ``load_edge_list`` (invalid ones quarantined,
    or the run fails when ``strict``); a file without a valid line reports 0 edges and 0
    triangles.
    """
    check_positive(colors=colors, runs=runs)
    rows = load_hash_rows(read_table(spark, tables_dir, "hash_rows"), runs)
    lines = read_table(spark, tables_dir, "edge_lines")
    edges, _ = load_edges(lines, fresh_folder(spark, "edge_file_triangle_report"), strict)
    files = lines.select("file_path").distinct()
    return triangle_report(edges, files, rows, colors, runs, ("color", "part", "exact"), group="file_path")


def edge_file_color_runs(spark: SparkSession, tables_dir: str, colors: int = COLORS, runs: int = RUNS) -> DataFrame:
    """Per landed edge file and run, the colour estimate whose truncated median the triangle report gives.

    Files without a valid line and runs that find no triangle have an estimate of 0.
    """
    check_positive(colors=colors, runs=runs)
    rows = load_hash_rows(read_table(spark, tables_dir, "hash_rows"), runs)
    lines = read_table(spark, tables_dir, "edge_lines")
    edges, _ = load_edges(lines, fresh_folder(spark, "edge_file_color_runs"))
    found = color_estimates(simple_edges(edges, ("file_path",)), lines.select("file_path").distinct(),
                            [(r.row_no, r, colors) for r in rows], group="file_path")
    return found.select("file_path", F.col("run").cast("int").alias("run"), "estimate")


EDGE_FILE_TRIANGLE_GAIN_SQL = f"""WITH {_PARSED_EDGE_LINES_CTE},
landed AS (SELECT file_path, min(landed_at) AS first_at FROM edge_lines GROUP BY ALL),
files AS (SELECT file_path, row_number() OVER (ORDER BY first_at, file_path) AS file_no FROM landed),
e AS (SELECT least(u, v) AS lo, greatest(u, v) AS hi, min(file_no) AS file_no
      FROM q JOIN files USING (file_path) WHERE ok AND u <> v GROUP BY ALL),
tri AS (SELECT greatest(a.file_no, b.file_no, c.file_no) AS file_no
        FROM e a JOIN e b ON a.hi = b.lo JOIN e c ON c.lo = a.lo AND c.hi = b.hi),
n AS (SELECT files.file_path, files.file_no, count(CASE WHEN q.ok THEN 1 END) AS n_edges
      FROM files JOIN q USING (file_path) GROUP BY ALL),
ne AS (SELECT file_no, count(*) AS n FROM e GROUP BY ALL),
nt AS (SELECT file_no, count(*) AS n FROM tri GROUP BY ALL)
SELECT file_path, file_no, n_edges, coalesce(ne.n, 0) AS new_edges, coalesce(nt.n, 0) AS new_triangles,
  CAST(sum(coalesce(nt.n, 0)) OVER (ORDER BY file_no) AS BIGINT) AS total_triangles
FROM n LEFT JOIN ne USING (file_no) LEFT JOIN nt USING (file_no)"""

# Landing times that are ranked together in one task.
_HOUR = 3_600_000_000


def landing_order(lines: DataFrame) -> DataFrame:
    """Every file with ``file_no``, its place by first landing time and then by name, from 1."""
    files = lines.groupBy("file_path").agg(F.unix_micros(F.min("landed_at")).alias("at"))
    per_time = exclusive_prefix(files.groupBy("at").agg(F.count("*").alias("n")), [], "at", "n", "before", block=_HOUR)
    place = F.row_number().over(Window.partitionBy("at").orderBy("file_path"))
    return (files.withColumn("place", place).join(per_time, "at")
            .select("file_path", (F.col("before") + F.col("place")).cast("bigint").alias("file_no")))


def triangle_gain(edges: DataFrame, files: DataFrame) -> DataFrame:
    """``files`` (file_path, file_no) with what each adds to the graph of all files before it.

    An edge belongs to the first file that holds it and a triangle to the last of its edges' files. One
    enumeration of the whole graph's triangles therefore serves all files: edges take their file's
    number along.
    """
    files = materialize(files)
    counts = materialize(edges.groupBy("file_path").agg(F.count("*").alias("n_edges")))
    # One file may hold a large share of all lines.
    hot = find_hot_keys(counts, ["file_path"], "n_edges")
    numbered = salted_join(edges, files, ["file_path"], hot, ["line_id"])
    simple = materialize(numbered.where("u <> v").groupBy(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                         .agg(F.min("file_no").alias("file_no")))
    last = F.greatest("uv", "uw", "vw").alias("file_no")
    new_triangles = TriangleJob(simple, (), tag="file_no").listed().groupBy(last).agg(F.count("*").alias("new_triangles"))
    new_edges = simple.groupBy("file_no").agg(F.count("*").alias("new_edges"))
    found = materialize(files.join(counts, "file_path", "left").join(new_edges, "file_no", "left")
                        .join(new_triangles, "file_no", "left").na.fill(0, ["n_edges", "new_edges", "new_triangles"]))
    return exclusive_prefix(found, [], "file_no", "new_triangles", "before").select(
        "file_path", "file_no", "n_edges", "new_edges", "new_triangles",
        (F.col("before") + F.col("new_triangles")).cast("bigint").alias("total_triangles"))


def edge_file_triangle_gain(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Per landed edge file, in order of landing, the new edges and triangles it brings to one growing graph.

    Lines are loaded as in ``load_edge_list``: invalid ones are set aside with their line and file. A file
    without a valid line adds nothing.
    """
    lines = read_table(spark, tables_dir, "edge_lines")
    edges, _ = load_edges(lines, fresh_folder(spark, "edge_file_triangle_gain"), strict)
    return triangle_gain(edges, landing_order(lines))


EDGE_FILE_QUALITY_SUMMARY_SQL = f"""WITH {_PARSED_EDGE_LINES_CTE},
k AS (SELECT file_path, CASE WHEN ok THEN least(u, v) END AS lo, CASE WHEN ok THEN greatest(u, v) END AS hi,
        CASE WHEN NOT coalesce(ok, false) THEN 'rejected' WHEN u = v THEN 'loop' ELSE 'pair' END AS kind FROM q),
per_pair AS (SELECT file_path, lo, hi, kind, count(*) AS n FROM k GROUP BY ALL)
SELECT file_path,
  CAST(sum(n) AS BIGINT) AS n_lines,
  CAST(sum(CASE WHEN kind <> 'rejected' THEN n ELSE 0 END) AS BIGINT) AS n_valid,
  CAST(sum(CASE WHEN kind = 'rejected' THEN n ELSE 0 END) AS BIGINT) AS n_rejected,
  CAST(sum(CASE WHEN kind = 'loop' THEN n ELSE 0 END) AS BIGINT) AS n_loops,
  CAST(count(CASE WHEN kind = 'pair' THEN 1 END) AS BIGINT) AS n_simple,
  CAST(sum(CASE WHEN kind = 'pair' THEN n ELSE 0 END) - count(CASE WHEN kind = 'pair' THEN 1 END) AS BIGINT) AS n_repeats
FROM per_pair GROUP BY file_path"""


def edge_file_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed edge file: lines, valid and rejected lines, loops, distinct simple edges and
    repeats, so a bad file can be spotted before its triangles are counted.

    Lines are counted per (file, unordered pair, kind) first, with map-side combining, then
    folded per file.
    """
    parsed = L.parse_edge_lines(read_table(spark, tables_dir, "edge_lines"))
    valid = F.col("reason").isNull()
    kind = (F.when(~valid, F.lit("rejected")).when(F.col("u") == F.col("v"), F.lit("loop"))
            .otherwise(F.lit("pair")))
    per_pair = (parsed.groupBy("file_path",
                               F.when(valid, F.least("u", "v")).alias("lo"),
                               F.when(valid, F.greatest("u", "v")).alias("hi"), kind.alias("kind"))
                .agg(F.count("*").alias("n")))
    is_pair = F.col("kind") == "pair"

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("bigint")

    return per_pair.groupBy("file_path").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        total(F.col("kind") != "rejected").alias("n_valid"),
        total(F.col("kind") == "rejected").alias("n_rejected"),
        total(F.col("kind") == "loop").alias("n_loops"),
        F.count(F.when(is_pair, 1)).cast("bigint").alias("n_simple"),
        (total(is_pair) - F.count(F.when(is_pair, 1))).cast("bigint").alias("n_repeats"))


CORRECTED_BATCH_FREQUENCIES_SQL = f"""WITH {_PARSED_ITEM_LINES_CTE},
b AS (SELECT DISTINCT stream, batch_id FROM item_lines),
items AS (SELECT DISTINCT event_id, stream, batch_id, item FROM stream_items WHERE item IS NOT NULL)
SELECT stream, batch_id, item, count(*) AS freq, false AS corrected FROM items ANTI JOIN b USING (stream, batch_id)
WHERE item BETWEEN 1 AND 8000 GROUP BY ALL
UNION ALL SELECT stream, batch_id, item, count(*), true FROM q WHERE ok AND item BETWEEN 1 AND 8000 GROUP BY ALL"""


def corrected_batch_frequencies(spark: SparkSession, tables_dir: str, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    """Item frequencies per stream and batch, after the batches that were sent again took the place of the old ones.

    ``item_lines`` holds the corrected batches whole. Invalid lines are set aside as in ``load_item_lines``.
    """
    stored = BatchTable(item_frequencies(read_table(spark, tables_dir, "stream_items"), left, right, by=("stream", "batch_id")))
    lines = read_table(spark, tables_dir, "item_lines")
    valid, _ = load_items(lines, fresh_folder(spark, "corrected_batch_frequencies"))
    freqs = (valid.where(F.col("item").between(left, right)).groupBy("stream", "batch_id", "item")
             .agg(F.count("*").alias("freq")))
    stored.replace(lines, freqs)
    return stored.rows()
