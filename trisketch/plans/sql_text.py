"""Building blocks for the reference SQL that tests run on DuckDB beside each job.

Each job module keeps the SQL that states its result as a top-level constant next to the job.
These helpers write the shared pieces: non-negative remainders, the seeded hashes and the simple
graph.  They produce text only; nothing here runs a query.
"""

from __future__ import annotations


def pmod(x: str, p: str) -> str:
    """Non-negative remainder in SQL engines whose ``%`` keeps the dividend's sign."""
    return f"((({x}) % ({p}) + ({p})) % ({p}))"


def affine(x: str, h: str, buckets: str) -> str:
    """``((a*x + b) mod 8191) mod buckets`` with coefficients from alias ``h`` of hash_rows."""
    return f"((({h}.a * {pmod(x, '8191')} + {h}.b) % 8191) % ({buckets}))"


def cubic(x: str, h: str) -> str:
    """``(k3*y^3 + k2*y^2 + k1*y + k0) mod (2^31-1)`` with ``y = x mod (2^31-1)``, by Horner's rule."""
    p = "2147483647"
    y = pmod(x, p)
    step1 = f"(({h}.k3 * {y} + {h}.k2) % {p})"
    step2 = f"(({step1} * {y} + {h}.k1) % {p})"
    return f"(({step2} * {y} + {h}.k0) % {p})"


def sign(x: str, h: str) -> str:
    return f"(1 - 2 * ({cubic(x, h)} % 2))"


def part(lo: str, hi: str, h: str, parts: str) -> str:
    p = "2147483647"
    key = f"(({pmod(lo, p)} * 1000003 + {pmod(hi, p)}) % {p})"
    return f"({cubic(key, h)} % ({parts}))"


# The simple graph (pairs u < v, no loops, no repeats) and its triangles x < y < z.
SIMPLE_EDGES_CTE = """
e AS (
  SELECT DISTINCT graph, least(u, v) AS lo, greatest(u, v) AS hi
  FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
),
tri AS (
  SELECT a.graph, a.lo AS x, a.hi AS y, b.hi AS z
  FROM e a JOIN e b ON a.graph = b.graph AND a.hi = b.lo
  JOIN e c ON c.graph = a.graph AND c.lo = a.lo AND c.hi = b.hi
),
graphs AS (SELECT DISTINCT graph FROM graph_edges)"""

# Degrees in the simple graph of every loaded vertex (0 for vertices seen only in loops).
DEGREES_CTE = """
ends AS (
  SELECT graph, u AS vertex FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL
  UNION SELECT graph, v FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL
),
sdeg AS (
  SELECT graph, vertex, count(*) AS degree
  FROM (SELECT graph, lo AS vertex FROM e UNION ALL SELECT graph, hi FROM e) GROUP BY graph, vertex
),
deg AS (
  SELECT ends.graph, ends.vertex, CAST(coalesce(sdeg.degree, 0) AS BIGINT) AS degree
  FROM ends LEFT JOIN sdeg ON ends.graph = sdeg.graph AND ends.vertex = sdeg.vertex
)"""
