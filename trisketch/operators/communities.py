"""Communities of a graph: groups of vertices held together by chains of triangles that share an edge.

Two triangles belong together when they share an edge, so the communities are the connected components
of the edges that lie in triangles, each triangle linking its three.  A vertex can be in several.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.components import connected_components
from trisketch.operators.triangles import TriangleJob
from trisketch.storage import materialize


def triangle_communities(simple: DataFrame, by: Sequence[str] = ("graph",), **tuning) -> DataFrame:
    """Per community and vertex in it, the community's triangles that contain the vertex.

    A community is named after its first edge, ``community_u < community_v``.
    """
    by = list(by)
    edges = materialize(simple.select(*by, "u", "v").withColumn("edge", F.monotonically_increasing_id()))
    triangles = materialize(TriangleJob(edges, by, tag="edge", **tuning).listed().select(*by, "u", "v", "w", "uv", "uw", "vw"))
    links = F.array(F.struct(F.col("uv").alias("a"), F.col("uw").alias("b")),
                    F.struct(F.col("uv").alias("a"), F.col("vw").alias("b")))
    members = materialize(connected_components(triangles.select(F.inline(links))))
    placed = materialize(triangles.select(*by, F.array_sort(F.array("u", "v", "w")).alias("corners"), F.col("uv").alias("vertex"))
                         .join(members, "vertex").drop("vertex"))
    # A community's first edge is the first edge of one of its triangles.
    names = (placed.groupBy("component").agg(F.min(F.slice("corners", 1, 2)).alias("first"))
             .select("component", F.get("first", F.lit(0)).alias("community_u"), F.get("first", F.lit(1)).alias("community_v")))
    return (placed.select(*by, "component", F.explode("corners").alias("vertex"))
            .groupBy(*by, "component", "vertex").agg(F.count("*").alias("triangles")).join(names, "component")
            .select(*by, "community_u", "community_v", "vertex", "triangles"))
