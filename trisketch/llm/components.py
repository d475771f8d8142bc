"""Connected components of a link table: distributed union-find by alternating star contractions.

Each step replaces a vertex's links by links to the smallest vertex it sees, first for its larger
neighbours, then for its smaller ones, until every vertex points at the smallest of its component.
Links and components stay in tables; only a count and a checksum per step reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.llm.tables import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Links (u, v) with ``m``, the smallest vertex among u and its neighbours.

    The table of smallest neighbours is stored before the join, so that Spark can split a hub.
    """
    least = stored(links.groupBy("u").agg(F.min("v").alias("m")))
    return links.join(least, "u").withColumn("m", F.least("u", "m"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every linked vertex: ``vertex`` and ``component``, its smallest vertex.

    Links have no direction; repeats, loops and links with a null end change nothing.
    """
    edges = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stored(_with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        ends = F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))
        edges = stored(_with_least(large).select(F.explode(ends).alias("end"))
                       .select(F.col("end.v").alias("u"), F.col("end.m").alias("v")).where("u > v").distinct())
        before, mark = mark, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == before:
            break
    return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())
