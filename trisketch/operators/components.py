"""Connected components of a table of links, by contracting the graph until no link is left.

In each step every vertex gives way to one of its neighbours or stays: whichever comes first in an order that
a hash draws anew for the step.  Links then join the vertices that remain.  A component that has shrunk to one vertex has no
link and costs nothing more, and in expectation at least a fixed share of all other vertices goes in each step, so
all steps together take little more work than the first.  Going back through the steps then tells where each vertex went.
Only a test for links left reaches Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.storage import materialize


def _contracted(links: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """What every linked vertex gives way to, as ``vertex`` and ``next``, and the links between those."""
    ends = F.array(F.struct(F.col("a").alias("vertex"), F.col("b").alias("other")),
                   F.struct(F.col("b").alias("vertex"), F.col("a").alias("other")))
    place = lambda x: F.xxhash64(F.lit(step), x)
    first = (links.select(F.inline(ends)).select("vertex", "other", place("other").alias("place"))
             .groupBy("vertex").agg(F.min_by("other", "place").alias("other"), F.min("place").alias("place")))
    stays = place("vertex") < F.col("place")
    moves = materialize(first.select("vertex", F.when(stays, F.col("vertex")).otherwise(F.col("other")).alias("next")))
    for end in ("a", "b"):
        links = links.join(moves.withColumnRenamed("vertex", end), end).drop(end).withColumnRenamed("next", end)
    return moves, materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked vertex as ``vertex`` with ``component``, the smallest vertex it is connected to.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and loops mean nothing.
    """
    links = materialize(links.where("a <> b").select("a", "b"))
    steps = []
    while not steps or not links.isEmpty():
        moves, links = _contracted(links, len(steps))
        steps.append(moves)
    ends = steps.pop()
    while steps:
        later = ends.select(F.col("vertex").alias("next"), F.col("next").alias("end"))
        ends = materialize(steps.pop().join(later, "next", "left").select("vertex", F.coalesce("end", "next").alias("next")))
    least = ends.groupBy("next").agg(F.min("vertex").alias("component"))
    return ends.join(least, "next").select("vertex", "component")
