"""The pairs of vertices most likely to lack an edge: unjoined, with the most neighbours in common.

Counting the neighbours of all pairs would make a row for every two neighbours of a hub.  Here a few
vertices are compared with all others first.  The ``k``-th best pair among theirs has ``t`` common neighbours, so no
pair with fewer can be among the best.  When two vertices share ``t`` neighbours, the rarest shared one has ``t - 1``
others ranked after it in both lists.  So each vertex is sought only by its neighbours before the last
``t - 1``, counted by rising degree, which leaves the hubs out.  The pairs found so are then counted exactly.

Shuffled neighbours compress well, so tasks cut by bytes would hold very many.  Rows are dealt to as many tasks as
their number asks for, which keeps a task's memory the same on larger graphs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.operators.items import ranked
from trisketch.storage import materialize

# Vertices of each kind that are compared with all others to find the bound.
SCOUTS = 8
# Neighbours of a vertex that are put in order in one task; one with more is sought by all of them.
SORTED_NEIGHBOURS = 1 << 16
# Rows of neighbours that a task gets in each join.
TASK_ROWS = 1 << 19


def _dealt(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks at least; where one is enough, Spark chooses."""
    return rows.repartition(tasks, *keys) if tasks > 1 else rows


def _bound(near: DataFrame, simple: DataFrame, degrees: DataFrame, k: int, by: list[str], tasks: int) -> DataFrame:
    """Per group, ``t`` and ``last_u``: the common neighbours and the smaller vertex of a pair with ``k - 1`` better ones.

    The scouts are the vertices of highest degree and the first of their neighbours.
    """
    hubs = ranked(degrees, by, [F.desc("degree"), F.asc("vertex")], SCOUTS).select(*by, F.col("vertex").alias("w"))
    first = ranked(near.join(hubs, [*by, "w"], "left_semi").select(*by, "x").distinct(), by, [F.asc("x")], SCOUTS).drop("rank")
    scouts = materialize(first.unionByName(hubs.withColumnRenamed("w", "x")).distinct())
    steps = near.select(*by, "x", "w").join(F.broadcast(scouts) if scouts.count() < 100_000 else scouts, [*by, "x"])
    # The side with few rows per neighbour comes second: the join holds that side's rows of a neighbour in memory.
    # Two scouts meet twice at each common neighbour, once from either side.
    pairs = (_dealt(near.select(*by, "w", F.col("x").alias("y")), tasks, *by, "w")
             .join(_dealt(steps, tasks, *by, "w"), [*by, "w"]).where("x <> y")
             .select(*by, F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v"), "x").transform(_dealt, tasks, *by, "u", "v")
             .groupBy(*by, "u", "v").agg(F.expr("if(min(x) < max(x), count(*) div 2, count(*))").alias("t"))
             .join(_dealt(simple, tasks, *by, "u", "v"), [*by, "u", "v"], "left_anti"))
    return (ranked(pairs, by, [F.desc("t"), F.asc("u"), F.asc("v")], k).where(F.col("rank") == k)
            .select(*by, "t", F.col("u").alias("last_u")))


def missing_links(simple: DataFrame, k: int, by: Sequence[str] = ("graph",),
                  sorted_neighbours: int = SORTED_NEIGHBOURS) -> DataFrame:
    """Per group, the first ``k`` unjoined pairs ``u < v`` by falling ``common_neighbors``, then by ``u`` and ``v``."""
    by = list(by)
    simple = materialize(simple.select(*by, "u", "v"))
    tasks = 2 * simple.count() // TASK_ROWS + 1
    both = simple.select(*by, F.inline(F.array(F.struct(F.col("u").alias("x"), F.col("v").alias("w")),
                                               F.struct(F.col("v").alias("x"), F.col("u").alias("w")))))
    both = _dealt(both, tasks, *by, "x")
    degrees = materialize(both.groupBy(*by, F.col("x").alias("vertex")).agg(F.count("*").alias("degree")))
    degree = lambda end: (degrees.select(*by, F.col("vertex").alias(end), F.col("degree").alias(f"{end}_degree"))
                          .transform(_dealt, tasks, *by, end))
    near = materialize(both.join(degree("x"), [*by, "x"]).transform(_dealt, tasks, *by, "w").join(degree("w"), [*by, "w"])
                       .select(*by, "x", "w", "x_degree", "w_degree"))
    bound = materialize(_bound(near, simple, degrees, k, by, tasks))

    short = F.col("x_degree") <= sorted_neighbours
    place = F.row_number().over(Window.partitionBy(*by, "x").orderBy("w_degree", "w"))
    placed = (near.where(short).transform(_dealt, tasks, *by, "x").withColumn("place", place)
              .unionByName(near.where(~short).withColumn("place", F.lit(1))))
    # How many neighbours come after this one, itself included. A group without a bound keeps all its pairs.
    sought = materialize(placed.join(bound, by, "left").fillna({"t": 1, "last_u": 2 ** 63 - 1})
                         .withColumn("rest", F.col("x_degree") - F.col("place") + 1).where("rest >= t")
                         .select(*by, "w", "x", "rest", "t", "last_u"))
    # A pair with just ``t`` common neighbours must also come early enough; later ones need more than ``t``.
    more = sought.where("rest > t")

    def met(rows: DataFrame, others: DataFrame) -> DataFrame:
        """The pairs ``u < v`` of vertices of the two tables that seek the same neighbour."""
        return (rows.select(*by, "w", F.col("x").alias("u")).transform(_dealt, tasks, *by, "w")
                .join(others.select(*by, "w", F.col("x").alias("v")).transform(_dealt, tasks, *by, "w"), [*by, "w"])
                .where("u < v").select(*by, "u", "v"))

    found = met(sought.where("x <= last_u"), sought).unionByName(met(more.where("x > last_u"), more))
    pairs = materialize(found.transform(_dealt, tasks, *by, "u", "v").distinct()
                        .join(simple.transform(_dealt, tasks, *by, "u", "v"), [*by, "u", "v"], "left_anti"))

    # Each pair walks the neighbours of its vertex of lower degree and looks them up at the other.
    u_first = F.col("u_degree") <= F.col("v_degree")
    walks = (pairs.transform(_dealt, tasks, *by, "u").join(degree("u"), [*by, "u"])
             .transform(_dealt, tasks, *by, "v").join(degree("v"), [*by, "v"])
             .select(*by, "u", "v", F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("x"),
                     F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("y")).transform(_dealt, tasks, *by, "x")
             .join(near.select(*by, "x", "w").transform(_dealt, tasks, *by, "x"), [*by, "x"]))
    counts = (walks.transform(_dealt, tasks, *by, "y", "w")
              .join(near.select(*by, F.col("x").alias("y"), "w").transform(_dealt, tasks, *by, "y", "w"), [*by, "y", "w"])
              .transform(_dealt, tasks, *by, "u", "v").groupBy(*by, "u", "v").agg(F.count("*").alias("common_neighbors")))
    return (ranked(counts, by, [F.desc("common_neighbors"), F.asc("u"), F.asc("v")], k)
            .select(*by, "rank", "u", "v", "common_neighbors"))
