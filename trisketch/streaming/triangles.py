"""Keep each graph's exact triangle count current while its edges arrive as a stream.

The stream is reduced to new simple edges by Spark's state store: loops and null endpoints are
set aside and every unordered pair passes once, whichever direction and micro-batch it comes in.
Each micro-batch then adds the triangles that use at least one of its new edges (see
``triangles_gained``: only the neighbourhoods of the new edges' endpoints are read from the
committed edges, which are filtered, not shuffled) to the graph's committed count, and appends
its new edges to the committed edge table.  Both are written through ``EpochTables``, so a replayed micro-batch is skipped and a
stop and restart resumes from the checkpoint without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators.triangles import triangles_gained
from trisketch.sources.tables import read_stream_table
from trisketch.storage import fresh_folder
from trisketch.streaming.epochs import EpochTables
from trisketch.streaming.running import latest, run_until_done, use_rocksdb_state

EDGES_SCHEMA = "graph string, u long, v long"
COUNTS_SCHEMA = "graph string, triangles long"


COMPACT_EVERY = 200


def _process(tables: EpochTables, state_dir: str, batch: DataFrame, epoch_id: int) -> None:
    if tables.is_committed(epoch_id):
        return
    if epoch_id > 0 and epoch_id % COMPACT_EVERY == 0:
        # The edge table is read by every micro-batch: keep the number of folders small.
        tables.compact({"edges": EDGES_SCHEMA, "counts": COUNTS_SCHEMA})
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        new = batch.where(F.col("u").isNotNull()).select("graph", "u", "v")
        old = tables.read("edges", EDGES_SCHEMA).drop("epoch")
        gained = triangles_gained(old, new)
        before = latest(spark, state_dir, "counts", COUNTS_SCHEMA, ["graph"])
        counts = (batch.select("graph").distinct()
                  .join(before, "graph", "left").join(gained.withColumnRenamed("triangles", "gained"), "graph", "left")
                  .select("graph", (F.coalesce("triangles", F.lit(0)) + F.coalesce("gained", F.lit(0)))
                          .cast("bigint").alias("triangles")))
        writer = tables.begin(epoch_id)
        writer.write("counts", counts)
        writer.write("edges", new)
        writer.commit()
    finally:
        batch.unpersist()


def keep_triangle_count(edges: DataFrame, state_dir: str) -> DataFrame:
    """Run the continuous count over ``edges`` (graph, u, v) and return the final counts."""
    spark = edges.sparkSession
    use_rocksdb_state(spark)
    tables = EpochTables(spark, f"{state_dir}/tables")
    valid = F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    pairs = edges.select("graph",
                         F.when(valid, F.least("u", "v")).alias("u"),
                         F.when(valid, F.greatest("u", "v")).alias("v")).dropDuplicates(["graph", "u", "v"])
    query = (pairs.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(lambda df, epoch: _process(tables, state_dir, df, epoch))
             .trigger(availableNow=True).start())
    run_until_done(query)
    return latest(spark, state_dir, "counts", COUNTS_SCHEMA, ["graph"])


def running_triangle_count(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per graph, the exact triangle count kept current while ``graph_edges`` streams in.

    A later call with the same ``state_dir`` goes on from there."""
    edges = read_stream_table(spark, tables_dir, "graph_edges")
    return keep_triangle_count(edges, state_dir or fresh_folder(spark, "running_triangle_count"))
