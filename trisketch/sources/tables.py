"""Declared schemas and readers for the input tables.

Tables are read with an explicit schema, never inferred, so a changed file fails loudly instead of
silently changing types.  Every reader takes the folder that holds the tables as an argument;
``{folder}/{name}.parquet`` is a file or a directory of parquet parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRAPH_EDGES = T.StructType([
    T.StructField("edge_id", T.LongType()),
    T.StructField("graph", T.StringType()),
    T.StructField("u", T.LongType()),
    T.StructField("v", T.LongType()),
    T.StructField("added_at", T.TimestampType()),
])

HUB_EDGES = T.StructType([
    T.StructField("edge_id", T.LongType()),
    T.StructField("u", T.LongType()),
    T.StructField("v", T.LongType()),
])

EDGE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

STREAM_ITEMS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("item", T.LongType()),
])

ITEM_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

HASH_ROWS = T.StructType([
    T.StructField("row_no", T.IntegerType()),
    T.StructField("a", T.LongType()),
    T.StructField("b", T.LongType()),
    T.StructField("k3", T.LongType()),
    T.StructField("k2", T.LongType()),
    T.StructField("k1", T.LongType()),
    T.StructField("k0", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "graph_edges": GRAPH_EDGES,
    "hub_edges": HUB_EDGES,
    "edge_lines": EDGE_LINES,
    "stream_items": STREAM_ITEMS,
    "item_lines": ITEM_LINES,
    "hash_rows": HASH_ROWS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream with its declared schema.

    The table may be a single parquet file or a directory of parts; new parts appended to the
    directory become new micro-batches.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        # A streaming file source watches a directory; point it at the parent, limited to the file.
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(str(jvm_path.getParent()))
    return reader.parquet(path)
