"""Cut a corpus into shards of bounded size by extendible hashing.

A document's place is given by the leading bits of a hash of its id. The directory begins with one
bucket; only a bucket over the byte limit is split, on its next bit, until each fits. Adding
documents later therefore only splits the buckets that outgrow the limit and moves no others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trisketch.llm.tables import small_side, stored
from trisketch.storage import fresh_folder

SHARD_BYTES = 64 << 20
BITS_AT_ONCE = 6


def _prefix(value: Column, depth: Column | int) -> Column:
    """The leading ``depth`` bits of a 64-bit hash, as text."""
    return F.substring(F.lpad(F.bin(value), 64, "0"), F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def _directory(rows: DataFrame, limit: int) -> DataFrame:
    """The buckets of the directory: ``shard`` (its bits), ``depth``, ``shard_bytes``, ``shard_rows``.

    Sizes are summed once for a few more bits than an even spread needs; the splits over those bits
    follow from these sums. Only documents in buckets that are still too large are summed again.
    """
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    start, end = 0, max(1, math.ceil(math.log2(max(total / limit, 1))) + BITS_AT_ONCE)
    found, left = None, rows
    while True:
        cells = (left.groupBy(_prefix(F.col("hash"), end).alias("cell"))
                 .agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"), F.min("hash").alias("low"),
                      F.max("hash").alias("high")))
        levels = stored(
            cells.select("*", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth"))
            .groupBy("depth", F.substring("cell", F.lit(1), F.col("depth")).alias("shard"))
            .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("shard_rows"),
                 (F.min("low") == F.max("high")).alias("one_key"))
            .withColumn("fits", (F.col("shard_bytes") <= limit) | F.col("one_key")))
        split = levels.where("not fits").select((F.col("depth") + 1).alias("depth"), F.col("shard").alias("parent"))
        below = levels.where(F.col("depth") > start).withColumn(
            "parent", F.substring("shard", F.lit(1), F.col("depth") - 1)).join(split, ["depth", "parent"]).drop("parent")
        done = (levels.where(F.col("depth") == start) if start == 0 else levels.limit(0)).unionByName(below).where("fits")
        done = done.select("shard", "depth", "shard_bytes", "shard_rows")
        found = done if found is None else found.unionByName(done)
        wide = levels.where((F.col("depth") == end) & ~F.col("fits")).select(F.col("shard").alias("cell"))
        if wide.isEmpty():
            return stored(found)
        left = stored(left.withColumn("cell", _prefix(F.col("hash"), end)).join(wide, "cell").drop("cell"))
        start, end = end, min(64, end + BITS_AT_ONCE)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return stored(docs.select(F.col(id_col).alias("id"), _hash(id_col).alias("hash"),
                              F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")))


def _hash(id_col: str) -> Column:
    return F.xxhash64(F.col(id_col).cast("string"))


def _placed(rows: DataFrame, value: Column, directory: DataFrame) -> DataFrame:
    """``rows`` with the columns of their bucket: the one that is the beginning of the hash ``value``."""
    depths = [r[0] for r in directory.select("depth").distinct().collect()] or [0]
    return (rows.withColumn("shard", F.explode(F.array(*(_prefix(value, d) for d in sorted(depths)))))
            .join(small_side(directory), "shard"))


def assign_shards(docs: DataFrame, *, limit: int = SHARD_BYTES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The shard of every document: id, ``n_bytes``, ``shard``, ``depth``, ``shard_bytes``, ``shard_rows``.

    ``shard`` is the bucket's bits as text, empty while one bucket holds all. Every shard holds at
    most ``limit`` bytes of UTF-8 text, unless all of it is one id: a single larger document, or rows
    that repeat an id, which stay together. A null text has no bytes; null ids count as one id. Other
    columns are ignored.
    """
    rows = _rows(docs, id_col, text_col)
    return _placed(rows, F.col("hash"), _directory(rows, limit)).select(
        F.col("id").alias(id_col), "n_bytes", "shard", "depth", "shard_bytes", "shard_rows")


def write_shards(docs: DataFrame, folder: str, *, limit: int = SHARD_BYTES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Write whole documents as Parquet to a new ``folder``, each shard in its own ``shard=b<bits>``, and read them back.

    Shards are those of ``assign_shards``. Every row is written once, also without an id or with a repeated one.
    A column named ``shard`` is replaced.
    """
    docs = docs.drop("shard")
    directory = _directory(_rows(docs, id_col, text_col), limit).select("shard", "depth")
    placed = _placed(docs.select(F.struct("*").alias("doc")), _hash(f"doc.{id_col}"), directory)
    # Rebalancing gives a shard few files, and splits what would be too much for one task.
    (placed.select("doc.*", F.concat(F.lit("b"), "shard").alias("shard")).hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(folder))
    written = docs.sparkSession.read.schema(StructType([*docs.schema, StructField("shard", StringType())])).parquet(folder)
    return written.withColumn("shard", F.substring("shard", 2, 64))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents in shards of at most 64 MB of text, and tell from the written files where each one is."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    written = write_shards(docs, fresh_folder(spark, "shards"))
    found = stored(written.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard"))
    sizes = stored(found.groupBy("shard").agg(F.length("shard").alias("depth"), F.sum("n_bytes").alias("shard_bytes"),
                                              F.count("*").alias("shard_rows")))
    return found.join(small_side(sizes), "shard").select("doc_id", "n_bytes", "shard", "depth", "shard_bytes", "shard_rows")
