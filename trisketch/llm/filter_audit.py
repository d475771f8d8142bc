"""Audit how document filters interact, from one table of failing rows per filter.

Each filter's failing rows are written once, as a table of row numbers. Left-semi and left-anti joins
with these tables then cut the corpus, filter by filter, into cells: the rows that fail exactly the same
filters. What any prefix of any order of filters keeps, removes, would remove again, or costs in good and
toxic documents is a sum over cells, so 120 orders need no more joins than one.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.llm.tables import stored
from trisketch.storage import fresh_folder

WORDS = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#$%&*|]"
# Short texts, repeated words, many capitals, symbols, copies of an earlier text.
FILTERS = ("A", "B", "C", "D", "E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]


def _tested(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Per row: a number, its id and part, a digest of its text, and the filters that its text alone fails."""
    length, different = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    fails = {"A": length < 50, "B": 100 * different < 65 * length, "C": 100 * capitals > 5 * F.length("text"),
             "D": F.col("text").rlike(SYMBOLS)}
    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
            .withColumn("words", F.regexp_extract_all("text", F.lit(WORDS), F.lit(0)))
            .select("row", "id", "part", F.sha2("text", 256).alias("content"),
                    F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in fails.items()))).alias("fails")))


def failing_rows(tested: DataFrame) -> DataFrame:
    """The stored table (row, filter), with a folder for each filter.

    A row is a copy unless its id is the smallest of those with its text. Ids, not texts, spread the
    join, so a text that a third of the corpus repeats is no burden for one task.
    """
    named = tested.where("id is not null")
    firsts = named.groupBy("content").agg(F.min("id").alias("id"))
    copies = named.join(firsts, ["content", "id"], "left_anti").select("row", F.lit("E").alias("filter"))
    folder = fresh_folder(tested.sparkSession, "failing-rows")
    (tested.select("row", F.explode("fails").alias("filter")).unionByName(copies)
     .write.partitionBy("filter").parquet(folder))
    return tested.sparkSession.read.schema("row long, filter string").parquet(folder)


def cells_of(rows: DataFrame, failing: DataFrame) -> DataFrame:
    """``rows`` with ``failed``, the filters that each row fails, in order."""
    rows = rows.withColumn("failed", F.array().cast("array<string>"))
    for name in FILTERS:
        ids = failing.where(F.col("filter") == name).select("row")
        hit = rows.join(ids, "row", "left_semi").withColumn("failed", F.array_append("failed", F.lit(name)))
        rows = stored(hit.unionByName(rows.join(ids, "row", "left_anti")))
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """What every filter does at every place of every order, per part of the corpus.

    Columns: ``part``, ``filter_order``, ``step`` (from 1) and counts of rows: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter, but went earlier), ``unique_fails`` (fail no
    other filter), ``good_lost`` and ``toxic_lost`` (removed rows with that label), and ``shapley``, the
    filter's removals summed over all orders.

    Null texts and parts are empty. Rows that repeat an id count one by one, and so do rows without
    an id, which are never copies and have no labels. A document with several labels has each of
    them. Other columns are ignored. An empty table gives no rows.
    """
    tested = stored(_tested(docs, id_col, text_col, part_col))
    failing = failing_rows(tested)
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"),
                                                            F.max(F.col("toxic") == 1).alias("toxic"))
    rows = stored(tested.select("row", "id", "part").join(marks, "id", "left")
                  .select("row", "part", F.coalesce("good", F.lit(False)).alias("good"),
                          F.coalesce("toxic", F.lit(False)).alias("toxic")))
    cells = (cells_of(rows, failing).groupBy("part", "failed")
             .agg(F.count("*").alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
             .groupBy("part").agg(F.collect_list(F.struct("failed", "rows", "good", "toxic")).alias("cells")))
    steps = (cells.select("part", "cells", F.explode(F.lit(ORDERS)).alias("filter_order"))
             .select("*", F.posexplode(F.split("filter_order", "")).alias("at", "filter"))
             .withColumn("before", F.slice(F.split("filter_order", ""), F.lit(1), F.col("at"))))

    def total(kind: str, wanted) -> Column:
        return F.aggregate(F.filter("cells", wanted), F.lit(0).cast("long"), lambda n, cell: n + cell[kind])

    fails = lambda cell: F.array_contains(cell["failed"], F.col("filter"))
    gone = lambda cell: F.arrays_overlap(cell["failed"], F.col("before"))
    removed = lambda cell: fails(cell) & ~gone(cell)
    orders = Window.partitionBy("part", "filter")
    return (steps.select("part", "filter_order", "filter", (F.col("at") + 1).alias("step"),
                         total("rows", lambda c: ~fails(c) & ~gone(c)).alias("kept"),
                         total("rows", removed).alias("removed"),
                         total("rows", lambda c: fails(c) & gone(c)).alias("redundant"),
                         total("rows", lambda c: fails(c) & (F.size(c["failed"]) == 1)).alias("unique_fails"),
                         total("good", removed).alias("good_lost"), total("toxic", removed).alias("toxic_lost"))
            .withColumn("shapley", F.sum("removed").over(orders)).drop("filter"))


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interaction of the five filters over all documents, per source."""
    return audit_filters(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/labels.parquet"))
