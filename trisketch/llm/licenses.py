"""Find license notices in texts by diagonal voting.

Every pair of neighbouring words of every text is joined, by its hash, to the places where known notices
hold the same pair. A place in the text less the place in the notice is a diagonal; the pairs of one copy
all vote for the same one. Words added to or missing from a copy move the rest of it to a neighbouring
diagonal, so near ones are merged. A merged span counts when enough of the notice stands in it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from trisketch.llm.tables import stored

# Letters of either case, digits, and all characters beyond ASCII.
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Votes that a diagonal of a long notice needs to take part: common words meet any notice by chance.
LEAST_VOTES = 3


@dataclass(frozen=True)
class Notice:
    """The words of a license notice, lower-case and parted by blanks. A phrase is found only word for word."""

    label: str
    text: str
    phrase: bool = False


# Names of licenses, then the opening words of their notices.
NOTICES = (
    Notice("mit", "mit license", phrase=True),
    Notice("apache", "apache license", phrase=True),
    Notice("gpl", "general public license", phrase=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("apache", "you may not use this file except in compliance with the license"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Notice("cc-by", "licensed under cc by 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    Notice("reserved", "all rights reserved"),
)


def _pairs(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """The word pairs of all notices, and the empty pair that ends every text, under notice -1."""
    rows = [(-1, 0, "", None)]
    for number, notice in enumerate(notices):
        words = notice.text.split()
        if len(words) < 2:
            raise ValueError(f"a notice needs two words or more: {notice.text!r}")
        rows += [(number, at, *pair) for at, pair in enumerate(zip(words[:-1], words[1:], strict=True))]
    return (spark.createDataFrame(rows, "notice int, at int, one string, two string")
            .withColumn("pair", F.xxhash64("one", "two")))


def _kinds(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    return spark.createDataFrame([(k, n.label, n.phrase, len(n.text.split())) for k, n in enumerate(notices)],
                                 "notice int, label string, phrase boolean, length int")


def scan_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, *, share: float = 0.75,
                 id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All texts, and the notices found in them.

    The first table has ``row``, the id and ``n_words``; the second ``row``, ``label``, ``phrase``,
    ``first`` and ``last`` (words from 0) and ``share``, the part of the notice's word pairs that the
    span holds, at least ``share`` and for phrases 1. A null text is empty. Rows that repeat an id or
    have none are scanned one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    small = lambda word: F.translate(word, UPPER, LOWER)
    words = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                         F.concat(F.regexp_extract_all(F.coalesce(F.col(text_col).cast("string"), F.lit("")),
                                                       F.lit(WORDS), F.lit(0)), F.array(F.lit(""))).alias("words"))
             .select("row", "id", "words", F.posexplode("words").alias("place", "word"))
             .select("row", "id", "place", "word", F.get("words", F.col("place") + 1).alias("next"))
             .withColumn("pair", F.xxhash64(F.lower("word"), F.lower("next"))))
    pairs = F.broadcast(_pairs(spark, notices))
    same = ((words["pair"] == pairs["pair"]) & small("word").eqNullSafe(F.col("one"))
            & small("next").eqNullSafe(F.col("two")))
    hits = stored(words.join(pairs, same).select("row", "id", "notice", "place", "at"))
    texts = hits.where("notice = -1").select("row", F.col("id").alias(id_col), F.col("place").cast("long").alias("n_words"))

    kinds = F.broadcast(_kinds(spark, notices))
    votes = (hits.where("notice >= 0").groupBy("row", "notice", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.collect_list("at").alias("found"), F.min("place").alias("first"), F.max("place").alias("last"))
             .join(kinds, "notice").where(F.size("found") >= F.least(F.lit(LEAST_VOTES), F.col("length") - 1)))
    reach = F.when(F.col("phrase"), 0).otherwise(F.floor(F.col("length") / 8))
    order = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > reach
    spans = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("apart").over(order))
             .groupBy("row", "notice", "span", "label", "phrase", "length")
             .agg(F.min("first").alias("first"), (F.max("last") + 1).alias("last"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"))
             .withColumn("share", F.col("found") / (F.col("length") - 1)))
    right = ((F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(share))
             & (F.col("last") - F.col("first") < F.col("length") + reach))
    return texts, spans.where(right).select("row", "label", "phrase", F.col("first").cast("long"),
                                            F.col("last").cast("long"), "share")


def license_report(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """A row for every text: its words, its phrases (number, first and last place, labels), all labels and a score.

    ``score`` is the share of the best notice found, 0 without any. Labels are sorted and joined by commas.
    """
    texts, spans = scan_notices(docs, notices, id_col=id_col, text_col=text_col)
    phrase = lambda value: F.when(F.col("phrase"), value)
    joined = lambda value: F.array_join(F.array_sort(F.collect_set(value)), ",")
    found = spans.groupBy("row").agg(
        F.count_if("phrase").alias("n_base"), F.min(phrase(F.col("first"))).alias("first_word"),
        F.max(phrase(F.col("first"))).alias("last_word"), joined(phrase(F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"), F.max("share").alias("score"))
    return texts.join(found, "row", "left").select(
        id_col, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices of every document."""
    return license_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
