"""Stored intermediates keep their rows, and Spark knows their real size."""

from __future__ import annotations

from pyspark.sql import functions as F

from trisketch.storage import materialize


def test_size_estimates_do_not_multiply_from_step_to_step(spark):
    values = materialize(spark.range(10).withColumn("n", F.lit(1)))
    for _ in range(6):
        values = materialize(values.join(values.select("id", F.col("n").alias("m")), "id").select("id", (F.col("n") + F.col("m")).alias("n")))
    assert {tuple(r) for r in values.collect()} == {(k, 64) for k in range(10)}
    size = values._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert size < 1_000_000


def test_empty_and_nested_rows_are_stored(spark):
    rows = spark.createDataFrame([], "a long, b array<struct<c:long,d:string>>")
    assert materialize(rows).collect() == []
    assert materialize(rows).schema == rows.schema
