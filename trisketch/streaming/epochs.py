"""Idempotent per-micro-batch tables for ``foreachBatch`` sinks.

A micro-batch (epoch) may run more than once: after a failure Structured Streaming replays the
last uncommitted epoch with the same input.  Each attempt writes its tables to a new folder
``{root}/{table}/epoch=E/attempt=A`` and, last, a commit mark ``{root}/_commits/epoch=E/attempt=A``.
Readers see only committed attempts, one per epoch, so a replay can neither lose nor double an
epoch's rows, and nothing is ever deleted or overwritten.

A long-running query writes many small folders, so ``compact`` folds every committed epoch up to
the latest into one table per name under ``{root}/_compacted/upto=C/attempt=A``, marked complete
last.  Readers then take the latest complete compaction and list only the epochs after it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def _any_match(spark: SparkSession, pattern: str) -> bool:
    return bool(_matches(spark, pattern))


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else [str(f.getPath().toString()) for f in found]


class EpochTables:
    """Tables written once per committed epoch under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def committed_attempts(self, after: int = -1) -> dict[int, str]:
        """The first committed attempt of every committed epoch above ``after``.

        Read from the file system's listing of complete commit marks (one name per epoch), not
        by reading the marks' files.
        """
        chosen: dict[int, str] = {}
        for mark in _matches(self.spark, f"{self._commits_path()}/epoch=*/attempt=*/_SUCCESS"):
            found = re.search(r"/epoch=(\d+)/attempt=([^/]+)/_SUCCESS$", mark)
            if found:
                epoch, attempt = int(found.group(1)), found.group(2)
                if epoch > after and (epoch not in chosen or attempt < chosen[epoch]):
                    chosen[epoch] = attempt
        return chosen

    def committed(self, after: int = -1) -> DataFrame:
        """``(epoch, attempt)`` of the first committed attempt of every committed epoch above ``after``."""
        pairs = sorted(self.committed_attempts(after).items())
        return self.spark.createDataFrame(pairs, "epoch long, attempt string")

    def is_committed(self, epoch: int) -> bool:
        """True once a commit mark of ``epoch`` was completely written (its job left _SUCCESS)."""
        return _any_match(self.spark, f"{self._commits_path()}/epoch={epoch}/attempt=*/_SUCCESS")

    def begin(self, epoch: int) -> "EpochWriter":
        # The "a" prefix keeps the attempt a string when partition values are read back.
        return EpochWriter(self, epoch, "a" + uuid.uuid4().hex)

    def latest_compaction(self) -> tuple[int, str] | None:
        """``(upto, folder)`` of the latest compaction whose completion mark was written."""
        best = None
        for mark in _matches(self.spark, f"{self.root}/_compacted/upto=*/attempt=*/_done/_SUCCESS"):
            found = re.search(r"/upto=(\d+)/(attempt=[^/]+)/_done/_SUCCESS$", mark)
            if found:
                upto = int(found.group(1))
                folder = mark[: -len("/_done/_SUCCESS")]
                if best is None or upto > best[0]:
                    best = (upto, folder)
        return best

    def read(self, table: str, schema: str) -> DataFrame:
        """Rows of ``table`` from committed attempts only (``epoch`` column added)."""
        path = f"{self.root}/{table}"
        empty = self.spark.createDataFrame([], f"{schema}, epoch long")
        compaction = self.latest_compaction()
        upto = -1
        parts = []
        if compaction is not None:
            upto, folder = compaction
            if _exists(self.spark, f"{folder}/{table}"):
                parts.append(self.spark.read.schema(f"{schema}, epoch long").parquet(f"{folder}/{table}"))
        later = []
        for epoch_dir in _matches(self.spark, f"{path}/epoch=*"):
            found = re.search(r"/epoch=(\d+)$", epoch_dir)
            if found and int(found.group(1)) > upto:
                later.append(epoch_dir)
        if later:
            rows = (self.spark.read.schema(f"{schema}, epoch long, attempt string")
                    .option("basePath", path).parquet(*later))
            # One (epoch, attempt) pair per epoch since the last compaction, built from a listing.
            parts.append(rows.join(F.broadcast(self.committed(upto)), ["epoch", "attempt"], "left_semi")
                         .drop("attempt"))
        out = empty
        for part in parts:
            out = out.unionByName(part)
        return out

    def compact(self, schemas: dict[str, str]) -> int | None:
        """Fold every committed epoch into one table per name; returns the last epoch folded.

        Safe while the query keeps writing: only epochs already committed are read, and readers
        switch to the compaction only once its completion mark exists.
        """
        last = max(self.committed_attempts(), default=None)
        previous = self.latest_compaction()
        if last is None or (previous is not None and previous[0] >= last):
            return None if previous is None else previous[0]
        folder = f"{self.root}/_compacted/upto={last}/attempt=a{uuid.uuid4().hex}"
        for table, schema in schemas.items():
            self.read(table, schema).where(F.col("epoch") <= last).write.mode("errorifexists").parquet(
                f"{folder}/{table}")
        self.spark.createDataFrame([(True,)], "ok boolean").write.mode("errorifexists").parquet(f"{folder}/_done")
        return last


class EpochWriter:
    """Writes the tables of one attempt of one epoch, then its commit mark."""

    def __init__(self, tables: EpochTables, epoch: int, attempt: str):
        self.tables = tables
        self.epoch = epoch
        self.attempt = attempt

    def write(self, table: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(
            f"{self.tables.root}/{table}/epoch={self.epoch}/attempt={self.attempt}")

    def commit(self) -> None:
        spark = self.tables.spark
        spark.createDataFrame([(True,)], "ok boolean").write.mode("errorifexists").parquet(
            f"{self.tables._commits_path()}/epoch={self.epoch}/attempt={self.attempt}")
