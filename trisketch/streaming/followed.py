"""Continuous queries whose only state is the one Spark keeps in its own checkpoint.

After each micro-batch the state is read back from the checkpoint and results are derived from it. They are
therefore the same however the input was cut, and after any stop and restart.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trisketch.streaming.running import use_rocksdb_state


class FollowedState:
    """A stream that is followed, with its checkpoint in the folder ``name`` of ``state_dir``.

    Subclasses start the queries in ``_start`` and make results known in ``publish``.
    """

    def __init__(self, spark: SparkSession, state_dir: str, name: str):
        self.spark, self.state_dir = spark, state_dir.rstrip("/")
        self.checkpoint = f"{self.state_dir}/{name}"
        self._stopped = threading.Event()

    def _start(self, rows: DataFrame, trigger: dict) -> list[StreamingQuery]:
        raise NotImplementedError

    def publish(self) -> int:
        """Make the current results known; returns the micro-batch they hold for."""
        raise NotImplementedError

    def run(self, rows: DataFrame, interval: str | None = "1 second") -> None:
        """Follow ``rows``, with a micro-batch every ``interval``, until ``stop`` is called.

        Results are published after every micro-batch that ends while none are being computed. With
        ``interval=None`` the run ends with the input available now.
        """
        use_rocksdb_state(self.spark)
        self._stopped.clear()
        queries = self._start(rows, {"processingTime": interval} if interval else {"availableNow": True})
        try:
            last = self.last_batch()
            while any(q.isActive for q in queries) and not any(q.exception() for q in queries):
                if self._stopped.wait(0.2):
                    break
                if self.last_batch() != last:
                    last = self.publish()
        finally:
            for query in queries:
                query.stop()
        for query in queries:
            if query.exception() is not None:
                raise RuntimeError(f"the followed stream failed: {query.exception()}")
        if self.last_batch() != last:
            self.publish()

    def stop(self) -> None:
        """End ``run``, which another thread is in."""
        self._stopped.set()

    def last_batch(self) -> int:
        """The last micro-batch whose state is safe, -1 before the first."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.checkpoint}/commits")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        return max((int(name) for name in names if name.isdigit()), default=-1)

    def state(self, batch: int, operator: str = "stateStoreSave") -> DataFrame:
        """``key`` and ``value`` of every entry after ``batch``, of the query's aggregation or another ``operator``."""
        operators = self.spark.read.format("state-metadata").load(self.checkpoint)
        number = operators.where(F.col("operatorName") == operator).select("operatorId").first()[0]
        return (self.spark.read.format("statestore").option("batchId", batch).option("operatorId", number)
                .load(self.checkpoint))
