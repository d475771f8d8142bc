"""Raw text sources: landed edge files and received item lines.

Lines are parsed inside the JVM (see ``functions.parsing``).  A loader splits its input into
valid typed rows and a quarantine of invalid lines with a short reason, so that no line is lost
or silently dropped: together the two outputs hold every input line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.parsing import edge_fields, item_field


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``u``, ``v`` and ``reason`` (null for a valid line) to a table with a ``line`` column."""
    u, v, reason = edge_fields(F.col("line"))
    return lines.withColumns({"u": u, "v": v, "reason": reason})


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Add ``item`` and ``reason`` (null for a valid line) to a table with a ``line`` column."""
    item, reason = item_field(F.col("line"))
    return lines.withColumns({"item": item, "reason": reason})


def valid_edges(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("line_id", "file_path", "line_no", "u", "v")


def rejected_edges(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_path", "line_no", "line", "reason")


def valid_items(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("line_id", "stream", "batch_id", "item")


def rejected_items(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "stream", "batch_id", "line", "reason")


def read_edge_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``u,v`` text files as ``(file_path, line)``, one row per line.

    ``path`` may be a file, a folder or a glob.  Each line keeps the file it came from; lines are
    split across tasks like any text input, so a large file is read in parallel.
    """
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")))


def read_edge_list(spark: SparkSession, path: str, partitions: int | None = None,
                   strict: bool = True) -> DataFrame:
    """Load headerless ``u,v`` edge files as ``(file_path, u, v)``.

    Only the first two comma-separated fields are read; later ones are ignored.  With ``strict``
    an invalid line fails the load, as a malformed file should; otherwise invalid lines are
    skipped (use ``parse_edge_lines`` to keep them).  ``partitions`` spreads the edges over that
    many partitions by a hash of the unordered pair, so repeats of an edge stay together.
    """
    parsed = parse_edge_lines(read_edge_files(spark, path))
    if strict:
        bad = parsed.where(F.col("reason").isNotNull()).select("file_path", "line", "reason").limit(1).collect()
        if bad:
            raise ValueError(f"invalid edge line in {bad[0]['file_path']}: {bad[0]['line'][:80]!r} ({bad[0]['reason']})")
    edges = parsed.where(F.col("reason").isNull()).select("file_path", "u", "v")
    if partitions:
        edges = edges.repartition(partitions, F.least("u", "v"), F.greatest("u", "v"))
    return edges


def read_item_stream(spark: SparkSession, fmt: str = "text", path: str | None = None, **options) -> DataFrame:
    """An unbounded stream of item lines as ``(line)``: ``fmt`` is ``text`` (files landing in
    ``path``, replayable) or ``socket`` (``host`` and ``port`` options; not replayable)."""
    reader = spark.readStream.format(fmt).options(**options)
    raw = reader.load(path) if path is not None else reader.load()
    return raw.select(F.col("value").alias("line"))


def read_item_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A live stream of item lines from a TCP socket, as ``(line)``.

    A socket cannot replay data after a failure; prefer a file or message-queue source where
    exactly-once results matter.
    """
    return read_item_stream(spark, "socket", host=host, port=str(port))
