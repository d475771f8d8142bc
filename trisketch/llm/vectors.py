"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are put on the unit sphere, turned so that their principal directions come first, and
sorted by the grid cells of the leading directions, each cell as wide as the largest distance that
still links two vectors. The sorted sequence is cut into intervals, with a bounding box each.
Intervals are joined recursively: two long ones whose boxes are farther apart than that distance are
skipped whole, others are split into their parts, down to blocks whose vectors are multiplied.

Only vectors with equal labels are compared. Equal vectors are compared once, with their number as
a weight, and a block pair returns counts and spanning links, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.components import connected_components
from trisketch.llm.tables import stored

BLOCK_ROWS = 256
FAN = 16
GRID_DIRECTIONS = 4
BOX_DIRECTIONS = 16
SAMPLE_ROWS = 5000


def _unit(rows: list | np.ndarray) -> np.ndarray:
    values = np.asarray(rows, dtype=np.float64)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def principal_directions(sample: list) -> np.ndarray:
    """An orthonormal basis, directions of most variance first. Any basis gives right results."""
    values = _unit(sample)
    return np.linalg.eigh(np.cov(values, rowvar=False).reshape(values.shape[1], -1))[1][:, ::-1]


def _grid_partition(batches: Iterator[pa.RecordBatch], bases: dict[int, np.ndarray],
                    reach: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        cells = [None] * len(batch)
        sizes = batch.column("size").to_numpy()
        flat, bounds = batch.column("vector").flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            units = _unit(flat[bounds[rows][:, None] + np.arange(size)])
            leading = units @ bases[int(size)][:, :GRID_DIRECTIONS] if int(size) in bases else units[:, :GRID_DIRECTIONS]
            for row, cell in zip(rows, np.floor(leading / reach).astype(int).tolist(), strict=True):
                cells[row] = cell
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))],
                                         names=[*batch.schema.names, "cell"])


def _block_partition(batches: Iterator[pa.RecordBatch], bases: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted rows into blocks of one label and length, each with its bounding box."""
    part, number = TaskContext.get().partitionId(), 0
    kind, ids, weights, vectors = None, [], [], []

    def block() -> dict:
        units = _unit(vectors)
        turned = (units @ bases[kind[1]] if kind[1] in bases else units)[:, :BOX_DIRECTIONS]
        return {"part": part, "number": number, "label": kind[0], "size": kind[1],
                "ids": np.array(ids, np.int64).tobytes(), "weights": np.array(weights, np.int64).tobytes(),
                "vectors": units.tobytes(), "low": turned.min(axis=0).tolist(), "high": turned.max(axis=0).tolist()}

    schema = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("label", pa.int64()), ("size", pa.int64()),
                        ("ids", pa.binary()), ("weights", pa.binary()), ("vectors", pa.binary()),
                        ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))])
    for batch in batches:
        out = []
        for label, size, first, weight, vector in zip(
                *(batch.column(c).to_pylist() for c in ("label", "size", "first", "weight", "vector")), strict=True):
            if ids and ((label, size) != kind or len(ids) == BLOCK_ROWS):
                out.append(block())
                number, ids, weights, vectors = number + 1, [], [], []
            kind = (label, size)
            ids.append(first)
            weights.append(weight)
            vectors.append(vector)
        yield pa.RecordBatch.from_pylist(out, schema=schema)
    if ids:
        yield pa.RecordBatch.from_pylist([block()], schema=schema)


def _distance(a: str, b: str) -> F.Column:
    """Squared distance of two boxes."""
    gaps = F.zip_with(F.arrays_zip(F.col(f"{a}.low").alias("l"), F.col(f"{a}.high").alias("h")),
                      F.arrays_zip(F.col(f"{b}.low").alias("l"), F.col(f"{b}.high").alias("h")),
                      lambda x, y: F.greatest(x["l"] - y["h"], y["l"] - x["h"], F.lit(0.0)))
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)


def _interval_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of block numbers whose boxes lie within reach, found by splitting longer intervals."""
    last = blocks.agg(F.max("block")).first()[0] or 0
    heights = [0]
    while FAN ** heights[-1] <= last:
        heights.append(heights[-1] + 1)
    sides = range(BOX_DIRECTIONS)
    boxes = blocks.select("label", "size", "block", "low", "high")
    levels = []
    for height in heights:
        own = boxes.withColumn("at", F.floor(F.col("block") / FAN ** height))
        levels.append(own.groupBy("label", "size", "at").agg(
            *(F.min(F.get("low", F.lit(k))).alias(f"l{k}") for k in sides),
            *(F.max(F.get("high", F.lit(k))).alias(f"h{k}") for k in sides))
            .select("label", "size", "at", F.floor(F.col("at") / FAN).alias("above"),
                    F.struct(F.array_compact(F.array(*(f"l{k}" for k in sides))).alias("low"),
                             F.array_compact(F.array(*(f"h{k}" for k in sides))).alias("high")).alias("box")))
    side = lambda level, name: level.select("label", "size", F.col("at").alias(name), F.col("above").alias(f"{name}_up"),
                                            F.col("box").alias(f"{name}_box"))
    pairs = None
    for level in reversed(levels):
        a, b = side(level, "a"), side(level, "b")
        if pairs is None:
            pairs = a.join(b, ["label", "size"])
        else:
            up = pairs.select("label", "size", F.col("a").alias("a_up"), F.col("b").alias("b_up"))
            pairs = up.join(a, ["label", "size", "a_up"]).join(b, ["label", "size", "b_up"])
        pairs = stored(pairs.where("a <= b").where(_distance("a_box", "b_box") <= reach * reach + 1e-9)
                            .select("label", "size", "a", "b"))
    return pairs


def _linked(first: np.ndarray, second: np.ndarray, least: float) -> np.ndarray:
    """Which rows of two sets of unit vectors have a cosine of at least ``least``.

    Products within rounding of the limit are summed again in higher precision.
    """
    cosines = first @ second.T
    linked = cosines >= least
    for a, b in zip(*np.nonzero(np.abs(cosines - least) < 1e-13), strict=True):
        x, y = first[a].astype(np.longdouble), second[b].astype(np.longdouble)
        linked[a, b] = (x @ y) / np.sqrt((x @ x) * (y @ y)) >= least - 1e-16
    return linked


def _compare_partition(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Per vector with links in a pair of blocks: how many, and the least vector of its group there."""
    for batch in batches:
        found: list[np.ndarray] = []
        for row in batch.to_pylist():
            ids = [np.frombuffer(row[f"{s}_ids"], np.int64) for s in "ab"]
            weights = [np.frombuffer(row[f"{s}_weights"], np.int64) for s in "ab"]
            units = [np.frombuffer(row[f"{s}_vectors"], np.float64).reshape(len(i), -1) for s, i in zip("ab", ids, strict=True)]
            linked = _linked(*units, least)
            same = row["a"] == row["b"]
            if same:
                np.fill_diagonal(linked, False)
                linked |= linked.T
            if not linked.any():
                continue
            groups = [i.copy() for i in ids]
            while True:
                before = [g.copy() for g in groups]
                top = np.iinfo(np.int64).max
                groups[0] = np.minimum(groups[0], np.where(linked, groups[1], top).min(axis=1))
                groups[1] = np.minimum(groups[1], np.where(linked.T, groups[0], top).min(axis=1))
                if same:
                    groups = [np.minimum(*groups)] * 2
                if all((a == b).all() for a, b in zip(before, groups, strict=True)):
                    break
            sides = [(linked, 0, 1)] if same else [(linked, 0, 1), (linked.T, 1, 0)]
            for links, own, other in sides:
                some = links.any(axis=1)
                found.append(np.column_stack([ids[own][some], (links @ weights[other])[some], groups[own][some]]))
        rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, k]) for k in range(3)], names=["vertex", "links", "least"])


def join_vectors(rows: DataFrame, *, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    Returns per row the id, ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    id reachable, its own included) and ``kept`` (whether that is its own).

    A vector that is null, empty or zero, or that has a null, infinite or undefined component, links
    with nothing, and so does a row without a label or an id. Vectors of different lengths never link.
    Rows that repeat an id are counted as links but have one component. Other columns are ignored.
    """
    reach = float(np.sqrt(2 - 2 * least))
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()
              & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists(vector, lambda x: x != 0))
    own = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                      F.when(F.coalesce(usable, F.lit(False)), vector).alias("vector"))
    classes = stored(own.where("vector is not null").groupBy("label", "vector")
                          .agg(F.min("id").alias("first"), F.count("*").alias("weight"))
                          .withColumn("size", F.size("vector").cast("long")))
    sample = classes.orderBy(F.xxhash64("first")).select("size", "vector").limit(SAMPLE_ROWS).collect()
    sizes = {r["size"] for r in sample}
    bases = {s: principal_directions([r["vector"] for r in sample if r["size"] == s]) for s in sizes
             if sum(r["size"] == s for r in sample) > 1}
    kinds = "label long, vector array<double>, first long, weight long, size long"
    ordered = (stored(classes.mapInArrow(partial(_grid_partition, bases=bases, reach=reach), f"{kinds}, cell array<long>"))
               .repartitionByRange("label", "size", "cell", "first").sortWithinPartitions("label", "size", "cell", "first"))
    blocks = stored(ordered.mapInArrow(
        partial(_block_partition, bases=bases),
        "part long, number long, label long, size long, ids binary, weights binary, vectors binary, "
        "low array<double>, high array<double>"))
    counts = {r["part"]: r["n"] for r in blocks.groupBy("part").agg(F.count("*").alias("n")).collect()}
    before = [(p, sum(n for q, n in counts.items() if q < p)) for p in sorted(counts)]
    starts = rows.sparkSession.createDataFrame(before, "part long, before long")
    blocks = blocks.join(F.broadcast(starts), "part").withColumn("block", F.col("before") + F.col("number"))
    pairs = _interval_pairs(blocks, reach)
    side = lambda s: blocks.select(F.col("block").alias(s), *(F.col(c).alias(f"{s}_{c}") for c in ("ids", "weights", "vectors")))
    found = stored(pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
                        .mapInArrow(partial(_compare_partition, least=least), "vertex long, links long, least long"))
    links = found.groupBy("vertex").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "vertex", "least")
    known = stored(classes.join(links, F.col("first") == links["vertex"], "left").drop("vertex")
                        .join(groups, F.col("first") == groups["vertex"], "left")
                        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                                F.coalesce("component", "first").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return own.join(known, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return join_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
