"""Join documents whose sets of word shingles have a high Jaccard similarity, exactly.

The search in a block of documents is a T-occurrence search: an inverted list per shingle, the
short lists merged by counting, the longest ones (DivideSkip) only probed by binary search for
the documents that can still reach the required overlap.

Blocks are chosen so that no linked pair is missed. Two linked sets differ in at most H shingles, a
number that their sizes bound. Cut the range of hashes into more than H segments, and at least one
segment holds the same shingles in both. A hash per segment therefore brings every linked pair
together, while documents that only share a passage rarely agree on a whole segment. Documents with
a common segment are indexed in blocks of bounded size; a document is sent to each block that holds
one of its possible partners, never to the partners themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.components import connected_components
from trisketch.llm.shingles import mix, shingle_sets
from trisketch.llm.tables import small_side, stored

BAND_RATIO = 1.25
BLOCK_SHINGLES = 1 << 20
# Shingles whose segments are compared in one group, about half as many segments.
GROUP_SHINGLES = 1 << 22
PACKED_SEGMENTS = 1 << 21
PROBE_COST = 1.0


@lru_cache(maxsize=None)
def _band(number: int, percent: int) -> tuple[int, int, int, int]:
    """Sizes [low, high) of a band, its number of segments and how many of them may be empty.

    Sets of at most ``high - 1`` shingles that link differ in at most H of them. With H + 1 + spare
    segments, 1 + spare are equal in both sets, so one that is not empty as long as at most
    ``spare`` are. ``spare`` is set well above the number of empty segments to expect.
    """
    low, high = math.ceil(BAND_RATIO ** number), math.ceil(BAND_RATIO ** (number + 1))
    most = 2 * (high - 1) * (100 - percent) // (100 + percent)
    spare = 1
    for _ in range(8):
        empty = (most + 1 + spare) * math.exp(-percent * low / 100 / (most + 1 + spare))
        spare = math.ceil(empty + 4 * math.sqrt(empty) + 1)
    return low, high, most + 1 + spare if most else 0, spare


def _segments(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The hashes of a set's segments, in its own size band and those where it may be the smaller set."""
    found = []
    size = len(hashes)
    number = max(0, int(math.log(max(size, 1), BAND_RATIO)) - 1)
    while _band(number, percent)[1] <= size:
        number += 1
    while 100 * size >= percent * _band(number, percent)[0]:
        low, high, count, spare = _band(number, percent)
        if count and low < high:
            at = ((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            values = np.add.reduceat(mix(hashes + np.uint64(number)), first)
            found.append(mix(values + mix(at[first] + (np.uint64(number) << np.uint64(40)))))
            if count - len(first) > spare:
                missing = np.setdiff1d(np.arange(count, dtype=np.uint64), at[first])
                found.append(mix(missing + (np.uint64(number + 1000) << np.uint64(40))))
        number += 1
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def _keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two checksums of a set. Equal sets have equal ones."""
    return mix(hashes).sum(dtype=np.uint64), mix(hashes ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)


def _describe_partition(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(hashes), *_keys(hashes)) for hashes in shingle_sets(batch.column("text"), size)]
        keys = np.array([row[1:] for row in found], dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([row[0] for row in found], pa.int64()),
                                          pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy())],
                                         names=["id", "n", "key", "check"])


def _pack(sets: dict[int, np.ndarray], groups: int) -> pa.RecordBatch:
    """One row per group of segment hashes: its segments and the keys of the sets they belong to."""
    segments = np.concatenate([*sets.values(), np.zeros(0, dtype=np.uint64)])
    owners = np.repeat(np.array(list(sets), dtype=np.uint64), [len(s) for s in sets.values()])
    group = ((segments >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    # Within a group the lower half of the hash tells segments apart; a chance match only costs a comparison.
    short, owners = segments[order].astype(np.uint32), owners[order]
    present, first = np.unique(group[order], return_index=True)
    spans = list(zip(first, np.append(first, len(order))[1:], strict=True))
    return pa.RecordBatch.from_arrays([pa.array(present), *(pa.array([x[a:b].tobytes() for a, b in spans], pa.binary())
                                                            for x in (short, owners))],
                                      names=["group", "segments", "owners"])


def _segment_partition(batches: Iterator[pa.RecordBatch], size: int, percent: int, groups: int) -> Iterator[pa.RecordBatch]:
    """The packed segments of every distinct set, some ``PACKED_SEGMENTS`` at a time."""
    for batch in batches:
        sets: dict[int, np.ndarray] = {}
        waiting = 0
        for hashes in shingle_sets(batch.column("text"), size):
            key = int(_keys(hashes)[0])
            if len(hashes) and key not in sets:
                sets[key] = _segments(hashes, percent)
                waiting += len(sets[key])
            if waiting >= PACKED_SEGMENTS:
                yield _pack(sets, groups)
                sets, waiting = {}, 0
        yield _pack(sets, groups)


def _shared_in_group(table: pa.Table) -> pa.Table:
    """The segments of one group that several different sets have, with those sets and their number."""
    segments = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in table.column("segments")])
    owners = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table.column("owners")])
    order = np.lexsort((owners, segments))
    segments, owners = segments[order], owners[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (segments[1:] != segments[:-1]) | (owners[1:] != owners[:-1])
    segments, owners = segments[new], owners[new]
    _, place, sizes = np.unique(segments, return_inverse=True, return_counts=True)
    sizes = sizes[place]
    common = sizes > 1
    group = np.int64(table.column("group")[0].as_py()) << np.int64(32)
    return pa.table({"segment": group + segments[common].astype(np.int64), "key": owners[common].view(np.int64),
                     "size": sizes[common].astype(np.int64)})


def _shingle_partition(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [hashes.tobytes() for hashes in shingle_sets(batch.column("text"), size)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("to"), pa.array(sets, pa.binary())],
                                         names=["id", "to", "shingles"])


class Block:
    """Inverted lists over the shingles of a bounded number of documents."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.documents = percent, len(sets)
        self.sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.postings = owners[order]
        self.tokens, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))
        self.places = np.repeat(np.arange(len(self.tokens)), self.ends - self.starts) * len(sets) + self.postings

    def partners(self, hashes: np.ndarray) -> np.ndarray:
        """The documents whose similarity to the given set reaches the threshold."""
        least = -(-self.percent * len(hashes) // 100)
        at = np.searchsorted(self.tokens, hashes)
        at[at == len(self.tokens)] = 0
        at = at[self.tokens[at] == hashes]
        if len(at) < least or not least:
            return np.zeros(0, dtype=np.int64)
        lengths = self.ends[at] - self.starts[at]
        order = np.argsort(lengths)
        long = min(int(least / (PROBE_COST * math.log2(lengths.max() + 1) + 1)), least - 1)
        short, aside = at[order[:len(at) - long]], at[order[len(at) - long:]]
        lengths = lengths[order[:len(at) - long]]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        common = np.bincount(self.postings[np.repeat(self.starts[short], lengths) + inside], minlength=self.documents)
        able = np.flatnonzero(common >= least - long)
        common = common[able]
        if len(able) and long:
            wanted = (aside[:, None] * self.documents + able).ravel()
            found = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
            common = common + (self.places[found] == wanted).reshape(long, -1).sum(axis=0)
        return able[100 * common >= self.percent * (len(hashes) + self.sizes[able] - common)]


def _join_partition(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that span each block's groups. Rows come by block, its indexed documents first."""
    now, ids, sets, block, roots = None, [], [], None, {}

    def root(x: int) -> int:
        while roots.setdefault(x, x) != x:
            roots[x] = x = roots[roots[x]]
        return x

    def link(x: int, found: np.ndarray) -> None:
        for k in found:
            if root(x) != root(ids[k]):
                links.append((x, ids[k]))
                roots[root(x)] = root(ids[k])

    def close() -> None:
        """Index what the block has gathered and search it with its own documents."""
        nonlocal block
        if block is None and sets:
            block = Block(sets, percent)
            for k, hashes in enumerate(sets):
                found = block.partners(hashes)
                link(ids[k], found[found < k])

    for batch in batches:
        links: list[tuple[int, int]] = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("block", "part", "id", "indexed", "shingles")), strict=True)
        for home, part, row, indexed, data in rows:
            if (home, part) != now:
                close()
                now, ids, sets, block, roots = (home, part), [], [], None, {}
            hashes = np.frombuffer(data, dtype=np.uint64)
            if indexed:
                ids.append(row)
                sets.append(hashes)
            else:
                close()
                if block is not None:
                    link(row, block.partners(hashes))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])
    links = []
    close()
    yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _shared_segments(texts: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Every segment that different sets have in common: ``id`` and ``n`` of each, ``segment`` and ``size``, their number.

    Most segments belong to one set alone. All are shuffled once, packed to twelve bytes each, and only the shared ones go on.
    """
    groups = -(-(classes.agg(F.sum("n")).first()[0] or 1) // GROUP_SHINGLES)
    packed = texts.where("id is not null").select("text").mapInArrow(
        partial(_segment_partition, size=size, percent=percent, groups=groups), "group long, segments binary, owners binary")
    found = stored(packed.groupBy("group").applyInArrow(_shared_in_group, "segment long, key long, size long"))
    return stored(found.join(small_side(classes.select("key", F.col("first").alias("id"), "n")), "key").drop("key"))


def _routes(shared: DataFrame) -> DataFrame:
    """Where each document goes: ``id`` and ``to``, a list of ``block``, ``part`` and whether it is indexed there."""
    homes = shared.groupBy("id").agg(F.max(F.struct("size", "segment")).alias("home"))
    # A group's documents can differ in their largest segment. Each moves to the largest that any
    # document it shares a segment with has chosen, so that a group fills few blocks.
    near = stored(shared.select("id", "n", "segment").join(stored(homes), "id"))
    best = stored(near.groupBy("segment").agg(F.max("home").alias("best")))
    homes = stored(near.select("id", "n", "segment").join(best, "segment").groupBy("id")
                   .agg(F.max("best")["segment"].alias("block"), F.max("n").alias("n")))
    parts = stored(homes.groupBy("block").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts")))
    homes = stored(homes.join(parts, "block")
                        .select("id", "block", F.pmod(F.xxhash64("id"), "parts").alias("part")))
    placed = shared.select("id", "n", "segment").join(homes, "id").select("id", "n", "segment", F.struct("block", "part").alias("own"))
    targets = stored(placed.select("segment", F.col("own").alias("to")).distinct())
    # Of two blocks that share segments, one sends its documents to the other: that with the fewer shingles to send.
    both = stored(placed.join(targets, "segment").where("to <> own")
                  .select("id", "n", "own", "to", F.least("own", "to").alias("x"), F.greatest("own", "to").alias("y")).distinct())
    senders = stored(both.groupBy("x", "y").agg(F.sum(F.when(F.col("own") == F.col("x"), F.col("n")).otherwise(-F.col("n"))).alias("more"))
                     .select("x", "y", F.when(F.col("more") <= 0, F.col("x")).otherwise(F.col("y")).alias("own")))
    visits = both.join(senders, ["x", "y", "own"]).select("id", "to.block", "to.part", F.lit(False).alias("indexed"))
    routes = homes.select("id", "block", "part", F.lit(True).alias("indexed")).unionByName(visits)
    return stored(routes.groupBy("id").agg(F.collect_list(F.struct("block", "part", "indexed")).alias("to")))


def join_documents(docs: DataFrame, *, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    A document's set holds its distinct runs of ``size`` words (words are split at ASCII white
    space, A-Z lower-cased); with fewer words, its whole sequence. Returns per row the id,
    ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    A null, empty or blank text has no shingles and links with nothing. Rows that repeat an id
    are one document to link. A row without an id keeps its size and has no component. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(texts.mapInArrow(partial(_describe_partition, size=size), "id long, n long, key long, check long"))
    # Equal sets have equal segments: one document of each class stands for all.
    classes = stored(sets.where("n > 0 and id is not null").groupBy("key", "check", "n").agg(F.min("id").alias("first")))
    shared = _shared_segments(texts, classes, size, percent)
    moved = (texts.join(small_side(_routes(shared), F.size("to")), "id").select("id", "to", "text")
             .mapInArrow(partial(_shingle_partition, size=size),
                         "id long, to array<struct<block:long,part:long,indexed:boolean>>, shingles binary"))
    links = (moved.select("id", "shingles", F.inline("to")).repartition("block", "part")
             .sortWithinPartitions("block", "part", F.desc("indexed"), "id")
             .select("block", "part", "id", "indexed", "shingles")
             .mapInArrow(partial(_join_partition, percent=percent), "a long, b long"))
    groups = connected_components(links, "a", "b")
    classes = stored(classes.join(groups, F.col("first") == F.col("vertex"), "left")
                          .select("key", "check", "n", F.coalesce("component", "first").alias("component_id")))
    return (sets.join(classes, ["key", "check", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return join_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=3, percent=90)
