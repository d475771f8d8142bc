"""Remove lines that repeat across a corpus, also when they differ a little.

A line is the set of its character shingles, the runs of nine characters from each character that is
not a blank. Its MinHash signature is cut into bands: two lines with four fifths of their
shingles in common share a band in 99 of 100 cases. Lines that share a band are compared by the exact
Jaccard similarity of their shingles, and connected components of the similar ones keep one line each.

Numpy computes signatures and similarities for many lines at once within Spark's tasks; grouping,
joins and components are Spark's. Texts are shuffled only for lines that share a band with another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.components import connected_components
from trisketch.llm.shingles import distinct, mix
from trisketch.llm.tables import small_side, stored

LEAST_CHARS = 20
SHINGLE = 9
BANDS, BAND_ROWS = 9, 4
# Characters that are hashed at once, and shingles that are compared at once.
CHUNK_CHARS, CHUNK_SHINGLES = 1 << 17, 1 << 19
# Lines and characters of a band that are held against each other in one row.
BLOCK_LINES, BLOCK_CHARS = 128, 1 << 16
# Shingles that are counted for a block's lines at once.
BLOCK_COLUMNS = 2048

_RANDOM = np.random.default_rng(9)
_FLIPS, _FACTORS = _RANDOM.integers(1, 1 << 32, size=(2, BANDS * BAND_ROWS), dtype=np.uint32) | np.uint32(1)


def _hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash per shingle of lines that are not blank, and how many each line has, repeats included."""
    # Zeros after each line keep its last shingles apart from the next line.
    gap = "\0" * (SHINGLE - 1)
    codes = np.frombuffer((gap.join(lines) + gap).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)) + len(gap))
    filled = codes != ord(" ")
    filled[(ends[:, None] - np.arange(1, SHINGLE)).ravel()] = False
    codes = codes * np.uint32(0x9E3779B1)
    codes ^= codes >> np.uint32(15)
    # Runs of 2, 4 and 8 characters, each from two of half its length, then the ninth character.
    runs = codes
    for half, factor in ((1, 0x85EBCA6B), (2, 0xC2B2AE35), (4, 0x27D4EB2F)):
        runs = runs[:-half] * np.uint32(factor) + runs[half:]
    runs = (runs[:-1] * np.uint32(0x165667B1) + codes[SHINGLE - 1:])[filled[:1 - SHINGLE]]
    runs ^= runs >> np.uint32(16)
    runs *= np.uint32(0x7FEB352D)
    runs ^= runs >> np.uint32(15)
    return runs, np.add.reduceat(filled, np.concatenate([[0], ends[:-1]]), dtype=np.int64)


def _band_values(lines: list[str]) -> np.ndarray:
    """The values of each line's bands, one row per line."""
    hashes, counts = _hashes(lines)
    firsts = np.cumsum(counts) - counts
    least, mixed = np.empty((len(lines), len(_FLIPS)), dtype=np.uint64), np.empty_like(hashes)
    for k, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS, strict=True)):
        np.multiply(np.bitwise_xor(hashes, flip, out=mixed), factor, out=mixed)
        least[:, k] = np.minimum.reduceat(mixed, firsts)
    values = np.arange(BANDS, dtype=np.uint64)[None, :]
    for row in range(BAND_ROWS):
        values = mix(values * np.uint64(0x9E3779B97F4A7C15) + least[:, row::BAND_ROWS] + np.uint64(1))
    return values.view(np.int64)


def _key(line: str) -> bytes:
    return blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest()


def _with_own_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those rows of (key, line) whose key is the line's."""
    for batch in batches:
        keys = b"".join(_key(line.lower()) for line in batch.column(1).to_pylist())
        yield batch.filter(pa.array(np.frombuffer(keys, dtype=np.int64) == batch.column(0).to_numpy()))


def _signed(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    """Every line that is not blank: id, its number, a key equal for equal lines, and its bands if it is long enough."""
    def signed(ids: pa.Array, found: list[tuple[int, int, str]]) -> pa.RecordBatch:
        rows, numbers, lines = zip(*found, strict=True)
        keys = b"".join(map(_key, lines))
        long = [line for line in lines if len(line) >= least_chars]
        sizes = [BANDS if len(line) >= least_chars else 0 for line in lines]
        values = _band_values(long).ravel() if long else np.zeros(0, dtype=np.int64)
        bands = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values))
        return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(numbers, pa.int32()),
                                           pa.array(np.frombuffer(keys, dtype=np.int64)), bands], ["id", "no", "key", "bands"])

    for batch in batches:
        ids, found, chars = batch.column(0), [], 0
        for row, text in enumerate(batch.column(1)):
            for number, line in enumerate((text.as_py() or "").split("\n")):
                line = line.strip(" ").lower()
                if line:
                    found.append((row, number, line))
                    chars += len(line)
                if chars >= CHUNK_CHARS:
                    yield signed(ids, found)
                    found, chars = [], 0
        if found:
            yield signed(ids, found)


def _sets(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of one line after another, and how many each line has."""
    hashes, counts = _hashes([line.lower() for line in lines])
    owned = distinct(np.repeat(np.arange(len(lines), dtype=np.uint64) << np.uint64(32), counts) | hashes)
    sizes = np.bincount((owned >> np.uint64(32)).astype(np.int64), minlength=len(lines))
    return owned & np.uint64(0xFFFFFFFF), sizes


def _alike(lines: list[str], a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether lines ``a[i]`` and ``b[i]`` have similar sets of shingles, for every i."""
    hashes, sizes = _sets(lines)
    firsts = np.cumsum(sizes) - sizes
    alike = np.minimum(sizes[a], sizes[b]) >= similarity * np.maximum(sizes[a], sizes[b])
    rest = np.flatnonzero(alike)
    chunks = np.cumsum(sizes[a[rest]] + sizes[b[rest]]) // CHUNK_SHINGLES
    for pairs in np.split(rest, np.flatnonzero(np.diff(chunks)) + 1):
        # Each set's values are marked with their pair; those of both sets then stand twice.
        ends = np.concatenate([a[pairs], b[pairs]])
        length = sizes[ends]
        at = np.repeat(firsts[ends] - np.cumsum(length) + length, length) + np.arange(length.sum())
        pair = np.repeat(np.tile(np.arange(len(pairs), dtype=np.uint64) << np.uint64(32), 2), length)
        marked = np.sort(pair | hashes[at])
        both = marked[1:][marked[1:] == marked[:-1]] >> np.uint64(32)
        common = np.bincount(both.astype(np.int64), minlength=len(pairs))
        alike[pairs] = common * (1 + similarity) >= similarity * (sizes[a[pairs]] + sizes[b[pairs]]) - 1e-9
    return alike


def _all_alike(lines: list[str], similarity: float) -> np.ndarray:
    """Whether any two of a block's lines are similar, as a matrix."""
    hashes, sizes = _sets(lines)
    order = np.argsort(hashes)
    hashes, owners = hashes[order], np.repeat(np.arange(len(lines)), sizes)[order]
    column = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0)
    # Only shingles of two lines or more count for a pair.
    shared = np.bincount(column)[column] > 1
    owners, column = owners[shared], column[shared]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    common = np.zeros((len(lines), len(lines)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        first, last = np.searchsorted(column, [start, start + BLOCK_COLUMNS])
        holds = np.zeros((len(lines), BLOCK_COLUMNS), dtype=np.float32)
        holds[owners[first:last], column[first:last] - start] = 1
        common += holds @ holds.T
    return common * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-9


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _similar_pairs(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Those rows of (a, b, a_line, b_line) whose lines are similar."""
    for batch in batches:
        chars = np.cumsum([len(x) + len(y) for x, y in zip(*(batch.column(k).to_pylist() for k in (2, 3)), strict=True)])
        cuts = np.flatnonzero(np.diff(chars // CHUNK_CHARS)) + 1
        for first, last in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if first < last:
                part = batch.slice(first, last - first)
                at = np.arange(part.num_rows)
                alike = _alike(part.column(2).to_pylist() + part.column(3).to_pylist(), at, at + len(at), similarity)
                yield _links(*(part.column(k).to_numpy()[alike] for k in (0, 1)))


def _similar_in_blocks(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links between the lines of two blocks, ``others`` and ``lines``, that are in different components."""
    for batch in batches:
        for same, others, lines in zip(*(batch.column(k) for k in range(3)), strict=True):
            sides = [others.values] if same.as_py() else [others.values, lines.values]
            key, component = (np.concatenate([side.field(k).to_numpy() for side in sides]) for k in (0, 1))
            meets = component[:, None] != component
            if same.as_py():
                meets = np.triu(meets)
            else:
                meets[len(others.values):], meets[:, :len(others.values)] = False, False
            if meets.any():
                a, b = np.nonzero(meets & _all_alike([x for side in sides for x in side.field(2).to_pylist()], similarity))
                yield _links(key[a], key[b])


def _texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The text of the lines at ``places`` (key, place), without a look at any other line."""
    wanted = stored(places.groupBy("place.id").agg(F.collect_list(F.struct("key", "place.no")).alias("wanted")))
    return (docs.join(small_side(wanted, F.size("wanted")), "id")
            .select(F.split("text", "\n").alias("parts"), "wanted").select("parts", F.inline("wanted"))
            .select("key", F.trim(F.get("parts", "no")).alias("line"))
            # Where rows repeat an id, only one of them may have the line there.
            .where("line <> ''").mapInArrow(_with_own_key, "key long, line string"))


def _links_in_bands(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between similar lines that share a band, but are in different components.

    ``members`` has band, key and component. A band is cut into blocks. Every block meets itself and each
    later one in a row of its own, so the pairs of a crowded band are spread over many tasks, and
    only links come out.
    """
    members = stored(members.join(texts, "key"))
    sizes = (members.groupBy("band").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_LINES, F.sum(F.length("line")) / BLOCK_CHARS)).alias("blocks"),
        (F.min("component") != F.max("component")).alias("open")).where("open").drop("open"))
    blocks = stored(members.join(small_side(stored(sizes)), "band")
                    .groupBy("band", "blocks", F.pmod(F.xxhash64("key"), "blocks").alias("block"))
                    .agg(F.collect_list(F.struct("key", "component", "line")).alias("lines")))
    met = (blocks.select("band", F.col("block").alias("home"), F.col("lines").alias("others"),
                         F.explode(F.sequence("block", F.col("blocks") - 1)).alias("block"))
           .join(blocks.select("band", "block", "lines"), ["band", "block"]))
    return (met.select((F.col("home") == F.col("block")).alias("same"), "others", "lines")
            .mapInArrow(partial(_similar_in_blocks, similarity=similarity), "a long, b long"))


def similar_lines(docs: DataFrame, lines: DataFrame, places: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between keys of lines that connect all similar lines sharing a band.

    ``lines`` has key and bands, ``places`` one place per key. Every line is compared with one line of each
    of its bands first. What that brings together needs no further comparison; all other pairs
    of a band are compared one by one.
    """
    bands = lines.select("key", F.explode("bands").alias("band"))
    # Bands of the same lines have the same number, ends and sum: one of them is enough.
    shared = stored(bands.groupBy("band").agg(F.count("*").alias("n"), F.min("key").alias("a"), F.max("key").alias("b"),
                                              F.sum(F.hash("key").cast("long")).alias("sum"))
                    .where("a <> b").groupBy("n", "a", "b", "sum").agg(F.min("band").alias("band")))
    crowded = stored(shared.where("n > 2").select("band", F.col("a").alias("leader")))
    members = stored(bands.join(small_side(crowded), "band").distinct())
    led = members.where("key <> leader").select(F.col("leader").alias("a"), F.col("key").alias("b"))
    near = stored(shared.where("n = 2").select("a", "b").unionByName(led).distinct())
    wanted = stored(near.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    texts = stored(_texts(docs, places.select("key", "place").join(small_side(wanted), "key")).dropDuplicates(["key"]))
    side = lambda s: texts.select(F.col("key").alias(s), F.col("line").alias(f"{s}_line"))
    links = stored(near.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_line", "b_line")
                   .mapInArrow(partial(_similar_pairs, similarity=similarity), "a long, b long"))
    groups = stored(connected_components(links, "a", "b"))
    members = (members.join(groups, F.col("key") == F.col("vertex"), "left")
               .select("band", "key", F.coalesce("component", "key").alias("component")))
    return links.unionByName(stored(_links_in_bands(members, texts, similarity)))


def repeated_lines(docs: DataFrame, *, similarity: float = 0.8, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Lines to remove: ``id`` and ``removed``, the numbers of its lines that an earlier one repeats.

    ``docs`` has id and text. Of each group of equal or similar lines, the one in the document with
    the smallest id stays, there the first. Lines of fewer than ``least_chars`` characters are
    repeated only by equal ones.
    """
    kind = docs.schema["id"].dataType.simpleString()
    lines = stored(docs.select("id", "text").mapInArrow(
        partial(_signed, least_chars=least_chars), f"id {kind}, no int, key long, bands array<long>"))
    places = stored(lines.groupBy("key").agg(F.min(F.struct("id", "no")).alias("place"), F.count("*").alias("copies")))
    groups = connected_components(similar_lines(docs, lines, places, similarity), "a", "b")
    members = stored(places.join(groups, F.col("key") == F.col("vertex"), "left").where("copies > 1 or vertex is not null")
                     .select("key", "place", F.coalesce("component", "key").alias("component")))
    kept = members.groupBy("component").agg(F.min("place").alias("kept"))
    known = stored(members.select("key", "component").join(kept, "component").select("key", "kept"))
    return (lines.select("id", "no", "key").join(small_side(known), "key").where(F.struct("id", "no") != F.col("kept"))
            .groupBy("id").agg(F.collect_set("no").alias("removed")))


def remove_repeated_lines(docs: DataFrame, *, similarity: float = 0.8, least_chars: int = LEAST_CHARS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated lines, and ``n_removed``, the number of lines each row lost.

    Lines of fewer than ``least_chars`` characters go only where an equal one came before. A null or empty text stays as it is, and so
    does a row without an id. Rows that repeat an id lose the same lines: those that repeat in any
    of them. Other columns are kept; one named ``n_removed`` is replaced.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    found = stored(repeated_lines(rows, similarity=similarity, least_chars=least_chars))
    # Longer than any of the caller's column names, so equal to none.
    docs = docs.drop("n_removed")
    name = "removed" + "_" * max(map(len, docs.columns))
    found = found.select(F.col("id").alias(f"{name}id"), F.col("removed").alias(name))
    rest = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, k: ~F.array_contains(name, k)), "\n")
    return (docs.join(small_side(found, F.size(name)), F.col(id_col) == F.col(f"{name}id"), "left")
            .withColumn(text_col, F.when(F.col(name).isNull(), F.col(text_col)).otherwise(rest))
            .withColumn("n_removed", F.coalesce(F.size(name), F.lit(0))).drop(f"{name}id", name))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_lines(docs).select("doc_id", "n_removed", "text")
