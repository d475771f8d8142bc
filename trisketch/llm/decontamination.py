"""Find benchmark items in a corpus, also reworded ones, by latent semantic retrieval.

Documents are read as passages of words weighted by term frequency and inverse document frequency.
A randomized singular value decomposition over all passages gives the latent directions; benchmark
items and passages are compared there by cosine, and by the weight of the words they share: no passage with enough of an item's words is
passed over, whichever words were replaced. For each candidate, the longest common subsequence
of words with the item and a check for the item's answer decide.

Only words of the items take part: others add nothing to a product with an item. The matrix is
therefore as wide as a block of items needs, each task returns sums of that width, and Spark adds
them up. Every pass reads whole texts and all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.shingles import distinct, text_chunks, word_hashes

STEP_WORDS = 10
PASSAGE_STEPS = 4
PASSAGE_WORDS = STEP_WORDS * PASSAGE_STEPS
SPARE_DIRECTIONS = 16
ITEMS_AT_ONCE = 512


@dataclass(frozen=True)
class Limits:
    """When a passage counts as a copy of an item.

    ``cosine`` makes a candidate, and so does a share ``likely`` of the words. A share ``sure`` of the item's words, in order, is a match; from a
    share of ``likely``, the answer must be there too. An item of fewer words than ``whole`` could match by
    chance; it is found only word for word.
    """

    cosine: float = 0.5
    sure: float = 0.75
    likely: float = 0.55
    answer: float = 0.8
    whole: int = 8


@dataclass(frozen=True)
class Item:
    """A benchmark item: its words and those of its answer, as hashes."""

    number: int
    words: np.ndarray
    answer: np.ndarray


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit for each word of ``item``."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        if word in places:
            hit = row & places[word]
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


class Terms:
    """The words that items are sought by, found in texts by their hashes."""

    def __init__(self, words: np.ndarray):
        self.words = np.unique(words)
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.words >> np.uint64(44)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where terms stand in a run of words, and which they are."""
        places = np.flatnonzero(self.seen[words >> np.uint64(44)])
        terms = np.minimum(np.searchsorted(self.words, words[places]), len(self.words) - 1)
        right = self.words[terms] == words[places]
        return places[right], terms[right]


def _run_sums(table: np.ndarray, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the table's rows over each run of ``rows``; runs are short and begin at ``first``.

    All runs are added up side by side, word by word, which is many times faster than one after the other.
    """
    lengths = np.diff(np.append(first, len(rows)))
    order = np.argsort(-lengths, kind="stable")
    starts, left = first[order], lengths[order]
    sums = table[rows[starts]]
    for word in range(1, int(left[0])):
        more = int(np.searchsorted(-left, -word))
        sums[:more] += table[rows[starts[:more] + word]]
    found = np.empty_like(sums)
    found[order] = sums
    return found


def _passage_terms(batches: Iterator[pa.RecordBatch], terms: Terms) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per run of texts: the passage and the number of each term in them, and how many passages there are."""
    for batch in batches:
        for _, _, data, bounds in text_chunks(batch.column("text")):
            words, _, rows = word_hashes(data, bounds)
            places, found = terms.find(words)
            counts = -(-np.diff(rows) // PASSAGE_WORDS)
            row = np.searchsorted(rows, places, side="right") - 1
            yield (np.cumsum(counts) - counts)[row] + (places - rows[row]) // PASSAGE_WORDS, found, int(counts.sum())


def _count_partition(batches: Iterator[pa.RecordBatch], terms: Terms) -> Iterator[pa.RecordBatch]:
    """In how many passages each term occurs, and the number of passages under term -1."""
    counts, passages = np.zeros(len(terms.words), np.int64), 0
    for passage, found, number in _passage_terms(batches, terms):
        counts += np.bincount(distinct(passage * len(counts) + found) % len(counts), minlength=len(counts))
        passages += number
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(counts))), pa.array(np.append(passages, counts))],
                                     names=["term", "n"])


def _project_partition(batches: Iterator[pa.RecordBatch], terms: Terms, weigh: np.ndarray,
                       directions: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The product A' A P of the passages' matrix A with directions P, a row per term."""
    rank = directions.shape[1]
    directions = (directions * weigh[:, None]).astype(np.float32)
    total = np.zeros((len(weigh), rank))
    for passage, found, _ in _passage_terms(batches, terms):
        if len(found):
            _, first, owner = np.unique(passage, return_index=True, return_inverse=True)
            sums = _run_sums(directions, found, first)
            order = np.argsort(found, kind="stable")
            known, first = np.unique(found[order], return_index=True)
            total[known] += np.add.reduceat(sums[owner[order]], first, axis=0)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.arange(len(total))),
        pa.FixedSizeListArray.from_arrays(pa.array((total * weigh[:, None]).ravel()), rank).cast(pa.list_(pa.float64()))],
        names=["term", "values"])


def _parts(items: list[Item]) -> list[tuple[int, int, int]]:
    """Items cut evenly into parts no longer than a passage: the item's place, the part's first word and its end."""
    found = []
    for k, item in enumerate(items):
        edges = np.linspace(0, len(item.words), -(-len(item.words) // PASSAGE_WORDS) + 1).astype(int).tolist()
        found += [(k, *part) for part in zip(edges[:-1], edges[1:], strict=True)]
    return found


def _least_weights(items: list[Item], terms: Terms, weigh: np.ndarray, likely: float) -> np.ndarray:
    """Per part, the least product with a passage that holds a share ``likely`` of its words.

    Where an item has that share, one of its parts has it too. The words kept may be those of least
    weight, and a passage that begins at a step can miss a few at the part's edge.
    """
    least = []
    for k, first, end in _parts(items):
        missed = max(0, -(-(end - first - PASSAGE_WORDS + STEP_WORDS) // 2))
        needed = max(1, math.ceil(likely * (end - first) - 1e-9) - missed)
        values = np.sort(weigh[terms.find(items[k].words[first:end])[1]] ** 2)
        least.append(values[:needed].sum() * 0.999 if len(values) >= needed else np.inf)
    return np.array(least, np.float32)


def latent_weights(texts: DataFrame, items: list[Item], likely: float) -> tuple[Terms, np.ndarray, np.ndarray]:
    """The terms that items are sought by, each one's weight per latent direction, and ``_least_weights``.

    Terms are all words of the items that occur in the passages. The latent space holds the items'
    parts themselves and the leading directions of the passages outside them. Products of a part with
    a passage are therefore the same as between their whole vectors, their cosine is never less, and
    no candidate is lost.
    """
    terms = Terms(np.concatenate([i.words for i in items]))
    counts = (texts.mapInArrow(partial(_count_partition, terms=terms), "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    often = np.zeros(len(terms.words) + 1)
    often[counts["term"]] = counts["n"]
    passages, often = often[-1], often[:-1]
    weigh = np.sqrt(np.log((passages + 2) / (often + 1)))[often > 0]
    terms = Terms(terms.words[often > 0])
    if not len(weigh):
        return terms, np.zeros((0, 1), np.float32), np.full(len(_parts(items)), np.inf, np.float32)
    known = np.zeros((len(weigh), len(_parts(items))))
    for column, (k, first, end) in zip(known.T, _parts(items), strict=True):
        column[terms.find(items[k].words[first:end])[1]] = 1
    own, sizes, _ = np.linalg.svd(known * weigh[:, None], full_matrices=False)
    own = own[:, sizes > sizes.max() * 1e-9]
    directions = np.random.default_rng(11).normal(size=(len(weigh), min(2 * SPARE_DIRECTIONS, len(weigh))))
    directions -= own @ (own.T @ directions)
    sums = (texts.mapInArrow(partial(_project_partition, terms=terms, weigh=weigh, directions=directions),
                             "term long, values array<double>")
            .select("term", F.posexplode("values").alias("at", "value")).groupBy("term", "at")
            .agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(directions.shape)
    total[sums["term"], sums["at"]] = sums["value"]
    scale = np.linalg.norm(total)
    total -= own @ (own.T @ total)
    others, sizes, _ = np.linalg.svd(total, full_matrices=False)
    vectors = np.column_stack([own, others[:, sizes > scale * 1e-9][:, :SPARE_DIRECTIONS]])
    return terms, (weigh[:, None] * vectors).astype(np.float32), _least_weights(items, terms, weigh, likely)


def _read_items(rows: list) -> list[Item]:
    """Items as word hashes; without an answer of its own, an item's last fifth serves as one."""
    items = []
    for number, text, answer in rows:
        hashes = []
        for part in (text, answer):
            chunks = [word_hashes(d, b)[0] for _, _, d, b in text_chunks(pa.array([part], pa.large_string()))]
            hashes.append(chunks[0] if chunks else np.zeros(0, np.uint64))
        if len(hashes[0]):
            items.append(Item(number, hashes[0], hashes[1] if len(hashes[1]) else hashes[0][-max(len(hashes[0]) // 5, 1):]))
    return items


def _sizes(rows: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt((rows * rows).sum(axis=1)), np.float32(1e-15))


def _passages(words: np.ndarray, rows: np.ndarray, terms: Terms,
              weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Latent vectors of the passages that begin at a step with a term; their rows and first words."""
    places, found = terms.find(words)
    row = np.searchsorted(rows, places, side="right") - 1
    step = (places - rows[row]) // STEP_WORDS
    first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(step, prepend=-1) != 0))
    if not len(first):
        return np.zeros((0, weights.shape[1]), np.float32), first, first
    steps = _run_sums(weights, found, first)
    row, step = row[first], step[first]
    sums = steps.copy()
    for k in range(1, PASSAGE_STEPS):
        near = (row[k:] == row[:-k]) & (step[k:] - step[:-k] < PASSAGE_STEPS)
        sums[:len(near)][near] += steps[k:][near]
    return sums, row, rows[row] + step * STEP_WORDS


def _search_partition(batches: Iterator[pa.RecordBatch], terms: Terms, weights: np.ndarray, least: np.ndarray,
                      items: list[Item], limits: Limits) -> Iterator[pa.RecordBatch]:
    """Matches of items in whole texts. An item longer than a passage is sought by each of its parts."""
    parts = _parts(items)
    sought = np.array([weights[np.unique(terms.find(items[k].words[first:end])[1])].sum(axis=0)
                       for k, first, end in parts])
    sought_sizes = _sizes(sought)
    known = [frozenset(item.words.tolist()) for item in items]
    for batch in batches:
        ids, found = batch.column("id"), []
        for first, _, data, bounds in text_chunks(batch.column("text")):
            words, _, rows = word_hashes(data, bounds)
            sums, owner, starts = _passages(words, rows, terms, weights)
            best: dict[tuple[int, int], tuple] = {}
            products, sizes = sums @ sought.T, _sizes(sums)
            enough = np.minimum(least, np.float32(limits.cosine) * sizes[:, None] * sought_sizes)
            for at, part in zip(*np.nonzero((products >= enough) & (products > 0)), strict=True):
                item, row = items[parts[part][0]], owner[at]
                key = (int(row), item.number)
                start = max(rows[row], starts[at] - parts[part][1] - PASSAGE_WORDS // 2)
                near = words[start:min(rows[row + 1], start + len(item.words) + PASSAGE_WORDS)]
                # No common subsequence is longer than the item's words that occur there, each with all its repeats.
                words_there = known[parts[part][0]].intersection(near.tolist())
                if len(item.words) - len(known[parts[part][0]]) + len(words_there) < limits.likely * len(item.words):
                    continue
                if len(item.words) < limits.whole:
                    runs = np.lib.stride_tricks.sliding_window_view(near, min(len(item.words), len(near)))
                    share = float(any(np.array_equal(run, item.words) for run in runs))
                else:
                    share = common_subsequence(item.words, near) / len(item.words)
                if share < limits.likely or share <= best.get(key, (0,))[0]:
                    continue
                answered = common_subsequence(item.answer, near) >= limits.answer * len(item.answer)
                if share >= limits.sure or answered:
                    best[key] = (share, float(products[at, part] / (sizes[at] * sought_sizes[part])), int(start - rows[row]), bool(answered))
            found += [(ids[first + row].as_py(), number, *match) for (row, number), match in best.items()]
        columns = list(zip(*found, strict=True)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         names=["id", "item", "share", "cosine", "word", "answered"])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, *, limits: Limits | None = None,
                         id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                         answer_col: str | None = None) -> DataFrame:
    """A row for each document and item found in it.

    Columns: the document's id, the item's id, ``share`` (of the item's words, in order), ``cosine``,
    ``word`` (near which word the match begins) and ``answered``. Items are read in blocks, each
    held against all documents, so their number is free. Items that repeat an id count by their best
    match; items without a word match nothing, and neither do null texts. Upper and lower case are equal in every script. Other columns are ignored.
    """
    limits = limits or Limits()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.lower(F.col(text_col).cast("string")).alias("text"))
    answer = F.lit(None).cast("string") if answer_col is None else F.lower(answer_col)
    rows = benchmark.select(F.col(item_col).cast("long"), F.lower("text").alias("text"), answer).where("text is not null").toLocalIterator()
    found, block = None, []

    def search() -> DataFrame | None:
        items = _read_items(block)
        if not items:
            return found
        terms, weights, least = latent_weights(texts, items, limits.likely)
        matches = texts.mapInArrow(partial(_search_partition, terms=terms, weights=weights, least=least, items=items,
                                           limits=limits),
                                   "id long, item long, share double, cosine double, word long, answered boolean")
        return matches if found is None else found.unionByName(matches)

    for row in rows:
        block.append(tuple(row))
        if len(block) == ITEMS_AT_ONCE:
            found, block = search(), []
    found = search()
    if found is None:
        found = docs.sparkSession.createDataFrame(
            [], "id long, item long, share double, cosine double, word long, answered boolean")
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items found."""
    return find_benchmark_items(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
