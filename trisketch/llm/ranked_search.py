"""Rank documents for queries by their words, with the Best Position Algorithm.

Every word of a query has an impact list: the documents that hold it, by falling impact. All lists are
read from the top together. A document met in one list is looked up in all others at once, which gives
its whole score and marks its place in each of them. A list's best position is the end of its run of
marked places. Any document not met yet stands behind the best position of every list, so the impacts
there bound its score; once that bound is strictly below the worst answer held, the search ends.

Texts are indexed in blocks inside the tasks that read them, a few megabytes at a time, and a task
carries its best answers from block to block. Nothing but these is shuffled. Counts over all documents
come from a pass of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.llm.decontamination import Terms
from trisketch.llm.shingles import distinct, text_chunks, word_hashes

# Queries held against all documents in one pass.
QUERIES_AT_ONCE = 4096
# Places of every list that are read before the bound is looked at first; four times more each time after.
FIRST_DEPTH = 16
# Digits, letters and all bytes of characters beyond ASCII belong to words; others part them like a blank.
_WORD_BYTES = np.full(256, 0x20, dtype=np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _WORD_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)


@dataclass(frozen=True)
class Query:
    """A query's distinct terms, as hashes, and how often it repeats each."""

    number: int
    words: np.ndarray
    repeats: np.ndarray


@dataclass(frozen=True)
class Corpus:
    """Counts over all documents: those with a word, their words, and per term the documents that hold it."""

    documents: int
    words: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in self.holding.tolist()],
                        dtype=np.int64)

    def impacts(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The impact of terms that stand so many times in documents of so many words."""
        known, at = np.unique(lengths, return_inverse=True)
        # Python's integers: 25 times a long text's words times all documents may exceed 64 bits.
        scale = np.array([75 + 25 * n * self.documents // self.words for n in known.tolist()], dtype=np.int64)
        return 1_000_000_000 * times // (1000 * times + 12 * scale[at])


def _word_runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per run of texts: its first and last row, the hashes of all words and each row's first word."""
    for first, last, data, bounds in text_chunks(texts):
        words, _, rows = word_hashes(_WORD_BYTES[data], bounds)
        yield first, last, words, rows


def _count_partition(batches: Iterator[pa.RecordBatch], terms: Terms) -> Iterator[pa.RecordBatch]:
    """Documents per term; under -1 documents with a word, under -2 all words."""
    holding, documents, total = np.zeros(len(terms.words), np.int64), 0, 0
    for batch in batches:
        for _, _, words, rows in _word_runs(batch.column("text")):
            places, found = terms.find(words)
            row = np.searchsorted(rows, places, side="right") - 1
            holding += np.bincount(distinct(row * len(holding) + found) % len(holding), minlength=len(holding))
            documents += int(np.count_nonzero(np.diff(rows)))
            total += len(words)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(holding))), pa.array(np.append([total, documents], holding))],
                                     names=["term", "n"])


class ImpactLists:
    """The impact lists of a block of texts."""

    def __init__(self, words: np.ndarray, rows: np.ndarray, terms: Terms, corpus: Corpus):
        places, found = terms.find(words)
        keys = np.sort((np.searchsorted(rows, places, side="right") - 1) * len(terms.words) + found)
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.diff(np.append(new, len(keys)))
        row, term = np.divmod(keys[new], len(terms.words))
        impacts = corpus.impacts(times, np.diff(rows)[row])
        order = np.lexsort((-impacts, term))
        self.size = len(rows) - 1
        self.rows, self.impacts = row[order], impacts[order]
        self.bounds = np.searchsorted(term[order], np.arange(len(terms.words) + 1))


class Answers:
    """The best ``limit`` documents for a query so far; of equal ones those with the smallest ids."""

    def __init__(self, limit: int):
        self.limit = limit
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def worst(self) -> int:
        """What a document needs at least; 1 while there is room."""
        return int(self.scores[-1]) if len(self.scores) == self.limit else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.worst
        ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        order = np.lexsort((ids, -scores))[:self.limit]
        self.ids, self.scores = ids[order], scores[order]


def search_block(lists: ImpactLists, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, answers: Answers) -> int:
    """Add a block's best documents for one query to ``answers``; returns how many were looked up."""
    starts = lists.bounds[terms]
    lengths = lists.bounds[terms + 1] - starts
    starts, weights, lengths = starts[lengths > 0], weights[lengths > 0], lengths[lengths > 0]
    if not len(starts) or (weights * lists.impacts[starts]).sum() < answers.worst:
        return 0
    which = np.repeat(np.arange(len(starts)), lengths)
    places = np.arange(len(which)) - (np.cumsum(lengths) - lengths)[which]
    rows = lists.rows[starts[which] + places]
    scores = weights[which] * lists.impacts[starts[which] + places]
    direct = np.zeros((len(starts), lists.size), np.int64)
    direct[which, rows] = scores
    seen, depth = np.zeros(lists.size, bool), FIRST_DEPTH
    while True:
        met = np.zeros(lists.size, bool)
        met[rows[places < depth]] = True
        met &= ~seen
        seen |= met
        answers.add(ids[met], direct[:, met].sum(axis=0))
        unseen = np.flatnonzero(~seen[rows])
        behind_best = unseen[np.diff(which[unseen], prepend=-1) > 0]
        if scores[behind_best].sum() < answers.worst:
            return int(seen.sum())
        depth *= 4


def _search_partition(batches: Iterator[pa.RecordBatch], terms: Terms, corpus: Corpus, queries: list[Query],
                      limit: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a partition for every query."""
    weights = corpus.weights()
    sought = []
    for query in queries:
        places, found = terms.find(query.words)
        sought.append((found, weights[found] * query.repeats[places], Answers(limit)))
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for first, last, words, rows in _word_runs(batch.column("text")):
            lists = ImpactLists(words, rows, terms, corpus)
            for found, weight, answers in sought:
                search_block(lists, found, weight, ids[first:last], answers)
    numbers = np.repeat([q.number for q in queries], [len(a.ids) for *_, a in sought])
    columns = [numbers.astype(np.int64), *(np.concatenate([getattr(a, kind) for *_, a in sought]) for kind in ("ids", "scores"))]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "id", "score"])


def _read_queries(rows: list[tuple[int, str]]) -> list[Query]:
    queries = []
    for number, text in rows:
        for _, _, words, _ in _word_runs(pa.array([text], pa.large_string())):
            if len(words):
                queries.append(Query(number, *np.unique(words, return_counts=True)))
    return queries


def rank_documents(docs: DataFrame, queries: DataFrame, *, limit: int = 20, id_col: str = "doc_id",
                   text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``limit`` best documents for every query: the query's id, ``rank`` from 1, the document's id and ``score``.

    Equal scores are ranked by id. Documents that share no word with a query, or only words that
    nearly all documents hold, score 0 and are left out. Null and empty texts match nothing. Documents
    without an id are left out of all counts; those that repeat one are ranked one by one, and so are
    queries that repeat one. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    found = spark.createDataFrame([], "name long, query long, id long, score long")
    block: list[tuple[int | None, str]] = []

    def search(first: int) -> DataFrame:
        asked = _read_queries([(first + k, text) for k, (_, text) in enumerate(block)])
        if not asked:
            return found
        terms = Terms(np.concatenate([q.words for q in asked]))
        counts = (texts.mapInArrow(partial(_count_partition, terms=terms), "term long, n long")
                  .groupBy("term").agg(F.sum("n").alias("n")).toPandas().set_index("term")["n"])
        if not counts.get(-2, 0):
            return found
        corpus = Corpus(int(counts[-1]), int(counts[-2]), counts.reindex(range(len(terms.words)), fill_value=0).to_numpy())
        best = texts.mapInArrow(partial(_search_partition, terms=terms, corpus=corpus, queries=asked, limit=limit),
                                "query long, id long, score long")
        names = spark.createDataFrame([(first + k, name) for k, (name, _) in enumerate(block)], "query long, name long")
        return found.unionByName(best.join(F.broadcast(names), "query"))

    number = 0
    for row in queries.select(F.col(query_id_col).cast("long"), F.col(query_text_col).cast("string")).toLocalIterator():
        block.append(tuple(row))
        if len(block) == QUERIES_AT_ONCE:
            found, number, block = search(number), number + len(block), []
    found = search(number)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select(F.col("name").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
