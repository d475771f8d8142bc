"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow regression trees are boosted on labelled documents; every path from a root becomes a rule, a
conjunction of comparisons. A logistic regression with an L1 penalty keeps the few rules that
matter and weighs them. The kept rules are compiled into Spark column expressions, so that the
scoring plan reads as the rules it applies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.shingles import distinct, shingle_hashes, text_chunks, word_hashes

STATISTICS = ("n_bytes", "n_words", "word_bytes", "upper", "digits", "blanks", "marks", "symbols", "line_words",
              "distinct_words", "distinct_triples", "top_word", "word_marks")

_CLASSES = np.zeros(256, dtype=np.uint8)
for _k, _members in enumerate((range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1),
                               (0x20, *range(0x09, 0x0E)), b".,;:'\"-()?", b"!#$%&*+/<=>@[\\]^_`{|}~", b"\n"), 1):
    _CLASSES[list(_members)] = _k


def _statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` per text; shares are of bytes or of words, and 0 for an empty text."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for first, last, data, bounds in text_chunks(texts):
        kinds = _CLASSES[data]
        sizes = np.diff(bounds)
        filled = np.maximum(sizes, 1)
        words, _, rows = word_hashes(data, bounds)
        triples, firsts = shingle_hashes(words, rows, 3)
        counts = np.diff(rows)
        share = []
        for kind in range(1, 7):
            running = np.concatenate([[0], np.cumsum(kinds == kind)])
            share.append(running[bounds[1:]] - running[bounds[:-1]])
        upper, digits, blanks, marks, symbols, lines = share
        blanks = blanks + lines
        varied, repeated, top = np.zeros((3, last - first))
        for k in np.flatnonzero(counts):
            _, seen = np.unique(words[rows[k]:rows[k + 1]], return_counts=True)
            varied[k], top[k] = len(seen) / counts[k], seen.max() / counts[k]
            own = triples[firsts[k]:firsts[k + 1]]
            repeated[k] = len(distinct(own)) / len(own)
        some = np.maximum(counts, 1)
        out[first:last] = np.column_stack([
            sizes, counts, (sizes - blanks) / some, upper / filled, digits / filled, blanks / filled, marks / filled,
            symbols / filled, counts / (lines + 1), varied, repeated, top, (marks + symbols) / some])
    return out


def _measure_partition(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _statistics(batch.column("_text"))
        kept = [batch.column(name) for name in schema.names[:-len(STATISTICS)]]
        yield pa.RecordBatch.from_arrays([*kept, *(pa.array(v) for v in values.T)], schema=schema)


def measure(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the ``STATISTICS`` of every whole text; a null text counts as empty.

    A text that is also kept goes to the tasks and back once.
    """
    names = {c: "_text" if c == text_col else f"_{k}" for k, c in enumerate(keep)}
    kept = docs.select(F.col(text_col).alias("_text"), *(F.col(c).alias(k) for c, k in names.items() if c != text_col))
    fields = kept if text_col in names else kept.drop("_text")
    schema = pa.schema([*fields.limit(0).toArrow().schema, *((s, pa.float64()) for s in STATISTICS)])
    ddl = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in fields.schema), *(f"{s} double" for s in STATISTICS)])
    measured = kept.mapInArrow(partial(_measure_partition, schema=schema), ddl)
    return measured.select(*(F.col(names[c]).alias(c) for c in keep), *STATISTICS)


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, whether it must exceed the bound, bound)."""

    parts: tuple[tuple[int, bool, float], ...]

    def holds(self, values: np.ndarray) -> np.ndarray:
        return reduce(np.logical_and, ((values[:, k] > bound) == above for k, above, bound in self.parts))

    def column(self) -> Column:
        return reduce(Column.__and__, (F.col(STATISTICS[k]) > bound if above else F.col(STATISTICS[k]) <= bound
                                       for k, above, bound in self.parts))


@dataclass(frozen=True)
class RuleModel:
    """The kept rules, their weights and the intercept."""

    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """The probability of good quality, over columns named as the statistics."""
        total = reduce(Column.__add__, (F.when(r.column(), F.lit(w)).otherwise(F.lit(0.0))
                                        for r, w in zip(self.rules, self.weights, strict=True)),
                       F.lit(self.intercept))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _grow(values: np.ndarray, target: np.ndarray, rows: np.ndarray, cuts: list[np.ndarray], depth: int,
          least: int, path: tuple, rules: list[Rule], fitted: np.ndarray) -> None:
    """Split where squared error falls most; note each path as a rule and each leaf's mean in ``fitted``."""
    best = (1e-9, None)
    own, total = target[rows], target[rows].sum()
    if depth and len(rows) >= 2 * least:
        for k, bounds in enumerate(cuts):
            if not len(bounds):
                continue
            at = np.searchsorted(bounds, values[rows, k], side="left")
            below = np.cumsum(np.bincount(at, minlength=len(bounds) + 1))[:-1]
            sums = np.cumsum(np.bincount(at, weights=own, minlength=len(bounds) + 1))[:-1]
            above = len(rows) - below
            fine = (below >= least) & (above >= least)
            gain = np.where(fine, sums ** 2 / np.maximum(below, 1) + (total - sums) ** 2 / np.maximum(above, 1)
                            - total ** 2 / len(rows), 0)
            if gain.max() > best[0]:
                best = (gain.max(), (k, float(bounds[gain.argmax()])))
    if best[1] is None:
        fitted[rows] = own.mean()
        return
    k, bound = best[1]
    for above in (False, True):
        longer = (*path, (k, above, bound))
        rules.append(Rule(longer))
        some = rows[(values[rows, k] > bound) == above]
        _grow(values, target, some, cuts, depth - 1, least, longer, rules, fitted)


def _lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with an L1 penalty by accelerated proximal gradient steps."""
    weights = last = np.zeros(x.shape[1] + 1)
    weights[-1] = last[-1] = np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6))
    full = np.column_stack([x, np.ones(len(x))])
    start = np.random.default_rng(1).normal(size=full.shape[1])
    for _ in range(20):
        start = full.T @ (full @ (start / np.linalg.norm(start)))
    step = 4 * len(x) / np.linalg.norm(start)
    pace, ahead = 1.0, weights.copy()
    for _ in range(steps):
        slope = full.T @ (1 / (1 + np.exp(-full @ ahead)) - y) / len(x)
        weights = ahead - step * slope
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead = weights + (pace - 1) / faster * (weights - last)
        last, pace = weights, faster
    return weights[:-1], float(weights[-1])


def fit(values: np.ndarray, good: np.ndarray, *, trees: int = 40, depth: int = 3, penalty: float = 5e-4,
        seed: int = 7) -> RuleModel:
    """Boost ``trees`` trees of up to ``depth`` levels, then keep and weigh their paths.

    Without labels of both kinds the score is one value, the share of good ones (0.5 without any).
    """
    if not len(good) or good.min() == good.max():
        share = float(good.mean()) if len(good) else 0.5
        return RuleModel((), (), float(np.log((share + 0.01) / (1.01 - share))))
    random, least = np.random.default_rng(seed), max(3, len(good) // 500)
    cuts = [np.unique(np.quantile(values[:, k], np.linspace(0.01, 0.99, 50))) for k in range(values.shape[1])]
    rules: list[Rule] = []
    logit = np.full(len(good), np.log(good.mean() / (1 - good.mean())))
    for _ in range(trees):
        some = np.flatnonzero(random.random(len(good)) < 0.7)
        before = len(rules)
        slopes, fitted = good - 1 / (1 + np.exp(-logit)), np.zeros(len(good))
        if len(some):
            _grow(values, slopes, some, cuts, int(random.integers(1, depth + 1)), least, (), rules, fitted)
        for rule in rules[before:]:
            held = rule.holds(values)
            if held.any():
                logit[held] += 0.3 * slopes[held].mean() / len(rule.parts)
    rules = list(dict.fromkeys(rules))
    columns = np.column_stack([r.holds(values) for r in rules]).astype(float) if rules else np.zeros((len(good), 0))
    weights, intercept = _lasso(columns, good.astype(float), penalty)
    kept = np.flatnonzero(np.abs(weights) > 1e-6)
    return RuleModel(tuple(rules[k] for k in kept), tuple(float(weights[k]) for k in kept), intercept)


def learn(docs: DataFrame, labels: DataFrame, usable: Column, *, rows: int = 20_000) -> RuleModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (0 or 1; others and null are left out). The bound on rows is
    also what makes the sample small enough to send to every executor.
    """
    sample = (labels.where(usable & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("_quality"))
              .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(rows))
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    table = measure(found, ["_quality"]).toPandas()
    return fit(table[list(STATISTICS)].to_numpy(float), table["_quality"].to_numpy(float))


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, keep: list[str], accept_from: float = 0.3) -> DataFrame:
    """The columns ``keep`` with ``held_out``, ``score`` and ``predicted`` of every document.

    Null and empty texts are scored by their statistics like others, all of which are 0. Kept columns may
    have any names; one named like a result stands before it.
    """
    model = learn(docs, labels, ~held_out())
    # Under names of their own, so that none is taken for a statistic.
    kept = ["text" if c == "text" else f"kept{k}" for k, c in enumerate(keep)]
    others = [F.col(f"`{c}`").alias(k) for c, k in zip(keep, kept, strict=True) if c != "text"]
    scored = measure(docs.select("text", held_out().alias("kept"), *others), ["kept", *kept]).select(
        "kept", *dict.fromkeys(kept), model.score().alias("score"))
    return scored.select(*(F.col(k).alias(c) for c, k in zip(keep, kept, strict=True)), F.col("kept").alias("held_out"), "score",
                         (F.col("score") >= accept_from).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of them."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/labels.parquet"), ["doc_id"])
