"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the mean of the embeddings of its hashed subwords (runs of 3 and 4 bytes of the
lower-cased text, other characters than letters read as blanks). The embeddings and the softmax
layer are learned together by stochastic gradient descent on a bounded sample of labelled texts, on
whole texts and on snippets of them, so that short texts are scored well too. Texts held back from
training set the temperature of the probabilities and the score under which a prediction is
rejected.

Because the mean and the layer are linear, a trained model is one row of class weights per bucket:
scoring a text is a table lookup per subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKET_BITS = 16
SUBWORD_BYTES = (3, 4)
CHUNK_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 0x20
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def subwords(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per subword length, the bucket at every byte of the joined texts, and where each text begins.

    Texts are joined by blanks, as many as the longest subword, so that none spans two texts.
    """
    gap = b" " * max(SUBWORD_BYTES)
    data = _FOLD[np.frombuffer(gap + gap.join(texts) + gap, dtype=np.uint8)].astype(np.uint32)
    starts = np.cumsum([0, *(len(t) + len(gap) for t in texts[:-1])]) + 1
    for size in SUBWORD_BYTES:
        codes = np.zeros(len(data) - len(gap), dtype=np.uint32)
        for k in range(size):
            codes += data[k:k + len(codes)] << np.uint32(8 * k)
        yield (codes * np.uint32(2654435761) + np.uint32(size)) >> np.uint32(32 - BUCKET_BITS), starts


def has_letter(text: str) -> bool:
    """Whether any character is a letter of some alphabet."""
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Class weights per bucket, biases, and what calibration found."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept_from: float = 0.0

    def logits(self, texts: list[bytes]) -> np.ndarray:
        total = np.zeros((len(texts), len(self.languages)))
        for buckets, starts in subwords(texts):
            for k in range(len(self.languages)):
                total[:, k] += np.add.reduceat(self.weights[k][buckets], starts, dtype=np.float64)
        sizes = np.array([len(t) + max(SUBWORD_BYTES) for t in texts]) * len(SUBWORD_BYTES)
        return total / sizes[:, None] + self.bias

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return softmax(self.logits(texts) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _snippets(texts: list[bytes], random: np.random.Generator) -> list[bytes]:
    """Half of the texts whole, of the others a run of 10 to 200 bytes."""
    out = []
    for text in texts:
        if random.random() < 0.5 and len(text) > 20:
            start, size = int(random.integers(0, len(text) - 10)), int(random.integers(10, 200))
            text = text[start:start + size]
        out.append(text)
    return out


def train(texts: list[str], labels: list[str], *, dim: int = 16, epochs: int = 6, batch: int = 16,
          rate: float = 0.5, precision: float = 0.99, seed: int = 7) -> LanguageModel | None:
    """Fit embeddings and softmax by gradient steps over small batches; null without any text.

    ``precision`` is the share of accepted predictions that should be right on held-back texts.
    """
    if not texts:
        return None
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    data = [t.encode() for t in texts]
    order = random.permutation(len(data))
    held, used = order[:len(data) // 5], order[len(data) // 5:]
    if len(used) == 0:
        held, used = order[:0], order
    embed = random.normal(0, 1 / dim, (1 << BUCKET_BITS, dim))
    layer, bias = np.zeros((dim, len(languages))), np.zeros(len(languages))
    squares = np.full(1 << BUCKET_BITS, 1e-8)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for some in np.array_split(random.permutation(used), max(1, len(used) // batch)):
            rows = _snippets([data[k] for k in some], random)
            parts, owner = [], []
            for buckets, starts in subwords(rows):
                ends = np.append(starts[1:], len(buckets))
                parts.append(buckets[starts[0]:])
                owner.append(np.repeat(np.arange(len(rows)), ends - starts))
            found, at = np.unique(np.concatenate(parts), return_inverse=True)
            share = np.bincount(np.concatenate(owner) * len(found) + at,
                                minlength=len(rows) * len(found)).reshape(len(rows), -1).astype(float)
            share /= share.sum(axis=1, keepdims=True)
            hidden = share @ embed[found]
            error = softmax(hidden @ layer + bias)
            error[np.arange(len(rows)), target[some]] -= 1
            error /= len(rows)
            slope = share.T @ (error @ layer.T)
            squares[found] += (slope ** 2).mean(axis=1)
            layer -= 10 * step * (hidden.T @ error)
            bias -= step * error.sum(axis=0)
            embed[found] -= step * slope / np.sqrt(squares[found])[:, None]
    model = LanguageModel(languages, np.ascontiguousarray((embed @ layer).T.astype(np.float32)), bias)
    return _calibrated(model, _snippets([data[k] for k in held], random), target[held], precision)


def _calibrated(model: LanguageModel, texts: list[bytes], target: np.ndarray, precision: float) -> LanguageModel:
    """Choose the temperature of least log loss, then the lowest score with enough right above it."""
    if not texts:
        return model
    logits, at = model.logits(texts), np.arange(len(texts))
    loss = lambda t: -np.log(np.maximum(softmax(logits / t)[at, target], 1e-12)).mean()
    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    odds = softmax(logits / model.temperature)
    order = np.argsort(-odds.max(axis=1))
    right = (odds.argmax(axis=1) == target)[order]
    good = np.flatnonzero(np.cumsum(right) / (at + 1) >= precision)
    model.accept_from = float(odds.max(axis=1)[order[good[-1]]]) if len(good) else 1.0
    if len(good) == len(texts):
        model.accept_from = 1 / len(model.languages)
    return model


def _predict_partition(batches: Iterator[pa.RecordBatch], model: LanguageModel | None,
                       schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t if t is not None and has_letter(t) else None for t in batch.column("text").to_pylist()]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        some: list[int] = []
        size = 0
        for k, text in enumerate(texts):
            if text is not None and model is not None:
                some.append(k)
                size += len(text)
            if some and (size >= CHUNK_BYTES or k == len(texts) - 1):
                odds = model.probabilities([texts[i].encode() for i in some])
                for i, best, score in zip(some, odds.argmax(axis=1), odds.max(axis=1), strict=True):
                    names[i], scores[i] = model.languages[best], float(min(score, 1.0))
                some, size = [], 0
        least = model.accept_from if model is not None else 1.0
        accepted = [n != UNKNOWN and s >= least for n, s in zip(names, scores, strict=True)]
        arrays = [batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                  pa.array(accepted, pa.bool_())]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def predict(docs: DataFrame, model: LanguageModel | None, *, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Per document: its id, ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    A null text, or one without a letter, is ``und`` with score 0 and not accepted; so is every
    text without a model. Only the text is read; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key = rows.select("id").limit(0).toArrow().schema.field("id").type
    schema = pa.schema([("id", key), ("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(partial(_predict_partition, model=model, schema=schema),
                            f"id {kind}, lang_pred string, score double, accepted boolean")
            .withColumnRenamed("id", id_col))


def training_sample(docs: DataFrame, usable: Column, *, rows: int = 4000, longest: int = 20_000) -> DataFrame:
    """At most ``rows`` labelled texts of at most ``longest`` characters, chosen by a hash of the id.

    The two bounds keep what training sends to the driver under ``rows * longest`` characters.
    """
    return (docs.where(usable & F.col("lang").isNotNull() & (F.length("text") <= longest))
            .select("text", "lang", F.xxhash64(F.col("doc_id").cast("string")).alias("_order"))
            .orderBy("_order", "text").limit(rows))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that a quarter of the documents was kept from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    sample = training_sample(docs, ~held_out).toPandas()
    model = train(sample["text"].tolist(), sample["lang"].tolist())
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
