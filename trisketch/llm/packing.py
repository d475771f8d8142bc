"""Pack tokenized examples into training sequences: vector bin packing by the dot-product heuristic.

Every example needs room in three dimensions at once: tokens, segments (one per piece) and
loss-bearing tokens (those after the example's prompt). An open sequence takes the example whose
needs point most in the direction of what the sequence has left. When no whole example fits, one is
cut to fill the gap. A sequence that a limit closes early, or that has no more examples to take, is
trimmed to a power of two, so that nothing is padded; what is trimmed goes back to the examples.

Each partition packs its own rows and holds a bounded pool of them, so there is no shuffle, a
frequent key or source cannot overload a task, and a repeated task gives the same sequences.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_WORDS = 400_000
POOL_TOKENS = 1 << 19
OUTPUT_BYTES = 1 << 24


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, with the ids of frequent words kept.

    For a tokenizer that lower-cases, drops white space and splits words by ``PIECES`` before byte
    pair encoding. The ids are those of the tokenizer itself: a text that may be normalized in
    another way than word by word goes through it whole.
    """

    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    SPECIAL = ("<|", "Σ", "İ", "\x1c", "\x1d", "\x1e", "\x1f")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(printable)]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}

    def piece(self, text: str) -> bytes:
        spelled = text if text.isascii() and text.isprintable() else "".join(map(self.letters.__getitem__, text.encode()))
        ids = np.array([token.id for token in self.tokenizer.model.tokenize(spelled)], dtype="<u4").tobytes()
        if len(self.pieces) >= CACHED_WORDS:
            self.pieces.clear()
        self.pieces[text] = ids
        return ids

    def word(self, text: str) -> bytes:
        known = self.pieces.get
        ids = b"".join([known(piece) or self.piece(piece) for piece in self.PIECES.findall(text)])
        self.words[text] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(mark in text for mark in self.SPECIAL) or not (text.isascii() or unicodedata.is_normalized("NFC", text)):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        known, add = self.words.get, self.word
        return b"".join([ids if (ids := known(word)) is not None else add(word) for word in text.lower().split()])


class Pool:
    """Examples that wait for a sequence: where each starts, how much is left, where its loss begins."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.scale = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.rows: list[tuple] = []
        self.spans = np.zeros((0, 3), dtype=np.int64)

    def add(self, rows: list[tuple], spans: np.ndarray) -> None:
        self.rows += rows
        self.spans = np.concatenate([self.spans, spans])

    def needs(self) -> np.ndarray:
        start, end, prompt = self.spans.T
        return np.column_stack([end - start, np.ones(len(start), dtype=np.int64),
                                np.maximum(0, end - np.maximum(start, prompt))])

    def sequences(self, least: int) -> Iterator[list[tuple]]:
        """Full sequences while more than ``least`` tokens wait: lists of (row, start, end)."""
        needs = self.needs()
        waiting = int(needs[:, 0].sum())
        alive = needs[:, 0] > 0
        while waiting > least:
            left = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens])
            taken: list[tuple[int, int, int]] = []
            while left[0] and left[1]:
                fits = alive & (needs <= left).all(axis=1)
                scores = np.where(fits, (needs / self.scale) @ (left / self.scale), -1.0)
                best = int(scores.argmax()) if len(scores) else 0
                start, end, prompt = self.spans[best] if len(scores) else (0, 0, 0)
                if not len(scores) or scores[best] < 0:
                    if not alive.any():
                        break
                    room = np.where(alive, np.maximum(0, self.spans[:, 2] - self.spans[:, 0]) + left[2], 0)
                    room = np.minimum(np.minimum(room, needs[:, 0]), left[0])
                    best = int(room.argmax())
                    if not room[best]:
                        break
                    start, prompt = self.spans[best, 0], self.spans[best, 2]
                    end = start + room[best]
                taken.append((best, int(start), int(end)))
                left -= [end - start, 1, max(0, end - max(start, prompt))]
                self.spans[best, 0] = end
                needs[best] = [self.spans[best, 1] - end, 1, max(0, self.spans[best, 1] - max(end, prompt))]
                alive[best] = needs[best, 0] > 0
            held = self.limits.tokens - int(left[0])
            size = held if held == self.limits.tokens else 1 << (held.bit_length() - 1)
            while held > size:
                best, start, end = taken.pop()
                cut = max(start, end - (held - size))
                held -= end - cut
                self.spans[best, 0] = cut
                needs[best] = [self.spans[best, 1] - cut, 1,
                               max(0, self.spans[best, 1] - max(cut, self.spans[best, 2]))]
                alive[best] = True
                if cut > start:
                    taken.append((best, start, cut))
            waiting -= size
            yield [(self.rows[best], start, end) for best, start, end in taken]
        self.rows = [row for row, keep in zip(self.rows, alive, strict=True) if keep]
        self.spans = self.spans[alive]


def _pack_partition(batches: Iterator[pa.RecordBatch], definition: str, limits: Limits, end_id: int,
                    schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    encoder, pool, end = WordEncoder(definition), Pool(limits), np.array([end_id], dtype="<u4").tobytes()
    sequence = TaskContext.get().partitionId() << 40
    out: list[tuple] = []
    size = 0

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)],
                                          schema=schema)

    def filled(least: int) -> Iterator[pa.RecordBatch]:
        nonlocal sequence, size
        for pieces in pool.sequences(least):
            offset = 0
            for (key, ids), start, stop in pieces:
                out.append((key, start, stop - start, ids[4 * start:4 * stop], len(ids) // 4, sequence, offset))
                offset += stop - start
            size += 4 * offset
            sequence += 1
            if size >= OUTPUT_BYTES:
                yield flush()
                out.clear()
                size = 0

    rows: list[tuple] = []
    spans: list[tuple[int, int, int]] = []
    waiting = 0
    for batch in batches:
        keys, prompts, texts = (batch.column(k) for k in range(3))
        for k in range(len(batch)):
            prompt = encoder.encode(prompts[k].as_py())
            ids = prompt + encoder.encode(texts[k].as_py()) + end
            rows.append((keys[k].as_py(), ids))
            spans.append((0, len(ids) // 4, len(prompt) // 4))
            waiting += len(ids) // 4
            if waiting >= POOL_TOKENS:
                pool.add(rows, np.array(spans))
                yield from filled(POOL_TOKENS // 8)
                rows, spans, waiting = [], [], 0
    if rows:
        pool.add(rows, np.array(spans))
    yield from filled(0)
    if out:
        yield flush()


def pack_examples(examples: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                  prompt_col: str | None = None, limits: Limits | None = None, end_id: int = 2) -> DataFrame:
    """Cut and place every example's tokens in sequences; one row per piece.

    ``tokenizer_file`` is a JSON definition of a word-wise lower-casing byte pair tokenizer. The
    tokens of ``prompt_col`` come first and bear no loss. Each example ends with ``end_id``.

    Returns the example's id, ``start`` (tokens before the piece), ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    A null text or prompt is empty, so a row without text is one end token. Rows with a null or
    repeated id are packed as examples of their own. Other columns are ignored. An empty table
    gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    prompt = F.lit(None).cast("string") if prompt_col is None else F.col(prompt_col).cast("string")
    rows = examples.select(F.col(id_col).alias("id"), prompt.alias("prompt"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    empty = rows.select("id").limit(0).toArrow().schema.field("id").type
    schema = pa.schema([("id", empty), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    packed = rows.mapInArrow(
        partial(_pack_partition, definition=definition, limits=limits or Limits(), end_id=end_id, schema=schema),
        f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, with a checksum of each piece's ids.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    return packed_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """``pack_examples`` over documents, with ``ids_crc32`` in place of the ids."""
    packed = pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
