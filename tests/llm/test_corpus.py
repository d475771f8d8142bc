"""Corpus operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
import unicodedata
import uuid
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trisketch.llm import (decontamination, language, lines, ngram_join, packing, quality, secrets, sharding, shingles,
                           vectors, warc)
from trisketch.storage import fresh_folder

DOCS = "doc_id long, text string, start string"


def made_up_text(seed, words, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}x" for _ in range(words))


def changed(text, seed, times):
    """The text with some words replaced by others."""
    pick, words = random.Random(seed), text.split()
    for k in range(times):
        words[pick.randrange(len(words))] = f"new{seed}y{k}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies of one text, short, blank and missing ones."""
    base = made_up_text(0, 300)
    rows = [(0, base), (1, base), (2, None), (3, ""), (4, " \n\t"), (5, "one"), (6, "ONE"), (7, "one two"), (8, base.upper())]
    rows += [(10 + k, changed(base, k, k % 12)) for k in range(60)]
    rows += [(100 + k, made_up_text(k + 1, 20 + 9 * k)) for k in range(30)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*r, "clash") for r in texts], DOCS)


def components(ids, links):
    """The smallest id that each id reaches."""
    low = {i: i for i in ids}
    while True:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_all_pairs(docs, texts, size, percent):
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        runs = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}
        sets[i] = runs or ({tuple(words)} if words else set())
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = components(sets, links)
    found = ngram_join.join_documents(docs, size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), low[i]) for i, s in sets.items()}


def test_segments_travel_packed_and_once_per_set():
    text = " ".join(f"word{k}" for k in range(400))
    column = pa.array([text, text.upper(), None, "", text + " more"], pa.large_string())
    first, *_, longer = shingles.shingle_sets(column, 5)
    number = sum(len(ngram_join._segments(s, 80)) for s in (first, longer))
    rows = pa.Table.from_batches(ngram_join._segment_partition(iter([pa.record_batch({"text": column})]), 5, 80, groups=3))
    assert set(rows["group"].to_pylist()) == {0, 1, 2}
    assert sum(map(len, rows["segments"].to_pylist())) == 4 * number
    assert sum(map(len, rows["owners"].to_pylist())) == 8 * number
    shared = [ngram_join._shared_in_group(rows.slice(k, 1)) for k in range(rows.num_rows)]
    assert sum(len(t) for t in shared) > number / 2 and {n for t in shared for n in t["size"].to_pylist()} == {2}


def test_every_token_is_in_one_place(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=200)
    pieces = packing.pack_examples(docs, path, limits=limits).collect()
    tokenizer, ids, room = Tokenizer.from_file(path), defaultdict(bytes), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(ids[p.doc_id]) == 4 * p.start
        ids[p.doc_id] += bytes(p.ids)
        room[p.sequence_id].append((p.offset, p.length))
    for i, text in texts:
        assert np.frombuffer(ids[i], "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for places in room.values():
        size = sum(n for _, n in places)
        assert sorted(places) == [(sum(n for o, n in places if o < at), n) for at, n in sorted(places)]
        assert len(places) <= 4 and size <= 200 and size & (size - 1) == 0


@pytest.mark.parametrize("text", ["It's 12 words, don't!", "Ça déjà vu — ΣΑΣ İ", "é x\x1cy <|endoftext|>", "ﬁ ² ½ _a_"])
def test_word_by_word_ids_are_those_of_the_tokenizer(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_of_every_character_are_those_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    characters = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) not in ("Cn", "Co", "Cs")]
    texts = [f"red{c}blue {c}" for c in characters]
    wrong = []
    for start in range(0, len(texts), 10_000):
        part = texts[start:start + 10_000]
        expected = encoder.tokenizer.encode_batch(part, add_special_tokens=False)
        wrong += [text for text, ids in zip(part, expected, strict=True)
                  if np.frombuffer(encoder.encode(text), "<u4").tolist() != ids.ids]
    assert wrong == []


def test_archives_give_back_every_page(spark):
    pages = [(1, "u1", "a"), (2, None, "a"), (3, "u\r\n3", None), (4, "u4", ""), (5, "u5", "é\r\n\r\nb" * 5000)]
    folder = fresh_folder(spark, "archives")
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert bytes(found[5].payload).decode() == pages[4][2] and found[1].payload_bytes == 1
    assert found[4].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    chosen = warc.read_records(index.where("page_id = 5"), folder).collect()
    assert [r.page_id for r in chosen] == [5]


def test_secrets_and_linked_parts(spark):
    # Invented credentials.
    key = "AKIA" + "Q7" * 8
    bare = "aB3" + "xY9z" * 9 + "k"
    rows = [(1, f"é token=abc secret:token:abcdefgh {key} {'0a' * 12}"), (2, None), (3, f"user=jane {bare}"),
            (4, f"user=jane {'. ' * 400}{bare}"), (5, "PassWord = 'x1y2z3'")]
    found = {r.doc_id: r for r in secrets.described_secrets(
        secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (0, 1, 1)
    at = rows[0][1].index(key)
    assert found[1].spans == f"access:{at}:{at + 20},hex:{at + 21}:{at + 45}"
    assert found[2].spans == "" and found[4].spans == ""
    assert re.sub(r"[:\d]+", "", found[3].spans) == "identifier,secret"
    assert found[5].spans == "assign:0:18"


def test_parts_behind_a_long_one_are_linked(spark):
    # Invented credentials.
    bare = "aB3" + "xY9z" * 9 + "k"
    rows = [(1, f"token={'xy12' * 200}\nuser=jane"), (2, f"https://example.org/{'a/' * 500} {bare}"),
            (3, f"token={'xy12' * 200}{' .' * 101}\nuser=jane"), (4, f"user={'jane' * 200} {bare}")]
    found = {r.doc_id: re.sub(r"[:\d]+", "", r.spans) for r in secrets.described_secrets(
        secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert found == {1: "assign,identifier", 2: "endpoint,secret", 3: "assign", 4: "identifier,secret"}


def test_vectors_equal_all_pairs(spark):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(12, 8))
    rows = [(k, (centres[k % 12] + random_.normal(size=8) * 0.2).tolist(), k % 2) for k in range(900)]
    rows += [(900 + k, rows[0][1], 0) for k in range(50)]
    odd = [(1000, None, 0), (1001, [0.0] * 8, 0), (1002, [float("nan")] * 8, 0), (1003, rows[0][1], None), (1004, [1.0], 0)]
    found = vectors.join_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    low = components(range(len(rows)), np.argwhere(linked).tolist())
    want = {k: (int(linked[k].sum()), low[k], low[k] == k) for k in range(len(rows))} | {r[0]: (0, r[0], True) for r in odd}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == want


def test_shards_hold_their_limit(docs, texts):
    found = sharding.assign_shards(docs, limit=4000).collect()
    sizes = defaultdict(int)
    for r in found:
        sizes[r.shard] += r.n_bytes
    assert len(found) == len(texts) and {r.shard: r.shard_bytes for r in found} == sizes and max(sizes.values()) <= 4000
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_written_shards_hold_every_row_once(spark, docs, texts, tmp_path):
    rows = [(*r, "clash", 1) for r in [*texts, (None, "no id"), (None, None), texts[0]]]
    docs = spark.createDataFrame(rows, f"{DOCS}, depth int")
    found = sharding.write_shards(docs, f"{tmp_path}/shards", limit=4000)
    assert Counter(tuple(r)[:-1] for r in found.collect()) == Counter(rows)
    sizes = defaultdict(int)
    for r in found.collect():
        sizes[r.shard] += len((r.text or "").encode())
    assert len(sizes) > 1 and max(sizes.values()) <= 4000
    empty = sharding.write_shards(docs.limit(0), f"{tmp_path}/none")
    assert empty.count() == 0 and empty.columns == [*docs.columns, "shard"]


def test_quality_keeps_columns_named_like_statistics(spark, texts):
    names = ["doc_id", "text", quality.STATISTICS[0], "kept", "start"]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in texts], "doc_id long, text string, " + ", ".join(f"{c} string" for c in names[2:]))
    labels = spark.createDataFrame([(r[0], r[0] % 2) for r in texts], "doc_id long, quality long")
    found = quality.score_documents(docs, labels, names)
    assert found.columns == [*names, "held_out", "score", "predicted"]
    assert {tuple(r)[:5] for r in found.collect()} == {(*r, "x", "y", "z") for r in texts}


def test_similar_lines_stay_once(spark):
    common, other = made_up_text(5, 40), made_up_text(6, 40)
    rows = [(1, f"{common}\nshort\n{other}"), (2, f"short\n{changed(common, 1, 1)}\n{made_up_text(7, 30)}"), (3, common), (4, None), (5, "")]
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: (made_up_text(7, 30), 2), 3: ("", 1), 4: (None, 0), 5: ("", 0)}


def test_other_columns_may_have_any_name(spark):
    rows = [(1, "a line that repeats", "x", "y", "z"), (2, "a line that repeats", "x", "y", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _removed string, id string")
    found = sorted(lines.remove_repeated_lines(docs).collect())
    assert [tuple(r) for r in found] == [(1, *rows[0][1:], 0), (2, "", "x", "y", "z", 1)]


def test_rows_that_repeat_an_id_keep_their_own_lines(spark):
    first, second = made_up_text(11, 30), made_up_text(12, 30)
    rows = [(1, first), (1, second), (2, changed(first, 1, 1)), (3, changed(second, 1, 1)), (4, made_up_text(13, 30))]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_removed} == {2, 3}


def test_short_lines_go_only_where_they_are_equal(spark):
    rows = [(1, "Les.\n\nshort one\n \nles. "), (2, "Les.\n\nshort ones\n")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: "Les.\n\nshort one\n ", 2: "\nshort ones\n"}


def test_lines_are_compared_at_every_character(spark):
    report, path = "See https://example.org/reports/{} for the full text", "/srv/archive/collections/maps/sheets/{}/overview.tiff"
    long = "/".join(made_up_text(8, 30).split())
    rows = [(1, report.format(2021)), (2, report.format(2022)), (3, path.format("north")), (4, path.format("south")),
            (5, f"Copy {long}"), (6, f"Copy {long}s")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_removed} == {6}


def test_similar_lines_with_a_shared_template_are_found(spark):
    template = made_up_text(9, 28)
    rows = [(2 * k + j, f"{template} {changed(made_up_text(1000 + k, 16, 90000), k, j)}") for k in range(400) for j in range(2)]
    sets = {i: {line[k:k + 9] for k in range(len(line)) if line[k] != " "} for i, line in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    repeated = {i for i, low in components(sets, links).items() if low != i}
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = {r.doc_id for r in found if r.n_removed}
    assert len(repeated) >= 400 and removed <= repeated and len(removed) >= 0.98 * len(repeated)


def test_reworded_items_are_found(spark):
    items = [(k, made_up_text(500 + k, 36, 3000)) for k in range(20)] + [(20, "too short"), (21, None)]
    rows = [(k, f"{made_up_text(k, 90, 3000)} {changed(items[k][1], k, 5)} {made_up_text(k + 50, 70, 3000)}") for k in range(20)]
    rows += [(100 + k, made_up_text(900 + k, 200, 3000)) for k in range(40)] + [(200, None), (201, "")]
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                                 spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(20)}


def test_items_are_found_without_their_rarest_words(spark):
    rare = [f"name{k}" for k in range(8)]
    words = made_up_text(77, 32, 60).split()
    item = " ".join(w for k in range(8) for w in (rare[k], *words[4 * k:4 * k + 4]))
    copy = " ".join(f"other{w}" if w in rare else w for w in item.split())
    rows = [(1, f"{made_up_text(1, 55, 60)} {copy} {made_up_text(2, 50, 60)}"), (2, " ".join(rare))]
    rows += [(10 + k, made_up_text(100 + k, 200, 60)) for k in range(20)]
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                                 spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found if r.share >= 0.75] == [(1, 7)]


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "seven wonders of the old world"), (2, "seven of nine"), (3, "..."), (4, " ")]
    rows = [(1, f"{made_up_text(1, 90)} Seven wonders of the old world {made_up_text(2, 50)}"), (2, "seven wonders of the new old world"),
            (3, "seven of nine"), (4, "seven of the nine"), (5, None)]
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                                 spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (3, 2)]


def test_items_in_capitals_are_found(spark):
    items = [(1, "éai éonleeau être à côté où déjà élève été forêt"), (2, "мама мыла раму а папа читал газету у окна дома")]
    rows = [(10 + k, text.upper()) for k, text in items] + [(20, made_up_text(1, 50))]
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                                 spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.share) for r in found} == {(11, 1, 1.0), (12, 2, 1.0)}


def test_languages_are_told_apart(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = language.document_languages(spark, small_dir).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9
    odd = spark.createDataFrame([(1, None), (2, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.predict(odd, None).collect()} == {("und", 0.0)}


def test_quality_on_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    found = quality.document_quality(spark, mid_dir).join(labels, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = fresh_folder(spark, f"archives-{uuid.uuid4().hex}")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (ngram_join.join_documents(docs), packing.pack_examples(docs, path), secrets.find_secrets(docs),
                   sharding.assign_shards(docs), lines.remove_repeated_lines(docs), language.predict(docs, None),
                   warc.read_records(warc.write_archives(pages, folder), folder),
                   vectors.join_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
                   decontamination.find_benchmark_items(docs, spark.createDataFrame([], "item_id long, text string"))):
        assert result.count() == 0
