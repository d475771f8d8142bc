"""License scans, ranked search and the filter audit against plain Python on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from trisketch.llm import filter_audit, licenses, ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(UPPER_TO_LOWER))


# Invented texts: names of licenses whole, cut by other words, repeated, and in other alphabets.
LICENSED = [(1, "Released under the MIT License. mit-license, MIT\nLICENSE"), (2, None), (3, ""), (4, "the mit of license"),
            (5, "GNU General Public License; Apache License"), (6, "ünder the Ünited mitK license"), (1, "mit license"),
            (None, "apache license " * 300), (7, "mit"), (8, "Licensed under CC BY-NC 4.0."), (9, "general public licenses")]


def test_license_names_are_found_in_every_place(spark):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    docs = spark.createDataFrame([(*row, "clash", 5) for row in LICENSED], "doc_id long, text string, label string, row int")
    found = sorted((r.doc_id or 0, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
                   for r in licenses.license_report(docs).collect())
    expected = []
    for doc_id, text in LICENSED:
        words = terms(text)
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        expected.append((doc_id or 0, len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in places}))))
    assert found == sorted(expected)


def test_changed_notices_are_found_and_chance_is_not(spark):
    notice = next(n for n in licenses.NOTICES if n.label == "bsd").text.split()
    added = [*notice[:7], "new", *notice[7:]]
    missing = notice[:5] + notice[6:]
    shuffled = sorted(notice)
    rows = [(k, " ".join(["word"] * k + words + ["end"] * 3)) for k, words in enumerate([notice, added, missing, shuffled])]
    _, spans = licenses.scan_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted((r.label, r.first, r.last) for r in spans.collect())
    assert found == [("bsd", 0, len(notice) - 1), ("bsd", 1, len(added)), ("bsd", 2, len(missing) + 1)]


def ranked(docs, items, limit):
    """All scores, one by one."""
    texts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_words = len(texts), sum(sum(c.values()) for _, c in texts)
    holding = Counter(word for _, count in texts for word in count)
    found = []
    for item, text in items:
        scores = []
        for doc_id, count in texts:
            scale = 75 + 25 * sum(count.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        * (1_000_000_000 * count[w] // (1000 * count[w] + 12 * scale)) for w in terms(text) if w in count)
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(found)


@pytest.mark.parametrize("limit", [3, 20])
def test_ranked_search_equals_all_scores(spark, limit):
    pick = random.Random(5)
    words = [f"w{k}é" for k in range(60)]
    skewed = lambda n: " ".join(pick.choices(words, [1 / (k + 1) for k in range(60)], k=n))
    docs = [(k, skewed(pick.randrange(1, 90))) for k in range(700)]
    docs += [(1000 + k, docs[3][1]) for k in range(40)] + [(2000, None), (2001, " ,.!"), (2002, skewed(30000).upper())]
    items = [(k, skewed(12)) for k in range(12)] + [(50, None), (51, ""), (52, "unknown"), (53, docs[3][1])]
    found = ranked_search.rank_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                                         spark.createDataFrame(items, "item_id long, text string"), limit=limit)
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, limit)


def test_search_stops_before_the_lists_end():
    """A block where few documents hold the rare term: most of the frequent term's list is never looked up."""
    lists = object.__new__(ranked_search.ImpactLists)
    lists.size, lists.bounds = 5000, np.array([0, 30, 5030])
    lists.rows = np.concatenate([np.arange(30), np.arange(5000)])
    lists.impacts = np.concatenate([np.full(30, 900), np.linspace(800, 10, 5000).astype(np.int64)])
    answers = ranked_search.Answers(20)
    looked_up = ranked_search.search_block(lists, np.array([0, 1]), np.array([50, 1]), np.arange(5000), answers)
    assert looked_up < 500 and answers.ids.tolist() == list(range(20))


def test_filter_audit_equals_every_order_run_alone(spark):
    pick = random.Random(8)
    plain = lambda n: " ".join(f"w{pick.randrange(10 ** 6)}" for _ in range(n))
    texts = [plain(60), plain(20), "a b " * 40, plain(70).upper(), plain(55) + " #", "A B | " * 9, None, ""]
    rows = [(k, pick.choice(texts), pick.choice(["s", "t", None])) for k in range(300)] + [(300, texts[0], "u")]
    marks = [(k, pick.choice([0, 1, None]), pick.choice([0, 1])) for k in range(0, 300, 2)]
    good, toxic = {k for k, q, _ in marks if q == 1}, {k for k, _, t in marks if t == 1}
    firsts, fails = {}, {}
    for k, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), firsts.setdefault(text, k) < k]
        fails[k] = {name for name, failed in zip("ABCDE", tests, strict=True) if failed}
    expected = {}
    for part in ("s", "t", "u", ""):
        for order in permutations("ABCDE"):
            left = {k for k, _, p in rows if (p or "") == part}
            for step, name in enumerate(order, 1):
                failing = {k for k, _, p in rows if (p or "") == part and name in fails[k]}
                removed = failing & left
                left = left - removed
                expected[part, "".join(order), step] = (
                    len(left), len(removed), len(failing - removed), sum(fails[k] == {name} for k in failing),
                    len(removed & good), len(removed & toxic))
    total = Counter()
    for (part, order, step), counts in expected.items():
        total[part, order[step - 1]] += counts[1]
    found = filter_audit.audit_filters(spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, source string, id string"),
                                       spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r)[3:9] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == total[r.part, r.filter_order[r.step - 1]]


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for empty in (licenses.license_report(docs), ranked_search.rank_documents(docs, items), filter_audit.audit_filters(docs, labels)):
        assert empty.collect() == []
