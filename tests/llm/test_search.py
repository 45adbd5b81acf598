"""Ranked search compared with a plain scan of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from effectpanel.llm import lexical_search
from effectpanel.llm.lexical_search import search_documents, split_terms


def _plain(items, docs, k):
    counts = [(i, Counter(split_terms(text))) for i, text in docs if i is not None]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(c.total() for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scores = []
        for doc, own in counts:
            m = 75 + 25 * own.total() * n_docs // max(1, n_terms)
            score = 0
            for term in split_terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _search(spark, items, docs, k=3):
    items = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, score int")
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item string").repartition(4)
    return sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in search_documents(items, docs, k).collect())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["Été", "日本", "a-b"]
    docs = [(i, " ".join(rng.choices(words, range(1, 44), k=rng.choice((0, 1, 9, 60))))) for i in range(300)]
    docs += [(300, None), (301, "W1 " * 20_000), (None, "w1 w2"), *docs[:5]]
    docs += [(1000 + i, "w3 w4 w5") for i in range(100)]  # ties
    return [(0, "w1 w1 été"), (1, "W3,w4;w5"), (2, "nowhere"), (3, ""), (4, None), (5, "b 日本")], docs


def test_results_equal_a_scan_of_all_documents(spark, texts):
    items, docs = texts
    assert _search(spark, items, docs) == _plain(items, docs, 3)


def test_blocks_of_items_change_nothing(spark, texts, monkeypatch):
    items, docs = texts
    whole = _search(spark, items, docs)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 2)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", 7)
    monkeypatch.setattr(lexical_search, "MATCHES_AT_ONCE", 5)
    assert _search(spark, items, docs) == whole


def test_terms_are_runs_of_letters_digits_and_other_scripts():
    text = "".join(map(chr, range(128))) + "É_é—x y"
    plain = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)
    assert [t.decode() for t in split_terms(text)] == [
        "".join(c.lower() if c.isascii() else c for c in term) for term in plain
    ]


def test_empty_tables(spark):
    assert _search(spark, [], [(1, "a")]) == []
    assert _search(spark, [(1, "a")], []) == []
