"""Ranked search against a plain computation of every score."""

from __future__ import annotations

import math
import re
from collections import Counter

from tests.llm.conftest import made_texts
from tillcast.llm import lexical_search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, limit=10):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    documents, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, c in counts:
            length = 10 + 90 * sum(c.values()) * documents // total
            score = 0
            for t in set(terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * length))
            scores += [(-score, key)] * (score > 0)
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:limit], 1)]
    return out


def found(docs, benchmark):
    return sorted(tuple(r) for r in lexical_search.rank_documents(docs, benchmark).collect())


def test_ranks_equal_brute_force(spark, docs, monkeypatch):
    texts = made_texts()
    items = [(1, texts[10][1]), (2, "w1 W2 w3, w1"), (3, None), (4, ""), (5, "nowhere"), (6, texts[-1][1]), (7, "one É")]
    benchmark = spark.createDataFrame([*items, (None, "one")], "item_id long, text string")
    expected = brute_force(texts, items)
    assert found(docs, benchmark) == expected
    for name, size in {"QUERIES": 2, "TERMS": 7, "TEXTS": 5, "BLOCK_BYTES": 30}.items():
        monkeypatch.setattr(lexical_search, name, size)
    assert found(docs, benchmark.where("item_id <> 6")) == [r for r in expected if r[0] != 6]


def test_many_equal_documents_rank_by_key(spark, empty):
    docs = spark.createDataFrame([(i, "same text") for i in range(900, 0, -1)] + [(None, "same text")] + [(None, "else")] * 99, "doc_id long, text string")
    items = spark.createDataFrame([("a", "same"), ("a", "same"), ("b", "text other")], "item_id string, text string")
    rows = found(docs.repartition(5), items)
    assert [r[:3] for r in rows] == [(item, n, n) for item in "ab" for n in range(1, 11)] and len({r[3] for r in rows}) == 1
    assert found(docs.where("doc_id is null"), items.where("item_id = 'a'"))[0][:3] == ("a", 1, None)
    assert found(docs, items.where("false")) == found(empty, items) == []
