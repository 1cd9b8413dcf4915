"""Ranked search against scores of every document."""

import math
import random
import re
from collections import Counter

import pytest

from emporium.llm import blocked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, most):
    counts = [(d, Counter(plain_terms(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in plain_terms(text) if c[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out, key=str)


def ranking(spark, docs, items, most=20, parts=3):
    documents = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, words int").repartition(parts)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, rank string")
    return sorted(map(tuple, blocked_search.ranked_documents(documents, asked, most).collect()), key=str)


def made_up_texts(rng, size, longest):
    words = [f"w{i}" for i in range(300)] + ["É", "é", "Zürich", "ZÜRICH", "x1y", "漢字"]
    weights = [1 / (i + 1) for i in range(len(words))]
    signs = [" ", "-", "\n", " "]
    return ["".join(w + rng.choice(signs) for w in rng.choices(words, weights, k=rng.randint(0, longest)))
            for _ in range(size)]


@pytest.mark.parametrize("segment", [16_000_000, 20_000])
def test_equals_scores_of_every_document(spark, monkeypatch, segment):
    monkeypatch.setattr(blocked_search, "CELLS", segment)
    monkeypatch.setattr(blocked_search, "ITEMS_AT_ONCE", 7)
    rng = random.Random(3)
    docs = list(enumerate(made_up_texts(rng, 1500, 60)))
    docs += [(5000 + i, docs[9][1]) for i in range(300)]  # many ties
    items = [(i * 2, text) for i, text in enumerate(made_up_texts(rng, 12, 30))]
    assert ranking(spark, docs, items, 8) == plain_ranking(docs, items, 8)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "..."), (4, "one"), (5, "ONE one"), (5, "ONE one"), (None, "one"),
            (6, "long " * 50_000), (7, "other")]
    items = [(1, None), (2, "?"), (3, "one one two"), (4, "LONG"), (None, "other"), (3, "other")]
    assert ranking(spark, docs, items) == plain_ranking(docs, items, 20)


def test_empty_tables_have_no_results(spark):
    assert ranking(spark, [(1, "a")], []) == []
    assert ranking(spark, [], [(1, "a")]) == []


def test_blocks_are_skipped_only_below_the_results(monkeypatch):
    """With one good document on top, most blocks of the other term stay closed."""
    import numpy as np
    values = np.zeros((2000, 2), np.int32)
    values[:, 1] = 10
    values[:20, 0] = 1000
    queries = blocked_search.Queries([{0: 1, 1: 1}], np.array([5, 1]), 20)
    scored = []
    add = queries.add
    monkeypatch.setattr(queries, "add", lambda q, ids, scores: (scored.extend(ids), add(q, ids, scores)))
    blocked_search.search_segment(np.arange(2000), values, np.array([5, 1]), queries)
    assert queries.found[0][1].tolist() == list(range(20))
    assert len(scored) < 100
