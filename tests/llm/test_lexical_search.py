"""Ranked search against scores worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from clickspark.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_search(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total = sum(n for _, _, n in counts)
    held = Counter(w for _, c, _ in counts for w in c)
    out = []
    for item, text in items:
        scored = []
        for doc, count, n in counts:
            m = 50 + (50 * n * len(counts)) // total
            score = 0
            for word in set(terms(text)):
                weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[word] + 1)))
                score += weight * (1_000_000_000 * count[word] // (1000 * count[word] + 20 * m))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture
def corpus():
    rng = random.Random(3)
    vocabulary = ["Äpfel", "naïve", "x1"] + [f"w{i}" for i in range(400)]
    frequent = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(least, most):
        return rng.choice([" ", ". ", "_"]).join(rng.choices(vocabulary, frequent, k=rng.randint(least, most)))
    docs = [(i, text(1, 60)) for i in range(300)]
    docs += [(i, docs[7][1]) for i in range(300, 340)] + [(400, None), (401, ""), (402, " ?! "), (403, "W1 " * 50_000)]
    items = [(i, text(1, 12)) for i in range(12)] + [(20, None), (21, "..."), (22, "unheard of"), (23, " ".join(vocabulary))]
    return docs, items


@pytest.mark.parametrize("bucket, gathered", [(16, 50), (2048, 2_000_000)])
def test_search_equals_scoring_every_document(spark, corpus, monkeypatch, bucket, gathered):
    docs, items = corpus
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "GATHERED", gathered)
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                  spark.createDataFrame(items + items[:1], "item_id long, text string"), 10, block=6)
    assert sorted(map(tuple, found.collect())) == slow_search(docs, items, 10)


def test_buckets_of_short_vectors_are_skipped():
    import numpy as np
    import pandas as pd
    items = lexical_search.Items([np.array([0, 1])], np.array([1000, 900]), 10_000, 100_000, 5)
    strong = pd.DataFrame({"doc": range(5), "size": 2, "words": [np.array([0, 1])] * 5, "counts": [np.array([9, 9])] * 5})
    best = lexical_search._Best(items)
    lexical_search._search_vectors(strong, items, best)
    before = best.least(0)
    weak = pd.DataFrame({"doc": range(5, 9), "size": 900, "words": [np.array([1])] * 4, "counts": [np.array([1])] * 4})
    added = []
    best.add = lambda *found: added.append(found)
    lexical_search._search_vectors(weak, items, best)
    assert before > 0 and not added


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "one two", 5), (None, "one two", 6)], "id long, body string, score long")
    items = spark.createDataFrame([("a", "two", 1)], "item_id string, text string, doc_id long")
    found = lexical_search.search(docs, items, 3, "id", "body").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found] == [("a", 1, None), ("a", 2, 1)]
    assert lexical_search.search(docs, items.limit(0), 3, "id", "body").count() == 0
    assert lexical_search.search(docs.limit(0), items, 3, "id", "body").count() == 0
