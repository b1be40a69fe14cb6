"""Dropping common lines against a plain count of lines."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from clickspark.llm import line_dedup


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def slow_drop(docs, length, common):
    holders = defaultdict(list)
    for i, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < length or len(holders[key(x)]) < common
                or max((h for h in holders[key(x)] if h is not None), default=None) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.fixture
def docs():
    rng = random.Random(5)
    shared = [f"Line {i} with Ünïcode that many texts hold {'x' * (i % 9)}" for i in range(80)]

    def line():
        kind = rng.random()
        if kind < 0.6:
            text = rng.choice(shared)
            return rng.choice([text, text.upper().replace("Ü", "Ü"), f"\t {text}\r", f"\x0b{text} "])
        return rng.choice(["", "short", " " * 60, f"a line of its own number {rng.random()} in this text"])
    texts = ["\n".join(line() for _ in range(rng.randint(0, 30))) for _ in range(150)]
    return list(enumerate(texts)) + [(200, None), (201, ""), (202, "\n"), (203, "\n".join(shared * 50)), (None, "\n".join(shared[:5]))]


@pytest.mark.parametrize("slice_lines", [4_000_000, 10])
def test_lines_dropped_as_counted(spark, docs, slice_lines, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 8)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    marked = line_dedup.mark_common_lines(table, slice_lines=slice_lines)
    found = marked.select("row.doc_id", "n_lines", "n_dropped", "kept_text").collect()
    expected = slow_drop(docs, 40, 5)
    assert sum(r[2] for r in expected) > 1000
    assert sorted(map(tuple, found), key=repr) == expected


def test_index_gives_every_line_its_own_place():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2**63, 2**63 - 1, (2, 50_000))
    lines = pd.DataFrame({"a": a, "b": b, "documents": np.arange(50_000), "keeper": np.arange(50_000.0)})
    shards = 7
    lines["shard"] = lines["a"] % shards
    rows = [line_dedup._build_shard(part).iloc[0] for _, part in lines.groupby("shard")]
    index = line_dedup.LineIndex.of(rows, shards, 1)
    place = index.places(a.view(np.uint64), b.view(np.uint64))
    assert sorted(place) == list(range(50_000))
    assert (index.documents[place] == np.arange(50_000)).all()
    assert (index.places(b.view(np.uint64), a.view(np.uint64)) == -1).all()


def test_one_text_of_many_common_lines(spark):
    lines = "\n".join(f"common line number {i:06} that every one of the texts has" for i in range(50_000))
    docs = spark.createDataFrame([(i, lines) for i in range(5)], "doc_id long, text string")
    marked = {r["doc_id"]: r["n_dropped"] for r in line_dedup.mark_common_lines(docs).select("row.doc_id", "n_dropped").collect()}
    assert marked == {0: 50_000, 1: 50_000, 2: 50_000, 3: 50_000, 4: 0}


def test_columns_stay_as_they_are(spark):
    line = "a line that is long enough to count as common"
    docs = spark.createDataFrame([(i, line if i < 7 else None, i) for i in range(8)], "id int, body string, line int")
    kept = line_dedup.drop_common_lines(docs, "id", "body")
    assert kept.schema == docs.schema
    assert Counter(r["body"] for r in kept.collect()) == {"": 6, line: 1, None: 1}
    assert line_dedup.drop_common_lines(docs.limit(0), "id", "body").count() == 0
