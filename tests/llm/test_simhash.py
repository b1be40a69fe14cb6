"""SimHash fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from clickspark.llm import simhash
from clickspark.llm.components import connected_components


def slow_fingerprint(text):
    words = []
    for word in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
            {c: " " for c in range(9, 14)}).split(" "):
        if word:
            words.append(word)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_roots(values, near):
    roots = {v: v for v in values}

    def find(v):
        while roots[v] != v:
            v = roots[v]
        return v
    for a in values:
        for b in values:
            if a < b and near(a, b):
                x, y = sorted((find(a), find(b)))
                roots[y] = x
    return {v: find(v) for v in values}


@pytest.mark.parametrize("text", [None, "", " \t\n", "one", "One two", "a b c", "Ünï ÉCOLE Case a b",
                                  "x " * 5000, "non breaking space stays\x0bin\x1fwords"])
def test_fingerprint_matches_definition(text):
    assert simhash.fingerprint_text(text) % 2**64 == slow_fingerprint(text)


def clustered_values(seed, n):
    rng = random.Random(seed)
    values = {0, 2**64 - 1}
    while len(values) < n:
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 5, 40])):
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                base ^= 1 << bit
            values.add(base)
    return sorted(v - 2**64 if v >= 2**63 else v for v in values)


@pytest.mark.parametrize("group_limit", [simhash.GROUP_LIMIT, 3])
def test_links_connect_exactly_what_is_within_three_bits(spark, group_limit):
    values = clustered_values(group_limit, 400)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "value long"), group_limit)
    roots = {v: v for v in values} | {r.node: r.root for r in connected_components(links).collect()}
    assert roots == slow_roots(values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 540)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {i: 500 for i in range(500, 540)}


def test_groups_with_nulls_repeats_and_clashing_columns(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(5, base, 1), (3, base, 2), (3, base, 2), (9, None, 3), (8, "", 4), (None, base, 5), (None, "alone here now", 6),
            (7, "something else entirely", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value int").withColumn("root", F.lit("x"))
    got = sorted((r.row_doc or 0, r.component or 0) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.value) for r in kept.collect()) == [(0, 6), (3, 2), (7, 7), (8, 4)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
