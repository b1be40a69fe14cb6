"""Vector search, quality, licences, token counts and reply threads on small tables."""

from __future__ import annotations

import os
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickspark.llm import licences, neighbours, quality, queries, reply_threads, token_counts


def test_neighbours_reach_the_recall_of_brute_force(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [(r.vec_id, r.embedding) for r in rows]
    rows += [(1000 + i, rows[0][1]) for i in range(30)] + [(rows[1][0], rows[1][1])]
    odd = [(2000, None), (2100, [0.0] * 64), (2200, [float("nan")] * 64), (2300, [None] * 64), (2400, [1.0, 2.0]), (None, rows[2][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("shard", F.lit("clash"))
    got = neighbours.search(neighbours.build_index(vectors, 11), vectors.where("vec_id % 100 = 0"), 10).collect()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float32).astype(float)
    hits = total = 0
    for query in sorted({r.query_id for r in got}):
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(r.vec_id != query for r in own)
        distance = np.sqrt(((matrix - matrix[ids == query][0]) ** 2).sum(axis=1))
        exact = dict(zip(ids, distance, strict=True))
        assert all(r.score == pytest.approx(exact[r.vec_id], abs=1e-12) for r in own)
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        hits += len({r.vec_id for r in own} & set(sorted((i for i in exact if i != query), key=lambda i: (exact[i], i))[:10]))
        total += 10
    assert total == 10 * len({i for i, _ in rows if i % 100 == 0}) and hits / total >= 0.95


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 3.0])], schema)
    got = neighbours.search(neighbours.build_index(few, 11), few.where("vec_id = 0"), 10).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2]
    none = spark.createDataFrame([], schema)
    assert neighbours.search(neighbours.build_index(none, 11), none, 10).count() == 0


def test_quality_separates_noise_from_prose(spark, sf_dir, odd_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality is not null")
    judged = queries.document_quality(spark, sf_dir).join(labels.where(queries._held_out(F.col("doc_id"))), "doc_id")
    counts = {(r.quality, r.keep): r["count"] for r in judged.groupBy("quality", "keep").count().collect()}
    assert counts[1, True] / (counts[1, True] + counts.get((1, False), 0)) > 0.9
    assert counts[0, False] > counts.get((0, True), 0)
    assert queries.document_quality(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()


def test_quality_without_trusted_texts(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en"), (None, " ", "en")], "doc_id long, text string, lang string")
    got = {(r.row_doc, r.keep) for r in quality.judge(docs, spark.createDataFrame([], "doc_id long")).collect()}
    assert got == {(1, True), (2, False), (None, False)}


def test_licence_notices(spark):
    # Notices and prose are made up for the test.
    texts = {1: "Some prose here.\nReleased under the MIT License.\nMore prose.", 2: "Licensed under CC BY-NC 4.0.",
             3: "This work is licensed under the GNU General Public License, version 3.\nLicensed under the Apache License, Version 2.0.",
             4: "The captain lost his fishing rod on the way home.", 5: None, 6: ""}
    filler = [(100 + i, " ".join(random.Random(i).choices("the a river stone walks under over blue and of work is this file".split(), k=12))) for i in range(200)]
    docs = spark.createDataFrame([*texts.items(), *filler, (1, texts[1])], "doc_id long, text string").withColumn("line", F.lit(1))
    got = licences.find_licences(docs).collect()
    found = {r.row_doc: r.licences for r in got if r.licences}
    assert len(got) == len(texts) + len(filler) + 1
    assert found == {1: ["MIT"], 2: ["CC-BY-NC"], 3: ["Apache-2.0", "GPL"]}


def test_notices_without_the_word_licence_and_licence_texts(spark):
    # Notices and prose are made up for the test; the licence texts are real.
    bodies = {family: "\n".join(textwrap.wrap(" ".join(body.split()), 72)) for family, body in licences.BODIES.items()}
    texts = {1: "Released under Apache 2.0.", 2: "Prose.\nReleased under the MIT.", 3: "Released under the moon of a blue river.",
             4: "Redistribution and use in source and binary forms, with or without", 5: bodies["MIT"], 6: bodies["BSD"], 7: bodies["ISC"]}
    filler = [(100 + i, " ".join(random.Random(i).choices("the a river stone walks under over blue and of work is this file".split(), k=12))) for i in range(200)]
    got = licences.find_licences(spark.createDataFrame([*texts.items(), *filler], "doc_id long, text string")).collect()
    assert {r.row_doc: r.licences for r in got if r.licences} == {1: ["Apache-2.0"], 2: ["MIT"], 4: ["BSD"], 5: ["MIT"], 6: ["BSD"], 7: ["ISC"]}


def test_every_ordinary_line_is_learned_from(spark, monkeypatch):
    # The prose is made up for the test.
    lines = [f"{a} {b} walks over the river" for a in ("nobody", "somebody", "a heron") for b in range(40)]
    seen = []

    def noted(rows):
        seen.append(rows)
        return vectors(rows)
    vectors = licences._vectors
    monkeypatch.setattr(licences, "_vectors", noted)
    monkeypatch.setattr(licences, "ORDINARY_WEIGHT", 30)
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    assert licences.find_licences(docs).where("notices > 0").count() == 0
    ordinary = seen[0].where(F.col("family") == licences.ORDINARY)
    assert sorted(r.line for r in ordinary.collect()) == sorted(lines)
    assert ordinary.agg(F.sum("weight")).first()[0] == pytest.approx(30)


def test_lines_become_vectors_once_and_of_what_notices_have(spark, monkeypatch):
    # The prose is made up for the test.
    long_line = " ".join(f"word{i}" for i in range(500)) + " under the river"
    seen = []

    def noted(rows):
        seen.append(vectors(rows))
        return seen[-1]
    vectors = licences._vectors
    monkeypatch.setattr(licences, "_vectors", noted)
    docs = spark.createDataFrame([(1, long_line), (2, "Released under the MIT License.")], "doc_id long, text string")
    assert {r.row_doc: r.licences for r in licences.find_licences(docs).collect()} == {1: [], 2: ["MIT"]}
    assert len(seen) == 1
    row = seen[0].where(F.col("line") == long_line).first()
    assert sorted(row.known) == ["the", "under", "under the"]
    assert row.vector.numNonzeros() == 4  # these three, and the number of all others
    assert row.vector[row.vector.size - 1] == 503 + 502 - 3


def test_counts_after_edits_equal_a_new_encoding(spark):
    tokenizer = token_counts.load_tokenizer(spark, os.environ["TOKENIZER_DIR"]).value
    rng = random.Random(11)
    parts = ["word", " next", "  ", "\n", "'s", " 12", "é", "!?", "   x", "\t", "don't", "", "日本", " "]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.choice([0, 1, 5, 300, 900])))
        chars, tokens = token_counts.build(tokenizer, text)
        for _ in range(5):
            start = rng.randint(0, len(text) + 2)
            end = start + rng.choice([0, 1, 3, 200])
            new = "".join(rng.choices(parts, k=rng.choice([0, 1, 2, 80])))
            expected = text[:start] + new + text[end:]
            text, _ = token_counts.edit(tokenizer, text, chars, tokens, start, end, new)
            assert text == expected
            assert (chars[1], tokens[1]) == (len(text), len(tokenizer.encoding.encode_ordinary(text)))


def test_edited_column(spark):
    tokenizer = token_counts.load_tokenizer(spark, os.environ["TOKENIZER_DIR"])
    docs = spark.createDataFrame([(1, "abc def", [(0, 3, "x"), None]), (2, None, [(5, 9, "new text")]), (3, "same", None)],
                                 "id int, text string, edits array<struct<start:int,end:int,new:string>>")
    docs = docs.withColumn("tree", token_counts.token_trees(tokenizer, F.col("text")))
    got = docs.select("id", token_counts.edited_trees(tokenizer, F.col("text"), F.col("tree"), F.col("edits")).alias("e")).collect()
    assert {r.id: r.e.text for r in got} == {1: "x def", 2: "new text", 3: "same"}
    assert all(r.e.tokens[1] == len(tokenizer.value.encoding.encode_ordinary(r.e.text)) for r in got)


def test_reply_threads(spark):
    # Made-up mail for the test.
    rows = [(1, 0, "Shall we meet?\nTuesday suits me."), (1, 1, "> Shall we  MEET?\nYes."), (1, 2, "> Tuesday suits me\nNot me."),
            (1, 3, ">> shall we meet?\n> Yes.\nGood."), (1, 4, "A new topic"), (1, 5, "> quoted from elsewhere\nHm."), (2, 1, "> Yes.\nOther talk"),
            (1, 6, "> > Yes.\n> Good.\nFine."), (1, 6, "> > Yes.\n> Good.\nFine."), (None, 1, "> Yes."), (3, None, None), (4, 0, "")]
    mail = spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("thread", F.lit("clash"))
    got = reply_threads.reply_threads(mail).collect()
    assert len(got) == len(rows)
    placed = {(r.message.conv_id, r.message.turn): (r.thread, r.depth, r.parent, r.own_text) for r in got}
    assert placed[1, 1] == (0, 1, 0, "Yes.") and placed[1, 2] == (0, 1, 0, "Not me.") and placed[1, 3] == (0, 2, 1, "Good.")
    assert placed[1, 4] == (4, 0, None, "A new topic") and placed[1, 5] == (5, 0, None, "Hm.") and placed[1, 6] == (0, 3, 3, "Fine.")
    assert placed[2, 1] == (1, 0, None, "Other talk") and placed[None, 1][2] is None and placed[3, None][3] == ""


def test_a_long_thread(spark):
    rows = [(1, 0, "line 0")] + [(1, i, f"> line {i - 1}\nline {i}") for i in range(1, 70)]
    got = reply_threads.reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert {(r.message.turn, r.thread, r.depth) for r in got} == {(i, 0, i) for i in range(70)}


def test_edits_in_one_place_stay_cheap(spark):
    tokenizer = token_counts.load_tokenizer(spark, os.environ["TOKENIZER_DIR"]).value
    text = "some words to begin with " * 40
    chars, tokens = token_counts.build(tokenizer, text)
    encoded = []
    for _ in range(2000):
        text, count = token_counts.edit(tokenizer, text, chars, tokens, 500, 500, " more words")
        encoded.append(count)
    assert (chars[1], tokens[1]) == (len(text), len(tokenizer.encoding.encode_ordinary(text)))
    assert max(encoded[1000:]) <= 2000 and sum(encoded[-200:]) < 2 * sum(encoded[:200])
