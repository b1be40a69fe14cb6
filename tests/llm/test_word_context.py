"""Language models judge words by the ones before them."""

from __future__ import annotations

import math
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickspark.llm import kneser_ney, quality, toxicity
from clickspark.llm.tables import stored

# Words and texts are made up for the test.
VERSES = ["the miller sings", "a grey heron waits", "under the old bridge", "nobody counts the boats", "rain falls on slate", "we carry bread home"]


def prose(rng, verses=8):
    return " ".join(rng.choices(VERSES, k=verses))


def shuffled(rng, text):
    parts = text.split()
    rng.shuffle(parts)
    return " ".join(parts)


def test_shuffled_words_read_worse(spark):
    rng = random.Random(7)
    texts = [prose(rng) for _ in range(300)]
    docs = [(i, t, "en") for i, t in enumerate(texts)] + [(1000 + i, shuffled(rng, t), "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    found = {r.row_doc: r for r in quality.judge(docs, docs.select("doc_id").where("doc_id < 200")).collect()}
    assert all(found[1000 + i].perplexity > 1.2 * found[i].perplexity for i in range(300))
    assert all(found[i].keep != found[1000 + i].keep for i in range(200, 300) if found[i].keep)
    assert sum(found[i].keep for i in range(200, 300)) > 90


def test_abuse_made_of_ordinary_words_is_found(spark):
    rng = random.Random(9)

    def text(i):
        # Both kinds hold the same words; only the toxic one puts them in this order.
        threat = "bread bridge nobody heron"
        return f"{prose(rng)} {threat if i % 4 == 0 else shuffled(rng, 'bread nobody bridge heron')} {prose(rng)}"
    rows = [(i, text(i), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id % 3 != 0").select("doc_id", "toxic"))
    scored = model.scored(docs.where("doc_id % 3 = 0")).select("row.toxic", (F.col("score") >= 0.7).alias("found")).collect()
    assert sum(r.found == bool(r.toxic) for r in scored) / len(scored) > 0.9


def test_no_pairs(spark):
    texts = spark.createDataFrame([(0, "one"), (0, ""), (0, None)], "class int, text string")
    model = kneser_ney.fit(texts, str.split, 1)
    assert list(model.context_gains(["one", "one"])) == [0.0] and len(model.context_gains([])) == 0


def test_large_models_keep_no_table_of_the_words_of_texts(spark, monkeypatch):
    tables = []

    def noted(df, name):
        tables.append(set(df.columns))
        return stored(df, name)
    for module in (kneser_ney, quality):
        monkeypatch.setattr(module, "stored", noted)
    monkeypatch.setattr(kneser_ney, "fit", partial(kneser_ney.fit, most=10))
    docs = spark.createDataFrame([(i, prose(random.Random(i)), "en") for i in range(40)], "doc_id long, text string, lang string")
    assert quality.judge(docs, docs.select("doc_id").where("doc_id < 20")).where("perplexity > 1").count() == 40
    assert tables and not any("word" in columns and columns & {"gram", "row_doc"} for columns in tables)


def test_scoring_toxicity_holds_few_bytes_a_value(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, prose(rng) + " grobwix" * (i % 2), i % 2) for i in range(60)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic")).models.value
    assert model.spelling is None
    for held in (model.contrasts, model.pairs):
        assert sum(array.nbytes for array in held.arrays) <= 16 * len(held.arrays[-1]) + 4
