"""Finding the documents that share the most telling words with each of many items.

Every document becomes a vector with one impact for each word that some item has. The
score of a document for an item is the sum of the item's word weights times the impacts.
A task sorts its vectors by length and deals them to buckets. An item skips a bucket,
and all shorter ones, once its weights' length times the bucket's greatest length (the
Cauchy-Schwarz bound) cannot reach the item's k-th best score so far. Inside a bucket,
the greatest impact of each word bounds what the item's common words can add, so that
only documents with enough of the rarer words are scored. The score itself is computed
in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.llm.tables import stored

#: Bytes of UTF-8 text that end a word, as spaces, and capitals in lower case. Words are ASCII letters, digits and all beyond ASCII.
WORD_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
BUCKET = 2048
#: Impacts that a task gathers before it searches them, and items searched in one pass over the documents.
GATHERED, BLOCK = 2_000_000, 5_000
NO_ID = np.iinfo(np.int64).min


def words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8, with only A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def word_vectors(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """For each document its id ``doc``, number of words ``size``, and the ``words`` of the vocabulary in it with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch["text"]:
                parts = words(text)
                mine = [(known[w], n) for w, n in Counter(parts).items() if w in known]
                sizes.append(len(parts))
                found.append([w for w, _ in mine])
                counts.append([n for _, n in mine])
            yield pd.DataFrame({"doc": batch["doc"], "size": sizes, "words": found, "counts": counts})
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    return docs.select(doc.alias("doc"), F.col(text_col).alias("text")).mapInPandas(
        vectors, "doc long, size long, words array<int>, counts array<int>")


@dataclass
class Items:
    """Items of one pass: the word numbers of each, and the weight of every word."""

    words: list[np.ndarray]
    weights: np.ndarray
    documents: int
    total_words: int
    top: int


class _Best:
    """The best documents of each item so far, best first and equal scores by id."""

    def __init__(self, items: Items):
        self.scores = [np.empty(0, dtype=np.int64) for _ in items.words]
        self.docs = [np.empty(0, dtype=np.int64) for _ in items.words]
        self.top = items.top

    def least(self, item: int) -> int:
        """A score that a document must reach to be among the best."""
        return int(self.scores[item][-1]) if len(self.scores[item]) == self.top else 1

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores[item], scores]), np.concatenate([self.docs[item], docs])
        order = np.lexsort((docs, -scores))[:self.top]
        self.scores[item], self.docs[item] = scores[order], docs[order]


def _impacts(vectors: pd.DataFrame, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per document and word: the document's row, the word, and weight times impact as whole numbers."""
    lengths = vectors["words"].map(len).to_numpy()
    row = np.repeat(np.arange(len(vectors)), lengths)
    word, count = (np.concatenate(vectors[c].to_list()).astype(np.int64) for c in ("words", "counts"))
    long_text = 50 + 50 * vectors["size"].to_numpy(dtype=np.int64) * items.documents // max(items.total_words, 1)
    return row, word, items.weights[word] * (1_000_000_000 * count // (1000 * count + 20 * long_text[row]))


def _search_vectors(vectors: pd.DataFrame, items: Items, best: _Best) -> None:
    row, word, value = _impacts(vectors, items)
    # The weight is shared out as its root to item and document, which makes for the closest bound.
    root = np.sqrt(np.maximum(items.weights, 1))
    length = np.sqrt(np.bincount(row, (value / root[word]) ** 2, minlength=len(vectors)))
    by_length = np.argsort(-length, kind="stable")
    docs, length = vectors["doc"].to_numpy()[by_length], length[by_length]
    place = np.empty_like(by_length)
    place[by_length] = np.arange(len(by_length))
    bucket, row = np.divmod(place[row], BUCKET)
    order = np.argsort((bucket * len(items.weights) + word) * BUCKET + row)
    bucket, row, word, value = bucket[order], row[order], word[order], value[order]
    item_length = np.array([np.sqrt(items.weights[w].sum()) for w in items.words]) * (1 + 1e-9)
    searching = np.arange(len(items.words))
    for first in range(0, len(docs), BUCKET):
        searching = [i for i in searching if item_length[i] * length[first] >= best.least(i)]
        if not searching:
            break
        begin, end = np.searchsorted(bucket, [first // BUCKET, first // BUCKET + 1])
        present, starts = np.unique(word[begin:end], return_index=True)
        greatest = np.maximum.reduceat(value[begin:end], starts)
        ends = np.append(starts[1:], end - begin) + begin
        starts = starts + begin
        for i in searching:
            at = np.flatnonzero(np.isin(present, items.words[i], assume_unique=True))
            at = at[np.argsort(greatest[at])]
            reach, least = np.cumsum(greatest[at]), best.least(i)
            # Words that cannot make up the least score together, even at their greatest, need no look at first.
            common = int(np.searchsorted(reach, least))
            if common == len(at):
                continue
            score = np.zeros(BUCKET, dtype=np.int64)
            for k in at[common:]:
                score[row[starts[k]:ends[k]]] += value[starts[k]:ends[k]]
            rest = int(reach[common - 1]) if common else 0
            near = np.flatnonzero((score > 0) & (score + rest >= least))
            for n, k in enumerate(at[:common][::-1], 1):
                if not len(near):
                    break
                mine = row[starts[k]:ends[k]]
                spot = np.searchsorted(mine, near)
                held = (spot < len(mine)) & (mine[np.minimum(spot, len(mine) - 1)] == near)
                score[near[held]] += value[starts[k]:ends[k]][spot[held]]
                rest = int(reach[common - n - 1]) if n < common else 0
                near = near[score[near] + rest >= least]
            if len(near):
                best.add(i, score[near], docs[first + near])


def _best_in_task(shared):
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = shared.value
        best = _Best(items)
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += int(batch["words"].map(len).sum())
            if size >= GATHERED:
                _search_vectors(pd.concat(waiting, ignore_index=True), items, best)
                waiting, size = [], 0
        if size:
            _search_vectors(pd.concat(waiting, ignore_index=True), items, best)
        for i, (scores, docs) in enumerate(zip(best.scores, best.docs, strict=True)):
            if len(scores):
                yield pd.DataFrame({"item": i, "doc": docs, "score": scores})
    return searched


def _search_block(docs: DataFrame, block: list, item_id: T.StructField, top: int, id_col: str, text_col: str) -> DataFrame:
    """Best documents for a bounded list of items, each an id and a text."""
    spark = docs.sparkSession
    parts = [set(words(text)) for _, text in block]
    vocabulary = {w: n for n, w in enumerate(sorted(set().union(*parts)))}
    vectors = stored(word_vectors(docs, vocabulary, id_col, text_col), "word-vectors")
    documents, total = vectors.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for word, count in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # only words of the items
        weights[word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1)))
    items = Items([np.array(sorted(vocabulary[w] for w in p), dtype=np.int64) for p in parts], weights, documents, total, top)
    found = vectors.where("size(words) > 0").mapInPandas(_best_in_task(spark.sparkContext.broadcast(items)), "item long, doc long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)],
                                  T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", item_id.dataType)]))
    return found.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """The ``top`` documents for every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A word weighs more the fewer documents have it; a document's score grows with the
    item's words in it, less so with every repetition and in texts longer than the
    average. Equal scores go by document id, which must be an integer. All documents
    and whole texts count. Items are searched in blocks, each with a pass over the documents.

    Null and wordless texts, of items or documents, match nothing. Equal item rows count
    once; items that share an id but not a text are ranked each by itself. Every document
    row is ranked, also if its id is repeated or null (null comes first among equals).
    Without items or documents the result is empty.
    """
    listed = stored(items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text")).distinct(), "items")
    blocks = -(-listed.count() // block)
    found = docs.sparkSession.createDataFrame([], T.StructType([
        T.StructField("item_id", listed.schema["id"].dataType), T.StructField("rank", T.IntegerType()),
        T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]))
    for number in range(blocks):
        part = listed.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).collect()  # about ``block`` rows
        if part:
            found = found.union(_search_block(docs, part, listed.schema["id"], top, id_col, text_col))
    return found
