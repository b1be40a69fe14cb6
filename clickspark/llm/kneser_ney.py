"""Interpolated modified Kneser-Ney models over pairs of words and the characters of words.

A word is judged after the one before it (:mod:`clickspark.llm.word_context`), backing off
to its spelling: words are read as character sequences with a mark at each end, so the
model knows rare and unseen words by their parts. Several classes of text can share one model: each has its own
counts for the longest sequences, all back off to the same shorter ones.

Spark counts sequences over all texts and works out every probability by joining
each order with the next shorter one. The finished model is a table of values by hash, which
workers hold themselves or, if it is large, share as files. Both give the same scores.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.llm import word_context
from clickspark.llm.tables import stored

START, END = "\x02", "\x03"
ORDER = 5
#: Most values of sequences, and of pairs of words, that each worker holds itself (15 bytes each); the workers of an executor share the files that have more.
MOST_SEQUENCES = 4_000_000
MOST_PAIRS = 4_000_000


def count_sequences(texts: DataFrame, words: Callable[[str], list[str]], classes: int, order: int = ORDER) -> DataFrame:
    """Count character sequences of up to ``order`` in (class int, text): one row per ``gram`` with ``counts``, an array by class."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: list[Counter[str]] = [Counter() for _ in range(classes)]
        for batch in batches:
            for label, text in zip(batch["class"], batch["text"], strict=True):
                if text:
                    totals[label].update(words(text))
            if sum(map(len, totals)) > 200_000:
                yield from cut(totals)
        yield from cut(totals)

    def cut(totals: list[Counter[str]]) -> Iterator[pd.DataFrame]:
        for label, total in enumerate(totals):
            grams: dict[str, int] = defaultdict(int)
            for word, count in total.items():
                marked = START + word + END
                for end in range(2, len(marked) + 1):
                    for start in range(max(0, end - order), end):
                        grams[marked[start:end]] += count
            total.clear()
            yield pd.DataFrame({"class": np.int32(label), "gram": pd.Series(grams.keys(), dtype="object"),
                                "n": pd.Series(grams.values(), dtype="int64")})
    partial = texts.select("class", "text").mapInPandas(counted, "class int, gram string, n long")
    by_class = [F.coalesce(F.sum(F.when(F.col("class") == c, F.col("n"))), F.lit(0)) for c in range(classes)]
    return partial.groupBy("gram").agg(F.array(*by_class).alias("counts"))


def _discounted(table: DataFrame, counts: list[str]) -> DataFrame:
    """Add, for each count column, ``share_<column>`` of its context's total and ``rest_<column>``, what the discounts leave over."""
    size = F.char_length("gram")
    frequencies = [F.count_if(F.col(c) == n).alias(f"{c}_{n}") for c in counts for n in (1, 2, 3, 4)]
    seen = {r["size"]: r for r in table.groupBy(size.alias("size")).agg(*frequencies).collect()}  # one row per order
    context = Window.partitionBy(F.substring("gram", 1, size - 1), size)
    out = table
    for c in counts:
        def discount(count: int, c: str = c) -> Column:
            value = F.lit(0.0)
            for n, row in seen.items():
                value = F.when(size == n, word_context.discounts(*[row[f"{c}_{i}"] for i in (1, 2, 3, 4)])[count - 1]).otherwise(value)
            return value
        taken = F.when(F.col(c) >= 3, discount(3)).when(F.col(c) == 2, discount(2)).when(F.col(c) == 1, discount(1)).otherwise(0.0)
        total = F.greatest(F.sum(c).over(context), F.lit(1))
        out = out.withColumn(f"share_{c}", (F.col(c) - taken) / total).withColumn(
            f"rest_{c}", F.when(F.sum(c).over(context) > 0, F.sum(taken).over(context) / total).otherwise(1.0))
    return out


#: What a value says of a sequence: how likely its last character is, or what it leaves to shorter ones, as a longest or a shared sequence.
CHANCE, REST, SHARED_CHANCE, SHARED_REST = range(4)
WEIGHTS = word_context.noise(64)


def sequence_hashes(characters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, kind: int) -> np.ndarray:
    """64-bit hashes of the sequences of so many ``characters`` from ``starts`` on."""
    total = WEIGHTS[-1] * (sizes * 4 + kind).astype(np.uint64)
    for i in range(int(sizes.max(initial=0))):
        reach = np.minimum(starts + i, len(characters) - 1)
        total += np.where(i < sizes, characters[reach], 0).astype(np.uint64) * WEIGHTS[i]
    return word_context.mixed(total)


def read(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All characters of some texts, and where each text starts and how long it is."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    return np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32), np.cumsum(sizes) - sizes, sizes


@dataclass
class Sequences:
    """Values of one kind, by sequence and class."""
    kind: int
    first: word_context.Lookup
    contrast: word_context.Lookup | None

    def get(self, gram: str, default: tuple[float, ...] | None = None) -> tuple[float, ...] | None:
        wanted = sequence_hashes(*read([gram]), self.kind)
        value, there = self.first.find(wanted)
        if not there[0]:
            return default
        return (value[0],) if self.contrast is None else (value[0], value[0] + self.contrast.find(wanted)[0][0])


@dataclass
class Model:
    """A finished model: log-probabilities of a word's characters, by the sequences that end in them.

    ``spelling`` has those of the first class, and what contexts leave to shorter sequences. ``contrasts`` has
    what the second class has more, if there is one. ``pairs`` has what neighbouring words add.
    """
    order: int
    letters: int
    spelling: word_context.Values | None
    contrasts: word_context.Values | None
    pairs: word_context.Values | None = None

    def __getstate__(self) -> dict:
        return {name: self.__dict__[name] for name in self.__dataclass_fields__}

    @cached_property
    def own(self) -> word_context.Lookup:
        return self.spelling.lookup()

    @cached_property
    def differences(self) -> word_context.Lookup | None:
        return self.contrasts and self.contrasts.lookup()

    @cached_property
    def gains(self) -> word_context.Lookup:
        return self.pairs.lookup()

    @property
    def top(self) -> Sequences:
        return Sequences(CHANCE, self.own, self.differences)

    @property
    def top_rest(self) -> Sequences:
        return Sequences(REST, self.own, self.differences)

    def context_gains(self, parts: list[str]) -> np.ndarray:
        """What the word before adds to the log-probability (or contrast) of every word but the first."""
        return self.gains.gains(word_context.word_hashes(parts))

    def judge(self, texts: Iterable[list[str]], contrast: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For the words of each text, their :meth:`contrast` or :meth:`likelihood`, and their :meth:`context_gains`.

        Short texts are looked up together, and each of their words once.
        """
        def together() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            parts = list(chain.from_iterable(waiting))
            hashes = word_context.word_hashes(parts)
            numbers, distinct = pd.factorize(hashes)
            places = np.empty(len(distinct), dtype=np.int64)
            places[numbers] = np.arange(len(parts))
            own, gains = self.values([parts[i] for i in places], contrast)[numbers], self.gains.gains(hashes)
            start = 0
            for text in waiting:
                end = start + len(text)
                yield own[start:end], gains[start:max(start, end - 1)]
                start = end
            waiting.clear()
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size > 200_000:
                yield from together()
                size = 0
        yield from together()

    def spelled(self, words: DataFrame) -> DataFrame:
        """Rows with a ``word``, and its :meth:`likelihood` as ``value``."""
        model = words.sparkSession.sparkContext.broadcast(replace(self, contrasts=None))

        @F.pandas_udf("double")
        def likelihood(each: pd.Series) -> pd.Series:
            numbers, distinct = pd.factorize(each)
            return pd.Series(model.value.values(list(distinct), False)[numbers])
        return words.withColumn("value", likelihood("word"))

    def _shared(self, characters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log-probabilities of the last characters of shorter sequences, after those before them."""
        total, left = np.zeros(len(starts)), np.arange(len(starts))
        nothing = self.own.find(sequence_hashes(characters, np.zeros(1, np.int64), np.zeros(1, np.int64), SHARED_REST))[0][0]
        while len(left):
            found, there = self.own.find(sequence_hashes(characters, starts, sizes, SHARED_CHANCE))
            total[left] += found
            left, starts, sizes = left[~there], starts[~there], sizes[~there]
            total[left[sizes == 1]] += nothing - math.log(self.letters)
            left, starts, sizes = left[sizes > 1], starts[sizes > 1], sizes[sizes > 1] - 1
            total[left] += self.own.find(sequence_hashes(characters, starts, sizes, SHARED_REST))[0]
            starts = starts + 1
        return total

    def shared(self, gram: str) -> float:
        """Log-probability of the last character of a shorter sequence, after those before it."""
        return float(self._shared(*read([gram]))[0])

    def values(self, words: list[str], contrast: bool) -> np.ndarray:
        """The :meth:`contrast` or :meth:`likelihood` of each word."""
        if not words:
            return np.zeros(0)
        characters, begins, lengths = read([START + word + END for word in words])
        each = np.zeros(len(characters))
        for block in range(0, len(characters), 400_000):
            at = np.arange(block, min(block + 400_000, len(characters)))
            begin = begins[np.searchsorted(begins, at, "right") - 1]
            at, begin = at[at > begin], begin[at > begin]
            starts = np.maximum(begin, at - self.order + 1)
            sizes = at - starts + 1
            lookup = self.differences if contrast else self.own
            found, there = lookup.find(sequence_hashes(characters, starts, sizes, CHANCE))
            new, starts, sizes = np.flatnonzero(~there), starts[~there], sizes[~there] - 1
            found[new] = lookup.find(sequence_hashes(characters, starts, sizes, REST))[0]
            if not contrast:
                found[new] += self._shared(characters, starts + 1, sizes)
            each[at] = found
        return np.add.reduceat(each, begins)

    def likelihood(self, word: str) -> float:
        """Log-probability of a word under the first class."""
        return float(self.values([word], False)[0])

    def contrast(self, word: str) -> float:
        """Log-probability of a word under the second class less that under the first.

        Where a sequence is new to both, what they share cancels out.
        """
        return float(self.values([word], True)[0])


def keyed(*tables: tuple[DataFrame, int, Column, Column]) -> DataFrame:
    """Values of sequences as (key, value), from tables with the kind of value, the sequence and the value itself."""
    @F.pandas_udf("long")
    def key(grams: pd.Series, kinds: pd.Series) -> pd.Series:
        return pd.Series(sequence_hashes(*read(list(grams)), kinds.to_numpy()))
    rows = [table.select(gram.alias("gram"), F.lit(kind).alias("kind"), value.alias("value")) for table, kind, gram, value in tables]
    rows = [r if t[1] in (CHANCE, SHARED_CHANCE) else r.groupBy("gram", "kind").agg(F.first("value").alias("value")) for r, t in zip(rows, tables, strict=True)]
    return stored(reduce(DataFrame.union, rows).select(key("gram", "kind").alias("key"), "value"), "sequence-values")


def fit(texts: DataFrame, words: Callable[[str], list[str]], classes: int, order: int = ORDER, most: int = MOST_SEQUENCES,
        most_pairs: int = MOST_PAIRS) -> Model | None:
    """Learn from (class int, text); None if there are no words.

    More than ``most`` values of sequences, or ``most_pairs`` pairs of words, travel as files.
    """
    counts = count_sequences(texts, words, classes, order)
    counts = stored(counts, "sequence-counts")
    sizes = Counter({r["size"]: r["count"] for r in counts.groupBy(F.char_length("gram").alias("size")).count().collect()})
    if not sizes:
        return None
    size = F.char_length("gram")
    shorter = (counts.where((size >= 2) & (size <= order)).groupBy(F.substring("gram", 2, order).alias("gram"))
               .agg(F.count("*").alias("n")))
    shorter = stored(_discounted(shorter, ["n"]), "shorter-sequences")
    letters = sizes[1] + 1
    level = shorter.where(size == 1).select("gram", (F.col("share_n") + F.col("rest_n") / letters).alias("p"), "rest_n")
    low = level
    for n in range(2, order):
        suffix = level.select(F.col("gram").alias("suffix"), F.col("p").alias("below"))
        level = (shorter.where(size == n).join(suffix, F.substring("gram", 2, order) == F.col("suffix"))
                 .select("gram", (F.col("share_n") + F.col("rest_n") * F.col("below")).alias("p"), "rest_n"))
        low = low.union(level)
    low = stored(low, "shorter-probabilities")

    names = [f"c{c}" for c in range(classes)]
    longest = counts.where((size >= 2) & ((size == order) | (F.col("gram").startswith(START) & (size < order))))
    longest = _discounted(longest.select("gram", *[F.col("counts")[c].alias(n) for c, n in enumerate(names)]), names)
    below = low.select(F.col("gram").alias("suffix"), "p")
    top = longest.join(below, F.substring("gram", 2, order) == F.col("suffix")).select(
        "gram", *[F.log(F.col(f"share_{n}") + F.col(f"rest_{n}") * F.col("p")).alias(f"p{c}") for c, n in enumerate(names)],
        *[F.log(F.greatest(f"rest_{n}", F.lit(1e-12))).alias(f"rest{c}") for c, n in enumerate(names)])
    low = low.select("gram", F.log("p").alias("p"), F.log(F.greatest("rest_n", F.lit(1e-12))).alias("rest"))
    top, low = stored(top, "longest-probabilities"), stored(low, "shorter-logarithms")
    gram, context = F.col("gram"), F.substring("gram", F.lit(1), size - 1)
    spelling = keyed((top, CHANCE, gram, F.col("p0")), (top, REST, context, F.col("rest0")),
                     (low, SHARED_CHANCE, gram, F.col("p")), (low, SHARED_REST, context, F.col("rest")))
    contrasts = None
    if classes == 2:
        contrasts = word_context.shipped(keyed((top, CHANCE, gram, F.col("p1") - F.col("p0")), (top, REST, context, F.col("rest1") - F.col("rest0"))), most)
    model = Model(order, letters, word_context.shipped(spelling, most), contrasts)
    pairs = word_context.count_pairs(texts, words, classes)
    gains = stored(word_context.pair_keys(word_context.pair_gains(pairs, classes, model.spelled)), "pair-gains")
    model.pairs = word_context.shipped(gains, most_pairs)
    return model
