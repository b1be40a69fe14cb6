"""Dropping lines that many documents share, through a minimal perfect hash of those lines.

A first pass counts the documents of every distinct line by its hash. The hashes of
common lines are dealt to shards; every shard becomes a minimal perfect hash, which
gives each of its lines a place of its own in plain arrays: a fingerprint to recognise
the line by, the number of documents that hold it, and the document that may keep it.
A second pass over the documents looks its lines up in these arrays. So no line of
text is ever shuffled, and documents are not joined with lines.

The hash of a shard is a list of bitmaps. A line sets one bit of the first; lines that
meet on a bit try the next bitmap. The place of a line is the number of bits before its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm.tables import packed, same_row, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACES = " \t\n\x0b\x0c\r"
#: Characters that a line must have, and documents that must hold it, to be dropped.
LENGTH, COMMON = 40, 5
SHARD_LINES = 4096
#: Lines of the index that are in memory at a time (about 25 bytes each). More lines take further passes over the hashes.
SLICE_LINES = 4_000_000
NO_ID = np.iinfo(np.int64).min


def lines_of(text: Column) -> Column:
    """The text cut at newlines; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(text: Column, length: int = LENGTH) -> Column:
    """Two 64-bit hashes of every line without outer spaces and in lower case (A-Z only); zeros for short lines."""
    def hashed(line: Column) -> Column:
        key = F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)
        return F.when(F.char_length(key) >= length, F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))
                      ).otherwise(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))
    return F.transform(lines_of(text), hashed)


def _each_once(hashes: Column) -> Column:
    """Distinct hashes; sorted first, since Spark compares all structs of an array with each other to find equal ones."""
    def new_ones(ordered: Column) -> Column:
        return F.filter(ordered, lambda h, i: (i == 0) | (F.get(ordered, i - 1) != h))
    return F.flatten(F.transform(F.array(F.sort_array(hashes)), new_ones))


def common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                 common: int = COMMON) -> DataFrame:
    """Hashes ``a, b`` of the lines that at least ``common`` documents hold, how many do, and the largest id of these."""
    held = docs.select(F.col(id_col).cast("long").alias("doc"), F.explode(_each_once(line_hashes(F.col(text_col), length))).alias("line"))
    return (held.where("line.a != 0").groupBy("line.a", "line.b").agg(F.count("*").alias("documents"), F.max("doc").alias("keeper"))
            .where(F.col("documents") >= common))


def _bit(a: np.ndarray, b: np.ndarray, level: int, bits: np.ndarray | int) -> np.ndarray:
    """The bit that a line tries in the bitmap of a level."""
    x = a + b * np.uint64(2 * level + 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) % bits


def _build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    """One shard of the index: its bitmaps, and its arrays in the order of the bits."""
    a, b = lines["a"].to_numpy().view(np.uint64), lines["b"].to_numpy().view(np.uint64)
    left, bitmaps, placed = np.arange(len(lines)), [], []
    while len(left):
        bits = 64 * -(-len(left) // 32)
        at = _bit(a[left], b[left], len(bitmaps), np.uint64(bits)).astype(np.int64)
        taken = np.bincount(at, minlength=bits) == 1
        bitmaps.append(np.packbits(taken, bitorder="little").view(np.uint64))
        alone = taken[at]
        placed.append(left[alone][np.argsort(at[alone])])
        left = left[~alone]
    order = np.concatenate(placed)
    keepers = lines["keeper"].fillna(NO_ID).to_numpy(dtype=np.int64)
    return pd.DataFrame({
        "shard": [lines["shard"].iloc[0]], "sizes": [[len(m) for m in bitmaps]], "bitmaps": [np.concatenate(bitmaps).tobytes()],
        "fingerprints": [b[order].tobytes()], "documents": [lines["documents"].to_numpy()[order].tobytes()], "keepers": [keepers[order].tobytes()]})


@dataclass
class LineIndex:
    """Shards of the index side by side, for looking up many lines at once."""

    shards: int
    slices: int
    first_word: np.ndarray  # where the bitmap of a level and shard begins
    words: np.ndarray  # and how many words it has
    bitmaps: np.ndarray
    before: np.ndarray  # bits set before each word
    fingerprints: np.ndarray
    documents: np.ndarray
    keepers: np.ndarray

    @classmethod
    def of(cls, rows: list, shards: int, slices: int) -> "LineIndex":
        width = -(-shards // slices)
        sizes = np.zeros((max((len(r["sizes"]) for r in rows), default=0), width), dtype=np.int64)
        first = np.zeros_like(sizes)
        begin = 0
        for r in rows:
            count, column = len(r["sizes"]), r["shard"] // slices
            sizes[:count, column] = r["sizes"]
            first[:count, column] = begin + np.cumsum([0, *r["sizes"][:-1]])
            begin += sum(r["sizes"])

        def joined(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(r[name] for r in rows), dtype=dtype)
        bitmaps = joined("bitmaps", np.uint64)
        set_bits = np.bitwise_count(bitmaps).astype(np.int64)
        return cls(shards, slices, first, sizes, bitmaps, np.cumsum(set_bits) - set_bits, joined("fingerprints", np.uint64),
                   joined("documents", np.int64), joined("keepers", np.int64))

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place of each line in the arrays, or -1 for lines that are not in the index."""
        found = np.full(len(a), -1)
        column = (a.view(np.int64) % self.shards) // self.slices
        trying = np.arange(len(a))
        for level in range(len(self.words)):
            trying = trying[self.words[level, column[trying]] > 0]
            shard = column[trying]
            bit = _bit(a[trying], b[trying], level, (self.words[level, shard] * 64).astype(np.uint64))
            word = self.first_word[level, shard] + (bit >> np.uint64(6)).astype(np.int64)
            bits, mask = self.bitmaps[word], np.uint64(1) << (bit & np.uint64(63))
            here = (bits & mask) != 0
            found[trying[here]] = self.before[word[here]] + np.bitwise_count(bits[here] & (mask[here] - np.uint64(1)))
            trying = trying[~here]
        hit = np.flatnonzero(found >= 0)
        found[hit[self.fingerprints[found[hit]] != b[hit]]] = -1
        return found


def build_index(lines: DataFrame, slice_lines: int = SLICE_LINES) -> Iterator[LineIndex]:
    """The index of ``lines`` (from :func:`common_lines`) in parts of about ``slice_lines`` lines, one at a time."""
    lines = stored(lines, "common-lines")
    count = lines.count()
    shards = max(1, -(-count // SHARD_LINES))
    slices = min(shards, max(1, -(-count // slice_lines)))
    built = lines.withColumn("shard", F.pmod("a", F.lit(shards))).groupBy("shard").applyInPandas(
        _build_shard, "shard long, sizes array<int>, bitmaps binary, fingerprints binary, documents binary, keepers binary")
    built = stored(built, "line-index")
    for part in range(slices):
        yield LineIndex.of(built.where(F.col("shard") % slices == part).collect(), shards, slices)  # one bounded slice


def _probe(spark, index: LineIndex, slices_part: int, common: int):
    """Column function: which lines stay, or null if all do. ``earlier`` is what other parts of the index said."""
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("array<boolean>")
    def kept(ids: pd.Series, a: pd.Series, b: pd.Series, earlier: pd.Series) -> pd.Series:
        index = shared.value
        counts = a.map(len).to_numpy()
        first, second = (np.concatenate(c.to_list()).astype(np.int64).view(np.uint64) for c in (a, b))
        doc = np.repeat(ids.fillna(NO_ID).to_numpy(dtype=np.int64), counts)
        here = np.flatnonzero((first != 0) & (first.view(np.int64) % index.shards % index.slices == slices_part))
        place = index.places(first[here], second[here])
        here, place = here[place >= 0], place[place >= 0]
        dropped = here[(index.documents[place] >= common) & (index.keepers[place] != doc[here])]
        stays = np.ones(len(first), dtype=bool)
        stays[dropped] = False
        ends = np.cumsum(counts)
        changed = np.zeros(len(counts), dtype=bool)
        changed[np.searchsorted(ends, dropped, side="right")] = True
        out = earlier.to_list()
        for i in np.flatnonzero(changed):
            mine = stays[ends[i] - counts[i]:ends[i]]
            out[i] = mine if out[i] is None else mine & np.asarray(out[i], dtype=bool)
        return pd.Series(out, dtype=object)
    return kept


def mark_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                      common: int = COMMON, slice_lines: int = SLICE_LINES) -> DataFrame:
    """Find the lines that ``common`` or more documents hold and that another document keeps.

    Lines are compared without outer white space and in lower case (A-Z). Of each
    common line of at least ``length`` characters, all copies go except those in
    the document with the largest id, which must be an integer.

    Returns one row per input row: ``row`` (all its columns), ``n_lines``,
    ``n_dropped`` and ``kept_text``. A null text counts as empty, which is one line.
    Every row counts as a document, also if an id is repeated; rows that share the
    largest id all keep the line. Rows without an id keep a line only if no holder of
    it has one. An empty table gives no rows. A text must fit into a task, its number
    of lines does not matter.
    """
    lines = common_lines(docs, id_col, text_col, length, common)
    rows = packed(docs, id_col, text_col).withColumn("line", line_hashes(F.col("row").getField(text_col), length))
    rows = rows.withColumn("stays", F.lit(None).cast("array<boolean>"))
    spark = docs.sparkSession

    def probed(table: DataFrame, index: LineIndex, part: int) -> DataFrame:
        return table.withColumn("stays", _probe(spark, index, part, common)(F.col("row_doc").cast("long"), "line.a", "line.b", "stays"))
    parts = build_index(lines, slice_lines)
    first = next(parts)
    if first.slices == 1:
        rows = probed(rows, first, 0)
    else:
        found = stored(probed(rows.drop("row"), first, 0), "probed-lines")
        for number, index in enumerate(parts, 1):
            found = stored(probed(found, index, number), "probed-lines")
        found = found.where("stays IS NOT NULL").dropDuplicates(["row_doc", "row_text"]).select("row_doc", "row_text", "stays")
        rows = rows.drop("stays")
        rows = rows.join(found, same_row(rows, found), "left").select("row", "stays")
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    kept = F.array_join(F.filter(lines_of(text), lambda _, i: F.get("stays", i)), "\n")
    return rows.select("row", F.size(lines_of(text)).cast("long").alias("n_lines"),
                       F.when(F.col("stays").isNull(), 0).otherwise(F.size(F.filter("stays", lambda s: ~s))).cast("long").alias("n_dropped"),
                       F.when(F.col("stays").isNull(), text).otherwise(kept).alias("kept_text"))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without the lines that :func:`mark_common_lines` finds; texts that lose none stay as they are, nulls too."""
    marked = mark_common_lines(docs, id_col, text_col, **options)
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("row").getField(text_col))
    return marked.select(*[text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])
