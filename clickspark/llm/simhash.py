"""Near-duplicate texts by SimHash, with candidates pruned along the ring of segments.

A fingerprint has 64 bits, read as a ring of four 16-bit segments. If two
fingerprints differ in at most three bits, then some segment starts a chain in
which one segment has no difference, two have at most one, three at most two and
four at most three (each chain stays within its share of the budget). Two
fingerprints are therefore compared only if a segment is equal and a half of the
next one is equal too, which is what one difference in it leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm.components import connected_components
from clickspark.llm.tables import packed, same_row, stored, text_hash

SEGMENTS, WIDTH = 4, 16
MAX_BITS = 3
#: Fingerprints under one key that a single task compares with each other; larger groups take the other way.
GROUP_LIMIT = 20_000


def fingerprint_text(text: str | None, words: int = 3) -> int:
    """SimHash of the text's word shingles (signed 64-bit); 0 for no words."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends[:-1]]
    spans = zip(starts, ends[words - 1:], strict=False) if len(parts) >= words else [(0, len(joined) + 1)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in spans], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """Column form of :func:`fingerprint_text`, in Arrow batches."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, words) for t in texts], dtype="int64")
    return hashed(text)


def close_pairs(differences: np.ndarray, start: np.ndarray | int) -> np.ndarray:
    """Which XORed pairs are within the budget, judged by the chain that begins at segment ``start``."""
    alive = np.arange(len(differences))
    start = np.broadcast_to(start, len(differences))
    total = np.zeros(len(differences), dtype=np.int64)
    for length in range(1, SEGMENTS):
        shift = (WIDTH * ((start[alive] + length - 1) % SEGMENTS)).astype(np.uint64)
        total = total + np.bitwise_count((differences[alive] >> shift) & np.uint64(2**WIDTH - 1))
        fits = total * SEGMENTS <= length * MAX_BITS
        alive, total = alive[fits], total[fits]
    close = np.zeros(len(differences), dtype=bool)
    close[alive] = np.bitwise_count(differences[alive]) <= MAX_BITS
    return close


def _linked(members: np.ndarray, start: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected among ``members``, at most one per member."""
    rest = members
    while len(rest):
        seed, rest = rest[0], rest[1:]
        front = [seed]
        while front and len(rest):
            near = close_pairs(rest ^ front.pop(), start)
            found, rest = rest[near], rest[~near]
            front.extend(found)
            yield from ((seed, f) for f in found)


def _link_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        starts = keys >> 25
        sizes = batch["members"].map(len).to_numpy()
        two = np.flatnonzero(sizes == 2)
        out = []
        if len(two):
            pairs = np.stack(batch["members"].iloc[two].to_list()).view(np.uint64)
            out.append(pairs[close_pairs(pairs[:, 0] ^ pairs[:, 1], starts[two])])
        for i in np.flatnonzero(sizes > 2):
            found = list(_linked(np.asarray(batch["members"].iloc[i]).view(np.uint64), int(starts[i])))
            if found:
                out.append(np.array(found, dtype=np.uint64))
        links = np.concatenate(out).view(np.int64) if out else np.empty((0, 2), dtype=np.int64)
        yield pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})


def _keys(value: Column) -> Column:
    """The eight keys of a fingerprint: a segment, and either half of the one that follows it on the ring."""
    def bits(at: int, width: int) -> Column:
        return F.shiftrightunsigned(value, at).bitwiseAND(F.lit(2**width - 1).cast("long"))
    keys = []
    for s in range(SEGMENTS):
        following = WIDTH * ((s + 1) % SEGMENTS)
        for half in (0, 1):
            keys.append(F.lit((s * 2 + half) << 24).cast("long")
                        + F.shiftleft(bits(WIDTH * s, WIDTH), 8) + bits(following + 8 * half, 8))
    return F.array(*keys)


def _links_through_midpoints(values: DataFrame) -> DataFrame:
    """Links within 3 bits by meeting in the middle, in proportion to the number of values.

    Two values are within three bits if flipping at most one bit of the one and at
    most two of the other gives the same number. Everything that meets a value at
    such a midpoint is within reach of it.
    """
    flips = [0] + [1 << i for i in range(64)] + [(1 << i) | (1 << j) for i in range(64) for j in range(i)]
    signed = [f - 2**64 if f >= 2**63 else f for f in flips]
    masks = F.from_json(F.lit(str(signed)), "array<long>")
    reached = values.select("value", F.explode(masks).alias("flip")).select(
        "value", F.col("value").bitwiseXOR(F.col("flip")).alias("mid"),
        (F.bit_count("flip") <= 1).alias("near"))
    centres = reached.where("near").groupBy("mid").agg(F.min("value").alias("centre"))
    return (reached.join(centres, "mid").where("value != centre")
            .select(F.col("value").alias("a"), F.col("centre").alias("b")).distinct())


def near_links(values: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) that connect all of ``values`` (one column ``value``, distinct) within 3 bits of each other.

    Not every close pair is returned, but the connected components are exactly
    those of all close pairs. Groups above ``group_limit`` are linked by
    :func:`_links_through_midpoints`, so nothing is skipped.
    """
    keyed = values.select("value", F.explode(_keys(F.col("value"))).alias("key"))
    large = stored(keyed.groupBy("key").count().where(F.col("count") > group_limit).select("key"), "large-groups")
    groups = (keyed.join(large, "key", "left_anti").groupBy("key")
              .agg(F.collect_list("value").alias("members")).where(F.size("members") > 1))
    links = groups.mapInPandas(_link_groups, "a long, b long")
    if large.isEmpty():
        return links
    return links.union(_links_through_midpoints(keyed.join(large, "key", "left_semi").select("value").distinct()))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Fingerprint every text and name the group of near-duplicates it belongs to.

    Returns one row per input row: ``row_doc`` (the id), ``row_text`` (hash of the
    text), ``value`` (the fingerprint as a signed long) and ``component`` (the
    smallest id reachable through fingerprints that differ in 3 bits or fewer, its
    own included). Null and wordless texts have fingerprint 0 and link like any
    other. Rows without an id are linked too but never name a group; ``component``
    is null where no row of the group has an id.
    """
    prints = stored(docs.select(F.col(id_col).alias("row_doc"), text_hash(F.col(text_col)).alias("row_text"),
                                fingerprint(F.col(text_col), words).alias("value")), "fingerprints")
    nodes = stored(prints.groupBy("value").agg(F.min("row_doc").alias("first_doc")), "distinct-fingerprints")
    roots = connected_components(near_links(nodes.select("value"), group_limit))
    labelled = (nodes.join(roots.withColumnRenamed("node", "value"), "value", "left")
                .select("value", "first_doc", F.coalesce("root", "value").alias("root")))
    first = labelled.groupBy("root").agg(F.min("first_doc").alias("component"))
    named = stored(labelled.join(first, "root").select("value", "component"), "named-fingerprints")
    return prints.join(named, "value").select("row_doc", "row_text", "value", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """Keep one document of each group, the one with the smallest id; columns stay as they are.

    Repeated rows of that document are reduced to one. A row without an id stays
    only if its whole group has none, one for each fingerprint.
    """
    found = near_duplicates(docs, id_col, text_col, words)
    kept = found.where(F.col("row_doc").eqNullSafe(F.col("component")))
    kept = (kept.groupBy("row_doc", F.when(F.col("row_doc").isNull(), F.col("value")))
            .agg(F.min("row_text").alias("row_text")).select("row_doc", "row_text"))
    rows = packed(docs, id_col, text_col)
    rows = rows.join(kept, same_row(rows, kept), "left_semi")
    return rows.dropDuplicates(["row_doc", "row_text"]).select("row.*")
