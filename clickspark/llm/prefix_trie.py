"""The trie of all beginnings that conversations share.

Each turn becomes a number, each conversation a sequence of numbers, and equal sequences
one row. Spark deals the sequences to ranges in their order, so that those with a common
beginning lie together. A task pads its range to matrices of turn numbers, sorts their
rows, and marks where a row departs from the one before; from there on it begins new
nodes at every depth. Sums over the stretches between marks give the nodes.

Only beginnings of a range's first and last sequence can go on in other ranges. Their
nodes stay open: ranges report shares of them, which are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickspark.llm.tables import broadcast_if_small, stored

#: Columns of a padded matrix; longer conversations go on in further ones, which hold only their rows.
WIDTH = 32
PAD = NO_ID = np.iinfo(np.int64).min
NOBODY = hashlib.sha256().hexdigest()
SEQUENCE = "turns array<long>, sizes array<int>, least long, members long, ends string"
PART = ("key string, parent_key string, depth long, least long, parent long, members long, children long, leaves long, saved long, "
        "size long, ends string, range long, is_first boolean, is_last boolean")


def turn_sequences(turns: DataFrame, ids: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Distinct conversations: numbers and sizes of their turns, smallest id, how many there are, and a hash of their ids.

    The ids of equal conversations are joined in order, first in stretches of 4096 numbers, so
    that a conversation with very many copies is neither sorted nor held in one piece.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), F.shiftright(F.xxhash64(role, text), 1).alias("number"), F.char_length(text).alias("size"))
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id")
    one = ids.select(number, F.lit(None).cast("struct<turn:long,number:long,size:int>").alias("turn"))
    every = turns.select(number, turn.cast("struct<turn:long,number:long,size:int>").alias("turn")).union(one)
    whole = every.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = whole.select("id", F.col("turns.number").alias("turns"), F.col("turns.size").alias("sizes"))
    near = whole.groupBy("turns", "sizes", F.shiftright("id", 12).alias("stretch")).agg(F.sort_array(F.collect_list("id")).alias("ids"))
    near = near.select("turns", "sizes", "stretch", F.xxhash64("turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b"),
                       F.array_join("ids", ",").alias("ids"), F.col("ids")[0].alias("least"), F.size("ids").cast("long").alias("members"))

    def with_hash(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest, row = None, None, None
        for batch in batches:
            done = []
            for part in batch.itertuples():
                if (part.a, part.b) != key:
                    if row:
                        done.append((*row, digest.hexdigest()))
                    key, digest, row = (part.a, part.b), hashlib.sha256(part.ids.encode()), [part.turns, part.sizes, part.least, part.members]
                else:
                    digest.update(f",{part.ids}".encode())
                    row[3] += part.members
            yield pd.DataFrame(done, columns=["turns", "sizes", "least", "members", "ends"])
        if row:
            yield pd.DataFrame([(*row, digest.hexdigest())], columns=["turns", "sizes", "least", "members", "ends"])
    return near.repartition("a", "b").sortWithinPartitions("a", "b", "stretch").mapInPandas(with_hash, SEQUENCE)


class _Range:
    """Sorted sequences of one range, as padded matrices of ``WIDTH`` turns."""

    def __init__(self, rows: pd.DataFrame):
        self.lengths = rows["turns"].map(len).to_numpy(dtype=np.int64)
        self.flat = {c: np.concatenate([*rows[c], [0]]).astype(np.int64) for c in ("turns", "sizes")}
        self.begin = np.cumsum(self.lengths) - self.lengths
        order = self._sorted()
        self.lengths, self.begin = self.lengths[order], self.begin[order]
        self.least, self.members = (rows[c].to_numpy(dtype=np.int64)[order] for c in ("least", "members"))
        self.ends = rows["ends"].to_numpy(dtype=object)[order]

    def matrix(self, rows: np.ndarray, block: int) -> np.ndarray:
        at = np.arange(block * WIDTH, (block + 1) * WIDTH)
        held = at < self.lengths[rows, None]
        return np.where(held, self.flat["turns"][np.where(held, self.begin[rows, None] + at, 0)], PAD)

    def blocks(self) -> range:
        return range(-(-int(self.lengths.max()) // WIDTH))

    def _sorted(self) -> np.ndarray:
        rank = np.full(len(self.lengths), -1)  # by what follows the matrix at hand
        for block in reversed(self.blocks()):
            rows = np.flatnonzero(self.lengths > block * WIDTH)
            order = rows[np.lexsort((rank[rows], *self.matrix(rows, block).T[::-1]))]
            rank[order] = np.arange(len(order))
        return np.argsort(rank, kind="stable")

    def starts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each matrix: its number, its rows, and where (row, column) a node begins."""
        departed = np.ones(len(self.lengths), dtype=bool)
        departed[1:] = False
        for block in self.blocks():
            rows = np.flatnonzero(self.lengths > block * WIDTH)
            numbers = self.matrix(rows, block)
            changed = np.ones(numbers.shape, dtype=bool)
            changed[1:] = numbers[1:] != numbers[:-1]
            # A row whose predecessor has already ended or differed begins nodes from the first column on.
            changed[:, 0] |= departed[rows] | (np.diff(rows, prepend=-2) != 1)
            changed = np.logical_or.accumulate(changed, axis=1)
            departed[rows] = changed[:, -1]
            yield block, rows, changed

    def keys(self, row: int) -> list[str]:
        """A name for each beginning of a sequence, the empty one first."""
        digest = xxhash.xxh3_128()
        names = [digest.hexdigest()]
        for number in self.flat["turns"][self.begin[row]:self.begin[row] + self.lengths[row]]:
            digest.update(number.tobytes())
            names.append(digest.hexdigest())
        return names


def _depths(part: _Range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each depth, deepest first: the rows that reach it, and where among them a node begins."""
    for block, rows, changed in reversed(list(part.starts())):
        for column in reversed(range(WIDTH)):
            there = part.lengths[rows] > block * WIDTH + column
            if there.any():
                yield block * WIDTH + column + 1, rows[there], np.flatnonzero(changed[there, column])
    yield 0, np.arange(len(part.lengths)), np.zeros(1, dtype=np.int64)


def _nodes_of_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Finished nodes of a range (without ``key``), and its share of the open ones."""
    batches = list(batches)
    if not batches:
        return
    part = _Range(pd.concat(batches, ignore_index=True))
    end = len(part.lengths) - 1
    first, last = part.keys(0), part.keys(end)
    # What the finished nodes that begin in a row, at this depth or below, add to the nodes above them.
    saved, leaves, begun = (np.zeros(end + 1, dtype=np.int64) for _ in range(3))
    done, size, below = [], 0, None
    for depth, rows, at in _depths(part):
        heads = rows[at]
        members, children = np.add.reduceat(part.members[rows], at), np.add.reduceat(begun[rows], at)
        is_first, is_last = heads == 0, np.zeros(len(heads), dtype=bool)
        is_last[-1] = rows[-1] == end
        finished = ~(is_first | is_last)
        text = part.flat["sizes"][part.begin[heads] + depth - 1] if depth else np.zeros(1, dtype=np.int64)
        own_leaf, own_saved = finished * (children == 0), finished * (members - 1) * text
        key = np.full(len(heads), None)
        key[is_first] = first[depth] if depth < len(first) else None
        key[is_last] = last[depth] if depth < len(last) else None
        nodes = {"key": key, "depth": np.full(len(heads), depth), "least": np.minimum.reduceat(part.least[rows], at), "members": members,
                 "children": children, "leaves": np.add.reduceat(leaves[rows], at) + own_leaf,
                 "saved": np.add.reduceat(saved[rows], at) + own_saved, "size": text,
                 "ends": np.where(part.lengths[heads] == depth, part.ends[heads], NOBODY), "is_first": is_first, "is_last": is_last}
        if below:
            begun[below_heads] = 0
            above = np.searchsorted(heads, below_heads, side="right") - 1
            done.append(below | {"parent": nodes["least"][above], "parent_open": ~finished[above], "parent_key": key[above]})
            size += len(above)
            if size > 100_000:
                yield _as_parts(done)
                done, size = [], 0
        leaves[heads] += own_leaf
        saved[heads] += own_saved
        begun[heads] = finished
        below, below_heads = nodes, heads
    done.append(below | {"parent": below["least"], "parent_open": np.ones(1, dtype=bool), "parent_key": np.full(1, None)})
    yield _as_parts(done)


def _as_parts(nodes: list[dict]) -> pd.DataFrame:
    columns = {c: np.concatenate([n[c] for n in nodes]) for c in nodes[0]}
    columns["parent"] = pd.arrays.IntegerArray(columns["parent"], columns.pop("parent_open"))
    columns["range"] = TaskContext.get().partitionId()
    return pd.DataFrame(columns)[[c.split()[0] for c in PART.split(", ")]]


def _joined_ranges(parts: DataFrame) -> DataFrame:
    """The open nodes, whole. Their number grows with ranges and turns of a conversation, not with conversations.

    A node's own figures are known once its shares are added up. They count for all nodes above
    it, and are added to those in one range that both have a share in (``home``).
    """
    nodes = parts.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("least").alias("least"), F.sum("members").alias("members"),
        F.sum("children").alias("finished"), F.max("size").alias("size"), F.min("range").alias("home"),
        F.coalesce(F.max(F.when(F.col("ends") != NOBODY, F.col("ends"))), F.lit(NOBODY)).alias("ends"))
    children = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("open_children"))
    nodes = nodes.join(children, "key", "left").withColumn("children", F.col("finished") + F.coalesce("open_children", F.lit(0)))
    nodes = stored(nodes.withColumns({"own_leaf": (F.col("children") == 0).cast("long"), "own_saved": (F.col("members") - 1) * F.col("size")}), "open-nodes")
    deeper = Window.partitionBy("range").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.select("key", "range", "is_first", "is_last", "leaves", "saved").join(nodes.select("key", "depth", "home", "own_leaf", "own_saved"), "key")

    def with_deeper(share: str, own: str):
        counted = F.when(F.col("home") == F.col("range"), F.col(own))
        on_last = F.coalesce(F.sum(F.when(F.col("is_last"), counted)).over(deeper), F.lit(0))
        on_first = F.coalesce(F.sum(F.when(~F.col("is_last"), counted)).over(deeper), F.lit(0))
        return F.col(share) + F.when(F.col("is_last"), on_last).otherwise(0) + F.when(F.col("is_first"), on_first).otherwise(0)
    below = (placed.select("key", with_deeper("leaves", "own_leaf").alias("leaves"), with_deeper("saved", "own_saved").alias("saved"))
             .groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
    return nodes.join(below, "key").select("key", "parent_key", "depth", "least", "members", "children", (F.col("leaves") + F.col("own_leaf")).alias("leaves"),
                                           (F.col("saved") + F.col("own_saved")).alias("saved"), "ends")


def prefix_trie(turns: DataFrame, ids: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one (depth 0) down.

    ``turns`` has a row per turn, ``ids`` a row per conversation, also for those without
    turns. Returns ``conv_id`` (the smallest id that begins so), ``depth`` (turns),
    ``parent_conv_id`` (the parent's ``conv_id``), ``n_convs`` (conversations that begin
    so), ``n_children``, ``n_leaves`` (nodes without children from here down), ``saved_chars``
    (characters that need no second processing if each node is processed once, from here
    down) and ``ends_sha256`` (hash of the ids, in order and joined by commas, of the
    conversations that are no longer than this).

    Ids are integers; rows without one form a conversation whose id counts as -2^63. Null roles and
    texts are empty. Turns follow ``turn_col``, null first; equal turn numbers are ordered
    by content. Texts may be of any length; the turns of a conversation, at 12 bytes each,
    must fit into a task. Without conversations there are no nodes.
    """
    sequences = stored(turn_sequences(turns, ids, id_col, turn_col, role_col, text_col), "turn-sequences")
    ranges = sequences.repartitionByRange("turns").mapInPandas(_nodes_of_range, PART)
    parts = stored(ranges, "trie-parts")
    whole = stored(_joined_ranges(parts.where("key IS NOT NULL")), "joined-nodes")
    above = broadcast_if_small(whole.select(F.col("key").alias("parent_key"), F.col("least").alias("open_parent")))
    columns = ["parent_key", "depth", "least", "parent", "members", "children", "leaves", "saved", "ends"]
    nodes = parts.where("key IS NULL").select(*columns).union(whole.withColumn("parent", F.lit(None).cast("long")).select(*columns))
    return nodes.join(above, "parent_key", "left").select(
        F.nullif("least", F.lit(NO_ID)).alias("conv_id"), "depth", F.nullif(F.coalesce("parent", "open_parent"), F.lit(NO_ID)).alias("parent_conv_id"), F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_chars"), F.col("ends").alias("ends_sha256"))
