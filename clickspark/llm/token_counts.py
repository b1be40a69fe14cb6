"""Token counts that follow edits without encoding a document again.

A document keeps a segment tree over runs of its pre-tokens (the pieces that a
byte-pair tokenizer encodes one by one). A node holds the characters and tokens below
it. An edit re-encodes the runs it touches and what is needed around them until the
old piece boundaries hold again, then updates the sums above. Runs that have grown too
long are split, and the tree is laid out anew when it has no room for them, which
encodes nothing.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import cached_property

import pandas as pd
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the tokenizer's rank file expects text to be cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RUN = 64
TREE = "struct<chars:array<int>,tokens:array<int>>"


class Tokenizer:
    """Counts tokens of pieces, and remembers recent pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def pieces(self) -> regex.Pattern:
        return regex.compile(PATTERN)

    @cached_property
    def known(self) -> dict[str, int]:
        return {}

    def count(self, piece: str) -> int:
        size = self.known.get(piece)
        if size is None:
            if len(self.known) > 400_000:
                self.known.clear()
            size = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return size


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tiktoken rank file (or ``byte_bpe_50k.tiktoken`` in a folder) and send it to the workers."""
    if os.path.isdir(path):
        path = os.path.join(path, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return spark.sparkContext.broadcast(Tokenizer({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}))


def build(tokenizer: Tokenizer, text: str) -> tuple[list[int], list[int]]:
    """Segment tree of a text: node 1 is the root, node ``i`` sums ``2i`` and ``2i + 1``, the last half are the runs."""
    pieces = tokenizer.pieces.findall(text)
    return _tree(_runs([len(p) for p in pieces], [tokenizer.count(p) for p in pieces], RUN))


def _runs(chars: list[int], tokens: list[int], size: int) -> list[tuple[int, int]]:
    """Characters and tokens of each run of ``size`` pieces."""
    return [(sum(chars[i:i + size]), sum(tokens[i:i + size])) for i in range(0, len(chars), size)]


def _tree(runs: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    size = 1 << max(0, len(runs) - 1).bit_length()
    chars, tokens = [0] * (2 * size), [0] * (2 * size)
    for i, run in enumerate(runs, size):
        chars[i], tokens[i] = run
    for i in range(size - 1, 0, -1):
        chars[i], tokens[i] = chars[2 * i] + chars[2 * i + 1], tokens[2 * i] + tokens[2 * i + 1]
    return chars, tokens


def _run_at(chars: list[int], place: int) -> tuple[int, int]:
    """The run that holds character ``place``, and where it starts."""
    node, start = 1, 0
    while 2 * node < len(chars):
        node *= 2
        if place >= start + chars[node] and chars[node + 1]:
            start += chars[node]
            node += 1
    return node, start


def edit(tokenizer: Tokenizer, text: str, chars: list[int], tokens: list[int], start: int, end: int, new: str) -> tuple[str, int]:
    """Replace ``text[start:end]`` by ``new`` and bring the tree up to date; returns the text and how many characters were encoded."""
    start = min(max(0, start), len(text))
    end = min(max(start, end), len(text))
    changed = text[:start] + new + text[end:]
    # A piece may depend on one character after it, and the piece before on where it begins.
    first, begin = _run_at(chars, max(0, start - 2))
    last, stop = first, begin + chars[first]
    at, sizes, counts = begin, [], []
    shift = len(changed) - len(text)
    for piece in tokenizer.pieces.finditer(changed, begin):
        while stop < end or stop + shift < at:
            last += 1
            stop += chars[last]
        if at == stop + shift and at >= start + len(new):
            break
        sizes.append(len(piece[0]))
        counts.append(tokenizer.count(piece[0]))
        at = piece.end()
    else:
        last = len(chars) - 1
    # A run may double before it is split, so that a split pays for many edits.
    runs = _runs(sizes, counts, RUN if len(sizes) > 2 * RUN else 2 * RUN)
    if len(runs) > last - first + 1:
        before, after = range(len(chars) // 2, first), range(last + 1, len(chars))
        kept = [[(chars[i], tokens[i]) for i in part if chars[i]] for part in (before, after)]
        chars[:], tokens[:] = _tree(kept[0] + runs + kept[1])
        return changed, at - begin
    runs += [(0, 0)] * (last - first + 1 - len(runs))
    for node, run in enumerate(runs, first):
        chars[node], tokens[node] = run
    nodes = range(first, last + 1)
    while nodes[0] > 1:
        nodes = range(nodes[0] // 2, nodes[-1] // 2 + 1)
        for i in nodes:
            chars[i], tokens[i] = chars[2 * i] + chars[2 * i + 1], tokens[2 * i] + tokens[2 * i + 1]
    return changed, at - begin


def token_trees(tokenizer: Broadcast, text: Column) -> Column:
    """Segment tree of each text, to be kept beside it; ``tokens[1]`` is the document's count. Null texts are empty ones."""
    @F.pandas_udf(TREE)
    def trees(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([build(tokenizer.value, t or "") for t in texts], columns=["chars", "tokens"])
    return trees(text)


def edited_trees(tokenizer: Broadcast, text: Column, tree: Column, edits: Column) -> Column:
    """Apply edits (array of struct ``start``, ``end``, ``new``) one after the other.

    Returns the new ``text``, its ``chars`` and ``tokens`` tree, and ``encoded``, the
    characters that had to be encoded. Places beyond the text mean its end; null
    edits change nothing.
    """
    start = F.lit(0).cast("int")
    known = F.transform(F.filter(F.coalesce(edits, F.array().cast("array<struct<start:int,end:int,new:string>>")), lambda e: e.isNotNull()),
                        lambda e: F.struct(F.coalesce(e["start"], start).alias("start"), F.coalesce(e["end"], start).alias("end"),
                                           F.coalesce(e["new"], F.lit("")).alias("new")))

    def apply(text: str | None, chars: Iterable[int], tokens: Iterable[int], edits: Iterable[dict]) -> tuple:
        text, chars, tokens, encoded = text or "", list(map(int, chars)), list(map(int, tokens)), 0
        for e in edits:
            text, more = edit(tokenizer.value, text, chars, tokens, e["start"], e["end"], e["new"])
            encoded += more
        return text, chars, tokens, encoded

    @F.pandas_udf("struct<text:string,chars:array<int>,tokens:array<int>,encoded:long>")
    def edited(texts: pd.Series, trees: pd.DataFrame, edits: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([apply(*row) for row in zip(texts, trees["chars"], trees["tokens"], edits, strict=True)],
                            columns=["text", "chars", "tokens", "encoded"])
    return edited(text, tree, known)
