"""Nearest neighbours from robust-pruned directed graphs, one for each shard of the vectors.

A shard's graph grows in batches: a greedy beam search through what is there
proposes neighbours for the new vectors, and pruning with a relaxed distance keeps
an edge only if no kept neighbour is much closer to its end. A query runs the same
beam search in every shard, and the best of all shards are its neighbours. Equal
vectors are one node, so copies cannot fill a beam.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.llm.tables import stored

#: Distinct vectors in a shard (on average), and queries searched together.
SHARD_VECTORS, QUERY_BLOCK = 4096, 4096
DEGREE, RELAXED, BUILD_BEAM, BEAM, ENTRIES = 28, 1.2, 48, 96, 16


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``a`` to its own several vectors in ``b``."""
    difference = b - a[:, None, :]
    return np.einsum("qnd,qnd->qn", difference, difference)


def beam_search(vectors: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes that a greedy search finds for each query: positions (-1: none) and squared distances, sorted."""
    rows = np.arange(len(queries))
    found = np.full((len(queries), width + edges.shape[1]), -1)
    distance = np.full(found.shape, np.inf, dtype=vectors.dtype)
    opened = np.zeros(found.shape, dtype=bool)
    first = entries[:width]
    found[:, :len(first)] = first
    distance[:, :len(first)] = _squared(queries, np.broadcast_to(vectors[first], (len(queries), *vectors[first].shape)))
    active = rows
    while len(active):
        order = np.argsort(distance[active], axis=1, kind="stable")
        for table in (found, distance, opened):
            table[active] = np.take_along_axis(table[active], order, axis=1)
        found[active, width:], distance[active, width:], opened[active, width:] = -1, np.inf, False
        closed = ~opened[active, :width] & (found[active, :width] >= 0)
        active = active[closed.any(axis=1)]
        if not len(active):
            break
        at = closed[closed.any(axis=1)].argmax(axis=1)
        opened[active, at] = True
        near = edges[found[active, at]]
        known = (near[:, :, None] == found[active, None, :width]).any(axis=2) | (near < 0)
        found[active, width:] = np.where(known, -1, near)
        distance[active, width:] = np.where(known, np.inf, _squared(queries[active], vectors[near]))
    return found[:, :width], distance[:, :width]


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Choose up to ``degree`` diverse neighbours for each node: the nearest first, then none that a chosen one covers."""
    distance = np.where((candidates < 0) | (candidates == nodes[:, None]), np.inf, _squared(vectors[nodes], vectors[candidates]))
    order = np.argsort(distance, axis=1, kind="stable")
    candidates, distance = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(distance, order, axis=1)
    places, rows = vectors[candidates], np.arange(len(nodes))
    chosen = np.full((len(nodes), degree), -1)
    for k in range(degree):
        alive = np.isfinite(distance)
        if not alive.any():
            break
        at = alive.argmax(axis=1)
        some = alive[rows, at]
        chosen[some, k] = candidates[rows, at][some]
        covered = RELAXED**2 * _squared(places[rows, at], places) <= distance
        distance = np.where(covered | ~alive, np.inf, distance)
        distance[rows, at] = np.inf
    return chosen


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Out-edges of every vector (-1: none). Vectors join in the given order, each batch at most as large as what is there."""
    n = len(vectors)
    edges = np.full((n, DEGREE), -1)
    done = min(n, ENTRIES)
    edges[:done] = robust_prune(vectors, np.arange(done), np.tile(np.arange(done), (done, 1)))
    while done < n:
        new = np.arange(done, min(n, 2 * done, done + 1024))
        near, _ = beam_search(vectors, edges, np.arange(min(done, ENTRIES)), vectors[new], BUILD_BEAM)
        edges[new] = robust_prune(vectors, new, near)
        # Reverse edges: every chosen neighbour weighs its nearest new admirers against the edges it has.
        ends, starts = edges[new].ravel(), np.repeat(new, DEGREE)
        starts, ends = starts[ends >= 0], ends[ends >= 0]
        length = ((vectors[starts] - vectors[ends]) ** 2).sum(axis=1)
        order = np.lexsort((length, ends))
        starts, ends = starts[order], ends[order]
        targets, first = np.unique(ends, return_index=True)
        rank = np.arange(len(ends)) - np.repeat(first, np.diff([*first, len(ends)]))
        fits = rank < DEGREE
        admirers = np.full((len(targets), DEGREE), -1)
        admirers[np.searchsorted(targets, ends[fits]), rank[fits]] = starts[fits]
        edges[targets] = robust_prune(vectors, targets, np.concatenate([edges[targets], admirers], axis=1))
        done = new[-1] + 1
    return edges


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not all zero, and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, keep_ids: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """A stored table of graph nodes: ``shard``, ``dimension``, ``position``, ``vector``, ``edges`` and ``ids``.

    Every usable vector is indexed. ``ids`` are the smallest ``keep_ids`` ids with
    that vector, which is all that a search for fewer neighbours can return.
    """
    rows = (vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .withColumn("node", F.xxhash64("vector")).dropDuplicates(["id", "node"]))
    smallest = Window.partitionBy("node").orderBy("id")
    nodes = stored(rows.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= keep_ids)
                   .groupBy("node").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_list("id")).alias("ids")), "distinct-vectors")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))

    def graph(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node", ignore_index=True)
        edges = build_graph(_matrix(shard["vector"]))
        return shard.drop(columns="node").assign(position=np.arange(len(shard), dtype=np.int32), edges=list(edges.astype(np.int32)))
    placed = nodes.select(F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"), F.size("vector").alias("dimension"), "*")
    return stored(placed.groupBy("shard", "dimension").applyInPandas(
        graph, "shard int, dimension int, vector array<double>, ids array<long>, position int, edges array<int>"), "vector-index")


def search(index: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest indexed vectors of every query, its own id aside.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (Euclidean distance
    on the vectors as given); ties go to the smaller id. Unusable queries have no rows.
    Queries of another length than all indexed vectors have none either.
    """
    asked = stored(queries.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
                   .select(F.col(id_col).alias("query_id"), F.col(vector_col).cast("array<double>").alias("vector"))
                   .withColumn("query", F.xxhash64("vector")).dropDuplicates(["query_id", "query"]), "queries")
    distinct = asked.groupBy("query").agg(F.first("vector").alias("vector"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    # New names, since both sides of the grouping below come from the index.
    shards = index.select(F.col("shard").alias("to_shard"), F.col("dimension").alias("to_dimension")).distinct()
    sent = (distinct.withColumn("to_block", F.pmod("query", F.lit(blocks)).cast("int"))
            .join(shards, F.size("vector") == F.col("to_dimension")))
    nodes = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def nearest(graph: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or wanted.empty:
            return pd.DataFrame({"query": [], "ids": [], "score": []})
        graph = graph.sort_values("position", ignore_index=True)
        vectors = _matrix(graph["vector"])
        edges, parts = np.stack(graph["edges"].to_list()), []
        for start in range(0, len(wanted), 512):
            some = wanted.iloc[start:start + 512]
            found, distance = beam_search(vectors, edges, np.arange(min(len(graph), ENTRIES)), _matrix(some["vector"]), max(BEAM, k + 1))
            found, distance = found[:, :k + 1], distance[:, :k + 1]
            there = found >= 0
            parts.append(pd.DataFrame({"query": np.repeat(some["query"].to_numpy(), there.sum(axis=1)),
                                       "ids": graph["ids"].to_numpy()[found[there]], "score": np.sqrt(distance[there])}))
        return pd.concat(parts)
    hits = nodes.groupBy("shard", "dimension", "block").cogroup(sent.groupBy("to_shard", "to_dimension", "to_block")).applyInPandas(
        nearest, "query long, ids array<long>, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.select("query_id", "query").join(hits, "query").select("query_id", "score", F.explode("ids").alias("vec_id"))
            .where("vec_id != query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
