"""Approximate nearest neighbours on robust-pruned directed graphs, one per shard.

Vectors are dealt into shards by a hash.  A shard's graph grows in batches:
a greedy beam search through the graph so far proposes neighbours for each new
vector; relaxed distance pruning drops a proposal that is much nearer to an
already kept neighbour than to the vector, so the kept edges point in diverse
directions; then the edges' other ends are offered the way back.  The graphs
are written as a table.  Queries search every shard with a beam, and a shard's
finds get exact scores before the best of all shards are taken.

Nearness is the largest inner product.  For building, each vector gets one more
component that makes all lengths equal, which turns it into plain distance.

Defined cases: null or zero vectors and those with null or non-finite
components take no part; rows that repeat an id count once; equal vectors
share a node; a shorter vector is filled up with zeros; an empty table gives an
empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbasis.llm.vectors import best, first_of_each_id, matrix, nearest_copies, usable
from cashbasis.sources.checkpoint import materialize

#: Vectors of a shard and queries of a block: what one task holds.
SHARD, QUERIES = 8192, 4096
DEGREE = 32
BEAM = 96
#: An edge is dropped if a kept neighbour is this many times nearer to its end.
RELAXED = 1.2
#: Nodes expanded in one step of a search, and searches run side by side.
STEP, BATCH = 4, 512


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The nodes nearest to each query by inner product, nearest first; -1 where fewer were reached.

    ``edges`` has each node's neighbours, -1 for none.  Every search starts at
    node 0 and always expands the nearest nodes not yet expanded.
    """
    found = [_search_batch(points, edges, queries[i : i + BATCH], beam) for i in range(0, len(queries), BATCH)]
    return np.concatenate(found) if found else np.empty((0, beam), int)


def _search_batch(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    many = len(queries)
    row = np.arange(many)[:, None]
    seen = np.full((many, len(points) + 1), -1, np.int16)  # the last column stands for "no node"
    seen[:, [0, -1]] = 0
    nodes = np.full((many, beam), -1)
    near = np.full((many, beam), -np.inf, np.float32)
    closed = np.ones((many, beam), bool)
    nodes[:, 0], near[:, 0], closed[:, 0] = 0, queries @ points[0], False
    column = np.arange(1, STEP * edges.shape[1] + 1, dtype=np.int16)
    while True:
        # The beam is sorted, so the first open places are the nearest.
        pick = np.argsort(closed, axis=1, kind="stable")[:, :STEP]
        opened = ~closed[row, pick]
        if not opened.any():
            return nodes
        closed[row, pick] = True
        ahead = np.where(opened[:, :, None], edges[nodes[row, pick]], -1).reshape(many, -1)
        new = seen[row, ahead] < 0
        ahead = np.where(new, ahead, -1)
        seen[row, ahead] = column  # a node proposed twice keeps one of its places
        new &= seen[row, ahead] == column
        score = np.einsum("qd,qnd->qn", queries, points[ahead])
        score[~new] = -np.inf
        nodes, near = np.hstack([nodes, ahead]), np.hstack([near, score])
        closed = np.hstack([closed, ~new])
        order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        nodes, near, closed = nodes[row, order], near[row, order], closed[row, order]
        nodes[near == -np.inf] = -1


def prune(points: np.ndarray, owners: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """Each owner's diverse neighbours from its proposals (-1 for none), at most DEGREE."""
    kept = np.full((len(owners), DEGREE), -1)
    for start in range(0, len(owners), BATCH):
        part = slice(start, start + BATCH)
        owner, offers = owners[part], np.sort(proposed[part], axis=1)
        row = np.arange(len(owner))[:, None]
        offers[:, 1:][offers[:, 1:] == offers[:, :-1]] = -1
        ends = points[offers]
        # Squared distances; all points have the same length.
        away = np.maximum(0, 2 * (points[0] @ points[0] - np.einsum("nd,nmd->nm", points[owner], ends)))
        away[(offers < 0) | (offers == owner[:, None])] = np.inf
        between = np.maximum(0, 2 * (points[0] @ points[0] - ends @ ends.transpose(0, 2, 1)))
        for place in range(DEGREE):
            nearest = away.argmin(axis=1)
            there = np.isfinite(away[row[:, 0], nearest])
            if not there.any():
                break
            kept[start + np.flatnonzero(there), place] = offers[row[:, 0], nearest][there]
            covered = RELAXED**2 * between[row[:, 0], nearest] <= away
            away[covered & there[:, None]] = np.inf
            away[row[:, 0], nearest] = np.inf
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """The neighbours of each point, for points of equal length in random order."""
    count = len(points)
    edges = np.full((count, DEGREE), -1)
    done = min(count, DEGREE + 1)
    first = np.arange(done)
    edges[:done] = prune(points, first, np.tile(first, (done, 1)))
    while done < count:
        new = np.arange(done, min(count, done + max(16, done // 2)))
        reached = beam_search(points[:done], edges[:done], points[new], BEAM)
        edges[new] = prune(points, new, reached)
        # The way back: every chosen neighbour is offered the new points that chose it, nearest first.
        start, end = np.repeat(new, DEGREE), edges[new].ravel()
        start, end = start[end >= 0], end[end >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", points[start], points[end]), end))
        start, end = start[order], end[order]
        targets, firsts, counts = np.unique(end, return_index=True, return_counts=True)
        place = np.arange(len(end)) - np.repeat(firsts, counts)
        offers = np.full((len(targets), 2 * DEGREE), -1)
        offers[:, :DEGREE] = edges[targets]
        near = place < DEGREE
        offers[np.repeat(np.arange(len(targets)), counts)[near], DEGREE + place[near]] = start[near]
        edges[targets] = prune(points, targets, offers)
        done = new[-1] + 1
    return edges


def build_index(vectors: DataFrame, k: int, count: int, width: int, longest: float) -> DataFrame:
    """One row per node: shard, node, vec_ids (the least of equal vectors), vector and edges."""
    nodes = (
        nearest_copies(vectors, k)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))
        .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(max(1, math.ceil(count / SHARD)))).cast("int"))
    )

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sample(frac=1.0, random_state=3)
        points = matrix(shard["vector"], width)
        missing = np.sqrt(np.maximum(0.0, longest**2 - (points**2).sum(axis=1)))
        edges = build_graph(np.column_stack([points, missing]).astype(np.float32) / np.float32(longest))
        return shard.assign(node=np.arange(len(shard)), edges=list(edges))

    schema = "vector array<double>, vec_ids array<long>, shard int, node int, edges array<int>"
    return materialize(nodes.groupBy("shard").applyInPandas(build, schema), "vector-graph")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each row of ``vectors`` (vec_id, vector) that ``is_query`` selects, about its ``k`` nearest other rows.

    Returns query_id, rank, vec_id and score, the exact inner product.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    vectors = vectors.filter(usable(F.col("vector"))).select("vec_id", F.col("vector").cast("array<double>"))
    vectors = materialize(first_of_each_id(vectors.filter(squares > 0)), "vectors")
    count, queries, width, longest = vectors.agg(
        F.count(F.lit(1)), F.count_if(is_query), F.max(F.size("vector")), F.sqrt(F.max(squares))
    ).first()
    index = build_index(vectors, k, count, width or 1, longest or 1.0)
    shards, blocks = max(1, math.ceil(count / SHARD)), max(1, math.ceil(queries / QUERIES))
    asked = vectors.filter(is_query).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        "vec_id",
        "vector",
    )
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or offered.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        offered = offered.sort_values("node")
        points, queries = matrix(offered["vector"], width), matrix(asked["vector"], width)
        edges = np.stack(offered["edges"].to_numpy())
        reached = beam_search(points.astype(np.float32), edges, queries.astype(np.float32), max(BEAM, 2 * k))
        row, place = np.nonzero(reached[:, : k + 1] >= 0)
        node = reached[row, place]
        found = pd.DataFrame(
            {
                "query_id": asked["vec_id"].to_numpy()[row],
                "vec_id": offered["vec_ids"].to_numpy()[node],
                "score": np.einsum("nd,nd->n", queries[row], points[node]),
            }
        ).explode("vec_id")
        found = found[found["vec_id"] != found["query_id"]].sort_values(["score", "vec_id"], ascending=[False, True])
        return found.groupby("query_id").head(k)

    found = (
        asked.groupBy("shard", "block")
        .cogroup(offered.groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    return best(found, k)
