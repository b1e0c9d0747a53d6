"""Exact search for the largest inner products, with pruning by vector length.

Candidates are dealt into slabs of similar length, longest first, and every
block of queries meets every slab.  Within a slab, chunks are processed by
descending length.  A query's k-th best score so far is its bar: a chunk is
skipped when even |query| times its greatest length stays below.  What is left
is tested on the leading components after an SVD rotation, where most of the
inner product lies; the rest is bounded by Cauchy-Schwarz.  Only vectors that
could still pass get an exact score, so results equal those of a full scan.

Defined cases: null vectors and those with null or non-finite components take
no part; rows that repeat an id count once; a shorter vector is filled up with
zeros; with fewer than k candidates all are returned; an empty table gives an
empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbasis.llm.tables import hash_share
from cashbasis.llm.vectors import best, first_of_each_id, matrix, nearest_copies, usable
from cashbasis.sources.checkpoint import materialize

#: Candidates of a slab and queries of a block: what one task holds.
SLAB, QUERIES = 8192, 1024
#: Candidates scored at a time.
CHUNK = 512
#: Vectors that the rotation is fitted on; any rotation gives exact results.
ROTATION_SAMPLE = 5_000


def fit_rotation(vectors: np.ndarray) -> np.ndarray:
    """An orthogonal matrix that moves most of the vectors' length into the first components."""
    return np.linalg.svd(vectors.T @ vectors)[0]


def search_slab(
    queries: np.ndarray, query_ids: np.ndarray, slab: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, slab row, score) of every pair that can be among the query's ``k`` best of the slab."""
    lengths = np.linalg.norm(slab, axis=1)
    order = np.argsort(-lengths, kind="stable")
    slab, ids, lengths = slab[order], ids[order], lengths[order]
    leading = max(1, slab.shape[1] // 4)
    turned_queries, turned = queries @ rotation, slab @ rotation
    query_rest = np.linalg.norm(turned_queries[:, leading:], axis=1)
    rest = np.linalg.norm(turned[:, leading:], axis=1)
    query_lengths = np.linalg.norm(queries, axis=1)
    slack = 1e-9 * (1 + query_lengths * lengths.max(initial=0.0))  # for rounding in the bounds
    top = np.full((len(queries), k), -np.inf)
    pairs = []
    for start in range(0, len(slab), CHUNK):
        part = slice(start, start + CHUNK)
        open_ = np.flatnonzero(query_lengths * lengths[start] + slack >= top[:, 0])
        if not len(open_):
            break  # every later vector is shorter still
        bound = turned_queries[open_, :leading] @ turned[part, :leading].T + np.outer(query_rest[open_], rest[part])
        possible = bound + slack[open_, None] >= top[open_, :1]
        rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
        if not len(rows):
            continue
        rows = open_[rows]
        scores = queries[rows] @ slab[part][columns].T
        scores[query_ids[rows, None] == ids[part][columns]] = -np.inf
        top[rows] = np.partition(np.hstack([top[rows], scores]), -k, axis=1)[:, -k:]
        top[rows] = np.sort(top[rows], axis=1)
        row, column = np.nonzero((scores >= top[rows, :1]) & (scores > -np.inf))
        pairs.append((rows[row], order[start + columns[column]], scores[row, column]))
    if not pairs:
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    row, column, score = map(np.concatenate, zip(*pairs))
    keep = score >= top[row, 0]
    return row[keep], column[keep], score[keep]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each row of ``vectors`` (vec_id, vector) that ``is_query`` selects, its ``k`` best other rows.

    Returns query_id, rank, vec_id and score.
    """
    vectors = materialize(
        first_of_each_id(vectors.filter(usable(F.col("vector"))).select("vec_id", F.col("vector").cast("array<double>"))),
        "vectors",
    )
    count, queries, width = vectors.agg(
        F.count(F.lit(1)), F.count_if(is_query), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    drawn = vectors.filter(hash_share(F.col("vec_id")) < ROTATION_SAMPLE / max(1, count)).select("vector")
    rotation = fit_rotation(matrix(drawn.toPandas()["vector"], width))

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    slabs = (
        nearest_copies(vectors, k)
        .withColumn("length", length)
        .repartitionByRange(max(1, math.ceil(count / SLAB)), F.desc("length"), "vec_id")
        .select(F.spark_partition_id().alias("slab"), "vec_id", "vector")
    )
    slabs = materialize(slabs, "slabs")
    last = slabs.agg(F.coalesce(F.max("slab"), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(queries / QUERIES))
    asked = vectors.filter(is_query).select(
        F.explode(F.sequence(F.lit(0), F.lit(last))).alias("slab"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        "vec_id",
        "vector",
    )
    offered = slabs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        query_ids, ids = asked["vec_id"].to_numpy(), offered["vec_id"].to_numpy()
        row, column, score = search_slab(
            matrix(asked["vector"], width), query_ids, matrix(offered["vector"], width), ids, rotation, k
        )
        found = pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[column], "score": score})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    found = (
        asked.groupBy("slab", "block")
        .cogroup(offered.groupBy("slab", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    return best(found, k)
