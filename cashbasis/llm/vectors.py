"""Preparing vector tables for search: valid rows, repeated vectors and query blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def first_of_each_id(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) with one row for each id: repeated ids keep their least vector."""
    return vectors.filter("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_copies(vectors: DataFrame, k: int) -> DataFrame:
    """The rows that can be among a query's ``k`` best when ties go to the least id.

    Rows with the same vector score the same, so only the ``k`` + 1 least ids
    of each vector can be (one may be the query itself).  Spark applies the
    limit before the shuffle, so a vector with very many copies costs little.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    return vectors.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")


def best(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest scores with their rank from 1, ties to the least vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def matrix(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    width = width or max(map(len, vectors), default=1)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows
