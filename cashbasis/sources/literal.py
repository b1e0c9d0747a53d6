"""Small tables of known rows, built on the JVM side.

``spark.createDataFrame`` over Python rows runs Python workers whenever the
table is read.  Control rows (run markers, status changes, a job's fiscal
years) are few, so they are given to Spark as literals instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_table(spark: SparkSession, rows: Sequence, schema: T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` (tuples or Rows in schema order) with ``schema``."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
