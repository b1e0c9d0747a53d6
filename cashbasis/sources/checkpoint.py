"""Materialising small intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashbasis.sources.store import new_run_dir


def materialize(df: DataFrame, label: str = "materialized") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    Used for results that are small but expensive or unstable to recompute:
    the calendar of a job, and journals whose numbers were drawn from a ledger
    that is about to be appended to.  The plan runs exactly once (a reliable
    RDD checkpoint would run it a second time to write it), the table
    survives the loss of the executors that computed it, and the read-back
    carries real file sizes for the planner.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
