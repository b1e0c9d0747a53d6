"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbasis.sources.checkpoint import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Each round takes the least label among a node's neighbours and then that
    label's own label, so the number of rounds grows with the logarithm of the
    longest path.  Labels are written after every round.
    """
    both = materialize(
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "other").distinct(), "graph-edges"
    )
    labels = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "graph-labels")
    while True:
        near = (
            both.join(labels.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("step"))
        jumped = lower.join(labels.toDF("step", "jump"), "step").select(
            "node", F.least("step", "jump").alias("label"), (F.least("step", "jump") < F.col("label")).alias("changed")
        )
        found = materialize(jumped, "graph-labels")
        labels = found.select("node", "label")
        if not found.filter("changed").limit(1).count():
            return labels.withColumnRenamed("label", "component")
