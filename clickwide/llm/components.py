"""Connected components of a large graph, by smallest labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwide.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b): the smallest id it can reach.

    Each round takes over the smallest label among the neighbours, then the label of that
    label, so the rounds grow with the logarithm of the longest path. Rounds are cut off
    from their lineage by checkpoints in the cluster's shared folder.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("id"), F.least("a", "b").alias("component")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        best = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("best"))
        jump = labels.select(F.col("id").alias("best"), F.col("component").alias("next"))
        new = best.join(jump, "best", "left").select(
            "id", F.least("best", F.coalesce("next", "best")).alias("component"), "old").checkpoint()
        changed = not new.where("component <> old").isEmpty()
        labels = new.select("id", "component")
        if not changed:
            return labels
