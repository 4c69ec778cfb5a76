"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.joins import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``: the smallest id it can reach.

    Every round takes the smallest label among the neighbours and then the
    label of that label, so long chains shrink by half or more each time.
    """
    both = materialize(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    )
    labels = materialize(
        both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
        .select("id", F.least("id", "b").alias("component"))
    )
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        step = labels.join(near, "id").select(
            "id", "component", F.least("component", "near").alias("near")
        )
        jump = labels.select(F.col("id").alias("near"), F.col("component").alias("far"))
        after = materialize(
            step.join(jump, "near", "left").select(
                "id", F.least("near", "far").alias("component"),
                (F.least("near", "far") != F.col("component")).alias("changed"),
            )
        )
        labels = after.select("id", "component")
        if after.where("changed").isEmpty():
            return labels
