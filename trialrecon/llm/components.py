"""Connected components of a table of links, in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it reaches) for links between columns ``a`` and ``b``.

    Every step takes the smallest label among a node's neighbours and then that
    label's own label, so long chains shrink fast. Each step is written under
    ``folder``, which cuts the lineage. Self links are fine; no links, no rows.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component"))
    step = 0
    while True:
        path = f"{folder}/labels-{step}"
        labels.write.parquet(path)
        labels = spark.read.parquet(path)
        near = links.join(labels.select(F.col("node").alias("b"), "component"), "b")
        best = near.groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        moved = labels.join(best, "node").select("node", "component", F.least("component", "near").alias("near"))
        if not moved.where("near < component").limit(1).count():
            return labels
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        labels = moved.join(jump, "near").select("node", F.least("near", "far").alias("component"))
        step += 1
