"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id that links reach) for every end of ``links`` (a, b).

    Each round merges every node into its smallest neighbour and relabels the
    links, until none is left.  Rounds are written to shared storage.
    """
    links = links.where("a <> b")
    links = materialize(links.union(links.select(F.col("b"), F.col("a"))).distinct())
    labels = None
    while not links.isEmpty():
        merged = materialize(links.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("into")))
        if labels is None:
            labels = merged.withColumnRenamed("into", "component")
        else:
            step = merged.select(F.col("id").alias("component"), "into")
            labels = materialize(labels.join(step, "component", "left").select("id", F.coalesce("into", "component").alias("component")))
        ends = merged.select(F.col("id").alias("b"), F.col("into").alias("to"))
        half = links.join(ends.withColumnRenamed("b", "a"), "a").select(F.col("to").alias("a"), "b")
        links = materialize(half.join(ends, "b").select("a", F.col("to").alias("b")).where("a <> b").distinct())
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels
