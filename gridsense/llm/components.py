"""Connected components of a link table, without holding the graph in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsense.session import new_workspace


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Each round points every node's larger neighbours, then its smaller ones, at the smallest node
    known near it.  The links shrink to stars in a few rounds, even along chains.  Each round is a
    written table, so a lost executor repeats one round at most.
    """
    spark, folder = links.sparkSession, new_workspace(links.sparkSession, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def star(edges: DataFrame, both: bool) -> DataFrame:
        """Large star (both directions) or small star (towards smaller neighbours)."""
        around = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if both:
            around = around.union(edges.select("b", "a"))
        lowest = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        joined = around.join(lowest, "u")
        if both:
            pairs = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            pairs = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
                lowest.select(F.col("u"), F.col("m")))
        return pairs.where("a <> b").distinct()

    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "links")
    state, turn = None, 0
    while True:
        edges = written(star(star(edges, True), False), f"round-{turn}")
        summed = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summed == state:
            break
        state, turn = summed, turn + 1
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
