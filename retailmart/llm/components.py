"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.ids import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of an edge ``a``, ``b``.

    Every node's neighbours are linked to the smallest of them, first the larger
    neighbours, then the smaller ones, until nothing changes. The number of rounds
    grows with the logarithm of the size; each keeps at most one edge per node and
    neighbour, and is written before the next reads it.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "links")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def star(links: DataFrame, larger: bool) -> DataFrame:
        """Link each node's larger (or not larger) neighbours to its smallest one."""
        both = links.union(links.select("b", "a")) if larger else links
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("n"), F.least("a", "low").alias("low"))
        joined = both.join(least, F.col("a") == F.col("n"))
        if larger:
            out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
                least.select("n", "low")
            )
        return out.where("a > b").distinct()

    # Every edge points from its larger end to its smaller one.
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        links = stored(star(star(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
