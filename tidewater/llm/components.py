"""Connected components of a graph that no single task holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storing import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of the links ``a``-``b`` the smallest node of its component, as ``root``.

    Each round ties every node's larger neighbours to its smallest one, then the smaller ones too
    (Kiveris et al.). The links end as stars around the roots, after a number of rounds that grows with
    the logarithm of the graph. Nodes without a link are not in the result.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        # Rows now point from a node to a smaller one.
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(smallest, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = stored(smaller.unionByName(smallest.withColumnRenamed("root", "b")).distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
