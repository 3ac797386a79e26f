"""Connected groups of a graph: union-find as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.storage import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node of its group.

    Every round hangs each node's neighbours under the smallest of them, first the
    larger ones, then the smaller ones, until all links point at roots.  The number
    of rounds grows with the logarithm of the group size; a node with very many
    neighbours only needs their minimum, which is taken before rows are moved."""
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        after = stored(smaller.where("a <> b").distinct(), "links")
        if not after.join(after.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count() \
                and not after.groupBy("a").count().where("count > 1").limit(1).count():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        links = after
