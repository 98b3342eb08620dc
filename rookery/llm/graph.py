"""Connected components of a large link table, by alternating star contraction.

Each round links all neighbours of a node to its smallest neighbour, first those larger
than the node, then those smaller. The links shrink to one star per component in a number
of rounds that grows with the logarithm of the component's size. Links stay distributed,
every round is written to the shared folder, and rounds go on until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.session import written


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
        F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("l")).select("l.u", "l.v")
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.filter("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
            .filter("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Takes links with a > b."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
    return moved.unionByName(smallest.withColumnRenamed("m", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a long, b long)``; a component is named
    by its smallest node. Loops and repeated links do no harm."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    links, before = written(links, "component_links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = written(_small_star(_large_star(links)), "component_links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
