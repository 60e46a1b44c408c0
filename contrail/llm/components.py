"""Connected components of a table of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """Each ``node`` of the links (``a``, ``b``) with the smallest node it is connected to, ``component``.

    In every round each node merges into the first of its neighbours and itself, in the order of
    their hashes, and only links between different merged nodes go on. A star is done after one
    round, and a chain about halves, so all rounds together cost little more than the first. What
    merged into what is then followed over all rounds. The links left are written to the shared
    checkpoint folder after each round. Links with a NULL end are left out.
    """
    def ordered(a: str, b: str) -> list:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    left = freeze(links.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(*ordered("a", "b")).distinct())
    of_nodes = None
    while of_nodes is None or not left.isEmpty():
        near = left.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
        merged = near.groupBy(F.col("l.a").alias("node")).agg(F.min(F.struct(F.xxhash64("l.b").alias("at"), F.col("l.b").alias("into"))).alias("n"))
        merged = merged.select("node", F.least("n", F.struct(F.xxhash64("node").alias("at"), F.col("node").alias("into")))["into"].alias("into"))
        if of_nodes is None:
            of_nodes = merged
        else:
            further = merged.select(F.col("node").alias("into"), F.col("into").alias("end"))
            of_nodes = of_nodes.join(further, "into", "left").select("node", F.coalesce("end", "into").alias("into"))
        ends = left.join(merged.withColumnRenamed("node", "a"), "a").select("b", F.col("into").alias("from")).join(
            merged.withColumnRenamed("node", "b"), "b").where(F.col("from") != F.col("into"))
        left = freeze(ends.select(*ordered("from", "into")).distinct())
    of_nodes = freeze(of_nodes)
    least = of_nodes.groupBy("into").agg(F.min("node").alias("component"))
    return freeze(of_nodes.join(least, "into").select("node", "component"))
