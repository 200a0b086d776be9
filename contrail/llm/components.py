"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), both bigint.

    Each pass lets every node join its smallest neighbour and keeps only the links between
    the joined groups, written as a table. Links shrink by a constant factor, so the passes
    grow with the logarithm of the graph. Nothing but a row count reaches the driver.
    """
    steps = []
    links = links.select("a", "b").where("a != b").distinct()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")), "parents")
        if parents.isEmpty():
            break
        steps.append(parents)
        of = lambda end: parents.select(F.col("a").alias(end), F.col("parent").alias(f"{end}_parent"))
        moved = links.join(of("a"), "a").join(of("b"), "b")
        links = materialize(moved.select(F.col("a_parent").alias("a"), F.col("b_parent").alias("b")).where("a != b").distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop().toDF("node", "component")
    while steps:
        above = found.select(F.col("node").alias("parent"), "component")
        below = steps.pop().join(above, "parent", "left")
        found = below.select(F.col("a").alias("node"), F.coalesce("component", "parent").alias("component"))
    return materialize(found, "components")
