"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum over their hashes: equal for equal tables."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest of them: those above
    the node when links are taken ``both_ways``, else those below and itself."""
    up = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    around = up.unionAll(up.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else up
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = around.join(smallest, "a")
    found = joined.where("b > a") if both_ways else joined
    turned = found.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not both_ways:
        turned = turned.unionAll(smallest.select("a", F.col("m").alias("b")))
    return turned.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each linked node (columns ``a`` and ``b``, longs);
    the component is its smallest node, which has no row of its own.

    Each step is written to the shared folder, so no step depends on the
    executors that made an earlier one.  The number of steps grows with the
    logarithm of a component's size.
    """
    links = materialize(links.where("a <> b").select("a", "b"), "links")
    state = None
    while (now := _state(links)) != state and now[0]:
        state = now
        links = materialize(_star(_star(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
