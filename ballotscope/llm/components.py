"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotscope.sources.storage import snapshot


def _lowest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of each ``u``, itself included."""
    return edges.groupBy(F.col("u").alias("hub")).agg(F.min("v").alias("low")).withColumn("low", F.least("hub", "low"))


def _relink(edges: DataFrame, condition: str) -> DataFrame:
    """Move the ``v`` of each edge that meets ``condition`` to its ``u``'s smallest neighbour."""
    joined = edges.join(_lowest(edges), F.col("u") == F.col("hub"))
    return joined.where(condition).select(F.col("v").alias("u"), F.col("low").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (a, b) but the roots themselves.

    The root is the smallest node of the component. Each round links the larger
    neighbours of every node, then the smaller ones, to its smallest neighbour;
    after a number of rounds that grows with the logarithm of the longest path,
    every component is a star. Both steps aggregate before they shuffle, so a
    node with very many neighbours is no burden to one task. Rounds are cut
    with checkpoints.
    """
    links = snapshot(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        measure = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if measure == state or measure[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = measure
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _relink(both, "v > u").where("u != v").distinct()
        small = _relink(large, "v != low").unionByName(_lowest(large).select(F.col("hub").alias("u"), F.col("low").alias("v")))
        links = snapshot(small.where("u != v").distinct())
