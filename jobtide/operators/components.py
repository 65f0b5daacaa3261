"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.session import require_checkpoint_dir


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node, the larger or the smaller ones, to its smallest neighbour."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    chosen = links.where("b > a" if larger else "b < a")
    tied = chosen.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        tied = tied.unionByName(smallest.where("m < a").select("a", F.col("m").alias("b")))
    return tied.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Node ``a`` and the smallest node ``b`` of its component, for every node but that one.

    ``links`` has columns ``a`` and ``b`` of an orderable type.  Neighbours are
    tied to ever smaller nodes, first the larger, then the smaller ones, until
    nothing changes; the rounds grow with the logarithm of the longest path.
    """
    require_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(_to_smallest(both, larger=True), larger=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links
        before = now
