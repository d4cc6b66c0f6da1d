"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for linked nodes.

    ``links`` has two columns of ids; direction, repeats and self-links don't
    matter.  Roots themselves are not listed.  Each step ties every node's
    neighbours to the smallest of them, first the larger ones and then the
    smaller ones, until all components are stars; the number of steps grows with
    the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root")
    edges, mark = _settled(edges)
    while True:
        tied, after = _settled(_tie_smaller(_tie_larger(edges)))
        if after == mark:
            return tied.distinct()
        edges, mark = tied, after


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges with their lineage cut, and a fingerprint of their content."""
    edges = edges.checkpoint()
    mark = F.sum(F.pmod(F.xxhash64("node", "root"), F.lit(1 << 31)))
    return edges, tuple(edges.agg(F.count("*"), mark).first())


def _with_least(edges: DataFrame) -> DataFrame:
    """Distinct edges with the smallest ``root`` of their ``node``, in one shuffle."""
    least = F.min("root").over(Window.partitionBy("node"))
    return edges.repartition("node").distinct().withColumn("least", least)


def _tie_larger(edges: DataFrame) -> DataFrame:
    ways = F.array(F.struct("node", "root"), F.struct(F.col("root").alias("node"), F.col("node").alias("root")))
    both = edges.select(F.inline(ways))
    return _with_least(both).where("root > node").select(F.col("root").alias("node"), F.least("node", "least").alias("root"))


def _tie_smaller(edges: DataFrame) -> DataFrame:
    own = F.col("root") == F.col("least")
    return _with_least(edges).select(F.when(own, F.col("node")).otherwise(F.col("root")).alias("node"), F.col("least").alias("root"))
